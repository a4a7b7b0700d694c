"""Batch jobs that run against a lake.

Functions that take a ``Lake`` are complete jobs and commit once. Functions that take a ``Transaction`` are steps
shared by batch and streaming jobs.
"""
