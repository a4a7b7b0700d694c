"""Structured Streaming jobs that incrementally update lake tables.

Each function takes streaming DataFrames and returns a ``LakeStream``, which can run as a service or until all
available input is processed. Late data is included, so results do not depend on arrival order, micro-batch boundaries
or restarts.
"""
