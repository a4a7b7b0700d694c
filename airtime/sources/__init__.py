"""Data sources and sinks: landing folders, configuration files, the lake and scratch storage."""
