"""Estimate DataFrame sizes without running a Spark job."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on source file sizes. Filters do not reduce it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
