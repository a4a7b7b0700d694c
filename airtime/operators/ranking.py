"""Top-k and row numbering without sorting a whole group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.sources.scratch import Materializer, materialize

SortOrder = Sequence[Column | str]

_ROWS_PER_PARTITION_ID = 1 << 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position``.

    Spark also applies a constant limit before the shuffle, so a hot key shuffles at most ``limit`` rows per input task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, with_ties: bool = False
) -> DataFrame:
    """Return the first row of each group, or all rows tied for first if ``with_ties`` is set."""
    rank = (F.rank() if with_ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def top_n_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading 1-based ``position``. Each task emits only its local top rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def with_global_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a global 1-based row number following the total order ``order_by``.

    Rows are range-partitioned, numbered within each partition, then offset by the row count of preceding partitions.
    The partitions are materialized in between, because their sampled boundaries would change on recomputation.
    """
    partitioned = materializer(
        df.orderBy(*order_by).select(
            "*",
            F.spark_partition_id().alias("_range"),
            (F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID + 1).alias(
                output_col
            ),
        )
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, (F.col(output_col) + F.col("_before")).alias(output_col)
    )
