"""Ordered computations over groups that may be too large for one task.

A window partitioned only by key would sort all rows of a hot key in one task. These operators split each group
into consecutive buckets, process the buckets in parallel, and sort only one summary row per bucket across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null
from airtime.functions.times import floor_div

_RUNNING_AGGREGATES = {
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)),
}


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    agg_name: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running ``max`` or ``sum`` of ``value`` over the preceding rows of each group.

    The first row of a group gets null for ``max`` and 0 for ``sum``. ``bucket`` must be non-decreasing along
    ``order_by``, and neither it nor the keys may be null. The input is scanned twice.
    """
    aggregate, combine = _RUNNING_AGGREGATES[agg_name]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucketed = df.select("*", bucket.alias("_bucket"), value.alias("_value"))
    prior_bucket_aggs = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(aggregate("_value").alias("_carried"))
        .withColumn(
            "_carried",
            aggregate("_carried").over(preceding.partitionBy(*keys).orderBy("_bucket")),
        )
    )
    within_bucket_agg = aggregate("_value").over(
        preceding.partitionBy(*keys, "_bucket").orderBy(*order_by)
    )
    return (
        bucketed.withColumn("_within", within_bucket_agg)
        .join(prior_bucket_aggs, [*keys, "_bucket"])
        .select(
            *df.columns, combine(F.col("_within"), F.col("_carried")).alias(output_col)
        )
    )


def session_slot(timestamp_col: str, max_gap: Column | int) -> Column:
    """Return the time ``slot`` used as the join key to the output of ``sessionize``."""
    return floor_div(F.unix_micros(timestamp_col), max_gap).alias("slot")


def sessionize(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, max_gap: Column | int
) -> DataFrame:
    """Split each group into sessions in which consecutive timestamps are at most ``max_gap`` microseconds apart.

    Timestamps are bucketed into slots of that width, so a slot never spans two sessions and only its first and last
    timestamps need sorting. The number of slots is bounded by the time range, regardless of row count. Returns one row
    per group and non-empty ``slot``, with ``first_at``, ``last_at``, ``previous_at`` (the group's last timestamp before
    the slot), ``opens`` (whether the slot starts a session) and ``session_start``.
    """
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    gap = F.unix_micros("first_at") - F.unix_micros("previous_at")
    return (
        df.groupBy(*keys, session_slot(timestamp_col, max_gap))
        .agg(
            F.min(timestamp_col).alias("first_at"),
            F.max(timestamp_col).alias("last_at"),
        )
        .withColumn("previous_at", F.lag("last_at").over(slot_window))
        .withColumn("opens", F.coalesce(gap > max_gap, F.lit(True)))
        .withColumn(
            "session_start",
            F.max(F.when(F.col("opens"), F.col("first_at"))).over(slot_window),
        )
    )
