"""Lookup joins that use broadcasting to avoid a shuffle, or salting to handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.sources.sizes import estimate_size_bytes

NUM_SALT_BUCKETS = 4096
BROADCAST_BYTES = 8 << 20
BROADCAST_ROWS = 1_000_000
BROADCAST_TEXT_BYTES = 64 << 20


def is_small(lookup: DataFrame) -> bool:
    """Return whether a lookup can be broadcast, checking its size on disk and then its row count and JSON size.

    Spark estimates the few distinct values of a large table to be as large as the table itself, and by the time
    runtime statistics correct that, it has started shuffling the other side of the join.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return True
    row_count, json_bytes = lookup.selectExpr(
        "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return row_count <= BROADCAST_ROWS and json_bytes <= BROADCAST_TEXT_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup ``is_small``. Larger ones are shuffled and rely on Spark's skew handling."""
    return F.broadcast(lookup) if is_small(lookup) else lookup


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread: str = "video_id",
) -> DataFrame:
    """Join to a lookup, broadcasting it if it ``is_small`` and otherwise salting by the ``spread`` column."""
    if is_small(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, [key], F.col(spread), how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup, salting the join key with a hash of ``spread`` to distribute hot keys over many tasks.

    Works without Spark's skew join optimization, which is skipped when a join shares its shuffle with a window or an
    aggregate. Each lookup row is replicated only for the salts that occur with its key, so rare keys cost little.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(NUM_SALT_BUCKETS)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
