"""Heavy-hitter detection and frequent itemset mining."""

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.sources.scratch import materialize

_BATCHES_PER_CHUNK = 10
_SUMMARY_SCHEMA = pa.schema({"item": pa.string(), "count": pa.int64()})


def find_heavy_hitters(
    df: DataFrame,
    column: str,
    share: float,
    error: float,
    items_of: Callable[[pa.Array], pa.Array] = pc.drop_null,
) -> DataFrame:
    """Return every ``item`` with a relative frequency of at least ``share``, and possibly some up to ``error`` below.

    Items are the string values of ``column``, or the strings that ``items_of`` extracts from each batch of values.

    Each ``count`` is underestimated by less than ``error`` times the total. Every task reduces its partition to a
    fixed-size Misra-Gries summary, so the long tail of rare strings is never shuffled. The bounds are deterministic.
    """
    summarize = functools.partial(_summarize_partition, math.ceil(1 / error), items_of)
    summaries = df.select(column).mapInArrow(summarize, "item string, count bigint")
    counts = materialize(summaries.groupBy("item").agg(F.sum("count").alias("count")))
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(
        F.col("item").isNotNull() & (F.col("count") >= (share - error) * total)
    )


def _summarize_partition(
    counters: int, items_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary. Decrements are emitted under a null item to preserve the total count."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        items = pa.chunked_array(items_of(batch[0]) for batch in chunk)
        new_counts = pa.table([items, np.ones(len(items), int)], schema=_SUMMARY_SCHEMA)
        merged = (
            pa.concat_tables([summary, new_counts])
            .group_by("item", use_threads=False)
            .aggregate([("count", "sum")])
        )
        counts = merged["count_sum"].to_numpy()
        decrement = (
            np.partition(counts, -counters - 1)[-counters - 1]
            if len(counts) > counters
            else 0
        )
        summary = pa.table(
            [merged["item"], counts - decrement], schema=_SUMMARY_SCHEMA
        ).filter(counts > decrement)
        yield pa.record_batch(
            [[None], [np.minimum(counts, decrement).sum()]], schema=_SUMMARY_SCHEMA
        )
    yield from summary.to_batches()


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return itemsets of size 2 to ``max_size`` found in at least ``min_count`` baskets, as ``members`` and ``count``.

    Each input row represents ``count`` baskets with the same sorted, distinct ``items``; the input is scanned once per
    itemset size. Itemsets are extended one item at a time and pruned once infrequent. Spark's FPGrowth has no maximum
    itemset size, so a few large baskets would make it enumerate billions of itemsets.
    """
    # A few baskets can explode into many itemsets, so input size on disk is a poor guide to the partition count.
    repartitioned = baskets.repartition(
        baskets.sparkSession.sparkContext.defaultParallelism
    )
    candidates = repartitioned.selectExpr(
        "slice(items, 1, 0) AS members", "items", "count"
    )
    frequent_itemsets = []
    for size in range(1, max_size + 1):
        candidates = candidates.selectExpr(
            "*", "posexplode(items) AS (index, item)"
        ).selectExpr(
            "array_append(members, item) AS members",
            "slice(items, index + 2, size(items)) AS items",
            "count",
        )
        if size > 1:
            counts = candidates.groupBy("members").agg(F.sum("count").alias("count"))
            frequent_itemsets.append(
                materialize(counts.filter(F.col("count") >= min_count))
            )
            candidates = candidates.join(frequent_itemsets[-1], "members", "left_semi")
    return functools.reduce(DataFrame.union, frequent_itemsets)
