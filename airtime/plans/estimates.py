"""Approximate metrics from fixed-size sketches, for queries where an exact result would shuffle every value."""

from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.frequent import find_heavy_hitters
from airtime.plans.coverage import with_publication_date

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard deviations away.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 1 / 2000
PHRASE_SHARE = 1 / 10_000
PHRASE_ERROR = 1 / 100_000


def build_weekly_sketches(video_mentions: DataFrame, state: DataFrame) -> DataFrame:
    """Build mention counts and HyperLogLog sketches of distinct videos and channels per country and week."""
    return (
        with_publication_date(video_mentions, state)
        .groupBy("pais", "week")
        .agg(
            F.sum("mencoes").alias("mencoes"),
            F.hll_sketch_agg(F.xxhash64("video_id"), SKETCH_BITS).alias("video_sketch"),
            F.hll_sketch_agg(F.xxhash64("channel_id"), SKETCH_BITS).alias(
                "channel_sketch"
            ),
        )
    )


def _sketch_estimates(**sketches: Column | str) -> list[Column]:
    return [
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct videos and channels mentioning each country per week, and the cumulative channel count."""
    cumulative_sketch = F.hll_union_agg("channel_sketch").over(
        Window.partitionBy("pais").orderBy("week")
    )
    reach = _sketch_estimates(
        videos="video_sketch",
        channels="channel_sketch",
        channels_to_date=cumulative_sketch,
    )
    return sketches.select("pais", "week", "mencoes", *reach)


def reach_between(sketches: DataFrame, first_week: date, last_week: date) -> DataFrame:
    """Estimate each country's reach over an inclusive range of weeks, without rescanning Silver."""
    reach = _sketch_estimates(
        videos=F.hll_union_agg("video_sketch"),
        channels=F.hll_union_agg("channel_sketch"),
    )
    in_range = sketches.filter(F.col("week").between(first_week, last_week))
    return in_range.groupBy("pais").agg(F.sum("mencoes").alias("mencoes"), *reach)


def exposure_quantiles(video_mentions: DataFrame) -> DataFrame:
    """Compute approximate quantiles of mention seconds per video, by domain and country."""
    quantiles = F.percentile_approx(
        "seconds", list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    return video_mentions.groupBy("dominio", "pais").agg(
        F.count("*").alias("videos"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_phrases(
    segments: DataFrame, countries: DataFrame, min_share: float = PHRASE_SHARE
) -> DataFrame:
    """Find bigrams that account for at least ``min_share`` of all bigrams, and flag monitored country names."""
    return (
        find_heavy_hitters(
            segments, "texto_limpo", min_share, PHRASE_ERROR, _extract_bigrams
        )
        .join(countries, F.col("item") == F.col("pais"), "left")
        .selectExpr(
            "item AS phrase", "count AS occurrences", "pais IS NOT NULL AS monitored"
        )
    )


def _extract_bigrams(texts: pa.Array) -> pa.Array:
    """Extract bigrams inside the sketching task, since passing it one row per bigram costs more than counting them."""
    tokenized = pc.split_pattern(texts.cast(pa.string()), " ")
    words = tokenized.flatten()
    row_ids = tokenized.value_parent_indices()
    return pc.binary_join_element_wise(words[:-1], words[1:], " ").filter(
        pc.equal(row_ids[:-1], row_ids[1:])
    )
