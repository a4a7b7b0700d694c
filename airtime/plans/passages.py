"""Analysis of mentions on a video's timeline: passages, nearby co-occurrence and excerpts.

Ordered operations are partitioned by time bucket, so a multi-day live stream is not processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.times import floor_div, milliseconds
from airtime.operators.joins import broadcast_if_small
from airtime.operators.ranking import top_per_group
from airtime.operators.sequences import with_preceding_aggregate
from airtime.plans.copies import COPY_KEY
from airtime.plans.coverage import Coverage, with_publication_date
from airtime.sources.scratch import materialize

PROXIMITY_MS = 30_000
EXCERPTS_PER_WEEK = 5
_TIME_BUCKET_MS = 1_800_000


def coverage_passages(mentions: DataFrame, max_gap_ms: int = PROXIMITY_MS) -> DataFrame:
    """Merge mentions into passages per video and country. ``spoken_ms`` counts overlapping captions once.

    Mentions are bucketed by start time and sorted within each bucket, which has at most one row per millisecond. The
    running maximum end time, and then the start of the current passage, are carried forward across buckets.
    """
    keys = ["video_id", "pais"]
    order = ["start_ms"]
    time_bucket = floor_div(F.col("start_ms"), _TIME_BUCKET_MS)
    start = milliseconds(F.col("start"))
    intervals = mentions.groupBy(*keys, start.alias("start_ms")).agg(
        F.max(start + milliseconds(F.col("duration"))).alias("end_ms"),
        F.count("*").alias("mencoes"),
    )
    with_previous_end = with_preceding_aggregate(
        intervals, keys, order, time_bucket, "max", F.col("end_ms"), "reach"
    )
    passage_start = F.expr(f"if(start_ms - {max_gap_ms} <= reach, NULL, start_ms)")
    return (
        with_preceding_aggregate(
            with_previous_end,
            keys,
            order,
            time_bucket,
            "max",
            passage_start,
            "earlier_opening",
        )
        .withColumn(
            "spoken_ms", F.expr("greatest(end_ms - greatest(start_ms, reach), 0)")
        )
        .groupBy(*keys, F.coalesce(passage_start, "earlier_opening").alias("start_ms"))
        .agg(
            F.max("end_ms").alias("end_ms"),
            F.sum("mencoes").alias("mencoes"),
            F.sum("spoken_ms").alias("spoken_ms"),
        )
    )


def nearby_cooccurrence(
    mentions: DataFrame, proximity_ms: int = PROXIMITY_MS
) -> DataFrame:
    """For each ordered country pair, count mentions of the first within ``proximity_ms`` of a mention of the second.

    To avoid a pairwise self-join, the timeline is split into buckets of ``proximity_ms``. A partner's mentions in one
    bucket cover a single contiguous range, so each mention is checked against at most three ranges per country.
    """
    bucketed = materialize(
        mentions.select(
            "dominio",
            "video_id",
            "ordem",
            "pais",
            milliseconds(F.col("start")).alias("at"),
        )
    ).withColumn("slot", floor_div(F.col("at"), proximity_ms))
    start_ms = F.col("at")
    bucket_offset = F.col("step")
    partner_ranges = (
        bucketed.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            "video_id",
            (F.col("slot") + bucket_offset).alias("slot"),
            F.col("pais").alias("partner"),
        )
        .agg(
            F.bool_or(bucket_offset == 0).alias("in_slot"),
            F.max(F.when(bucket_offset == 1, start_ms + proximity_ms)).alias(
                "near_until"
            ),
            F.min(F.when(bucket_offset == -1, start_ms - proximity_ms)).alias(
                "near_from"
            ),
        )
    )
    is_near = (
        F.col("in_slot")
        | (start_ms <= F.col("near_until"))
        | (start_ms >= F.col("near_from"))
    )
    return (
        bucketed.join(partner_ranges, ["video_id", "slot"])
        .filter(is_near & (F.col("pais") != F.col("partner")))
        .groupBy("dominio", "pais", "partner")
        .agg(
            F.count("*").alias("mencoes"), F.count_distinct("video_id").alias("videos")
        )
    )


def country_excerpts(
    coverage: Coverage, state: DataFrame, limit: int = EXCERPTS_PER_WEEK
) -> DataFrame:
    """Return the top videos by mentions per domain, country and week, each with an excerpt around the first mention."""
    group_keys = ["dominio", "pais", "week"]
    per_video = coverage.named.groupBy(*COPY_KEY, "pais").agg(
        F.count("*").alias("mencoes"),
        F.min("ordem").alias("quoted"),
        F.min_by("start", "ordem").alias("start"),
    )
    dated = with_publication_date(coverage.on_topic(per_video), state)
    top_videos = materialize(
        top_per_group(dated, group_keys, [F.desc("mencoes"), "video_id"], limit)
    )
    return (
        top_videos.join(
            _extract_excerpts(
                coverage.silver, top_videos.select(*COPY_KEY, "quoted").distinct()
            ),
            [*COPY_KEY, "quoted"],
        )
        .join(state.select("video_id", "title"), "video_id")
        .select(
            *group_keys, "position", "video_id", "title", "mencoes", "start", "excerpt"
        )
    )


def _extract_excerpts(silver: DataFrame, quoted_positions: DataFrame) -> DataFrame:
    """Concatenate each quoted segment with its adjacent segments, which are located by position before any text is read."""
    position, quoted = F.col("ordem"), F.col("quoted")
    context_positions = F.array(
        F.max(F.when(position < quoted, position)),
        quoted,
        F.min(F.when(position > quoted, position)),
    )
    segment_keys = (
        silver.join(broadcast_if_small(quoted_positions), COPY_KEY)
        .groupBy(*COPY_KEY, "quoted")
        .agg(context_positions.alias("around"))
        .select(*COPY_KEY, "quoted", F.explode("around").alias("ordem"))
    )
    texts = F.sort_array(F.collect_list(F.struct("ordem", "texto_limpo"))).getField(
        "texto_limpo"
    )
    return (
        silver.join(broadcast_if_small(materialize(segment_keys)), [*COPY_KEY, "ordem"])
        .groupBy(*COPY_KEY, "quoted")
        .agg(F.array_join(texts, " ").alias("excerpt"))
    )
