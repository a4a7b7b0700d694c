"""Service-level objective checks and reconciliation between data lake tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null, total
from airtime.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_div,
    to_micros,
    parse_duration,
    utc_day,
)
from airtime.operators.joins import join_lookup
from airtime.operators.ranking import first_per_group
from airtime.operators.sequences import with_preceding_aggregate, sessionize
from airtime.plans.channels import interval_minutes
from airtime.plans.copies import COPY_KEY, keep_latest_copy
from airtime.plans.feeds import PAGE_KEY
from airtime.plans.state import INGESTED

UNATTENDED_GOAL_DAYS = 7
LATENCY_GOAL = DAY
LATENCY_PERCENTILES = (50, 95)
DAILY_QUOTA_UNITS = 10_000
VIDEOS_PER_REQUEST = 50


def find_schedule_gaps(channels: DataFrame, runs: DataFrame) -> DataFrame:
    """Return gaps between a channel's runs that exceed 1.5 times its scheduled interval."""
    schedule = channels.select(
        "channel_id",
        (interval_minutes() * (to_micros(MINUTE) // 2)).alias("half_interval"),
    )
    half_interval = F.col("half_interval")
    gap = F.unix_micros("first_at") - F.unix_micros("previous_at")
    scheduled_runs = join_lookup(runs, schedule, "channel_id", spread="run_at")
    return (
        sessionize(scheduled_runs, schedule.columns, "run_at", 3 * half_interval)
        .filter(F.col("opens") & F.col("previous_at").isNotNull())
        .select(
            "channel_id",
            F.col("previous_at").alias("gap_start"),
            F.col("first_at").alias("gap_end"),
            elapsed("previous_at", "first_at", MINUTE).alias("gap_min"),
            (floor_div(gap + half_interval, 2 * half_interval) - 1).alias(
                "missed_cycles"
            ),
        )
    )


def longest_uptime_streaks(
    runs: DataFrame, goal_days: int = UNATTENDED_GOAL_DAYS
) -> DataFrame:
    """Return each channel's longest streak of consecutive days with a run, and whether it meets the goal."""
    channel_window = Window.partitionBy("channel_id")
    streaks = (
        runs.filter(F.col("channel_id").isNotNull())
        .select("channel_id", utc_day("run_at").alias("day"))
        .distinct()
        .withColumn(
            "streak",
            F.unix_date("day") - F.row_number().over(channel_window.orderBy("day")),
        )
        .groupBy("channel_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
        )
        .select(
            "channel_id",
            F.count("*").over(channel_window).alias("streaks"),
            "first_day",
            "last_day",
            "days",
        )
    )
    longest = first_per_group(
        streaks, ["channel_id"], [F.desc("days"), F.desc("first_day")]
    )
    return longest.withColumn("meets_goal", F.col("days") >= goal_days)


def ingestion_latency(state: DataFrame) -> DataFrame:
    """Return publication-to-ingestion latency in seconds per domain and day, with exact nearest-rank percentiles.

    Builds a histogram of videos per second of latency. Ranks are cumulative counts, computed in one-hour buckets.
    """
    keys = ["dominio", "day"]
    seconds = F.col("seconds")
    latency = elapsed("published_at", "ingested_at", SECOND)
    histogram = (
        state.filter(F.col("status") == INGESTED)
        .dropna(subset=["published_at", "ingested_at"])
        .groupBy(
            "dominio", utc_day("published_at").alias("day"), latency.alias("seconds")
        )
        .count()
    )
    video_counts = histogram.groupBy(*keys).agg(F.sum("count").alias("videos"))
    hour_bucket = floor_div(seconds, HOUR // SECOND)
    ranked = with_preceding_aggregate(
        histogram, keys, ["seconds"], hour_bucket, "sum", F.col("count"), "faster"
    )
    last_rank = F.col("faster") + F.col("count")
    percentiles = (
        F.min(F.when(100 * last_rank >= percent * F.col("videos"), seconds)).alias(
            f"p{percent}_seconds"
        )
        for percent in LATENCY_PERCENTILES
    )
    on_time_count = F.when(seconds < LATENCY_GOAL // SECOND, F.col("count")).otherwise(
        0
    )
    return (
        ranked.join(video_counts, keys)
        .groupBy(*keys, "videos")
        .agg(
            F.sum(on_time_count).alias("within_24h"),
            *percentiles,
            F.max(seconds).alias("max_seconds"),
        )
    )


def lake_reconciliation(silver: DataFrame, state: DataFrame) -> DataFrame:
    """Return videos that are inconsistent between Silver and the control table, each with its most severe issue."""
    silver_counts = (
        silver.groupBy(*COPY_KEY)
        .count()
        .groupBy("video_id")
        .agg(
            F.max_by("count", F.struct("dt", "dominio")).alias("silver_rows"),
            F.count("*").alias("copies"),
        )
    )
    actual_rows = F.col("silver_rows")
    expected_rows = zero_if_null("transcript_len")
    issue = (
        F.when(F.col("status").isNull(), "no_state")
        .when((actual_rows == 0) & (expected_rows > 0), "no_silver")
        .when((actual_rows > 0) & (F.col("status") != INGESTED), "not_marked")
        .when(actual_rows != expected_rows, "length_differs")
        .when(F.col("copies") > 1, "stale_copies")
    )
    return (
        silver_counts.join(state, "video_id", "full")
        .fillna({"silver_rows": 0, "copies": 0})
        .select(
            "video_id",
            issue.alias("issue"),
            "status",
            "transcript_len",
            "silver_rows",
            "copies",
        )
        .filter(F.col("issue").isNotNull())
    )


def detect_watermark_drift(watermarks: DataFrame, state: DataFrame) -> DataFrame:
    """Return channels whose watermark is inconsistent with the videos the control table records as ever ingested.

    A missing or lagging watermark makes every run use up its video limit on videos that are already in the lake.
    """
    ingested = (
        state.filter(F.col("ingested_at").isNotNull())
        .groupBy("channel_id")
        .agg(
            F.max("published_at").alias("newest_ingested"),
            F.count("*").alias("videos_ingested"),
        )
    )
    issue = (
        F.when(
            F.col("last_published_at").isNull() & F.col("newest_ingested").isNotNull(),
            "no_watermark",
        )
        .when(F.col("last_published_at") < F.col("newest_ingested"), "behind")
        .when(zero_if_null("videos_total") < F.col("videos_ingested"), "undercounted")
    )
    return (
        ingested.join(watermarks, "channel_id", "left")
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select(
            "channel_id",
            "issue",
            "last_published_at",
            "newest_ingested",
            "videos_total",
            "videos_ingested",
        )
    )


def quota_usage(
    pages: DataFrame, requests: DataFrame, daily_units: int = DAILY_QUOTA_UNITS
) -> DataFrame:
    """Return the API quota units consumed per UTC day and their share of the daily quota.

    A page costs one unit. A logged metadata request costs one unit per 50 videos, rounded up and at least one, whether
    or not it succeeded. For days with no landed pages, the page units and quota share are unknown and left null.
    """
    pages_by_day = (
        pages.select(*PAGE_KEY).distinct().groupBy(utc_day("polled_at").alias("day"))
    )
    num_batches = F.ceil(
        F.array_size(F.array_distinct(F.array_compact("videos.video_id")))
        / VIDEOS_PER_REQUEST
    )
    request_units = requests.select(
        "request_id", "requested_at", F.greatest(num_batches, F.lit(1)).alias("units")
    ).distinct()
    metadata_units = request_units.groupBy(utc_day("requested_at").alias("day")).agg(
        total("units").alias("metadata_units")
    )
    return (
        pages_by_day.agg(F.count("*").alias("page_units"))
        .join(metadata_units, "day", "full")
        .fillna({"metadata_units": 0})
        .withColumn(
            "quota_share", (F.col("page_units") + F.col("metadata_units")) / daily_units
        )
    )


def caption_coverage(silver: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the end time of each video's latest captions as a fraction of the video's duration."""
    caption_ends = silver.groupBy(*COPY_KEY).agg(
        F.max(F.col("start") + F.col("duration")).alias("caption_end")
    )
    durations = metadata.select(
        "video_id", parse_duration(F.col("duration_iso")).alias("video_seconds")
    )
    return (
        keep_latest_copy(caption_ends)
        .select("video_id", "caption_end")
        .join(durations, "video_id", "left")
        .withColumn("coverage", F.try_divide("caption_end", "video_seconds"))
    )
