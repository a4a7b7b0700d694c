"""Stateful streaming aggregations for live counters and registries.

Exact distinct counts are computed at scale by keeping narrow keys in state and counting the new ones.

By default, late data is never dropped and state is retained indefinitely. Time-based aggregations accept a
``horizon``, such as "30 days": a watermark delay beyond which late rows are dropped and state is evicted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null, total
from airtime.functions.text import clean_text
from airtime.functions.times import DAY, elapsed, utc_day
from airtime.plans.captions import usable
from airtime.plans.coverage import match_countries
from airtime.plans.feeds import explode_video_listings
from airtime.plans.state import FAILED, INGESTED
from airtime.schemas import (
    CAPTION_WAIT,
    DAILY_INGESTIONS,
    EXPOSURE_WINDOWS,
    HOURLY_RUNS,
    RUN_COUNTERS,
    VIDEO_REGISTER,
)
from airtime.settings import DEFAULT_SETTINGS, UNKNOWN_DOMAIN, Settings
from airtime.sources.lake import Lake
from airtime.streaming.sink import LakeStream, accumulate, keep_current

CAPTION_LATENCY_GOAL = DAY


def _with_optional_watermark(
    df: DataFrame, timestamp_col: str, horizon: str | None
) -> DataFrame:
    return df.withWatermark(timestamp_col, horizon) if horizon else df


def _deduplicate_keys(
    df: DataFrame, key_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Return each micro-batch's distinct keys, with ``is_new`` flagging those not seen in an earlier batch.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a key to one task. An aggregation combines them
    map-side first.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(is_new, *aggregates)
    )


def daily_ingestions(
    lake: Lake, changes_df: DataFrame, horizon: str | None = None
) -> LakeStream:
    """Count successful and failed ingestions per UTC day, ignoring duplicate change events."""
    outcomes_df = _with_optional_watermark(
        changes_df.filter(F.col("kind").isin(INGESTED, FAILED)), "changed_at", horizon
    )
    increments_df = (
        _deduplicate_keys(outcomes_df, ["change_id", "changed_at", "kind"])
        .filter("is_new")
        .select(
            utc_day("changed_at").alias("dia"),
            (F.col("kind") == INGESTED).cast("int").alias("ingeridos"),
            (F.col("kind") == FAILED).cast("int").alias("falhas"),
        )
    )
    return accumulate(
        lake, DAILY_INGESTIONS, increments_df, ingeridos=F.sum, falhas=F.sum
    )


def run_counters(
    lake: Lake, runs_df: DataFrame, horizon: str | None = None
) -> LakeStream:
    """Count cycles and sum their counters per hour and domain."""
    hourly_df = (
        _with_optional_watermark(
            runs_df.fillna({"dominio": UNKNOWN_DOMAIN}), "run_at", horizon
        )
        .groupBy(F.window("run_at", "1 hour"), "dominio")
        .agg(
            F.count("*").alias("cycles"),
            F.count_if(zero_if_null("descobertos") == 0).alias("idle_cycles"),
            *(total(name).alias(name) for name in RUN_COUNTERS),
        )
    )
    return keep_current(
        lake, HOURLY_RUNS, hourly_df.withColumn("hour_start", F.col("window.start"))
    )


def video_registry(lake: Lake, pages_df: DataFrame) -> LakeStream:
    """Maintain one row per channel and video, with first-seen and last-seen timestamps and a poll count.

    The state store holds one row per video with its poll timestamps, so micro-batches need no table reads.
    """
    grouped_listings = explode_video_listings(pages_df).groupBy(*VIDEO_REGISTER.key)
    aggregates = (
        F.min("polled_at").alias("first_seen_at"),
        F.max("polled_at").alias("last_seen_at"),
        F.size(F.collect_set("polled_at")).alias("polls"),
        F.min("published_at").alias("published_at"),
    )
    return keep_current(lake, VIDEO_REGISTER, grouped_listings.agg(*aggregates))


def caption_availability(
    lake: Lake,
    pages_df: DataFrame,
    captures_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> LakeStream:
    """Track whether each listed video received usable captions within the latency goal.

    The two streams are unioned and aggregated rather than joined, so state is limited to two timestamps per video
    regardless of arrival order or duplicates.
    """
    listings_df = explode_video_listings(pages_df).select("video_id", "polled_at")
    usable_captures_df = usable(captures_df, settings).select("video_id", "fetched_at")
    latency_ratio = elapsed("first_seen_at", "captured_at", CAPTION_LATENCY_GOAL)
    availability_df = (
        listings_df.unionByName(usable_captures_df, allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            F.min("polled_at").alias("first_seen_at"),
            F.min("fetched_at").alias("captured_at"),
        )
        .filter(F.col("first_seen_at").isNotNull())
        .withColumn(
            "verdict",
            F.when(latency_ratio < 1, "on_time")
            .when(latency_ratio >= 1, "late")
            .otherwise("missing"),
        )
    )
    return keep_current(lake, CAPTION_WAIT, availability_df)


def exposure_windows(
    lake: Lake,
    captures_df: DataFrame,
    countries_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    horizon: str | None = None,
) -> LakeStream:
    """Count the distinct videos and channels whose raw captions mention each country.

    Counts cover 24-hour windows that slide every 12 hours.
    """
    # The separator prevents a country name from matching across segment boundaries.
    text = F.array_join(F.transform("segments.text", clean_text), " / ")
    cleaned_df = usable(captures_df, settings).select(
        "video_id", "channel_id", "fetched_at", text.alias("texto_limpo")
    )
    # Put video and channel IDs in separate rows, with the other column null, to deduplicate them independently.
    keys_df = (
        _with_optional_watermark(
            match_countries(cleaned_df, countries_df), "fetched_at", horizon
        )
        .select(
            F.window("fetched_at", "24 hours", "12 hours"),
            "pais",
            "video_id",
            "channel_id",
        )
        .selectExpr(
            "window",
            "pais",
            "stack(2, video_id, NULL, NULL, channel_id) AS (video_id, channel_id)",
        )
    )
    count_exprs = (
        "int(video_id IS NOT NULL) AS videos",
        "int(channel_id IS NOT NULL) AS channels",
    )
    new_keys_df = _deduplicate_keys(keys_df, keys_df.columns).filter("is_new")
    increments_df = new_keys_df.selectExpr(
        "window.start AS window_start", "pais", *count_exprs
    )
    return accumulate(
        lake, EXPOSURE_WINDOWS, increments_df, videos=F.sum, channels=F.sum
    )
