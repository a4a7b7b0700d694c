"""Operational reports on the control tables: status, recent activity and health."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null, total
from airtime.functions.times import MINUTE, elapsed, floor_div, utc_day
from airtime.operators.ranking import with_global_row_number, top_n_rows
from airtime.plans.channels import active_channels
from airtime.plans.state import FAILED, INGESTED
from airtime.schemas import RUN_COUNTERS

RECENT_RUNS = 500
RECENT_FAILURES = 200
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR


def status_summary(state: DataFrame) -> DataFrame:
    """Count videos by status."""
    return state.groupBy("status").agg(F.count("*").alias("videos"))


def ingestions_per_day(state: DataFrame) -> DataFrame:
    """Count ingested videos by UTC ingestion date."""
    ingested = state.filter(
        (F.col("status") == INGESTED) & F.col("ingested_at").isNotNull()
    )
    return ingested.groupBy(utc_day("ingested_at").alias("dia")).agg(
        F.count("*").alias("ingeridos")
    )


def recent_runs(runs: DataFrame, limit: int = RECENT_RUNS) -> DataFrame:
    """Return the latest runs, newest first."""
    run_details = runs.select("run_id", "run_at", "canal", *RUN_COUNTERS)
    return top_n_rows(run_details, [F.desc("run_at"), F.desc("run_id")], limit)


def recent_failures(state: DataFrame, limit: int = RECENT_FAILURES) -> DataFrame:
    """Return the most recently discovered failed videos, newest first."""
    failed = state.filter(F.col("status") == FAILED)
    failure_details = failed.select(
        "video_id", "channel_id", "dominio", "error", "attempts", "discovered_at"
    )
    return top_n_rows(failure_details, [F.desc("discovered_at"), "video_id"], limit)


def watermark_board(watermarks: DataFrame) -> DataFrame:
    """Rank all watermarks, most recently advanced first."""
    return with_global_row_number(
        watermarks, [F.desc_nulls_last("last_run_at"), "channel_id"], "position"
    )


def failure_reasons(state: DataFrame) -> DataFrame:
    """Count failed videos by domain and error prefix, with their share of all videos in the domain."""
    reason = F.when(
        F.col("status") == FAILED,
        F.coalesce(F.substring_index("error", ":", 1), F.lit("unknown")),
    )
    return (
        state.groupBy("dominio", reason.alias("reason"))
        .agg(
            F.count("*").alias("videos"),
            F.count_distinct("channel_id").alias("channels"),
            total("attempts").alias("attempts"),
        )
        .transform(_with_domain_share)
        .filter(F.col("reason").isNotNull())
    )


def _with_domain_share(reasons: DataFrame) -> DataFrame:
    """Add each reason's share of its domain. Uses a join, as free-text errors could make a window partition too large."""
    totals = reasons.groupBy("dominio").agg(F.sum("videos").alias("all_videos"))
    return reasons.join(totals, "dominio").select(
        *reasons.columns, F.expr("videos / all_videos").alias("share")
    )


def _activity_aggregates() -> list[Column]:
    counters = (total(name).alias(name) for name in RUN_COUNTERS)
    return [
        F.count("run_at").alias("cycles"),
        *counters,
        F.max("run_at").alias("last_run_at"),
    ]


def _health_status(age_min: Column) -> Column:
    return (
        F.when(age_min <= MINUTES_PER_HOUR, "active")
        .when(age_min <= MINUTES_PER_DAY, "check")
        .when(age_min > MINUTES_PER_DAY, "stopped")
    )


def _age_label(age_min: Column) -> Column:
    def format_age(minutes_per_unit: int, unit: str) -> Column:
        return F.concat(
            floor_div(age_min, minutes_per_unit).cast("string"), F.lit(f" {unit}")
        )

    return (
        F.when(age_min < MINUTES_PER_HOUR, format_age(1, "min"))
        .when(age_min < MINUTES_PER_DAY, format_age(MINUTES_PER_HOUR, "h"))
        .otherwise(format_age(MINUTES_PER_DAY, "dia(s)"))
    )


def channel_health(channels: DataFrame, runs: DataFrame, as_of: datetime) -> DataFrame:
    """Report each active channel's all-time run totals, time since its last run, health and whether a run is due."""
    age = elapsed("last_run_at", F.lit(as_of), MINUTE)
    return (
        active_channels(channels)
        .join(
            runs.groupBy("channel_id").agg(*_activity_aggregates()),
            "channel_id",
            "left",
        )
        .select(
            "channel_id",
            *(zero_if_null(name).alias(name) for name in ("cycles", *RUN_COUNTERS)),
            "last_run_at",
            age.alias("age_min"),
            F.coalesce(_health_status(age), F.lit("never")).alias("health"),
            F.coalesce(age >= F.col("intervalo_min"), F.lit(True)).alias("due"),
        )
    )


def service_health(
    runs: DataFrame, state: DataFrame, watermarks: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row with recent run totals, time since the last run, health and control table row counts."""
    age = elapsed(F.max("run_at"), F.lit(as_of), MINUTE)
    return (
        recent_runs(runs)
        .unionByName(state.select("video_id", "status"), allowMissingColumns=True)
        .unionByName(watermarks.select("channel_id"), allowMissingColumns=True)
        .agg(
            *_activity_aggregates(),
            age.alias("age_min"),
            _age_label(age).alias("age_label"),
            _health_status(age).alias("health"),
            F.count("video_id").alias("videos"),
            F.count_if(F.col("status") == FAILED).alias("failed_videos"),
            F.count("channel_id").alias("watermarks"),
        )
    )
