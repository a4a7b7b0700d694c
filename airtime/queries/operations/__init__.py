"""Operational monitoring and audit queries over the control tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtime.jobs.dashboards import build_operations_page
from airtime.plans import audits, intervals, monitoring
from airtime.plans.feeds import video_metadata
from airtime.queries.support import REPORT_TIME, read, create_seeded_lake
from airtime.schemas import (
    CHANNELS,
    FEED_PAGES,
    METADATA_REQUESTS,
    RUNS,
    SILVER,
    STATE,
    VIDEO_RESOURCES,
    WATERMARKS,
)
from airtime.sources.tables import DataFolder


def observability_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the headline metrics of the operations dashboard."""
    return build_operations_page(
        create_seeded_lake(DataFolder(spark, data_dir), STATE, WATERMARKS, RUNS), as_of
    ).headlines


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos by ingestion status."""
    return monitoring.status_summary(read(spark, data_dir, STATE))


def ingestions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos ingested per day."""
    return monitoring.ingestions_per_day(read(spark, data_dir, STATE))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent ingestion cycles."""
    return monitoring.recent_runs(read(spark, data_dir, RUNS))


def recent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recently discovered videos that failed ingestion."""
    return monitoring.recent_failures(read(spark, data_dir, STATE))


def watermark_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked channel watermarks, showing each channel's ingestion progress."""
    return monitoring.watermark_board(read(spark, data_dir, WATERMARKS))


def channel_health(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report each active channel's ingestion health and whether a cycle is due."""
    return monitoring.channel_health(
        read(spark, data_dir, CHANNELS), read(spark, data_dir, RUNS), as_of
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed videos by domain and error type."""
    return monitoring.failure_reasons(read(spark, data_dir, STATE))


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a channel missed scheduled cycles."""
    return audits.find_schedule_gaps(
        read(spark, data_dir, CHANNELS), read(spark, data_dir, RUNS)
    )


def unattended_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each channel has reached seven days of continuous uptime."""
    return audits.longest_uptime_streaks(read(spark, data_dir, RUNS))


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure publication-to-ingestion latency against the 24-hour target."""
    return audits.ingestion_latency(read(spark, data_dir, STATE))


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with mismatches between the control table and Silver."""
    return audits.lake_reconciliation(
        read(spark, data_dir, SILVER), read(spark, data_dir, STATE)
    )


def watermark_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels whose watermark is missing or lags behind their ingested videos."""
    return audits.detect_watermark_drift(
        read(spark, data_dir, WATERMARKS), read(spark, data_dir, STATE)
    )


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily API quota consumed by discovery."""
    return audits.quota_usage(
        read(spark, data_dir, FEED_PAGES), read(spark, data_dir, METADATA_REQUESTS)
    )


def interval_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate missed videos, latency and cost when polling each channel every 30 minutes, hourly or twice a day."""
    metadata = video_metadata(read(spark, data_dir, VIDEO_RESOURCES))
    return intervals.simulate_polling_intervals(
        read(spark, data_dir, CHANNELS), metadata
    )


def caption_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each video's duration its stored captions cover."""
    metadata = video_metadata(read(spark, data_dir, VIDEO_RESOURCES))
    return audits.caption_coverage(read(spark, data_dir, SILVER), metadata)
