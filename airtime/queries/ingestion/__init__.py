"""Ingestion queries from landed feeds to the control tables: discovery, ingestion cycles and the service."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.jobs.briefing import build_briefing
from airtime.jobs.shared_coverage import CoverageCache
from airtime.jobs.state import merge_state, recover_control
from airtime.plans import feeds
from airtime.plans.channels import interval_minutes
from airtime.queries.support import CYCLE_TIME, read, create_seeded_lake
from airtime.schemas import (
    CHANNELS,
    FEED_PAGES,
    GOLD_MENTIONS,
    RUN_COUNTERS,
    RUNS,
    SILVER,
    STATE,
    STATE_CHANGES,
    TRANSCRIPTS,
    VIDEO_RESOURCES,
    WATERMARKS,
)
from airtime.settings import Configuration
from airtime.sources.lake import Lake
from airtime.sources.tables import DataFolder

_HALF_DAY_MIN = 720


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten upload feed pages into one typed row per listed video, in feed order."""
    return feeds.feed_entries(read(spark, data_dir, FEED_PAGES))


def video_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed metadata row per video, from its latest API response."""
    return feeds.video_metadata(read(spark, data_dir, VIDEO_RESOURCES))


def state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the workers' state changes into the control table and return the result."""
    source = DataFolder(spark, data_dir)
    lake = create_seeded_lake(source, STATE)
    merge_state(lake, source.read(STATE_CHANGES))
    return lake.read(STATE)


def control_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the control rows and watermarks for a lake that contains only Silver."""
    source = DataFolder(spark, data_dir)
    lake = create_seeded_lake(source, SILVER)
    recover_control(lake, source.read(VIDEO_RESOURCES), source.read(TRANSCRIPTS))
    video_columns = (
        "video_id",
        "channel_id",
        "dominio",
        "status",
        "transcript_len",
        "ingested_at",
        "attempts",
    )
    recovered = lake.read(STATE).join(lake.read(WATERMARKS), "channel_id")
    return recovered.select(
        *video_columns,
        "published_at",
        "title",
        "content_hash",
        "last_published_at",
        "videos_total"
    )
