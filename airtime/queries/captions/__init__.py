"""Queries that load, select, clean, validate and store raw captions for the Silver layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtime.jobs.bronze import load_bronze
from airtime.plans import captions
from airtime.queries.support import (
    CYCLE_TIME,
    create_empty_lake,
    write_and_read_back,
    read,
    create_seeded_lake,
)
from airtime.schemas import (
    CHANNELS,
    QUARANTINE,
    SILVER,
    STATE,
    TRANSCRIPT_FILES,
    TRANSCRIPTS,
)
from airtime.settings import Configuration
from airtime.sources.tables import DataFolder


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive of JSON caption files into Bronze and return a per-file report."""
    return load_bronze(
        create_empty_lake(spark), read(spark, data_dir, TRANSCRIPT_FILES)
    )


def caption_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the caption track selected for each video, if it has a usable one."""
    return captions.summarize_caption_selection(read(spark, data_dir, TRANSCRIPTS))


def segment_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the text of every raw segment for matching."""
    return captions.clean_segments(read(spark, data_dir, TRANSCRIPTS))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all violations of the Silver data contract in the raw captions."""
    return captions.find_contract_violations(read(spark, data_dir, TRANSCRIPTS))


def caption_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each captured video as ingested, skipped as unchanged, or failed."""
    return captions.caption_outcomes(
        read(spark, data_dir, TRANSCRIPTS), read(spark, data_dir, STATE)
    )


def caption_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each video's caption text changed between fetches."""
    return captions.caption_versions(read(spark, data_dir, TRANSCRIPTS))
