"""Queries that build Gold tables and analytics dashboard data from Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.jobs.dashboards import build_analytics_page
from airtime.jobs.imports import import_tables
from airtime.jobs.rebuild import rebuild_lake
from airtime.jobs.totals import add_days
from airtime.plans import gate, reports
from airtime.plans.gold import cooccurrence, mention_totals
from airtime.queries.support import (
    coverage,
    create_empty_lake,
    write_and_read_back,
    read,
    create_seeded_lake,
)
from airtime.schemas import (
    CHANNELS,
    GOLD_COOCCURRENCE,
    GOLD_MENTIONS,
    MENTION_CHANGES,
    SILVER,
    TRANSCRIPT_FILES,
)
from airtime.sources.tables import DataFolder


def topic_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each video's captions contain an action term."""
    return gate.topic_gate(
        gate.match_video_terms(
            read(spark, data_dir, SILVER), read(spark, data_dir, CHANNELS)
        )
    )


def gate_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos matched by each action term in the topic filter."""
    return gate.term_match_stats(
        gate.match_video_terms(
            read(spark, data_dir, SILVER), read(spark, data_dir, CHANNELS)
        )
    )


def segment_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment-level country mentions for on-topic videos."""
    return coverage(spark, data_dir).mentions


def gold_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the number of segments mentioning each country, in descending order per domain."""
    mentions = write_and_read_back(
        GOLD_MENTIONS, mention_totals(coverage(spark, data_dir))
    )
    return mentions.select("dominio", "pais", "mencoes").orderBy(
        "dominio", F.desc("mencoes"), "pais"
    )


def gold_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the number of segments mentioning each country pair, in descending order per domain."""
    pairs = write_and_read_back(
        GOLD_COOCCURRENCE, cooccurrence(coverage(spark, data_dir))
    )
    return pairs.orderBy("dominio", F.desc("mencoes_juntos"), "pais_a", "pais_b")


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every Silver date to initially empty mention totals and return the daily deltas."""
    source = DataFolder(spark, data_dir)
    lake = create_empty_lake(spark)
    add_days(lake, source.read(SILVER), source.configuration())
    return lake.read(MENTION_CHANGES)


def lake_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Bronze, Silver and Gold from the archived caption files and return the Gold mentions."""
    source = DataFolder(spark, data_dir)
    lake = create_empty_lake(spark)
    rebuild_lake(lake, source.read(TRANSCRIPT_FILES), source.configuration())
    return lake.read(GOLD_MENTIONS)


def bloc_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bloc's mention count and percentage share of coverage."""
    views = coverage(spark, data_dir)
    return reports.bloc_mentions(mention_totals(views), views.countries)


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled, sorted mention counts for the world map and bar chart."""
    views = coverage(spark, data_dir)
    return reports.country_ranking(mention_totals(views), views.countries)


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent country pairs per domain."""
    views = coverage(spark, data_dir)
    return reports.top_pairs(cooccurrence(views), views.countries)
