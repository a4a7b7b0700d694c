"""Approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession
from airtime.plans import agendas, estimates
from airtime.queries.support import coverage, create_seeded_lake
from airtime.schemas import SILVER, STATE, WEEKLY_REACH
from airtime.sources.tables import DataFolder


def approx_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-video exposure time for each country."""
    return estimates.exposure_quantiles(coverage(spark, data_dir).video_mentions)


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams in on-topic videos, which may reveal unmonitored names."""
    coverage_data = coverage(spark, data_dir)
    return estimates.find_frequent_phrases(
        coverage_data.segments, coverage_data.countries
    )


def similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each channel, find the five channels with the most similar country coverage profiles."""
    return agendas.find_similar_channels(
        agendas.channel_agendas(coverage(spark, data_dir).video_mentions)
    )
