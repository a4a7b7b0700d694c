"""Queries that train models on the lake. Predictive models are evaluated on an out-of-time holdout."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airtime.models import clusters, forecast, terms, themes, video_scores
from airtime.plans.agendas import channel_agendas
from airtime.plans.copies import get_current_segments
from airtime.plans.feeds import video_metadata
from airtime.plans.gate import match_video_terms
from airtime.queries.support import REPORT_TIME, TRAINING_END, coverage, read
from airtime.schemas import CHANNELS, COUNTRIES, SILVER, STATE, VIDEO_RESOURCES
from airtime.sources.scratch import ScratchDir


def gate_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each holdout video is on topic, using only its metadata."""
    labels = match_video_terms(
        read(spark, data_dir, SILVER), read(spark, data_dir, CHANNELS)
    )
    metadata = video_metadata(read(spark, data_dir, VIDEO_RESOURCES))
    path = model_path or ScratchDir(spark).new_path()
    return video_scores.backtest(metadata, labels, video_scores.ON_TOPIC, cutoff, path)


def caption_failure_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each holdout video has no captions, using only its metadata."""
    labels = video_scores.caption_labels(read(spark, data_dir, STATE))
    metadata = video_metadata(read(spark, data_dir, VIDEO_RESOURCES))
    path = model_path or ScratchDir(spark).new_path()
    return video_scores.backtest(
        metadata, labels, video_scores.NO_CAPTION, cutoff, path
    )


def channel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into six groups by similarity of country coverage."""
    views = coverage(spark, data_dir)
    return clusters.cluster_channels(
        channel_agendas(views.video_mentions), views.countries
    )


def mention_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return actual daily mentions and one-day-ahead forecasts per country, starting at the cutoff."""
    daily_mentions = forecast.daily_mentions(
        coverage(spark, data_dir).video_mentions, read(spark, data_dir, STATE)
    )
    return forecast.forecast_mentions(
        daily_mentions, cutoff.date(), as_of.date() - timedelta(days=1)
    )


def coverage_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from on-topic videos and return each country's coverage by topic."""
    views = coverage(spark, data_dir)
    return themes.compute_country_topics(views.segments, views.countries)


def action_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the words most similar in usage to each domain's action terms."""
    silver, channels, countries = (
        read(spark, data_dir, table) for table in (SILVER, CHANNELS, COUNTRIES)
    )
    return terms.suggest_terms(get_current_segments(silver), channels, countries)
