"""Analytical queries on mentions: exposure, context, trends and supporting evidence."""

from pyspark.sql import DataFrame, SparkSession

from airtime.plans import context, exposure, gold, passages, trends, watchlist
from airtime.plans.feeds import video_metadata
from airtime.queries.support import coverage, read
from airtime.schemas import STATE, VIDEO_RESOURCES, WATCH_PHRASES


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metric: each country's minutes of exposure and share of voice."""
    return exposure.share_of_voice(gold.mention_totals(coverage(spark, data_dir)))


def bloc_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes of exposure and share of voice per bloc."""
    return exposure.bloc_share_of_voice(coverage(spark, data_dir))


def nation_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share of voice after merging each country's aliases, such as its abbreviation."""
    return exposure.nation_share_of_voice(coverage(spark, data_dir))


def audience_weighted_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's minutes of exposure, weighted by views."""
    metadata = video_metadata(read(spark, data_dir, VIDEO_RESOURCES))
    return exposure.audience_weighted_exposure(coverage(spark, data_dir), metadata)


def channel_country_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each channel's country coverage relative to its domain."""
    return exposure.channel_country_lift(coverage(spark, data_dir))


def title_mention_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each country's coverage would be missed by matching titles alone."""
    return exposure.title_mention_agreement(
        coverage(spark, data_dir), read(spark, data_dir, STATE)
    )


def country_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment-level co-occurrence matrix of countries and action terms."""
    return context.country_term_matrix(coverage(spark, data_dir))


def country_term_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the term matrix to one column per default action term, for a heat map."""
    return context.pivot_term_matrix(country_term_matrix(spark, data_dir))


def dominant_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action term most associated with each country."""
    return context.dominant_term(country_term_matrix(spark, data_dir))


def pair_term_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action terms that co-occur with each country pair."""
    return context.pair_term_context(coverage(spark, data_dir))


def country_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words most characteristic of the segments that mention each country."""
    return context.country_context_words(coverage(spark, data_dir))


def closest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, return the country it co-occurs with most often."""
    return gold.closest_country(gold.cooccurrence(coverage(spark, data_dir)))


def pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association strength of each country pair, adjusted for individual mention frequencies."""
    return gold.pair_association(coverage(spark, data_dir))


def daily_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure and share of voice per day and over the trailing week."""
    return trends.daily_share_of_voice(
        coverage(spark, data_dir), read(spark, data_dir, STATE)
    )


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a country's mentions spike above its daily average over the prior seven days."""
    return trends.detect_mention_spikes(
        coverage(spark, data_dir), read(spark, data_dir, STATE)
    )


def weekly_narrative_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most mentioned bloc for each week."""
    return trends.weekly_top_bloc(
        coverage(spark, data_dir), read(spark, data_dir, STATE)
    )


def emerging_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country pairs with a sudden increase in co-occurrence."""
    return trends.detect_emerging_pairs(
        coverage(spark, data_dir), read(spark, data_dir, STATE)
    )


def coverage_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge nearby mentions into passages per video and country."""
    return passages.coverage_passages(coverage(spark, data_dir).mentions)


def nearby_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries mentioned within 30 seconds of each other."""
    return passages.nearby_cooccurrence(coverage(spark, data_dir).mentions)


def country_clippings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five videos by mentions per country and week, each with an excerpt."""
    return passages.country_excerpts(
        coverage(spark, data_dir), read(spark, data_dir, STATE)
    )


def watchlist_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mentions and exposure for every phrase on the analysts' watchlist."""
    return watchlist.watchlist_mentions(
        coverage(spark, data_dir), read(spark, data_dir, WATCH_PHRASES)
    )


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monitored names cannot match cleaned text and the mentions missed as a result."""
    return watchlist.audit_lexicon(coverage(spark, data_dir))
