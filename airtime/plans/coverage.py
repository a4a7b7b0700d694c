"""Country mentions in on-topic segments and videos, the base facts for all Gold metrics."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.times import start_of_week, utc_day
from airtime.operators.phrases import match_phrases
from airtime.plans.copies import get_copy_key, join_copies
from airtime.plans.gate import match_video_terms
from airtime.sources.scratch import Materializer, materialize

PAIR_KEY = ["pais_a", "pais_b"]


def match_countries(
    segments: DataFrame, countries: DataFrame, output_col: str = "pais"
) -> DataFrame:
    """Return one row per segment and mentioned country."""
    return match_phrases(
        segments,
        "texto_limpo",
        countries.select(F.col("pais").alias(output_col)),
        output_col,
    )


def match_country_pairs(segments: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per segment and pair of mentioned countries, with ``pais_a <= pais_b``.

    A self-pair represents a single-country mention, so one pass yields both mention and co-occurrence counts.
    Segments that mention a country are matched again in the same stage, which avoids a self-join and a shuffle.
    The fixed country list bounds the number of pairs per segment.
    """
    pairs = match_countries(
        match_countries(segments, countries, "pais_a"), countries, "pais_b"
    )
    return pairs.filter(F.col("pais_a") <= F.col("pais_b"))


def aggregate_mentions(matches: DataFrame, *keys: str) -> DataFrame:
    """Aggregate matched segments to a count (``mencoes``) and total duration (``seconds``) per copy and keys."""
    return matches.groupBy(*get_copy_key(matches), "channel_id", *keys).agg(
        F.count("*").alias("mencoes"), F.sum("duration").alias("seconds")
    )


def with_publication_date(df: DataFrame, state: DataFrame) -> DataFrame:
    """Add each video's ``published_at`` with its UTC ``day`` and ``week``. Videos without one are dropped."""
    day = utc_day("published_at")
    dates = state.filter(F.col("published_at").isNotNull()).select(
        "video_id", "published_at", day.alias("day"), start_of_week(day).alias("week")
    )
    return df.join(dates, "video_id")


class Coverage:
    """Views of Silver restricted to the current copies of videos that pass the topic filter.

    The views match and aggregate in the scan stage, then apply the topic filter to the narrow result. This avoids
    shuffling caption text, and a very large video or channel is partially aggregated by every task that reads it.
    """

    def __init__(
        self,
        silver: DataFrame,
        channels: DataFrame,
        countries: DataFrame,
        topic_filter: DataFrame | None = None,
    ):
        self.silver = silver
        self.channels = channels
        self.countries = countries
        self.gate = (
            match_video_terms(silver, channels)
            if topic_filter is None
            else topic_filter
        )

    def with_stored_gate(self, materializer: Materializer = materialize) -> "Coverage":
        """Return a ``Coverage`` with the topic filter materialized, for queries that read it more than once."""
        topic_filter = materializer(self.gate.drop("terms", "found"))
        return Coverage(self.silver, self.channels, self.countries, topic_filter)

    @cached_property
    def passing(self) -> DataFrame:
        """Topic filter results for the on-topic videos."""
        return self.gate.filter("passes")

    def on_topic(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose copy passes the topic filter.

        Uses an inner join on a unique key because Spark would push a semi-join below the matching, onto the text.
        """
        copy_key = get_copy_key(self.silver)
        return df.join(self.passing.select(*copy_key), copy_key)

    def per_video(self, matches: DataFrame, *keys: str) -> DataFrame:
        """Aggregate matched segments to ``mencoes`` and ``seconds`` per on-topic video and keys."""
        return self.on_topic(aggregate_mentions(matches, *keys))

    @cached_property
    def named(self) -> DataFrame:
        """One row per Silver segment and mentioned country, before the topic filter is applied."""
        return match_countries(self.silver, self.countries)

    @cached_property
    def segments(self) -> DataFrame:
        """Full on-topic segments. Eagerly materializes the passing keys to broadcast them if small, avoiding a shuffle."""
        return join_copies(
            self.silver,
            materialize(self.passing.select(*get_copy_key(self.silver))),
            "inner",
        )

    @cached_property
    def mentions(self) -> DataFrame:
        """One row per on-topic segment and mentioned country."""
        columns = (
            "video_id",
            "ordem",
            "pais",
            "dominio",
            "channel_id",
            "start",
            "duration",
        )
        return self.on_topic(self.named).select(*columns)

    @cached_property
    def video_mentions(self) -> DataFrame:
        """``mencoes`` and ``seconds`` per on-topic video and country."""
        return self.per_video(self.named, "pais")

    @cached_property
    def video_pairs(self) -> DataFrame:
        """``mencoes`` and ``seconds`` per on-topic video and pair from ``match_country_pairs``."""
        return self.per_video(
            match_country_pairs(self.silver, self.countries), *PAIR_KEY
        )
