"""Co-occurrence of country mentions with action terms and other context words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.text import words_of
from airtime.operators.phrases import match_phrases
from airtime.operators.ranking import top_per_group
from airtime.plans.channels import prepare_term_lookup, with_terms
from airtime.plans.coverage import (
    PAIR_KEY,
    Coverage,
    match_countries,
    match_country_pairs,
)
from airtime.settings import DEFAULT_ACTION_TERMS
from airtime.sources.scratch import materialize

CONTEXT_WORDS = 10
MIN_CONTEXT_SEGMENTS = 5


def _explode_with_total_row(values: Column) -> Column:
    """Explode an array with an extra null element per input row, so totals can be computed in the same pass."""
    return F.explode(F.array_append(values, F.lit(None).cast("string")))


def _term_counts(coverage: Coverage, mentions: DataFrame, keys: list[str]) -> DataFrame:
    """Count matched segments containing each term per domain and keys, with their share of the group's segments."""
    segments, terms = prepare_term_lookup(mentions, coverage.channels)
    matches = match_phrases(
        segments,
        "texto_limpo",
        terms.distinct(),
        "termo",
        scope="vocabulary",
        and_alone=True,
    )
    total_segments = F.max("segments").over(Window.partitionBy("dominio", *keys))
    return (
        with_terms(coverage.per_video(matches, *keys, "termo"), coverage.channels)
        .filter("termo IS NULL OR array_contains(terms, termo)")
        .groupBy("dominio", *keys, "termo")
        .agg(F.sum("mencoes").alias("segments"))
        .withColumn("share", F.col("segments") / total_segments)
        .filter(F.col("termo").isNotNull())
    )


def country_term_matrix(coverage: Coverage) -> DataFrame:
    """Count the segments in which each country and action term co-occur."""
    return _term_counts(coverage, coverage.named, ["pais"])


def pair_term_context(coverage: Coverage) -> DataFrame:
    """Count the segments in which each country pair and action term co-occur."""
    pairs = match_country_pairs(coverage.silver, coverage.countries).filter(
        F.col("pais_a") != F.col("pais_b")
    )
    return _term_counts(coverage, pairs, PAIR_KEY)


def pivot_term_matrix(
    matrix: DataFrame, terms: tuple[str, ...] = DEFAULT_ACTION_TERMS
) -> DataFrame:
    """Pivot the term matrix to one column per given term, summing the rest into ``other_terms``."""
    pivot_col = F.when(F.col("termo").isin(*terms), F.col("termo")).otherwise(
        "other_terms"
    )
    pivoted = (
        matrix.withColumn("termo", pivot_col)
        .groupBy("dominio", "pais")
        .pivot("termo", [*terms, "other_terms"])
    )
    return pivoted.sum("segments").fillna(0)


def dominant_term(matrix: DataFrame) -> DataFrame:
    """Return each country's most frequent term in the term matrix and its margin over the second-ranked term."""
    rank_window = Window.partitionBy("dominio", "pais").orderBy(
        F.desc("segments"), "termo"
    )
    margin = F.col("segments") - F.lead("segments", 1, 0).over(rank_window)
    return (
        matrix.withColumns(
            {"margin": margin, "position": F.row_number().over(rank_window)}
        )
        .filter(F.col("position") == 1)
        .select("dominio", "pais", "termo", "segments", "margin")
    )


def country_context_words(
    coverage: Coverage,
    limit: int = CONTEXT_WORDS,
    min_segments: int = MIN_CONTEXT_SEGMENTS,
) -> DataFrame:
    """Return the top context words for each country, with their lift.

    Words are ranked by the fraction of their segments that mention the country. Words in country names are excluded.
    """
    segments = coverage.segments.select("texto_limpo")

    def count_segments_by_word(df: DataFrame, *keys: str) -> DataFrame:
        word = _explode_with_total_row(F.array_distinct(words_of("texto_limpo")))
        return df.select(*keys, word.alias("word")).groupBy(*keys, "word").count()

    # As in a cube, a null country or word marks the total over that column, so one table holds all four counts.
    overall_counts = count_segments_by_word(segments).withColumn(
        "pais", F.lit(None).cast("string")
    )
    counts = materialize(
        count_segments_by_word(match_countries(segments, coverage.countries), "pais")
        .unionByName(overall_counts)
        .filter(F.col("count") >= min_segments)
        .withColumn(
            "rate", F.col("count") / F.max("count").over(Window.partitionBy("word"))
        )
        .filter(F.col("pais").isNotNull())
    )
    country_tokens = coverage.countries.select(
        F.explode(words_of("pais")).alias("word")
    )
    words = counts.filter(F.col("word").isNotNull()).join(
        country_tokens, "word", "left_anti"
    )
    base_rates = counts.filter(F.col("word").isNull()).select(
        "pais", F.col("rate").alias("base_rate")
    )
    lift = F.col("rate") / F.col("base_rate")
    return (
        top_per_group(words, ["pais"], [F.desc("rate"), F.desc("count"), "word"], limit)
        .join(base_rates, "pais")
        .select(
            "pais",
            "position",
            "word",
            F.col("count").alias("segments"),
            lift.alias("lift"),
        )
    )
