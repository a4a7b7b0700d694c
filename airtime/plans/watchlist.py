"""Match large user-supplied watchlists and find monitored names that cannot match cleaned text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.functions.text import clean_text
from airtime.operators.phrases import match_phrases
from airtime.plans.coverage import Coverage


def phrase_totals(coverage: Coverage, phrases: DataFrame) -> DataFrame:
    """Aggregate ``mencoes``, ``videos`` and ``minutes`` across all domains for each distinct matched ``phrase``."""
    matched = match_phrases(
        coverage.silver, "texto_limpo", phrases.select("phrase").distinct(), "phrase"
    )
    return (
        coverage.per_video(matched, "phrase")
        .groupBy("phrase")
        .agg(
            F.sum("mencoes").alias("mencoes"),
            F.count("*").alias("videos"),
            (F.sum("seconds") / 60).alias("minutes"),
        )
    )


def watchlist_mentions(coverage: Coverage, watch_phrases: DataFrame) -> DataFrame:
    """Return mention metrics for every watchlist phrase that is non-empty after cleaning."""
    cleaned = watch_phrases.withColumn("phrase", clean_text(F.col("phrase"))).filter(
        F.col("phrase") != ""
    )
    return (
        cleaned.join(phrase_totals(coverage, cleaned), "phrase", "left")
        .select(
            "phrase_id",
            F.col("phrase").alias("cleaned"),
            "mencoes",
            "videos",
            "minutes",
        )
        .fillna(0)
    )


def audit_lexicon(coverage: Coverage) -> DataFrame:
    """Compare each monitored name's mention count as written with its count after the same cleaning as the captions."""
    spellings = coverage.countries.select(
        "pais", clean_text(F.col("pais")).alias("cleaned")
    ).withColumn("phrase", F.explode(F.array_distinct(F.array("pais", "cleaned"))))

    def sum_mentions(spelling_col: str):
        return total(F.when(F.col("phrase") == F.col(spelling_col), F.col("mencoes")))

    is_matchable = (F.col("cleaned") == F.col("pais")) & (F.col("cleaned") != "")
    return (
        spellings.join(phrase_totals(coverage, spellings), "phrase", "left")
        .groupBy("pais", "cleaned", is_matchable.alias("matchable"))
        .agg(
            sum_mentions("pais").alias("mencoes"),
            sum_mentions("cleaned").alias("mencoes_cleaned"),
        )
    )
