"""Derive each video's ingestion state from its discovery, success and failure events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null
from airtime.operators.joins import salted_join
from airtime.operators.ranking import first_per_group
from airtime.schemas import STATE

DISCOVERED = "DISCOVERED"
INGESTED = "INGESTED"
FAILED = "FAILED"
NO_CAPTION_ERROR = "sem legenda"
MAX_ERROR_CHARS = 300


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated state rows for the videos affected by ``changes``, which must already be deduplicated.

    Changes are ordered by ``changed_at``, then ``change_id``. No sequential replay is needed: a row depends only on its
    initial state, last outcome, last success and outcome count, all of which support partial aggregation.
    """
    changes = changes.withColumn("at", F.struct("changed_at", "change_id"))
    initial_state = _get_initial_state(state, changes)

    def get_success_field(field: str, fallback_col: str) -> Column:
        return F.when(
            F.col("success").isNotNull(), F.col(f"success.{field}")
        ).otherwise(F.col(fallback_col))

    error = F.when(F.col("last").isNull(), F.col("error")).when(
        F.col("last.kind") == FAILED, F.col("last.error")
    )
    updates = {
        "status": F.coalesce("last.kind", "status"),
        "content_hash": get_success_field("content_hash", "content_hash"),
        "transcript_len": get_success_field("transcript_len", "transcript_len"),
        "ingested_at": get_success_field("at.changed_at", "ingested_at"),
        "error": error,
        "attempts": F.coalesce(
            zero_if_null("attempts") + F.col("outcomes"), "attempts"
        ),
    }
    return STATE.conform(
        initial_state.join(
            _aggregate_outcomes(changes, initial_state), "video_id", "left"
        ).withColumns(updates)
    )


def _get_initial_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each affected video's stored state row, falling back to its first discovery with a channel and domain."""
    stored = state.join(changes.select("video_id").distinct(), "video_id", "left_semi")
    discovered = (
        changes.filter(F.col("kind") == DISCOVERED)
        .dropna(subset=["channel_id", "dominio"])
        .select(
            "video_id",
            "channel_id",
            "dominio",
            "published_at",
            "title",
            F.col("kind").alias("status"),
            F.col("changed_at").alias("discovered_at"),
            F.lit(0).alias("transcript_len"),
            F.lit(0).alias("attempts"),
            F.col("at").alias("opened_at"),
        )
    )
    candidates = stored.unionByName(discovered, allowMissingColumns=True)
    return first_per_group(candidates, ["video_id"], [F.asc_nulls_first("opened_at")])


def _aggregate_outcomes(changes: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Aggregate successes and failures per video, ignoring any that precede the creation of its state row."""
    outcomes = changes.filter(F.col("kind").isin(INGESTED, FAILED))
    error = F.substring("error", 1, MAX_ERROR_CHARS).alias("error")
    success = F.when(
        F.col("kind") == INGESTED, F.struct("at", "content_hash", "transcript_len")
    )
    return (
        salted_join(
            outcomes,
            initial_state.select("video_id", "opened_at"),
            ["video_id"],
            F.col("at"),
        )
        .filter(F.col("opened_at").isNull() | (F.col("at") > F.col("opened_at")))
        .groupBy("video_id")
        .agg(
            F.count("*").alias("outcomes"),
            F.max(F.struct("at", "kind", error)).alias("last"),
            F.max(success).alias("success"),
        )
    )
