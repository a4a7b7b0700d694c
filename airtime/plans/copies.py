"""Deduplicate video copies in Silver. Re-ingesting a video on a later day leaves its older copies in place."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.joins import is_small, salted_join
from airtime.operators.ranking import first_per_group
from airtime.schemas import WRITE_NUMBER_COLUMN
from airtime.sources.scratch import Materializer, materialize

COPY_KEY = ["video_id", "dominio", "dt"]
_SEGMENTS_PER_SALT = 1024


def get_copy_key(silver: DataFrame) -> list[str]:
    """Return the key columns of a copy, including the write number if superseded rows are still present."""
    return (
        [*COPY_KEY, WRITE_NUMBER_COLUMN]
        if WRITE_NUMBER_COLUMN in silver.columns
        else COPY_KEY
    )


def _latest_first_order() -> list[Column]:
    return [F.desc("dt"), F.desc("dominio")]


def keep_latest_copy(summaries: DataFrame) -> DataFrame:
    """Keep the summary rows of each video's latest copy, ranked by date and then domain, both descending."""
    return first_per_group(
        summaries, ["video_id"], _latest_first_order(), with_ties=True
    )


def join_copies(segments: DataFrame, copy_keys: DataFrame, how: str) -> DataFrame:
    """Join segments to copy keys. If the keys are too large to broadcast, salt the join to split up long videos."""
    if is_small(copy_keys):
        return segments.join(F.broadcast(copy_keys), copy_keys.columns, how)
    return salted_join(
        segments,
        copy_keys,
        copy_keys.columns,
        F.expr(f"ordem div {_SEGMENTS_PER_SALT}"),
        how,
    )


def get_current_segments(
    silver: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return all rows of each video's current copy.

    Copies are ranked on their keys alone. The outdated keys, a small minority, are materialized so their size
    is known. If they are small enough to broadcast, their rows are dropped in the scan stage.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("video_id").orderBy(*_latest_first_order())
    )
    outdated_keys = (
        silver.select(*COPY_KEY)
        .distinct()
        .withColumn("age", recency_rank)
        .filter(F.col("age") > 1)
    )
    return join_copies(
        silver, materializer(outdated_keys.drop("age")), "left_anti"
    ).select(*silver.columns)
