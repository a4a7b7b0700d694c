"""Rebuild lost control tables from the data remaining in the lake and the landing zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.times import utc_midnight
from airtime.plans.captions import clean_and_validate, select_preferred_captures, usable
from airtime.plans.copies import COPY_KEY, keep_latest_copy
from airtime.plans.state import INGESTED
from airtime.schemas import STATE, WATERMARKS
from airtime.settings import DEFAULT_SETTINGS, Settings

_FINGERPRINT_PARTS = ("low", "high")


def recover_state(
    silver: DataFrame,
    metadata: DataFrame,
    captures: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the state row of each video in Silver, counting one attempt per copy.

    The content hash is computed from raw text, which Silver does not retain. It is recovered from the preferred valid
    capture whose cleaned text matches the current copy; if none matches, the video's next capture is re-ingested. Both
    join sides are reduced to a 128-bit fingerprint during their scans to avoid shuffling text.
    """
    fingerprint_aggs = (
        F.bit_xor(
            _segment_fingerprint(part, F.col("ordem"), F.col("texto_limpo"))
        ).alias(part)
        for part in _FINGERPRINT_PARTS
    )
    copies = silver.groupBy(*COPY_KEY, "channel_id").agg(
        F.count("*").alias("transcript_len"), *fingerprint_aggs
    )
    history_exprs = (
        "count(*) OVER (PARTITION BY video_id) AS attempts",
        "min(dt) OVER (PARTITION BY video_id) AS first_day",
    )
    latest_copies = keep_latest_copy(copies.selectExpr("*", *history_exprs))
    valid_captures = clean_and_validate(usable(captures, settings)).filter(
        "rejection IS NULL"
    )
    tracks = valid_captures.withColumns(
        {part: _track_fingerprint(part) for part in _FINGERPRINT_PARTS}
    ).drop("segments")
    join_keys = ["video_id", "transcript_len", *_FINGERPRINT_PARTS]
    hashes = select_preferred_captures(
        tracks.join(latest_copies.select(*join_keys), join_keys), settings
    ).select("video_id", "content_hash")
    status_columns = {"status": F.lit(INGESTED), "error": F.lit(None)}
    return STATE.conform(
        latest_copies.join(hashes, "video_id", "left")
        .join(metadata.select("video_id", "published_at", "title"), "video_id", "left")
        .withColumns(
            status_columns
            | {
                "discovered_at": utc_midnight("first_day"),
                "ingested_at": utc_midnight("dt"),
            }
        )
    )


def recover_watermarks(state: DataFrame) -> DataFrame:
    """Rebuild the channel watermarks that ingesting the videos in the recovered state would have produced."""
    return WATERMARKS.conform(
        state.groupBy("channel_id").agg(
            F.max("published_at").alias("last_published_at"),
            F.max("ingested_at").alias("last_run_at"),
            F.sum("attempts").alias("videos_total"),
        )
    )


def _segment_fingerprint(part: str, position: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(part), position.cast("bigint"), text)


def _track_fingerprint(part: str) -> Column:
    segment_hashes = F.transform(
        "segments.texto_limpo",
        lambda text, i: F.when(
            text != "", _segment_fingerprint(part, i, text)
        ).otherwise(0),
    )
    return F.aggregate(
        segment_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
