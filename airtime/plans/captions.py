"""Select the preferred raw capture for each video, clean and validate it, and detect content changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.segments import breached_fields, content_hash, first_breach
from airtime.functions.text import clean_text, clean_words
from airtime.functions.times import HOUR, time_bucket
from airtime.operators.ranking import first_per_group
from airtime.operators.sequences import with_preceding_aggregate
from airtime.plans.state import INGESTED
from airtime.settings import DEFAULT_SETTINGS, Settings
from airtime.sources.scratch import materialize


class Outcome:
    """Possible ingestion outcomes for a video."""

    NO_CAPTION = "no_caption"
    UNCHANGED = "unchanged"
    REJECTED = "rejected"
    INGESTED = "ingested"


def is_configured_language(settings: Settings = DEFAULT_SETTINGS) -> Column:
    return F.col("lang").isin(*settings.languages)


def usable(captures: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Filter to captures in a configured language with at least one segment."""
    return captures.filter(is_configured_language(settings) & (F.size("segments") > 0))


def select_preferred_captures(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select one of the usable captures per video, by language priority, then latest fetch, then highest ID."""
    language_rank = F.array_position(F.lit(list(settings.languages)), F.col("lang"))
    return first_per_group(
        captures,
        ["video_id"],
        [language_rank, F.desc("fetched_at"), F.desc("capture_id")],
    )


def clean_and_validate(captures: DataFrame) -> DataFrame:
    """Add ``texto_limpo`` to each segment, and the track's ``content_hash``, ``rejection`` and ``transcript_len``.

    Each track is validated within a single row, so rejecting an entire video requires no shuffle.
    """
    segments = F.col("segments")
    cleaned = F.transform(
        segments,
        lambda segment: segment.withField("texto_limpo", clean_text(segment["text"])),
    )
    return captures.withColumns(
        {
            "content_hash": content_hash(segments),
            "rejection": first_breach(segments),
            "segments": cleaned,
        }
    ).withColumn(
        "transcript_len",
        F.size(F.filter(segments, lambda segment: segment["texto_limpo"] != "")),
    )


def select_caption_tracks(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each video's preferred capture, cleaned and validated."""
    return clean_and_validate(
        select_preferred_captures(usable(captures, settings), settings)
    )


def summarize_tracks(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the same tracks as ``select_caption_tracks``, with ``n_segments`` in place of the segments.

    Cleaning and validation run in the scan stage, so no text is shuffled.
    """
    validated = clean_and_validate(
        usable(captures, settings).withColumn("n_segments", F.size("segments"))
    )
    return select_preferred_captures(validated.drop("segments"), settings)


def summarize_caption_selection(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each video's capture count and its selected capture, if any is usable."""
    selected = summarize_tracks(captures, settings).select(
        "video_id", "capture_id", "lang", "fetched_at", "n_segments"
    )
    capture_counts = captures.groupBy("video_id").agg(
        F.count_distinct("capture_id").alias("captures")
    )
    return capture_counts.join(selected, "video_id", "left")


def with_outcome(tracks: DataFrame, state: DataFrame) -> DataFrame:
    """Add each track's ``outcome``. Text that is already ingested is skipped, even if its new timing is invalid."""
    ingested = state.filter(F.col("status") == INGESTED).select(
        "video_id", F.col("content_hash").alias("stored_hash")
    )
    outcome = (
        F.when(F.col("content_hash") == F.col("stored_hash"), Outcome.UNCHANGED)
        .when(F.col("rejection").isNotNull(), Outcome.REJECTED)
        .otherwise(Outcome.INGESTED)
    )
    return tracks.join(ingested, "video_id", "left").select(
        *tracks.columns, outcome.alias("outcome")
    )


def join_track_outcomes(videos: DataFrame, tracks_with_outcome: DataFrame) -> DataFrame:
    """Left join the results of ``with_outcome`` by video. Videos without a track default to ``NO_CAPTION``."""
    outcomes = tracks_with_outcome.select(
        "video_id", "content_hash", "outcome", "transcript_len", "rejection"
    )
    return videos.join(outcomes, "video_id", "left").fillna(
        {"outcome": Outcome.NO_CAPTION}
    )


def caption_outcomes(
    captures: DataFrame, state: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each captured video would be ingested, be skipped as unchanged, or fail."""
    tracks_with_outcome = with_outcome(summarize_tracks(captures, settings), state)
    transcript_len = F.when(
        F.col("outcome") == Outcome.INGESTED, F.col("transcript_len")
    )
    return join_track_outcomes(
        captures.select("video_id").distinct(), tracks_with_outcome
    ).select(
        "video_id", "content_hash", "outcome", transcript_len.alias("transcript_len")
    )


def clean_segments(captures: DataFrame) -> DataFrame:
    """Deduplicate captures and return the cleaned text and word count of each segment."""
    return (
        captures.select("capture_id", F.col("segments.text").alias("texts"))
        .dropDuplicates(["capture_id"])
        .select("capture_id", F.posexplode("texts").alias("ordem", "text"))
        .select(
            "capture_id",
            F.col("ordem").cast("bigint"),
            clean_words(F.col("text")).alias("words"),
        )
        .withColumns(
            {"texto_limpo": F.array_join("words", " "), "n_palavras": F.size("words")}
        )
        .drop("words")
    )


def find_contract_violations(captures: DataFrame) -> DataFrame:
    """Return all Silver data contract violations. Deduplication runs last, when few rows remain."""
    return (
        captures.select(
            "capture_id", "video_id", F.posexplode("segments").alias("ordem", "segment")
        )
        .withColumn("field", F.explode(breached_fields(F.col("segment"))))
        .select("capture_id", F.col("ordem").cast("bigint"), "field", "video_id")
        .distinct()
    )


def caption_versions(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history of each track's text: one row per run of consecutive captures with the same hash."""
    track_key = ["video_id", "lang"]
    order_by = ["fetched_at", "capture_id"]
    hour = time_bucket("fetched_at", HOUR)
    hashed = usable(captures, settings).select(
        *track_key, *order_by, content_hash(F.col("segments")).alias("content_hash")
    )
    deduped = materialize(hashed.distinct()).dropna()

    lagged = with_preceding_aggregate(
        deduped,
        track_key,
        order_by,
        hour,
        "max",
        F.struct(*order_by, "content_hash"),
        "previous",
    )
    is_new_version = ~F.col("previous.content_hash").eqNullSafe(F.col("content_hash"))
    flagged = lagged.withColumn("opens", is_new_version.cast("int")).drop("previous")
    versioned = with_preceding_aggregate(
        flagged, track_key, order_by, hour, "sum", F.col("opens"), "versions_before"
    )

    # A capture that starts a new version also sets valid_to on the previous version.
    capture_version = F.col("versions_before") + F.col("opens")
    is_capture_version = F.col("version") == capture_version
    return (
        versioned.withColumn(
            "version",
            F.explode(
                F.sequence(F.greatest("versions_before", F.lit(1)), capture_version)
            ),
        )
        .groupBy(*track_key, F.col("version").cast("int").alias("version"))
        .agg(
            F.max(F.when(is_capture_version, F.col("content_hash"))).alias(
                "content_hash"
            ),
            F.count_if(is_capture_version).alias("captures"),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~is_capture_version, F.col("fetched_at"))).alias("valid_to"),
        )
    )
