"""Content hashing and Silver data contract validation for raw caption segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions.text import clean_words

HASH_DIGITS = 16


def content_hash(segments: Column) -> Column:
    """Hash a caption track's raw text, ignoring timing. Return null if any segment's text is null."""
    texts = segments.getField("text")
    digest = F.substring(F.sha2(F.array_join(texts, " "), 256), 1, HASH_DIGITS)
    return F.when(F.forall(texts, lambda text: text.isNotNull()), digest)


def breached_fields(segment: Column) -> Column:
    """Return the names of the segment's fields that violate the Silver contract, or null if it is valid.

    Timing is only validated for segments with words, since the others never reach Silver. That word check only
    cleans the text when the start or duration is invalid.
    """
    text = segment["text"]
    start = segment["start"]
    duration = segment["duration"]
    bad_start = start.isNull() | F.isnan(start) | (start < 0)
    bad_duration = duration.isNull() | F.isnan(duration) | (duration <= 0)
    bad_time_fields = F.array_compact(
        F.array(F.when(bad_start, "start"), F.when(bad_duration, "duration"))
    )
    has_words = F.size(clean_words(text)) > 0
    return F.when(text.isNull(), F.array(F.lit("text"))).when(
        (bad_start | bad_duration) & has_words, bad_time_fields
    )


def first_breach(segments: Column) -> Column:
    """Return an error message for a track's first Silver contract violation, or null if the track is valid."""
    messages = F.transform(
        segments,
        lambda segment, index: F.concat(
            F.lit("contract check on "),
            breached_fields(segment)[0],
            F.lit(": segment "),
            index.cast("string"),
        ),
    )
    return F.get(F.array_compact(messages), 0)
