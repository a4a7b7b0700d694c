"""Strict parsing of the landed caption archive. Malformed files are rejected without failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.json import is_string_or_missing, with_parsed_json
from airtime.functions.numbers import zero_if_null
from airtime.functions.times import utc_day

# Read leaf fields as variants, because Spark would silently coerce a number or an object to a string.
_DOCUMENT_SCHEMA = (
    "video_id: variant, channel_id: variant, lang: variant, "
    "segments: array<struct<text: variant, start: variant, duration: variant>>"
)


def _is_number(value: Column) -> Column:
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return value.isNull() | type_name.isin("DECIMAL", "BIGINT", "DOUBLE", "VOID")


def _has_valid_types(segment: Column) -> Column:
    return (
        is_string_or_missing(segment["text"])
        & _is_number(segment["start"])
        & _is_number(segment["duration"])
    )


def _cast_segment(segment: Column) -> Column:
    types = {"text": "string", "start": "double", "duration": "double"}
    return F.struct(
        *(
            segment[name].cast(data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per file: the typed document if valid, otherwise the raw ``body`` and a rejection ``reason``."""
    document = F.col("document")
    video_id = document["video_id"]
    segments = document["segments"]
    checks = {
        "not one JSON object": document.isNotNull(),
        "no video_id": is_string_or_missing(video_id)
        & (video_id.try_cast("string") != ""),
        "segments is not a list of objects": F.forall(
            segments, lambda segment: segment.isNotNull()
        ),
        "mistyped channel_id or lang": is_string_or_missing(document["channel_id"])
        & is_string_or_missing(document["lang"]),
        "mistyped segment": F.forall(segments, _has_valid_types),
        "unreadable value": F.col("readable"),
    }
    reason = F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), message)
            for message, condition in checks.items()
        )
    )
    is_valid = F.col("reason").isNull()
    return (
        with_parsed_json(files, "body", _DOCUMENT_SCHEMA)
        .withColumn("reason", reason)
        .select(
            "file_id",
            "landed_at",
            utc_day("landed_at").alias("dt"),
            "reason",
            F.when(~is_valid, F.col("body")).alias("body"),
            *(
                F.when(is_valid, document[name].cast("string")).alias(name)
                for name in ("video_id", "channel_id", "lang")
            ),
            F.when(is_valid, F.transform(segments, _cast_segment)).alias("segments"),
        )
    )


def to_captures(bronze_files: DataFrame) -> DataFrame:
    """Convert loaded files to the captures schema so they can feed Silver."""
    return bronze_files.withColumnsRenamed(
        {"file_id": "capture_id", "landed_at": "fetched_at"}
    ).drop("dt")


def build_load_report(bronze_files: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return one row per file with its load status and, if loaded, its segment count, text length and duration."""
    seconds = F.aggregate(
        "segments.duration",
        F.lit(0.0),
        lambda acc, duration: acc + zero_if_null(duration),
    )
    loaded = bronze_files.select(
        "file_id",
        "dt",
        F.lit("loaded").alias("status"),
        "video_id",
        "channel_id",
        "lang",
        F.size("segments.text").alias("n_segments"),
        F.length(F.concat_ws("", "segments.text")).cast("bigint").alias("text_chars"),
        seconds.alias("seconds"),
    )
    rejected = rejected_files.select(
        "file_id", utc_day("landed_at").alias("dt"), F.lit("rejected").alias("status")
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)
