"""Flatten the platform's nested API responses (upload-list pages and video resources) into typed rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null, parse_count
from airtime.functions.times import parse_instant
from airtime.operators.ranking import first_per_group

POLL_KEY = ["channel_id", "polled_at"]
PAGE_KEY = [*POLL_KEY, "page_no"]
MAX_DESCRIPTION_CHARS = 500


def _entry_fields() -> list[Column]:
    return [
        F.col("entry.content_details.video_id").alias("video_id"),
        parse_instant(F.col("entry.snippet.published_at")).alias("published_at"),
    ]


def feed_entries(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and return one row per entry, with its zero-based ``position`` within the poll."""
    preceding_pages = (
        Window.partitionBy(*POLL_KEY)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zero_if_null(F.sum(F.array_size("entries")).over(preceding_pages))
    position = (F.col("offset") + F.col("index")).cast("int")
    return (
        pages.dropDuplicates(PAGE_KEY)
        .withColumn("offset", offset)
        .select(*PAGE_KEY, "offset", F.posexplode("entries").alias("index", "entry"))
        .select(*POLL_KEY, position.alias("position"), "page_no", *_entry_fields())
    )


def explode_video_listings(pages: DataFrame) -> DataFrame:
    """Return one row per video listing, including duplicates. Requires no shuffle and supports streaming input."""
    return (
        pages.select(*POLL_KEY, F.explode("entries").alias("entry"))
        .select(*POLL_KEY, *_entry_fields())
        .filter(F.col("video_id").isNotNull())
    )


def get_latest_polls(pages: DataFrame) -> DataFrame:
    """Return the pages of each channel's latest poll, keeping duplicates. Older polls are dropped before the shuffle."""
    return first_per_group(pages, ["channel_id"], [F.desc("polled_at")], with_ties=True)


def video_metadata(resources: DataFrame) -> DataFrame:
    """Flatten each video's latest API response into one row, with defaults for missing fields."""

    def string_or_default(field: str, default: str = "") -> Column:
        return F.coalesce(field, F.lit(default))

    flattened = resources.select(
        "video_id",
        "channel_id",
        string_or_default("snippet.title").alias("title"),
        F.substring(
            string_or_default("snippet.description"), 1, MAX_DESCRIPTION_CHARS
        ).alias("description"),
        parse_instant(F.col("snippet.published_at")).alias("published_at"),
        string_or_default("content_details.duration").alias("duration_iso"),
        *(
            parse_count(F.col("statistics")[name]).alias(name)
            for name in ("view_count", "like_count", "comment_count")
        ),
        F.concat_ws(",", "snippet.tags").alias("tags"),
        string_or_default("snippet.category_id").alias("category_id"),
        string_or_default("snippet.default_audio_language").alias(
            "default_audio_language"
        ),
        string_or_default("snippet.live_broadcast_content", "none").alias(
            "live_broadcast_content"
        ),
        "fetched_at",
    )
    return first_per_group(flattened, ["video_id"], [F.desc("fetched_at")]).drop(
        "fetched_at"
    )
