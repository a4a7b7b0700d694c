"""Read the raw platform API responses that collectors land as JSON Lines.

Collectors add ``channel_id``, ``polled_at`` and ``page_no`` to upload-list pages, and ``channel_id`` and
``fetched_at`` to video lists. All other tables are plain JSON Lines that match their declared schema.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.schemas import FEED_PAGES, VIDEO_RESOURCES, Table
from airtime.sources.tables import DataFolder

# API field names, in the same order as the target fields they map to.
_FEED_ENTRY_TYPE = "struct<contentDetails: struct<videoId: string>, snippet: struct<publishedAt: string>>"
_VIDEO_TYPE = """struct<
    id: string,
    snippet: struct<title: string, description: string, publishedAt: string, tags: array<string>, categoryId: string,
                    defaultAudioLanguage: string, liveBroadcastContent: string>,
    statistics: struct<viewCount: string, likeCount: string, commentCount: string>,
    contentDetails: struct<duration: string>
>"""
_RESPONSE_SCHEMAS = {
    FEED_PAGES.name: {
        "channel_id": "string",
        "polled_at": "timestamp",
        "page_no": "int",
        "items": f"array<{_FEED_ENTRY_TYPE}>",
    },
    VIDEO_RESOURCES.name: {
        "channel_id": "string",
        "fetched_at": "timestamp",
        "items": f"array<{_VIDEO_TYPE}>",
    },
}


@dataclass(frozen=True)
class ResponseFolder(DataFolder):
    """A data folder that normalizes raw API responses to the table schemas used by jobs and streams."""

    format: str = "json"

    def read(self, table: Table) -> DataFrame:
        return _normalize_responses(table, super().read(_to_landing_schema(table)))

    def stream(self, table: Table) -> DataFrame:
        return _normalize_responses(table, super().stream(_to_landing_schema(table)))


def _to_landing_schema(table: Table) -> Table:
    fields = _RESPONSE_SCHEMAS.get(table.name, table.fields)
    return replace(
        table,
        fields=fields,
        required=tuple(name for name in table.required if name in fields),
    )


def _normalize_responses(table: Table, df: DataFrame) -> DataFrame:
    if table is FEED_PAGES:
        return table.conform(df.withColumnRenamed("items", "entries"))
    if table is VIDEO_RESOURCES:
        videos_df = df.select("channel_id", "fetched_at", F.inline("items")).filter(
            F.col("id").isNotNull()
        )
        return table.conform(
            videos_df.withColumnsRenamed(
                {"id": "video_id", "contentDetails": "content_details"}
            )
        )
    return df
