"""Schemas for every table that Airtime reads or writes.

Business columns use the Portuguese names that analysts work with; see the README for a glossary.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition: name, column types, upsert key (``key``) and partition columns (``folders``).

    The ``required`` columns must be non-null in landed rows. A table with its own transaction ``log`` is committed
    independently of the rest of the lake, so its writer can run concurrently with other writers.
    """

    name: str
    fields: dict[str, str]
    key: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    log: str = ""

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.fields.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.fields.items()
            )
        )

    def of(self, spark: SparkSession, rows: list[dict]) -> DataFrame:
        """Create a small DataFrame from local rows, with a size known to the optimizer. Missing fields are null."""
        schema = StructType.fromDDL(self.ddl)
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, which the optimizer prunes from any plan."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.fields.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


RAW_SEGMENTS_TYPE = "array<struct<text: string, start: double, duration: double>>"
RUN_COUNTERS = ("descobertos", "ingeridos", "pulados", "falhas")
# Write sequence number, which distinguishes row versions stored under the same key.
WRITE_NUMBER_COLUMN = "_write"

# Configuration

CHANNELS = Table(
    "channels",
    {
        "channel_id": "string",
        "nome": "string",
        "dominio": "string",
        "intervalo_min": "int",
        "max_videos_por_ciclo": "int",
        "vocabulario": "array<string>",
        "ativo": "boolean",
    },
    required=("channel_id", "nome", "dominio"),
)
COUNTRIES = Table(
    "countries",
    {"pais": "string", "pais_ingles": "string", "pais_pt": "string", "bloco": "string"},
)
WATCH_PHRASES = Table("watch_phrases", {"phrase_id": "bigint", "phrase": "string"})

# Landing tables written by the collectors

FEED_PAGES = Table(
    "feed_pages",
    {
        "channel_id": "string",
        "polled_at": "timestamp",
        "page_no": "int",
        "entries": "array<struct<content_details: struct<video_id: string>, snippet: struct<published_at: string>>>",
    },
    required=("channel_id", "polled_at", "page_no"),
)
VIDEO_RESOURCES = Table(
    "video_resources",
    {
        "video_id": "string",
        "channel_id": "string",
        "fetched_at": "timestamp",
        "snippet": (
            "struct<title: string, description: string, published_at: string, tags: array<string>, "
            "category_id: string, default_audio_language: string, live_broadcast_content: string>"
        ),
        "statistics": "struct<view_count: string, like_count: string, comment_count: string>",
        "content_details": "struct<duration: string>",
    },
    required=("video_id", "channel_id", "fetched_at"),
)
TRANSCRIPTS = Table(
    "transcripts",
    {
        "capture_id": "bigint",
        "video_id": "string",
        "channel_id": "string",
        "fetched_at": "timestamp",
        "lang": "string",
        "error": "string",
        "segments": RAW_SEGMENTS_TYPE,
    },
    required=("capture_id", "video_id", "channel_id", "fetched_at"),
)
METADATA_REQUESTS = Table(
    "metadata_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "channel_id": "string",
        "error": "string",
        "videos": "array<struct<video_id: string, fetched_at: timestamp>>",
    },
    required=("request_id", "requested_at"),
)
TRANSCRIPT_FILES = Table(
    "transcript_files",
    {"file_id": "bigint", "landed_at": "timestamp", "body": "string"},
)
STATE_CHANGES = Table(
    "state_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "video_id": "string",
        "kind": "string",
        "channel_id": "string",
        "dominio": "string",
        "published_at": "timestamp",
        "title": "string",
        "content_hash": "string",
        "transcript_len": "int",
        "error": "string",
    },
    key=("change_id",),
    required=("change_id", "changed_at", "video_id", "kind"),
)

# Bronze

BRONZE_FILES = Table(
    "bronze_files",
    {
        "file_id": "bigint",
        "landed_at": "timestamp",
        "video_id": "string",
        "channel_id": "string",
        "lang": "string",
        "segments": RAW_SEGMENTS_TYPE,
        "dt": "date",
    },
    key=("file_id",),
    folders=("dt",),
)
BRONZE_CAPTURES = Table(
    "bronze_captures",
    {**TRANSCRIPTS.fields, "dt": "date"},
    key=("capture_id",),
    folders=("dt",),
)
REJECTED_FILES = Table(
    "rejected_files", {**TRANSCRIPT_FILES.fields, "reason": "string"}, key=("file_id",)
)
CHANGE_LOG = Table(
    "change_log",
    {**STATE_CHANGES.fields, "dt": "date"},
    key=("change_id",),
    folders=("dt",),
)
LANDED_TABLES = {
    table.name: Table(
        f"landed_{table.name}",
        {**table.fields, "digest": "string", "dt": "date"},
        ("digest",),
        ("dt",),
    )
    for table in (FEED_PAGES, VIDEO_RESOURCES, TRANSCRIPTS)
}
REJECTED_LINES = Table(
    "rejected_lines",
    {"source": "string", "file": "string", "line": "string", "reason": "string"},
)
IMPORT_LOG = Table(
    "import_log",
    {
        "source": "string",
        "dt": "date",
        **dict.fromkeys(
            ("lines", "malformed", "incomplete", "repeated", "loaded", "items"),
            "bigint",
        ),
    },
)

# Silver

SILVER = Table(
    "silver_segments",
    {
        "video_id": "string",
        "ordem": "bigint",
        "texto_limpo": "string",
        "start": "double",
        "duration": "double",
        "n_palavras": "int",
        "channel_id": "string",
        "dominio": "string",
        "dt": "date",
    },
    key=("video_id",),
    folders=("dominio", "dt"),
    required=(
        "video_id",
        "ordem",
        "texto_limpo",
        "start",
        "duration",
        "n_palavras",
        "channel_id",
        "dominio",
        "dt",
    ),
)
QUARANTINE = Table(
    "quarantine",
    {
        "video_id": "string",
        "ordem": "bigint",
        "capture_id": "bigint",
        "text": "string",
        "start": "double",
        "duration": "double",
        "motivo": "string",
    },
    key=("video_id",),
)
TRACK_LOG = Table(
    "track_log",
    {
        "video_id": "string",
        "capture_id": "bigint",
        "channel_id": "string",
        "lang": "string",
        "fetched_at": "timestamp",
        "content_hash": "string",
        "rejection": "string",
        "dt": "date",
    },
    key=("video_id",),
    folders=("dt",),
)

# Gold

GOLD_MENTIONS = Table(
    "gold_mentions",
    {
        "dominio": "string",
        "pais": "string",
        "mencoes": "bigint",
        "videos": "bigint",
        "minutes": "double",
    },
    key=("dominio",),
)
GOLD_COOCCURRENCE = Table(
    "gold_cooccurrence",
    {
        "dominio": "string",
        "pais_a": "string",
        "pais_b": "string",
        "mencoes_juntos": "bigint",
    },
    key=("dominio",),
)
GOLD_DOMAINS = Table(
    "gold_domains",
    {
        "dominio": "string",
        "videos": "bigint",
        "passing_videos": "bigint",
        "published_at": "timestamp",
        "version": "bigint",
    },
    key=("dominio",),
)
GOLD_LEDGER = Table(
    "gold_ledger",
    {
        "video_id": "string",
        "dominio": "string",
        "passes": "boolean",
        "pais_a": "string",
        "pais_b": "string",
        "mencoes": "bigint",
        "seconds": "double",
    },
    key=("video_id",),
)
MENTION_LEDGER = Table(
    "mention_ledger",
    {
        "video_id": "string",
        "dominio": "string",
        "dt": "date",
        "counts": "array<struct<pais: string, mencoes: bigint, seconds: double>>",
    },
    key=("video_id",),
    folders=("dt",),
    log="mentions",
)
MENTION_CHANGES = Table(
    "mention_changes",
    {
        "dt": "date",
        "dominio": "string",
        "pais": "string",
        "delta": "bigint",
        "mencoes": "bigint",
    },
    log="mentions",
)
MENTION_TOTALS = Table(
    "mention_totals",
    {"dominio": "string", "pais": "string", "mencoes": "bigint", "minutes": "double"},
    log="mentions",
)
WEEKLY_REACH = Table(
    "weekly_reach",
    {
        "pais": "string",
        "week": "date",
        "mencoes": "bigint",
        "video_sketch": "binary",
        "channel_sketch": "binary",
    },
)
COUNTRY_THEMES = Table(
    "country_themes",
    {
        "pais": "string",
        "theme": "int",
        "top_words": "string",
        "mencoes": "double",
        "share": "double",
        "lift": "double",
    },
)

# Control

STATE = Table(
    "ingestion_state",
    {
        "video_id": "string",
        "channel_id": "string",
        "dominio": "string",
        "published_at": "timestamp",
        "title": "string",
        "status": "string",
        "content_hash": "string",
        "transcript_len": "int",
        "error": "string",
        "discovered_at": "timestamp",
        "ingested_at": "timestamp",
        "attempts": "int",
    },
    key=("video_id",),
    required=("video_id", "channel_id", "dominio", "status", "discovered_at"),
)
WATERMARKS = Table(
    "channel_watermark",
    {
        "channel_id": "string",
        "last_published_at": "timestamp",
        "last_run_at": "timestamp",
        "videos_total": "bigint",
    },
    key=("channel_id",),
    required=("channel_id",),
)
RUNS = Table(
    "ingestion_runs",
    {
        "run_id": "bigint",
        "run_at": "timestamp",
        "canal": "string",
        "channel_id": "string",
        "dominio": "string",
        **dict.fromkeys(RUN_COUNTERS, "int"),
    },
    key=("channel_id", "run_at"),
    required=("run_id", "run_at"),
)
CYCLE_VIDEOS = Table(
    "cycle_videos",
    {
        "channel_id": "string",
        "run_at": "timestamp",
        "video_id": "string",
        "outcome": "string",
    },
    key=("channel_id", "run_at"),
)
PAGE_LOG = Table(
    "page_log",
    {**FEED_PAGES.fields, "version": "bigint"},
    key=("channel_id", "polled_at", "page_no"),
)
LINEAGE = Table(
    "lineage",
    {
        "batch": "string",
        "layer": "string",
        "rows_read": "bigint",
        "rows_discarded": "bigint",
        "rows_promoted": "bigint",
    },
)

# Streaming output tables

DAILY_INGESTIONS = Table(
    "daily_ingestions",
    {"dia": "date", "ingeridos": "bigint", "falhas": "bigint"},
    key=("dia",),
    log="daily_ingestions",
)
HOURLY_RUNS = Table(
    "hourly_runs",
    {
        "hour_start": "timestamp",
        "dominio": "string",
        **dict.fromkeys(("cycles", "idle_cycles", *RUN_COUNTERS), "bigint"),
    },
    key=("hour_start", "dominio"),
    log="hourly_runs",
)
VIDEO_REGISTER = Table(
    "video_register",
    {
        "channel_id": "string",
        "video_id": "string",
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
        "polls": "bigint",
        "published_at": "timestamp",
    },
    key=("channel_id", "video_id"),
    log="video_register",
)
CAPTION_WAIT = Table(
    "caption_wait",
    {
        "video_id": "string",
        "first_seen_at": "timestamp",
        "captured_at": "timestamp",
        "verdict": "string",
    },
    key=("video_id",),
    log="caption_wait",
)
EXPOSURE_WINDOWS = Table(
    "exposure_windows",
    {
        "window_start": "timestamp",
        "pais": "string",
        "videos": "bigint",
        "channels": "bigint",
    },
    key=("window_start", "pais"),
    log="exposure_windows",
)
BLOCKED_CAPTURES = Table(
    "blocked_captures",
    {
        "capture_id": "bigint",
        "video_id": "string",
        "channel_id": "string",
        "fetched_at": "timestamp",
    },
    key=("capture_id",),
    log="block_episodes",
)
BLOCK_EPISODES = Table(
    "block_episodes",
    {
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "captures": "bigint",
        "videos": "bigint",
        "channels": "bigint",
    },
    key=("started_at",),
    log="block_episodes",
)
