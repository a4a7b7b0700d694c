"""Builders for synthetic input rows with sensible defaults, and a landing folder to write them to."""

import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtime import schemas
from airtime.sources.tables import DataFolder

INPUT_TABLES = (
    schemas.CHANNELS,
    schemas.COUNTRIES,
    schemas.WATCH_PHRASES,
    schemas.FEED_PAGES,
    schemas.VIDEO_RESOURCES,
    schemas.METADATA_REQUESTS,
    schemas.TRANSCRIPTS,
    schemas.TRANSCRIPT_FILES,
    schemas.STATE_CHANGES,
    schemas.SILVER,
    schemas.STATE,
    schemas.WATERMARKS,
    schemas.RUNS,
)


class Landing(DataFolder):
    """A data folder that tests append Parquet files to."""

    def land(self, table: schemas.Table, rows: list[dict]) -> None:
        table_dir = Path(self.path(table))
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )

    def with_empty_tables(self) -> "Landing":
        for table in INPUT_TABLES:
            self.land(table, [])
        return self


def read_stored_rows(data_dir: str, table: schemas.Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on Monday, 10 March 2025."""
    return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(hours=hours)


def day(days: int) -> date:
    return hour(24 * days).date()


def make_channel(channel_id: str = "c", **fields) -> dict:
    return {
        "channel_id": channel_id,
        "nome": channel_id.upper(),
        "dominio": "mundo",
    } | fields


def countries(*names: str) -> list[dict]:
    return [{"pais": name} for name in names]


def make_page(polled_hour: float, *videos: tuple[str, float], **fields) -> dict:
    """Build the first page of a feed from (video ID, published hour) pairs."""
    entries = [
        {
            "content_details": {"video_id": video_id},
            "snippet": {"published_at": hour(published_hour).isoformat()},
        }
        for video_id, published_hour in videos
    ]
    return {
        "channel_id": "c",
        "polled_at": hour(polled_hour),
        "page_no": 1,
        "entries": entries,
    } | fields


def make_resource(
    video_id: str, published_hour: float, channel_id: str = "c", **snippet
) -> dict:
    snippet = {
        "title": video_id,
        "published_at": hour(published_hour).isoformat(),
    } | snippet
    return {
        "video_id": video_id,
        "channel_id": channel_id,
        "fetched_at": hour(published_hour),
        "snippet": snippet,
    }


def make_capture(
    capture_id: int, video_id: str, *texts: str | dict | None, **fields
) -> dict:
    """Build a Portuguese transcript capture. Each plain string becomes a valid two-second segment."""
    segments = [
        (
            {"text": text, "start": 2.0 * index, "duration": 2.0}
            if isinstance(text, str)
            else text
        )
        for index, text in enumerate(texts)
    ]
    row = {
        "capture_id": capture_id,
        "video_id": video_id,
        "channel_id": "c",
        "fetched_at": hour(capture_id),
    }
    return row | {"lang": "pt", "segments": segments} | fields


def copy(video_id: str, texts: list[str] | dict[int, str], **fields) -> list[dict]:
    """Build the Silver rows for one transcript copy from an ordered list of texts or a dict keyed by ``ordem``."""
    defaults = {
        "video_id": video_id,
        "duration": 3.0,
        "channel_id": "c",
        "dominio": "mundo",
        "dt": day(0),
    }
    return [
        defaults
        | {
            "ordem": index,
            "texto_limpo": text,
            "start": 3.0 * index,
            "n_palavras": len(text.split()),
        }
        | fields
        for index, text in (
            texts.items() if isinstance(texts, dict) else enumerate(texts)
        )
    ]


def make_state_row(video_id: str, status: str = "INGESTED", **fields) -> dict:
    row = {
        "video_id": video_id,
        "channel_id": "c",
        "dominio": "mundo",
        "status": status,
        "discovered_at": hour(-99),
    }
    return row | fields


def make_change(change_id: int, video_id: str, kind: str, **fields) -> dict:
    row = {
        "change_id": change_id,
        "changed_at": hour(change_id),
        "video_id": video_id,
        "kind": kind,
    }
    return (
        row
        | ({"channel_id": "c", "dominio": "mundo"} if kind == "DISCOVERED" else {})
        | fields
    )
