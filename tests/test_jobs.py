"""Tests for batch job output, idempotency and recovery after interruption."""

import itertools
import re
from pathlib import Path

import pytest

from airtime import schemas
from airtime.jobs.briefing import QUESTIONS, build_briefing
from airtime.jobs.bronze import load_bronze
from airtime.jobs.dashboards import build_analytics_page, build_operations_page
from airtime.jobs.imports import import_tables
from airtime.jobs.rebuild import rebuild_lake
from airtime.jobs.state import merge_state, recover_control
from airtime.jobs.totals import add_day, add_days
from airtime.queries.captions import bronze_load
from airtime.queries.gold import lake_rebuild
from airtime.schemas import (
    CHANNELS,
    COUNTRIES,
    GOLD_MENTIONS,
    QUARANTINE,
    RUNS,
    SILVER,
    STATE,
    TRANSCRIPTS,
)
from airtime.sources.files import Folder
from airtime.sources.tables import DataFolder
from tests import builders
from tests.builders import make_change, make_channel, copy, countries, day, hour
from tests.comparison import assert_same_rows, collect_rows, values
from tests.plain_rules import parse_caption_document

BAD_TIMING_SEGMENT = {"text": "guerra", "start": -1.0, "duration": 1.0}


@pytest.fixture
def config(landing):
    landing.land(
        CHANNELS,
        [
            make_channel("c"),
            make_channel("idle", dominio="clima"),
            make_channel("off", ativo=False),
        ],
    )
    landing.land(COUNTRIES, countries("alfa", "beta"))
    return landing.configuration()


@pytest.fixture
def stop_once(monkeypatch):
    """Return a helper that runs a job and interrupts it after all writes, just before the commit."""

    def interrupt(*_):
        raise KeyboardInterrupt

    def run_interrupted(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Folder, "publish_text", interrupt)
            job(*args)

    return run_interrupted


def test_state_changes_are_applied_exactly_once(spark, lake, stop_once):
    changes = [
        make_change(1, "v", "FAILED"),
        make_change(2, "v", "DISCOVERED"),
        make_change(3, "v", "INGESTED", content_hash="h"),
    ]
    stop_once(merge_state, lake, schemas.STATE_CHANGES.of(spark, changes))
    for batch in (
        changes,
        changes * 2 + [make_change(4, "v", "FAILED", error="x" * 400)],
    ):
        merge_state(lake, schemas.STATE_CHANGES.of(spark, batch))
    assert values(lake.read(STATE), "status", "content_hash", "error", "attempts") == [
        ("FAILED", "h", "x" * 300, 2)
    ]


def test_incremental_totals_apply_each_day_once_and_in_order(spark, lake, config):
    monday = [*copy("v", ["guerra alfa", "alfa"]), *copy("w", ["guerra alfa"])]
    tuesday = copy("v", ["guerra beta"], dt=day(1))
    for segments in (monday, tuesday, tuesday, monday):
        add_days(lake, SILVER.of(spark, segments), config)
    assert values(lake.read(schemas.MENTION_TOTALS), "pais", "mencoes") == [
        ("alfa", 1),
        ("beta", 1),
    ]
    changes = values(
        lake.read(schemas.MENTION_CHANGES), "dt", "pais", "delta", "mencoes"
    )
    assert changes == [
        (day(0), "alfa", 3, 3),
        (day(1), "alfa", -2, 1),
        (day(1), "beta", 1, 1),
    ]
    add_days(lake, SILVER.of(spark, copy("forgotten", ["guerra alfa"])), config)
    changes = values(
        lake.read(schemas.MENTION_CHANGES).filter("pais = 'alfa'"),
        "dt",
        "delta",
        "mencoes",
    )
    assert changes == [(day(0), 4, 4), (day(1), -2, 2)]


def test_bronze_loads_valid_files_and_rejects_malformed_files(spark, any_dir):
    def build_expected_row(file: dict) -> dict:
        row = {
            "file_id": file["file_id"],
            "dt": file["landed_at"].date(),
            "status": "rejected",
        }
        document = parse_caption_document(file["body"])
        if document is None:
            return row | dict.fromkeys(
                (
                    "video_id",
                    "channel_id",
                    "lang",
                    "n_segments",
                    "text_chars",
                    "seconds",
                )
            )
        return row | {
            "status": "loaded",
            **{name: document.get(name) for name in ("video_id", "channel_id", "lang")},
            "n_segments": len(document["segments"]),
            "text_chars": sum(
                len(segment.get("text") or "") for segment in document["segments"]
            ),
            "seconds": float(
                sum(segment.get("duration") or 0 for segment in document["segments"])
            ),
        }

    files = builders.read_stored_rows(any_dir, schemas.TRANSCRIPT_FILES)
    assert_same_rows(
        collect_rows(bronze_load(spark, any_dir)),
        [build_expected_row(file) for file in files],
    )


def test_bronze_load_is_idempotent_and_retains_rejected_files(spark, lake, odd_dir):
    files = DataFolder(spark, odd_dir).read(schemas.TRANSCRIPT_FILES)
    load_bronze(lake, files.filter("file_id < 70"))
    assert values(load_bronze(lake, files), "file_id") == values(files, "file_id")
    malformed = [
        (file_id, body)
        for file_id, body in values(files, "file_id", "body")
        if not parse_caption_document(body)
    ]
    assert (
        values(
            lake.read(schemas.REJECTED_FILES).filter("reason != ''"), "file_id", "body"
        )
        == malformed
    )


def test_rebuild_is_idempotent(lake, landing, config):
    # Synthetic files: a document with one punctuation-only segment, and an HTML error page.
    segments = (
        '[{"text": "Guerra em Alfa", "start": 0, "duration": 6}, {"text": "..."}]'
    )
    bodies = [f'{{"video_id": "v", "lang": "pt", "segments": {segments}}}', "<html>"]
    files = [
        {"file_id": file_id, "landed_at": hour(0), "body": body}
        for file_id, body in enumerate(bodies)
    ]
    landing.land(schemas.TRANSCRIPT_FILES, files)
    for _ in range(2):
        rebuild_lake(lake, landing.read(schemas.TRANSCRIPT_FILES), config)
    assert values(lake.read(GOLD_MENTIONS)) == [("unknown", "alfa", 1, 1, 0.1)]
    lineage = values(lake.read(schemas.LINEAGE).drop("batch"))
    assert lineage == [("bronze", 2, 1, 1), ("gold", 1, 0, 1), ("silver", 2, 1, 1)]
