"""Test streams against full-table results with out-of-order data, duplicates, restarts and a replayed batch."""

import random
import re
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from airtime import schemas
from airtime.jobs.imports import import_tables
from airtime.schemas import (
    FEED_PAGES,
    RUNS,
    SILVER,
    STATE,
    STATE_CHANGES,
    TRANSCRIPTS,
    WATERMARKS,
)
from airtime.settings import Configuration
from airtime.sources.lake import Lake
from airtime.sources.tables import DataFolder
from airtime.streaming import aggregates
from airtime.streaming.catalog import STREAMS
from tests.builders import (
    INPUT_TABLES,
    make_capture,
    make_change,
    copy,
    countries,
    day,
    hour,
    read_stored_rows,
)
from tests.comparison import assert_same_rows, collect_rows, values

NUM_BATCHES = 3


def land_static_tables(
    landing, source_dir: str, *streamed_tables: schemas.Table
) -> None:
    for table in INPUT_TABLES:
        if table not in streamed_tables:
            landing.land(table, read_stored_rows(source_dir, table))


def split_into_batches(source_dir: str, table: schemas.Table) -> list[list[dict]]:
    """Split rows into random batches, keeping each Silver copy together and duplicating some rows in the last batch."""
    rng = random.Random(table.name)
    groups = defaultdict(list)
    for row_index, row in enumerate(read_stored_rows(source_dir, table)):
        groups[
            (
                (row["video_id"], row["dominio"], row["dt"])
                if table is SILVER
                else row_index
            )
        ].append(row)
    batches = [[] for _ in range(NUM_BATCHES)]
    for rows in sorted(groups.values(), key=repr):
        duplicate_batch_ids = (
            {NUM_BATCHES - 1} if table is not RUNS and rng.random() < 0.2 else set()
        )
        for batch_id in {rng.randrange(NUM_BATCHES)} | duplicate_batch_ids:
            batches[batch_id] += rows
    return batches


def drop_last_checkpoint_commit(lake: Lake) -> None:
    """Simulate a crash between the lake commit and Spark's checkpoint commit."""
    commits_dir = next(Path(urlparse(lake.root).path).glob("_checkpoints/*/commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_batches(
    name: str, lake: Lake, landing, source_dir: str, *streamed_tables: schemas.Table
) -> None:
    for batch_id, table_batches in enumerate(
        zip(*(split_into_batches(source_dir, table) for table in streamed_tables))
    ):
        for table, rows in zip(streamed_tables, table_batches):
            landing.land(table, rows)
        STREAMS[name](
            Lake(lake.spark, lake.root), landing, landing.configuration()
        ).catch_up()
        if batch_id == 1:
            drop_last_checkpoint_commit(lake)


def test_late_and_on_time_pages_produce_same_tables(
    spark, lake, landing, data_dir, tmp_path
):
    baseline = Lake(spark, str(tmp_path / "punctual"))
    data = DataFolder(spark, data_dir)
    import_tables(baseline, data)
    STREAMS["ingestion"](baseline, data, data.configuration()).catch_up()

    land_static_tables(landing, data_dir, FEED_PAGES)
    import_tables(lake, landing)
    run_in_batches("ingestion", lake, landing, data_dir, FEED_PAGES)
    for table in (
        RUNS,
        STATE,
        WATERMARKS,
        SILVER,
        schemas.QUARANTINE,
        schemas.GOLD_MENTIONS,
    ):
        assert_same_rows(
            collect_rows(lake.read(table).drop("run_id")),
            collect_rows(baseline.read(table).drop("run_id")),
        )
    assert (
        lake.read(RUNS).select("run_id").distinct().count() == lake.read(RUNS).count()
    )


def test_silver_can_be_streamed_from_partition_directories(spark, lake, tmp_path):
    data = DataFolder(spark, str(tmp_path), files_per_batch=1)
    copies = [
        *copy("v", ["guerra alfa"]),
        *copy("v", ["guerra beta"], dt=day(1), dominio="clima"),
    ]
    SILVER.of(spark, copies).write.partitionBy(*SILVER.folders).parquet(
        data.path(SILVER)
    )
    config = Configuration(
        schemas.CHANNELS.empty(spark),
        schemas.COUNTRIES.of(spark, countries("alfa", "beta")),
    )
    STREAMS["mentions"](lake, data, config).catch_up()
    assert values(lake.read(schemas.MENTION_TOTALS)) == [("clima", "beta", 1, 0.05)]


def test_late_blocked_capture_merges_two_episodes(lake, landing):
    def ingest_and_get_episodes(*hours: int) -> list:
        landing.land(
            TRANSCRIPTS, [make_capture(h, "v", error="blocked") for h in hours]
        )
        STREAMS["block-episodes"](lake, landing, landing.configuration()).catch_up()
        return values(lake.read(schemas.BLOCK_EPISODES), "started_at", "captures")

    assert ingest_and_get_episodes(0, 5, 7) == [
        (hour(0), 1),
        (hour(5), 1),
        (hour(7), 1),
    ]
    assert ingest_and_get_episodes(6, 7) == [(hour(0), 1), (hour(5), 3)]


def test_watermark_drops_late_events_for_closed_days(lake, landing):
    for batch in (
        [make_change(1, "v", "FAILED"), make_change(240, "v", "INGESTED")],
        [make_change(2, "w", "FAILED")],
    ):
        landing.land(STATE_CHANGES, batch)
        aggregates.daily_ingestions(
            lake, landing.stream(STATE_CHANGES), horizon="2 days"
        ).catch_up()
    assert values(lake.read(schemas.DAILY_INGESTIONS)) == [
        (day(0), 0, 1),
        (day(10), 1, 0),
    ]


def test_deduplicates_across_batches_in_same_run(spark, lake, landing):
    for _ in range(2):
        landing.land(
            TRANSCRIPTS, [make_capture(1, "v", "Alfa"), make_capture(2, "w", "alfa")]
        )
    captures = DataFolder(spark, landing.root, files_per_batch=1).stream(TRANSCRIPTS)
    countries_df = schemas.COUNTRIES.of(spark, countries("alfa"))
    aggregates.exposure_windows(
        lake, captures, countries_df, horizon="30 days"
    ).catch_up()
    assert values(lake.read(schemas.EXPOSURE_WINDOWS)) == [
        (hour(-12), "alfa", 2, 1),
        (hour(0), "alfa", 2, 1),
    ]


def test_running_stream_picks_up_new_files(lake, landing):
    query = aggregates.daily_ingestions(lake, landing.stream(STATE_CHANGES)).start(
        "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        landing.land(STATE_CHANGES, [make_change(1, "v", "INGESTED")])
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(lake.read(schemas.DAILY_INGESTIONS)) == [(day(0), 1, 0)]


def test_independent_streams_run_concurrently_on_same_lake(lake, landing):
    names = ("daily-ingestions", "run-counters")
    queries = [
        STREAMS[name](lake, landing, landing.configuration()).start("100 milliseconds")
        for name in names
    ]
    try:
        for i in range(2):
            landing.land(STATE_CHANGES, [make_change(i, "v", "INGESTED")])
            landing.land(RUNS, [{"run_id": i, "run_at": hour(0), "dominio": "mundo"}])
            for query in queries * 2:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(lake.read(schemas.DAILY_INGESTIONS), "ingeridos") == [2]
    assert values(lake.read(schemas.HOURLY_RUNS), "cycles") == [2]


@pytest.mark.parametrize(
    ("name", "streamed", "history", "row_at"),
    [
        (
            "silver",
            TRANSCRIPTS,
            "track_log|bronze_captures",
            lambda h: make_capture(h, str(h), "Guerra"),
        ),
        (
            "state",
            STATE_CHANGES,
            "change_log",
            lambda h: make_change(h, str(h), "DISCOVERED"),
        ),
        (
            "mentions",
            SILVER,
            "mention_ledger",
            lambda h: copy(str(h), ["guerra"], dt=hour(h).date())[0],
        ),
    ],
    ids=["silver", "state", "mentions"],
)
def test_batch_scans_only_affected_date_partitions(
    lake, landing, written_plans, name, streamed, history, row_at
):
    for h in (1, 100):
        written_plans.clear()
        landing.land(streamed, [row_at(h)])
        STREAMS[name](lake, landing, landing.configuration()).catch_up()
    scans = [
        step
        for step in "\n\n".join(written_plans).split("\n\n")
        if re.search(f"Location.*/({history})/", step)
    ]
    assert scans and all(
        re.search(rf"PartitionFilters: .*dt#\d+ = {day(4)}", scan) for scan in scans
    )
