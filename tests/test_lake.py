"""Tests for lake commits, upserts and scratch storage."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airtime.schemas import SILVER, Table
from airtime.sources.lake import WRITES_PER_COMPACTION, Lake
from airtime.sources.scratch import materialize
from tests.builders import copy
from tests.comparison import values

NOTES = Table("notes", {"key": "string", "value": "int"}, key=("key",))


def make_notes_df(spark, **entries: int):
    return NOTES.of(
        spark, [{"key": key, "value": value} for key, value in entries.items()]
    )


def test_unwritten_table_reads_as_empty_with_schema(lake):
    assert lake.read(NOTES).dtypes == [("key", "string"), ("value", "int")]
    assert values(lake.read(NOTES)) == []


def test_reads_use_snapshot_isolation(spark, lake):
    with lake.transaction("first") as txn:
        txn.overwrite(NOTES, make_notes_df(spark, a=1, b=1))
    snapshot_df = lake.read(NOTES)
    with lake.transaction("second") as txn:
        txn.upsert(NOTES, make_notes_df(spark, b=2))
        assert values(txn.read(NOTES)) == [("a", 1), ("b", 2)]
        assert values(lake.read(NOTES)) == [("a", 1), ("b", 1)]
    assert (
        values(snapshot_df)
        == values(lake.snapshot(1).read(NOTES))
        == [("a", 1), ("b", 1)]
    )
    assert values(Lake(spark, lake.root).read(NOTES)) == [("a", 1), ("b", 2)]


def test_failed_write_aborts_transaction(spark, lake):
    with pytest.raises(PySparkException, match="lost"), lake.transaction(
        "fails"
    ) as txn:
        txn.overwrite(SILVER, SILVER.of(spark, copy("v", ["guerra"])))
        txn.overwrite(
            NOTES,
            spark.range(1).select(
                F.raise_error("lost").alias("key"), F.lit(1).alias("value")
            ),
        )
    assert lake.snapshot().version == 0


def test_second_concurrent_commit_fails(spark, lake):
    with pytest.raises(FileExistsError), lake.transaction("slow") as slow_txn:
        slow_txn.overwrite(NOTES, make_notes_df(spark, a=1))
        with Lake(spark, lake.root).transaction("fast") as fast_txn:
            fast_txn.overwrite(NOTES, make_notes_df(spark, a=2))
    assert values(lake.read(NOTES)) == [("a", 2)]


def test_repeated_upserts_and_deletes_are_compacted(spark, lake):
    rng, expected = random.Random(5), {}
    for step in range(2 * WRITES_PER_COMPACTION + 2):
        upsert_key, delete_key = rng.sample("abcdefghij", 2)
        with lake.transaction("step") as txn:
            txn.upsert(
                NOTES,
                make_notes_df(spark, **{upsert_key: step}),
                keys=make_notes_df(spark, **{upsert_key: 0, delete_key: 0}),
            )
        expected = {
            key: value for key, value in expected.items() if key != delete_key
        } | {upsert_key: step}
    assert values(lake.read(NOTES)) == sorted(expected.items())
    assert len(lake.snapshot().writes[NOTES.name]) < WRITES_PER_COMPACTION


def test_domain_names_round_trip_as_partition_values(spark, lake):
    domains = sorted(
        [
            "",
            "007",
            "2025-01-01",
            "a/b=c%20 *",
            "null",
            "..",
            "_x",
            "Mundo",
            "mundo",
            "política",
        ]
    )
    with lake.transaction("write") as txn:
        txn.overwrite(
            SILVER,
            SILVER.of(
                spark, [copy(name, ["guerra"], dominio=name)[0] for name in domains]
            ),
        )
    assert values(lake.read(SILVER), "dominio") == domains
    assert all("/dt=2025-03-10/" in path for path in lake.read(SILVER).inputFiles())


def test_scratch_data_uses_checkpoint_dir_and_cleanup_preserves_other_contents(
    spark, tmp_path
):
    checkpoint_dir = tmp_path / "shared"
    (checkpoint_dir / "of others").mkdir(parents=True)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    with Lake(session, str(tmp_path / "lake")).transaction("stage") as txn:
        assert values(txn.stage(make_notes_df(session, a=1))) == [("a", 1)]
    assert [path.name for path in checkpoint_dir.iterdir()] == ["of others"]
    assert all(
        checkpoint_dir in Path(urlparse(file).path).parents
        for file in materialize(make_notes_df(session, a=1)).inputFiles()
    )
