"""Test the physical plan properties that queries need to scale to a large data lake."""

import re

import pytest
from pyspark.sql import functions as F

from airtime.jobs.imports import import_tables
from airtime.plans.copies import COPY_KEY, join_copies
from airtime.queries.catalog import all_queries
from airtime.schemas import CHANNELS, SILVER, WATERMARKS
from tests.builders import make_channel, copy

GOLD_PATHS = (
    "topic_gate",
    "segment_mentions",
    "share_of_voice",
    "bloc_share_of_voice",
    "top_pairs",
    "pair_term_context",
    "watchlist_mentions",
    "coverage_passages",
)


@pytest.fixture
def operators_of(spark, landing, capsys, monkeypatch):
    """Return a helper listing a query's plan operators when channels exceed the broadcast limit but their terms fit."""
    monkeypatch.setattr("airtime.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("airtime.operators.joins.BROADCAST_ROWS", 99)
    for table in (CHANNELS, WATERMARKS):
        landing.land(
            table,
            [make_channel(str(i), vocabulario=["cessar fogo"]) for i in range(100)],
        )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(name: str) -> list[str]:
        all_queries()[name](session, landing.root).explain("formatted")
        return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]

    return explain


def filter_operators(operators: list[str], *prefixes: str) -> list[str]:
    return [operator for operator in operators if operator.startswith(prefixes)]


@pytest.mark.parametrize("name", GOLD_PATHS)
def test_caption_matching_avoids_text_exchanges_cross_joins_and_udfs(
    operators_of, name
):
    operators = operators_of(name)
    exchanges = filter_operators(operators, "Exchange", "BroadcastExchange")
    assert exchanges and not any("texto_limpo" in exchange for exchange in exchanges)
    assert not filter_operators(
        operators,
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("lake_reconciliation", "texto_limpo"),
        ("caption_coverage", "texto_limpo|description"),
        ("segment_cleaning", "duration"),
        ("share_of_voice", "n_palavras"),
    ],
)
def test_unused_columns_are_pruned(operators_of, name, unread):
    scans = filter_operators(operators_of(name), "Scan parquet")
    assert scans and not any(re.search(unread, scan) for scan in scans)


@pytest.mark.parametrize(("how", "listed"), [("inner", "long"), ("left_anti", "short")])
def test_long_video_is_split_across_partitions_when_copies_cannot_be_broadcast(
    spark, monkeypatch, how, listed
):
    monkeypatch.setattr("airtime.plans.copies.is_small", lambda copies: False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    id_expr = "if(id < 100000, 'long', 'short') AS video_id"
    segments = session.range(100_010).selectExpr(
        id_expr, "'clima' AS dominio", "DATE '2025-01-06' AS dt", "id AS ordem"
    )
    joined = join_copies(
        segments,
        segments.select(*COPY_KEY).filter(F.col("video_id") == listed).distinct(),
        how,
    )
    partition_counts = (
        joined.select("video_id", F.spark_partition_id().alias("task"))
        .groupBy("video_id", "task")
        .count()
    )
    video_ids, _, sizes = zip(*partition_counts.collect())
    assert set(video_ids) == {"long"} and sum(sizes) == 100_000 and max(sizes) < 50_000


def test_status_filter_is_pushed_down(operators_of):
    assert (
        "EqualTo(status,FAILED)"
        in filter_operators(operators_of("recent_failures"), "Scan parquet")[0]
    )


def test_domain_filter_prunes_partitions(lake, landing, capsys):
    landing.land(SILVER, copy("v", ["guerra"]))
    import_tables(lake, landing, (SILVER,))
    lake.read(SILVER).filter("dominio = 'clima'").explain("formatted")
    assert re.search(r"PartitionFilters: .*dominio.* = clima", capsys.readouterr().out)
