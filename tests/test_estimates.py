"""Tests that approximate queries match exact results within their documented error bounds."""

import math

from airtime.plans.estimates import QUANTILES, reach_between, build_weekly_sketches
from airtime.queries import estimates
from airtime.queries.support import coverage, read
from airtime.schemas import STATE
from tests.comparison import collect_rows, query_sql_rows, query_sql_table, values
from tests.graphs import neighbour_shortfalls


def index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def is_close_count(estimate: int, true: int) -> bool:
    return abs(estimate - true) <= max(2, 0.05 * true)


def test_weekly_sketches_merge_over_date_range(spark, data_dir):
    mentions = query_sql_table(data_dir, "dated_mentions").to_pandas()
    weeks = sorted(set(mentions["week"]))[2:6]
    sketches = build_weekly_sketches(
        coverage(spark, data_dir).video_mentions, read(spark, data_dir, STATE)
    )
    estimated = values(
        reach_between(sketches, weeks[0], weeks[-1]), "pais", "videos", "channels"
    )
    exact = (
        mentions[mentions["week"].isin(weeks)]
        .groupby("pais")[["video_id", "channel_id"]]
        .nunique()
    )
    assert [row[0] for row in estimated] == list(exact.index)
    assert all(
        all(map(is_close_count, counts, exact.loc[country]))
        for country, *counts in estimated
    )


def test_quantiles(spark, any_dir):
    estimated = index_by_key(
        collect_rows(estimates.approx_exposure_quantiles(spark, any_dir)),
        "dominio",
        "pais",
    )
    exact = index_by_key(query_sql_rows(any_dir, "video_exposures"), "dominio", "pais")
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        exposures = exact[key]["exposures"]
        assert row["videos"] == len(exposures)
        for name, quantile in QUANTILES.items():
            lower_bound = exposures[
                max(1, math.floor((quantile - 0.005) * len(exposures))) - 1
            ]
            upper_bound = exposures[math.ceil((quantile + 0.005) * len(exposures)) - 1]
            assert lower_bound - 1e-9 <= row[name] <= upper_bound + 1e-9


def test_frequent_phrases(spark, any_dir):
    estimated = index_by_key(
        collect_rows(estimates.approx_frequent_phrases(spark, any_dir)), "phrase"
    )
    exact = index_by_key(query_sql_rows(any_dir, "phrase_counts"), "phrase")
    error_bound = sum(row["occurrences"] for row in exact.values()) / 20_000
    assert {
        key for key, row in exact.items() if row["occurrences"] >= 2 * error_bound
    } <= estimated.keys()
    for key, row in estimated.items():
        assert (
            exact[key]["occurrences"]
            >= error_bound
            >= abs(row["occurrences"] - exact[key]["occurrences"])
        )
        assert row["monitored"] == exact[key]["monitored"]


def test_similar_channels(spark, any_dir):
    counts = query_sql_table(any_dir, "channel_agendas").to_pandas()
    profiles = counts.pivot(
        index="channel_id", columns="pais", values="mencoes"
    ).fillna(0)
    neighbours = values(estimates.similar_channels(spark, any_dir))
    assert (
        neighbour_shortfalls(profiles, neighbours, min(5, len(profiles) - 1)) <= 0.05
    ).mean() >= 0.95
