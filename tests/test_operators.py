"""Test the generic operators against brute-force results on skewed, multi-partition synthetic data."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airtime.functions.times import HOUR, floor_div, to_micros
from airtime.operators.communities import find_communities
from airtime.operators.components import connected_components
from airtime.operators.frequent import find_frequent_itemsets, find_heavy_hitters
from airtime.operators.joins import (
    broadcast_if_small,
    is_small,
    join_lookup,
    salted_join,
)
from airtime.operators.neighbours import find_nearest_neighbours
from airtime.operators.phrases import match_phrases
from airtime.operators.propagation import propagate
from airtime.operators.ranking import with_global_row_number
from airtime.operators.sequences import with_preceding_aggregate, sessionize
from airtime.schemas import Table
from tests.builders import hour
from tests.comparison import values
from tests.graphs import best_modularity_gain, neighbour_shortfalls


@pytest.fixture(scope="module")
def frame(spark):
    """Return a DataFrame factory with auto-broadcast and partition coalescing disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda rows, **fields: Table("rows", fields).of(
        session, [dict(zip(fields, row)) for row in rows]
    )


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("max_rows", [1000, 0])
def test_phrases_match_once_and_as_whole_words(frame, chance, monkeypatch, max_rows):
    monkeypatch.setattr("airtime.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("airtime.operators.joins.BROADCAST_ROWS", max_rows)
    words = ["ab", "abc", "b", "c"]
    texts = sorted(
        {" ".join(chance.choices(words, k=chance.randint(0, 6))) for _ in range(200)}
    )
    phrases = [
        " ".join(phrase)
        for size in (1, 2, 3)
        for phrase in itertools.product(words, repeat=size)
    ]
    lexicon = frame(zip([*phrases, None, "", " ", "ab ", "AB", "a."]), phrase="string")
    matched = match_phrases(
        frame(zip([*texts, None]), text="string"), "text", lexicon, "phrase"
    )
    assert values(matched) == sorted(
        (text, term) for text in texts for term in phrases if f" {term} " in f" {text} "
    )


@pytest.mark.parametrize(
    ("max_rows", "strategy"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    frame, capsys, monkeypatch, max_rows, strategy
):
    monkeypatch.setattr("airtime.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("airtime.operators.joins.BROADCAST_ROWS", max_rows)
    joined = frame(zip(range(9)), key="int").join(
        broadcast_if_small(frame(zip(range(3)), key="int")), "key"
    )
    joined.explain()
    assert strategy in capsys.readouterr().out
    assert values(joined, "key") == [0, 1, 2]


def test_wide_rows_are_not_broadcast(frame, monkeypatch):
    monkeypatch.setattr("airtime.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("airtime.operators.joins.BROADCAST_TEXT_BYTES", 1000)
    assert is_small(frame([(["a"] * 10,)], terms="array<string>"))
    assert not is_small(frame([(["a"] * 1000,)], terms="array<string>"))


def test_large_lexicon_join_excludes_text_from_phrase_shuffle(
    frame, capsys, monkeypatch
):
    monkeypatch.setattr("airtime.operators.phrases.is_small", lambda _: False)
    texts = frame([("a b c", 1), ("a b c", 2)], texto_limpo="string", scope="int")
    lexicon = frame([("b c", 1), ("a c", 2)], phrase="string", scope="int")
    matched = match_phrases(
        texts, "texto_limpo", lexicon, "phrase", "scope", and_alone=True
    )
    matched.explain("formatted")
    exchanges = [
        step
        for step in capsys.readouterr().out.split("\n\n")
        if "hashpartitioning" in step
    ]
    phrase_exchanges = [
        step for step in exchanges if "phrase" in step.partition("hashpartitioning")[2]
    ]
    assert phrase_exchanges and not any(
        "texto_limpo" in step or "_words" in step for step in phrase_exchanges
    )
    assert values(matched, "scope", "phrase") == [(1, None), (1, "b c"), (2, None)]


def test_large_lookup_join_is_salted_and_keeps_unmatched_rows(frame, monkeypatch):
    monkeypatch.setattr("airtime.operators.joins.is_small", lambda _: False)
    df = frame(
        [("hot" if i else "other", str(i)) for i in range(400)],
        key="string",
        video_id="string",
    )
    joined = join_lookup(
        df, frame([("hot", 1)], key="string", value="int"), "key", "left"
    )
    assert values(joined, "value") == [None] + [1] * 399
    assert (
        max(
            values(
                joined.groupBy(F.spark_partition_id()).agg(
                    F.count("value").alias("count")
                ),
                "count",
            )
        )
        < 200
    )


def test_salted_join_spreads_hot_key_across_partitions(frame):
    rows = [("hot" if number % 5 else str(number), number) for number in range(500)]
    lookup = {"hot": 1, "5": 2, "absent": 3}
    left = frame(rows, key="string", number="int")
    right = frame(lookup.items(), key="string", value="int")
    joined = salted_join(left, right, ["key"], F.col("number"))
    assert values(joined) == sorted(
        (key, number, lookup[key]) for key, number in rows if key in lookup
    )
    assert max(values(joined.groupBy(F.spark_partition_id()).count(), "count")) < 200


def test_global_row_numbers_are_consecutive_across_partitions(frame, chance):
    keys = chance.sample(range(10_000), 700)
    numbered = with_global_row_number(
        frame(zip([*keys, None]), key="int"), [F.desc_nulls_last("key")], "number"
    )
    assert values(numbered, "number", "key") == list(
        enumerate([*sorted(keys, reverse=True), None], 1)
    )


@pytest.mark.parametrize(
    ("fold", "plain"),
    [("sum", sum), ("max", lambda preceding: max(preceding, default=None))],
)
def test_preceding_aggregate_accumulates_across_buckets(frame, chance, fold, plain):
    rows = [
        (chance.choice("aab"), ts, chance.randint(-9, 9))
        for ts in chance.sample(range(-200, 200), 150)
    ]
    df = frame(rows, key="string", at="bigint", value="bigint")
    result = with_preceding_aggregate(
        df, ["key"], ["at"], floor_div(F.col("at"), 16), fold, F.col("value"), "folded"
    )
    expected = [
        (
            *row,
            plain([value for key, ts, value in rows if key == row[0] and ts < row[1]]),
        )
        for row in rows
    ]
    assert values(result) == sorted(expected)


def test_session_ends_only_when_gap_exceeds_threshold(frame):
    epsilon = timedelta(microseconds=1)
    timestamps = [
        hour(0.5),
        hour(1.5),
        hour(1.5),
        hour(2.5) + epsilon,
        hour(2.9),
        hour(3.8),
        hour(9),
    ]
    buckets = sessionize(
        frame(zip(timestamps), at="timestamp"), [], "at", to_micros(HOUR)
    )
    sessions = buckets.groupBy("session_start").agg(F.max("last_at").alias("end"))
    assert values(sessions) == [
        (hour(0.5), hour(1.5)),
        (hour(2.5) + epsilon, hour(3.8)),
        (hour(9), hour(9)),
    ]


def test_connected_components_of_long_path_star_and_self_loop(frame, chance):
    path = [f"p{number}" for number in chance.sample(range(200), 200)]
    spokes = [f"s{number}" for number in range(200)]
    edges = [*itertools.pairwise(path), *(("z", spoke) for spoke in spokes), ("é", "é")]
    expected = (
        dict.fromkeys(path, "p0") | dict.fromkeys([*spokes, "z"], "s0") | {"é": "é"}
    )
    assert values(connected_components(frame(edges, a="string", b="string"))) == sorted(
        expected.items()
    )


def test_label_propagation_excludes_unreachable_nodes(frame):
    rows = [
        ("g", "a", None, "x", 0.9),
        ("g", "a", "b", None, 0.1),
        ("g", "b", "a", None, 0.1),
        ("g", "b", None, "y", 0.9),
        ("g", "c", "d", None, 1.0),
        ("g", "d", "c", None, 1.0),
        ("h", "a", None, "x", 0.5),
        ("h", "a", None, "x", 0.25),
    ]
    terms = frame(
        rows,
        graph="string",
        node="string",
        source="string",
        label="string",
        weight="double",
    )
    scores = {
        "".join(row[:3]): row[3] for row in values(propagate(terms, tolerance=1e-8))
    }
    assert scores == pytest.approx(
        {"gax": 10 / 11, "gay": 1 / 11, "gbx": 1 / 11, "gby": 10 / 11, "hax": 0.75}
    )


def test_communities_have_locally_optimal_modularity(frame, chance):
    edges = {
        pair: chance.randint(1, 9)
        for pair in chance.sample(list(itertools.combinations("abcdefghijkl", 2)), 22)
    }
    symmetric_edges = [
        (*endpoints, weight)
        for pair, weight in edges.items()
        for endpoints in (pair, pair[::-1])
    ]
    edges_df = frame(symmetric_edges, node="string", partner="string", weight="bigint")
    community = dict(values(find_communities(edges_df)))
    assert best_modularity_gain(edges, community) < 1e-8
    assert all(
        name == min(node for node in community if community[node] == name)
        for name in community.values()
    )


def test_heavy_hitters_stay_within_error_bounds_when_summaries_overflow(frame, chance):
    items = [str(int(chance.paretovariate(0.3))) for _ in range(20_000)]
    result = dict(
        values(
            find_heavy_hitters(
                frame(zip([*items, None]), item="string"),
                "item",
                share=0.02,
                error=0.01,
            )
        )
    )
    counts = Counter(items)
    assert {item for item, count in counts.items() if count >= 400} <= result.keys()
    assert all(
        counts[item] >= 200 and 0 < counts[item] - count < 200
        for item, count in result.items()
    )


def test_frequent_itemsets_respect_max_size(frame, chance):
    baskets = [
        (sorted(chance.sample("abcdefgh", chance.randint(1, 6))), chance.randint(1, 3))
        for _ in range(40)
    ]
    counts = Counter()
    for (items, weight), size in itertools.product(baskets, (2, 3, 4)):
        counts.update(dict.fromkeys(itertools.combinations(items, size), weight))
    result = find_frequent_itemsets(
        frame(baskets, items="array<string>", count="bigint"), min_count=6, max_size=4
    )
    assert values(result) == sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 6
    )


def _make_sparse_vectors(frame, size: int):
    """Generate sparse count vectors, a third of which are identical, as pandas and Spark DataFrames."""
    rng = np.random.default_rng(3)
    counts = np.array(
        [rng.multinomial(40, rng.dirichlet(1 / np.arange(1, 21))) for _ in range(size)]
    )
    counts[::3] = counts[0]
    counts_pdf = pd.DataFrame(counts).rename(index=str, columns=str)
    rows = [
        (name, list(row[row > 0].index), list(row[row > 0]))
        for name, row in counts_pdf.iterrows()
    ]
    return counts_pdf, frame(
        rows, id="string", features="array<string>", weights="array<bigint>"
    )


@pytest.mark.parametrize(("size", "block_rows"), [(4, 64), (3, 1), (64, 64)])
def test_nearest_neighbours_are_exact_for_small_inputs(frame, size, block_rows):
    counts_pdf, vectors = _make_sparse_vectors(frame, size)
    neighbours = find_nearest_neighbours(
        vectors, 5, tolerance=0.05, accuracy=0.98, block_rows=block_rows
    )
    rows = values(neighbours, "id", "position", "neighbour_id", "similarity")
    assert neighbour_shortfalls(counts_pdf, rows, min(5, size - 1)).max() < 1e-12


@pytest.mark.parametrize("size", [150, 4000])
def test_nearest_neighbours_are_within_tolerance_for_large_inputs(frame, size):
    counts_pdf, vectors = _make_sparse_vectors(frame, size)
    neighbours = find_nearest_neighbours(
        vectors, 5, tolerance=0.05, accuracy=0.98, block_rows=32
    )
    rows = values(neighbours, "id", "position", "neighbour_id", "similarity")
    assert (neighbour_shortfalls(counts_pdf, rows, 5) <= 0.05).mean() >= 0.95
