"""Test benchmark decontamination, comparing the edit index with a brute-force edit-distance search."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtime.llm.decontamination import find_leaks
from airtime.llm.edit_index import EditIndex, MatchSettings, substring_edit_distance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_prose,
)

BENCHMARK_ITEMS = [generate_prose(n, 8 + 2 * n) for n in range(30)]


def reference_edit_distance(pattern: list, sequence: list) -> int:
    row = [0] * (len(sequence) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, other in enumerate(sequence):
            row.append(
                min(
                    prev_row[pos] + (symbol != other),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return min(row)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_vector_edit_distance_matches_reference(pattern, sequence):
    assert substring_edit_distance(pattern, sequence) == reference_edit_distance(
        pattern, sequence
    )


def test_index_has_high_recall_and_no_false_positives():
    texts = []
    for n in range(900):
        item = BENCHMARK_ITEMS[n % len(BENCHMARK_ITEMS)]
        passage = apply_random_edits(item, n, len(item.split()) * (n % 7) // 25)
        texts.append(
            f"{generate_prose(n + 100, n % 3 * 15)} {passage} {generate_prose(-n - 100, n % 4 * 10)}"
        )
    expected = set()
    for doc_id, text in enumerate(texts):
        for item, pattern in enumerate(
            item.replace(".", "").split() for item in BENCHMARK_ITEMS
        ):
            if 5 * (
                distance := substring_edit_distance(
                    pattern, text.replace(".", "").split()
                )
            ) <= len(pattern):
                expected.add((doc_id, item, distance))
    index = EditIndex(pa.array(BENCHMARK_ITEMS), MatchSettings())
    actual = {
        (doc_id, *match)
        for doc_id, hits in enumerate(index.search(pa.array(texts)))
        for match in hits.items()
    }
    assert {match for match in expected if match[2] == 0} < actual <= expected
    assert len(actual) / len(expected) > 0.98 and index.measured_recall >= 0.98


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_detects_leaks_regardless_of_case_punctuation_and_position(spark, index_bytes):
    chinese = "这是一个为了测试而编造的句子"
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (3, BENCHMARK_ITEMS[3]),
        (40, BENCHMARK_ITEMS[3]),
        (41, None),
        (42, "one"),
        (None, chinese),
    ]
    halves = BENCHMARK_ITEMS[20][:200], BENCHMARK_ITEMS[20][200:]
    reformatted = BENCHMARK_ITEMS[9].upper().replace(" ", "!! | ")
    texts = [
        f"{generate_prose(77, 100_000)} {BENCHMARK_ITEMS[3]}",
        f"{reformatted} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]}",
        f"前面{chinese}。",
        *halves,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        find_leaks(
            documents(spark, texts),
            make_benchmark_df(spark, items),
            index_bytes=index_bytes,
        )
    )
    assert [row.leaks for row in rows[:3]] == [
        [(3, 0), (40, 0)],
        [(1, 0), (9, 0)],
        [(None, 0)],
    ]
    assert [row.contaminated for row in rows] == [True] * 3 + [False] * (len(texts) - 3)


@settings(max_examples=100, deadline=None, database=None)
@given(
    *(
        st.lists(st.text("abc", max_size=max_words), min_size=1, max_size=8)
        for max_words in (5, 12)
    )
)
def test_short_items_use_exact_matching(items, texts):
    index = EditIndex(pa.array(map(" ".join, items)), MatchSettings())
    expected = [
        {item_id: 0 for item_id, item in enumerate(items) if item and item in text}
        for text in texts
    ]
    assert index.search(pa.array(map(" ".join, texts))) == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 600])
def test_short_items_are_reported_separately(spark, index_bytes):
    items = [
        (0, BENCHMARK_ITEMS[0]),
        (1, "Who painted the blue moon?"),
        (2, "moon"),
        (3, "blue moon"),
        (4, "?"),
    ]
    texts = [
        "So: WHO painted, the blue moon",
        f"{BENCHMARK_ITEMS[0]} moon",
        "who painted the blue",
        "moonlight",
        None,
    ]
    rows = collect_sorted_by_id(
        find_leaks(
            documents(spark, texts),
            make_benchmark_df(spark, items),
            index_bytes=index_bytes,
        )
    )
    assert [row.short_leaks for row in rows] == [[1, 2, 3], [2], [], [], []]
    assert [(row.leaks, row.contaminated) for row in rows[:2]] == [
        ([], False),
        ([(0, 0)], True),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert not any(
        row.contaminated
        for row in find_leaks(
            documents(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
        ).collect()
    )
