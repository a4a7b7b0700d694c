"""Tests for exact passage and byte deduplication against brute force, and for the underlying suffix array."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtime.llm import fragments
from airtime.llm.documents import select_keyed_texts
from airtime.llm.substrings import remove_repeated_passages
from airtime.llm.suffix_array import SuffixArray
from airtime.llm.suffix_dedup import remove_repeated_bytes
from airtime.llm.words import EncodedWords
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_prose,
    make_docs_df,
    words,
)


def build_corpus() -> list[str | None]:
    passage = generate_prose(1, 70)
    line = generate_prose(2, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(3, 30_000),
        passage + "\n" + passage,
    ]
    texts += [
        f"{generate_prose(n, n % 40)}\n{passage}  {generate_prose(-n, 25)}"
        for n in range(10, 40)
    ]
    texts += [
        f"{generate_prose(n, 20)} {line} {generate_prose(n + 5000, 20)}"
        for n in range(100, 900)
    ]
    texts += [
        apply_random_edits(generate_prose(4, 200), n, n % 4) for n in range(60)
    ] + [generate_prose(5, 60)] * 700
    texts += [generate_prose(n, 150, vocabulary=2) for n in range(20)]
    random.Random(0).shuffle(texts)
    return texts


def reference_passage_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - window + 1):
            if (passage := tuple(tokens[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated.append(
            [word for pos, word in enumerate(tokens) if pos not in removed_positions]
        )
    return deduplicated


def reference_removed_bytes(texts: list[str | None], length: int) -> list[set[int]]:
    seen, removed_positions = set(), []
    for data in ((text or "").encode() for text in texts):
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed_positions.append(
            {
                pos + offset
                for pos, substring in enumerate(substrings)
                if substring in seen
                for offset in range(length)
            }
        )
        seen.update(substrings)
    return removed_positions


@pytest.mark.parametrize(
    "window, bucket_bytes, portion",
    [(20, 3 << 20, 100_000), (20, 4000, 7), (3, 50_000, 500)],
)
def test_passage_dedup_matches_brute_force(
    spark, monkeypatch, window, bucket_bytes, portion
):
    monkeypatch.setattr(fragments, "_PORTION_FRAGMENTS", portion)
    texts = build_corpus()
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), window, bucket_bytes)
    )
    for row, text, expected_words in zip(
        rows, texts, reference_passage_dedup(texts, window), strict=True
    ):
        assert words(row.kept_text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words(text)),
            len(words(text)) - len(expected_words),
        )


@pytest.mark.parametrize(
    "length, bucket_bytes, portion",
    [(50, 1 << 20, 100_000), (50, 3000, 90), (9, 90_000, 9000)],
)
def test_byte_dedup_matches_brute_force(
    spark, monkeypatch, length, bucket_bytes, portion
):
    monkeypatch.setattr(fragments, "_PORTION_FRAGMENTS", portion)
    texts = build_corpus()
    rows = collect_sorted_by_id(
        remove_repeated_bytes(documents(spark, texts), length, bucket_bytes)
    )
    for row, text, removed_positions in zip(
        rows, texts, reference_removed_bytes(texts, length), strict=True
    ):
        data = (text or "").encode()
        assert bytes(row.kept_bytes) == bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        assert (row.n_bytes, row.n_removed) == (len(data), len(removed_positions))
        assert [span.start for span in row.removed] == sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )


def test_passage_dedup_preserves_whitespace(spark):
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            documents(spark, ["a b c", " x\ty\na  b c\n\nz\n"]), window=3
        )
    )
    assert rows[1].kept_text == " x\ty\nz\n"
    assert rows[1].removed == [(2, 5)]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_identical_rows_are_not_deduplicated_against_each_other_and_null_ids_sort_last(
    spark, operator
):
    text = generate_prose(1, 40)
    other_text = generate_prose(2, 40)
    rows = operator(
        make_docs_df(
            spark, [(None, text), (7, text), (7, text), (9, text), (9, other_text)]
        )
    ).collect()
    outcomes = sorted(
        (row.doc_id or 99, row.text == text, row.n_removed > 0) for row in rows
    )
    assert outcomes == [
        (7, True, False),
        (7, True, False),
        (9, False, False),
        (9, True, True),
        (99, True, True),
    ]


def test_balanced_partitioner_avoids_skew_from_frequent_line(spark):
    texts = [
        f"{generate_prose(n, 20)} {generate_prose(0, 12)} {generate_prose(n + 9000, 20)}"
        for n in range(1, 4000)
    ]
    keyed_df = select_keyed_texts(documents(spark, texts)).selectExpr("*", "0 AS start")
    base_partitioner = fragments.FragmentPartitioner(
        fragments.WindowSearch(EncodedWords.split, None, 20, (3, 10, 20), True, 0),
        buckets=100,
    )

    def get_max_bucket_fraction(partitioner: fragments.FragmentPartitioner) -> float:
        payloads_pdf = pa.Table.from_batches(
            partitioner.parcels(keyed_df.toArrow().to_batches())
        ).to_pandas()
        bucket_sizes = payloads_pdf.payload.map(len).groupby(payloads_pdf.bucket).sum()
        return bucket_sizes.max() / bucket_sizes.sum()

    assert get_max_bucket_fraction(base_partitioner) > 0.1
    assert get_max_bucket_fraction(base_partitioner.balanced(keyed_df)) < 0.04


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()), max_size=120),
    st.integers(1, 20),
)
def test_two_stage_sort_orders_suffixes_and_computes_common_prefix_lengths(
    flagged_bytes, depth
):
    data = np.array([byte for byte, _ in flagged_bytes], np.uint8)
    mask = np.array([flag for _, flag in flagged_bytes], bool)
    suffix_array = SuffixArray(data, depth)
    order = suffix_array.sort(mask)
    prefixes = [
        (data.tobytes() + bytes(depth))[start : start + depth] for start in order
    ]
    assert sorted(order) == list(np.flatnonzero(mask))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert list(suffix_array.common_prefixes(order)) == expected_lcp
