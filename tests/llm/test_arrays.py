"""Test the array helpers and shuffle serialization against plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airtime.llm.arrays import slices_by_size, rolling_hashes, rolling_min, window_ranks
from airtime.llm.parcels import MessageType
from airtime.llm.words import EncodedWords
from tests.llm.corpora import words

fast_settings = settings(max_examples=200, deadline=None, database=None)


@fast_settings
@given(
    st.lists(
        st.tuples(
            st.text(),
            st.integers(-(2**63), 2**63 - 1),
            st.text(),
            st.sampled_from([0, 7, 2**40]),
        )
    )
)
def test_serialization_round_trip_preserves_row_order_per_bucket(rows):
    message_type = MessageType(3, {"first": "text", "number": "i8", "second": "text"})
    schema = pa.schema(
        {"first": pa.string(), "number": pa.int64(), "second": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(message_type.columns, row)) for row in rows], schema
    )
    messages = message_type.deal(table, np.array([row[3] for row in rows], np.int64))
    decoded = [
        (*row.values(), bucket)
        for bucket, part in message_type.each([messages])
        for row in part.to_pylist()
    ]
    assert decoded == sorted(rows, key=lambda row: row[3])
    assert len(message_type.open(messages["payload"].to_pylist())) == len(rows)


@fast_settings
@given(st.lists(st.sampled_from([0, 1, 2**31 - 1]), max_size=60), st.integers(1, 12))
def test_rolling_min_hashes_and_ranks_match_window_contents(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    array = np.array(values, np.uint64)
    assert list(rolling_min(array, window_size)) == [min(window) for window in windows]
    assert len(
        set(zip(windows, rolling_hashes(array, window_size), strict=True))
    ) == len(set(windows))
    ranks = window_ranks(array.astype(np.int32), np.arange(len(windows)), window_size)
    assert list(ranks) == [sorted(set(windows)).index(window) for window in windows]


@fast_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aÉ東")))
def test_words_are_split_on_ascii_whitespace(texts):
    encoded = EncodedWords.split(pa.array(texts, pa.string()))
    assert list(encoded.counts) == [len(words(text)) for text in texts]
    assert encoded.vocabulary.take(encoded.codes).to_pylist() == [
        word for text in texts for word in words(text)
    ]


def test_slices_exceed_target_size_by_at_most_one_text():
    texts = pa.array(["ab", "", "c" * 50, "def", "ghi", "jkl", "mno"])
    assert [len(texts[row_slice]) for row_slice in slices_by_size(texts, 10)] == [
        3,
        3,
        1,
    ]
