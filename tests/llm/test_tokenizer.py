"""Tests that the backtracking encoder and the decoder match SentencePiece."""

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from airtime.llm.tokenizer import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "ing",
    "a",
    "aa",
    "=",
    "--",
    ");",
    "é",
    "東",
    "😀",
    "<s>",
    "0",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encode_matches_sentencepiece_on_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_on_piece_pairs_and_long_runs(tokenizer, library):
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    texts = [piece + pieces[n * 7919 % len(pieces)] for n, piece in enumerate(pieces)]
    texts += [
        pattern * n + "x"
        for pattern in (" ", "=", "a", "ab")
        for n in (*range(70), 20_001)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999) | st.integers(0, 280) | st.integers(130, 245),
            max_size=9,
        ),
        max_size=4,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(tokenizer, library, sequences):
    decoded = tokenizer.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_document_encode_decode_round_trip(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000),
        generate_prose(2, 10),
        generate_prose(2, 10),
    ]
    rows = collect_sorted_by_id(
        decode_documents(
            encode_documents(documents(spark, texts), tokenizer), tokenizer
        )
    )
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert (
        collect_sorted_by_id(
            encode_documents(documents(spark, texts), tokenizer, round_trip=True)
        )
        == rows
    )


def test_handles_invalid_utf8_and_null_token_ids(spark, tokenizer, library):
    # The input is intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert encode_documents(invalid_utf8_df, tokenizer).first().ids == library.encode(
        "a�b"
    )
    null_ids_df = spark.createDataFrame(
        [(0, None), (1, [None, *library.encode("hi"), None])],
        "doc_id int, ids array<int>",
    )
    assert [
        row.decoded
        for row in collect_sorted_by_id(decode_documents(null_ids_df, tokenizer))
    ] == ["", "hi"]


def test_rejects_non_bpe_model(library, tmp_path):
    model = ModelProto.FromString(library.serialized_model_proto())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte-pair"):
        load_tokenizer(str(tmp_path / "other.model"))
