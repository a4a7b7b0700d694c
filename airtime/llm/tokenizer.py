"""Encoding and decoding for SentencePiece BPE models, with output identical to the SentencePiece library's."""

import itertools
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from airtime.llm.arrays import (
    lengths_to_offsets,
    strings_from_bytes,
    list_lengths,
    make_list_array,
    row_sums,
    make_struct_array,
    to_bytes,
)
from airtime.llm.documents import (
    repartition_if_small,
    broadcast_model,
    text,
    make_text_udf,
    with_struct_fields,
)
from airtime.llm.merges import BacktrackingEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_CHARS = 32
_DECODE_BATCH_ROWS = 500


class Tokenizer:
    """Encodes and decodes batches of texts with a model loaded by ``load_tokenizer``."""

    def __init__(self, model: "ModelProto"):
        self.begin_id = model.trainer_spec.bos_id
        self.end_id = model.trainer_spec.eos_id
        self._leading_space = model.normalizer_spec.add_dummy_prefix
        self._byte_ids = [0] * 256
        pieces, surfaces = {}, []
        for token_id, entry in enumerate(model.pieces):
            if entry.type == entry.NORMAL:
                piece = entry.piece.replace(_SPACE_MARK, " ")
                pieces[piece] = token_id, entry.score
                surfaces.append(piece.encode())
            elif entry.type == entry.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            else:
                surfaces.append(
                    model.trainer_spec.unk_surface.encode()
                    if entry.type == entry.UNKNOWN
                    else b""
                )
        self._alphabet = frozenset(piece for piece in pieces if len(piece) == 1)
        if any(
            " " in piece.lstrip(" ")
            or "\n" in piece
            or not self._alphabet >= set(piece)
            for piece in pieces
        ):
            raise ValueError(
                "Pieces must consist of known characters, and must not span words or lines."
            )
        self._encoder = BacktrackingEncoder(pieces)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_byte = np.isin(np.arange(len(surfaces)), self._byte_ids)
        self._opens_word = np.isin(
            np.arange(len(surfaces)),
            [pieces[piece][0] for piece in pieces if piece[0] == " "],
        )
        self._known_words: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, continued: bool = False) -> pa.ListArray:
        """Encode each text as token ids. Set ``continued`` for continuation texts to omit the model's leading space.

        No piece spans two words, so each distinct word is encoded once.
        """
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        if self._leading_space and not continued:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, lengths = to_bytes(texts)
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        text_offsets = lengths_to_offsets(lengths)
        is_boundary = np.append(is_newline, True)
        is_boundary[1:-1] |= is_newline[:-1] | (is_space[1:] & ~is_space[:-1])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_bytes(data, np.diff(word_offsets)).dictionary_encode()
        packed_ids, sizes = to_bytes(self._encode_distinct(words).take(words.indices))
        return make_list_array(
            packed_ids.view(np.int32),
            row_sums(sizes // 4, np.diff(np.searchsorted(word_offsets, text_offsets))),
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null lists decode to empty strings, and null ids are skipped."""
        flat_ids = sequences.flatten()
        counts = list_lengths(sequences)
        if flat_ids.null_count:
            flat_ids, counts = flat_ids.drop_null(), row_sums(
                flat_ids.is_valid().to_numpy(zero_copy_only=False), counts
            )
        ids = flat_ids.to_numpy()
        sequence_offsets = lengths_to_offsets(counts)
        data, sizes = to_bytes(
            self._mend_characters(self._surfaces.take(flat_ids), ids, sequence_offsets)
        )
        byte_offsets = lengths_to_offsets(sizes)
        starts = byte_offsets[sequence_offsets[:-1]]
        lengths = np.diff(byte_offsets[sequence_offsets])
        has_prefix = (lengths > 0) & self._leading_space
        has_prefix[has_prefix] = self._opens_word[
            ids[np.searchsorted(byte_offsets, starts[has_prefix], "right") - 1]
        ]
        return strings_from_bytes(
            np.delete(data, starts[has_prefix]), lengths - has_prefix
        )

    def _encode_distinct(self, words: pa.DictionaryArray) -> pa.Array:
        """Return the packed token ids of each dictionary word, caching short repeated words for later batches."""
        cache = self._known_words
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            cache.get(word) or array("i", self._encode_word(word)).tobytes()
            for word in distinct_words
        ]
        if len(cache) >= _WORD_CACHE_SIZE:
            cache.clear()
        is_short = pc.utf8_length(words.dictionary).to_numpy() <= _MAX_CACHED_WORD_CHARS
        cache.update(
            itertools.compress(
                zip(distinct_words, encoded),
                is_short & (np.bincount(words.indices.to_numpy()) > 1),
            )
        )
        return pa.array(encoded, pa.binary())

    def _encode_word(self, word: str) -> list[int]:
        if self._alphabet.issuperset(word):
            return self._encoder.encode(word)
        tokens = []
        for in_alphabet, characters in itertools.groupby(
            word, self._alphabet.__contains__
        ):
            run = "".join(characters)
            tokens += (
                self._encoder.encode(run)
                if in_alphabet
                else [self._byte_ids[byte] for byte in run.encode()]
            )
        return tokens

    def _mend_characters(
        self, surfaces: pa.Array, ids: np.ndarray, sequence_offsets: np.ndarray
    ) -> pa.Array:
        """Replace each byte token that is not part of a valid UTF-8 sequence with U+FFFD."""
        byte_token_indices = np.flatnonzero(self._is_byte[ids])
        run_starts = np.flatnonzero(
            (np.diff(byte_token_indices, prepend=-2) > 1)
            | np.isin(byte_token_indices, sequence_offsets)
        )
        runs = np.insert(to_bytes(surfaces.take(byte_token_indices))[0], run_starts, 0)
        sanitised = re.sub(
            "[\udc80-\udcff]", "?", runs.tobytes().decode(errors="surrogateescape")
        ).encode()
        is_invalid = np.zeros(len(ids), bool)
        is_invalid[
            np.insert(byte_token_indices, run_starts, 0)[
                np.frombuffer(sanitised, np.uint8) != runs
            ]
        ] = True
        return (
            pc.if_else(is_invalid, "�".encode(), surfaces)
            if is_invalid.any()
            else surfaces
        )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a SentencePiece model on the driver, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only BPE models with byte fallback and no normalisation are supported. Other models raise ``ValueError``.
    """
    model = ModelProto.FromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        trainer.model_type != TrainerSpec.BPE
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "The model must be of the byte-pair type, with byte fallback and spaces before words."
        )
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
    ):
        raise ValueError("The model must not normalise text.")
    if any(entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces):
        raise ValueError("The model must not have user-defined or unused pieces.")
    return Tokenizer(model)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full text without BOS or EOS, and ``decoded`` if ``round_trip`` is set.

    Rows are encoded independently and without a shuffle, so document ids and duplicate rows have no effect. Null and
    empty texts have no tokens, and invalid UTF-8 bytes are treated as U+FFFD. Ties between merge scores go to the
    leftmost merge. Other columns pass through unless an output column replaces them, and empty input produces empty
    output.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return (
            make_struct_array(ids=ids, decoded=tokenizer_bc.value.decode(ids))
            if round_trip
            else make_struct_array(ids=ids)
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_struct_fields(
        repartition_if_small(docs),
        make_text_udf(encode, schema)(F.make_valid_utf8(text())),
    )


def decode_documents(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the ``ids`` column and add the text as ``decoded``.

    Null and empty lists decode to an empty string. Null and control ids are skipped, invalid UTF-8 bytes become U+FFFD,
    and out-of-range ids raise an error. Other columns pass through unless the output column replaces them.
    """
    tokenizer_bc = broadcast_model(df.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        batches = (
            ids[start : start + _DECODE_BATCH_ROWS]
            for start in range(0, len(ids), _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays([tokenizer_bc.value.decode(batch) for batch in batches])

    return with_struct_fields(
        df, F.struct(decode(F.col("ids").cast("array<int>")).alias("decoded"))
    )
