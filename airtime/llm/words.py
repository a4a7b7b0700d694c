"""Batch tokenization of texts into dictionary-encoded words."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airtime.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    make_list_array,
    concat_ranges,
    row_sums,
    to_contiguous_array,
)


@dataclass(frozen=True)
class EncodedWords:
    """``codes`` holds the words of all texts as indices into ``vocabulary``; ``counts`` is each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Tokenize on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(to_contiguous_array(texts))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), list_lengths(words))

    @classmethod
    def split_lowered(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Lowercase ASCII letters, then tokenize with ``split``."""
        return cls.split(pc.ascii_lower(texts))

    @classmethod
    def split_letters(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Tokenize into lowercase alphanumeric runs. In scripts written without spaces, each character is a token."""
        raw_tokens = cls.split(texts)
        cleaned_vocab = pc.replace_substring_regex(
            pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM\pN]+", " "
        )
        subtokens = cls.split(
            pc.replace_substring_regex(
                cleaned_vocab, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
            )
        )
        lengths = subtokens.counts[raw_tokens.codes]
        codes = subtokens.codes[
            concat_ranges(
                lengths_to_offsets(subtokens.counts)[raw_tokens.codes], lengths
            )
        ]
        return cls(subtokens.vocabulary, codes, row_sums(lengths, raw_tokens.counts))

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike codes, hashes are stable across batches."""
        return string_hashes(self.vocabulary)[self.codes]

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode each span of words into a string joined by single spaces."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, lengths)])
        return pc.binary_join(
            make_list_array(words, lengths), pa.scalar(" ", words.type)
        )


def string_hashes(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
