"""Executor-side tasks of the Pitman-Yor language model: bigram counting, Gibbs sampling and lookups.

The model is a Chinese restaurant franchise. Each context word has a restaurant whose customers are the words that
follow it, and each of its tables sends one customer to a shared root restaurant. The root has an open vocabulary, so
it has one table per known word, and its new-table probability is the probability of an unknown word.

Bigrams are partitioned into the cells of a square grid by the hashes of their two words. This limits skew, as even
the most frequent word is spread over a whole row and column. Per-word totals are stored in a word bucket (``shelf``),
chosen by the word's hash alone.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtime.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    find_strings,
    columns_to_numpy,
    pieces,
    to_contiguous_array,
)
from airtime.llm.parcels import BucketReader, MessageType
from airtime.llm.seating import sample_table_counts
from airtime.llm.words import EncodedWords, string_hashes

# Sentinels that cannot collide with a real word. BOUNDARY ends a text and is the context of the next text's first
# word. ALL_WORDS is the key for totals over all words.
BOUNDARY, ALL_WORDS = "", " "
_NO_CELL = -1

PAIRS = MessageType(0, {"context": "text", "word": "text", "count": "i8"})
PAIR_REQUESTS = MessageType(2, {"context": "text", "word": "text", "asker": "i8"})
WORD_REQUESTS = MessageType(2, {"word": "text", "asker": "i8"})
PAIR_RESPONSES = MessageType(3, {"source": "i4", "count": "i8", "tables": "i8"})
_DRAWS = MessageType(0, {"word": "text", "opening": "f8", "weight": "f8"})

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class PitmanYorPrior:
    """Discount and strength parameters of the context and root restaurants, plus Gibbs sampler settings.

    The sampler runs ``burn_in`` sweeps, then keeps the table counts from each of ``samples`` further sweeps.
    """

    discount: float = 0.8
    strength: float = 10.0
    root_discount: float = 0.6
    root_strength: float = 100.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        discounts = (self.discount, self.root_discount)
        strengths = (self.strength, self.root_strength)
        if min(*discounts, *strengths, self.samples) <= 0 or max(discounts) >= 1:
            raise ValueError(
                "Discounts lie between 0 and 1; strengths and the number of samples are positive."
            )


def tokenise(texts: pa.Array) -> EncodedWords:
    """Split each text into lowercased words followed by ``BOUNDARY``. The last vocabulary entry is ``ALL_WORDS``."""
    words = EncodedWords.split_lowered(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([BOUNDARY, ALL_WORDS], words.vocabulary.type)]
    )
    codes = np.insert(
        words.codes, lengths_to_offsets(words.counts)[1:], len(words.vocabulary)
    )
    return EncodedWords(vocabulary, codes, words.counts + 1)


@dataclass(frozen=True)
class ChineseRestaurantFranchise:
    """Training and lookup tasks for a model with ``side`` by ``side`` grid cells and as many word buckets."""

    prior: PitmanYorPrior
    side: int

    def per_sample(self, prefix: str) -> list[str]:
        """Return a statistic's column names, one per retained sample, most recent first."""
        return [f"{prefix}{lag}" for lag in range(self.prior.samples)]

    @property
    def word_figures(self) -> list[str]:
        """Per-word statistic columns: occurrences, tables serving the word, and tables in its own restaurant."""
        return ["count", *self.per_sample("served"), *self.per_sample("opened")]

    @property
    def seats(self) -> MessageType:
        return MessageType(
            1, PAIRS.columns | dict.fromkeys(self.per_sample("tables"), "i8")
        )

    @property
    def tallies(self) -> MessageType:
        return MessageType(
            0, {"word": "text", "cell": "i4"} | dict.fromkeys(self.word_figures, "i8")
        )

    @property
    def word_answers(self) -> MessageType:
        return MessageType(4, {"source": "i4"} | dict.fromkeys(self.word_figures, "i8"))

    def shelves(self, words: pa.Array) -> np.ndarray:
        return (string_hashes(words) % self.side**2).astype(np.int64)

    def pairs(
        self, tokens: EncodedWords, word_buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct bigram's context, word and cell, and the index of the bigram ending at each token."""
        keys, pair_indices = np.unique(
            np.roll(tokens.codes, 1).astype(np.int64) << 32 | tokens.codes,
            return_inverse=True,
        )
        contexts = keys >> 32
        words = keys & 0xFFFFFFFF
        grid_coords = word_buckets % self.side
        return (
            contexts,
            words,
            grid_coords[contexts] * self.side + grid_coords[words],
            pair_indices,
        )

    def count_pairs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            tokens = tokenise(chunk["text"])
            contexts, words, cells, pair_indices = self.pairs(
                tokens, self.shelves(tokens.vocabulary)
            )
            decode = tokens.vocabulary.take
            yield PAIRS.deal(
                {
                    "context": decode(contexts),
                    "word": decode(words),
                    "count": np.bincount(pair_indices),
                },
                cells,
            )

    def sum_pairs(self, reader: BucketReader) -> Iterator[pa.RecordBatch]:
        """Sum a cell's counts by bigram. The output is sorted alphabetically to make sampling reproducible."""
        pairs = PAIRS.open([])
        for chunk in reader.portions(PAIRS):
            pairs = pa.concat_tables([pairs, chunk])
            (contexts, context_codes), (words, codes) = _dictionary_encode_sorted(
                pairs["context"]
            ), _dictionary_encode_sorted(pairs["word"])
            keys, pair_indices = np.unique(
                context_codes << 32 | codes, return_inverse=True
            )
            decoded = {
                "context": contexts.take(keys >> 32),
                "word": words.take(keys & 0xFFFFFFFF),
            }
            pairs = pa.table(
                decoded
                | {"count": _sum_by_code(pair_indices, pairs["count"], len(keys))}
            )
        yield PAIRS.deal(pairs, reader.bucket)

    def first_seats(self, messages: Batches) -> Iterator[pa.RecordBatch]:
        """Initialise the table count of each repeated bigram to a typical value for its frequency."""
        for cell, pairs in PAIRS.each(messages):
            yield self.seats.deal(
                self._seated(pairs.filter(pc.greater(pairs["count"], 1))), cell
            )

    def lone_tallies(self, messages: Batches) -> Iterator[pa.RecordBatch]:
        """Compute partial word totals from singleton bigrams, which always have exactly one table."""
        for _, pairs in PAIRS.each(messages):
            yield self._tally(
                self._seated(pairs.filter(pc.equal(pairs["count"], 1))), _NO_CELL
            )

    def seat_tallies(self, messages: Batches) -> Iterator[pa.RecordBatch]:
        for cell, seating in self.seats.each(messages):
            yield self._tally(seating, cell)

    def sum_tallies(self, reader: BucketReader) -> Iterator[pa.RecordBatch]:
        partial_totals = reader.read(self.tallies)
        words, codes = _dictionary_encode_sorted(partial_totals["word"])
        sums = {
            name: _sum_by_code(codes, partial_totals[name], len(words))
            for name in self.word_figures
        }
        yield self.tallies.deal(
            {"word": words, "cell": np.full(len(words), _NO_CELL), **sums},
            reader.bucket,
        )

    def draw_words(self, sweep: int, reader: BucketReader) -> Iterator[pa.RecordBatch]:
        """Sample two auxiliary variables per word and send them to the cells that contain it.

        These are the new-table weight of the word's restaurant and the word's weight at the root. Bigrams are
        conditionally independent given them, so all cells can resample in parallel. The root total is treated as fixed.
        """
        prior = self.prior
        partial_totals = reader.read(self.tallies)
        rng = np.random.default_rng([prior.seed, sweep, reader.bucket, 0])
        words, codes = _dictionary_encode_sorted(partial_totals["word"])
        word_tables, context_tables = (
            _sum_by_code(codes, partial_totals[name], len(words))
            for name in ("served0", "opened0")
        )
        new_table_weights = prior.discount * rng.gamma(
            prior.strength / prior.discount + context_tables
        )
        sampled_weights = np.maximum(
            rng.gamma(np.maximum(word_tables, 1) - prior.root_discount), 1e-30
        )
        root_weights = np.where(
            pc.equal(words, ALL_WORDS),
            prior.root_strength + word_tables,
            sampled_weights,
        )
        cells = partial_totals["cell"].to_numpy()
        requested_codes = codes[cells != _NO_CELL]
        draws = {
            "word": words.take(requested_codes),
            "opening": new_table_weights[requested_codes],
            "weight": root_weights[requested_codes],
        }
        yield _DRAWS.deal(draws, cells[cells != _NO_CELL])

    def reseat(
        self, sweep: int, reader: BucketReader, stirling: np.ndarray | None = None
    ) -> Iterator[pa.RecordBatch]:
        draws = reader.read(_DRAWS)
        seating = reader.read(self.seats)
        rng = np.random.default_rng([self.prior.seed, sweep, reader.bucket, 1])
        words, (new_table_weights, root_weights) = to_contiguous_array(
            draws["word"]
        ), columns_to_numpy(draws, "opening", "weight")
        root_probs = (
            root_weights[find_strings(words, seating["word"])]
            / root_weights[words.index(ALL_WORDS).as_py()]
        )
        pair_weights = (
            new_table_weights[find_strings(words, seating["context"])] * root_probs
        )
        table_counts = sample_table_counts(
            seating["count"].to_numpy(),
            pair_weights,
            self.prior.discount,
            rng,
            stirling,
        )
        history = dict(
            zip(
                self.per_sample("tables"),
                [table_counts, *seating.select(self.per_sample("tables")).columns],
            )
        )
        yield self.seats.deal(
            {name: seating[name] for name in PAIRS.columns} | history, reader.bucket
        )

    def answer_words(self, reader: BucketReader) -> Iterator[pa.RecordBatch]:
        """Look up the statistics of each requested word, preserving request order. Unknown words get zeros."""
        word_totals = reader.read(self.tallies)
        for requests in reader.portions(WORD_REQUESTS):
            indices = find_strings(
                to_contiguous_array(word_totals["word"]), requests["word"]
            )
            stats = {
                name: np.append(word_totals[name].to_numpy(), 0)[indices]
                for name in self.word_figures
            }
            yield self.word_answers.deal(
                stats | _source_bucket_column(reader, len(indices)),
                requests["asker"].to_numpy(),
            )

    def answer_pairs(self, reader: BucketReader) -> Iterator[pa.RecordBatch]:
        """Look up each requested bigram's occurrence count and its table count summed over the samples."""
        pairs = reader.read(PAIRS)
        seating = reader.read(self.seats)
        (contexts, context_codes), (words, codes) = _dictionary_encode_sorted(
            pairs["context"]
        ), _dictionary_encode_sorted(pairs["word"])
        keys = context_codes << 32 | codes
        counts = np.append(pairs["count"].to_numpy(), 0)
        table_counts = counts * self.prior.samples
        table_counts[counts > 1] = sum(
            columns_to_numpy(seating, *self.per_sample("tables"))
        )
        for requests in reader.portions(PAIR_REQUESTS):
            requested_keys = find_strings(
                contexts, requests["context"]
            ) << 32 | find_strings(words, requests["word"])
            indices = find_sorted(keys, requested_keys)
            responses = {
                "count": counts[indices],
                "tables": table_counts[indices],
            } | _source_bucket_column(reader, len(indices))
            yield PAIR_RESPONSES.deal(responses, requests["asker"].to_numpy())

    def _seated(self, pairs: pa.Table) -> pa.Table:
        table_counts = np.ceil(pairs["count"].to_numpy() ** self.prior.discount).astype(
            np.int64
        )
        return pa.table(
            dict(zip(pairs.column_names, pairs.columns))
            | dict.fromkeys(self.per_sample("tables"), table_counts)
        )

    def _tally(self, seating: pa.Table, cell: int) -> pa.RecordBatch:
        encoded = pa.concat_arrays(
            [
                to_contiguous_array(seating["context"]),
                to_contiguous_array(seating["word"]),
            ]
        ).dictionary_encode()
        context_codes, word_codes = encoded.indices.to_numpy().reshape(2, -1)
        words = pa.concat_arrays([encoded.dictionary, pa.array([ALL_WORDS])])
        table_counts = seating.select(self.per_sample("tables")).columns
        agg_inputs = [
            (word_codes, seating["count"]),
            *(
                (codes, column)
                for codes in (word_codes, context_codes)
                for column in table_counts
            ),
        ]
        sums = [
            _sum_by_code(codes, column, len(words) - 1) for codes, column in agg_inputs
        ]
        stats = {
            name: np.append(values, values.sum())
            for name, values in zip(self.word_figures, sums)
        }
        return self.tallies.deal(
            {"word": words, "cell": np.full(len(words), cell), **stats},
            self.shelves(words),
        )


def _dictionary_encode_sorted(strings: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct strings and each input string's index into them."""
    encoded = to_contiguous_array(strings).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _sum_by_code(codes: np.ndarray, values: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.bincount(codes, values.to_numpy(), size).astype(np.int64)


def _source_bucket_column(reader: BucketReader, num_rows: int) -> dict[str, np.ndarray]:
    return {"source": np.full(num_rows, reader.bucket, np.int32)}
