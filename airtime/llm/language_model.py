"""Perplexity scoring with a fully distributed hierarchical Pitman-Yor bigram model (Teh, 2006).

The model is never collected or broadcast, and no word or bigram is pruned. Each chunk of texts being scored sends
lookup requests for its distinct words and bigrams to the model's buckets, and the responses are shuffled back to it.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    lengths_to_offsets,
    columns_to_numpy,
    pieces,
    stable_argsort,
    to_contiguous_array,
)
from airtime.llm.documents import (
    DOC_KEY,
    key,
    select_keyed_texts,
    total_text_bytes,
    join_results,
)
from airtime.llm.franchise import (
    PAIR_RESPONSES,
    PAIR_REQUESTS,
    WORD_REQUESTS,
    Batches,
    ChineseRestaurantFranchise,
    PitmanYorPrior,
    tokenise,
)
from airtime.llm.parcels import (
    MESSAGE_SCHEMA,
    BucketReader,
    MessageType,
    bucket_count,
    apply_per_bucket,
    store_parcels,
)
from airtime.llm.seating import MAX_TABULATED_CUSTOMERS, log_stirling
from airtime.llm.words import EncodedWords
from airtime.sources.scratch import (
    IterationCheckpointer,
    ScratchDir,
    materialize,
    short_lived_shuffles,
)

# Each chunk is a single message wrapping the three below, so a file split cannot separate them.
_CHUNK = MessageType(0, {"part": "text"})
_VOCABULARY = MessageType(0, {"word": "text", "shelf": "i4"})
_TOKENS = MessageType(1, {"code": "i4"})
_TEXTS = MessageType(2, {"id": "i8", "variant": "i4", "n_tokens": "i8"})
_SCORES_SCHEMA = "id long, variant int, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, stored as bucketed messages.

    ``pairs`` holds all bigram counts, ``seats`` the table counts of repeated bigrams, and ``words`` per-word totals.
    """

    franchise: ChineseRestaurantFranchise
    pairs: DataFrame
    seats: DataFrame
    words: DataFrame
    vocabulary_size: int


def fit_language_model(
    docs: DataFrame, prior: PitmanYorPrior = PitmanYorPrior(), cell_bytes: int = 6 << 20
) -> LanguageModel:
    """Fit the model by counting all bigrams in the texts and Gibbs sampling their table counts.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token per row. A null text is treated
    as empty, and duplicate rows are counted each time they occur. Empty input gives an empty vocabulary. Each grid
    cell holds the bigrams of about ``cell_bytes`` of text. Fitting is deterministic for the same texts, prior and grid.
    """
    spark = docs.sparkSession
    franchise = ChineseRestaurantFranchise(
        prior,
        math.ceil(math.sqrt(bucket_count(spark, total_text_bytes(docs), cell_bytes))),
    )
    shuffle_apply = functools.partial(_shuffle_and_apply, franchise)
    model_dir = ScratchDir(spark)
    with short_lived_shuffles(spark), ScratchDir(spark) as scratch:
        pairs = store_parcels(
            model_dir,
            shuffle_apply(
                franchise.sum_pairs,
                _map_to_messages(franchise.count_pairs, select_keyed_texts(docs)),
            ),
        )
        singleton_totals = store_parcels(
            scratch,
            shuffle_apply(
                franchise.sum_tallies, _map_to_messages(franchise.lone_tallies, pairs)
            ),
        )
        checkpointer = IterationCheckpointer(spark)
        stirling = log_stirling(MAX_TABULATED_CUSTOMERS, prior.discount)
        seating = store_parcels(
            checkpointer, _map_to_messages(franchise.first_seats, pairs)
        )
        for sweep in range(prior.burn_in + prior.samples):
            draws = shuffle_apply(
                functools.partial(franchise.draw_words, sweep),
                singleton_totals,
                _map_to_messages(franchise.seat_tallies, seating),
            )
            resample = functools.partial(franchise.reseat, sweep, stirling=stirling)
            seating = store_parcels(
                checkpointer, shuffle_apply(resample, draws, seating)
            )
        word_totals = store_parcels(
            model_dir,
            shuffle_apply(
                franchise.sum_tallies,
                singleton_totals,
                _map_to_messages(franchise.seat_tallies, seating),
            ),
        )

    def count_entries(parcels: Batches) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"size": [sum(len(rows) for _, rows in franchise.tallies.each(parcels))]}
        )

    num_entries = (
        word_totals.mapInArrow(count_entries, "size long").agg(F.sum("size")).first()[0]
    )
    return LanguageModel(
        franchise,
        pairs,
        seating,
        word_totals,
        vocabulary_size=num_entries - 1 if num_entries else 0,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, each text's log10 probability including its end-of-text token, and per-token ``perplexity``.

    A token's probability is its predictive probability averaged over the Gibbs samples. All out-of-vocabulary words
    count as one outcome. Also adds ``n_tokens``, ``n_known``, the model's ``train_tokens``, and ``base_score``, the
    log10 probability under a unigram baseline with add-0.5 smoothing.

    A null or empty text is scored as just the end-of-text token. Scores depend only on the text, so null ids are safe
    and duplicate rows get the same score. Other columns pass through unless a result column replaces them, and empty
    input gives empty output.
    """
    spark = docs.sparkSession
    scorer = _Scorer(model.franchise, model.vocabulary_size)
    shuffle_apply = functools.partial(_shuffle_and_apply, model.franchise)
    with short_lived_shuffles(spark), ScratchDir(spark) as scratch:
        store = functools.partial(store_parcels, scratch)
        chunks = store(
            _map_to_messages(
                functools.partial(_numbered_chunks, model.franchise),
                select_keyed_texts(docs),
            )
        )
        word_responses = store(
            shuffle_apply(
                model.franchise.answer_words,
                model.words,
                _map_to_messages(scorer.ask_words, chunks),
            )
        )
        pair_responses = store(
            shuffle_apply(
                model.franchise.answer_pairs,
                model.pairs,
                model.seats,
                _map_to_messages(scorer.ask_pairs, chunks),
            )
        )
        scores = materialize(
            shuffle_apply(
                scorer.score,
                chunks,
                word_responses,
                pair_responses,
                schema=_SCORES_SCHEMA,
            ).dropDuplicates(list(DOC_KEY))
        )
    return join_results(
        docs,
        scores.withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))),
        key(),
    )


def _map_to_messages(work: Callable[[Batches], Batches], df: DataFrame) -> DataFrame:
    return df.mapInArrow(work, MESSAGE_SCHEMA)


def _shuffle_and_apply(
    franchise: ChineseRestaurantFranchise,
    work: Callable[[BucketReader], Batches],
    *parcels: DataFrame,
    schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    return apply_per_bucket(
        functools.reduce(DataFrame.union, parcels), franchise.side**2, work, schema
    )


def _numbered_chunks(
    franchise: ChineseRestaurantFranchise, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Tokenise each chunk into one message with a unique bucket id. Words are hashed once here for all later steps."""
    for chunk_index, chunk in enumerate(pieces(batches)):
        bucket = TaskContext.get().partitionId() << 32 | chunk_index
        tokens = tokenise(chunk["text"])
        messages = [
            _VOCABULARY.deal(
                {
                    "word": tokens.vocabulary,
                    "shelf": franchise.shelves(tokens.vocabulary),
                },
                bucket,
            ),
            _TOKENS.deal({"code": tokens.codes}, bucket),
            _TEXTS.deal(
                chunk.append_column("n_tokens", pa.array(tokens.counts)), bucket
            ),
        ]
        yield _CHUNK.deal({"part": pa.concat_batches(messages)["payload"]}, bucket)


@dataclass(frozen=True)
class _Scorer:
    franchise: ChineseRestaurantFranchise
    vocabulary_size: int

    def ask_words(self, parcels: Batches) -> Iterator[pa.RecordBatch]:
        for bucket, chunk in _CHUNK.each(parcels):
            _, tokens, word_buckets = _unpack(chunk)
            yield WORD_REQUESTS.deal(
                {
                    "word": tokens.vocabulary,
                    "asker": np.full(len(word_buckets), bucket),
                },
                word_buckets,
            )

    def ask_pairs(self, parcels: Batches) -> Iterator[pa.RecordBatch]:
        for bucket, chunk in _CHUNK.each(parcels):
            _, tokens, word_buckets = _unpack(chunk)
            context_codes, word_codes, cells, _ = self.franchise.pairs(
                tokens, word_buckets
            )
            decoded = {
                "context": tokens.vocabulary.take(context_codes),
                "word": tokens.vocabulary.take(word_codes),
            }
            yield PAIR_REQUESTS.deal(
                decoded | {"asker": np.full(len(cells), bucket)}, cells
            )

    def score(self, reader: BucketReader) -> Iterator[pa.RecordBatch]:
        franchise = self.franchise
        prior = self.franchise.prior
        texts, tokens, word_buckets = _unpack(reader.read(_CHUNK))
        context_codes, word_codes, cells, pair_indices = franchise.pairs(
            tokens, word_buckets
        )
        pair_counts, table_counts = columns_to_numpy(
            _restore_request_order(reader.read(PAIR_RESPONSES), cells),
            "count",
            "tables",
        )
        word_stats = _restore_request_order(
            reader.read(franchise.word_answers), word_buckets
        )
        word_counts = word_stats["count"].to_numpy()
        word_tables, context_tables = (
            np.stack(columns_to_numpy(word_stats, *franchise.per_sample(name)))
            for name in ("served", "opened")
        )

        oov_weight = prior.root_strength + prior.root_discount * self.vocabulary_size
        root_probs = np.where(
            word_counts > 0, word_tables - prior.root_discount, oov_weight
        ) / (prior.root_strength + word_tables[:, -1:])
        backoff_mass = (
            (prior.strength + prior.discount * context_tables)[:, context_codes]
            * root_probs[:, word_codes]
        ).mean(axis=0)
        discounted_counts = pair_counts - prior.discount * table_counts / prior.samples
        bigram_probs = (discounted_counts + backoff_mass) / (
            prior.strength + word_counts[context_codes]
        )
        unigram_probs = (word_counts + 0.5) / (
            word_counts[-1] + 0.5 * (self.vocabulary_size + 1)
        )

        text_offsets = lengths_to_offsets(tokens.counts)[:-1]
        metrics = {
            "n_known": np.add.reduceat(
                (word_counts > 0)[tokens.codes], text_offsets, dtype=np.int64
            ),
            "train_tokens": np.full(len(text_offsets), word_counts[-1]),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[tokens.codes], text_offsets
            ),
            "score": np.add.reduceat(
                np.log10(bigram_probs)[pair_indices], text_offsets
            ),
        }
        yield from pa.table(
            {name: texts[name] for name in _TEXTS.columns} | metrics
        ).to_batches()


def _unpack(chunk: pa.Table) -> tuple[pa.Table, EncodedWords, np.ndarray]:
    payloads = chunk["part"].cast(pa.binary()).to_pylist()
    vocabulary, codes, texts = (
        message_type.open([payload])
        for message_type, payload in zip((_VOCABULARY, _TOKENS, _TEXTS), payloads)
    )
    tokens = EncodedWords(
        to_contiguous_array(vocabulary["word"]),
        codes["code"].to_numpy(),
        texts["n_tokens"].to_numpy(),
    )
    return texts, tokens, vocabulary["shelf"].to_numpy()


def _restore_request_order(
    responses: pa.Table, request_buckets: np.ndarray
) -> pa.Table:
    """Reorder responses to match the requests sent to ``request_buckets``. Each bucket must respond in order."""
    indices = np.empty(len(request_buckets), np.int64)
    indices[stable_argsort(request_buckets)] = stable_argsort(
        responses["source"].to_numpy()
    )
    return responses.take(indices)
