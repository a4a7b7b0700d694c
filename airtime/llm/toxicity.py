"""Toxicity scoring by k-nearest-neighbour voting, with the nearest labelled examples returned as evidence."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    make_list_array,
    make_struct_array,
    to_contiguous_array,
)
from airtime.llm.block_max import BlockMaxIndex
from airtime.llm.calibration import PlattCalibrator
from airtime.llm.distinct_examples import deduplicate_examples
from airtime.llm.documents import (
    limit_arrow_batches,
    repartition_if_small,
    broadcast_model,
    text,
    make_text_udf,
    with_struct_fields,
)
from airtime.llm.toxic_terms import TermVectorizer, fit_term_vectorizer
from airtime.sources.scratch import ScratchDir, short_lived_shuffles

_RESULT_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: long, cosine: double, toxic_share: double>>"
_MAX_EVIDENCE_EXAMPLES = 3
# Keeps the inverse-distance weight finite for an exact match.
_MIN_DISTANCE = 0.05

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_examples`` caps the deduplicated training examples, sampled by id hash, so that the model stays small
    enough to broadcast. ``neighbours`` is the number of nearest neighbours that vote on each text.
    """

    max_examples: int = 50_000
    neighbours: int = 9


class ToxicityModel:
    """A k-NN classifier backed by a block-max index. Examples with identical vectors share one index *point*."""

    def __init__(
        self,
        vectorizer: TermVectorizer,
        examples: list[tuple[int, bool, SparseVector]],
        num_neighbours: int,
    ):
        self.space = vectorizer
        self._neighbours = num_neighbours

        # Nearly all points have the out-of-vocabulary term, so sorting by its weight keeps the block bounds tight.
        def sort_key(example: tuple[int, bool, SparseVector]) -> tuple:
            doc_id, _, (terms, weights) = example
            return (
                -weights[terms == len(vectorizer.terms)].sum(),
                _vector_key((terms, weights)),
                doc_id,
            )

        sorted_examples = sorted(examples, key=sort_key)
        points = [
            [*group]
            for _, group in itertools.groupby(
                sorted_examples, lambda example: _vector_key(example[2])
            )
        ]
        vectors = [point[0][2] for point in points]
        self._ids = [point[0][0] for point in points]
        self._sizes = np.array([len(point) for point in points], np.int64)
        self._toxic = np.array(
            [sum(example[1] for example in point) for point in points], np.int64
        )
        terms, weights = map(
            np.concatenate, zip((np.zeros(0, np.int64), np.zeros(0)), *vectors)
        )
        self._index = BlockMaxIndex(
            terms,
            weights,
            np.array([len(term_ids) for term_ids, _ in vectors], int),
            len(vectorizer.idf),
        )
        self._calibration = self._calibrate(vectors)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score``, ``terms`` and ``evidence``, querying the index once per distinct vector."""
        terms, weights, lengths = self.space.vectors(texts)
        result_indices = []
        index_by_key = {}
        votes = []
        evidence = []
        for vector in _iter_vectors(terms, weights, lengths):
            result_indices.append(
                index_by_key.setdefault(_vector_key(vector), len(index_by_key))
            )
            if len(index_by_key) > len(votes):
                points, cosines = self._index.nearest(*vector, self._neighbours)
                votes.append(
                    self._vote(cosines, self._sizes[points], self._toxic[points])
                )
                top_matches = zip(
                    points[:_MAX_EVIDENCE_EXAMPLES],
                    cosines,
                    self._toxic[points] / self._sizes[points],
                )
                evidence.append(
                    [
                        (self._ids[point], cosine, share)
                        for point, cosine, share in top_matches
                    ]
                )
        in_vocab = terms < len(self.space.terms)
        evidence_type = pa.struct(
            {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic_share": pa.float64()}
        )
        return make_struct_array(
            score=self._calibration.probability(np.array(votes))[result_indices],
            terms=make_list_array(
                self.space.terms.take(terms[in_vocab]),
                np.diff(lengths_to_offsets(in_vocab)[lengths_to_offsets(lengths)]),
            ),
            evidence=pa.array(evidence, pa.list_(evidence_type)).take(result_indices),
        )

    def _vote(
        self, cosines: np.ndarray, example_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> float:
        """Return the toxic fraction of the k nearest examples, weighted by inverse distance.

        Each point votes with its own toxic fraction, once for each of its examples that falls within the top k.
        """
        vote_counts = np.diff(
            np.minimum(lengths_to_offsets(example_counts), self._neighbours)
        )
        weights = vote_counts / (1 - cosines + _MIN_DISTANCE)
        return (
            float(
                weights @ (toxic_counts / np.maximum(example_counts, 1)) / weights.sum()
            )
            if vote_counts.any()
            else 0.0
        )

    def _calibrate(self, vectors: list[SparseVector]) -> PlattCalibrator:
        """Fit Platt scaling on the leave-one-out votes of the training examples."""
        votes = np.zeros((len(vectors), 2))
        for point, vector in enumerate(vectors):
            points, cosines = self._index.nearest(*vector, self._neighbours + 1)
            is_self = points == point
            for label in (0, 1):
                votes[point, label] = self._vote(
                    cosines,
                    self._sizes[points] - is_self,
                    self._toxic[points] - label * is_self,
                )
        counts = np.column_stack((self._sizes - self._toxic, self._toxic)).ravel()
        return PlattCalibrator.fit(
            votes.repeat(counts), np.tile([False, True], len(vectors)).repeat(counts)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    Document frequencies are computed over all documents. Labels with a null id or flag are dropped, and conflicting
    labels resolve to toxic. Rows are deduplicated by id, keeping the lexicographically smallest text.
    Any number of duplicate or near-duplicate texts with the same label also count as a single example.
    With no training examples, the model gives every text the same score, below 0.5.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text()).alias("text")
    )
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with ScratchDir(docs.sparkSession) as scratch, short_lived_shuffles(
        docs.sparkSession
    ):
        labelled = (
            texts.join(doc_labels, "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.min("text").alias("text"))
        )
        labelled = scratch.store(labelled)
        deduplicated = deduplicate_examples(labelled, scratch.store)
        sampled_ids = scratch.store(
            deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                settings.max_examples
            )
        )
        examples = labelled.join(F.broadcast(sampled_ids), "doc_id")
        vectorizer = fit_term_vectorizer(
            examples, repartition_if_small(texts).select("text")
        )

        def vectorize(batch: pa.Array) -> pa.StructArray:
            terms, weights, lengths = vectorizer.vectors(batch)
            return make_struct_array(
                terms=make_list_array(terms, lengths),
                weights=make_list_array(weights, lengths),
            )

        vector_col = make_text_udf(
            vectorize, "terms array<long>, weights array<double>"
        )("text")
        table = with_struct_fields(examples, vector_col).drop("text").toArrow()
    terms = to_contiguous_array(table["terms"])
    weights = to_contiguous_array(table["weights"])
    vectors = _iter_vectors(
        terms.flatten().to_numpy(), weights.flatten().to_numpy(), list_lengths(terms)
    )
    rows = zip(table["doc_id"].to_pylist(), table["toxic"].to_pylist(), vectors)
    return ToxicityModel(vectorizer, list(rows), settings.neighbours)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that a text is toxic, and ``predicted``, 1 if ``score >= 0.5``.

    ``terms`` lists the vocabulary terms found in the text. ``evidence`` lists its three nearest index points, each with
    a representative ``doc_id``, the exact ``cosine`` and the ``toxic_share`` of its examples. Ties follow index order.

    Each score depends only on the row's full text, so ids and duplicate rows have no effect and scoring needs no
    shuffle. A text that is null or has no words has no neighbours and is scored as a vote of zero. Other columns pass
    through unless an output column overwrites them, and empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: model_broadcast.value.judge(texts), _RESULT_SCHEMA
    )
    scored = with_struct_fields(
        repartition_if_small(docs), score_udf(F.make_valid_utf8(text()))
    )
    return scored.drop("predicted").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def _iter_vectors(
    terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> Iterator[SparseVector]:
    return (
        (terms[start:end], weights[start:end])
        for start, end in itertools.pairwise(lengths_to_offsets(lengths).tolist())
    )


def _vector_key(vector: SparseVector) -> tuple[bytes, bytes]:
    return vector[0].tobytes(), vector[1].tobytes()
