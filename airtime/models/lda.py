"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Reproduces the topic mixtures of ``pyspark.ml.clustering.LDA`` with ``subsamplingRate`` and ``learningOffset`` set to 1,
using the same random numbers. Spark's implementation runs inference one document at a time, once per sampled copy, on
the input partitioning. This one repartitions documents evenly across all cores, infers hundreds at a time with NumPy,
and aggregates the sufficient statistics in Spark. Only the model is collected to the driver.
"""

import functools
import math
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

_LEARNING_DECAY = 0.51
_TOLERANCE = 1e-3
_GAMMA_SHAPE = 100.0
# Spark's fitted models use this seed for inference, regardless of the training seed.
_INFERENCE_SEED = 1421925485
_WORDS_PER_BLOCK = 1 << 16
_WORDS_IN_CACHE = 1 << 13
_ROWS_PER_PARTITION_ID = 1 << 33
_BOW_DTYPE = np.dtype([("word", "<i4"), ("weight", "<f8")])
_BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730)
_SERIES_START = 6

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class _LdaModel:
    """Word probabilities (``chances``, features by topics) and the Dirichlet ``prior`` on topic mixtures."""

    chances: np.ndarray
    prior: np.ndarray


def fit_topic_mixtures(
    documents: DataFrame, themes: int, steps: int, seed: int = 0
) -> DataFrame:
    """Fit LDA with ``themes`` topics and replace each document's sparse ``features`` with its topic ``mixture``.

    The mixture is null if all word weights are zero. Each step resamples the whole corpus with replacement.
    ``documents`` must be non-empty and have the same row order on every read, as materialized data does.
    """
    spark = documents.sparkSession
    topics_matrix = (
        LDA(k=themes, maxIter=0, seed=seed)
        .fit(documents.limit(1))
        .topicsMatrix()
        .toArray()
    )
    model = _LdaModel(_word_probabilities(topics_matrix), np.full(themes, 1 / themes))
    indexed_docs = documents.select(
        F.monotonically_increasing_id().alias("number"), "features"
    )
    num_partitions = indexed_docs.rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    sample_counts, step_seeds = _sample_minibatches(
        indexed_docs.select("number"), steps, seed
    )
    corpus = (
        _pack_features(indexed_docs)
        .join(sample_counts, "number")
        .repartition(num_cores * math.ceil(num_partitions / num_cores))
        .persist()
    )
    try:
        for step, step_seed in enumerate(step_seeds):
            minibatch = corpus.select(
                "number", "bag", F.col("draws")[step].alias("draws")
            ).filter("draws > 0")
            stats = _aggregate_statistics(
                minibatch,
                model,
                _initial_mixtures(
                    spark, range(step_seed, step_seed + num_partitions), themes
                ),
            )
            expected_counts, log_mixture_sums, nonempty_doc_counts = (
                stats[:-2],
                stats[-2],
                stats[-1],
            )
            if nonempty_doc_counts.any():
                learning_rate = (step + 2) ** -_LEARNING_DECAY
                topics_matrix = (1 - learning_rate) * topics_matrix + learning_rate * (
                    expected_counts + 1 / themes
                )
                model = _LdaModel(
                    _word_probabilities(topics_matrix),
                    _update_prior(
                        model.prior,
                        log_mixture_sums / nonempty_doc_counts,
                        learning_rate,
                    ),
                )
    finally:
        corpus.unpersist()
    return _with_mixtures(
        _pack_features(documents),
        model,
        _initial_mixtures(spark, [_INFERENCE_SEED], themes),
    )


def _sample_minibatches(
    doc_ids: DataFrame, steps: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Return each document's sample count (``draws``) per non-empty minibatch, and a seed for each such minibatch."""
    rng = doc_ids.sparkSession._jvm.java.util.Random(seed)
    seeds = []
    samples = [doc_ids.limit(0).withColumn("step", F.lit(0))]
    # Skip the first random value, which was used to create the initial model.
    rng.nextLong()
    for _ in range(steps):
        minibatch = doc_ids.sample(True, 1.0, rng.nextLong())
        if not minibatch.isEmpty():
            samples.append(minibatch.withColumn("step", F.lit(len(seeds))))
            seeds.append(rng.nextLong())
    counts = F.array(*(F.expr(f"count_if(step = {step})") for step in range(steps)))
    return (
        functools.reduce(DataFrame.union, samples)
        .groupBy("number")
        .agg(counts.alias("draws")),
        seeds,
    )


def _initial_mixtures(
    spark: SparkSession, seeds: Iterable[int], themes: int
) -> np.ndarray:
    """Sample one near-uniform topic mixture per seed as the starting point for inference."""
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    distributions = spark._jvm.breeze.stats.distributions
    gamma_dist = distributions.Gamma(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    # Py4J would pass a small Python integer as a Java int, which seeds the generator differently from a long.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    mixtures = []
    for seed in seeds:
        seed_halves[0], seed_halves[1] = struct.unpack(
            ">ii", (seed % (1 << 64)).to_bytes(8)
        )
        rng.setSeed(seed_halves)
        mixtures.append([gamma_dist.draw() for _ in range(themes)])
    return np.array(mixtures)


def _pack_features(documents: DataFrame) -> DataFrame:
    """Serialize ``features`` into a binary ``bag`` column, which avoids per-element overhead in Spark."""
    passthrough_schema = documents.drop("features").schema

    def pack_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, values = (
                batch["features"].field(name) for name in ("indices", "values")
            )
            entries = np.rec.fromarrays(
                [indices.flatten().to_numpy(), values.flatten().to_numpy()], _BOW_DTYPE
            )
            end_offsets = (
                np.cumsum(indices.value_lengths().to_numpy()) * _BOW_DTYPE.itemsize
            )
            bags = [
                bag.tobytes()
                for bag in np.split(np.frombuffer(entries, np.uint8), end_offsets)[:-1]
            ]
            yield batch.drop_columns("features").append_column(
                "bag", pa.array(bags, pa.binary())
            )

    unwrapped = documents.select(
        *passthrough_schema.names, F.unwrap_udt("features").alias("features")
    )
    return unwrapped.mapInArrow(
        pack_batches, StructType([*passthrough_schema]).add("bag", "binary")
    )


def _with_mixtures(
    documents: DataFrame, model: _LdaModel, initial_mixture: np.ndarray
) -> DataFrame:
    def infer_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proportions = np.zeros((len(batch), len(model.prior)))
            for rows, _, word_probs, weights in _iter_padded_blocks(
                batch["bag"], model
            ):
                gamma = _infer_mixtures(
                    word_probs,
                    weights,
                    model.prior,
                    initial_mixture.repeat(len(rows), axis=0),
                )
                proportions[rows] = gamma / gamma.sum(axis=1, keepdims=True)
            offsets = np.arange(0, proportions.size + 1, len(model.prior), np.int32)
            mixtures = pa.ListArray.from_arrays(
                offsets, proportions.ravel(), mask=pa.array(~proportions.any(axis=1))
            )
            yield batch.drop_columns("bag").append_column("mixture", mixtures)

    passthrough_schema = documents.drop("bag").schema
    return documents.mapInArrow(
        infer_batches,
        StructType([*passthrough_schema]).add("mixture", ArrayType(DoubleType())),
    )


def _aggregate_statistics(
    minibatch: DataFrame, model: _LdaModel, initial_mixtures: np.ndarray
) -> np.ndarray:
    """Sum the sufficient statistics from ``_tally`` across all partitions."""
    topic_cols = [f"theme{topic}" for topic in range(len(model.prior))]

    def compute_partition_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        stats = _tally(batches, model, initial_mixtures)
        yield pa.record_batch([np.arange(len(stats)), *stats.T], ["line", *topic_cols])

    partition_stats = minibatch.mapInArrow(
        compute_partition_stats,
        ", ".join(["line long", *(f"{name} double" for name in topic_cols)]),
    )
    stats = partition_stats.groupBy("line").sum(*topic_cols).toArrow().sort_by("line")
    return np.column_stack([column.to_numpy() for column in stats.columns[1:]])


def _tally(
    batches: Batches, model: _LdaModel, initial_mixtures: np.ndarray
) -> np.ndarray:
    """Compute one partition's sufficient statistics, with a column per topic.

    The rows hold each feature's expected count, then the sum of log topic proportions, then the document count.
    """
    topic_word_stats = np.zeros(model.chances.shape[::-1])
    totals = np.zeros((2, len(model.prior)))
    for batch in batches:
        source_partitions = batch["number"].to_numpy() // _ROWS_PER_PARTITION_ID
        sample_counts = batch["draws"].to_numpy()
        for rows, word_ids, word_probs, weights in _iter_padded_blocks(
            batch["bag"], model
        ):
            log_mixtures = _dirichlet_expectation(
                _infer_mixtures(
                    word_probs,
                    weights,
                    model.prior,
                    initial_mixtures[source_partitions[rows]],
                )
            )
            mixtures = np.exp(log_mixtures)
            normalised_weights = _normalised_word_weights(word_probs, weights, mixtures)
            for topic, topic_weights in enumerate(mixtures.T * sample_counts[rows]):
                topic_word_stats[topic] += np.bincount(
                    word_ids.ravel(),
                    (normalised_weights * topic_weights[:, None]).ravel(),
                    len(model.chances),
                )
            totals[0] += sample_counts[rows] @ log_mixtures
            totals[1] += sample_counts[rows].sum()
    return np.vstack([topic_word_stats.T * model.chances, totals])


def _iter_padded_blocks(
    bags: pa.Array, model: _LdaModel
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, word ids, word probabilities, zero-padded weights) for blocks of similar-length documents.

    Documents with no non-zero weight are skipped.
    """
    buffers = bags.to_numpy(zero_copy_only=False)
    entries = np.frombuffer(b"".join(buffers), _BOW_DTYPE)
    lengths = np.fromiter(map(len, buffers), np.int64) // _BOW_DTYPE.itemsize
    offsets = np.append(0, np.cumsum(lengths))
    rows = np.flatnonzero(
        np.diff(np.searchsorted(np.flatnonzero(entries["weight"] != 0), offsets))
    )
    rows = rows[np.argsort(-lengths[rows], kind="stable")]
    while len(rows):
        positions = np.arange(lengths[rows[0]])
        block = rows[: max(1, _WORDS_PER_BLOCK // len(positions))]
        padding = np.cumsum(len(positions) - lengths[block])
        block, rows = np.split(
            rows, [np.count_nonzero(padding <= _WORDS_PER_BLOCK // 16)]
        )
        valid_mask = positions < lengths[block, None]
        entry_indices = offsets[block, None] + positions * valid_mask
        word_ids = entries["word"][entry_indices].astype(np.intp)
        yield block, word_ids, model.chances.take(word_ids, axis=0).mT.copy(), entries[
            "weight"
        ][entry_indices] * valid_mask


def _infer_mixtures(
    word_probs: np.ndarray, weights: np.ndarray, prior: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    """Run the E-step and return each document's Dirichlet parameters from the first iteration at which it converges."""
    final_gamma, rows, active = (
        gamma.copy(),
        np.arange(len(weights)),
        np.ones(len(weights), bool),
    )
    while len(rows):
        prev_gamma, gamma = (
            gamma,
            _expected_topic_weights(word_probs, weights, np.exp(_digamma(gamma)))
            + prior,
        )
        converged = active & ~(
            np.abs(gamma - prev_gamma).sum(axis=1) > _TOLERANCE * len(prior)
        )
        if converged.any():
            final_gamma[rows[converged]] = gamma[converged]
            active &= ~converged
            # Compacting copies the arrays, so it only pays off once enough documents have converged.
            if np.count_nonzero(active) <= 0.8 * len(rows):
                rows, gamma, word_probs, weights, active = (
                    a[active] for a in (rows, gamma, word_probs, weights, active)
                )
    return final_gamma


def _expected_topic_weights(
    word_probs: np.ndarray, weights: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Compute each document's expected weight per topic, in chunks that stay in CPU cache for both matrix products."""
    sums = np.empty((*mixtures.shape, 1))
    chunk_size = max(1, _WORDS_IN_CACHE // weights.shape[1])
    for start in range(0, len(weights), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.matmul(
            word_probs[chunk],
            _normalised_word_weights(
                word_probs[chunk], weights[chunk], mixtures[chunk]
            )[:, :, None],
            out=sums[chunk],
        )
    return mixtures * sums[:, :, 0]


def _normalised_word_weights(
    word_probs: np.ndarray, weights: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Divide each word's weight by its likelihood under the document's topic mixture."""
    likelihoods = (mixtures[:, None] @ word_probs)[:, 0]
    likelihoods += 1e-100
    return np.divide(weights, likelihoods, out=likelihoods)


def _update_prior(
    prior: np.ndarray, mean_log_mixture: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step to fit the prior to ``mean_log_mixture``. Skip it unless all values stay positive."""
    gradient = mean_log_mixture - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


def _word_probabilities(topics_matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.exp(_dirichlet_expectation(topics_matrix.T)).T)


def _dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    """Compute E[log X] for Dirichlet distributions whose parameters lie along the last axis."""
    return _digamma(parameters) - _digamma(parameters.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma with Spark's bias (up to 3e-9 too low), so inference converges on the same iteration."""
    spark_bias = 1 / (60 * np.square(np.square(np.maximum(x, x - np.floor(x) + 49))))
    recurrence_terms = 1 / np.add.outer(np.arange(_SERIES_START, dtype=float), x)
    inv_shifted = 1 / (x + _SERIES_START)
    series = _even_power_series(
        inv_shifted, [bernoulli / (2 * n) for n, bernoulli in enumerate(_BERNOULLI, 1)]
    )
    return -(
        np.log(inv_shifted)
        + 0.5 * inv_shifted
        + series
        + recurrence_terms.sum(axis=0)
        + spark_bias
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    recurrence_terms = 1 / np.add.outer(np.arange(_SERIES_START, dtype=float), x)
    inv_shifted = 1 / (x + _SERIES_START)
    return inv_shifted * (
        1 + 0.5 * inv_shifted + _even_power_series(inv_shifted, _BERNOULLI)
    ) + (recurrence_terms**2).sum(axis=0)


def _even_power_series(x: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    """Evaluate ``coefficients[0] * x ** 2 + coefficients[1] * x ** 4 + ...`` using Horner's method."""
    total, x_squared = 0.0, x * x
    for coefficient in reversed(coefficients):
        total += coefficient
        total *= x_squared
    return total
