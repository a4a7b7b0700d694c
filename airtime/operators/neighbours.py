"""Approximate nearest neighbours by cosine similarity, searching blocks of similar vectors until convergence."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.ranking import with_global_row_number, top_per_group
from airtime.sources.scratch import Materializer, IterationCheckpointer, ScratchDir

BLOCK_ROWS = 128
INITIAL_SORT_ORDERS = 4


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    tolerance: float,
    accuracy: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``k`` approximate neighbours per ``id``, as ``position``, ``neighbour_id`` and exact ``similarity``.

    A vector is a list of ``features`` with positive ``weights``. Vectors are sorted by their highest-weighted features
    under several random perturbations of the weights. Each sort order is split into equal-sized blocks, and each block
    is scored with one matrix product, emitting only the top ``k`` per row. Each sort order therefore takes linear
    time, regardless of how many vectors are similar.

    Each iteration doubles the number of sort orders. The search stops once an iteration improves at least a fraction
    ``accuracy`` of all neighbour similarities by no more than ``tolerance``.
    """
    checkpointer = IterationCheckpointer(vectors.sparkSession)
    seeds = range(INITIAL_SORT_ORDERS)
    neighbours = None
    with ScratchDir(vectors.sparkSession) as scratch:
        vectors = scratch.store(vectors.select("id", "features", "weights"))
        num_vectors = vectors.count()
        num_blocks = max(
            1, min(math.ceil(num_vectors / block_rows), num_vectors // (k + 1))
        )
        while True:
            with ScratchDir(vectors.sparkSession) as iter_scratch:
                pairs = _search(
                    _build_sorted_blocks(
                        vectors, seeds, num_vectors, num_blocks, iter_scratch.store
                    ),
                    k,
                )
                updated = iter_scratch.store(
                    _top_k_neighbours(
                        (
                            pairs
                            if neighbours is None
                            else pairs.unionByName(neighbours.drop("position"))
                        ),
                        k,
                    )
                )
                converged = (
                    neighbours is not None
                    and _estimate_accuracy(tolerance, neighbours, updated) >= accuracy
                )
                neighbours = checkpointer.store(updated)
            if converged:
                return neighbours
            seeds = range(seeds.stop, 2 * seeds.stop)


def _build_sorted_blocks(
    vectors: DataFrame,
    seeds: range,
    num_vectors: int,
    num_blocks: int,
    materializer: Materializer,
) -> DataFrame:
    """Sort the vectors once per seed and split each sort order into blocks.

    A feature's perturbation depends on the seed and not on the vector, so similar vectors stay close together.
    """
    perturbation = "1 + pmod(xxhash64(feature, ordering), 1000) / 500"
    ranked = f"sort_array(zip_with(features, weights, (feature, weight) -> (-weight * ({perturbation}), feature)))"
    keyed = vectors.withColumn("ordering", F.explode(F.lit(list(seeds)))).selectExpr(
        "*", f"{ranked}.feature AS ranking", "xxhash64(id, ordering) AS lot"
    )
    numbered = with_global_row_number(
        keyed, ["ordering", "ranking", "lot", "id"], "number", materializer
    )
    return numbered.selectExpr(
        *vectors.columns,
        f"(number - 1) * {num_blocks} div {max(num_vectors, 1)} AS block",
    )


def _search(blocks: DataFrame, k: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        unit_vectors = _to_normalized_matrix(block)
        similarity = unit_vectors @ unit_vectors.T
        np.fill_diagonal(similarity, -1)
        top_k = min(k, len(block) - 1)
        row = np.repeat(np.arange(len(block)), top_k)
        column = np.argpartition(-similarity, top_k)[:, :top_k].ravel()
        ids = block["id"]
        return pa.table(
            {
                "id": ids.take(row),
                "neighbour_id": ids.take(column),
                "similarity": similarity[row, column],
            }
        )

    return blocks.groupBy("block").applyInArrow(
        search_block, "id string, neighbour_id string, similarity double"
    )


def _to_normalized_matrix(block: pa.Table) -> np.ndarray:
    features = block["features"].chunk(0)
    columns = features.flatten().dictionary_encode()
    matrix = np.zeros((len(features), len(columns.dictionary)))
    matrix[features.value_parent_indices(), columns.indices] = pc.list_flatten(
        block["weights"]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        pairs.repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_per_group(
        deduplicated, ["id"], [F.desc("similarity"), "neighbour_id"], k
    )


def _estimate_accuracy(
    tolerance: float, previous: DataFrame, updated: DataFrame
) -> float:
    joined = updated.selectExpr("id", "position", "similarity AS best").join(
        previous, ["id", "position"]
    )
    return joined.selectExpr(
        f"coalesce(avg(int(similarity >= best - {tolerance})), 1)"
    ).first()[0]
