"""Propagation of values along weighted edges until convergence, as in PageRank and label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.sources.scratch import IterationCheckpointer

TOLERANCE = 1e-12


def propagate(terms: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Solve ``value(node, label) = constant(node, label) + sum of weight * value(source, label)`` in each ``graph``.

    Each row of ``terms`` gives a ``node`` either a constant ``weight`` for a ``label``, or an edge from ``source``
    with that ``weight`` as its coefficient; the unused column is null. All identifiers must be strings, and all weights
    positive and small enough for the sums to converge. The result has one row per node and label that reaches it.

    Each iteration substitutes the equations into themselves, which squares the adjacency matrix and doubles the path
    length covered. About ten joins replace hundreds of single-hop iterations. The table grows to one row per pair of
    connected nodes, so this suits graphs whose nodes come from a bounded list of names.
    """
    checkpointer = IterationCheckpointer(terms.sparkSession)
    prev_count = 0
    prev_sum = 0.0
    terms = checkpointer.store(
        terms.select("graph", "node", "source", "label", "weight")
    )
    while True:
        constants = terms.filter("label IS NOT NULL")
        upstream = terms.toDF("graph", "via", "origin", "label", "part")
        substituted = terms.selectExpr("graph", "node", "source AS via", "weight").join(
            upstream, ["graph", "via"]
        )
        summands = constants.union(
            substituted.selectExpr("graph", "node", "origin", "label", "weight * part")
        )
        terms = checkpointer.store(
            summands.groupBy("graph", "node", "source", "label").agg(
                F.sum("weight").alias("weight")
            )
        )
        values = terms.filter("label IS NOT NULL").selectExpr(
            "graph", "node", "label", "weight AS value"
        )
        # Values never decrease, so a stable count and sum imply that every value has converged.
        new_count, new_sum = values.selectExpr(
            "count(*)", "coalesce(sum(value), 0)"
        ).first()
        if new_count == prev_count and new_sum - prev_sum <= tolerance * new_sum:
            return values
        prev_count, prev_sum = new_count, new_sum
