"""Connected components of a graph of any size and diameter."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.sources.scratch import Materializer, ScratchDir, materialize

_BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node ID in it.

    ``edges`` has string or numeric endpoints ``a`` and ``b``. The edges are range-partitioned, and each task contracts
    its partition to local roots. A node that appears in several partitions links their roots; those links form a
    smaller graph, which is solved recursively. Each level shortens all paths by at least half, and far more if
    neighbours have similar IDs. Hubs and giant components are spread over many partitions, which avoids skew.
    Intermediate data is deleted on return; only the result is persisted, using ``materializer``.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        return materializer(_compute_components(edges, scratch.store))


def _compute_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    roots = materializer(
        symmetric_edges.repartitionByRange("a", "b").mapInArrow(
            _contract_edges, f"node {node_type}, root {node_type}"
        )
    )
    min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
    conflicting_roots = roots.join(min_roots, "node").filter("root != component")
    root_edges = materializer(
        conflicting_roots.selectExpr("root AS a", "component AS b").distinct()
    )
    if root_edges.isEmpty():
        return min_roots
    merged = _compute_components(root_edges, materializer).toDF("component", "merged")
    return min_roots.join(merged, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).unique().sort()
        a, b = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})
