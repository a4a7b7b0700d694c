"""Near-duplicate detection by an exact Jaccard similarity join on word shingles, using parity sketches.

1. Identical texts are deduplicated into one *node*.
2. Sketch blocks are counted across all nodes. Each node keeps only its rarest blocks, as many as the pigeonhole
   principle requires, so boilerplate rarely produces candidates. Nodes that share no retained block are pruned.
3. The remaining nodes are grouped with their likely matches into size-bounded *packs*, and each pack is self-joined in
   memory. If a group spans several packs, one representative per class advances to another round.
4. Blocks still shared by different classes identify the pairs of packs that must also be joined. No match is missed,
   yet a large group of near-duplicates is never expanded into all of its pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    duplicate_run_mask,
    columns_to_numpy,
    pieces,
    row_sums,
    run_start_mask,
    mix_bits,
)
from airtime.llm.documents import (
    DOC_KEY,
    MAX_ID,
    key,
    unused_column_name,
    text,
    make_text_udf,
    join_results,
)
from airtime.llm.parcels import (
    MESSAGE_SCHEMA,
    BucketReader,
    MessageType,
    bucket_count,
    apply_per_bucket,
)
from airtime.llm.sketches import BANDS, SimilaritySettings
from airtime.operators.components import connected_components
from airtime.operators.joins import salted_join
from airtime.sources.scratch import (
    Materializer,
    ScratchDir,
    materialize,
    short_lived_shuffles,
)

PACK_SHINGLES = 200_000
_MIN_WEIGHT = 200
_BUCKET_SHINGLES = 2_000_000
_NODES_PER_SALT = 1024
_BLOCKS = MessageType(0, {"key": "i8", "node": "i8", "slack": "i4"})
_SHARED_BLOCKS = MessageType(1, _BLOCKS.columns)
_WITNESS = -1
_TILE_KEYS = ("low", "high")


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    pack_shingles: int = PACK_SHINGLES,
) -> DataFrame:
    """Assign each document to its near-duplicate class, a connected component of the similarity graph.

    Adds ``n_shingles``, ``component_id`` (the class's smallest ``doc_id``) and ``component_size`` (its row count).
    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle has a single shingle. A
    null or blank text has none and forms its own class. The similarity threshold is inclusive.

    Classes depend only on the texts, so repeated rows are treated like any other duplicates; ``component_id`` is null
    only if every id in the class is null. Other columns pass through unless a result column replaces them, and empty
    input gives empty output. ``pack_shingles`` bounds per-task memory and does not affect the result.
    """
    classes = _compute_duplicate_classes(docs, similarity, pack_shingles).select(
        "digest",
        "n_shingles",
        F.nullif("first.id", F.lit(MAX_ID)).alias("component_id"),
        "component_size",
    )
    is_blank = F.col("n_shingles") == 0
    # Joining directly on the digest expression would shuffle the texts even if the caller drops them.
    digest_col = unused_column_name(docs, "digest")
    classified = join_results(
        docs.withColumn(digest_col, _text_digest()),
        classes,
        {"digest": F.col(digest_col)},
    )
    return classified.drop(digest_col).withColumns(
        {
            "component_id": F.when(is_blank, F.col("doc_id").cast("long")).otherwise(
                F.col("component_id")
            ),
            "component_size": F.when(is_blank, 1).otherwise(F.col("component_size")),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    pack_shingles: int = PACK_SHINGLES,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each of the ``near_duplicate_classes``."""
    classes = _compute_duplicate_classes(docs, similarity, pack_shingles)
    canonical_col = unused_column_name(docs, "keeper")
    row_number_col = unused_column_name(docs, "copy")
    canonical_keys = classes.filter(F.col("first") == F.struct(*DOC_KEY)).select(
        F.col("first").alias(canonical_col)
    )
    numbered = docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*key().values()).orderBy("doc_id")),
    )
    join_condition = [
        F.col(canonical_col)[name] == column for name, column in key().items()
    ]
    joined = numbered.filter(F.col(row_number_col) == 1).join(
        canonical_keys, join_condition, "left"
    )
    return joined.filter(F.col(canonical_col).isNotNull() | ~text().rlike(r"\S")).drop(
        canonical_col, row_number_col
    )


def jaccard_links(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    pack_shingles: int = PACK_SHINGLES,
) -> DataFrame:
    """Return the edges behind ``near_duplicate_classes``: ``doc_a``, ``doc_b`` (>= ``doc_a``) and ``jaccard``.

    Each distinct text is represented by its smallest id. Every edge between two distinct texts is listed once, and a
    text's other ids are each linked to its representative. Null ids sort last and are returned as null. Unlike the
    classes, the output grows quadratically with the size of a near-duplicate group.
    """
    with ScratchDir(docs.sparkSession) as scratch, short_lived_shuffles(
        docs.sparkSession
    ):
        similarity_join = _SimilarityJoin(similarity, pack_shingles, scratch.store)
        nodes = similarity_join.nodes(docs, scratch)
        doc_ids = docs.select(
            _text_digest().alias("digest"), key()["id"].alias("copy")
        ).distinct()
        exact_matches = (
            doc_ids.join(nodes.filter("n_shingles > 0"), "digest")
            .filter("copy != id")
            .selectExpr("id", "copy", "1D")
        )
        nullable_ids = {
            name: F.nullif(name, F.lit(MAX_ID)) for name in ("doc_a", "doc_b")
        }
        return materialize(
            similarity_join.links(nodes).union(exact_matches).withColumns(nullable_ids)
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text(), 256))


def _salted_join_totals(
    nodes: DataFrame, totals: DataFrame, join_key: str
) -> DataFrame:
    """Join each node to its group's totals, salting the key to spread large groups across tasks.

    Consecutive node ids share a salt, so a group's row is not replicated once per node.
    """
    return salted_join(nodes, totals, [join_key], F.expr(f"node div {_NODES_PER_SALT}"))


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Keep postings whose key is shared by multiple nodes, adding the smallest of those nodes as ``leader``."""
    rare = postings.filter("rare")
    common = postings.filter("NOT rare")
    aggs = {"leader": F.min("node"), "holders": F.count("*")}
    rare_with_leaders = rare.withColumns(
        {name: agg.over(Window.partitionBy("key")) for name, agg in aggs.items()}
    )
    leaders = (
        common.groupBy("key")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .filter("holders > 1")
    )
    return (
        rare_with_leaders.filter("holders > 1")
        .unionByName(_salted_join_totals(common, leaders, "key"))
        .drop("holders")
    )


def _with_largest_class(postings: DataFrame) -> DataFrame:
    """Keep postings whose key is shared by multiple classes, adding the key's most frequent root as ``largest``."""
    rare = postings.filter("rare")
    common = postings.filter("NOT rare")
    aggs = {
        "largest": F.max_by("root", F.struct("count", "root")),
        "low": F.min("root"),
        "high": F.max("root"),
    }
    key_window = Window.partitionBy("key")
    class_window = key_window.orderBy("root").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    counted = rare.withColumn("count", F.count("*").over(class_window))
    rare_with_stats = counted.withColumns(
        {name: agg.over(key_window) for name, agg in aggs.items()}
    ).drop("count")
    class_counts = common.groupBy("key", "root").count()
    cross_class_keys = (
        class_counts.groupBy("key")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .filter("low < high")
    )
    return (
        rare_with_stats.filter("low < high")
        .unionByName(_salted_join_totals(common, cross_class_keys, "key"))
        .drop("low", "high")
    )


def _compute_duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings, pack_shingles: int
) -> DataFrame:
    """Compute the near-duplicate class of each distinct text.

    Each row has the text's ``digest``, smallest ``DOC_KEY`` and shingle count, and its class's ``first`` key and size.
    """
    with ScratchDir(docs.sparkSession) as scratch, short_lived_shuffles(
        docs.sparkSession
    ):
        similarity_join = _SimilarityJoin(similarity, pack_shingles, scratch.store)
        nodes = similarity_join.nodes(docs, scratch)
        with_roots = nodes.drop("text").join(
            similarity_join.roots(nodes), "node", "left"
        )
        with_roots = scratch.store(
            with_roots.withColumn("root", F.coalesce("root", "node"))
        )
        aggs = F.min(F.struct(*DOC_KEY)).alias("first"), F.sum("copies").alias(
            "component_size"
        )
        classes = _salted_join_totals(
            with_roots, with_roots.groupBy("root").agg(*aggs), "root"
        )
        return materialize(classes.drop("root", "node", "copies"))


@dataclass(frozen=True)
class _SimilarityJoin:
    similarity: SimilaritySettings
    pack_shingles: int
    store: Materializer

    def nodes(self, docs: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Store the distinct texts bucketed by ``digest``, so joins on that key avoid shuffling all the texts."""
        similarity = self.similarity
        count_shingles = make_text_udf(
            lambda texts: pa.array(similarity.hashed_sets(texts)[1]), "long"
        )
        distinct_texts = docs.groupBy(_text_digest().alias("digest")).agg(
            F.min(key()["id"]).alias("id"),
            F.count("*").alias("copies"),
            F.any_value(text()).alias("text"),
        )
        with_sizes = distinct_texts.withColumns(
            {"variant": key()["variant"], "n_shingles": count_shingles("text")}
        )
        return scratch.store_bucketed(
            with_sizes.withColumn("node", F.monotonically_increasing_id()), "digest"
        )

    def roots(self, nodes: DataFrame) -> DataFrame:
        """Return the class ``root`` of each ``node`` that has a candidate match."""
        postings = self._postings(nodes)
        members = self._members(nodes, postings)
        return self._link_across_packs(
            members, postings, self._link_within_packs(members)
        )

    def links(self, nodes: DataFrame) -> DataFrame:
        """Find all edges between nodes by joining every pair of packs that share a key."""
        postings = self._postings(nodes)
        members = self._members(nodes, postings)
        packs = self._packs(
            members.selectExpr("node", "node AS root", "weight", "anchor AS family")
        )
        tiles = self._tiles(postings.withColumn("stray", F.lit(True)), packs, members)
        return _apply_per_tile(
            tiles,
            _TILE_KEYS,
            self.similarity.list_links,
            "doc_a long, doc_b long, jaccard double",
        )

    def _members(self, nodes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return nodes that have postings, with their ``keys`` and an ``anchor`` that near-duplicates usually share."""
        anchors = postings.groupBy("node").agg(
            F.min("leader").alias("anchor"), F.collect_list("key").alias("keys")
        )
        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
        candidates = nodes.select("node", "digest").join(anchors, "node")
        return self.store(
            nodes.select("digest", "id", weight, "text")
            .join(candidates, "digest")
            .drop("digest")
        )

    def _postings(self, nodes: DataFrame) -> DataFrame:
        """Build an inverted index of each ``key`` retained by multiple nodes, with its smallest ``node`` as ``leader``.

        A key is ``rare`` if a single bucket received all its postings. These fit in one task, so a window aggregates
        them in one shuffle. Only the remaining keys need a salted join, which takes five shuffles.
        """
        shared = self.store(_shared_blocks(nodes, self.similarity)).withColumn(
            "rare", F.col("count").isNotNull()
        )
        common = shared.filter("NOT rare").drop("count")
        counted = shared.filter("rare").unionByName(
            _salted_join_totals(common, common.groupBy("key").count(), "key")
        )
        frequency_window = Window.partitionBy(
            "node", F.pmod("key", F.lit(BANDS))
        ).orderBy(F.desc("count"), "key")
        ranked = counted.withColumn("rank", F.row_number().over(frequency_window))
        retained_postings = self.store(
            ranked.filter("rank > slack").select("key", "node", "rare")
        )
        return self.store(_with_leaders(retained_postings))

    def _link_within_packs(self, members: DataFrame) -> DataFrame:
        roots = members.selectExpr("node", "node AS root")
        active = members
        while True:
            packs = self._packs(
                active.selectExpr("node", "node AS root", "weight", "anchor AS family")
            )
            merges = self._link(packs.join(members, "node"), ("pack",))
            roots = self._follow(roots, merges)
            representatives = packs.filter("parts > 1").join(
                merges.selectExpr("merged AS node").distinct(), "node"
            )
            if representatives.isEmpty():
                return roots
            active = members.join(representatives.select("node"), "node")

    def _link_across_packs(
        self, members: DataFrame, postings: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Join each pack that has a node outside a key's largest class (``stray``) to that key's other packs."""
        with_largest = _with_largest_class(
            self.store(postings.drop("leader").join(roots, "node"))
        )
        cross_class_postings = self.store(
            with_largest.selectExpr("key", "node", "root", "root != largest AS stray")
        )
        if cross_class_postings.isEmpty():
            return roots
        candidates = (
            cross_class_postings.select("node", "root")
            .distinct()
            .join(members.select("node", "weight", "anchor"), "node")
        )
        with_class_weight = _salted_join_totals(
            candidates,
            candidates.groupBy("root").agg(F.sum("weight").alias("class_weight")),
            "root",
        )
        # A large class gets dedicated packs, which do not need to be joined with each other.
        group_key = F.when(
            F.col("class_weight") > self.pack_shingles, -F.col("root") - 1
        ).otherwise(F.col("anchor"))
        packs = self._packs(
            self.store(
                with_class_weight.select(
                    "node", "root", "weight", group_key.alias("family")
                )
            )
        )
        edges = self._link(
            self._tiles(cross_class_postings, packs, members), _TILE_KEYS
        )
        return self._follow(
            roots,
            connected_components(edges.toDF("a", "b"), self.store).toDF(
                "root", "merged"
            ),
        )

    def _packs(self, nodes: DataFrame) -> DataFrame:
        """Assign each node a ``pack`` by hash-partitioning its ``family`` into ``parts`` based on total weight."""
        pack_counts = nodes.groupBy("family").agg(
            F.ceil(F.sum("weight") / self.pack_shingles).alias("parts")
        )
        pack_id = F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts")).alias(
            "pack"
        )
        return self.store(
            _salted_join_totals(nodes, pack_counts, "family").select(
                "node", "root", "parts", pack_id
            )
        )

    def _tiles(
        self, postings: DataFrame, packs: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return the members of each pair of packs (self-pairs included) sharing a key flagged ``stray`` in either."""
        pack_postings = postings.join(packs.select("node", "pack"), "node")
        pack_keys = self.store(
            pack_postings.groupBy("key", "pack").agg(F.max("stray").alias("stray"))
        )
        pack_pairs = (
            pack_keys.filter("stray")
            .selectExpr("key", "pack AS other")
            .join(pack_keys, "key")
        )
        tiles = pack_pairs.selectExpr(
            "least(pack, other) AS low", "greatest(pack, other) AS high"
        ).distinct()
        tile_packs = tiles.selectExpr(
            *_TILE_KEYS, "explode(array_distinct(array(low, high))) AS pack"
        )
        return tile_packs.join(packs, "pack").join(members, "node")

    def _link(self, members: DataFrame, tile_keys: tuple[str, ...]) -> DataFrame:
        return self.store(
            _apply_per_tile(
                members, tile_keys, self.similarity.link, "root long, merged long"
            )
        )

    def _follow(self, roots: DataFrame, merges: DataFrame) -> DataFrame:
        return self.store(
            roots.join(merges, "root", "left").selectExpr(
                "node", "coalesce(merged, root) AS root"
            )
        )


def _apply_per_tile(
    members: DataFrame, tile_keys: tuple[str, ...], join_fn: Callable, schema: str
) -> DataFrame:
    """Apply ``join_fn`` to the rows of each tile.

    The lambda is required: Spark would count a bound method's ``self`` as a parameter and also pass the grouping key.
    """
    return members.groupBy(*tile_keys).applyInArrow(
        lambda table: join_fn(table), schema
    )


def _shared_blocks(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the ``key``, ``node`` and ``slack`` of every block that is shared with another node.

    Blocks that repeat within an input chunk are known to be shared and are partitioned by node. Their key's bucket
    receives only a single marker row (``_WITNESS``), which avoids hot keys. A key without a marker has all its rows in
    its own bucket, which computes their ``count``; for other keys ``count`` is null.
    """
    num_buckets = bucket_count(
        nodes.sparkSession,
        nodes.agg(F.sum("n_shingles")).first()[0] or 0,
        _BUCKET_SHINGLES,
    )

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            row_indices, keys, slack = map(
                np.concatenate, zip(*similarity.block_keys(chunk["text"]))
            )
            order = np.argsort(keys)
            keys = keys[order]
            node_ids = chunk["node"].to_numpy()[row_indices[order]]
            slack = slack[order]
            is_run_start = run_start_mask(keys)
            is_shared = duplicate_run_mask(is_run_start)
            node_buckets = mix_bits(node_ids[is_shared].astype(np.uint64)) % num_buckets
            yield _SHARED_BLOCKS.deal(
                {
                    "key": keys[is_shared],
                    "node": node_ids[is_shared],
                    "slack": slack[is_shared],
                },
                node_buckets,
            )
            node_order = np.flatnonzero(is_run_start)[np.argsort(order[is_run_start])]
            ids_or_markers = np.where(is_shared, _WITNESS, node_ids)[node_order]
            key_buckets = keys[node_order] // BANDS % num_buckets
            yield _BLOCKS.deal(
                {
                    "key": keys[node_order],
                    "node": ids_or_markers,
                    "slack": slack[node_order],
                },
                key_buckets,
            )

    def filter_shared_blocks(reader: BucketReader) -> Iterator[pa.RecordBatch]:
        blocks = reader.read(_BLOCKS)
        keys, node_ids = columns_to_numpy(blocks, "key", "node")
        order = np.argsort(keys)
        order = order[duplicate_run_mask(run_start_mask(keys[order]))]
        counts = np.unique_counts(keys[order]).counts
        is_marker = node_ids[order] == _WITNESS
        is_complete = row_sums(is_marker, counts) == 0
        is_rare = np.repeat(is_complete, counts)
        counts = counts[is_complete]
        yield from blocks.take(order[is_rare]).append_column(
            "count", pa.array(np.repeat(counts, counts))
        ).to_batches()
        yield from with_null_count(blocks.take(order[~is_rare & ~is_marker]))
        for chunk in reader.portions(_SHARED_BLOCKS):
            yield from with_null_count(chunk)

    def with_null_count(blocks: pa.Table) -> list[pa.RecordBatch]:
        return blocks.append_column(
            "count", pa.nulls(len(blocks), pa.int64())
        ).to_batches()

    messages = nodes.select("node", "text").mapInArrow(partition_blocks, MESSAGE_SCHEMA)
    return apply_per_bucket(
        messages,
        num_buckets,
        filter_shared_blocks,
        "key long, node long, slack int, count long",
    )
