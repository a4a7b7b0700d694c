"""Detect documents that contain exact or fuzzy matches of benchmark items."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.documents import (
    repartition_if_small,
    broadcast_model,
    text,
    make_text_udf,
    with_struct_fields,
)
from airtime.llm.edit_index import EditIndex, MatchSettings
from airtime.sources.scratch import IterationCheckpointer

_LEAKS_SCHEMA = "array<struct<item_id: long, edits: int, short: boolean>>"
_MIN_ITEM_BYTES = 200


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items found in each document, and a ``contaminated`` flag.

    Each leak has an ``item_id`` and ``edits``, the exact word-level edit distance.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and whitespace. Every
    window of every text is searched and each candidate is verified, so there are no false positives. The edit limit is
    inclusive. Documents are scanned against a broadcast index of about ``index_bytes`` of items, which avoids a
    shuffle. A larger benchmark is sharded and takes one pass per shard.

    Items with fewer than ``matching.min_words`` words may be common phrases. Their ids are reported in ``short_leaks``
    on an exact match and do not set ``contaminated``; the caller decides whether they count.

    Rows are processed independently, so document ids and duplicate rows have no effect. Null and empty texts on either
    side never match. Duplicate items count once, and a null item id is reported as null. Other columns pass through
    unless an output column replaces them. Empty input gives empty output, and an empty benchmark flags no documents.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text()).alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_ITEM_BYTES)))
        ).first()[0]
        or 0
    )
    num_shards = 1 + total_bytes // index_bytes
    result_df = repartition_if_small(docs)
    checkpointer = IterationCheckpointer(docs.sparkSession)
    for shard in range(num_shards):
        leaks = _search(
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
            ),
            matching,
        )
        if shard:
            result_df = checkpointer.store(result_df)
            leaks = F.concat("leaks", leaks)
        result_df = with_struct_fields(
            result_df, F.struct(F.sort_array(leaks).alias("leaks"))
        )
    leaks = F.transform(
        F.filter("leaks", lambda leak: ~leak.short),
        lambda leak: leak.dropFields("short"),
    )
    short_leaks = F.filter("leaks", lambda leak: leak.short).item_id
    output_columns = {
        "leaks": leaks,
        "contaminated": F.size(leaks) > 0,
        "short_leaks": short_leaks,
    }
    return result_df.drop("contaminated", "short_leaks").withColumns(output_columns)


def _search(items_df: DataFrame, matching: MatchSettings) -> Column:
    table = items_df.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")]
    )
    broadcast = broadcast_model(
        items_df.sparkSession,
        (EditIndex(table["text"], matching), table["item_id"].to_pylist()),
    )

    def search(texts: pa.Array) -> pa.Array:
        index, ids = broadcast.value
        leaks = [
            [(ids[item], edits, index.short[item]) for item, edits in matches.items()]
            for matches in index.search(texts)
        ]
        return pa.array(
            leaks,
            pa.list_(
                pa.struct(
                    {"item_id": pa.int64(), "edits": pa.int32(), "short": pa.bool_()}
                )
            ),
        )

    return make_text_udf(search, _LEAKS_SCHEMA)(F.make_valid_utf8(text()))
