"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from airtime.llm.jaccard import (
    PACK_SHINGLES,
    drop_near_duplicates,
    jaccard_links,
    near_duplicate_classes,
)
from airtime.llm.sketches import SimilaritySettings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    tokenize_lowercase,
    generate_prose,
    make_docs_df,
)


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {()}


def reference_clusters(shingle_sets: list[set], threshold_pct: int) -> list[int]:
    labels = list(range(len(shingle_sets)))
    for a, b in itertools.combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


def build_corpus() -> list[str | None]:
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two  WORDS",
        "É é",
        "é é",
        generate_prose(1, 9000),
        generate_prose(1, 8000),
    ]
    texts += [
        apply_random_edits(generate_prose(2, 150), n, n % 9) for n in range(250)
    ] + [generate_prose(3, 50)] * 100
    texts += [
        f"{generate_prose(4, 100)} {generate_prose(n, 5 + n % 40)}"
        for n in range(100, 200)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda text, n: apply_random_edits(text, n, 5),
        initial=generate_prose(5, 270),
    )
    for size in (5, 125, 130, 160, 260, 1025):
        texts += [
            make_numbered_words(f"at{size}-", size + 4),
            make_numbered_words(f"at{size}-", size * 4 // 5 + 4),
        ]
        texts += [
            make_numbered_words(f"below{size}-", size + 4),
            make_numbered_words(f"below{size}-", size * 4 // 5 + 3),
        ]
    random.Random(0).shuffle(texts)
    return texts


def shuffled_columns(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark config options and restore the original values after the test."""
    original_conf = {}

    def set_option(name: str, value: int) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(
    "similarity, pack",
    [
        (SimilaritySettings(), PACK_SHINGLES),
        (SimilaritySettings(), 2500),
        (SimilaritySettings(2, 50), 20_000),
    ],
)
def test_clusters_match_brute_force(spark, similarity, pack):
    texts = build_corpus()
    shingle_sets = [shingles(text, similarity.shingle) for text in texts]
    labels = reference_clusters(shingle_sets, similarity.percent)
    rows = collect_sorted_by_id(
        near_duplicate_classes(documents(spark, texts), similarity, pack)
    )
    expected = [
        (len(shingle_set), label, labels.count(label))
        for shingle_set, label in zip(shingle_sets, labels)
    ]
    assert [
        (row.n_shingles, row.component_id, row.component_size) for row in rows
    ] == expected


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    texts = build_corpus()
    shingle_sets = {
        texts.index(text): shingles(text, 5) for text in texts if shingles(text, 5)
    }
    expected = [
        (first_id, doc_id, 1.0)
        for doc_id, first_id in enumerate(map(texts.index, texts))
        if first_id != doc_id and first_id in shingle_sets
    ]
    for a, b in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= 80 * (
            union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            expected.append((a, b, overlap / union_size))
    assert sorted(
        jaccard_links(documents(spark, texts), pack_shingles=9000).collect()
    ) == sorted(expected)


def test_similar_texts_share_a_blocking_key_after_pruning():
    for size in range(5, 700, 5):
        texts = pa.array(
            [
                make_numbered_words(f"{size}-", size + 4),
                make_numbered_words(f"{size}-", size * 4 // 5 + 4),
            ]
        )
        retained_keys = [set(), set()]
        for doc_ids, keys, slack in SimilaritySettings().block_keys(texts):
            for doc_id in np.unique(doc_ids):
                retained_keys[doc_id].update(
                    np.sort(keys[doc_ids == doc_id])[slack[doc_ids == doc_id][0] :]
                )
        assert retained_keys[0] & retained_keys[1]


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text_a = generate_prose(1, 200)
    text_b = generate_prose(2, 200)
    text_c = generate_prose(3, 200)
    rows = [
        (5, text_a),
        (3, apply_random_edits(text_a, 0, 1)),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (3, text_c),
        (8, None),
        (9, ""),
    ]
    deduplicated_rows = drop_near_duplicates(
        make_docs_df(spark, [*rows, (None, "no id"), (None, "NO id")])
    ).collect()
    assert sorted(row.doc_id or 99 for row in deduplicated_rows) == [3, 3, 7, 8, 9, 99]


def test_full_corpus_is_shuffled_once_with_broadcast_joins_disabled(
    spark, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = spark.createDataFrame(
        [(n, apply_random_edits(generate_prose(n // 2, 200), n, 1)) for n in range(8)],
        "doc_id long, text string",
    )
    near_duplicate_classes(docs_df).drop("text").write.format("noop").mode(
        "append"
    ).save()
    later_text_shuffles = [
        columns
        for plan in written_plans[1:]
        for columns in shuffled_columns(plan)
        if "text" in columns
    ]
    # Only texts that belong to a candidate pair have blocking keys.
    assert later_text_shuffles and all(
        "keys" in columns for columns in later_text_shuffles
    )
    assert not spark.catalog.listTables(pattern="airtime_*")


@pytest.mark.parametrize("texts_per_piece", [1, 1000])
def test_edge_case_clusters_are_independent_of_key_frequency(
    spark, configure, texts_per_piece
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", texts_per_piece)
    chain_rows = [(n, make_numbered_words("w", 100 + 10 * n)) for n in range(1, 13)]
    edge_case_rows = [
        (None, chain_rows[0][1]),
        chain_rows[1],
        (3, make_numbered_words("w", 70)),
        (20, None),
        (21, ""),
        (None, None),
        (None, "no id"),
    ]
    docs_df = make_docs_df(spark, chain_rows + edge_case_rows).selectExpr(
        "*", "'own' AS digest"
    )
    result_df = near_duplicate_classes(docs_df, pack_shingles=500)
    assert result_df.columns == [
        *docs_df.columns,
        "n_shingles",
        "component_id",
        "component_size",
    ]
    expected = [(n, 1, 14) for n in (*range(1, 13), None, 2)] + [
        (n, n, 1) for n in (3, 20, 21, None, None)
    ]
    rows = (
        result_df.filter("digest = 'own'")
        .select("doc_id", "component_id", "component_size")
        .collect()
    )
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
