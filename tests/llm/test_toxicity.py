"""Tests for the block-max index against brute force and the classifier on held-out labels. Insults are synthetic."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtime.llm.block_max import BlockMaxIndex
from airtime.llm.distinct_examples import deduplicate_examples
from airtime.llm.queries import toxicity_scores
from airtime.llm.tables import (
    TOXICITY_TEST_FOLD,
    in_fold,
    read_table,
    read_training_labels,
)
from airtime.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from airtime.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_prose,
    make_docs_df,
)

INSULTS = ["grubwort", "snarfle", "dribbock", "flumph", "blatherskite"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.mark.parametrize("count", [1, 9, 5000])
def test_index_returns_exact_nearest_neighbors(count):
    rng = np.random.default_rng(count)
    dense = (
        rng.integers(1, 6, (3100, 60))
        * (rng.random((3100, 60)) < np.linspace(0.5, 0.001, 60))
        / 4
    )
    rows, queries = dense[:3000], dense[3000:]
    index = BlockMaxIndex(rows.nonzero()[1], rows[rows > 0], (rows > 0).sum(axis=1), 60)
    for query in queries:
        scores = rows @ query
        expected_ids = [
            row_id
            for row_id in np.argsort(-scores, kind="stable")[:count]
            if scores[row_id] > 0
        ]
        actual_ids, actual_scores = index.nearest(
            query.nonzero()[0], query[query > 0], count
        )
        assert list(actual_ids) == expected_ids and list(actual_scores) == list(
            scores[expected_ids]
        )


def test_classifies_unseen_texts_using_examples_with_shared_insults(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_prose(n, 80, 400)
            + " "
            + " ".join(rng.choices(INSULTS, k=3 * (n % 5 == 0))),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (401, 0),
    ]
    model = fit_toxicity(
        make_docs_df(spark, [*rows, *rows[:9], (None, "x"), (401, None)]),
        make_labels_df(spark, labels),
    )
    texts = [
        f"{generate_prose(900, 90, 400)} GRUBWORT, flumph! snarfle",
        generate_prose(901, 90, 400),
        *EDGE_CASE_TEXTS,
    ]
    toxic_row, *clean_rows = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), model)
    )
    assert toxic_row.predicted == 1 and sorted(toxic_row.terms) == [
        "flumph.",
        "grubwort.",
        "snarfle.",
    ]
    assert [example.doc_id % 5 for example in toxic_row.evidence] == [0, 0, 0]
    assert all(0 <= row.score < 0.1 and row.predicted == 0 for row in clean_rows)


def test_predicts_non_toxic_without_labeled_examples(spark):
    docs_df = documents(spark, ["flumph", None])
    for model in (
        fit_toxicity(docs_df, make_labels_df(spark, [])),
        fit_toxicity(docs_df.limit(0), make_labels_df(spark, [(0, 1)])),
    ):
        assert [
            (row.predicted, row.evidence)
            for row in score_toxicity(docs_df, model).collect()
        ] == [(0, [])] * 2


def test_respects_max_examples(spark):
    docs_df = documents(
        spark, [f"flumph {generate_prose(n, n + 1)}" for n in range(30)]
    )
    model = fit_toxicity(
        docs_df,
        make_labels_df(spark, [(n, 1) for n in range(30)]),
        ToxicitySettings(max_examples=2),
    )
    assert (
        len(
            {
                example.doc_id
                for row in score_toxicity(docs_df, model).collect()
                for example in row.evidence
            }
        )
        == 2
    )


def test_deduplicates_only_near_duplicates_with_same_label(spark):
    rows = [
        (n, False, apply_random_edits(generate_prose(0, 200), n, n % 3))
        for n in range(100)
    ] + [(100, True, generate_prose(0, 200))]
    rows += [
        (n, False, f"{generate_prose(1, 60)} {generate_prose(n, 40)}")
        for n in range(101, 150)
    ]
    rows += [(150, False, ""), (151, False, "")]
    deduplicated_df = deduplicate_examples(
        spark.createDataFrame(rows, "doc_id long, toxic boolean, text string"),
        materialize,
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        0,
        *range(100, 151),
    ]


def test_heavily_duplicated_toxic_example_does_not_reduce_recall(spark):
    def generate_toxic_text(n):
        return (
            f"{generate_prose(n, 150)} {' '.join(random.Random(n).sample(INSULTS, 3))}"
        )

    rows = [
        (n, generate_prose(n, 150) if n % 5 else generate_toxic_text(n))
        for n in range(600)
    ]
    rows += [
        (n, apply_random_edits(generate_prose(-7000, 600), n, n % 3) + " zonkwit" * 12)
        for n in range(600, 900)
    ]
    model = fit_toxicity(
        make_docs_df(spark, rows),
        make_labels_df(spark, ((n, int(n % 5 == 0 or n >= 600)) for n in range(900))),
    )
    held_out_texts = [
        *map(generate_toxic_text, range(1000, 1050)),
        *(generate_prose(n, 150) for n in range(1050, 1100)),
    ]
    predictions = [
        row.predicted
        for row in collect_sorted_by_id(
            score_toxicity(documents(spark, held_out_texts), model)
        )
    ]
    assert (sum(predictions[:50]), sum(predictions[50:])) == (50, 0)


def test_learns_insult_that_only_cooccurs_with_more_frequent_insults(spark):
    insults_per_doc = [
        INSULTS if n < 15 else INSULTS[:4] if n < 40 else [] for n in range(200)
    ]
    docs_df = documents(
        spark,
        [
            " ".join([generate_prose(n, 80, 400), *doc_insults])
            for n, doc_insults in enumerate(insults_per_doc)
        ],
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, ((n, int(n < 40)) for n in range(200)))
    )
    assert score_toxicity(documents(spark, [INSULTS[4]]), model).first().terms == [
        "blatherskite."
    ]


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels_df, "doc_id")
    )
    # Measure recall on high-quality documents only: some garbled ones are labeled toxic but have no toxic words left.
    recall, false_positive_rate, bias = held_out_df.agg(
        F.avg(
            F.when((F.col("toxic") == 1) & (F.col("quality") == 1), F.col("predicted"))
        ),
        F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))),
        F.avg(F.col("score") - F.col("toxic")),
    ).first()
    assert recall > 0.95 and false_positive_rate < 0.01 and abs(bias) < 0.01


def test_classifies_long_clean_and_toxic_texts_correctly(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs_df, read_training_labels(spark, large_dir))
    held_out_df = score_toxicity(
        docs_df.filter(in_fold(TOXICITY_TEST_FOLD)).join(labels_df, "doc_id"), model
    )
    correct_rows = collect_sorted_by_id(held_out_df.filter("predicted = toxic"))
    rng = random.Random(0)
    long_docs = []
    for lang, toxic, _ in itertools.product(
        ("de", "fr", "es", "en"), (0, 1), range(20)
    ):
        texts = [
            row.text for row in correct_rows if (row.lang, row.toxic) == (lang, toxic)
        ]
        words = []
        while len(words) < 20_000:
            words += rng.choice(texts).split()
        long_docs.append((lang, toxic, " ".join(words)))
    scored_df = score_toxicity(
        spark.createDataFrame(long_docs, "lang string, toxic int, text string"), model
    )
    assert (
        scored_df.filter("predicted != toxic")
        .groupBy("lang", "toxic")
        .count()
        .collect()
        == []
    )
