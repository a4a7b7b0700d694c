"""Test the five pipeline stages on a corpus with injected cases. All text, toxic terms and addresses are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    collect_sorted_by_id,
    apply_random_edits,
    generate_prose,
    make_docs_df,
)

CLEAN_DOCS = [(n, generate_prose(n, 60, 300)) for n in range(100)]
TOXIC_DOCS = [
    (n, f"{generate_prose(n, 60, 300)} grubwort snarfle") for n in range(100, 130)
]
QUESTION = generate_prose(500, 30)
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1] + " again"),
    (202, f"{generate_prose(202, 50)} {apply_random_edits(QUESTION, 0, 2)}"),
    (203, "Write to ana@example.org today."),
    (204, None),
    (205, ""),
    (206, generate_prose(206, 50_000)),
    (None, "A text without an id."),
]
OTHER_COLUMNS = (
    "score",
    "leaks",
    "spans",
    "others",
    "keeper",
    "component_id",
    "decoded",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    extra_cols = {"n_chars": F.length("text").cast("long")} | dict.fromkeys(
        OTHER_COLUMNS, F.lit("mine")
    )
    docs_df = make_docs_df(
        spark, [*CLEAN_DOCS, *TOXIC_DOCS, *INJECTED_DOCS, CLEAN_DOCS[5]]
    ).withColumns(extra_cols)
    docs_df.write.parquet(f"{root}/documents.parquet")
    spark.range(125).selectExpr(
        "id AS doc_id", "int(id >= 100) AS toxic"
    ).write.parquet(f"{root}/labels.parquet")
    make_docs_df(spark, [(0, QUESTION)]).toDF("item_id", "text").write.parquet(
        f"{root}/benchmark.parquet"
    )
    return str(root)


def test_drops_duplicate_toxic_and_contaminated_docs_and_preserves_clean_docs(
    spark, folder
):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, folder))
    assert [(row.doc_id, row.text) for row in rows] == [
        *CLEAN_DOCS,
        (203, "Write to [EMAIL] today."),
        *INJECTED_DOCS[4:],
    ]
    assert all(row[name] == "mine" for row in rows for name in OTHER_COLUMNS)
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert all(
        row.lossless
        and row.n_tokens == len(row.ids)
        and bool(row.ids) == bool(row.text)
        for row in rows
    )


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, folder)
        assert (
            result_df.collect() == []
            and result_df.dtypes[: len(empty_df.dtypes)] == empty_df.dtypes
        )
