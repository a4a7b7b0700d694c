"""Contract tests for all document operators: empty input, null and duplicate IDs, and passthrough columns."""

import pytest
from pyspark.sql import functions as F

from airtime.llm.decontamination import find_leaks
from airtime.llm.franchise import PitmanYorPrior
from airtime.llm.jaccard import near_duplicate_classes
from airtime.llm.language_model import fit_language_model, score_texts
from airtime.llm.pii import find_personal_data
from airtime.llm.quality import clean_lines
from airtime.llm.substrings import remove_repeated_passages
from airtime.llm.suffix_dedup import remove_repeated_bytes
from airtime.llm.tokenizer import encode_documents
from airtime.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparison import values
from tests.llm.corpora import documents, generate_prose, make_docs_df

ROWS = [
    (1, generate_prose(1, 30)),
    (1, generate_prose(1, 30)),
    (1, generate_prose(2, 30)),
    (None, generate_prose(2, 30)),
    (None, None),
    (2, ""),
    (3, " "),
]
INTERNAL_COLUMN_NAMES = (
    "id",
    "variant",
    "start",
    "ranges",
    "digest",
    "node",
    "result",
    "result_id",
    "result_digest",
)
OPERATORS = {
    "lines": lambda spark, get_fixture: clean_lines,
    "passages": lambda spark, get_fixture: remove_repeated_passages,
    "bytes": lambda spark, get_fixture: remove_repeated_bytes,
    "classes": lambda spark, get_fixture: near_duplicate_classes,
    "personal": lambda spark, get_fixture: bind_model(
        find_personal_data, get_fixture("span_model")
    ),
    "tokens": lambda spark, get_fixture: bind_model(
        encode_documents, get_fixture("tokenizer")
    ),
    "leaks": lambda spark, get_fixture: bind_model(
        find_leaks, make_docs_df(spark, ROWS).toDF("item_id", "text")
    ),
    "toxicity": lambda spark, get_fixture: bind_model(
        score_toxicity,
        fit_toxicity(
            make_docs_df(spark, ROWS),
            spark.range(3).selectExpr("id doc_id", "id % 2 toxic"),
        ),
    ),
    "perplexity": lambda spark, get_fixture: bind_model(
        score_texts,
        fit_language_model(
            make_docs_df(spark, ROWS), PitmanYorPrior(burn_in=0, samples=1)
        ),
    ),
}


def bind_model(operator, model):
    return lambda docs_df: operator(docs_df, model)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_rows_and_appends_result_columns(spark, request, name):
    operator = OPERATORS[name](spark, request.getfixturevalue)
    empty_result_df = operator(documents(spark, []))
    output_cols = empty_result_df.columns[2:]
    assert empty_result_df.collect() == [] and output_cols

    conflicting_cols = dict.fromkeys(
        (*INTERNAL_COLUMN_NAMES, *map(str.upper, output_cols)), F.lit("mine")
    )
    docs_df = make_docs_df(spark, ROWS).withColumns(conflicting_cols)
    result_df = spark.createDataFrame(
        operator(docs_df.withColumn("a.b", F.lit(0))).toArrow()
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *INTERNAL_COLUMN_NAMES,
        "a.b",
        *output_cols,
    ]
    assert values(result_df, "doc_id", "text", *INTERNAL_COLUMN_NAMES) == values(
        docs_df, "doc_id", "text", *INTERNAL_COLUMN_NAMES
    )
    assert not any(
        value in (None, "mine")
        for value in values(
            result_df.select(F.col(output_cols[0]).cast("string")), output_cols[0]
        )
    )
    duplicate_rows = result_df.filter(F.col("text") == ROWS[0][1]).collect()
    assert duplicate_rows[0] == duplicate_rows[1]


@pytest.mark.parametrize("name", ["lines", "personal"])
def test_expression_operators_avoid_python_udfs_and_shuffles(
    spark, request, large_dir, capsys, monkeypatch, name
):
    monkeypatch.setattr("airtime.llm.documents._BYTES_PER_CORE", 0)
    OPERATORS[name](spark, request.getfixturevalue)(
        spark.read.parquet(f"{large_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange", "RDD")
    )
