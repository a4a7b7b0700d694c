"""Turn raw documents into training tokens in five sequential stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents``, ``labels`` and ``benchmark``. Every stage handles null, empty and very long
texts, null IDs, duplicate rows and empty input. Other columns pass through unchanged, regardless of their names.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.decontamination import find_leaks
from airtime.llm.jaccard import drop_near_duplicates
from airtime.llm.pii import find_personal_data, fit_span_model
from airtime.llm.pii_examples import generate_synthetic_examples
from airtime.llm.tables import read_table, read_training_labels
from airtime.llm.tokenizer import encode_documents, load_tokenizer
from airtime.llm.toxicity import fit_toxicity, score_toxicity
from airtime.session import create_cluster_session
from airtime.sources.scratch import IterationCheckpointer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are treated as non-toxic."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return _unpack_columns(
        score_toxicity(_pack_columns(docs), model).filter("predicted = 0"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form their own clusters."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = find_leaks(_pack_columns(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpack_columns(flagged_df.filter("NOT contaminated"), docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``. Rows with no PII or null text are unchanged."""
    annotated_df = find_personal_data(
        _pack_columns(docs), fit_span_model(generate_synthetic_examples(spark))
    )
    redacted_df = annotated_df.withColumn("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        updated_struct = F.col("others").withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
        redacted_df = redacted_df.withColumn(
            "others",
            F.when(F.size("spans") > 0, updated_struct).otherwise(F.col("others")),
        )
    return _unpack_columns(redacted_df, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``ids``, ``n_tokens`` and the ``lossless`` round-trip flag. Null text yields no tokens."""
    encoded_df = encode_documents(
        _pack_columns(docs), load_tokenizer(), round_trip=True
    )
    with_metrics_df = encoded_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "lossless": F.col("decoded") == F.coalesce("text", F.lit("")),
        }
    )
    return _unpack_columns(with_metrics_df, docs, "ids", "n_tokens", "lossless")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator outputs cannot overwrite them."""
    return docs.selectExpr("text", "struct(* EXCEPT (text)) AS others")


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, *added_cols: str
) -> DataFrame:
    original_cols = (
        F.col(name) if name == "text" else F.col("others")[name].alias(name)
        for name in docs.drop(*added_cols).columns
    )
    return packed_df.select(*original_cols, *added_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepares a folder's documents for training."
    )
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(create_cluster_session(), arguments.data).write.parquet(arguments.output)
