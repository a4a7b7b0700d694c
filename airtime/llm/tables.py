"""Readers for the corpus tables in a data directory, and assignment of documents to folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def in_fold(fold: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``.

    The assignment is deterministic across runs and tables. Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels for the toxicity model, excluding its test fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))
