"""Queries that run each operator on a data directory. Long outputs are hashed so that runs can be compared."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.decontamination import find_leaks
from airtime.llm.jaccard import near_duplicate_classes
from airtime.llm.language_model import fit_language_model, score_texts
from airtime.llm.pii import find_personal_data, fit_span_model
from airtime.llm.pii_candidates import KINDS
from airtime.llm.pii_examples import generate_synthetic_examples
from airtime.llm.quality import clean_lines
from airtime.llm.substrings import remove_repeated_passages
from airtime.llm.suffix_dedup import remove_repeated_bytes
from airtime.llm.tables import (
    LANGUAGE_MODEL_TEST_FOLD,
    TOXICITY_TEST_FOLD,
    in_fold,
    read_table,
    read_texts,
    read_training_labels,
)
from airtime.llm.tokenizer import encode_documents, load_tokenizer
from airtime.llm.toxicity import fit_toxicity, score_toxicity


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and whether it passes the filter."""
    cleaned = clean_lines(read_texts(spark, data_dir))
    return cleaned.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages; return each document's removed word count and a hash of the rest."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s+", " "))
    deduplicated = remove_repeated_passages(read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removed byte counts and hashes of the rest."""
    return remove_repeated_bytes(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return encode_documents(
        read_texts(spark, data_dir), load_tokenizer(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum edit distance.

    Short items are listed separately.
    """
    return find_leaks(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min("leaks.edits").alias("least_edits"),
        F.array_join(F.col("short_leaks").cast("array<string>"), ",").alias(
            "short_item_ids"
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return near_duplicate_classes(read_texts(spark, data_dir)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest labelled example. Training excludes the held-out labels."""
    docs = read_texts(spark, data_dir)
    nearest = F.get("evidence", 0)
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
        F.array_join("terms", ",").alias("terms"),
        nearest.doc_id.alias("nearest_example"),
        nearest.cosine.alias("nearest_cosine"),
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on all but the held-out documents."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    scored = score_texts(docs, fit_language_model(docs.filter(~held_out))).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a hash of those marked ``certain``."""
    detections = find_personal_data(
        read_texts(spark, data_dir), fit_span_model(generate_synthetic_examples(spark))
    )
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.sha2(F.coalesce("redacted_text", F.lit("")), 256).alias("redacted_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by start and then kind."""

    def to_sortable_entry(span: Column) -> Column:
        label = F.concat_ws(
            ":", span.kind, span.start.cast("string"), span.end.cast("string")
        )
        return F.struct(
            span.start,
            F.array_position(F.lit([*KINDS]), span.kind),
            span.end,
            label.alias("label"),
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sortable_entry)).label, ",")
