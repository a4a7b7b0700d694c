"""Tests for line-level rules, text quality metrics and document filtering. All pages are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from airtime.llm.quality import QualityRules, clean_lines
from airtime.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    words,
)


def reference_metrics(text: str) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n \n \nx \nx",
        "<b>50% & $1</b>",
        generate_prose(1, 150_000),
    ]
    texts += [
        generate_prose(n, 10 * n, vocabulary=3).replace(". ", ".\n")
        for n in range(1, 30)
    ] + ["." * 10**6, " " * 10**6]
    for row, text in zip(
        collect_sorted_by_id(clean_lines(documents(spark, texts))), texts, strict=True
    ):
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert metrics == reference_metrics(text or "")
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    body = [
        generate_prose(1, 40),
        "",
        f'  "{generate_prose(2, 40)}"\r',
        generate_prose(3, 60) + " We discuss the privacy policy at length.",
    ]
    page = [
        "Home | News | Contact us.",
        *body[:2],
        "Read more!",
        "A heading",
        "Buy*** now$$$ cheap###.",
        *body[2:],
    ]
    row = clean_lines(
        documents(spark, ["\n".join([*page, "Copyright 2020. All Rights Reserved."])])
    ).first()
    assert row.clean_text == "\n".join(body)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
        row.kept,
    ) == (2, 1, 2, True)


def test_max_lost_percent_threshold_is_inclusive(spark):
    valid_line = generate_prose(1, 12)
    texts = [f"{valid_line}\n{'x' * (len(valid_line) + extra)}" for extra in (0, 1)]
    rows = collect_sorted_by_id(clean_lines(documents(spark, texts)))
    assert [row.kept for row in rows] == [True, False] and rows[0].lost_share == 0.5
    assert (
        not clean_lines(documents(spark, texts[:1]), QualityRules(max_lost_percent=49))
        .first()
        .kept
    )


def test_keeps_high_quality_and_rejects_most_low_quality_documents(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    labeled_df = clean_lines(read_table(spark, large_dir, "documents")).join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2
