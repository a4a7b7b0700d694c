"""Test rule-based PII spans against reference regexes and model-based spans on unseen text. All PII is synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtime.llm.boosting import BoostedTrees
from airtime.llm.pii import find_personal_data
from airtime.llm.tables import read_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_rule_based_spans_match_reference_rules(spark, span_model):
    rng = random.Random(0)
    fragments = [
        *"0125 -.+@_(é😀a\n",
        "a@b.c",
        "1.2.3",
        "255",
        "256",
        "0000",
        "4111 1111 1111 1111",
        "+1 (555) ",
        "555-0100",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    for row, text in zip(
        collect_sorted_by_id(find_personal_data(documents(spark, texts), span_model)),
        texts,
        strict=True,
    ):
        expected = {
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        }
        assert {
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        } == expected
        redacted_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        remaining_text = "".join(
            character
            for pos, character in enumerate(text or "")
            if pos not in redacted_positions
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.redacted_text or "") == remaining_text


def test_ambiguous_spans_are_classified_by_format_and_context(spark, span_model):
    hex_string = "0a1b2c3d4e5f67890a1b2c3d4e5f67890a1b2c3d"
    redactions = {
        "Olá 😀 ana [at] example [dot] org!": "Olá 😀 [EMAIL]!",
        "my number is 202-555-0143, thanks": "my number is [PHONE], thanks",
        "a typo in 4111111111111112 4000123412341235 here": "a typo in [CARD] [CARD] here",
        f'set TOKEN = "{hex_string}" first': 'set TOKEN = "[SECRET]" first',
        "SSN 000-12-3456 and IBAN XX00 1234 5678 9012 3456 78.": "SSN [SSN] and IBAN [IBAN].",
        "+1 (202) 555-0143 or 192.0.2.7 or 2001:db8::7a:1": "[PHONE] or [IP] or [IP]",
    }
    non_pii_texts = [
        f"see commit {hex_string}",
        "Your order no. 4111111111111112 left on 2020-01-31 at 10:15:00",
        "CC BY 4.0.",
    ]
    non_pii_texts += [
        "Donaudampfschifffahrtsgesellschaft, version 3.",
        generate_prose(1, 500) + " 42",
        None,
        "",
    ]
    rows = collect_sorted_by_id(
        find_personal_data(documents(spark, [*redactions, *non_pii_texts]), span_model)
    )
    assert [row.redacted_text for row in rows] == [*redactions.values(), *non_pii_texts]


def test_redacts_sample_documents_with_pii_and_no_others(spark, span_model, large_dir):
    pii_pattern = r"@|[0-9]{16}|[0-9A-Fa-f]{40}|([0-9]+\.){3}[0-9]|\+[0-9]"
    result_df = find_personal_data(read_texts(spark, large_dir), span_model)
    flag_cols = (
        F.col("text").rlike(pii_pattern),
        F.size("spans") > 0,
        F.col("redacted_text").rlike(pii_pattern),
    )
    assert sorted(result_df.select(*flag_cols).distinct().collect()) == [
        (False, False, False),
        (True, True, False),
    ]


def test_handles_long_runs_and_many_spans_without_stack_overflow_or_hanging(
    spark, span_model
):
    texts = [
        "1 " * 200_000,
        "a" * 10**6 + "@ 1",
        "a@" + "b." * 200_000 + "c",
        "é a@b.co " * 30_000,
    ]
    counts_df = find_personal_data(documents(spark, texts), span_model).select(
        "doc_id", F.size("spans").alias("spans")
    )
    assert [row.spans for row in collect_sorted_by_id(counts_df)] == [0, 0, 1, 30_000]


def test_boosted_trees_learn_xor_and_spark_expression_matches_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (3000, 4)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    trees = BoostedTrees.fit(features[:2500], labels[:2500], rounds=20, depth=3)
    assert list(trees.margins(features[2500:]) > 0) == list(labels[2500:])
    features_df = spark.createDataFrame(
        [(row,) for row in features[2500:].tolist()], "features array<double>"
    )
    margins = [
        margin
        for (margin,) in features_df.select(trees.margin(F.col("features"))).collect()
    ]
    assert margins == pytest.approx(trees.margins(features[2500:]))
