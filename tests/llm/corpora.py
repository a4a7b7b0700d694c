"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  leading and trailing  \n",
    "no break spaces\x1cstay\x85inside",
    "naïve café 東京 😀 é ﻿ \x00 ▁ �",
    "a " * 300,
    "z" * 5000,
    "ab " * 40 + "\n" + "ab " * 40,
]


def generate_prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    tokens = (_number_to_word(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        word + "." * (n % 9 == 0 or n == num_words) for n, word in enumerate(tokens, 1)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word insertions, deletions or substitutions to the text."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        new_word = "x" + _number_to_word(rng.randrange(10**6))
        tokens[pos : pos + 1] = rng.choice([[], [new_word], [new_word, tokens[pos]]])
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    return make_docs_df(spark, enumerate(texts), num_partitions)


def make_docs_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by ``doc_id`` and then text, with null IDs last."""
    return sorted(
        df.collect(),
        key=lambda row: (
            row.doc_id is None,
            row.doc_id,
            row.asDict().get("text") or "",
        ),
    )


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def _number_to_word(number: int) -> str:
    return "".join(
        ("ka", "lo", "mi", "nu", "pe", "ra", "si", "tu", "vo", "zé")[int(digit)]
        for digit in str(number)
    )
