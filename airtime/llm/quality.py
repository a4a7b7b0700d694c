"""Quality filtering using only Spark expressions: remove non-prose lines, then apply document-level rules."""

import functools
import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.documents import repartition_if_small, text, with_struct_fields
from airtime.llm.expressions import let, total, split_on_whitespace

_SYMBOL = "[#*$%&|<>]"
_MENU_SEPARATOR = "[|>»›•·]"
_SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*\z"""
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Common link and button labels, and phrases from the legal and technical notices on web pages.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "click here",
    "share this",
    "back to top",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Labels and phrases must be lowercase."""

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_menu_entry_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    max_symbol_percent: int = 10
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_lost_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail a rule, and flag documents that are short, repetitive or have too much text removed.

    A non-blank line is removed by the first rule that matches:

    * *navigation*: it is a known link label, or a list of short entries separated by bars, arrows or bullets;
    * *boilerplate*: it has at most ``max_notice_chars`` characters and contains a known phrase;
    * *punctuation*: it lacks terminal punctuation, or its symbol ratio is too high.

    The output adds input metrics (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, and ``n_repeat_words``,
    the words in repeated n-grams), the number of lines removed by each rule, ``clean_text``, ``lost_share`` (the
    fraction of line characters removed), ``base_failed`` (too short or repetitive) and the overall pass flag ``kept``.

    Rows are evaluated independently and without a shuffle, so ids and duplicates do not matter. Null or empty text has
    all-zero metrics and is rejected; a ratio equal to its threshold passes. Other columns pass through unless an output
    column replaces them. Empty input gives empty output.
    """
    lines = F.split(text(), "\n")
    doc_stats = F.struct(
        let(
            split_on_whitespace(text()),
            lambda words: _document_metrics(words, lines, rules),
        ).alias("measures"),
        F.transform(lines, lambda line: _evaluate_line(line, rules)).alias("lines"),
    )
    return with_struct_fields(
        repartition_if_small(docs),
        let(
            doc_stats,
            lambda stats: _evaluate_document(stats.measures, stats.lines, rules),
        ),
    )


def _document_metrics(words: Column, lines: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line.rlike(r"\S"))
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.regexp_count(text(), F.lit(_SYMBOL)).alias("n_symbols"),
        let(non_blank_lines, _count_duplicates).alias("n_dup_lines"),
        _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, n))
    )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(ordered, i - 1).window) | (
                entry.window == F.get(ordered, i + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(offsets: Column) -> Column:
        return total(
            F.transform(
                offsets,
                lambda start, i: F.least(start - F.get(offsets, i - 1), F.lit(n)),
            )
        )

    def count_repeats(all_ngrams: Column) -> Column:
        indexed = F.transform(
            all_ngrams,
            lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start")),
        )
        return F.when(
            _count_duplicates(all_ngrams) > 0,
            let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
        )

    return F.coalesce(F.when(F.size(words) > n, let(ngrams, count_repeats)), F.lit(0))


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    def apply_rules(trimmed: Column) -> Column:
        failed_rule = let(
            F.length(trimmed), lambda length: _first_failed_rule(trimmed, length, rules)
        )
        return F.struct(
            line.alias("text"),
            F.length(trimmed).alias("size"),
            failed_rule.alias("failure"),
        )

    return let(F.regexp_extract(line, r"(?s)\S(?:.*\S)?", 0), apply_rules)


def _first_failed_rule(line: Column, length: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a trimmed line fails, or null if it passes all of them."""

    def has_boilerplate(lowered: Column) -> Column:
        return functools.reduce(
            operator.or_, map(lowered.contains, rules.boilerplate_phrases), F.lit(False)
        )

    label_pattern = "|".join(map(re.escape, rules.navigation_labels)) or "(?!)"
    min_separators = F.greatest(F.lit(2), length / rules.max_menu_entry_chars - 1)
    is_menu = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) >= min_separators
    too_many_symbols = (
        100.0 * F.regexp_count(line, F.lit(_SYMBOL))
        > float(rules.max_symbol_percent) * length
    )
    return (
        F.when(length == 0, F.lit(None))
        .when(
            is_menu | line.rlike(rf"^(?i)\P{{L}}*+(?:{label_pattern})\P{{L}}*+\z"),
            "navigation",
        )
        .when(
            (length <= rules.max_notice_chars) & let(F.lower(line), has_boilerplate),
            "boilerplate",
        )
        .when(too_many_symbols | ~line.rlike(f"^(?s).*{_SENTENCE_END}"), "punctuation")
    )


def _evaluate_document(metrics: Column, lines: Column, rules: QualityRules) -> Column:
    def count_removed_lines(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda line: line.failure == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts = {name: metrics[name].cast("long") for name in metric_names}
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.min_words) | is_repetitive
    total_chars = total(lines["size"])
    removed_chars = total(
        F.filter(lines, lambda line: line.failure.isNotNull())["size"]
    )
    return F.struct(
        *(count.alias(name) for name, count in counts.items()),
        base_failed.alias("base_failed"),
        (
            ~base_failed & (100 * removed_chars <= rules.max_lost_percent * total_chars)
        ).alias("kept"),
        *map(count_removed_lines, LINE_RULES),
        F.coalesce(F.try_divide(removed_chars, total_chars), F.lit(0.0)).alias(
            "lost_share"
        ),
        F.array_join(
            F.filter(lines, lambda line: line.failure.isNull()).text, "\n"
        ).alias("clean_text"),
    )
