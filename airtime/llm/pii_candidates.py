"""Spark expressions that generate candidate PII spans and extract their features.

Every pattern runs in linear time without stack growth, regardless of text length: quantifiers are possessive or
bounded, and a pattern that begins with a run of characters matches only at the start of that run.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.llm.expressions import let, prefix_scan, total

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
_CONTEXT_CHARS = 28

# Context keywords that tend to precede PII values and non-PII numbers, respectively.
_PERSONAL_CUES = (
    "e-?mail|contact|write to|ip|address|host|card|visa|cartão|tarjeta|carte|karte|paid|phone|tel|mobile|call|fax|"
    "telefon[eo]?|ssn|social security|iban|account|konto|token|secret|password|passwd|senha|key|bearer"
)
_IMPERSONAL_CUES = (
    "version|release|build|section|order|invoice|tracking|serial|part|sku|isbn|ticket|reference|total|price|"
    "population|commit|checksum|hash|sha|file|path"
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return weighted - 9 * (weighted > 9).cast("int")

    return (
        total(
            F.transform(
                F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
            )
        )
        % 10
        == 0
    )


def _is_card_number(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that matches ``pattern`` in texts containing ``marker``, or any digit if ``marker`` is None.

    A match that satisfies ``certain`` is redacted regardless of its model score.
    """

    kind: str
    pattern: str
    marker: str | None = None
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", None, _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", None, _is_card_number),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
    CandidateGenerator(
        "email",
        r"(?<![\w.-])[\w.-]++ ?\[at\] ?[\w-]++(?:(?: ?\[dot\] ?|\.)[\w-]++)++",
        "[at]",
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.-])[\w.-]++ ?\(at\) ?[\w-]++(?:(?: ?\(dot\) ?|\.)[\w-]++)++",
        "(at)",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", ":"
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3} )?\(?[0-9]{2,4}\)?[ .-][0-9]{3,5}[ .-][0-9]{3,4}\b",
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+[0-9][\w+/-]*+"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans, which may overlap.

    Each has ``start`` and ``end`` offsets in code points, ``kind``, ``certain`` and ``features``.
    """

    def with_features(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return F.struct(*fields, _extract_features(candidate).alias("features"))

    def run_generators(has_digit: Column) -> Column:
        prefilters = (
            text.contains(generator.marker) if generator.marker else has_digit
            for generator in GENERATORS
        )
        matches = map(
            F.when,
            prefilters,
            (_find_matches(text, generator) for generator in GENERATORS),
        )
        return F.flatten(F.array_compact(F.array(*matches)))

    return F.transform(let(text.rlike("[0-9]"), run_generators), with_features)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the matches with their context, or null if there are none. Offsets come from the match and gap lengths."""

    def build_spans(values: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            return F.struct(
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                F.lit(generator.kind).alias("kind"),
                generator.certain(value).alias("certain"),
                value.alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        return F.transform(values, build_span)

    def locate_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: build_spans(values, gaps, ends),
        )

    def spans_or_null(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(
                F.split(text, generator.pattern),
                lambda gaps: locate_matches(values, gaps),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), spans_or_null)


def _extract_features(candidate: Column) -> Column:
    value = candidate.value
    before = candidate.before
    after = candidate.after
    char_patterns = (
        "[0-9]",
        "[A-Z]",
        "[a-z]",
        "[g-zG-Z]",
        " ",
        "-",
        r"\.",
        ":",
        "[/_]",
        "[(+]",
        "[A-Za-z][0-9]",
    )
    shape_features = [
        *(candidate.kind == kind for kind in KINDS),
        candidate.certain,
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in char_patterns),
    ]
    context_features = [
        before.rlike(rf"(?iu)(?<!\p{{L}})(?:{_PERSONAL_CUES})(?!\p{{L}})"),
        before.rlike(rf"(?iu)(?<!\p{{L}})(?:{_IMPERSONAL_CUES})(?!\p{{L}})"),
        before.rlike(r"(?:[\w+(]|[0-9][.)-] ?)\z"),
        after.rlike(r"^(?:\w|[.-][0-9])"),
    ]
    return F.array(
        *(feature.cast("double") for feature in shape_features + context_features)
    )
