"""PII redaction: high-recall patterns generate candidate spans, and boosted trees decide which to redact.

Candidate generation, scoring and redaction are one Spark expression per text, without Python workers or a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.boosting import BoostedTrees
from airtime.llm.calibration import PlattCalibrator
from airtime.llm.documents import repartition_if_small, text, with_struct_fields
from airtime.llm.expressions import let, prefix_scan
from airtime.llm.pii_candidates import KINDS, find_candidates

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier: boosted trees, a probability calibrator and a redaction threshold per kind."""

    trees: BoostedTrees
    calibration: PlattCalibrator
    thresholds: dict[str, float]

    def probability(self, features: Column) -> Column:
        return 1 / (
            1
            + F.exp(
                -self.calibration.slope * self.trees.margin(features)
                - self.calibration.intercept
            )
        )

    def threshold(self, kind: Column) -> Column:
        return F.map_from_arrays(
            F.lit([*self.thresholds]), F.lit([*self.thresholds.values()])
        )[kind]


def fit_span_model(
    examples: DataFrame, max_candidates: int = 50_000, miss_cost: float = 2.0
) -> SpanModel:
    """Train on ``text`` and its true ``spans`` (``start``, ``end``, ``kind``), as in ``generate_synthetic_examples``.

    A candidate is positive if it exactly matches a true span. At most ``max_candidates`` are sampled by hash.
    Candidates from a quarter of the texts are held out to calibrate the margins and choose each kind's minimum-cost
    threshold. A false negative costs ``miss_cost`` times as much as a false positive.
    """
    candidate = F.col("found")

    def matches_candidate(span: Column) -> Column:
        return (
            (span.start == candidate.start)
            & (span.end == candidate.end)
            & (span.kind == candidate.kind)
        )

    candidates = examples.select(
        "text", "spans", F.explode(find_candidates(text())).alias("found")
    )
    labelled = candidates.select(
        F.xxhash64("text", candidate.start, candidate.end, candidate.kind).alias("lot"),
        candidate.features.alias("features"),
        F.exists("spans", matches_candidate).eqNullSafe(True),
        candidate.kind,
        F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0,
    )
    sample = labelled.orderBy("lot", "features").take(max_candidates)
    if len({row[-1] for row in sample}) < 2:
        raise ValueError(
            "The examples hold too few candidates to fit and calibrate a model."
        )
    _, features, labels, kinds, held_out = map(np.array, zip(*sample))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = PlattCalibrator.fit(margins, labels)
    scores = calibration.probability(margins)
    thresholds = {
        kind: _min_cost_threshold(
            scores[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` and ``redacted_text``, in which each span is replaced by a placeholder such as ``[EMAIL]``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``probability``. Well-formed email
    addresses, IP addresses, card numbers and international phone numbers are ``certain`` and always reported. Any other
    span must reach its kind's threshold, and is dropped if a reported span contains it. Among spans with equal offsets,
    a certain or more probable one takes precedence. Overlapping spans are redacted as one, using the first span's kind.

    Rows are processed independently, so ids and duplicates do not matter. Null or empty text has no spans and is left
    unchanged. Other columns pass through unless an output column replaces them. Empty input gives empty output.
    """

    def score_candidate(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return F.struct(
            *fields, model.probability(candidate.features).alias("probability")
        )

    def is_pii(span: Column) -> Column:
        return span.certain | (span.probability >= model.threshold(span.kind))

    def build_result(spans: Column) -> Column:
        redacted = F.when(F.size(spans) > 0, _redact_spans(spans)).otherwise(
            F.col("text")
        )
        return F.struct(spans.alias("spans"), redacted.alias("redacted_text"))

    pii_spans = F.filter(F.transform(find_candidates(text()), score_candidate), is_pii)
    return with_struct_fields(
        repartition_if_small(docs), let(_outermost_spans(pii_spans), build_result)
    )


def _min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum for perfectly calibrated scores."""
    thresholds = np.linspace(0.05, 0.95, 91)
    costs = [
        miss_cost * (scores[labels] < t).sum() + (scores[~labels] >= t).sum()
        for t in thresholds
    ]
    return float(
        thresholds[np.lexsort((abs(thresholds - 1 / (1 + miss_cost)), costs))[0]]
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans.end, F.greatest), 0)


def _outermost_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, -span.end, ~span.certain, -span.probability, span.alias("span")
        )

    def drop_nested(ordered: Column) -> Column:
        return let(
            _running_max_end(ordered),
            lambda max_ends: F.filter(
                ordered, lambda span, i: span.certain | (span.end > max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, with_sort_key)).span, drop_nested)


def _redact_spans(spans: Column) -> Column:
    """Replace spans with placeholders, slicing a character array because string indexing is linear in the offset."""

    def build_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    return let(
        F.split(text(), ""),
        lambda chars: let(
            _running_max_end(spans), lambda max_ends: build_text(chars, max_ends)
        ),
    )
