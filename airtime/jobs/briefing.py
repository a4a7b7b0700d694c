"""Query a live lake for country exposure, leading blocs and the context of country mentions."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from airtime.jobs.gold import CoverageReader, lake_coverage
from airtime.plans import context, exposure, gold, reports
from airtime.plans.coverage import Coverage
from airtime.schemas import SILVER
from airtime.settings import Configuration
from airtime.sources.lake import Lake
from airtime.sources.scratch import materialize

QUESTIONS = (
    "share_of_voice",
    "bloc_mentions",
    "country_term_matrix",
    "dominant_term",
    "closest_country",
)
_COUNTRY_KEYS = ["dominio", "pais"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Briefing:
    """Read-only reports on a single lake snapshot, each computed on demand."""

    coverage: Coverage

    @cached_property
    def _pairs(self) -> DataFrame:
        return materialize(gold.pair_totals(self.coverage))

    @property
    def mentions(self) -> DataFrame:
        return gold.mentions_from_pairs(self._pairs)

    @property
    def share_of_voice(self) -> DataFrame:
        return exposure.share_of_voice(self.mentions)

    @property
    def bloc_mentions(self) -> DataFrame:
        return reports.bloc_mentions(self.mentions, self.coverage.countries)

    @property
    def country_term_matrix(self) -> DataFrame:
        return context.country_term_matrix(self.coverage)

    @property
    def dominant_term(self) -> DataFrame:
        return context.dominant_term(self.country_term_matrix)

    @property
    def closest_country(self) -> DataFrame:
        return gold.closest_country(gold.cooccurrence_from_pairs(self._pairs))

    def overview(self, previous: "Briefing") -> DataFrame:
        """Join the reports into one row per domain and country, with mention counts from a previous briefing."""
        previous_mentions = previous.mentions.selectExpr(
            *_COUNTRY_KEYS, "mencoes AS mencoes_before"
        )
        blocs = self.bloc_mentions.selectExpr(
            "dominio", "bloco", "percent AS bloc_percent"
        )
        report_cols = (
            "mencoes_before",
            "mencoes",
            "minutes",
            "share",
            "bloco",
            "bloc_percent",
            "termo",
            "partner",
        )
        return (
            self.share_of_voice.join(
                self.mentions.select(*_COUNTRY_KEYS, "mencoes"), _COUNTRY_KEYS
            )
            .join(previous_mentions, _COUNTRY_KEYS, "left")
            .join(
                self.dominant_term.select(*_COUNTRY_KEYS, "termo"),
                _COUNTRY_KEYS,
                "left",
            )
            .join(
                self.closest_country.select(*_COUNTRY_KEYS, "partner"),
                _COUNTRY_KEYS,
                "left",
            )
            .join(reports.country_blocs(self.coverage.countries), "pais")
            .join(blocs, ["dominio", "bloco"])
            .fillna({"mencoes_before": 0})
            .select(*_COUNTRY_KEYS, *report_cols)
        )


def build_briefing(
    lake: Lake,
    config: Configuration,
    version: int | None = None,
    coverage_reader: CoverageReader = lake_coverage,
) -> Briefing:
    """Build a briefing from Silver at the given version (default: latest). It is empty if Silver does not exist.

    Pass the same ``CoverageCache`` as ``coverage_reader`` to reuse counts across briefings and ingestion cycles.
    """
    snapshot = lake.snapshot(version)
    if not snapshot.has(SILVER):
        log.warning(
            "%s has no Silver layer yet, so there is nothing to tell.", lake.root
        )
    return Briefing(coverage_reader(snapshot, config).with_stored_gate())
