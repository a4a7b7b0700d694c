"""Datasets for the analytics and operations dashboards. All panels on a page read from the same snapshot."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.plans import monitoring, reports
from airtime.schemas import (
    GOLD_COOCCURRENCE,
    GOLD_DOMAINS,
    GOLD_MENTIONS,
    RUNS,
    STATE,
    WATERMARKS,
)
from airtime.settings import Configuration
from airtime.sources.lake import Lake

# User-facing column labels for dashboard tables.
DISPLAY_NAMES = {
    "label_a": "País A",
    "label_b": "País B",
    "mencoes_juntos": "Menções Juntos",
    "channel_id": "Canal (ID)",
    "last_published_at": "Último publishedAt",
    "last_run_at": "Último ciclo",
    "videos_total": "Vídeos",
    "run_at": "Quando (UTC)",
    "canal": "Canal",
    "descobertos": "Descobertos",
    "ingeridos": "Ingeridos",
    "pulados": "Pulados",
    "falhas": "Falhas",
    "video_id": "Vídeo",
    "dominio": "Domínio",
    "error": "Erro",
    "attempts": "Tentativas",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalyticsPage:
    """Headline metrics per domain and the panels they are derived from."""

    headlines: DataFrame
    country_ranking: DataFrame
    bloc_mentions: DataFrame
    top_pairs: DataFrame


@dataclass(frozen=True)
class OperationsPage:
    """Ingestion health metrics and activity panels."""

    headlines: DataFrame
    status_summary: DataFrame
    ingestions_per_day: DataFrame
    watermark_board: DataFrame
    recent_runs: DataFrame
    recent_failures: DataFrame


def with_display_names(df: DataFrame) -> DataFrame:
    """Rename columns to their display names, where defined."""
    return df.withColumnsRenamed(DISPLAY_NAMES)


def build_analytics_page(lake: Lake, config: Configuration) -> AnalyticsPage:
    """Build the analytics page from Gold. Configured domains with no published Gold are flagged and get no metrics."""
    snapshot = lake.snapshot()
    if not snapshot.has(GOLD_DOMAINS):
        log.warning("No Gold has been published in %s yet.", lake.root)
    mentions = snapshot.read(GOLD_MENTIONS)
    ranking = reports.country_ranking(mentions, config.countries)
    blocs = reports.bloc_mentions(mentions, config.countries)
    pairs = reports.top_pairs(snapshot.read(GOLD_COOCCURRENCE), config.countries)
    domains = (
        config.channels.select("dominio")
        .distinct()
        .join(snapshot.read(GOLD_DOMAINS), "dominio", "full")
    )
    return AnalyticsPage(
        headlines=reports.headlines(domains, blocs, ranking, pairs),
        country_ranking=ranking.orderBy("dominio", "position"),
        bloc_mentions=blocs.orderBy("dominio", F.desc("mencoes"), "bloco"),
        top_pairs=pairs.orderBy("dominio", "position"),
    )


def build_operations_page(lake: Lake, as_of: datetime) -> OperationsPage:
    """Build the operations page from the control tables. Missing tables are treated as empty."""
    snapshot = lake.snapshot()
    missing = [
        table.name for table in (STATE, WATERMARKS, RUNS) if not snapshot.has(table)
    ]
    if missing:
        log.warning("%s has no %s. Has a cycle run yet?", lake.root, ", ".join(missing))
    state = snapshot.read(STATE)
    watermarks = snapshot.read(WATERMARKS)
    runs = snapshot.read(RUNS)
    return OperationsPage(
        headlines=monitoring.service_health(runs, state, watermarks, as_of),
        status_summary=monitoring.status_summary(state),
        ingestions_per_day=monitoring.ingestions_per_day(state).orderBy("dia"),
        watermark_board=monitoring.watermark_board(watermarks).orderBy("position"),
        recent_runs=monitoring.recent_runs(runs),
        recent_failures=monitoring.recent_failures(state),
    )
