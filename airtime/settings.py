"""Pipeline configuration and default settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Defaults for unset channel settings.
DEFAULT_INTERVAL_MIN = 60
DEFAULT_VIDEOS_PER_CYCLE = 5
DEFAULT_ACTION_TERMS = (
    "guerra",
    "sancao",
    "conflito",
    "embargo",
    "tropas",
    "fronteira",
    "acordo",
)

# Fallback labels for rows whose channel has no domain or whose country has no bloc.
UNKNOWN_DOMAIN = "unknown"
OTHER_BLOC = "Outros / Global"


@dataclass(frozen=True)
class Settings:
    """Global settings: caption languages in priority order, discovery lookback window and page limit per poll."""

    languages: tuple[str, ...] = ("pt", "pt-BR")
    look_back_days: int = 30
    pages_per_poll: int = 2


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class Configuration:
    """Monitored channels and countries, plus global settings. Gold is only built if ``countries`` is set."""

    channels: DataFrame
    countries: DataFrame | None = None
    settings: Settings = DEFAULT_SETTINGS
