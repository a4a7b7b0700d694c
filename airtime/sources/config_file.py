"""File-based configuration for small deployments that do not maintain a channels table."""

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airtime.lexicon import DEFAULT_COUNTRIES
from airtime.schemas import CHANNELS, COUNTRIES, Table
from airtime.settings import DEFAULT_SETTINGS, Configuration, Settings

try:
    import yaml
except ImportError:
    yaml = None


def read_configuration(spark: SparkSession, path: str) -> Configuration:
    """Read a YAML or JSON file with a ``canais`` list, an optional ``paises`` list and settings under ``global``.

    Unknown keys are ignored. Raises ``ValueError`` if an entry is missing a required field or has a duplicate ID.
    """
    raw_config = _parse_config_file(Path(path))
    global_config = raw_config.get("global") or {}
    settings = Settings(
        languages=tuple(
            global_config.get("idiomas_legenda", DEFAULT_SETTINGS.languages)
        ),
        look_back_days=global_config.get(
            "janela_descoberta_dias", DEFAULT_SETTINGS.look_back_days
        ),
        pages_per_poll=global_config.get(
            "paginas_por_ciclo", DEFAULT_SETTINGS.pages_per_poll
        ),
    )
    countries = raw_config.get("paises") or [
        dict(zip(COUNTRIES.columns, row)) for row in DEFAULT_COUNTRIES
    ]
    return Configuration(
        _entries_to_dataframe(
            spark,
            CHANNELS,
            raw_config.get("canais") or [],
            "channel_id",
            "nome",
            "dominio",
        ),
        _entries_to_dataframe(spark, COUNTRIES, countries, "pais"),
        settings,
    )


def _parse_config_file(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    if yaml is None:
        raise ValueError(
            f"Reading {path} needs PyYAML. Install it, or write the file as JSON."
        )
    return yaml.safe_load(text) or {}


def _entries_to_dataframe(
    spark: SparkSession, table: Table, entries: list[dict], key: str, *required: str
) -> DataFrame:
    seen_keys = set()
    for entry in entries:
        if missing_fields := [
            name for name in (key, *required) if entry.get(name) is None
        ]:
            raise ValueError(
                f"An entry of the {table.name} lacks {', '.join(missing_fields)}: {entry}"
            )
        if entry[key] in seen_keys:
            raise ValueError(f"The {table.name} list {entry[key]} twice.")
        seen_keys.add(entry[key])
    return table.of(spark, entries)
