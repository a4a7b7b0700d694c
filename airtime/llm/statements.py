"""DuckDB SQL for the corpus queries that can be expressed entirely in plain SQL."""

from pathlib import Path

PASSAGE_DEDUP_SQL = (
    Path(__file__).with_name("passage_dedup.sql").read_text(encoding="utf-8")
)
NEAR_DUPLICATES_SQL = (
    Path(__file__).with_name("near_duplicates.sql").read_text(encoding="utf-8")
)
