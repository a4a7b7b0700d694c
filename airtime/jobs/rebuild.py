"""Rebuild every layer from the archive of raw caption files."""

from pyspark.sql import DataFrame

from airtime.jobs.bronze import ingest_new_files
from airtime.jobs.gold import replace_gold
from airtime.jobs.silver import replace_silver
from airtime.plans.archive import to_captures
from airtime.schemas import BRONZE_FILES, LINEAGE, REJECTED_FILES
from airtime.settings import Configuration
from airtime.sources.lake import Lake


def rebuild_lake(lake: Lake, files: DataFrame, config: Configuration) -> None:
    """Fully rebuild Bronze, Silver and Gold from the given files. Readers see the old snapshot until the commit."""
    with lake.transaction("rebuild") as txn:
        txn.forget(BRONZE_FILES, REJECTED_FILES, LINEAGE)
        ingest_new_files(txn, files)
        replace_silver(txn, to_captures(txn.read(BRONZE_FILES)), config)
        replace_gold(txn, config)
