"""Batch source for the feed pages, video metadata and caption captures imported into a lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtime.schemas import LANDED_TABLES, Table
from airtime.sources.lake import Lake
from airtime.sources.tables import DataFolder


@dataclass(frozen=True)
class ImportedFolder(DataFolder):
    """A data folder whose root is a lake that ``import-landing`` fills."""

    def has(self, table: Table) -> bool:
        return table.name in LANDED_TABLES

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise ValueError(
                f"Only {', '.join(LANDED_TABLES)} are imported into a lake, and not {table.name}."
            )
        return (
            Lake(self.spark, self.root)
            .read(LANDED_TABLES[table.name])
            .select(*table.columns)
        )

    def stream(self, table: Table) -> DataFrame:
        raise ValueError(
            "Streams read the landing folder itself, and not the tables imported from it."
        )
