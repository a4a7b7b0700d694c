"""Batch and streaming readers for a directory of input tables, always with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtime.schemas import CHANNELS, COUNTRIES, Table
from airtime.settings import Configuration
from airtime.sources.files import Folder
from airtime.sources.json_lines import parse_lines


@dataclass(frozen=True)
class DataFolder:
    """Reads tables stored as files or directories named ``<table>.<format>``, in ``parquet`` or ``json`` format.

    Malformed or incomplete JSON lines are skipped. ``files_per_batch`` limits the size of streaming micro-batches.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    files_per_batch: int | None = None

    def path(self, table: Table) -> str:
        return f"{self.root}/{self._name(table)}"

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.root).has(self._name(table))

    def read(self, table: Table) -> DataFrame:
        if self.format == "json":
            return _select_valid_rows(self.lines(table))
        return self.spark.read.load(self.path(table), self.format, table.ddl)

    def lines(self, table: Table) -> DataFrame:
        """Return each JSON ``line`` with its source ``file`` and its parsed ``row`` or rejection ``reason``."""
        return _parse_json_text(self.spark.read.text(self.path(table)), table)

    def stream(self, table: Table) -> DataFrame:
        """Stream the table's files as they arrive.

        Spark needs a glob pattern to stream a single file or a directory that does not exist yet.
        """
        is_dir = Folder(self.spark, self.root).has_folder(self._name(table))
        path = self.path(table) if is_dir else f"{self.root}/{{{self._name(table)}}}"
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        if self.format == "json":
            return _select_valid_rows(
                _parse_json_text(
                    self.spark.readStream.load(path, "text", **options), table
                )
            )
        return self.spark.readStream.load(path, self.format, table.ddl, **options)

    def configuration(self) -> Configuration:
        """Build a configuration from this directory's channel and country tables, with default settings."""
        return Configuration(self.read(CHANNELS), self.read(COUNTRIES))

    def _name(self, table: Table) -> str:
        return f"{table.name}.{self.format}"


def _parse_json_text(text_df: DataFrame, table: Table) -> DataFrame:
    return parse_lines(
        text_df.selectExpr("*", "_metadata.file_path AS file").withColumnRenamed(
            "value", "line"
        ),
        table,
    )


def _select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").select("row.*")
