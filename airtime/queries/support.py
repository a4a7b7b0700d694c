"""Shared query helpers: default timestamps and data folder access."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtime.plans.coverage import Coverage
from airtime.schemas import CHANNELS, COUNTRIES, SILVER, Table
from airtime.sources.lake import Lake
from airtime.sources.scratch import ScratchDir
from airtime.sources.tables import DataFolder

# Default as-of and cutoff timestamps for the queries.
CYCLE_TIME = datetime(2025, 3, 17, tzinfo=UTC)
REPORT_TIME = datetime(2025, 3, 3, tzinfo=UTC)
TRAINING_END = datetime(2025, 2, 17, tzinfo=UTC)


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the data folder."""
    return DataFolder(spark, data_dir).read(table)


def coverage(spark: SparkSession, data_dir: str) -> Coverage:
    """Return the on-topic views of the data folder's Silver table."""
    source = DataFolder(spark, data_dir)
    return Coverage(source.read(SILVER), source.read(CHANNELS), source.read(COUNTRIES))


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create a temporary lake that is deleted when the application exits."""
    return Lake(spark, ScratchDir(spark).new_path())


def create_seeded_lake(source: DataFolder, *tables: Table) -> Lake:
    """Create a lake seeded with the given tables that exist in ``source``, referencing their files in place."""
    lake = create_empty_lake(source.spark)
    with lake.transaction("adopt") as txn:
        for table in filter(source.has, tables):
            txn.adopt(table, source.path(table))
    return lake


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``df`` in a new temporary lake and read it back."""
    lake = create_empty_lake(df.sparkSession)
    with lake.transaction(f"publish {table.name}") as txn:
        txn.overwrite(table, df)
    return lake.read(table)
