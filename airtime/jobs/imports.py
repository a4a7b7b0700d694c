"""Bootstrap a lake from externally stored tables."""

from pyspark.sql import functions as F

from airtime.jobs.lineage import record_lineage
from airtime.schemas import REJECTED_LINES, RUNS, SILVER, STATE, WATERMARKS, Table
from airtime.sources.lake import Lake, Transaction
from airtime.sources.tables import DataFolder

STORED_TABLES = (SILVER, STATE, WATERMARKS, RUNS)


def import_tables(
    lake: Lake, source: DataFolder, tables: tuple[Table, ...] = STORED_TABLES
) -> list[Table]:
    """Copy the requested tables that exist in the source folder into the lake's layout and return those imported.

    Rejected JSON lines are stored with their rejection reason and counted in the lineage table.
    """
    available_tables = [table for table in tables if source.has(table)]
    with lake.transaction("import") as txn:
        for table in available_tables:
            txn.overwrite(table, source.read(table))
            if source.format == "json":
                _audit_imported_lines(txn, source, table)
    return available_tables


def _audit_imported_lines(txn: Transaction, source: DataFolder, table: Table) -> None:
    lines = source.lines(table).withColumn("source", F.lit(table.name))
    txn.append(REJECTED_LINES, lines.filter("reason IS NOT NULL"))
    record_lineage(
        txn,
        table.name,
        lines.selectExpr("count(*) AS rows_read", "count(row) AS rows_promoted"),
    )
