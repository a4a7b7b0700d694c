"""Load archived caption files into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.jobs.lineage import record_lineage
from airtime.plans.archive import build_load_report, parse_files
from airtime.schemas import BRONZE_FILES, REJECTED_FILES
from airtime.sources.lake import Lake, Transaction


def load_bronze(lake: Lake, files: DataFrame) -> DataFrame:
    """Incrementally load new files and return a load report covering all files in the lake."""
    with lake.transaction("load bronze") as txn:
        ingest_new_files(txn, files)
    snapshot = lake.snapshot()
    return build_load_report(snapshot.read(BRONZE_FILES), snapshot.read(REJECTED_FILES))


def ingest_new_files(txn: Transaction, files: DataFrame) -> None:
    """Parse each new file once and append it to either Bronze or the rejected files table."""
    processed_ids = (
        txn.read(BRONZE_FILES)
        .select("file_id")
        .union(txn.read(REJECTED_FILES).select("file_id"))
    )
    parsed = txn.stage(parse_files(files.join(processed_ids, "file_id", "left_anti")))
    is_valid = F.col("reason").isNull()
    txn.append(BRONZE_FILES, parsed.filter(is_valid))
    txn.append(REJECTED_FILES, parsed.filter(~is_valid))
    counts = parsed.agg(
        F.count("*").alias("rows_read"), F.count_if(is_valid).alias("rows_promoted")
    )
    record_lineage(txn, "bronze", counts)
