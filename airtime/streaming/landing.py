"""Import landed JSON pages, metadata and captures into typed tables, with audit counts that cover every line.

The landing directory layout is ``<table>.json/dt=<day>/<any file>``. The import is idempotent: Spark's checkpoint
tracks processed files, and rows that are already stored count as duplicates, so reruns and copied files add no rows.
"""

import functools
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.functions.times import utc_day
from airtime.jobs.lineage import record_lineage
from airtime.operators.ranking import first_per_group
from airtime.schemas import (
    FEED_PAGES,
    IMPORT_LOG,
    LANDED_TABLES,
    REJECTED_LINES,
    TRANSCRIPTS,
    VIDEO_RESOURCES,
    Table,
)
from airtime.sources.json_lines import INCOMPLETE, MALFORMED, parse_lines
from airtime.sources.lake import Lake, Transaction
from airtime.streaming.sink import LakeStream

# (source table, event-time column, array column whose elements are counted as items)
SOURCES = (
    (FEED_PAGES, "polled_at", "entries"),
    (VIDEO_RESOURCES, "fetched_at", "snippet.tags"),
    (TRANSCRIPTS, "fetched_at", "segments"),
)
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_PARTITION_COLUMNS = ["source", "dt"]


def landing_import(lake: Lake, landing_dir: str) -> LakeStream:
    """Build a stream that imports files as they arrive in the landing directory."""
    source_dirs = ",".join(f"{table.name}.json" for table, *_ in SOURCES)
    path = F.col("_metadata.file_path")
    lines = lake.spark.readStream.text(
        f"{landing_dir}/{{{source_dirs}}}/dt=*/*", lineSep="\n"
    ).select(
        F.regexp_extract(path, r"(\w+)\.json/dt=[^/]*/[^/]*$", 1).alias("source"),
        F.regexp_extract(path, r"dt=([^/]*)/[^/]*$", 1).try_cast("date").alias("dt"),
        path.alias("file"),
        F.col("value").alias("line"),
    )
    return LakeStream(
        lake,
        f"landing-{hashlib.sha256(landing_dir.encode()).hexdigest()[:12]}",
        lines,
        _import_lines,
    )


def import_report(lake: Lake) -> DataFrame:
    """Return cumulative import counts per source and landing date."""
    counts = (
        F.sum(name).alias(name)
        for name in IMPORT_LOG.columns
        if name not in _PARTITION_COLUMNS
    )
    return lake.read(IMPORT_LOG).groupBy(*_PARTITION_COLUMNS).agg(*counts)


def _import_lines(change: Transaction, lines: DataFrame) -> None:
    parsed_df = change.stage(_parse_sources(lines))
    loaded_df = functools.reduce(
        DataFrame.union,
        (_import_source(change, parsed_df, *source) for source in SOURCES),
    )
    summary_df = change.stage(_summarize_import(parsed_df, loaded_df))
    change.append(REJECTED_LINES, parsed_df.filter("reason IS NOT NULL"))
    change.append(IMPORT_LOG, summary_df)
    counts_df = summary_df.groupBy("source").agg(
        F.sum("lines").alias("rows_read"), F.sum("loaded").alias("rows_promoted")
    )
    record_lineage(change, F.col("source"), counts_df)


def _parse_sources(lines: DataFrame) -> DataFrame:
    """Parse each line into a column named after its source. Rejected lines keep the raw ``line`` and a ``reason``.

    Filtering a micro-batch does not prune files, so all sources are parsed in one pass. Each parser receives null for
    lines from other sources.
    """
    source_names = [table.name for table, *_ in SOURCES]
    parsed_df = lines.filter(F.col("source").isin(source_names)).withColumnRenamed(
        "line", "text"
    )
    reasons = []
    for table, *_ in SOURCES:
        matches_source = F.col("source") == table.name
        reason_col = f"{table.name}_reason"
        masked_df = parsed_df.withColumn("line", F.when(matches_source, F.col("text")))
        parsed_df = parse_lines(masked_df, table).withColumnsRenamed(
            {"row": table.name, "reason": reason_col}
        )
        reasons.append(F.when(matches_source, F.col(reason_col)))
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("text")).alias("line")
    return parsed_df.withColumn("reason", F.coalesce(*reasons)).select(
        *_PARTITION_COLUMNS, "file", rejected_line, "reason", *source_names
    )


def _import_source(
    change: Transaction,
    parsed_df: DataFrame,
    table: Table,
    timestamp_col: str,
    items_col: str,
) -> DataFrame:
    """Append one source's new rows and return the landing partition and item count of each."""
    digest = F.sha2(F.to_json(table.name, TIMESTAMP_OPTIONS), 256).alias("digest")
    valid_df = parsed_df.filter(
        (F.col("source") == table.name) & F.col("reason").isNull()
    )
    records_df = valid_df.select(
        F.col("dt").alias("landed_on"), digest, f"{table.name}.*"
    )
    deduplicated_df = first_per_group(records_df, ["digest"], ["landed_on"]).withColumn(
        "dt", utc_day(timestamp_col)
    )
    new_df = change.stage(
        change.unseen(
            LANDED_TABLES[table.name], deduplicated_df, timestamp_col
        ).withColumn("items", F.array_size(items_col))
    )
    change.append(LANDED_TABLES[table.name], new_df)
    return new_df.select(
        F.lit(table.name).alias("source"), F.col("landed_on").alias("dt"), "items"
    )


def _summarize_import(parsed_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Count read, loaded, rejected and duplicate lines, plus loaded items, per landing partition."""
    read_df = parsed_df.select(*_PARTITION_COLUMNS, "reason", F.lit(1).alias("lines"))
    combined_df = read_df.unionByName(
        loaded_df.withColumn("loaded", F.lit(1)), allowMissingColumns=True
    )
    rejected_counts = (
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in (MALFORMED, INCOMPLETE)
    )
    summary_df = combined_df.groupBy(*_PARTITION_COLUMNS).agg(
        *(total(name).alias(name) for name in ("lines", "loaded", "items")),
        *rejected_counts,
    )
    duplicate_count = (
        F.col("lines") - F.col(MALFORMED) - F.col(INCOMPLETE) - F.col("loaded")
    )
    return IMPORT_LOG.conform(summary_df.withColumn("repeated", duplicate_count))
