"""Parquet tables with atomic multi-table commits.

Plain Parquet supports neither MERGE nor transactions, so every write goes to a new directory, and a job commits by
publishing a small JSON manifest that lists each table's directories::

    <root>/<table>/<write id>/rows/dominio=.../dt=.../*.parquet
    <root>/<table>/<write id>/keys/*.parquet        delete keys, which supersede rows from earlier writes
    <root>/_commits/[<log>/]<version>.json

Uncommitted writes are invisible to readers. Upserts are merge-on-read: only the changed keys are written, and readers
drop superseded rows with an anti-join. Committed files are never modified or deleted.
"""

import itertools
import json
import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from airtime.functions.times import instant_at, utc_day
from airtime.schemas import WRITE_NUMBER_COLUMN, Table
from airtime.sources.files import Folder
from airtime.sources.scratch import ScratchDir
from airtime.sources.sizes import estimate_size_bytes

WRITES_PER_COMPACTION = 8
MAX_CONCURRENT_WRITES = 8
SMALL_WRITE_BYTES = 8 << 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Write:
    """Manifest entry for one write: its data path, optional delete-key path and compaction level."""

    rows: str
    keys: str | None = None
    merges: int = 0


class Snapshot:
    """All tables as of one commit, plus the job progress markers in ``marks``."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        writes: dict[str, list[Write]],
        marks: dict,
    ):
        self.spark = spark
        self.version = version
        self.writes = writes
        self.marks = marks

    def has(self, table: Table) -> bool:
        return table.name in self.writes

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories. The list changes whenever the table does."""
        return [write.rows for write in self.writes.get(table.name, [])]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it was never written."""
        return self.drop_replaced(table, self.read_stored(table)).drop(
            WRITE_NUMBER_COLUMN
        )

    def read_stored(self, table: Table) -> DataFrame:
        """Read all stored rows, including superseded ones, each tagged with its write number."""
        return self._rows(table, self._finished_writes(table))

    def drop_replaced(self, table: Table, df: DataFrame) -> DataFrame:
        """Drop stored rows that were superseded by a later write.

        Also accepts aggregates that retain the key and write number, which avoids joining wide rows.
        """
        return self._unreplaced(table, df, self._finished_writes(table))

    def unseen(self, table: Table, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Deduplicate ``df`` by key and drop keys that already exist in the table.

        Rows that share a key also share their ``timestamp_col`` value, so the scan is pruned to the input's date
        partitions or, for tables not partitioned by date, to the files in its time range.
        """
        deduplicated_df = df.dropDuplicates(list(table.key))
        if not self.has(table):
            return deduplicated_df
        if "dt" in table.folders:
            time_filter = F.col("dt").isin(
                df.agg(F.collect_set(utc_day(timestamp_col))).first()[0]
            )
        else:
            bounds = df.agg(
                F.unix_micros(F.min(timestamp_col)), F.unix_micros(F.max(timestamp_col))
            ).first()
            time_filter = F.col(timestamp_col).between(*map(instant_at, bounds))
        return deduplicated_df.join(
            self.read(table).filter(time_filter), list(table.key), "left_anti"
        )

    def _finished_writes(self, table: Table) -> list[Write]:
        return self.writes.get(table.name, [])

    def _scan(self, table: Table, path: str) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(path)
        # Spark reads empty-string partition values back as null.
        fill_values = {
            name: "" for name in table.folders if table.fields[name] == "string"
        }
        return df.fillna(fill_values) if fill_values else df

    def _rows(self, table: Table, writes: list[Write]) -> DataFrame:
        dfs = [self._scan(table, write.rows) for write in writes] or [
            table.empty(self.spark)
        ]
        numbered_dfs = (
            df.selectExpr(*table.columns, f"{number} AS {WRITE_NUMBER_COLUMN}")
            for number, df in enumerate(dfs)
        )
        return reduce(DataFrame.union, numbered_dfs)

    def _replaced_keys(self, table: Table, writes: list[Write]) -> DataFrame | None:
        key_dfs = [
            self._scan(table, write.keys).selectExpr(
                f"struct({', '.join(table.key)}) AS _key", f"{number} AS _later"
            )
            for number, write in enumerate(writes)
            if write.keys
        ]
        return reduce(DataFrame.union, key_dfs) if key_dfs else None

    def _unreplaced(
        self, table: Table, df: DataFrame, writes: list[Write]
    ) -> DataFrame:
        delete_keys_df = self._replaced_keys(table, writes)
        if delete_keys_df is None:
            return df
        key_condition = " AND ".join(f"{name} = _key.{name}" for name in table.key)
        return df.join(
            delete_keys_df,
            F.expr(f"{key_condition} AND {WRITE_NUMBER_COLUMN} < _later"),
            "left_anti",
        )


class Transaction(Snapshot):
    """A pending commit with read-your-writes semantics. Writes run as concurrent Spark jobs."""

    def __init__(
        self,
        label: str,
        root: str,
        base: Snapshot,
        pool: ThreadPoolExecutor,
        scratch: ScratchDir,
    ):
        super().__init__(
            base.spark, base.version + 1, dict(base.writes), dict(base.marks)
        )
        self.label = label
        self.base = base
        self._root = root
        self._pool = pool
        self._scratch = scratch
        self._running: dict[str, list[Future]] = {}
        self._upserts: dict[str, list[Write]] = {}

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse across steps. The result is valid until the transaction ends."""
        return self._scratch.store(df)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table's contents without copying them."""
        self.writes[table.name] = [Write(Folder(self.spark, path).uri)]

    def forget(self, *tables: Table) -> None:
        """Drop the tables from this commit. Earlier commits are unaffected."""
        for table in tables:
            self.writes.pop(table.name, None)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self.writes[table.name] = [self._write(table, df)]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._extend(table, self._write(table, df))

    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Insert ``df``, replacing all stored rows with matching keys.

        To delete keys as well, pass all affected ``keys``, including those with no rows in ``df``.
        """
        if not self.has(table):
            self.overwrite(table, df)
            return
        data_write = self._write(table, df, keys)
        upsert_write = Write(data_write.rows, data_write.keys or data_write.rows)
        self._upserts.setdefault(table.name, []).append(upsert_write)
        self._extend(table, upsert_write)

    def upserted(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Return the rows and keys that this transaction has upserted into an existing table."""
        return self._net_effect(table, self._upserts[table.name])

    def wait(self, table: Table | None = None) -> None:
        """Wait for pending writes to ``table`` (all tables by default) and re-raise any failure."""
        futures = (
            self._running.get(table.name, [])
            if table
            else itertools.chain(*self._running.values())
        )
        for future in futures:
            future.result()

    def _finished_writes(self, table: Table) -> list[Write]:
        self.wait(table)
        return super()._finished_writes(table)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        keys: DataFrame | None = None,
        compaction_level: int = 0,
    ) -> Write:
        write_dir = (
            f"{self._root}/{table.name}/{self.version:08d}-{uuid.uuid4().hex[:12]}"
        )
        write = Write(
            f"{write_dir}/rows",
            None if keys is None else f"{write_dir}/keys",
            compaction_level,
        )
        self._start(table, _create_writer(table, table.conform(df)), write.rows)
        if keys is not None:
            self._start(table, keys.select(*table.key).write, write.keys)
        return write

    def _start(self, table: Table, writer: DataFrameWriter, path: str) -> None:
        save = inheritable_thread_target(self.spark)(writer.parquet)
        self._running.setdefault(table.name, []).append(self._pool.submit(save, path))

    def _net_effect(
        self, table: Table, writes: list[Write]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Merge consecutive writes and return their live rows and distinct delete keys."""
        self.wait(table)
        delete_keys_df = self._replaced_keys(table, writes)
        distinct_keys_df = (
            None
            if delete_keys_df is None
            else delete_keys_df.select("_key.*").distinct()
        )
        return (
            self._unreplaced(table, self._rows(table, writes), writes),
            distinct_keys_df,
        )

    def _extend(self, table: Table, write: Write) -> None:
        """Add a write and compact runs of same-level writes, so the directory count grows only logarithmically."""
        writes = [*self.writes.get(table.name, []), write]
        while (
            len(writes) > WRITES_PER_COMPACTION
            and writes[-WRITES_PER_COMPACTION].merges == writes[-1].merges
        ):
            compacted_df, keys_df = self._net_effect(
                table, writes[-WRITES_PER_COMPACTION:]
            )
            writes[-WRITES_PER_COMPACTION:] = [
                self._write(table, compacted_df, keys_df, writes[-1].merges + 1)
            ]
        self.writes[table.name] = writes


class Lake:
    """A data lake under a root directory. Each commit log supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str, log_name: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._log_name = log_name
        self._commits = Folder(spark, f"{self.root}/_commits/{log_name}")
        self._known_version = 0

    def of(self, table: Table) -> "Lake":
        """Return a view of this lake that uses the table's commit log."""
        return (
            self
            if table.log == self._log_name
            else Lake(self.spark, self.root, table.log)
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (the latest by default). Version 0 is the empty lake."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, 0, {}, {})
        commit = json.loads(self._commits.read_text(_commit_filename(version)))
        writes = {
            name: [Write(**entry) for entry in entries]
            for name, entries in commit["tables"].items()
        }
        return Snapshot(self.spark, version, writes, commit["marks"])

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.of(table).snapshot().read(table)

    @contextmanager
    def transaction(
        self, label: str, base: Snapshot | None = None
    ) -> Iterator[Transaction]:
        """Commit the block's writes atomically, unless the block raises or another writer commits first.

        If the job has already made decisions from a snapshot, pass it as ``base`` to detect conflicts since then.
        """
        scratch = ScratchDir(self.spark)
        try:
            with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
                txn = Transaction(
                    label, self.root, base or self.snapshot(), pool, scratch
                )
                yield txn
                txn.wait()
            tables = {
                name: [asdict(write) for write in writes]
                for name, writes in txn.writes.items()
            }
            commit = json.dumps(
                {"label": label, "tables": tables, "marks": txn.marks}, indent=1
            )
            self._commits.publish_text(_commit_filename(txn.version), commit)
            log.info(
                "Committed '%s' as version %d of %s.", label, txn.version, self.root
            )
        finally:
            scratch.discard()

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        step = 1
        while step:
            if self._commits.has(_commit_filename(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version


def _create_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    """Create a writer that distributes rows by the table's partition columns, if any.

    Rebalancing writes one file per small partition and splits large partitions across tasks. Small writes are
    repartitioned instead: file creation dominates their runtime, and rebalancing would leave it all to one task.
    """
    if not table.folders:
        return df.write
    if estimate_size_bytes(df) <= SMALL_WRITE_BYTES:
        repartitioned_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *table.folders
        )
    else:
        repartitioned_df = df.hint("rebalance", *table.folders)
    return repartitioned_df.write.partitionBy(*table.folders)


def _commit_filename(version: int) -> str:
    return f"{version:08d}.json"
