"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from airtime.sources.files import Folder

Materializer = Callable[[DataFrame], DataFrame]

_OPEN_BUCKETS = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


class ScratchDir:
    """A private temporary directory under the checkpoint directory. It is deleted on ``discard``, on exit from its
    ``with`` block, or when the application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, get_checkpoint_dir(spark)).make_temporary()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def new_path(self) -> str:
        return f"{self._folder.uri}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, **parquet_options: str) -> DataFrame:
        """Materialize ``rows`` as Parquet to truncate lineage, allow column pruning and provide size statistics."""
        path = self.new_path()
        rows.write.options(**parquet_options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_bucketed(self, rows: DataFrame, bucket_col: str) -> DataFrame:
        """Materialize rows just grouped by ``bucket_col``, bucketed so that joins on it avoid another shuffle.

        Each shuffle partition maps to one bucket, so a task holds one bucket or a few small ones and writes them
        without sorting. Spark reads bucketing metadata only from the catalog, so the files are registered as a table
        until they have been opened.
        """
        conf = self._spark.conf
        table_name = f"airtime_{uuid.uuid4().hex}"
        num_partitions = conf.get("spark.sql.shuffle.partitions")
        num_buckets = int(
            conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                num_partitions,
            )
        )
        conf_key = "spark.sql.maxConcurrentOutputFileWriters"
        previous_value = conf.get(conf_key)
        conf.set(conf_key, _OPEN_BUCKETS)
        try:
            rows.write.bucketBy(num_buckets, bucket_col).saveAsTable(
                table_name, "parquet", path=self.new_path()
            )
            return self._spark.table(table_name)
        finally:
            conf.set(conf_key, previous_value)
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def discard(self) -> None:
        self._folder.discard()


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint once the new one is written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: ScratchDir | None = None

    def store(self, rows: DataFrame, **parquet_options: str) -> DataFrame:
        previous_dir, self._latest = self._latest, ScratchDir(self._spark)
        checkpointed_df = self._latest.store(rows, **parquet_options)
        if previous_dir:
            previous_dir.discard()
        return checkpointed_df


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and keep the files until the application ends, since lazy results may depend on them."""
    return ScratchDir(rows.sparkSession).store(rows)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job. Intended for steps that materialize their results."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
