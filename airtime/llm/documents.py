"""Helpers for reading documents and attaching operator results, regardless of the table's other columns."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.arrays import CHUNK_BYTES, slices_by_size
from airtime.sources.sizes import estimate_size_bytes

DOC_KEY = ("id", "variant")
MAX_ID = (1 << 63) - 1
_BYTES_PER_CORE = 4 << 20


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key() -> dict[str, Column]:
    """Return the document key expressions: the id, and a hash that distinguishes texts sharing an id."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)),
        "variant": F.hash(text()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, sorted within partitions so that task retries see the same order."""
    limit_arrow_batches(docs.sparkSession)
    key_columns = (column.alias(name) for name, column in key().items())
    return (
        repartition_if_small(docs)
        .select(*key_columns, text().alias("text"))
        .sortWithinPartitions(*DOC_KEY)
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to be scanned by all cores. Larger ones are returned unchanged."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores)
        if estimate_size_bytes(docs) < num_cores * _BYTES_PER_CORE
        else docs
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(text()))).first()[0] or 0


def unused_column_name(docs: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with an existing column name."""
    existing_names = {name.lower() for name in docs.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct goes through ``explode`` so that it is evaluated once, however many filters and columns reference it.
    """
    struct_name = unused_column_name(docs, "result")
    return _flatten_struct(
        docs.select("*", F.explode(F.array(struct_column)).alias(struct_name)),
        struct_name,
    )


def join_results(
    docs: DataFrame, results_df: DataFrame, on: dict[str, Column]
) -> DataFrame:
    """Left join ``results_df`` onto ``docs``. ``on`` maps each join key in ``results_df`` to a ``docs`` expression."""
    struct_name = unused_column_name(docs, "result")
    key_aliases = {
        column: unused_column_name(docs, f"result_{column}") for column in on
    }
    result_struct = F.struct(*results_df.drop(*on).columns).alias(struct_name)
    nested_df = results_df.select(
        *(F.col(column).alias(alias) for column, alias in key_aliases.items()),
        result_struct,
    )
    joined_df = docs.join(
        nested_df,
        [on[column] == F.col(alias) for column, alias in key_aliases.items()],
        "left",
    )
    return _flatten_struct(joined_df.drop(*key_aliases.values()), struct_name)


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    return (
        df.drop(*df.schema[struct_name].dataType.names)
        .select("*", f"{struct_name}.*")
        .drop(struct_name)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at ``CHUNK_BYTES`` instead of the default 64 MB, unless the session already sets a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(CHUNK_BYTES))


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column, and any extra columns, in chunks of a few MB."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = slices_by_size(columns[0])
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, result_type)


@dataclass(frozen=True)
class _PickledByValue:
    payload: bytes

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model together with its code, so executors do not need that code installed."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))
