"""Efficient shuffling of many tiny rows: each input batch's rows for a bucket are packed into one compressed message.

A Spark row has about twenty bytes of overhead, several times the size of a word pair or a hash. Spark still does the
partitioning, sorting and spilling, on rows of ``MESSAGE_SCHEMA``.
"""

import itertools
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from airtime.llm.arrays import (
    lengths_to_offsets,
    strings_from_bytes,
    run_start_mask,
    stable_argsort,
    to_bytes,
)
from airtime.sources.scratch import IterationCheckpointer, ScratchDir

MESSAGE_SCHEMA = "bucket long, kind int, payload binary"
_BUCKETS_PER_TASK = 32
_CHUNK_ROWS = 1 << 20
_HEADER_FORMAT = "<II"


@dataclass(frozen=True)
class MessageType:
    """Row schema and codec of a message kind. ``columns`` maps non-nullable columns to NumPy dtypes or ``"text"``."""

    kind: int
    columns: dict[str, str]

    def deal(
        self, rows: pa.Table | pa.RecordBatch | dict, buckets: np.ndarray | int
    ) -> pa.RecordBatch:
        """Serialize the rows into one message per bucket, preserving their order within each bucket."""
        rows = pa.table(rows).select(list(self.columns))
        buckets = np.broadcast_to(buckets, len(rows)).astype(np.int64)
        if (buckets[1:] < buckets[:-1]).any():
            order = stable_argsort(buckets)
            rows, buckets = rows.take(order), buckets[order]
        planes, text_buffers = self._to_planes(rows)
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = []
        for start, end in itertools.pairwise([*bucket_starts.tolist(), len(rows)]):
            fixed_data = compress(planes[:, start:end].ravel())
            text_data = compress(
                b"".join(
                    data[offsets[start] : offsets[end]]
                    for data, offsets in text_buffers
                )
            )
            payloads.append(
                struct.pack(_HEADER_FORMAT, end - start, len(fixed_data))
                + fixed_data
                + text_data
            )
        kinds = np.full(len(bucket_starts), self.kind, np.int32)
        payload_array = pa.array(payloads, pa.binary())
        return pa.record_batch(
            {"bucket": buckets[bucket_starts], "kind": kinds, "payload": payload_array}
        )

    def open(self, payloads: Iterable[bytes]) -> pa.Table:
        """Deserialize any number of message payloads into one table."""
        decompress = zstandard.ZstdDecompressor().decompress
        record_dtype = self._record()
        planes = [np.zeros((record_dtype.itemsize, 0), np.uint8)]
        text_data = []
        for payload in payloads:
            num_rows, fixed_size = struct.unpack_from(_HEADER_FORMAT, payload)
            body = memoryview(payload)[struct.calcsize(_HEADER_FORMAT) :]
            planes.append(
                np.frombuffer(decompress(body[:fixed_size]), np.uint8).reshape(
                    -1, num_rows
                )
            )
            text_data.append(memoryview(decompress(body[fixed_size:])))
        all_planes = np.concatenate(planes, axis=1)
        message_offsets = np.cumsum([plane.shape[1] for plane in planes])
        columns = {}
        for name, col_type in self.columns.items():
            dtype, offset = record_dtype.fields[name]
            columns[name] = _from_byte_planes(
                all_planes[offset : offset + dtype.itemsize], dtype
            )
            if col_type == "text":
                sizes = np.diff(
                    lengths_to_offsets(columns[name])[message_offsets]
                ).tolist()
                columns[name] = strings_from_bytes(
                    b"".join(data[:n] for data, n in zip(text_data, sizes)),
                    columns[name],
                )
                text_data = [data[n:] for data, n in zip(text_data, sizes)]
        return pa.table(columns)

    def each(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
        """Lazily deserialize each message of this kind into a ``(bucket, table)`` pair."""
        return (
            (bucket, self.open([payload]))
            for bucket, kind, payload in _rows(batches)
            if kind == self.kind
        )

    def _record(self) -> np.dtype:
        return np.dtype(
            [
                (name, "i4" if col_type == "text" else col_type)
                for name, col_type in self.columns.items()
            ]
        )

    def _to_planes(
        self, table: pa.Table
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return numbers and text lengths as byte planes, which compress well, plus the text buffers and offsets."""
        record_dtype, text_buffers = self._record(), []
        planes = np.zeros((record_dtype.itemsize, len(table)), np.uint8)
        for name, col_type in self.columns.items():
            if col_type == "text":
                data, values = to_bytes(table[name])
                text_buffers.append((data, lengths_to_offsets(values)))
            else:
                values = table[name].to_numpy()
            dtype, offset = record_dtype.fields[name]
            _fill_byte_planes(
                planes[offset : offset + dtype.itemsize],
                np.ascontiguousarray(values, dtype),
            )
        return planes, text_buffers


class BucketReader:
    """Streaming reader for one bucket's messages. Message types must be read in ascending order of ``kind``."""

    def __init__(self, bucket: int, rows: Iterator[tuple[int, int, bytes]]):
        self.bucket = bucket
        self._rows = rows
        self._next = next(rows, None)

    def read(self, message_type: MessageType) -> pa.Table:
        return message_type.open(self._payloads(message_type))

    def portions(
        self, message_type: MessageType, chunk_rows: int = _CHUNK_ROWS
    ) -> Iterator[pa.Table]:
        """Yield tables of about ``chunk_rows`` rows, for message types whose row count per bucket is unbounded."""
        buffer, num_rows = [], 0
        for payload in self._payloads(message_type):
            buffer.append(payload)
            num_rows += struct.unpack_from(_HEADER_FORMAT, payload)[0]
            if num_rows >= chunk_rows:
                yield message_type.open(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield message_type.open(buffer)

    def _payloads(self, message_type: MessageType) -> Iterator[bytes]:
        while self._next and self._next[1] <= message_type.kind:
            (_, kind, payload), self._next = self._next, next(self._rows, None)
            if kind == message_type.kind:
                yield payload


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed for ``total_size``, with at least one per shuffle partition."""
    return max(_shuffle_partitions(spark), -(-total_size // bucket_size))


def apply_per_bucket(
    parcels: DataFrame,
    num_buckets: int,
    func: Callable[[BucketReader], Iterable[pa.RecordBatch]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle the messages by bucket and apply ``func`` to each bucket. ``num_buckets`` may be approximate."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket, rows in itertools.groupby(_rows(batches), itemgetter(0)):
            yield from func(BucketReader(bucket, rows))

    num_tasks = max(
        _shuffle_partitions(parcels.sparkSession), num_buckets // _BUCKETS_PER_TASK
    )
    return (
        parcels.repartition(num_tasks, "bucket")
        .sortWithinPartitions("bucket", "kind")
        .mapInArrow(process_partition, schema)
    )


def store_parcels(
    scratch: ScratchDir | IterationCheckpointer, parcels: DataFrame
) -> DataFrame:
    """Store messages in small row groups to limit memory use when reading a batch of these wide rows."""
    write_options = {
        "parquet.block.size": str(8 << 20),
        "parquet.page.size.row.check.min": "1",
    }
    return scratch.store(parcels, compression="none", **write_options)


def _fill_byte_planes(planes: np.ndarray, values: np.ndarray) -> None:
    """Copy each byte of the values to its zero-initialized plane. Most values are small, so most planes are skipped."""
    used_bytes = np.bitwise_or.reduce(
        values.view(f"u{values.itemsize}"), keepdims=True
    ).view(np.uint8)
    for byte in np.flatnonzero(used_bytes):
        planes[byte] = values.view(np.uint8)[byte :: values.itemsize]


def _from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    values = np.zeros(planes.shape[1], dtype)
    for byte in np.flatnonzero(planes.max(axis=1, initial=0)):
        values.view(np.uint8)[byte :: dtype.itemsize] = planes[byte]
    return values


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        payloads = (payload.as_py() for payload in batch["payload"])
        yield from zip(batch["bucket"].to_pylist(), batch["kind"].to_pylist(), payloads)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
