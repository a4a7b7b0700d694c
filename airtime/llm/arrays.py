"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row of integers."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and those that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to runs of length two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Downcasts because NumPy sorts narrow dtypes in linear time."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned integers, so that every output bit depends on all input bits."""
    bits = 8 * values.itemsize
    for _ in range(2):
        values = values ^ (values >> bits // 2)
        values *= _HASH_MULTIPLIER % (1 << bits)
    values ^= values >> bits // 2
    return values


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` unsigned integers in O(log length) passes."""
    if len(values) < length:
        return values[:0]
    modulus = 1 << 8 * values.itemsize
    hashes, width = values, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-width] * pow(_HASH_MULTIPLIER, width, modulus) + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * (_HASH_MULTIPLIER % modulus) + values[width:]
            width += 1
    return mix_bits(hashes)


def rolling_min(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of every sliding window of ``length`` values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def window_ranks(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the dense rank of each window at ``starts``. Only equal windows share a rank."""
    radix = int(codes.max(initial=0)) + 1
    keys = np.zeros(len(starts), np.int64)
    key_bound = 1
    for offset in range(length):
        if key_bound * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
            key_bound = len(starts)
        keys = keys * radix + codes[starts + offset]
        key_bound *= radix
    return np.unique(keys, return_inverse=True)[1]


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(queries.shape, -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def find_strings(strings: pa.Array, queries: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index of each query in ``strings``, or -1 if it is missing."""
    return pc.index_in(queries, strings).fill_null(-1).to_numpy().astype(np.int64)


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte length of each text. The input must not contain nulls."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def strings_from_bytes(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Build strings of the given byte lengths. UTF-8 is not validated, so they may start or end mid-character."""
    offsets_buffer = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.string(), len(lengths), [None, offsets_buffer, pa.py_buffer(data)]
    )


def make_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def slices_by_size(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split ``texts`` into chunks of at most ``chunk_bytes`` bytes plus one text."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // chunk_bytes
    )
    boundaries = [*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def pieces(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by ``text`` size to bound memory use during processing."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slices_by_size(batch["text"], chunk_bytes)
        )
