"""Helpers for processing Arrow batches inside a task with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# SplitMix64's increment and its two multipliers.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_LOW_64 = 2**64 - 1


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a seeded hash of 64-bit integers using the SplitMix64 output function, which is bijective."""
    x = values.astype(np.uint64) + np.uint64((seed + 1) * _INCREMENT & _LOW_64)
    x = (x ^ (x >> 30)) * np.uint64(_FIRST_FACTOR)
    x = (x ^ (x >> 27)) * np.uint64(_SECOND_FACTOR)
    return x ^ (x >> 31)


def mix64_scalar(value: int) -> int:
    """Compute :func:`mix64` for one value in plain Python, which is much faster than NumPy for scalars."""
    x = (value + _INCREMENT) & _LOW_64
    x = (x ^ (x >> 30)) * _FIRST_FACTOR & _LOW_64
    x = (x ^ (x >> 27)) * _SECOND_FACTOR & _LOW_64
    return x ^ (x >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds at most ``max_bytes`` of a text column, or a single row.

    Unused memory is released to the operating system after each input batch. Workers are reused across tasks, and
    would otherwise retain one stage's peak memory through all later stages.
    """
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal, non-null ``keys`` in a non-empty batch, then the end offset."""
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.concatenate(
        [[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [len(batch)]]
    )


def align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``keys`` so that no group spans two batches. Groups must be of bounded size."""
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        last_group_start = group_offsets(batch, keys)[-2]
        if last_group_start:
            yield batch[:last_group_start]
        remainder = [batch[last_group_start:]]
    yield from remainder


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
