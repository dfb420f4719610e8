"""A file-backed minimal perfect hash table, built with the hash-and-displace algorithm (Belazzougui et al., 2009).

``n`` keys fill exactly ``n`` slots. Each bucket stores a pilot (displacement value) that determines the slots of its
keys, so a lookup takes two reads regardless of table size. Slots store a fingerprint instead of the key, which is used
to reject unknown keys. The fingerprint is a bijective hash of the key, so there are no false positives.

File layout: slot count, pilots, slots.
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np
import pyarrow as pa

from stargauge.llm.arrays import mix64, lengths_to_offsets

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)

_COUNT, _PILOT = np.dtype("<i8"), np.dtype("<i4")
_PART_SEED, _BUCKET_SEED, _SLOT_SEED, _FINGERPRINT_SEED = range(4)
_KEYS_PER_BUCKET = 2
# One random read costs about as much as scanning this many extra bytes sequentially.
_BYTES_PER_READ = 1 << 14


def assign_partitions(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return the partition id of each key. Each partition is a separate hash table."""
    return (mix64(keys, _PART_SEED) % n_partitions).astype(np.int32)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket such that distinct keys map to distinct slots.

    Buckets are processed largest first. All buckets of the same size try a pilot at once, and keep it if they claim
    only free slots without collisions. A single-key bucket encodes a remaining free slot directly as a negative pilot.
    """
    n = len(keys)
    if len(np.unique(keys)) != n:
        raise ValueError("The keys of a perfect hash must be distinct.")
    buckets = _assign_buckets(keys, n)
    sizes = np.bincount(buckets, minlength=_n_buckets(n))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), _PILOT)
    is_free = np.ones(n, bool)
    slot_owners = np.zeros(n, np.int64)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pilots[pending] += 1
            slots = _slots(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n,
            )
            candidate_ids = np.arange(slots.size).reshape(slots.shape)
            slot_owners[slots] = candidate_ids
            is_placed = (is_free[slots] & (slot_owners[slots] == candidate_ids)).all(
                axis=1
            )
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots


def write_table(stream: BinaryIO, keys: np.ndarray, **values: np.ndarray) -> None:
    """Write a table mapping distinct 64-bit keys to their ``shard``, ``offset`` and ``n_tokens``."""
    pilots = find_pilots(keys)
    table = np.zeros(len(keys), SLOT_DTYPE)
    slots = _slots(keys, pilots[_assign_buckets(keys, len(keys))], len(keys))
    for name, column in (
        values | {"fingerprint": mix64(keys, _FINGERPRINT_SEED)}
    ).items():
        table[name][slots] = column
    for section in (np.array([len(keys)], _COUNT), pilots, table):
        stream.write(section.tobytes())


def look_up(file: pa.NativeFile, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a stored table. Return a mask of the keys found and their slot records."""
    n = int(_read(file, 0, _COUNT, 1, np.array([0]))[0])
    pilots = _read(
        file, _COUNT.itemsize, _PILOT, _n_buckets(n), _assign_buckets(keys, n)
    )
    slots = _read(
        file,
        _COUNT.itemsize + _PILOT.itemsize * _n_buckets(n),
        SLOT_DTYPE,
        n,
        _slots(keys, pilots, n),
    )
    is_found = slots["fingerprint"] == mix64(keys, _FINGERPRINT_SEED)
    return is_found, slots[is_found]


def _read(
    file: pa.NativeFile, offset: int, dtype: np.dtype, count: int, indices: np.ndarray
) -> np.ndarray:
    """Read ``indices`` from the ``count``-item array at ``offset``, using random reads unless a scan is cheaper."""
    if len(indices) * _BYTES_PER_READ > count * dtype.itemsize:
        return np.frombuffer(file.read_at(count * dtype.itemsize, offset), dtype)[
            indices
        ]
    items = [
        file.read_at(dtype.itemsize, offset + index * dtype.itemsize)
        for index in indices.tolist()
    ]
    return np.frombuffer(b"".join(items), dtype)


def _n_buckets(n: int) -> int:
    return n // _KEYS_PER_BUCKET + 1


def _assign_buckets(keys: np.ndarray, n: int) -> np.ndarray:
    return (mix64(keys, _BUCKET_SEED) % _n_buckets(n)).astype(np.int64)


def _slots(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    hashed = mix64(mix64(keys, _SLOT_SEED) + pilots.astype(np.uint64)) % n
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))
