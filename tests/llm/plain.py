"""Reference implementations of deduplication and mixing with production settings. They share no code with the library."""

import re
from itertools import cycle

from xxhash import xxh64_intdigest

from tests.llm.corpora import find_connected_components

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def size(text):
    return len(WORD_PATTERN.findall(text or ""))


def fingerprint(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_copies(rows):
    """Return the SimHash fingerprints and near-duplicate components (row indices) of ``(doc_id, text, ...)`` rows."""
    fingerprints = [fingerprint(row[1]) for row in rows]
    return fingerprints, find_connected_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )


def compute_mix_targets(source_sizes):
    """Allocate target sizes by weight, capping each source and redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = dict.fromkeys(source_sizes, 0.0)
    unallocated = 1.5 * sum(source_sizes.values())
    while unallocated and uncapped_weights:
        for source, weight in uncapped_weights.items():
            targets[source] += unallocated * weight / sum(uncapped_weights.values())
        capped_sources = [
            source
            for source in uncapped_weights
            if targets[source] > 2 * source_sizes[source]
        ]
        unallocated = sum(
            targets[source] - 2 * source_sizes[source] for source in capped_sources
        )
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            del uncapped_weights[source]
    return targets


def build_mix_plan(rows):
    """Return ``(doc_id, size, source_size, target, taken, source)`` for each ``(doc_id, text, source)`` row."""
    source_sizes = {
        source: sum(size(text) for _, text, row_source in rows if row_source == source)
        for source in {row[2] for row in rows}
    }
    targets = compute_mix_targets(source_sizes)
    sampled_words = [0] * len(rows)
    for source, target in targets.items():
        sampling_order = sorted(
            (_sampling_hash(*row[:2]), i)
            for i, row in enumerate(rows)
            if row[2] == source
        )
        cumulative_words = 0
        for _, i in 2 * sampling_order:
            sampled_words[i] += size(rows[i][1]) * (
                cumulative_words + size(rows[i][1]) / 2 < target
            )
            cumulative_words += size(rows[i][1])
    return [
        (doc_id, size(text), source_sizes[source], targets[source], n_words, source)
        for (doc_id, text, source), n_words in zip(rows, sampled_words)
    ]


def _sampling_hash(doc_id, text):
    """Reproduce Spark's ``xxhash64`` over seed 0, the id and the text hash. Each value's hash seeds the next."""
    hash_value = xxh64_intdigest(bytes(4), 42)
    for value in (doc_id, xxh64_intdigest((text or "").encode(), 42)):
        hash_value = (
            hash_value
            if value is None
            else xxh64_intdigest((value % 2**64).to_bytes(8, "little"), hash_value)
        )
    return hash_value - 2**64 * (hash_value >= 2**63)
