"""Random-indexing word vectors (Kanerva et al., 2000), with pooling into one vector per text.

Each word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of its neighbours' index vectors
over all its occurrences, so words that appear in similar contexts get similar vectors. Training takes a single pass,
and partial sums merge by addition. Words are hashed into a fixed number of slots, which bounds every table's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    Batches,
    as_matrix,
    split_batches_by_bytes,
    mix64,
    lengths_to_offsets,
    to_utf8_bytes,
)
from stargauge.llm.frames import limit_arrow_batch_size, text_or_empty

TEXT_BYTES_PER_BATCH = 1 << 20

# A word is a run of ASCII punctuation, or a run of any other bytes except ASCII whitespace.
_SPACE, _MARK, _LETTER = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.int8)
_BYTE_CLASSES[list(whitespace.encode())], _BYTE_CLASSES[list(punctuation.encode())] = (
    _SPACE,
    _MARK,
)

# Text is tokenized and hashed in chunks of this size. A longer run is split into several words.
_CHUNK_BYTES = 1 << 16
_HASH_BASE = 0x100000001B3
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class RandomIndex:
    """Index vectors for ``n_slots`` hash slots, each with ``width`` components, ``nonzeros`` of which are +1 or -1.

    A word's context window extends ``window`` positions to each side within the same text.
    """

    n_slots: int = 1 << 16
    width: int = 32
    nonzeros: int = 4
    window: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.n_slots, self.nonzeros, self.window) < 1
            or self.width < 1
            or self.width % self.nonzeros
        ):
            raise ValueError(
                "All sizes must be positive, and width a multiple of nonzeros."
            )

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``texts`` into a flat array of word hash slots and per-text offsets. Hashing is case-sensitive."""
        texts = to_utf8_bytes(texts)
        data = np.frombuffer(b" ".join(texts), np.uint8)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        slots = [np.zeros(0, np.int32)]
        offsets = np.zeros(len(text_starts), np.int64)
        start = 0
        while start < len(data):
            classes = _BYTE_CLASSES[data[start : start + _CHUNK_BYTES]]
            boundaries = np.concatenate(
                [[0], np.flatnonzero(classes[1:] != classes[:-1]) + 1, [len(classes)]]
            )
            if start + len(classes) < len(data) and len(boundaries) > 2:
                boundaries = boundaries[:-1]
            is_word = classes[boundaries[:-1]] != _SPACE
            word_starts = boundaries[:-1][is_word]
            word_ends = boundaries[1:][is_word]
            slots.append(
                self._slots(
                    data[start : start + boundaries[-1]], word_starts, word_ends
                )
            )
            offsets += np.searchsorted(start + word_starts, text_starts)
            start += boundaries[-1]
        return np.concatenate(slots), offsets

    def index_vectors(self) -> np.ndarray:
        """Return the index vectors as a dense matrix with one row per slot."""
        vectors, (positions, signs) = (
            np.zeros((self.n_slots, self.width), np.int8),
            self._nonzeros,
        )
        vectors[np.arange(self.n_slots), positions] = signs
        return vectors

    def add_contexts(self, sums: np.ndarray, texts: pa.Array) -> None:
        """For each word in ``texts``, add its neighbours' index vectors to its slot's row of ``sums``, in place."""
        slots, offsets = self.words(texts)
        for start in range(0, len(slots), _WORDS_PER_BATCH):
            batch_slots = slots[start : start + _WORDS_PER_BATCH + self.window].astype(
                np.intp
            )
            text_ids = np.repeat(
                np.arange(len(texts)),
                np.diff(offsets.clip(start, start + len(batch_slots))),
            )
            for distance in range(1, self.window + 1):
                left_indices = np.flatnonzero(
                    (text_ids[:-distance] == text_ids[distance:])[:_WORDS_PER_BATCH]
                )
                slot_pairs = (
                    batch_slots[left_indices],
                    batch_slots[left_indices + distance],
                )
                row_offsets = np.concatenate(slot_pairs) * self.width
                neighbours = np.concatenate(slot_pairs[::-1])
                for positions, signs in zip(*self._nonzeros):
                    np.add.at(
                        sums.reshape(-1),
                        row_offsets + positions[neighbours],
                        signs[neighbours].astype(sums.dtype),
                    )

    @cached_property
    def _nonzeros(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and signs, shaped ``(nonzeros, n_slots)``. Nonzeros use disjoint segments, so none cancel out."""
        segment_width = self.width // self.nonzeros
        hashes = mix64(np.arange(self.nonzeros * self.n_slots), self.seed).reshape(
            self.nonzeros, -1
        )
        positions = ((hashes >> 1) % segment_width).astype(np.int16) + np.arange(
            0, self.width, segment_width, dtype=np.int16
        )[:, None]
        return positions, 2 * (hashes & 1).astype(np.int8) - 1

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        """Powers of the hash base and of its modular inverse, modulo 2 ** 64."""
        bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
        return [np.cumprod(np.full(_CHUNK_BYTES, base, np.uint64)) for base in bases]

    def _slots(
        self, data: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> np.ndarray:
        """Map words to slots with a vectorized polynomial hash, using differences of the chunk's prefix hashes."""
        powers, inverse_powers = self._powers
        prefix_hashes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=prefix_hashes[1:])
        hashes = (
            prefix_hashes[word_ends] - prefix_hashes[word_starts]
        ) * inverse_powers[word_starts]
        return (mix64(hashes, self.seed) % self.n_slots).astype(np.int32)


@dataclass(frozen=True)
class WordVectors:
    """Per-slot context vectors, unit length or zero. A word vector concatenates the context and index vectors."""

    index: RandomIndex
    contexts: np.ndarray

    @property
    def pooled_width(self) -> int:
        """Dimension of the vectors returned by :meth:`pooled`."""
        return 2 * self.index.width + self.index.window + 3

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text, all zeros for a text with no words.

        The features are the mean word vector, the variances of the context and index halves, the repetition rate at
        each lag within the window, and ``log1p`` of the word count.
        """
        slots, offsets = self.index.words(texts)
        means = np.zeros((len(texts), 2 * self.index.width))
        repeat_counts = np.zeros((len(texts), self.index.window))
        for row, words in enumerate(
            slots[start:stop] for start, stop in pairwise(offsets.tolist())
        ):
            unique_slots, counts = np.unique(words, return_counts=True)
            means[row] = np.einsum(
                "i,ij->j",
                (counts / max(len(words), 1)).astype(np.float32),
                self._table[unique_slots],
            )
            repeat_counts[row] = [
                np.count_nonzero(words[lag:] == words[:-lag])
                for lag in range(1, self.index.window + 1)
            ]
        n_words = np.diff(offsets)[:, None]
        n_bigrams = np.maximum(n_words - 1, 1)
        variances = (
            (1 - np.square(means).reshape(len(texts), 2, self.index.width).sum(axis=2))
            * n_words
            / n_bigrams
        )
        return np.hstack(
            [means, variances, repeat_counts / n_bigrams, np.log1p(n_words)]
        ).astype(np.float32)

    @cached_property
    def _table(self) -> np.ndarray:
        return np.hstack(
            [
                self.contexts,
                self.index.index_vectors() / np.float32(np.sqrt(self.index.nonzeros)),
            ]
        )


def learn_word_vectors(
    docs: DataFrame, index: RandomIndex = RandomIndex()
) -> WordVectors:
    """Accumulate context vectors over all words in the ``text`` column.

    Each task pre-aggregates its partition, so it shuffles at most one row per slot regardless of word frequency.
    Integer sums make the result independent of partitioning. Unused slots keep the zero vector.
    """
    component_cols = [f"c{i}" for i in range(index.width)]

    def accumulate_contexts(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((index.n_slots, index.width), np.int64)
        for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            index.add_contexts(sums, batch["text"])
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *sums[nonzero_slots].T], ["slot", *component_cols]
        )

    schema = ", ".join(f"{name} BIGINT" for name in ["slot", *component_cols])
    partial_sums = limit_arrow_batch_size(docs.select(text_or_empty())).mapInArrow(
        accumulate_contexts, schema
    )
    context_sum = F.array(
        *[F.sum(name).cast("float") for name in component_cols]
    ).alias("context")
    table = partial_sums.groupBy("slot").agg(context_sum).toArrow()
    contexts = np.zeros((index.n_slots, index.width), np.float32)
    contexts[table["slot"].to_numpy()] = as_matrix(table["context"], index.width)
    return WordVectors(
        index, contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    )
