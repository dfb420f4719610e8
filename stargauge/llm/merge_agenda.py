"""SentencePiece's BPE merge algorithm with dropout, vectorized across all words in a batch of texts.

Each text starts as single characters. A priority queue (SentencePiece's "agenda") holds every adjacent pair that forms
a piece, highest score first and leftmost on ties. The top pair is popped and either merged or permanently skipped,
depending on its keyed hash. Each merge enqueues the pairs that the new piece forms with its neighbours.
"""

from __future__ import annotations

import heapq
import sys
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from stargauge.llm.arrays import (
    list_array,
    mix64,
    mix64_scalar,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE_MARK = "▁"
_UNKNOWN, _ABSORBED, _NONE = -1, -2, -1
_NOT_QUEUED = np.iinfo(np.int64).max
# The vectorized loop runs until its longest word is done, so words above this length are merged separately.
_MAX_VECTORIZED_WORD_LENGTH = 48
# The merge queues use about 100 bytes per character and are fastest when they fit in the CPU cache.
_CHARACTERS_AT_ONCE = 1 << 17


class Vocabulary:
    """The pieces and merge rules of a BPE model with byte fallback and no normalisation."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (
            not model.is_byte(int(self.byte_ids[0]))
            or model.normalize("ﬁ  A") != "▁ﬁ▁▁A"
        ):
            raise ValueError(
                f"{model_path} is not lossless: it needs byte fallback and may only prefix a space."
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        # Use real spaces in the pieces, so a literal space marker in the input falls back to bytes and round-trips.
        pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in pieces.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self.ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in ids], return_inverse=True
        )[1]

        char_to_id = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        self.character_ids = np.full(sys.maxunicode + 1, _UNKNOWN, np.int32)
        self.character_ids[list(char_to_id)] = list(char_to_id.values())
        self.merges = {
            _pack_pair(pieces[piece[:split]], pieces[piece[split:]]): piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._mergeable, self._merged = pd.Index(list(self.merges)), np.array(
            [*self.merges.values(), _NONE]
        )
        self._neighbours = pd.Index(
            {
                _pack_pair(pieces[a], pieces[b])
                for piece in pieces
                for a, b in pairwise(piece)
            }
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or a negative value if the pair cannot be merged."""
        return self._merged[self._mergeable.get_indexer(_pack_pair(left, right))]

    def ever_joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each character pair is adjacent in any piece. Pairs that are not mark a word boundary."""
        return self._neighbours.get_indexer(_pack_pair(left, right)) >= 0

    def encode(
        self, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode texts as piece ids. Dropout depends on the text's 64-bit key, the merge position and the piece."""
        prefixed = [f" {text}" if text else "" for text in texts]
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        ids = [np.zeros(0, np.int32)]
        n_ids = np.zeros(len(texts), np.int64)
        for start, stop in self._stretches(code_points):
            clipped_offsets = offsets.clip(start, stop)
            start_keys = keys.view(np.int64) + (clipped_offsets - offsets)[:-1]
            symbols = self._merged_symbols(
                code_points[start:stop], clipped_offsets - start, start_keys, dropout
            )
            for part_start in range(0, len(symbols), _CHARACTERS_AT_ONCE):
                part = slice(part_start, part_start + _CHARACTERS_AT_ONCE)
                part_ids, ids_per_char = self._with_fallback(
                    symbols[part], code_points[start:stop][part]
                )
                ids.append(part_ids)
                n_ids += np.diff(
                    lengths_to_offsets(ids_per_char).take(
                        offsets - start - part_start, mode="clip"
                    )
                )
        return list_array(np.concatenate(ids), lengths_to_offsets(n_ids))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null and control ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        surfaces = self.surfaces.take(ids.flatten()).fill_null(b"")
        _, offsets, data = surfaces.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            str(data[start:end], "utf-8", "replace").removeprefix(" ")
            for start, end in pairwise(bounds.tolist())
        ]

    def _merged_symbols(
        self,
        code_points: np.ndarray,
        text_offsets: np.ndarray,
        start_keys: np.ndarray,
        dropout: float,
    ) -> np.ndarray:
        """Apply merges to a chunk and return the id of the piece starting at each character, if any."""
        if len(code_points) <= 2 * _CHARACTERS_AT_ONCE:
            symbols = self._symbols(code_points)
            _BatchMerger(
                self,
                symbols,
                text_offsets,
                concat_ranges(start_keys, np.diff(text_offsets)),
                dropout,
            ).run()
            return symbols
        # A chunk is only this large if it contains a very long word. Adjacent words can share that word's merge queue.
        symbols = self.character_ids[code_points]
        for (start, stop), start_key in zip(
            pairwise(text_offsets), start_keys.tolist()
        ):
            _LongWordMerger(self, symbols[start:stop], start_key, dropout).run()
        return symbols

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self.character_ids[code_points].astype(np.int64)

    def _stretches(self, code_points: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield chunk ranges split at word boundaries, so merge queue memory does not grow with text length."""
        start = 0
        for offset in range(_CHARACTERS_AT_ONCE, len(code_points), _CHARACTERS_AT_ONCE):
            lookahead = self._symbols(
                code_points[offset : offset + _CHARACTERS_AT_ONCE]
            )
            for word_end in (
                offset
                + 1
                + np.flatnonzero(~self.ever_joined(lookahead[:-1], lookahead[1:]))[:1]
            ):
                yield start, word_end
                start = word_end
        yield start, len(code_points)

    def _with_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply UTF-8 byte fallback to unknown characters. Return the ids and how many start at each character."""
        is_unknown = symbols == _UNKNOWN
        n_ids = (symbols >= 0).astype(np.int64)
        n_ids[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        ids = np.repeat(symbols.astype(np.int32), n_ids)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == _UNKNOWN] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return ids, n_ids


def is_skipped(
    position_keys: np.ndarray, pieces: np.ndarray, dropout: float
) -> np.ndarray:
    """Return whether dropout skips each merge. A position key is the text's key plus the offset within that text."""
    return mix64(mix64(position_keys) ^ pieces.astype(np.uint64)) < _skipped_below(
        dropout
    )


class _BatchMerger:
    """Merges many words at once. Words are linked lists of symbols, each with a candidate merge to its right."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        text_offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.keys = keys
        self.dropout = dropout
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.ever_joined(symbols[:-1], symbols[1:])
        is_boundary[text_offsets] = True
        pos = np.arange(len(symbols))
        self.cuts = np.flatnonzero(is_boundary)
        self.before = np.where(is_boundary[:-1], _NONE, pos - 1)
        self.after = np.where(is_boundary[1:], _NONE, pos + 1)
        self.offers = np.full(len(symbols), _NONE)
        # Each priority packs a candidate's rank and position, so a word's minimum is the head of its queue.
        self.priorities = np.full(len(symbols) + 1, _NOT_QUEUED)

    def run(self) -> None:
        """Drain all merge queues, updating ``symbols`` in place."""
        self._offer(np.flatnonzero(self.after >= 0))
        word_spans = np.column_stack([self.cuts[:-1], self.cuts[1:]])
        lengths = np.diff(self.cuts)
        for start, stop in word_spans[lengths > _MAX_VECTORIZED_WORD_LENGTH].tolist():
            _LongWordMerger(
                self.vocabulary,
                self.symbols[start:stop],
                self.keys.item(start),
                self.dropout,
            ).run()
        word_spans = word_spans[
            (lengths > 1) & (lengths <= _MAX_VECTORIZED_WORD_LENGTH)
        ]
        while len(word_spans):
            queue_heads = np.minimum.reduceat(self.priorities, word_spans.ravel())[::2]
            is_active = queue_heads != _NOT_QUEUED
            word_spans = word_spans.compress(is_active, axis=0)
            positions = queue_heads[is_active] & 0xFFFFFFFF
            self.priorities[positions] = _NOT_QUEUED
            self._merge(
                positions[
                    ~is_skipped(
                        self.keys[positions], self.offers[positions], self.dropout
                    )
                ]
            )

    def _offer(self, positions: np.ndarray) -> None:
        pieces = self.vocabulary.merged(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.offers[positions] = pieces
        self.priorities[positions] = np.where(
            pieces >= 0, self.vocabulary.ranks[pieces] << 32 | positions, _NOT_QUEUED
        )

    def _merge(self, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self.offers[positions],
            _ABSORBED,
        )
        self.priorities[right_positions] = _NOT_QUEUED
        prev_positions = self.before[positions]
        next_positions = self.after[right_positions]
        self.after[positions] = next_positions
        positions_with_next = positions[next_positions >= 0]
        self.before[next_positions[next_positions >= 0]] = positions_with_next
        self._offer(
            np.concatenate([prev_positions[prev_positions >= 0], positions_with_next])
        )


class _LongWordMerger:
    """Merges a single word of any length in O(n log n) time, using about 20 bytes per character.

    The merge order and dropout hash match :class:`_BatchMerger`. Candidates are stored in a bucket queue with one array
    of positions per rank, sorted when that rank is reached. Only the few candidates that a merge creates at or below
    the current rank go through a heap.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        start_key: int,
        dropout: float,
    ):
        self._merges = vocabulary.merges
        self._ranks = memoryview(vocabulary.ranks)
        self._symbols = memoryview(symbols)
        self._first_key = start_key
        self._skipped_below = _skipped_below(dropout)
        self._before, self._after = (
            memoryview(np.arange(i, len(symbols) + i, dtype=np.int32)) for i in (-1, 1)
        )
        self._shelves = {}
        self._shelf_ranks = []
        self._urgent = []
        self._rank = -1

    def run(self) -> None:
        """Drain the merge queue, updating the given ``symbols`` in place."""
        for position in range(len(self._symbols)):
            self._offer(position)
        while self._shelf_ranks:
            self._rank = heapq.heappop(self._shelf_ranks)
            positions = np.frombuffer(self._shelves.pop(self._rank), np.int32)
            positions.sort()
            for position in memoryview(positions):
                self._take(self._rank, position)
                # These candidates outrank the rest of the bucket, or tie on rank and are further left.
                while self._urgent:
                    self._take(*heapq.heappop(self._urgent))

    def _spelled_at(self, position: int) -> int | None:
        if position < 0 or self._after[position] == len(self._symbols):
            return None
        return self._merges.get(
            _pack_pair(self._symbols[position], self._symbols[self._after[position]])
        )

    def _offer(self, position: int) -> None:
        if (piece := self._spelled_at(position)) is None:
            return
        if (rank := self._ranks[piece]) <= self._rank:
            heapq.heappush(self._urgent, (rank, position))
        elif rank in self._shelves:
            self._shelves[rank].append(position)
        else:
            self._shelves[rank] = array("i", [position])
            heapq.heappush(self._shelf_ranks, rank)

    def _take(self, rank: int, position: int) -> None:
        piece = self._spelled_at(position)
        is_stale = piece is None or self._ranks[piece] != rank
        if (
            is_stale
            or mix64_scalar(mix64_scalar(self._first_key + position) ^ piece)
            < self._skipped_below
        ):
            return
        right_position = self._after[position]
        self._symbols[position], self._symbols[right_position] = piece, _ABSORBED
        self._after[position] = next_position = self._after[right_position]
        if next_position < len(self._symbols):
            self._before[next_position] = position
        self._offer(self._before[position])
        self._offer(position)


def _skipped_below(dropout: float) -> int:
    return int(dropout * 2**53) << 11


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two ids into one integer, which is negative if either id is negative."""
    return left << 32 | right
