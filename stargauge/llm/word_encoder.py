"""Tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from stargauge.llm.arrays import list_array, lengths_to_offsets

_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 256


class CachedWordEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level tokenizers never merge across words, so texts are split into words and token IDs are cached per word.
    Other tokenizers fall back to encoding the full text, as do texts containing an added token that can consume more
    than its own bytes.
    """

    def __init__(self, tokenizer_path: str):
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(json.loads(config_json))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._literal_tokens = [
            token.content.encode() for token in added_tokens if _is_literal_token(token)
        ]
        self._other_tokens = [
            token.content.encode()
            for token in added_tokens
            if not _is_literal_token(token)
        ]
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs for each UTF-8 text."""
        fallback_mask = [
            not self._is_byte_level
            or any(token in text for token in self._other_tokens)
            for text in texts
        ]
        ids_per_text = self._encode_by_words(
            [b"" if fallback else text for text, fallback in zip(texts, fallback_mask)]
        )
        return [
            np.array(self._ask(text.decode()), np.uint32) if fallback else ids
            for text, fallback, ids in zip(texts, fallback_mask, ids_per_text)
        ]

    def _encode_by_words(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _find_safe_split_points(np.frombuffer(data, np.uint8))
        for token in self._literal_tokens:
            for start in _find_occurrences(token, data):
                # The tokenizer extracts added tokens first, so a space before one belongs to the preceding text.
                is_boundary[max(start - 1, 0) : start + len(token)] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets[1:-1])],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct words. The cache fills once and never evicts, as frequent words appear early."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )

        batches = batched(cache_misses.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = np.fromiter(chain.from_iterable(map(self._ask, batches)), np.uint32)
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(cache_misses).to_numpy()),
        )
        all_word_ids = pa.concat_arrays([self._word_ids, list_array(ids, word_offsets)])
        self._words = pa.concat_arrays([self._words, cache_misses])[:_REMEMBERED_WORDS]
        self._word_ids = all_word_ids[:_REMEMBERED_WORDS]
        return all_word_ids.take(cache_indices)

    def _ask(self, text: str | Sequence[str]) -> list[int]:
        is_pretokenized = not isinstance(text, str)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses the standard split regex and its tokens reproduce the input byte for byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )


def _is_literal_token(token: AddedToken) -> bool:
    """Return whether an added token matches exactly one byte per character, regardless of context."""
    return token.content.isascii() and not (
        token.lstrip or token.rstrip or token.single_word
    )


def _find_occurrences(token: bytes, data: bytes) -> Iterator[int]:
    start = -1
    while (start := data.find(token, start + 1)) >= 0:
        yield start


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level regex always splits, regardless of wider context.

    These are between an ASCII letter and a following ASCII non-letter, and before a space adjacent to a visible
    ASCII character.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = data - ord("!") < 94
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) | (
        is_visible[:-1] & is_space[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    return is_boundary
