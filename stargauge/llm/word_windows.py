"""Feature hashing for word n-grams: a pre-tokenizer finds word offsets, and each n-gram is bucketed by CRC-32."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

# Word separators in lowercased text: every ASCII character except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_SEPARATOR = re.compile(f"[{_SEPARATORS}]".encode())
_CHARACTER_START = re.compile(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes all space-joined n-grams of 1 to ``max_words`` words into ``n_buckets`` buckets using CRC-32.

    The pre-tokenizer needs about 100 bytes of memory per character, so text is processed in chunks of about
    ``stretch_bytes`` that end on word boundaries. The chunk size does not affect results.
    """

    max_words: int = 2
    n_buckets: int = 10_000
    stretch_bytes: int = 1 << 14

    def __post_init__(self) -> None:
        if min(self.max_words, self.n_buckets, self.stretch_bytes) < 1:
            raise ValueError(
                "max_words, n_buckets and stretch_bytes must all be positive."
            )

    def histogram(self, text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the word count, non-empty bucket IDs and n-gram count per bucket. ``text`` must be valid UTF-8."""
        n_words, prev_words, histograms = 0, [], []
        for words in self._words(text.lower()):
            n_words += len(words)
            checksums = np.array(self._checksums(prev_words, words), np.int64)
            histograms.append(np.unique(checksums % self.n_buckets, return_counts=True))
            histograms = (
                [_merge_bucket_counts(histograms)]
                if len(histograms) > 1
                else histograms
            )
            prev_words = (
                (prev_words + words)[1 - self.max_words :] if self.max_words > 1 else []
            )
        return n_words, *(histograms[0] if histograms else (np.zeros(0, np.int64),) * 2)

    @cached_property
    def _split(self) -> Split:
        return Split(Regex(f"[^{_SEPARATORS}]+"), behavior="removed", invert=True)

    def _words(self, text: bytes) -> Iterator[list[bytes]]:
        """Yield the words in each chunk, sliced using the pre-tokenizer's byte offsets."""
        start = 0
        while start < len(text):
            stop = _find_next_match(_CHARACTER_START, text, start + self.stretch_bytes)
            chunk = text[start:stop]
            pretokenized = PreTokenizedString(chunk.decode())
            self._split.pre_tokenize(pretokenized)
            words = [
                chunk[word_start:word_end]
                for _, (word_start, word_end), _ in pretokenized.get_splits(
                    "original", "byte"
                )
            ]
            if not _SEPARATOR.match(text, stop - 1):
                # The last word may extend arbitrarily far past the end of the chunk.
                word_start, stop = stop - len(words[-1]), _find_next_match(
                    _SEPARATOR, text, stop
                )
                words[-1] = text[word_start:stop]
            yield words
            start = stop

    def _checksums(self, prev_words: list[bytes], words: list[bytes]) -> list[int]:
        """Return the CRC of each n-gram that ends in ``words``, computed incrementally from its (n-1)-gram prefix."""
        n_new, words = len(words), prev_words + words
        ngram_crcs = list(map(crc32, words))
        checksums = ngram_crcs[len(prev_words) :]
        for n in range(2, self.max_words + 1):
            ngram_crcs = [
                crc32(word, crc32(b" ", crc))
                for crc, word in zip(ngram_crcs, words[n - 1 :])
            ]
            checksums += ngram_crcs[max(len(ngram_crcs) - n_new, 0) :]
        return checksums


def _find_next_match(pattern: re.Pattern, text: bytes, start: int) -> int:
    match = pattern.search(text, start)
    return match.start() if match else len(text)


def _merge_bucket_counts(
    histograms: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = map(np.concatenate, zip(*histograms))
    buckets, inverse_indices = np.unique(buckets, return_inverse=True)
    return buckets, np.bincount(inverse_indices, counts, len(buckets)).astype(np.int64)
