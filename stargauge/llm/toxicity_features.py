"""Dense document-level features for the toxicity model. String operations run once per distinct spelling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stargauge.llm.arrays import mix64, lengths_to_offsets

# Common English insults and swear words, used as a seed list until a lexicon is learned from the labels.
INSULTS = tuple(
    "asshole bastard bitch bullshit cretin dickhead disgusting dumb dumbass fuck fucker fucking idiot idiotic idiots"
    " imbecile jackass jerk loser losers moron morons pathetic prick scum scumbag shit slut stupid whore worthless".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = tuple(
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes".split()
)
# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

N_MINHASHES = 8
# Strengths are quantized to thousandths, which also removes floating-point noise caused by summation order.
LEVELS = 1000

_N_CELLS, _CELLS_PER_TERM = 1 << 22, 4
_EDGE_PUNCTUATION = punctuation + "¡¿«»„“”‘’…–—"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
_OBFUSCATION_PATTERN = rf"^\pL*([0-9@$!*]{{1,2}}\pL+){{1,4}}$|^(\pL[-._*]){{2,}}\pL$|{_REPEATED_LETTER_PATTERN}"
_STEM_LENGTHS = (4, 6)
_STRENGTH_THRESHOLDS = (0.0, 0.4, 0.7)
_PROXIMITY_WINDOW = 4


@dataclass(frozen=True)
class Lexicon:
    """A fixed-size sketch that maps any number of terms to strengths from 0 to 1.

    A term is a word, or a word prefix followed by ``*``. Each term is hashed to several cells. A cell stores the maximum
    strength of its terms, and a lookup returns the minimum over the term's cells, so terms are never lost or
    underestimated. A term is overestimated only if it collides with stronger terms in all its cells, which has a
    probability of five in a million with 50,000 terms. Only non-empty ``cells`` are stored, in sorted order, with their
    quantized strengths in ``levels``.
    """

    cells: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, strengths: Mapping[str, float]) -> Lexicon:
        """Build a lexicon from an in-memory mapping of terms to strengths."""
        cells, indices = np.unique(
            sketch_cells(term_hashes(pa.array([*strengths], pa.string()))),
            return_inverse=True,
        )
        levels = np.zeros(len(cells), np.int16)
        np.maximum.at(
            levels,
            indices,
            np.rint(LEVELS * np.array([*strengths.values()])).astype(np.int16)[:, None],
        )
        return cls(cells, levels)

    def strength_of(self, terms: pa.Array) -> np.ndarray:
        """Return the strength of each term, or zero if it is not in the lexicon."""
        levels = np.full(len(terms), LEVELS if len(self.cells) else 0, np.int16)
        for cells in sketch_cells(term_hashes(terms)).T:
            candidates = np.flatnonzero(levels)
            indices = np.searchsorted(self.cells[:-1], cells[candidates])
            levels[candidates] = np.minimum(
                levels[candidates],
                self.levels[indices] * (self.cells[indices] == cells[candidates]),
            )
        return levels / LEVELS


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each term."""
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, term_bytes), np.uint64, len(terms))


def sketch_cells(hashes: np.ndarray) -> np.ndarray:
    """Return the :class:`Lexicon` cell indices for each term hash."""
    return np.column_stack(
        [
            (mix64(hashes, seed) % _N_CELLS).astype(np.int32)
            for seed in range(_CELLS_PER_TERM)
        ]
    )


class TokenizedTexts:
    """A batch of texts flattened into words, each with its ``text`` index and its index into ``spellings``.

    ``plain`` holds each spelling's normalized form: lowercased, stripped of surrounding punctuation and deobfuscated.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(texts.fill_null("").cast(pa.string()))
        is_word = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        self.n_texts = len(texts)
        self.text = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        self.counts = np.bincount(self.text, minlength=self.n_texts)
        self.spelling = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        trimmed = pc.utf8_trim(pc.utf8_lower(self.spellings), _EDGE_PUNCTUATION)
        self.is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
        self.plain = pc.replace_with_mask(
            trimmed,
            self.is_obfuscated,
            _strip_mask_chars(trimmed.filter(self.is_obfuscated)),
        )

    def terms(self) -> list[pa.Array]:
        """Return each spelling's lexicon terms: its normalized form, then the prefix stems its inflections share."""
        stems = [
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in _STEM_LENGTHS
        ]
        return [
            self.plain,
            *[pc.binary_join_element_wise(stem, "*", "") for stem in stems],
        ]

    def where(self, spelling_mask: np.ndarray | pa.Array) -> np.ndarray:
        """Return the positions of the words whose spelling is selected by ``spelling_mask``."""
        return np.flatnonzero(np.asarray(spelling_mask)[self.spelling])

    def total(
        self, positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the words at ``positions`` per text, or sum their ``values`` if given."""
        return np.bincount(self.text[positions], values, self.n_texts)

    def largest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the maximum value of the words at ``positions`` per text, defaulting to zero."""
        result = np.zeros(self.n_texts)
        np.maximum.at(result, self.text[positions], values)
        return result

    def minhashes(self) -> np.ndarray:
        """Return each text's MinHash signature over word trigrams. Near-duplicates share most of their values."""
        word_hashes = term_hashes(self.plain)[self.spelling]
        shingles = word_hashes.copy()
        for lag in (1, 2):
            shingles[lag:] += mix64(word_hashes[:-lag], lag) * (
                self.text[lag:] == self.text[:-lag]
            )
        signatures = np.zeros((self.n_texts, N_MINHASHES), np.int64)
        starts = lengths_to_offsets(self.counts)[:-1]
        for seed in range(N_MINHASHES):
            signatures[self.counts > 0, seed] = np.minimum.reduceat(
                mix64(shingles, seed) >> 1, starts[self.counts > 0]
            )
        return signatures


def dense_features(
    words: TokenizedTexts, lexicon: Lexicon, insults: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per text."""
    length = np.maximum(words.counts, 1)
    features = {"log_words": np.log1p(words.counts)}

    is_insult = np.asarray(pc.is_in(words.plain, pa.array(insults, pa.string())))
    word_strengths, *stem_strengths = map(lexicon.strength_of, words.terms())
    word_strengths = np.maximum(word_strengths, is_insult)
    for kind, strengths in {
        "word": word_strengths,
        "word_or_stem": np.max([word_strengths, *stem_strengths], axis=0),
    }.items():
        hits = words.where(strengths > 0)
        strength = strengths[words.spelling[hits]]
        features[f"{kind}_density"] = words.total(hits, strength**2) / length
        features[f"{kind}_strongest"] = words.largest(hits, strength)
        features |= {
            f"{kind}_hits_above_{threshold}": words.total(hits[strength > threshold])
            for threshold in _STRENGTH_THRESHOLDS
        }

    is_offensive = word_strengths > _STRENGTH_THRESHOLDS[1]
    offensive_positions = words.where(is_offensive)
    pronoun_positions = words.where(pc.is_in(words.plain, pa.array(SECOND_PERSON)))
    distances = _nearest_mark_distances(words, offensive_positions, pronoun_positions)
    features["second_person_rate"] = words.total(pronoun_positions) / length
    features["offences_near_second_person"] = words.total(
        offensive_positions[distances <= _PROXIMITY_WINDOW]
    )
    features["second_person_closeness"] = words.largest(
        offensive_positions, 1 / (1 + distances)
    )

    def match_rate(pattern: str) -> np.ndarray:
        return (
            words.total(words.where(pc.match_substring_regex(words.spellings, pattern)))
            / length
        )

    features["capitalised_rate"], features["shouted_rate"] = match_rate(
        r"^\p{Lu}"
    ), match_rate(r"\p{Lu}{3}")
    features["exclamation_rate"], features["punctuation_run_rate"] = match_rate(
        "[!?]"
    ), match_rate("[[:punct:]]{2}")
    features["obfuscation_rate"] = (
        words.total(words.where(words.is_obfuscated)) / length
    )
    features["obfuscated_offences"] = words.total(
        words.where(is_offensive & np.asarray(words.is_obfuscated))
    )
    return features


def _nearest_mark_distances(
    words: TokenizedTexts, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    distances = np.full(len(positions), np.inf)
    if len(targets):
        next_indices = np.searchsorted(targets, positions)
        for nearest in (
            targets.take(next_indices - 1, mode="clip"),
            targets.take(next_indices, mode="clip"),
        ):
            np.minimum(
                distances,
                np.abs(nearest - positions),
                out=distances,
                where=words.text[nearest] == words.text[positions],
            )
    return distances


def _strip_mask_chars(words: pa.Array) -> pa.Array:
    for symbol, letter in LEETSPEAK_MAP.items():
        words = pc.replace_substring(words, symbol, letter)
    for letter in ascii_lowercase:
        words = pc.replace_substring_regex(words, f"{letter}{{3,}}", letter)
    return pc.replace_substring_regex(words, "[-._*]", "")
