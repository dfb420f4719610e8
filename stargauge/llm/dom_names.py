"""Extract and score the words in element tags, roles, classes, ids and labels."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

import numpy as np

from stargauge.llm.dom import Element, Forest

# Tags, roles and keywords that always indicate boilerplate.
_DEFINITE_BOILERPLATE = (
    "<aside> <dialog> <footer> <header> <menu> <nav> role=alert role=alertdialog role=banner role=complementary"
    " role=contentinfo role=dialog role=menu role=navigation role=search"
    " ad adbox ads adsbygoogle adsense adslot advert advertisement adverts breadcrumb breadcrumbs comment commentlist"
    " comments disqus footer masthead nav navbar newsletter pagination popup promo sidebar signup sponsored subscribe"
    " toolbar topbar widget"
).split()
# Words that often indicate boilerplate, but may also describe a section's topic.
_LIKELY_BOILERPLATE = (
    "<form> role=form advertising aside banner consent cookie cookies copyright foot gdpr header login menu modal"
    " navigation notice recommended related replies reply share sharing side social sponsor"
).split()
# Prior log odds that each word adds to all text inside its element. All other words start at zero.
_PLAIN_WEIGHT, _LIKELY_WEIGHT = -48.0, -16.0
PRIOR_WORDS = dict.fromkeys(_DEFINITE_BOILERPLATE, _PLAIN_WEIGHT) | dict.fromkeys(
    _LIKELY_BOILERPLATE, _LIKELY_WEIGHT
)
# Penalty multiplier for names made up entirely of boilerplate words.
_UNANIMOUS = 3

# Words that indicate the main content container.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Modifier classes like ``has-comments`` or ``category-social`` describe an element's related features or its topic.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|with|without|no|category|tag)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+(?![a-z])")
_ANCHOR_TAGS = frozenset("a span h1 h2 h3 h4 h5 h6".split())


def words_of(element: Element) -> dict[str, bool]:
    """Map each word in an element's names to whether it may be topical, as in ``<section id="side-effects">``."""
    words = {}
    names = [
        element.id,
        *element.classes.split(),
        *element.aliases,
        element.tag if "-" in element.tag else "",
    ]
    for index, name in enumerate(names):
        parts = (
            []
            if _MODIFIER_PREFIX_PATTERN.match(name)
            else [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
        )
        is_phrase = len(parts) > 1 and not all(part in PRIOR_WORDS for part in parts)
        is_topical = is_phrase or (index == 0 and element.tag in _ANCHOR_TAGS)
        for word in parts:
            words[word] = words.get(word, True) and is_topical
    if element.tag in ("thead", "tr", "th"):
        words.pop("header", None)
    if f"<{element.tag}>" in PRIOR_WORDS:
        words[f"<{element.tag}>"] = False
    return words | ({f"role={element.role}": False} if element.role else {})


class Names:
    """Bag-of-words index for a forest. ``nodes`` lists the nodes that have words, and ``vocabulary`` the distinct words."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self.words = list(map(words_of, forest.elements))
        word_ids = {}
        occurrences = [
            (2 * element + is_topical, word_ids.setdefault(word, len(word_ids)))
            for element, words in enumerate(self.words)
            for word, is_topical in words.items()
        ]
        self.vocabulary, (self._cell, self._word) = (
            list(word_ids),
            np.array(occurrences, np.int64).reshape(-1, 2).T,
        )
        self.nodes = np.flatnonzero(self.where(lambda _, words: bool(words)))

    def where(
        self, predicate: Callable[[Element, dict[str, bool]], bool]
    ) -> np.ndarray:
        """Return a mask of the nodes whose element and words satisfy ``predicate``."""
        return np.array(list(map(predicate, self._forest.elements, self.words)), bool)[
            self._forest.element
        ]

    def is_named_content(self) -> np.ndarray:
        """Flag nodes whose names include a content word such as ``post`` or ``story``."""
        return self.where(lambda _, words: not _CONTENT_WORDS.isdisjoint(words))

    def has_content_class(self) -> np.ndarray:
        """Flag nodes with at least one class made up only of content words, as in ``class="post-body ads-enabled"``."""

        def is_content_class(name: str) -> bool:
            return (
                set()
                < set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
                <= _CONTENT_WORDS
            )

        return self.where(
            lambda element, _: any(map(is_content_class, element.classes.split()))
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of non-topical and topical words separately for each node in ``nodes``."""
        per_element = np.bincount(
            self._cell, weights[self._word], 2 * len(self.words)
        ).reshape(-1, 2)
        return per_element[self._forest.element[self.nodes]]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the occurrences of each word. This is the transpose of :meth:`sums`."""
        cells = 2 * self._forest.element[self.nodes, None] + np.arange(2)
        per_cell = np.bincount(
            cells.ravel(),
            np.broadcast_to(values, cells.shape).ravel(),
            2 * len(self.words),
        )
        return np.bincount(self._word, per_cell[self._cell], len(self.vocabulary))

    def suspicion(self, weights: Mapping[str, float]) -> np.ndarray:
        """Compute each node's boilerplate penalty from its names. One boilerplate word among many has little effect."""

        def compute_penalty(words: dict[str, bool]) -> float:
            scores = [weights.get(word, 0) for word in words if word.isalpha()]
            name_penalty = (
                max(_UNANIMOUS * sum(scores), _PLAIN_WEIGHT)
                if all(scores)
                else sum(scores) / len(scores)
            )
            return name_penalty + sum(
                weights.get(word, 0) for word in words if not word.isalpha()
            )

        return np.array(list(map(compute_penalty, self.words)), np.float64)[
            self._forest.element
        ]
