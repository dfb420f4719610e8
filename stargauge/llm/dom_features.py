"""Features for classifying DOM nodes as main content or boilerplate."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np

from stargauge.llm.dom import CONTAINER, HEADING, INLINE, LIST, PARAGRAPH, TEXT, Forest
from stargauge.llm.dom_names import Names

# Prior weight of each feature, in log odds of being content. Training moves a weight only as far as the labelled
# pages support, so a feature missing from the training data still contributes.
PRIOR_WEIGHTS = {
    "element": 0.0,
    "element_link_share": -1.0,
    "core": 2.0,
    "text": -2.0,
    "text_log_length": 0.5,
    "text_link_share": -2.0,
    "text_ends_sentence": 0.5,
    "text_in_paragraph": 0.5,
    "text_in_heading": 1.0,
    "text_in_menu": -12.0,
    "text_in_byline": -12.0,
    "text_in_reply": -12.0,
    "text_in_core": 5.5,
    "text_in_declared_core": 1.0,
    "text_in_peer_article": 6.5,
    "text_in_twin_of_core": 4.5,
    "text_in_sequel_of_core": 4.5,
    "text_heads_core": 7.0,
    "text_beside_core": -1.5,
    "text_beside_declared_core": -5.0,
}

_SENTENCE_ENDS = tuple('.!?…。！？"”»')
_TYPICAL_BLOCK_CHARS, _CHAPTER_CHARS = 40, 300
# Maximum number of blocks by which a heading may precede its text.
_HEADING_WINDOW = 3
# Maximum number of blocks in a title plus its lead paragraph.
_LEAD_BLOCKS = 3
# Link density thresholds. Above the first, a list is a menu and a block is a link. Sections must be below the second.
_MOSTLY_LINKS, _FEW_LINKS = 0.8, 0.25
# Multiplier for a word that may describe a section's topic, or that labels only a heading or part of a sentence.
_WEAK_STRENGTH = 0.2
# Core score multipliers for prose in declared content (main or article markup), and for a container that is an article,
# has the page's h1, or has a content name. A container also gets a fraction of its direct child containers' scores.
_DECLARED = 8.0
_ARTICLE = 3.0
_TITLED = 4.0
_NAMED = 2.5
_SHARE_OF_INNER = 0.6
# A boilerplate penalty of this many log odds downweights prose by a factor of e.
_BOILERPLATE_SCORE_SCALE = 12.0
# One definite boilerplate word among three is a mild penalty. On its own it is severe, and only an h1 overrides it.
_MILD_SUSPICION, _GRAVE_SUSPICION = -20.0, -40.0


class Features:
    """The feature matrix of a forest's nodes: the columns of :data:`PRIOR_WEIGHTS`, then one per word of ``names``.

    Text nodes inherit the words of all their ancestors, except those that wrap the page's core. The matrix is never
    materialized, but supports left and right multiplication. The current ``word_weights`` help locate each core.
    """

    # Make NumPy defer ``array @ features`` to this class.
    __array_ufunc__ = None

    def __init__(self, forest: Forest, word_weights: Mapping[str, float]):
        self.forest, self.names = forest, Names(forest)
        blocks = _BlockStats(forest)
        layout = _Layout(forest, blocks, self.names, word_weights)
        boilerplate = _ArticleBoilerplate(
            forest, blocks, layout, self.names, word_weights
        )
        self.columns = _build_feature_columns(forest, blocks, layout, boilerplate)
        self._strengths = _word_strengths(
            forest, blocks, self.names, layout.is_wrapper | boilerplate.is_own_header
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        node_scores = np.zeros(len(self.forest.kind))
        node_scores[self.names.nodes] = (
            self.names.sums(weights[len(self.columns) :]) * self._strengths
        ).sum(axis=1)
        products = self.forest.sum_above(node_scores) * self.columns["text"]
        for weight, column in zip(weights, self.columns.values()):
            products += weight * column
        return products

    def __rmatmul__(self, values: np.ndarray) -> np.ndarray:
        subtree_sums = self.forest.sum_below(values * self.columns["text"])[
            self.names.nodes, None
        ]
        dense = [np.sum(values * column) for column in self.columns.values()]
        return np.concatenate(
            [dense, self.names.totals(subtree_sums * self._strengths)]
        )


class _BlockStats:
    """Per-node statistics derived from the text blocks alone."""

    def __init__(self, forest: Forest):
        runs = forest.runs
        self.chars = forest.block_sum(forest.chars)
        self.is_last_run = np.zeros(len(forest.kind), bool)
        self.is_last_run[runs] = np.diff(forest.block[runs], append=-1) != 0

        link_density = forest.sum_below(forest.link_chars) / np.maximum(
            forest.sum_below(forest.chars), 1
        )
        self.link_share = link_density.astype(np.float32)
        self.link_share[runs] = (
            forest.block_sum(forest.link_chars) / np.maximum(self.chars, 1)
        )[runs]

        self.kind = forest.kind[
            forest.nearest((forest.kind != TEXT) & (forest.kind != INLINE))
        ].astype(np.int8)
        first_run = np.searchsorted(runs, np.arange(len(forest.kind)))
        self.opens_with_heading = np.append(self.kind[runs] == HEADING, False)[
            first_run
        ]
        self.is_part_of_line = (forest.kind == INLINE) & (
            forest.sum_below(forest.chars) < np.append(self.chars[runs], 0)[first_run]
        )

        # Auto-generated section ids are just slugs of their headings.
        has_id = np.array([bool(element.id) for element in forest.elements])[
            forest.element
        ]
        self.is_named_by_heading = has_id & self.opens_with_heading
        for node in np.flatnonzero(self.is_named_by_heading).tolist():
            element_id = forest.elements[forest.element[node]].id
            heading = forest.texts[first_run[node]]
            self.is_named_by_heading[node] = _lowercase_letters(
                element_id
            ) == _lowercase_letters(heading)


class _Layout:
    """Locates each page's *core*, the container most likely to hold its article, and the regions derived from it."""

    def __init__(
        self,
        forest: Forest,
        blocks: _BlockStats,
        names: Names,
        word_weights: Mapping[str, float],
    ):
        self._forest = forest
        self._blocks = blocks
        self._prose = forest.chars - forest.link_chars
        self._is_main = names.where(
            lambda element, _: "main" in (element.tag, element.role)
        )
        self._is_title = names.where(lambda element, _: element.tag == "h1") & (
            blocks.link_share <= _MOSTLY_LINKS
        )
        self.is_named = names.is_named_content()
        is_article = names.where(
            lambda element, _: not {"article", "articlebody"}.isdisjoint(element[:2])
        )
        is_declared = self._is_main | is_article
        self._is_article = is_article & ~self._is_teaser()

        contains_main = forest.holds(self._is_main)
        node_penalty = np.where(contains_main, 0, names.suspicion(word_weights))
        # Round off the floating-point error accumulated from other pages in the batch.
        total_penalty = forest.sum_above(node_penalty).round(6)
        cores = forest.best_of_page(self._core_scores(is_declared, total_penalty))
        enclosing = forest.nearest(is_declared)[cores]
        regions = np.where(is_declared[enclosing], enclosing, cores)
        self.is_core = self._marked(regions)
        self.region = regions.astype(np.int32)[forest.page]
        self.is_declared = is_declared[self.region]
        self.in_declared = forest.is_within(is_declared)
        self.in_core = forest.is_within(self.is_core)
        self.in_peer = forest.is_within(self._is_peer(self.region)) & ~self.in_core
        self.in_twin = forest.is_within(self._is_twin(self.region))
        self.in_sequel = (
            forest.is_within(self._is_sequel(self.region)) & ~self.is_declared
        )
        distance = (forest.block[regions] * ~blocks.opens_with_heading[regions])[
            forest.page
        ] - forest.block
        self.heads_core = (
            (blocks.kind == HEADING) & (0 < distance) & (distance <= _HEADING_WINDOW)
        )
        prose_chars = forest.sum_below(self._prose * (blocks.kind != HEADING))
        self.is_bulk = 2 * prose_chars > prose_chars[self.region]

        # Even an all-boilerplate page has a core, so exempt its wrappers only if the core looks like an article.
        has_content_signal = (
            is_declared[regions]
            | (forest.holds(forest.kind == HEADING) | self.is_named)[cores]
        )
        is_article_like = forest.holds(self._is_title)[regions] | (
            has_content_signal & (total_penalty[cores] > _GRAVE_SUSPICION)
        )
        contains_core = forest.holds(self._marked(cores))
        contains_article = contains_core | forest.holds(
            self._is_only_prose(node_penalty * ~contains_core)
        )
        contains_article |= (
            self.in_core
            & self.is_bulk
            & names.has_content_class()
            & (node_penalty > _MILD_SUSPICION)
        )
        self.is_wrapper = contains_main | (
            contains_article & is_article_like[forest.page]
        )

    def _marked(self, nodes: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self._prose), bool)
        mask[nodes] = True
        return mask

    def _is_only_prose(self, node_penalty: np.ndarray) -> np.ndarray:
        """Flag mildly penalized prose in cores with no unpenalized prose; page builders label every paragraph a widget.

        ``node_penalty`` is each node's own boilerplate penalty, or zero if the node contains the core.
        """
        forest = self._forest
        is_prose = self.in_core & (self._blocks.kind != HEADING) & (self._prose > 0)
        has_clean_prose = forest.holds(is_prose & ~forest.is_within(node_penalty < 0))[
            forest.roots
        ]
        return (
            is_prose
            & ~has_clean_prose[forest.page]
            & ~forest.is_within(node_penalty < _MILD_SUSPICION)
        )

    def _is_teaser(self) -> np.ndarray:
        """Flag nodes that contain a link block, at most two non-link blocks, and no h1 title."""
        forest = self._forest
        is_link = self._blocks.link_share > _MOSTLY_LINKS
        is_short = forest.sum_below(self._blocks.is_last_run & ~is_link) <= 2
        return (
            is_short
            & forest.holds(self._blocks.is_last_run & is_link)
            & ~forest.holds(self._is_title)
        )

    def _core_scores(
        self, is_declared: np.ndarray, total_penalty: np.ndarray
    ) -> np.ndarray:
        """Score containers by weighted prose length. Single-block containers count towards the enclosing one."""
        forest, runs = self._forest, self._forest.runs
        is_container = (forest.kind == CONTAINER) & (
            forest.sum_below(self._blocks.is_last_run) > 1
        )
        container = forest.nearest(is_container | is_declared)
        in_declared = forest.is_within(self._is_main | self._is_article)
        run_weights = np.exp(
            np.maximum(total_penalty[runs] / _BOILERPLATE_SCORE_SCALE, -50)
        ) * np.where(in_declared[runs], _DECLARED, 1)
        scores = np.bincount(
            container[runs], self._prose[runs] * run_weights, len(container)
        ).astype(np.float64)

        inner = np.flatnonzero((scores > 0) & (forest.parent >= 0))
        outer = container[forest.parent[inner]]
        np.add.at(
            scores,
            outer,
            _SHARE_OF_INNER
            * scores[inner]
            * (in_declared[inner] == in_declared[outer]),
        )
        scores[self._is_article] *= _ARTICLE
        scores[forest.parent[self._is_title]] *= _TITLED
        scores[self.is_named & ~in_declared] *= _NAMED
        return scores

    def _is_peer(self, region: np.ndarray) -> np.ndarray:
        """Flag other articles that are at the same level as the core or have at least half as much prose."""
        forest = self._forest
        prose_chars = self._forest.sum_below(self._prose)
        main = forest.nearest(self._is_main)
        is_same_level = (forest.depth == forest.depth[region]) & (main == main[region])
        is_same_level &= self._is_main[main] | (forest.parent == forest.parent[region])
        return (
            self._is_article
            & (is_same_level | (2 * prose_chars >= prose_chars[region]))
            & ~forest.holds(self.is_core)
        )

    def _is_twin(self, region: np.ndarray) -> np.ndarray:
        """Flag nodes with the same tag, classes and depth as the core, such as the parts of a split article."""
        forest = self._forest
        style_ids = {("div", ""): 0, ("td", ""): 0, ("", ""): 0}
        style = np.array(
            [
                style_ids.setdefault((tag, classes), len(style_ids))
                for tag, _, classes, *_ in forest.elements
            ]
        )
        style = style[forest.element]
        return (
            (style > 0)
            & (style == style[region])
            & (forest.depth == forest.depth[region])
        )

    def _is_sequel(self, region: np.ndarray) -> np.ndarray:
        """Flag the article body when the core is only a title and lead: later, longer siblings with no opening heading."""
        forest = self._forest
        blocks = self._blocks
        prose_chars = self._forest.sum_below(self._prose)
        is_lead = forest.holds(self._is_title) & (
            forest.sum_below(blocks.is_last_run) <= _LEAD_BLOCKS
        )
        is_later_sibling = (forest.parent == forest.parent[region]) & (
            forest.end > forest.end[region]
        )
        is_body_like = (
            (forest.kind == CONTAINER)
            & ~blocks.opens_with_heading
            & (blocks.link_share < _FEW_LINKS)
        )
        return (
            is_lead[region]
            & is_later_sibling
            & is_body_like
            & (prose_chars > prose_chars[region])
        )


class _ArticleBoilerplate:
    """Detects boilerplate nested inside an article, such as bylines and reader comments."""

    def __init__(
        self,
        forest: Forest,
        blocks: _BlockStats,
        layout: _Layout,
        names: Names,
        vocabulary: Collection[str],
    ):
        has_heading = forest.holds(forest.kind == HEADING)
        is_prose = blocks.kind != HEADING

        # A header inside declared content is not the site header. It contains an article heading, and often a byline.
        is_header = names.where(
            lambda _, words: {word.strip("<>") for word in words if word in vocabulary}
            == {"header"}
        )
        is_header &= has_heading & ~forest.holds(layout.is_core)
        self.is_own_header = is_header & (layout.in_declared | layout.is_named)
        self.in_byline = (
            forest.is_within(self.is_own_header & ~layout.is_bulk) & is_prose
        )

        # Reader comments are untitled articles, grouped inside the main article after its body.
        is_article = names.where(lambda element, _: element[:2] == ("article", ""))
        region = layout.region
        is_nested = (
            is_article
            & is_article[region]
            & layout.in_core
            & (forest.depth > forest.depth[region] + 1)
        )
        chars_before = np.cumsum(
            forest.chars * (is_prose & ~forest.is_within(is_nested))
        )
        is_after_body = chars_before - chars_before[region] >= _CHAPTER_CHARS
        self.in_reply = forest.is_within(
            is_nested & is_after_body & ~has_heading & ~layout.is_named
        )


def _lowercase_letters(text: str) -> str:
    return "".join(filter(str.isalpha, text.lower()))


def _word_strengths(
    forest: Forest, blocks: _BlockStats, names: Names, is_exempt: np.ndarray
) -> np.ndarray:
    """Return the weight multipliers for non-topical and topical words, for each node that has words."""
    is_weak = blocks.is_part_of_line | ~forest.holds(
        (forest.kind == TEXT) & (blocks.kind != HEADING)
    )
    is_section = (blocks.link_share < _FEW_LINKS) & (
        names.where(lambda element, _: element.tag == "section")
        | (names.where(lambda element, _: bool(element.id)) & blocks.opens_with_heading)
        | (forest.sum_below(forest.chars) >= _CHAPTER_CHARS)
    )
    is_weak |= is_section & blocks.is_named_by_heading
    strength = np.select(
        [is_exempt[names.nodes], is_weak[names.nodes]], [0, _WEAK_STRENGTH], 1
    )
    return np.column_stack(
        [
            strength,
            np.where(
                is_section[names.nodes], np.minimum(strength, _WEAK_STRENGTH), strength
            ),
        ]
    )


def _build_feature_columns(
    forest: Forest,
    blocks: _BlockStats,
    layout: _Layout,
    boilerplate: _ArticleBoilerplate,
) -> dict[str, np.ndarray]:
    is_text = forest.kind == TEXT
    ends_sentence = np.zeros(len(forest.kind), bool)
    ends_sentence[forest.runs] = [
        text.rstrip().endswith(_SENTENCE_ENDS) for text in forest.texts
    ]
    is_menu = (
        (forest.kind == LIST)
        & (blocks.link_share > _MOSTLY_LINKS)
        & (forest.sum_below(blocks.is_last_run) > 1)
    )
    is_outside_core = is_text & ~layout.in_core & ~layout.in_peer
    columns = {
        "element": ~is_text,
        "element_link_share": ~is_text * blocks.link_share,
        "core": layout.is_core,
        "text": is_text,
        "text_log_length": is_text
        * np.log(np.maximum(blocks.chars, 1) / _TYPICAL_BLOCK_CHARS).clip(-2, 2),
        "text_link_share": is_text * blocks.link_share,
        "text_ends_sentence": forest.block_sum(ends_sentence & blocks.is_last_run) > 0,
        "text_in_paragraph": is_text & (blocks.kind == PARAGRAPH),
        "text_in_heading": is_text & (blocks.kind == HEADING),
        "text_in_menu": is_text & forest.is_within(is_menu),
        "text_in_byline": is_text & boilerplate.in_byline,
        "text_in_reply": is_text & boilerplate.in_reply,
        "text_in_core": is_text & layout.in_core,
        "text_in_declared_core": is_text & layout.in_core & layout.is_declared,
        "text_in_peer_article": is_text & layout.in_peer,
        "text_in_twin_of_core": is_outside_core & layout.in_twin,
        "text_in_sequel_of_core": is_outside_core & layout.in_sequel & ~layout.in_twin,
        "text_heads_core": is_outside_core & layout.heads_core,
        "text_beside_core": is_outside_core,
        "text_beside_declared_core": is_outside_core
        & layout.is_declared
        & ~(layout.heads_core & layout.in_declared),
    }
    return {name: columns[name] for name in PRIOR_WEIGHTS}
