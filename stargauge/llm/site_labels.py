"""Weak supervision for unlabelled pages, using site-level signals that the extraction model never sees.

A *slot* is a DOM path of tags and names that a site reuses across pages. A slot whose texts repeat on pages with
different titles is part of the site template. A page's headline is the block whose text appears in its ``<title>``, and
the site's body slot is the one with the most non-link text shortly after the headlines. These heuristics do not depend
on the meaning of any tag or name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stargauge.llm.arrays import Batches, split_batches_by_bytes, mix64
from stargauge.llm.dom import INLINE, Element, Forest
from stargauge.llm.dom_names import words_of
from stargauge.llm.frames import broadcast_model, limit_arrow_batch_size, valid_text
from stargauge.llm.tree_model import UNLABELLED

HTML_BYTES_PER_BATCH = 2 << 20

# Minimum distinct titles needed to classify a slot, and minimum average occurrences per text to mark it as template.
_LEAST_TITLES, _TEMPLATE_USES = 3, 2
# Minimum fraction of the title that a headline must cover. Titles often also include the site name.
_MIN_TITLE_SHARE = 0.3
_TITLE_PATTERN = re.compile(r"<title[^<>]*+>([^<]{0,1000})", re.IGNORECASE)


class SlotStats(NamedTuple):
    """Statistics for one slot, aggregated over a site's pages. ``votes`` is its score as a body slot candidate."""

    is_template: bool
    votes: int


class SitePages:
    """A batch of parsed pages, with each node's ``slot`` and each page's ``headline`` (its root if none is found)."""

    def __init__(self, sites: Sequence[int], pages: Sequence[str]):
        self.forest = forest = Forest(pages)
        names = list(map(_stable_name, forest.elements))
        node_hashes = _hash_texts(
            [f"{element.tag} {name}" for element, name in zip(forest.elements, names)]
        )[forest.element]
        path_hashes = forest.sum_above(mix64(node_hashes + forest.depth)).view(np.int64)
        self.slot = path_hashes ^ np.array(sites, np.int64)[forest.page]
        self.is_named = np.array(list(map(bool, names)))[forest.element]
        self.titles = [
            " ".join(unescape(match[1]).split()) if match else ""
            for match in map(_TITLE_PATTERN.search, pages)
        ]
        self.headline = forest.best_of_page(self._quoted_chars())

    def observations(self) -> pa.RecordBatch:
        """Return one row per text run with its ``slot``, ``text`` hash, page ``title`` hash and body ``vote``."""
        forest, runs = self.forest, self.forest.runs
        headline = self.headline[forest.page[runs]]
        distance = np.where(
            forest.parent[headline] < 0, 0, forest.block[runs] - forest.block[headline]
        )
        votes = np.where(
            distance > 0,
            (forest.chars - forest.link_chars)[runs] * 100.0 / (np.abs(distance) + 2),
            0,
        )
        hashes = {
            "text": _hash_texts(forest.texts),
            "title": _hash_texts(self.titles)[forest.page[runs]],
        }
        return pa.record_batch(
            {"slot": self.slot[runs], **hashes, "vote": votes.astype(np.int64)}
        )

    def labels(self, slot_stats: Mapping[int, SlotStats]) -> Iterator[np.ndarray]:
        """Yield the labels of each page's text runs: content, boilerplate, or ``UNLABELLED`` if ambiguous."""
        forest = self.forest
        node_stats = np.zeros((len(self.slot), 2), np.int64)
        node_stats[forest.runs] = np.reshape(
            [slot_stats.get(slot, (0, 0)) for slot in self.slot[forest.runs].tolist()],
            (-1, 2),
        )
        is_template = node_stats[:, 0] > 0
        votes = node_stats[:, 1]
        named_ancestor = forest.nearest(self.is_named)
        is_all_template = ~forest.holds((forest.chars > 0) & ~is_template)[
            named_ancestor
        ]
        is_in_sentence = (forest.kind[forest.parent] == INLINE) & (
            forest.chars < forest.block_sum(forest.chars)
        )

        for headline, runs in zip(
            self.headline,
            np.split(forest.runs, np.searchsorted(forest.runs, forest.roots[1:])),
        ):
            later_runs = runs[runs > headline]
            body = (
                later_runs[
                    self.slot[later_runs]
                    == self.slot[later_runs[votes[later_runs].argmax()]]
                ]
                if votes[later_runs].any()
                else []
            )
            if (
                forest.parent[headline] < 0
                or not len(body)
                or is_template[[headline, body[0]]].any()
            ):
                yield np.full(len(runs), UNLABELLED)
                continue
            # The article is the lowest common ancestor of the headline and all body runs.
            article = headline
            while forest.end[article] <= body[-1]:
                article = forest.parent[article]
            in_body_span = (headline <= runs) & (runs <= body[-1])
            in_body_container = np.isin(named_ancestor[runs], named_ancestor[body])
            is_content = (runs == headline) | (
                in_body_span & in_body_container & ~is_template[runs]
            )

            # A template heading within the body may introduce content. Long text after the article may be the real body.
            is_template_boilerplate = (
                is_template[runs]
                & ~in_body_container
                & (~in_body_span | is_all_template[runs])
            )
            is_after_article = runs >= forest.end[article]
            if (
                forest.chars[runs[is_after_article & ~is_template[runs]]].sum()
                > forest.chars[body].sum()
            ):
                is_after_article &= is_template[runs]
            is_boilerplate = (
                is_template_boilerplate | is_after_article | (runs < article)
            )
            yield np.select(
                [is_in_sentence[runs], is_content, is_boilerplate],
                [UNLABELLED, 1, 0],
                UNLABELLED,
            )

    def _quoted_chars(self) -> np.ndarray:
        """Return the length of each run that matches much of its page title. Links are skipped to exclude breadcrumbs."""
        forest = self.forest
        chars = np.zeros(len(self.slot), np.int64)
        title_lengths = np.array(list(map(len, self.titles)))[forest.page]
        is_candidate = (
            (forest.link_chars == 0)
            & (_MIN_TITLE_SHARE * title_lengths <= forest.chars)
            & (forest.chars <= title_lengths)
        )
        for i in np.flatnonzero(is_candidate[forest.runs]).tolist():
            if (
                " ".join(forest.texts[i].split())
                in self.titles[forest.page[run := forest.runs[i]]]
            ):
                chars[run] = forest.chars[run]
        return chars


def aggregate_slot_stats(
    pages: DataFrame, slot_ids: np.ndarray
) -> dict[int, SlotStats]:
    """Aggregate statistics for ``slot_ids`` over ``pages`` (``site, html``). Pages with the same title count once."""
    broadcast_slot_ids = broadcast_model(pages.sparkSession, np.unique(slot_ids))

    def extract_observations(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", HTML_BYTES_PER_BATCH):
            observations = SitePages(
                batch["site"].to_numpy(), batch["html"].to_pylist()
            ).observations()
            yield observations.filter(
                np.isin(observations["slot"].to_numpy(), broadcast_slot_ids.value)
            )

    pages = limit_arrow_batch_size(pages.select("site", valid_text("html")))
    observations = pages.mapInArrow(
        extract_observations, "slot BIGINT, text BIGINT, title BIGINT, vote BIGINT"
    )
    deduplicated = observations.groupBy("slot", "text", "title").agg(
        F.max("vote").alias("vote")
    )
    is_template = F.count("*") >= _TEMPLATE_USES * F.count_distinct("text")
    slot_stats = deduplicated.groupBy("slot").agg(
        is_template, F.sum("vote"), F.count_distinct("title").alias("titles")
    )
    return {
        slot: SlotStats(*stats)
        for slot, *stats, _ in slot_stats.where(
            F.col("titles") >= _LEAST_TITLES
        ).collect()
    }


def _stable_name(element: Element) -> str:
    """Join an element's name words, excluding id and alias words that are likely derived from the page's text."""
    base_words = words_of(element._replace(id="", aliases=()))
    return " ".join(
        word
        for word, is_topical in words_of(element).items()
        if word in base_words or not is_topical
    )


def _hash_texts(texts: Sequence[str]) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(text.encode()) for text in texts], np.uint64
    ).view(np.int64)
