"""Extract the main text of web pages with a :mod:`graphical model <stargauge.llm.tree_model>` over their DOM."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stargauge.llm.arrays import Batches, split_batches_by_bytes
from stargauge.llm.dom import KINDS, Forest
from stargauge.llm.dom_features import PRIOR_WEIGHTS, Features
from stargauge.llm.dom_names import PRIOR_WORDS
from stargauge.llm.frames import broadcast_model, limit_arrow_batch_size, valid_text
from stargauge.llm.site_labels import (
    HTML_BYTES_PER_BATCH,
    SitePages,
    aggregate_slot_stats,
)
from stargauge.llm.tree_model import HARD_LABEL_CONFIDENCE, UNLABELLED, TreeModel

# Prior scales: how far training is expected to move a feature weight and a word weight.
_FEATURE_LEEWAY, _WORD_LEEWAY = 0.4, 8.0
# Log odds that a weak label inferred from repetition across a site is correct.
_SITE_LABEL_CONFIDENCE = 6.0
# A word is never learned as boilerplate if more than this fraction of its elements hold content (e.g. ``row``, ``box``).
_BOILERPLATE_THRESHOLD = 0.1


@dataclass(frozen=True)
class ContentModel:
    """A ``tree`` model (weights for :data:`PRIOR_WEIGHTS`, and couplings) plus weights for ``words`` in DOM names."""

    tree: TreeModel
    words: Mapping[str, float]

    def content(self, forest: Forest) -> np.ndarray:
        """Return each node's probability of being main content."""
        features = Features(forest, self.words)
        return self._over(features).marginals(forest, features)[0]

    def trained(
        self, forest: Forest, labels: np.ndarray, confidence: float
    ) -> ContentModel:
        """Return a new model fitted to the forest's node labels.

        Features depend on each page's core, which in turn depends on the word weights. Training therefore runs
        twice, with the word weights from the first pass selecting the cores for the second.
        """
        model, n_features = self, len(PRIOR_WEIGHTS)
        for _ in range(2):
            features = Features(forest, model.words)
            names = features.names
            initial = self._over(features)
            content_totals = names.totals(forest.holds(labels == 1)[names.nodes, None])
            is_boilerplate = content_totals <= _BOILERPLATE_THRESHOLD * names.totals(
                np.ones(1)
            )
            lower = np.append(
                np.full(n_features, -np.inf),
                np.where(is_boilerplate, -np.inf, initial.weights[n_features:]),
            )
            sizes = n_features, len(names.vocabulary)
            prior_scales = np.repeat([_FEATURE_LEEWAY, _WORD_LEEWAY], sizes)
            upper = np.repeat([np.inf, 0], sizes)
            fitted = initial.trained(
                forest, features, labels, confidence, prior_scales, (lower, upper)
            )
            word_weights = {
                **self.words,
                **dict(
                    zip(names.vocabulary, fitted.weights[n_features:].round(2).tolist())
                ),
            }
            word_weights = {
                word: weight for word, weight in word_weights.items() if weight
            }
            model = ContentModel(
                TreeModel(fitted.weights[:n_features], fitted.couplings), word_weights
            )
        return model

    def _over(self, features: Features) -> TreeModel:
        """Build a tree model with one weight per column of ``features``."""
        word_weights = [self.words.get(word, 0.0) for word in features.names.vocabulary]
        return TreeModel(
            np.append(self.tree.weights, word_weights), self.tree.couplings
        )


# Under the prior, a child is about seven times more likely to share its parent's state than not.
PRIOR_MODEL = ContentModel(
    TreeModel(
        np.array(list(PRIOR_WEIGHTS.values())),
        np.tile(2.0 * np.eye(2), (len(KINDS), 1, 1)),
    ),
    PRIOR_WORDS,
)


def fit_content_model(
    labelled_pages: DataFrame,
    max_pages: int = 500,
    max_bytes: int = 32 << 20,
    max_depth: int = 200,
    start: ContentModel = PRIOR_MODEL,
) -> ContentModel:
    """Train on ``html, main_text`` rows. A block is labelled as content if it matches the next line of the main text.

    Pages are sampled by hash, up to ``max_pages`` or ``max_bytes`` of HTML. The sample excludes rows with nulls,
    pages larger than ``max_bytes // 16``, and pages nested deeper than ``max_depth``, since training iterates over
    every level hundreds of times. These limits apply only to training. Returns ``start`` if no pages qualify.
    """
    rows = _sample_pages(
        labelled_pages.select("html", "main_text"), max_pages, max_bytes
    )
    return _train_model(
        start,
        [(html, _labels_by_text(html, main_text)) for html, main_text in rows],
        HARD_LABEL_CONFIDENCE,
        max_depth,
    )


def fit_on_sites(
    pages: DataFrame,
    max_pages: int = 500,
    max_bytes: int = 32 << 20,
    max_depth: int = 200,
    start: ContentModel = PRIOR_MODEL,
) -> ContentModel:
    """Train on unlabelled ``url, html`` rows, sampled as in :func:`fit_content_model`.

    :mod:`Weak labels <stargauge.llm.site_labels>` are inferred from page titles and from repetition across all pages
    of a host. This requires three pages with distinct titles. Pages without a host are treated as one site.
    """
    site = F.xxhash64(
        F.lower(F.regexp_extract(valid_text("url"), "//([^/?#]*)", 1))
    ).alias("site")
    rows = _sample_pages(pages.select(site, "html"), max_pages, max_bytes)
    if not rows:
        return start
    sites, htmls = zip(*rows)
    sample = SitePages(sites, htmls)
    same_site_pages = pages.select(site, "html").where(F.col("site").isin(*set(sites)))
    slot_stats = aggregate_slot_stats(same_site_pages, sample.slot[sample.forest.runs])
    return _train_model(
        start,
        list(zip(htmls, sample.labels(slot_stats))),
        _SITE_LABEL_CONFIDENCE,
        max_depth,
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each row of ``pages``, without a shuffle.

    Keeps text whose content probability is at least ``threshold``, in document order with one block per line.
    Character references are decoded and whitespace is collapsed. A line break in the markup ends a block.

    Null HTML is treated as empty, and a page without content yields an empty string. Malformed markup is repaired as
    in a browser, except that an unclosed inline element ends before the next block. Invalid UTF-8 is replaced with
    U+FFFD. Page length and depth are unlimited. Runtime is linear in both, and memory use is a few times the page size
    plus about 150 bytes per element and text run. Ids and URLs pass through unchanged, even if null or duplicated.
    Extra columns are ignored, and empty input returns no rows.
    """
    model_broadcast = broadcast_model(pages.sparkSession, model)

    def extract(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", HTML_BYTES_PER_BATCH):
            forest = Forest(batch["html"].to_pylist())
            texts = pa.array(
                forest.joined(model_broadcast.value.content(forest) >= threshold),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    inputs = pages.select(F.col("page_id").cast("long"), "url", valid_text("html"))
    extracted = limit_arrow_batch_size(inputs).mapInArrow(
        extract, "page_id BIGINT, url STRING, text STRING"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _sample_pages(pages: DataFrame, max_pages: int, max_bytes: int) -> list[Row]:
    """Collect the distinct pages with the smallest hashes, finding the cutoff first to avoid shuffling other pages."""
    hashed = (
        pages.dropna()
        .where(F.octet_length("html") <= max_bytes // 16)
        .withColumn("hash", F.xxhash64("*"))
    )
    candidates = (
        hashed.select("hash", F.octet_length("html"))
        .distinct()
        .orderBy("hash")
        .take(max_pages)
    )
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in candidates)
    cutoff = max(
        (
            row.hash
            for row, total in zip(candidates, cumulative_bytes)
            if total <= max_bytes
        ),
        default=None,
    )
    sample = (
        hashed.where(F.col("hash") <= F.lit(cutoff))
        .distinct()
        .orderBy("hash")
        .limit(max_pages)
    )
    return sample.select(
        *[
            valid_text(name) if dtype == "string" else name
            for name, dtype in pages.dtypes
        ]
    ).collect()


def _labels_by_text(html: str, main_text: str) -> np.ndarray:
    forest = Forest([html])
    content_blocks = []
    start = 0
    blocks = [line for *_, line in forest.lines(np.ones(len(forest.kind), bool))]
    for line in filter(
        None, (" ".join(line.split()) for line in main_text.split("\n"))
    ):
        with suppress(ValueError):
            start = blocks.index(line, start) + 1
            content_blocks.append(start - 1)
    return np.isin(forest.block[forest.runs], content_blocks).astype(np.int64)


def _train_model(
    start: ContentModel,
    examples: Sequence[tuple[str, np.ndarray]],
    confidence: float,
    max_depth: int,
) -> ContentModel:
    """Train on pages paired with the labels of their text runs."""
    valid_examples = [
        (html, labels)
        for html, labels in examples
        if (labels != UNLABELLED).any() and Forest([html]).depth.max() <= max_depth
    ]
    if not valid_examples:
        return start
    pages, run_labels = zip(*valid_examples)
    forest = Forest(pages)
    labels = np.full(len(forest.kind), UNLABELLED)
    labels[forest.runs] = np.concatenate(run_labels)
    return start.trained(forest, labels, confidence)
