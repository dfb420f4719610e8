"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon used for the features is also learned from the labels, so it works for any language. To prevent target
leakage, training features use an out-of-fold lexicon, so the trees see training documents as they will see new text.
Near-duplicates share the sample weight of a single document, so a frequently copied insult does not make the harmless
words around it look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    Batches,
    as_matrix,
    split_batches_by_bytes,
    matrix_to_list_array,
)
from stargauge.llm.boosting import Boosting, CalibratedTrees
from stargauge.llm.frames import broadcast_model, limit_arrow_batch_size, valid_text
from stargauge.llm.toxicity_features import (
    INSULTS,
    LEVELS,
    N_MINHASHES,
    Lexicon,
    TokenizedTexts,
    sketch_cells,
    dense_features,
    term_hashes,
)
from stargauge.operators.materialize import spool

_FOLDS = 4
# Tokenized words and their features take about twenty times the text size, outside the executor's heap.
_TEXT_BYTES_PER_BATCH = 3 << 20
# Documents are near-duplicates if they share this many MinHash values.
_SHARED_MINHASHES = 3
# A term's strength uses the lower confidence bound, this many standard errors below the estimate.
_CONFIDENCE_Z = 2.0
_MIN_LEVEL = 0.2 * LEVELS


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable model fitted by :func:`fit_toxicity`."""

    insults: Sequence[str]
    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.trees.predict(_feature_matrix(texts, self.lexicon, self.insults))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    insults: Sequence[str] = INSULTS,
    boosting: Boosting = Boosting(),
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` that have a row in ``labels`` (``doc_id, toxic``).

    If more than ``max_examples`` ids are labelled, that many are sampled by hash. Term counts and features are computed
    on the executors. The driver fits the trees and collects only the features and a fixed-size lexicon that covers
    every informative term. Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If
    there are no toxic examples, every score is zero.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    sampled_labels = labels_by_id.agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select(F.col("doc_id").cast("long"), valid_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = limit_arrow_batch_size(spool(texts))

    metadata = _assign_weights_and_folds(texts)
    examples = texts.drop("toxic").join(
        F.broadcast(docs.sparkSession.createDataFrame(metadata)), "doc_id"
    )
    *fold_lexicons, lexicon = _learn_lexicons(examples, metadata)
    x = _training_features(examples, fold_lexicons, insults)
    y, weights, folds = (
        metadata[name].to_numpy() for name in ("toxic", "weight", "fold")
    )
    return ToxicityModel(
        insults, lexicon, CalibratedTrees.fit(x, y, weights, folds, boosting)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full text as ``output_col``, replacing that column if it exists.

    The score depends only on the text, so duplicate rows get the same score and other columns are unrestricted. Null
    text is treated as empty, and invalid UTF-8 as U+FFFD. A very long text needs about fifteen times its size in
    memory. Empty input produces no rows.
    """
    return limit_arrow_batch_size(docs).withColumn(output_col, _score(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return limit_arrow_batch_size(docs).where(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score(texts: pa.Array) -> pa.Array:
        chunks = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_BATCH
        )
        return pa.array(
            np.concatenate(
                [[], *[model_broadcast.value.score(chunk["text"]) for chunk in chunks]]
            )
        )

    return F.arrow_udf(score, "double")(valid_text())


def _feature_matrix(
    texts: pa.Array, lexicon: Lexicon, insults: Sequence[str]
) -> np.ndarray:
    return np.column_stack(
        list(dense_features(TokenizedTexts(texts), lexicon, insults).values())
    )


def _assign_weights_and_folds(texts: DataFrame) -> pa.Table:
    """Return ``doc_id, toxic, weight, fold`` for each example, sorted by id. Duplicates are assigned the same fold."""

    def compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            yield batch.drop_columns("text").append_column(
                "minhashes",
                matrix_to_list_array(TokenizedTexts(batch["text"]).minhashes()),
            )

    signatures = texts.mapInArrow(
        compute_signatures, "doc_id BIGINT, toxic INT, minhashes ARRAY<BIGINT>"
    ).groupBy("doc_id", "toxic")
    signatures = (
        signatures.agg(
            F.min("minhashes").alias("minhashes"), F.count("*").alias("rows")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    minhashes = as_matrix(signatures["minhashes"], N_MINHASHES)
    bucket_sizes = []
    for values in minhashes.T:
        bucket_ids = np.unique(values, return_inverse=True)[1]
        bucket_sizes.append(
            np.bincount(bucket_ids, signatures["rows"].to_numpy())[bucket_ids]
        )
    weights = 1 / np.sort(bucket_sizes, axis=0)[-_SHARED_MINHASHES]
    folds = minhashes[:, 0] % _FOLDS
    return pa.table(
        {
            "doc_id": signatures["doc_id"],
            "toxic": signatures["toxic"],
            "weight": weights,
            "fold": folds,
        }
    )


def _learn_lexicons(examples: DataFrame, metadata: pa.Table) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds.

    A term's strength is how far the toxic rate of the documents containing it exceeds the base rate, scaled from 0
    to 1. The toxic rate is estimated conservatively, as the lower bound of the Wilson score interval.
    """
    groups = range(2 * _FOLDS)
    term_weights = examples.mapInArrow(
        _aggregate_term_weights,
        ", ".join(["term BIGINT", *[f"group{i} DOUBLE" for i in groups]]),
    )
    term_weights = term_weights.groupBy("term").agg(
        *[F.sum(f"group{i}").alias(f"group{i}") for i in groups]
    )
    weights = metadata["weight"].to_numpy()
    base_rate = float(weights @ metadata["toxic"].to_numpy() / (weights.sum() + 1))
    z = _CONFIDENCE_Z

    def build_strength_sql(held_out_fold: int | None) -> str:
        folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        clean, toxic = (
            f"({' + '.join(f'group{2 * fold + label}' for fold in folds)})"
            for label in (0, 1)
        )
        spread = f"sqrt({toxic} * {clean} / greatest({toxic} + {clean}, 1e-9) + {z * z / 4}D)"
        lower_bound = f"({toxic} + {z * z / 2}D - {z}D * {spread}) / ({toxic} + {clean} + {z * z}D)"
        return f"smallint(rint(greatest({lower_bound} - {base_rate!r}D, 0) / {1 - base_rate!r}D * {LEVELS}))"

    def explode_sketch_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in sketch_cells(batch["term"].to_numpy()).T:
                yield batch.drop_columns("term").append_column("cell", pa.array(cell))

    level_exprs = {
        f"without_{fold}": build_strength_sql(fold) for fold in [*range(_FOLDS), None]
    }
    term_levels = term_weights.selectExpr(
        "term", *[f"{expr} AS {name}" for name, expr in level_exprs.items()]
    )
    schema = ", ".join([*[f"{name} SMALLINT" for name in level_exprs], "cell INT"])
    cell_levels = term_levels.where(F.greatest(*level_exprs) >= _MIN_LEVEL).mapInArrow(
        explode_sketch_cells, schema
    )
    sketch = (
        cell_levels.groupBy("cell")
        .agg(*map(F.max, level_exprs))
        .toArrow()
        .sort_by("cell")
    )
    cells, *levels_by_lexicon = (column.to_numpy() for column in sketch.columns)
    return [
        Lexicon(cells[levels >= _MIN_LEVEL], levels[levels >= _MIN_LEVEL])
        for levels in levels_by_lexicon
    ]


def _aggregate_term_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum the weights of the documents containing each term, with one column per (fold, label) pair."""
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        words, weight = TokenizedTexts(batch["text"]), batch["weight"].to_numpy()
        group = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for terms in (
            variant.dictionary_encode() for variant in words.terms() if len(variant)
        ):
            n_terms = len(terms.dictionary)
            hashes = term_hashes(terms.dictionary).view(np.int64)
            pair_keys = np.sort(
                words.text * n_terms + terms.indices.to_numpy()[words.spelling]
            )
            text_ids, term_ids = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_terms
            )
            sums = np.bincount(
                group[text_ids] * n_terms + term_ids,
                weight[text_ids],
                2 * _FOLDS * n_terms,
            ).reshape(-1, n_terms)
            yield pa.record_batch(
                {"term": hashes} | {f"group{i}": row for i, row in enumerate(sums)}
            )


def _training_features(
    examples: DataFrame, fold_lexicons: Sequence[Lexicon], insults: Sequence[str]
) -> np.ndarray:
    """Compute each example's features with its out-of-fold lexicon and return them sorted by id."""

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "text", _FOLDS * _TEXT_BYTES_PER_BATCH
        ):
            for fold, lexicon in enumerate(fold_lexicons):
                for chunk in split_batches_by_bytes(
                    [batch.filter(batch["fold"].to_numpy() == fold)],
                    "text",
                    _TEXT_BYTES_PER_BATCH,
                ):
                    x = matrix_to_list_array(
                        _feature_matrix(chunk["text"], lexicon, insults)
                    )
                    yield pa.record_batch({"doc_id": chunk["doc_id"], "x": x})

    features_by_id = examples.mapInArrow(
        extract_features, "doc_id BIGINT, x ARRAY<DOUBLE>"
    ).groupBy("doc_id")
    rows = features_by_id.agg(F.min("x").alias("x")).toArrow().sort_by("doc_id")["x"]
    return as_matrix(rows, len(rows[0]) if len(rows) else 0)
