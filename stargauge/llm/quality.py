"""Text quality scoring with a small neural network over pooled random-indexing word vectors.

Word vectors are learned unsupervised from the full corpus. Only the network is trained on a labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator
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
from stargauge.llm.frames import (
    broadcast_model,
    limit_arrow_batch_size,
    text_hash,
    text_or_empty,
)
from stargauge.llm.network import Network, Trainer
from stargauge.llm.random_indexing import (
    TEXT_BYTES_PER_BATCH,
    RandomIndex,
    WordVectors,
    learn_word_vectors,
)

# Hold out every Nth example of each class for temperature calibration.
_HOLDOUT_INTERVAL = 5
# Floating-point error in matrix products varies with batch size, so round to give identical texts identical scores.
_SCORE_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """Model trained by :func:`fit_quality`. It is picklable, and its size is independent of the corpus."""

    vectors: WordVectors
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.network.predict(self.vectors.pooled(texts)).round(_SCORE_DECIMALS)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    index: RandomIndex = RandomIndex(),
    trainer: Trainer = Trainer(),
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the network on those in ``labels`` (``doc_id, quality``).

    At most ``max_examples`` labelled ids are sampled by hash. Pooling runs on the executors, so the driver collects
    only one small vector per example. Examples are deduplicated by text and label, and an id with several texts
    contributes one of them. Null labels and ids are ignored, and an id with conflicting labels is treated as low
    quality. With no training examples, every score is 0.5.
    """
    vectors = learn_word_vectors(docs, index)
    x, y = _collect_examples(docs, labels, vectors, max_examples)
    rank_in_class = np.where(y == 1, np.cumsum(y == 1), np.cumsum(y == 0))
    return QualityModel(
        vectors, trainer.fit(x, y, rank_in_class % _HOLDOUT_INTERVAL == 0)
    )


def with_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a quality score from 0 to 1 for each full text, without a shuffle.

    The score depends only on the text's bytes, which need not be valid UTF-8, so duplicate rows get the same score
    and other columns are unrestricted. Null text is treated as empty. Peak memory for a very long text is about six
    times its size. Empty input returns no rows.
    """
    return limit_arrow_batch_size(docs).withColumn(output_col, _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose :func:`with_quality` score is at least ``threshold``, preserving all columns."""
    return limit_arrow_batch_size(docs).where(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)

    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", TEXT_BYTES_PER_BATCH
        )
        return pa.array(
            np.concatenate(
                [[], *[model_bc.value.score(batch["text"]) for batch in batches]]
            )
        )

    return F.arrow_udf(score, "double")(text_or_empty())


def _collect_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the pooled vectors and labels of the distinct labelled texts, sorted by text hash."""
    labels_by_id = labels.dropna(subset=["doc_id", "quality"]).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    sampled_labels = labels_by_id.agg(
        F.min(F.col("quality").cast("boolean")).cast("int").alias("quality")
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    vectors_bc = broadcast_model(docs.sparkSession, vectors)

    def pool_vectors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            yield batch.drop_columns("text").append_column(
                "x", matrix_to_list_array(vectors_bc.value.pooled(batch["text"]))
            )

    texts = limit_arrow_batch_size(
        texts.select("doc_id", text_hash(), "quality", "text")
    )
    pooled = texts.mapInArrow(
        pool_vectors, "doc_id BIGINT, text_hash BIGINT, quality INT, x ARRAY<FLOAT>"
    )
    example_per_id = pooled.groupBy("doc_id").agg(
        F.min(F.struct("text_hash", "quality", "x")).alias("example")
    )
    examples = (
        example_per_id.select("example.*")
        .dropDuplicates(["text_hash", "quality"])
        .toArrow()
    )
    examples = examples.sort_by([("text_hash", "ascending"), ("quality", "ascending")])
    return (
        as_matrix(examples["x"], vectors.pooled_width),
        examples["quality"].to_numpy(),
    )
