"""Importance resampling towards a target distribution, after Xie et al., "Data Selection for Language Models" (2023).

The corpus and target are each modelled as a bag of :mod:`hashed n-grams <stargauge.llm.word_windows>`. A document's
weight is its log-likelihood ratio under the two models. Gumbel top-k sampling then selects documents without
replacement, in proportion to that ratio. Logarithms are stored as fixed-point thousandths, so sums are exact.

Texts are read and tokenized once. Only their histograms are materialized, and only ids and scores are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import Batches, lengths_to_offsets, to_utf8_bytes
from stargauge.llm.frames import limit_arrow_batch_size, valid_text
from stargauge.llm.side_tables import LOCATION_KEY, LateMaterializedRows
from stargauge.llm.word_windows import HashedNgrams
from stargauge.operators.materialize import materialize_with, spool
from stargauge.operators.ordering import with_position

# Log ratios, weights and scores are natural logarithms, scaled by this factor and stored as integers.
_FIXED_POINT_SCALE = 1000
_HISTOGRAM_COLUMNS = ("n_used", "buckets", "counts")


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    min_words: int = 0,
    seed: int = 0,
    featurizer: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Sample ``docs`` by their :func:`importance_weights` using :func:`sample_by_weight`, preserving all columns.

    Parquet-backed texts are scanned a second time instead of being shuffled.
    """
    deferred_docs = LateMaterializedRows(docs, F.col("doc_id").cast("long"), "text")
    weights = spool(_with_weights(deferred_docs.notes, target, featurizer))
    sampled = _sample_gumbel_top_k(weights, share, min_words, seed).where(
        "rank IS NOT NULL"
    )
    return deferred_docs.attached_to(
        sampled.select(*LOCATION_KEY, "rank"), weights
    ).select("row.*")


def importance_weights(
    docs: DataFrame, target: DataFrame, featurizer: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return ``doc_id, n_words, n_features, weight`` for each row of ``docs``. ``target`` only needs ``text``.

    A bucket's log ratio is the log of its relative frequency in the target over that in the corpus, both with
    add-one smoothing. A document's weight is the sum of the log ratios of all its feature occurrences.

    Only A to Z are lowercased, non-ASCII characters are word characters, and invalid UTF-8 bytes are replaced with
    U+FFFD. Null text has no features and zero weight. Peak memory for a very long text is about three times its size.
    Duplicate rows and rows with null ids are all counted. An empty target is treated as the uniform distribution,
    extra columns are ignored, and empty input returns no rows.
    """
    return _with_weights(
        docs.select(F.col("doc_id").cast("long"), "text"), target, featurizer
    )


def sample_by_weight(
    weights: DataFrame, share: float, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` to :func:`importance_weights` output, and a 1-based ``rank`` for sampled rows.

    Samples the top ``share`` by score of the documents with at least ``min_words``, rounding the count down. The noise
    depends only on ``seed`` and the id. Ties are broken by ascending id, nulls last. Duplicate rows get the same score
    and consecutive ranks. Ranking uses a range-partitioned sort, so each task processes only its own range.
    """
    return _sample_gumbel_top_k(
        weights.select("doc_id", "n_words", "n_features", "weight"),
        share,
        min_words,
        seed,
    )


def bucket_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's smoothed target-to-corpus log ratio in fixed point, rounded down."""
    n_target, n_corpus = (
        float(counts.sum() + len(counts)) for counts in (target_counts, corpus_counts)
    )
    ratios = (target_counts + 1.0) * n_corpus / ((corpus_counts + 1.0) * n_target)
    # Use math.log because the last bit of NumPy's logarithm varies across CPUs.
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios.tolist()],
        np.int64,
    )


def _sample_gumbel_top_k(
    weights: DataFrame, share: float, min_words: int, seed: int
) -> DataFrame:
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1.")
    is_eligible = F.col("n_words") >= min_words
    scored = weights.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    scored, metrics = materialize_with(scored, spool, eligible=F.count_if(is_eligible))
    sample_size = math.floor(Fraction(str(share)) * metrics["eligible"])

    sort_keys = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features"]
    ranked = with_position(scored.where(is_eligible), sort_keys, "rank")
    top_k_ranked = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return top_k_ranked.unionByName(
        scored.where(~is_eligible), allowMissingColumns=True
    )


def _with_weights(
    texts: DataFrame, target: DataFrame, featurizer: HashedNgrams
) -> DataFrame:
    """Replace the ``text`` column with ``n_words, n_features, weight``."""
    histograms = spool(_with_histograms(texts, featurizer))
    target_histograms = _with_histograms(target.select("text"), featurizer)
    log_ratios = bucket_log_ratios(
        _sum_histograms(target_histograms, featurizer.n_buckets),
        _sum_histograms(histograms, featurizer.n_buckets),
    )
    schema = (
        histograms.drop(*_HISTOGRAM_COLUMNS)
        .schema.add("n_features", "long")
        .add("weight", "long")
    )

    def compute_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (buckets, counts), offsets = _unpack_histograms(batch), lengths_to_offsets(
                batch["n_used"].to_numpy()
            )
            sums = [
                np.diff(lengths_to_offsets(values)[offsets])
                for values in (counts, counts * log_ratios[buckets])
            ]
            yield pa.record_batch(
                [*batch.drop_columns(list(_HISTOGRAM_COLUMNS)).columns, *sums],
                schema.names,
            )

    return histograms.mapInArrow(compute_weights, schema)


def _with_histograms(texts: DataFrame, featurizer: HashedNgrams) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and the :data:`_HISTOGRAM_COLUMNS`."""
    schema = texts.drop("text").schema.add("n_words", "long").add("n_used", "long")
    schema = schema.add("buckets", "binary").add("counts", "binary").toNullable()

    def compute_histograms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n_words, buckets, counts = zip(
                *map(featurizer.histogram, to_utf8_bytes(batch["text"]))
            )
            histogram = (
                list(map(len, buckets)),
                list(map(_pack_integers, buckets)),
                list(map(_pack_integers, counts)),
            )
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, n_words, *histogram], schema.names
            )

    return limit_arrow_batch_size(texts.withColumn("text", valid_text())).mapInArrow(
        compute_histograms, schema
    )


def _pack_integers(values: np.ndarray) -> bytes:
    """Serialize integers as the narrowest unsigned type that fits: usually two bytes per bucket and one per count."""
    return values.astype(
        f"<u{np.min_scalar_type(values.max(initial=0)).itemsize}"
    ).tobytes()


def _unpack_histograms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Deserialize a batch of histograms, yielding the concatenated buckets and then the concatenated counts."""
    lengths = batch["n_used"].to_pylist()
    for name in ("buckets", "counts"):
        arrays = [
            np.frombuffer(row, f"<u{len(row) // n}")
            for row, n in zip(batch[name].to_pylist(), lengths)
            if n
        ]
        yield np.concatenate([np.zeros(0, np.int64), *arrays], dtype=np.int64)


def _sum_histograms(histograms: DataFrame, n_buckets: int) -> np.ndarray:
    """Sum all histograms. Map-side aggregation means even a frequent word shuffles only one row per task."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in batches:
            np.add.at(totals, *_unpack_histograms(batch))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_sums = histograms.select(*_HISTOGRAM_COLUMNS).mapInArrow(
        sum_partition, "bucket BIGINT, n BIGINT"
    )
    bucket_counts = partial_sums.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat(
            F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        ),
        256,
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))
