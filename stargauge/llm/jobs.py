"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm import (
    clustering,
    embedding_dedup,
    exact_dedup,
    extraction,
    line_dedup,
    mixing,
    pieces,
    quality,
    resampling,
    simhash,
    token_store,
    toxicity,
    warc,
)
from stargauge.llm.frames import ascii_lower
from stargauge.llm.word_windows import HashedNgrams
from stargauge.session import output_folder
from stargauge.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
MERGE_DROPOUT = 0.1
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
TOXICITY_HOLDOUT = {"folds": 4, "fold": 2}
QUALITY_HOLDOUT = {"folds": 3, "fold": 1}
EXACT_DEDUP_OPTIONS = {"normalize": ascii_lower, "keep": "largest"}
NEAR_DEDUP_OPTIONS = {"shingle_words": 4, "max_distance": 4}
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(
    mixing.repeating_weights(*SOURCE_WEIGHTS), volume=1.5, max_epochs=2
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, which is excluded from training and used for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(
        ~is_held_out(**TOXICITY_HOLDOUT)
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files, then read the records back and resolve revisits."""
    archive_dir = output_folder(spark, output_dir, "archive_pages")
    warc.write_archives(
        warc.deduplicate(warc.capture_pages(read_table(spark, data_dir, "pages"))),
        archive_dir,
    )
    records = warc.resolve_revisits(warc.read_headers(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on weak labels from repetition within each site."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_main_text(pages, extraction.fit_on_sites(pages))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored = toxicity.with_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _select_predictions(
        scored, TOXICITY_THRESHOLD, is_held_out(**TOXICITY_HOLDOUT)
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(**QUALITY_HOLDOUT)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        quality.with_quality(docs, model), QUALITY_THRESHOLD, held_out
    )


def resample_documents(
    spark: SparkSession, data_dir: str, seed: int = 2024
) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark, then sample 10% of those with at least 20 words."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weights = resampling.importance_weights(
        docs, target, HashedNgrams(max_words=1, n_buckets=10_000)
    )
    return resampling.sample_by_weight(
        weights, share=0.1, min_words=20, seed=seed
    ).drop("n_words")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=16, three iterations) on the 64-dimensional embeddings and report distances and inertia."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clusters = clustering.cluster_embeddings(
        embeddings, width=64, k=16, rounds=3, scale=64, seed=1
    )
    return clusters.report().drop("n_candidates")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is marked as kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), **EXACT_DEDUP_OPTIONS
    ).drop("text_hash")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking four-word-shingle SimHashes within Hamming distance 4."""
    components = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), **NEAR_DEDUP_OPTIONS
    )
    return components.select("doc_id", "fingerprint", "component_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components, linking pairs with cosine similarity >= 0.98."""
    return embedding_dedup.find_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and report each document's line counts and cleaned-text digest."""
    cleaned = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10, min_length=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with source weights 5, 2 and 1 and at most two epochs per source."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def segment_documents(
    spark: SparkSession, data_dir: str, seed: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids with BPE dropout, and check that they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), MERGE_DROPOUT, seed
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write every document's token ids to an indexed binary store, read them back by key and return their checksums."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = output_folder(spark, output_dir, "store_token_ids")
    store = token_store.write_token_store(
        docs, store_dir, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    return store.fetch_all().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _select_predictions(
    scored: DataFrame, threshold: float, held_out: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
