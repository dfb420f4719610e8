"""Pipeline that turns raw documents into token ids for training: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables, and processes the
full output of the previous stage. All but the last return the columns of ``docs``. Every stage treats null text as
empty, passes extra columns through whatever their names, and returns an empty result for empty input. Very long texts
are not split, so a task needs a multiple of the text's size in memory: about 15x for toxicity, 12-20x for encoding,
and a small multiple for the other stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stargauge.llm import exact_dedup, jobs, mixing, pieces, simhash, toxicity
from stargauge.session import output_folder
from stargauge.sources.stages import StagedRun
from stargauge.sources.tables import read_table, table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a text-only model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep the row with the largest id, nulls last."""
    return exact_dedup.drop_exact_duplicates(docs, **jobs.EXACT_DEDUP_OPTIONS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates by SimHash fingerprint. Keep the row with the smallest id in each group, nulls last."""
    return simhash.drop_near_duplicates(docs, **jobs.NEAR_DEDUP_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Null counts as a source, and oversampled rows are repeated."""
    return mixing.mix_sources(docs, jobs.MIX_CONFIG)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode rows as SentencePiece ids, with different merge dropout for each repeat, and verify the round trip."""
    return pieces.encode_pieces(
        docs, jobs.resolve_tokenizer_path(jobs.PIECE_MODEL), jobs.MERGE_DROPOUT
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to a Parquet table named after its stage and read back.

    A rerun with the same ``output_dir`` skips completed stages, unless the input files or the settings have
    changed. Partial output from an interrupted stage is never read.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    staged_run = StagedRun(
        spark,
        output_folder(spark, output_dir, "corpus_pipeline"),
        input_paths,
        **_get_settings(),
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        (docs,) = staged_run.stage([name], lambda: {name: stage(spark, docs, sf_dir)})
    return docs


def _get_settings() -> dict[str, object]:
    return {
        "stages": [name for name, _ in STAGES],
        "toxicity": [jobs.TOXICITY_THRESHOLD, jobs.TOXICITY_HOLDOUT],
        "exact_copies": jobs.EXACT_DEDUP_OPTIONS
        | {"normalize": jobs.EXACT_DEDUP_OPTIONS["normalize"].__name__},
        "near_copies": jobs.NEAR_DEDUP_OPTIONS,
        "mix": vars(jobs.MIX_CONFIG) | {"weights": jobs.SOURCE_WEIGHTS},
        "pieces": [jobs.PIECE_MODEL, jobs.MERGE_DROPOUT],
    }
