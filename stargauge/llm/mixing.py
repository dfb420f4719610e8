"""Mix data sources according to target weights and distribute the result across shuffled shards.

Each source's documents are put in a seeded random order, repeated for multiple epochs if the target exceeds the source
size, and truncated at the target. This sequence is split into blocks of equal word count, and each document belongs
to the block containing its midpoint. A :mod:`splitting tree <stargauge.llm.splitting_tree>` assigns blocks to shards,
and each shard shuffles its own documents. Planning uses only ids and sizes; the texts are moved in the final step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.arrays import Batches
from stargauge.llm.frames import text_hash, text_or_empty
from stargauge.llm.side_tables import LOCATION_KEY, LateMaterializedRows
from stargauge.llm.splitting_tree import MAX_BLOCKS, SplittingTree
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import spool
from stargauge.operators.ordering import slice_by_range, running_totals
from stargauge.session import shuffle_partitions
from stargauge.sources.tables import create_local_dataframe

Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps sources to weights, or is a function that builds this mapping from all sources, sorted by code
    point with null last. Sources without a weight are excluded. The total budget is ``volume`` times the corpus word
    count, and each source is capped at ``max_epochs`` times its own word count. ``n_shards`` defaults to the number
    of shuffle partitions.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 4.0
    n_shards: int | None = None
    block_words: int = 4096
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, float]:
        """Return the target word count per source. Any share above a source's cap is redistributed by weight."""
        raw_weights = (
            self.weights(list(sizes)) if callable(self.weights) else self.weights
        )
        if min([self.volume, self.max_epochs, *raw_weights.values()]) < 0:
            raise ValueError("Weights, volume and max_epochs cannot be negative.")
        weights = {
            source: Fraction(raw_weights[source])
            for source in sizes
            if raw_weights.get(source)
        }
        words_left = Fraction(self.volume) * sum(sizes.values())
        weight_left = sum(weights.values())
        targets = dict.fromkeys(sizes, 0.0)
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            target = min(
                words_left * weights[source] / weight_left,
                Fraction(self.max_epochs) * sizes[source],
            )
            targets[source], words_left, weight_left = (
                float(target),
                words_left - target,
                weight_left - weights[source],
            )
        return targets


def repeating_weights(*weights: float) -> Weights:
    """Return a function that assigns these weights to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def word_count() -> Column:
    """Return a ``size`` column counting the words in each text, delimited by ASCII whitespace."""
    return (
        F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan: ``doc_id, size, source_size, target, taken, source, shards`` for each input row.

    ``taken`` is the number of words a document contributes, including repeats, and ``shards`` lists their destinations.
    Documents are sampled whole, so a source misses its target by at most half a document. The plan depends only on
    the rows and the config, not on row order or partitioning. One total per source is collected to the driver.

    A null source is treated as a regular source. A null text has no words, and documents with no words are never
    sampled. Duplicate rows and rows with a null id count as separate documents. Counting the words in a very long text
    needs a few times its size in memory. Extra columns are ignored, and empty input returns no rows.
    """
    metadata = spool(docs.select(*_planning_columns(config)))
    sources, assignments = _assign_shards(metadata, config)
    shards = assignments.groupBy("row_id").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    plan = attach(metadata, sources).join(shards, "row_id", "left")
    return plan.withColumn("shards", F.coalesce("shards", F.array())).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("shards")).alias("taken"),
        "source",
        "shards",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix` with all their columns, once for each time they are sampled.

    Each shard is contained in a single partition, in its shuffled order. Texts read from Parquet files reach their
    shards in a single shuffle.
    """
    deferred_rows = LateMaterializedRows(docs, *_planning_columns(config))
    metadata = spool(deferred_rows.notes)
    assignments = _assign_shards(metadata, config)[1].select(
        *LOCATION_KEY, "shard", "position"
    )
    mixed = deferred_rows.attached_to(assignments, metadata).repartitionById(
        _n_shards(docs, config), "shard"
    )
    return mixed.sortWithinPartitions("shard", "position").select("row.*")


def _planning_columns(config: MixConfig) -> list[Column | str]:
    """Return the columns needed for planning. ``row_id`` distinguishes duplicates and is stable once materialized."""
    row_id = F.monotonically_increasing_id().alias("row_id")
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", text_hash()).alias("ticket")
    return [row_id, "doc_id", F.col("source").cast("string"), word_count(), sort_key]


def _n_shards(df: DataFrame, config: MixConfig) -> int:
    return config.n_shards or shuffle_partitions(df.sparkSession)


def _assign_shards(metadata: DataFrame, config: MixConfig) -> tuple[Lookup, DataFrame]:
    """Return a lookup of source sizes and targets, and the ``shard`` and ``position`` of each sampled copy of a row."""
    spark = metadata.sparkSession
    totals = metadata.groupBy("source").agg(F.sum("size")).collect()
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    targets = config.targets(sizes)
    offsets = np.cumsum([0, *sizes.values()]).tolist()
    source_rows = [
        (source, i, offsets[i], sizes[source], targets[source])
        for i, source in enumerate(sizes)
    ]
    schema = "source STRING, number INT, source_start BIGINT, source_size BIGINT, target DOUBLE"
    sources = Lookup.stored(
        create_local_dataframe(spark, source_rows, schema), "source"
    )

    block_words = max(
        config.block_words, math.ceil(2 * sum(targets.values()) / MAX_BLOCKS)
    )
    quotas = tuple(math.ceil(target / block_words) for target in targets.values())
    tree = SplittingTree(quotas, _n_shards(metadata, config), config.seed)
    # Force a sort-merge join: Spark would estimate the block table's size from the shard count and broadcast it.
    assignments = _assign_blocks(metadata, sources, block_words).join(
        _distribute_blocks(spark, tree).hint("merge"), ["number", "block"]
    )
    return sources, assignments.withColumn("position", F.xxhash64("ticket", "middle"))


def _assign_blocks(metadata: DataFrame, sources: Lookup, block_words: int) -> DataFrame:
    """Return a row with its ``block`` for each ``epoch`` in which a document's midpoint is below its source's target.

    A single running total over all sources is computed in range slices, so a large source does not cause skew.
    """
    sort_columns = ["number", "ticket", "row_id"]
    docs = attach(metadata.where("size > 0"), sources).drop("doc_id", "source")
    docs = running_totals(
        slice_by_range(docs, sort_columns), [], sort_columns, {"words": F.col("size")}
    )
    return (
        docs.withColumn(
            "epoch", F.explode(F.expr("sequence(0, floor(target / source_size))"))
        )
        .withColumn(
            "middle",
            F.expr("epoch * source_size + words_before - source_start + size / 2"),
        )
        .where("middle < target")
        .withColumn("block", F.floor(F.col("middle") / block_words))
    )


def _distribute_blocks(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    def list_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                source_ids, blocks = tree.blocks(shard)
                yield pa.record_batch(
                    {
                        "number": source_ids,
                        "block": blocks,
                        "shard": np.full(len(blocks), shard, np.int32),
                    }
                )

    return spark.range(tree.n_shards if tree.quotas else 0).mapInArrow(
        list_blocks, "number INT, block BIGINT, shard INT"
    )
