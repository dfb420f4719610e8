"""Data-dependent cross-polytope LSH bucketing that keeps bucket sizes from growing with the dataset.

Embeddings tend to share a direction, which would skew them into a few buckets. Each group of unit vectors is therefore
centred on its mean before hashing, and the number of buckets scales with the group's size. A bucket that is still
oversized is rehashed as a new group, with its own mean and new rotations.

After centring, the angle between two neighbours is wider the closer they are to the mean, so the number of hash tables
is chosen per vector from its distance to the mean. No number of tables is enough for the *innermost* vectors. They get
a dedicated bucket that every vector within range probes, so all their matches are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import Batches, as_matrix, mix64
from stargauge.llm.cross_polytope import CrossPolytopeLSH
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import materialize_with, spool

BUCKET_KEY = ("label", "width", "code")
# A direction is a unit vector scaled by this factor and rounded. Integer sums do not depend on partitioning.
DIRECTION_SCALE = 2**15 - 1
COMPONENTS_PER_BATCH = 1 << 17

# Hash bits added when a group doubles in size. One is not enough, as a bit cuts random collisions by less than half.
_BITS_PER_DOUBLING = 1.5
_SPARE_BITS, _LEAST_BITS = 2, 14
# A vector is innermost if its distance to the mean is at most this multiple of the maximum match distance.
_INNERMOST = 1.35
# Buckets that are still oversized after this many rounds are compared without further splitting.
_HASH_ROUNDS = 3
# The sine of a vector's maximum angle to a match is rounded up to a multiple of this step.
_SINE_STEP = 1 / 32


def bucket_entries(
    nodes: DataFrame, threshold: float, lsh: CrossPolytopeLSH, max_rows: int
) -> DataFrame:
    """Return a row per ``node`` and non-singleton bucket, with ``is_home`` and the bucket's ``n`` and ``homes`` counts.

    ``nodes`` must have ``label``, ``width`` and ``direction`` columns. Two nodes are a candidate pair if they share a
    :data:`BUCKET_KEY` that is the home (primary) bucket of at least one. A bucket is oversized if it yields more than
    ``max_rows`` squared comparisons. The lowest bit of ``code`` is always zero.
    """
    members = nodes.withColumns({"code": F.lit(0).cast("long"), "is_home": F.lit(True)})
    results = []
    schema = members.select(
        "node", *BUCKET_KEY, "is_home", F.lit(True).alias("is_innermost")
    ).schema
    for depth in range(_HASH_ROUNDS):
        with_mean = attach(
            members.select("node", *BUCKET_KEY, "is_home", "direction"),
            _compute_bucket_means(members),
        )
        entries = spool(
            with_mean.mapInArrow(_BucketRehasher(lsh, threshold, depth).entries, schema)
        )
        sizes = entries.groupBy(*BUCKET_KEY).agg(
            F.count("*").alias("n"), F.count_if("is_home").alias("homes")
        )
        sized = attach(
            entries, Lookup.computed(sizes.where("n > 1 AND homes > 0"), *BUCKET_KEY)
        ).where("n IS NOT NULL")
        needs_rehash = F.expr(
            f"homes > {max_rows**2} / n AND NOT is_innermost"
        ) & F.lit(depth + 1 < _HASH_ROUNDS)
        sized, metrics = materialize_with(
            sized, spool, crowded=F.count_if(needs_rehash)
        )
        results.append(sized.where(~needs_rehash).drop("is_innermost"))
        if not metrics["crowded"]:
            break
        members = spool(
            sized.where(needs_rehash).join(nodes.select("node", "direction"), "node")
        )
    return reduce(DataFrame.union, results)


def _compute_bucket_means(members: DataFrame) -> Lookup:
    """Compute the count (``homes``) and ``mean`` of each bucket's home vectors, using map-side aggregation."""
    components = members.where("is_home").select(
        *BUCKET_KEY, F.posexplode("direction").alias("axis", "x")
    )
    sums = components.groupBy(*BUCKET_KEY, "axis").agg(
        F.sum("x").alias("x"), F.count("*").alias("n")
    )
    mean = F.sort_array(F.collect_list(F.struct("axis", F.expr("float(x / n) AS x"))))[
        "x"
    ]
    return Lookup.computed(
        sums.groupBy(*BUCKET_KEY).agg(F.max("n").alias("homes"), mean.alias("mean")),
        *BUCKET_KEY,
    )


@dataclass(frozen=True)
class _BucketRehasher:
    """Executor-side step that rehashes bucket members into finer buckets."""

    hashing: CrossPolytopeLSH
    threshold: float
    depth: int
    _tables: dict[tuple[int, int, int], int] = field(default_factory=dict)

    def entries(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_bits = np.ceil(
                _SPARE_BITS + _BITS_PER_DOUBLING * np.log2(batch["homes"].to_numpy())
            ).astype(np.int64)
            shapes = np.column_stack(
                [batch["width"].to_numpy(), np.maximum(row_bits, _LEAST_BITS)]
            )
            for width, bits in np.unique(shapes, axis=0).tolist():
                group = batch.filter((shapes == (width, bits)).all(axis=1))
                step = COMPONENTS_PER_BATCH // width + 1
                for start in range(0, len(group), step):
                    yield from self._entries_of(
                        group[start : start + step], width, bits
                    )

    def _entries_of(
        self, members: pa.RecordBatch, width: int, bits: int
    ) -> Iterator[pa.RecordBatch]:
        centred = (
            as_matrix(members["direction"], width) - as_matrix(members["mean"], width)
        ) / DIRECTION_SCALE
        distance = np.linalg.norm(centred, axis=1)
        is_home = members["is_home"].to_numpy(zero_copy_only=False)
        # The second term allows for the quantization error of both directions.
        max_match_distance = (
            math.sqrt(max(2 - 2 * self.threshold, 0))
            + math.sqrt(width) / DIRECTION_SCALE
        )
        is_innermost, is_in_range = (
            distance <= (_INNERMOST + margin) * max_match_distance for margin in (0, 1)
        )

        def build_batch(
            rows: np.ndarray, table: int, codes: np.ndarray | int, home_mask: np.ndarray
        ) -> pa.RecordBatch:
            code = (
                mix64(
                    mix64(members["code"].to_numpy()[rows], table).view(np.int64)
                    ^ codes
                ).view(np.int64)
                & -2
            )
            columns = {
                name: members[name].take(rows) for name in ("node", "label", "width")
            }
            flags = {
                "is_home": home_mask,
                "is_innermost": np.full(len(rows), table < 0),
            }
            return pa.record_batch(columns | {"code": code} | flags)

        # Innermost probes only need comparing with the remaining home vectors, so they get a second bucket.
        for table, homes, probes in (-1, is_home, is_in_range), (
            -2,
            ~is_home,
            is_in_range & is_home & ~is_innermost,
        ):
            rows = np.flatnonzero(homes & is_innermost | probes)
            yield build_batch(rows, table, 0, (homes & is_innermost)[rows])

        outer_rows = np.flatnonzero(~is_innermost)
        steps, inverse = np.unique(
            np.ceil(max_match_distance / distance[outer_rows] / _SINE_STEP),
            return_inverse=True,
        )
        n_tables = np.array(
            [self._tables_needed(width, bits, int(step)) for step in steps], np.int64
        )[inverse]
        for table in range(n_tables.max(initial=0)):
            rows = outer_rows[n_tables > table]
            codes = self.hashing.table_codes(
                centred[rows], bits, _HASH_ROUNDS * table + self.depth
            )
            home_mask = is_home[rows, None] & (np.arange(codes.shape[1]) == 0)
            yield build_batch(
                np.repeat(rows, codes.shape[1]), table, codes.ravel(), home_mask.ravel()
            )

    def _tables_needed(self, width: int, bits: int, step: int) -> int:
        if (width, bits, step) not in self._tables:
            cosine = math.sqrt(1 - (step * _SINE_STEP) ** 2)
            self._tables[width, bits, step] = self.hashing.tables_needed(
                width, bits, cosine, mutual=self.depth == 0
            )
        return self._tables[width, bits, step]
