"""Exact, reproducible stratified sampling."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numeric import add_up
from stargauge.operators.copies import COPIES, count_duplicates, expand_with_random_keys
from stargauge.operators.materialize import materialize
from stargauge.operators.ordering import quantiles

# Strata are the bands between these quantiles of the label.
BAND_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

_FEW_LABELS = 1000
_RANDOM_KEY_BITS = 62
_RANDOM_KEY_RANGE = 2**_RANDOM_KEY_BITS
_BUCKETS = 2**14


def flag_stratified_sample(
    df: DataFrame,
    label_col: str = "rating",
    p: float = 0.1,
    seed: int = 1,
    flag: str = "is_holdout",
) -> DataFrame:
    """Sample a fraction ``p`` of each quartile band of ``label_col``, adding ``band`` and the ``flag`` column.

    Sample sizes are rounded up. Each row gets a pseudo-random key, and the lowest keys in each band are selected.
    Only the cutoff key is searched for, so the rows are never sorted. Rows with a null label are dropped.
    """
    if not 0 < p < 1:
        raise ValueError(f"p must lie between 0 and 1, not {p}.")
    row_counts, max_copies = count_duplicates(df.where(F.col(label_col).isNotNull()))
    band, sizes = _compute_bands(row_counts, label_col)
    keyed_df = expand_with_random_keys(
        row_counts, max_copies, df.columns, seed, "_ticket"
    ).withColumns(
        {
            "band": band,
            "_ticket": F.shiftrightunsigned("_ticket", 64 - _RANDOM_KEY_BITS),
        }
    )
    cutoffs = _find_sampling_cutoffs(keyed_df, sizes, p)
    return keyed_df.withColumn(
        flag, F.expr(f"_ticket < {_band_lookup_sql(cutoffs)}")
    ).drop("_ticket")


def split_by_flag(df: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """Split into ``(unflagged, flagged)`` rows. The ``flag`` column must not contain nulls."""
    return df.where(~F.col(flag)), df.where(F.col(flag))


def _compute_bands(
    row_counts: DataFrame, label_col: str
) -> tuple[Column, dict[int, int]]:
    """Return the band index expression (the number of inner breaks below the label) and the size of each band.

    Counts for low-cardinality labels, such as star ratings, are collected to the driver. For other labels, the
    same result is computed in Spark.
    """
    label_counts = row_counts.groupBy(label_col).agg(F.sum(COPIES).alias(COPIES))
    counts = label_counts.orderBy(label_col).take(_FEW_LABELS + 1)
    if len(counts) <= _FEW_LABELS:
        inner_breaks = sorted(set(_quantile_breaks(counts)))[1:-1]
        sizes = Counter()
        for value, n in counts:
            sizes[bisect_left(inner_breaks, value)] += n
        return _band_index(label_col, inner_breaks), sizes
    label_counts = materialize(label_counts)
    breaks = quantiles(label_counts, label_col, BAND_QUANTILES, weight=COPIES).first()[
        "quantiles"
    ]
    band = _band_index(label_col, sorted(set(breaks))[1:-1])
    return band, dict(
        label_counts.select(band.alias("band"), COPIES)
        .groupBy("band")
        .agg(F.sum(COPIES))
        .collect()
    )


def _band_index(label_col: str, inner_breaks: Sequence[float]) -> Column:
    return add_up((F.col(label_col) > value).cast("int") for value in inner_breaks)


def _quantile_breaks(counts: Sequence[tuple[float, int]]) -> Iterator[float]:
    """Yield the interpolated ``BAND_QUANTILES`` from sorted ``(label, count)`` pairs."""
    cumulative_counts = list(accumulate(n for _, n in counts))
    for probability in BAND_QUANTILES if counts else ():
        rank = probability * (cumulative_counts[-1] - 1)
        lower, upper = (
            float(counts[bisect_right(cumulative_counts, i)][0])
            for i in (math.floor(rank), math.ceil(rank))
        )
        yield lower + (rank - math.floor(rank)) * (upper - lower)


def _find_sampling_cutoffs(
    df: DataFrame, sizes: Mapping[int, int], p: float
) -> dict[int, int]:
    """Find a cutoff for each band with exactly the target number of random keys below it.

    Each pass builds an equal-width histogram over a key range, then narrows the range to the bucket where the
    target is reached. Keys are uniform, so the initial range is tight and two passes almost always suffice.
    """
    target_counts = {
        band: math.ceil(size * Fraction(str(p))) for band, size in sizes.items()
    }
    ranges = {band: _likely_range(size, p) for band, size in sizes.items()}
    cutoffs: dict[int, int] = {}
    while ranges:
        histograms = _count_in_buckets(df, ranges)
        ranges = {}
        for band, buckets in histograms.items():
            cumulative_count = 0
            for low, high, count in sorted(buckets):
                cumulative_count += count
                if cumulative_count >= target_counts[band]:
                    break
            if cumulative_count == target_counts[band]:
                cutoffs[band] = high
            elif high - low > 1:
                ranges[band] = (low, high)
            else:
                raise RuntimeError(
                    "Two rows drew the very ticket that ends the sample; use another seed."
                )
    return cutoffs


def _likely_range(size: int, p: float) -> tuple[int, int]:
    margin = 4 * math.sqrt(p * (1 - p) / size)
    return int(max(0.0, p - margin) * _RANDOM_KEY_RANGE), int(
        min(1.0, p + margin) * _RANDOM_KEY_RANGE
    )


def _count_in_buckets(
    df: DataFrame, ranges: Mapping[int, tuple[int, int]]
) -> dict[int, list[tuple[int, int, int]]]:
    """Return ``(low, high, count)`` for each band's non-empty buckets, including underflow and overflow buckets."""
    starts = {band: low for band, (low, _) in ranges.items()}
    widths = {band: -((low - high) // _BUCKETS) for band, (low, high) in ranges.items()}
    offset = f"(_ticket - {_band_lookup_sql(starts)})"
    bucket = F.expr(
        f"if({offset} < 0, -1, least({offset} div {_band_lookup_sql(widths)}, {_BUCKETS}))"
    )
    bucket_counts = (
        df.where(F.col("band").isin(*ranges)).groupBy("band", bucket).count()
    )

    histograms = defaultdict(list)
    for band, index, count in bucket_counts.collect():
        low = 0 if index < 0 else starts[band] + index * widths[band]
        high = (
            _RANDOM_KEY_RANGE
            if index == _BUCKETS
            else starts[band] + (index + 1) * widths[band]
        )
        histograms[band].append((low, high, count))
    return histograms


def _band_lookup_sql(values: Mapping[int, int]) -> str:
    """Build a SQL expression that looks up the row's band in ``values``."""
    bands = range(len(BAND_QUANTILES) - 1)
    return f"array({', '.join(f'{values.get(band, 1)}L' for band in bands)})[band]"
