"""Smoothed trend curves with 95% confidence bands.

Spark aggregates the observations into a fixed number of sufficient statistics. Only those are collected to the
driver, which solves the small linear systems.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stargauge.functions.numeric import add_up, array_literal, is_finite
from stargauge.operators.materialize import materialize_with
from stargauge.operators.ordering import slice_by_range, quantiles, running_totals
from stargauge.operators.splines import fit_spline
from stargauge.sources.tables import create_local_dataframe

# Half-width of a 95% confidence band, in standard errors.
CONFIDENCE_Z_SCORE = 1.96

_CURVE_SCHEMA = "point INT, x DOUBLE, fit DOUBLE, se DOUBLE, lo DOUBLE, hi DOUBLE"


def local_trend(
    df: DataFrame, x: str, y: str, span: float = 0.75, points: int = 80
) -> DataFrame:
    """Fit a local quadratic regression (LOESS) on an evenly spaced grid and return ``point, x, fit, se, lo, hi``.

    Each grid point uses the nearest ``span`` fraction of the observations, with tricube weights (Cleveland and
    Devlin, 1988). The fit is null if those observations have fewer than three distinct ``x`` values.
    """
    scatter = _ScatterData.of(df, x, y, points)
    sums = _local_sums(scatter, math.floor(span * scatter.n)) if scatter.n else []
    fits = {
        row["point"]: _LocalFit.solve(row) for row in sums if row["distinct_x"] >= 3
    }
    residual_dof = sum(fit.freedom for fit in fits.values())
    residual_std = (
        math.sqrt(sum(fit.squares for fit in fits.values()) / residual_dof)
        if residual_dof > 1e-6
        else 0.0
    )
    rows = [
        (
            _curve_row(
                point,
                grid_x,
                scatter.mean + fits[point].value,
                residual_std * fits[point].gain,
            )
            if point in fits
            else (point, grid_x, None, None, None, None)
        )
        for point, grid_x in enumerate(scatter.grid)
    ]
    return create_local_dataframe(df.sparkSession, rows, _CURVE_SCHEMA)


def spline_trend(
    df: DataFrame, x: str, y: str, knots: int = 10, points: int = 80
) -> DataFrame:
    """Fit a penalised natural cubic spline and evaluate it on an evenly spaced grid.

    Returns ``point, x, fit, se, lo, hi, penalty``. Knots are placed at quantiles of the distinct ``x`` values.
    The result is empty if there are fewer distinct values than knots.
    """
    schema = f"{_CURVE_SCHEMA}, penalty DOUBLE"
    scatter = _ScatterData.of(df, x, y, points)
    x_stats = quantiles(
        scatter.rows.select("x").distinct(), "x", np.linspace(0, 1, knots)
    ).first()
    if x_stats["n"] < knots:
        return create_local_dataframe(df.sparkSession, [], schema)

    spline = fit_spline(
        np.array(x_stats["quantiles"]),
        *_interval_sums(scatter.rows, x_stats["quantiles"]),
    )
    rows = []
    for point, grid_x in enumerate(scatter.grid):
        value, se = spline.at(grid_x)
        rows.append(
            (*_curve_row(point, grid_x, scatter.mean + value, se), spline.penalty)
        )
    return create_local_dataframe(df.sparkSession, rows, schema)


@dataclass(frozen=True)
class _ScatterData:
    """The ``n`` finite observations, with ``y`` centered on its ``mean``, and the evaluation grid."""

    rows: DataFrame
    n: int
    mean: float
    grid: list[float]

    @classmethod
    def of(cls, df: DataFrame, x: str, y: str, points: int) -> _ScatterData:
        xy_df = df.select(
            F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
        )
        xy_df = xy_df.where(is_finite(F.col("x")) & is_finite(F.col("y")))
        xy_df, stats = materialize_with(
            xy_df, n=F.count("*"), first=F.min("x"), last=F.max("x"), mean=F.avg("y")
        )
        if not stats["n"]:
            return cls(xy_df, 0, 0.0, [])
        grid = [
            stats["first"] + (stats["last"] - stats["first"]) * point / (points - 1)
            for point in range(points)
        ]
        return cls(
            xy_df.withColumn("y", F.col("y") - stats["mean"]),
            stats["n"],
            stats["mean"],
            grid,
        )


@dataclass(frozen=True)
class _LocalFit:
    """The weighted least squares fit at one grid point.

    ``value`` is the fitted value and ``gain`` is its standard error per unit of residual standard deviation.
    ``squares`` is the weighted residual sum of squares and ``freedom`` is the residual degrees of freedom.
    """

    value: float
    gain: float
    squares: float
    freedom: float

    @classmethod
    def solve(cls, sums: Row) -> _LocalFit:
        exponents = np.add.outer(np.arange(3), np.arange(3))
        gram = np.array(sums["powers"])[exponents]
        squared_gram = np.array(sums["squared_powers"])[exponents]
        scale = np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
        inverse = np.linalg.pinv(gram / scale, hermitian=True) / scale
        y_moments = np.array(sums["y_powers"])
        smoother = inverse @ sums["at"] ** np.arange(3)
        return cls(
            value=float(smoother @ y_moments),
            gain=math.sqrt(max(smoother @ squared_gram @ smoother, 0.0)),
            squares=max(sums["y_squares"] - y_moments @ inverse @ y_moments, 0.0),
            freedom=max(gram[0, 0] - np.trace(inverse @ squared_gram), 0.0),
        )


def _local_sums(scatter: _ScatterData, n_neighbours: int) -> list[Row]:
    """Collect the weighted power sums for each grid point.

    Powers are centered on the nearest observation, which keeps the normal equations well conditioned at grid
    points that fall in a gap in the data.
    """
    pairs = scatter.rows.select(
        "x", "y", F.posexplode(array_literal(scatter.grid)).alias("point", "at")
    )
    pairs = slice_by_range(
        pairs.withColumn("distance", F.expr("abs(x - at)")), ["point", "distance", "x"]
    )
    neighbourhoods = (
        running_totals(pairs, ["point"], ["distance", "x"], {"rank": F.lit(1)})
        .where(F.col("rank_before") < n_neighbours)
        .groupBy("point")
        .agg(
            F.max("distance").alias("radius"),
            F.min_by("x", "rank_before").alias("nearest"),
        )
    )
    # Safe to broadcast: one row per grid point, regardless of input size.
    weighted = (
        pairs.join(F.broadcast(neighbourhoods), "point")
        .where("distance < radius")
        .selectExpr(
            "*",
            "pow(1 - pow(distance / radius, 3), 3) AS w",
            "(x - nearest) / radius AS v",
        )
    )
    sums = weighted.groupBy("point").agg(
        F.count_distinct("x").alias("distinct_x"),
        F.expr("max((at - nearest) / radius) AS at"),
        F.expr(f"{_power_sums('w', 'v', 5)} AS powers"),
        F.expr(f"{_power_sums('w * w', 'v', 5)} AS squared_powers"),
        F.expr(f"{_power_sums('w * y', 'v', 3)} AS y_powers"),
        F.expr("sum(w * y * y) AS y_squares"),
    )
    return sums.collect()


def _interval_sums(
    df: DataFrame, knots: list[float]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the sufficient statistics for :func:`stargauge.operators.splines.fit_spline`."""
    edges = array_literal(knots)
    interval = F.col("interval")
    binned = df.withColumn(
        "interval", add_up((F.col("x") >= knot).cast("int") for knot in knots[1:-1])
    )
    binned = binned.withColumn(
        "s", (F.col("x") - edges[interval]) / (edges[interval + 1] - edges[interval])
    )
    sums = binned.groupBy("interval").agg(
        F.expr(_power_sums("1", "s", 7)),
        F.expr(_power_sums("y", "s", 4)),
        F.expr("sum(y * y)"),
    )
    powers = np.zeros((len(knots) - 1, 7))
    y_powers = np.zeros((len(knots) - 1, 4))
    y_squares = 0.0
    for index, interval_powers, interval_y_powers, interval_y_squares in sums.collect():
        powers[index], y_powers[index] = interval_powers, interval_y_powers
        y_squares += interval_y_squares
    return powers, y_powers, y_squares


def _power_sums(factor: str, base: str, count: int) -> str:
    """Build a SQL array of the sums of ``factor * base**k`` for ``k`` in ``range(count)``."""
    products = [" * ".join([factor, *[base] * exponent]) for exponent in range(count)]
    return f"array({', '.join(f'double(sum({product}))' for product in products)})"


def _curve_row(point: int, x: float, fit: float, se: float) -> tuple:
    return (
        point,
        x,
        fit,
        se,
        fit - CONFIDENCE_Z_SCORE * se,
        fit + CONFIDENCE_Z_SCORE * se,
    )
