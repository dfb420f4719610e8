"""Arithmetic on ratings, rates and errors."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid star ratings.
WHOLE_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
HALF_STARS = (0.5, 1.5, 2.5, 3.5, 4.5)


def star_kind(rating: Column) -> Column:
    """Classify a valid star rating as ``whole`` or ``half``, and any other value as ``other``."""
    return (
        F.when(rating.isin(*WHOLE_STARS), "whole")
        .when(rating.isin(*HALF_STARS), "half")
        .otherwise("other")
    )


def nearest_half_star(value: Column) -> Column:
    """Round to the nearest multiple of 0.5, with ties rounding up."""
    return F.floor(value * 2 + 0.5) / 2


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return (value > float("-inf")) & (value < float("inf"))


def annual_rate(count: Column, start_year: Column, end_year: int) -> Column:
    """Return ``count`` per year between ``start_year`` and ``end_year``, or null if the years are equal."""
    return F.try_divide(count, end_year - start_year)


def squared_error(label: Column, prediction: Column) -> Column:
    """Return the square of ``label - prediction``."""
    error = label - prediction
    return error * error


def root_mean(total: Column, count: Column) -> Column:
    """Return the square root of ``total / count``, or null if ``count`` is zero."""
    return F.sqrt(F.try_divide(total, count))


def add_up(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise. The result is null if any value is null, and zero if there are no columns."""
    columns = list(columns)
    return reduce(operator.add, columns) if columns else F.lit(0)


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def double_literal(value: float | None) -> Column:
    """Create a literal of type double, even for a null value."""
    return F.lit(value).cast("double")


def array_literal(numbers: Iterable[float], element_type: str = "double") -> Column:
    """Create an array literal. Unlike ``lit``, this takes a single JVM call regardless of length."""
    return F.expr(
        f"array({', '.join(f'{element_type}({str(number)!r})' for number in numbers)})"
    )
