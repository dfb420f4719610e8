"""Column expressions for parsing delimited lines, titles and genre lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

_INTEGER = r"\A *-?[0-9]+ *\z"
_DECIMAL = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"


def replace_delimiter(text: Column, old: str, new: str) -> Column:
    """Replace every literal ``old`` with ``new``, from left to right."""
    return F.replace(text, F.lit(old), F.lit(new))


def split_line(line: Column, sep: str) -> Column:
    """Split a line on every literal ``sep``, keeping empty fields.

    ``sep`` is first replaced with a newline: a single-character split needs no regex, and no line contains a newline.
    """
    return F.split(replace_delimiter(line, sep, "\n"), "\n")


def split_fixed(text: Column, sep: str, n_fields: int) -> Column:
    """Split into exactly ``n_fields`` fields, padding with empty strings. The last field keeps any extra ``sep``."""
    fields = F.split(text, re.escape(sep), n_fields)
    return F.slice(
        F.concat(fields, F.array_repeat(F.lit(""), n_fields - 1)), 1, n_fields
    )


def lenient_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null instead of raising for malformed values.

    Numbers must be plain ASCII decimals whose integer part fits in 64 bits, with optional surrounding spaces. This is
    stricter than a plain cast, which would accept ``NaN``, ``1e3`` and ``+4`` as ratings.
    """
    converted = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER), converted)
    if isinstance(data_type, FractionalType):
        integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
        return F.when(text.rlike(_DECIMAL) & integer_part.isNotNull(), converted)
    return converted


def release_year(title: Column) -> Column:
    """Extract the year from a title like ``Name (1995)``: the fifth-last to second-last characters, if all digits."""
    digits = F.substring(title, -5, 4)
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("int"))


def genre_list(genres: Column) -> Column:
    """Parse a ``|``-separated list into an array of distinct, trimmed, lower-case names; empty if there are none."""
    names = F.split(F.lower(F.coalesce(genres, F.lit(""))), r"\|")
    return F.array_distinct(
        F.array_remove(F.transform(names, lambda name: F.trim(name)), "")
    )
