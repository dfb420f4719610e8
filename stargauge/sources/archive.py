"""Readers for raw rating archives: headerless, unquoted text files delimited by ``::``.

Lines are read as text and split here because the CSV reader would merge fields when a title starts with a quote,
and cannot report why a line is malformed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.functions.text import lenient_cast, split_fixed, split_line
from stargauge.sources.tables import MOVIE_SCHEMA, RATING_COLUMNS, RATING_SCHEMA

SEPARATOR = "::"
MOVIE_COLUMNS = ("item_id", "title", "genres")


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read a text file, directory or glob, optionally compressed, into ``file`` and ``line`` columns."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema("line STRING")
        .text(path)
        .select(F.col("_metadata.file_path").alias("file"), "line")
    )


def apply_schema(df: DataFrame, fields: Column, schema: str) -> DataFrame:
    """Add the columns of ``schema`` by casting the string array ``fields`` by position. Invalid values become null."""
    typed_columns = {
        column.name: lenient_cast(F.get("_fields", position), column.dataType)
        for position, column in enumerate(StructType.fromDDL(schema))
    }
    # Using explode evaluates the array once per row. A plain column would be inlined into every downstream filter.
    return (
        df.select("*", F.explode(F.array(fields)).alias("_fields"))
        .withColumns(typed_columns)
        .drop("_fields")
    )


def parse_ratings(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Parse each ``line``, adding ``user_id, item_id, rating, ts`` and a ``status``.

    The status is ``bad_shape`` if the field count is not four, ``bad_value`` if a field is not a valid number,
    and ``ok`` otherwise.
    """
    tokenized = lines.select(
        "*", F.explode(F.array(split_line(F.col("line"), sep))).alias("_split")
    )
    has_valid_length = F.size("_split") == len(RATING_COLUMNS)
    has_valid_values = reduce(
        and_, [F.col(name).isNotNull() for name in RATING_COLUMNS]
    )
    status = (
        F.when(has_valid_values, "ok")
        .when(has_valid_length, "bad_value")
        .otherwise("bad_shape")
    )
    parsed = apply_schema(
        tokenized, F.when(has_valid_length, F.col("_split")), RATING_SCHEMA
    )
    return parsed.withColumn("status", status).drop("_split")


def parse_movies(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Add ``item_id, title, genres`` and a ``status``, ``ok`` or ``bad_id``, to each ``line``."""
    parsed = apply_schema(
        lines, split_fixed(F.col("line"), sep, len(MOVIE_COLUMNS)), MOVIE_SCHEMA
    )
    return parsed.withColumn(
        "status", F.when(F.col("item_id").isNotNull(), "ok").otherwise("bad_id")
    )


def select_valid_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from the rows that parsed successfully."""
    return parsed.where(F.col("status") == "ok").select(*columns)


def select_rejected_rows(parsed: DataFrame, origin_column: str) -> DataFrame:
    """Return the malformed lines with the column that identifies their source and the rejection ``reason``."""
    return parsed.where(F.col("status") != "ok").select(
        origin_column, "line", F.col("status").alias("reason")
    )


def read_ratings(spark: SparkSession, path: str, sep: str = SEPARATOR) -> DataFrame:
    """Read ``user_id, item_id, rating, ts`` from a ratings file, dropping malformed lines."""
    return select_valid_rows(
        parse_ratings(read_lines(spark, path), sep), *RATING_COLUMNS
    )


def read_items(spark: SparkSession, path: str, sep: str = SEPARATOR) -> DataFrame:
    """``item_id, title, genres`` of the well-formed lines of a catalogue file."""
    return select_valid_rows(parse_movies(read_lines(spark, path), sep), *MOVIE_COLUMNS)
