"""Schemas and batch and streaming readers for a rating service's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_SCHEMA = "item_id BIGINT, title STRING, genres STRING"
LINE_SCHEMA = "line_no BIGINT, line STRING"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "probe_ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_feed": f"event_id BIGINT, {RATING_SCHEMA}, logged_at TIMESTAMP_NTZ",
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT, ts BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table: a Parquet file or directory named ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob_pattern(data_dir: str, name: str) -> str:
    """Return the table path as a glob pattern, since a streaming source accepts a single file only in that form."""
    return table_path(data_dir, f"{{{name}}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Stream a table's existing and new files, splitting any backlog into micro-batches by ``batch_bytes``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(table_glob_pattern(data_dir, name))


def with_delivery_metadata(df: DataFrame) -> DataFrame:
    """Add a ``delivery`` struct with the source file's modification time and path, decoded to match file listings."""
    path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    ).alias("path")
    return df.withColumn("delivery", F.struct("_metadata.file_modification_time", path))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_results(
    tables: Mapping[str, DataFrame], path: str, format: str = "parquet"
) -> None:
    """Export each result to its own unversioned directory for other tools. Fails if the directory already exists."""
    options = {"header": "true", "escape": '"'} if format == "csv" else {}
    for name, df in tables.items():
        df.write.format(format).options(**options).save(f"{path}/{name}")
