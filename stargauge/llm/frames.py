"""Column expressions, joins and broadcast helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.joins import null_safe_join
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import spool
from stargauge.operators.skew import SALT, find_salting
from stargauge.session import shuffle_partitions, with_settings

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, keeping the column name."""
    return F.coalesce(column, F.lit("")).alias(column)


def valid_text(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8, which Spark allows and Python rejects, with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def text_hash() -> Column:
    """Return the ``text_hash`` column of :data:`DOCUMENT_KEY`."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and preserve all other bytes, even in invalid UTF-8.

    ``lower`` is by far the fastest option, but is only correct for pure ASCII. Both it and ``translate`` replace
    invalid bytes with U+FFFD, so invalid UTF-8 is decoded as Latin-1, which maps every byte to a character.
    """

    def translate_case(column: Column) -> Column:
        return F.translate(column, ascii_uppercase, ascii_lowercase)

    bytewise = F.encode(
        translate_case(F.decode(text.cast("binary"), "ISO-8859-1")), "ISO-8859-1"
    ).cast("string")
    is_ascii = F.length(text) == F.octet_length(text)
    return (
        F.when(~F.is_valid_utf8(text), bytewise)
        .when(is_ascii, F.lower(text))
        .otherwise(translate_case(text))
    )


def pack_columns(df: DataFrame, name: str = "row") -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(df["*"]).alias(name)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Both the JVM and Python hold several off-heap copies of each batch. The caller's session is not modified.
    """
    has_limit = df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is not None
    return df if has_limit else with_settings(df, {_MAX_BATCH_BYTES_CONF: "6m"})


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe shuffle join, salting the hot keys of ``left``. Join keys must be unique in ``right``.

    The keys of ``left`` are scanned twice, so they should be materialized.
    """
    salting = find_salting(left, keys, shuffle_partitions(left.sparkSession))
    if not salting:
        return null_safe_join(left, right, keys, how)
    return null_safe_join(
        salting.salted(left), salting.replicated(right), [*keys, SALT], how
    ).drop(SALT)


def deduplicate_by_group(
    docs: DataFrame,
    results: DataFrame,
    group_cols: Sequence[str],
    join: Callable[[DataFrame, Lookup], DataFrame] = attach,
) -> DataFrame:
    """Return exactly one row of ``docs`` per group, with all its columns.

    ``results`` holds each row's :data:`DOCUMENT_KEY`, ``group_cols`` and ``kept`` flag. Duplicate ids can leave a
    group with several kept rows, in which case the smallest text hash breaks the tie. Only dropped or tied rows go
    into the lookup passed to ``join``. The default join shuffles the texts unless that lookup is measured to be small.
    """
    results = spool(results.select(*DOCUMENT_KEY, *group_cols, "kept"))
    key = F.struct(*DOCUMENT_KEY)
    kept_rows = results.where("kept")
    dropped_rows = results.where("NOT kept")
    ties = spool(
        kept_rows.groupBy(*group_cols)
        .agg(F.min(key).alias("chosen"), F.count("*").alias("n"))
        .where("n > 1")
    )
    keep_flags = dropped_rows.select(*DOCUMENT_KEY, "kept")
    has_ties = not ties.isEmpty()
    if has_ties:
        tied_rows = salted_join(kept_rows, ties, group_cols, "inner")
        keep_flags = keep_flags.union(
            tied_rows.select(*DOCUMENT_KEY, key == F.col("chosen"))
        )

    keyed_docs = docs.select("doc_id", text_hash(), pack_columns(docs))
    flagged_docs = join(
        keyed_docs, Lookup.computed(keep_flags.distinct(), *DOCUMENT_KEY)
    )
    deduplicated = flagged_docs.where("kept IS NULL")
    if has_ties:
        deduplicated = deduplicated.union(
            flagged_docs.where("kept").dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("row.*")
