"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Uses only built-in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.frames import (
    deduplicate_by_group,
    salted_join,
    text_hash,
    text_or_empty,
)
from stargauge.operators.lookup import Lookup, semi_join
from stargauge.operators.materialize import spool

Expression = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text column."""
    return F.unhex(F.md5(text))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Expression | None = None,
    keep: str = "smallest",
    digest: Expression = md5_digest,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for each row of ``docs``.

    Texts are duplicates if they are byte-identical after ``normalize``, and ``text_sha256`` hashes the normalized
    text. Each group keeps its ``"smallest"`` or ``"largest"`` id. Digests are counted first, and only texts with a
    duplicate digest are compared, so a hash collision costs time but never merges different texts.

    Null text is treated as empty. Duplicate rows are each counted and get the same result. A null id is kept only if
    its group has no other. Invalid UTF-8 is compared as raw bytes. A very long text is held in memory several times.
    Extra columns are ignored, and empty input returns no rows.
    """
    content = (
        (normalize(text_or_empty()) if normalize else text_or_empty())
        .cast("binary")
        .alias("content")
    )

    def with_hashes(texts: DataFrame) -> DataFrame:
        hashes = {
            "digest": digest(F.col("content")),
            "text_sha256": F.sha2("content", 256),
        }
        return texts.select("doc_id", "text_hash", content).withColumns(hashes)

    def group_by_content(candidates: DataFrame) -> DataFrame:
        aggregates = _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"), F.count(
            "*"
        ).alias("group_size")
        return candidates.groupBy("digest", "content").agg(*aggregates)

    texts = docs.select("doc_id", text_hash(), "text")
    digests = spool(with_hashes(texts).drop("content"))
    groups = spool(
        group_by_content(
            with_hashes(
                _filter_texts_by_digest(
                    _find_duplicate_digests(digests), digests, texts
                )
            )
        ).drop("content")
    )

    # A digest that maps to one distinct text is a safe join key. Texts are shuffled again only for hash collisions.
    collisions = spool(_find_duplicate_digests(groups))
    if collisions.isEmpty():
        joined = salted_join(digests, groups, ["digest"])
    else:
        non_colliding = salted_join(digests, collisions, ["digest"], "left_anti")
        candidates = spool(
            with_hashes(_filter_texts_by_digest(collisions, digests, texts))
        )
        collision_groups = group_by_content(candidates).join(
            collisions, "digest", "left_semi"
        )
        joined = salted_join(
            non_colliding, groups.join(collisions, "digest", "left_anti"), ["digest"]
        ).unionByName(
            salted_join(
                candidates, collision_groups, ["digest", "content"], "inner"
            ).drop("content")
        )

    keep_id = F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Expression | None = None, keep: str = "smallest"
) -> DataFrame:
    """Keep one row per distinct text, with all its columns. Fully duplicate rows are also reduced to one."""
    return deduplicate_by_group(
        docs, find_exact_duplicates(docs, normalize, keep), ["keep_id", "text_sha256"]
    )


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().where("count > 1").select("digest")


def _filter_texts_by_digest(
    target_digests: DataFrame, digests: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return a superset of the texts with a target digest, filtering on the much cheaper hash of the raw text."""
    text_hashes = (
        salted_join(digests, target_digests, ["digest"], "left_semi")
        .select("text_hash")
        .distinct()
    )
    return semi_join(texts, Lookup.computed(text_hashes, "text_hash"))
