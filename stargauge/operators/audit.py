"""Data quality checks that validate a rating log against the models' assumptions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.dates import calendar_year
from stargauge.functions.numeric import star_kind
from stargauge.operators.copies import COPIES, repeat_rows, count_duplicates
from stargauge.operators.features import release_years
from stargauge.operators.lookup import Lookup, attach
from stargauge.sources.tables import RATING_COLUMNS, create_local_dataframe

RULES = (
    "null_user",
    "null_item",
    "null_rating",
    "null_ts",
    "off_scale",
    "unlisted_item",
    "no_year",
    "before_release",
    "repeated_row",
    "repeated_pair",
)

_PAIR_KEYS = ("user_id", "item_id")


def find_rule_violations(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ratings that violate any of the ``RULES``, each with a ``rules`` array of its violations.

    Within a group of duplicates, the earliest row is treated as the original.
    """
    item_lookup = Lookup.stored(
        release_years(items).withColumn("_listed", F.lit(True)), "item_id"
    )
    duplicate_pairs = (
        ratings.groupBy(*_PAIR_KEYS)
        .agg((F.count("*") > 1).alias("_shared"))
        .where("_shared")
    )
    joined_df = attach(
        ratings, item_lookup, Lookup.computed(duplicate_pairs, *_PAIR_KEYS)
    )
    rules = _row_rules()

    # Filter first, so that duplicates are numbered only for the few candidate violations.
    is_candidate = reduce(or_, rules.values(), F.col("_shared"))
    candidates, max_copies = count_duplicates(
        joined_df.where(is_candidate).select(
            *RATING_COLUMNS, _violated_rule_names(rules).alias("rules")
        )
    )
    sort_key = F.struct("ts", "rating")
    earliest_per_pair = Lookup.computed(
        candidates.groupBy(*_PAIR_KEYS).agg(F.min(sort_key).alias("_original")),
        *_PAIR_KEYS,
    )
    expanded_df = repeat_rows(
        attach(candidates, earliest_per_pair), COPIES, max_copies, "_copy"
    )
    is_duplicate = F.col("_copy") > 1
    has_pair_keys = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    duplicate_rules = {
        "repeated_row": is_duplicate,
        "repeated_pair": has_pair_keys
        & (is_duplicate | (sort_key != F.col("_original"))),
    }
    return expanded_df.select(
        *RATING_COLUMNS,
        F.concat("rules", _violated_rule_names(duplicate_rules)).alias("rules"),
    ).where("size(rules) > 0")


def count_rule_violations(violations: DataFrame, n_rows: int) -> DataFrame:
    """Return the violation count ``n`` and its ``share`` of ``n_rows`` per ``rule``, including rules with none."""
    zero_counts = create_local_dataframe(
        violations.sparkSession, [(rule, 0) for rule in RULES], "rule STRING, n INT"
    )
    counts = (
        zero_counts.union(violations.select(F.explode("rules"), F.lit(1)))
        .groupBy("rule")
        .agg(F.sum("n").alias("n"))
    )
    return counts.withColumn("share", F.try_divide("n", F.lit(n_rows)))


def _row_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level rule."""
    item, rating, year, is_listed = map(
        F.col, ("item_id", "rating", "release_year", "_listed")
    )
    return {
        "null_user": F.col("user_id").isNull(),
        "null_item": item.isNull(),
        "null_rating": rating.isNull(),
        "null_ts": F.col("ts").isNull(),
        "off_scale": rating.isNotNull() & (star_kind(rating) == "other"),
        "unlisted_item": item.isNotNull() & is_listed.isNull(),
        "no_year": is_listed & year.isNull(),
        "before_release": calendar_year(F.col("ts")) < year,
    }


def _violated_rule_names(rules: Mapping[str, Column]) -> Column:
    names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rules.items()]
    )
    return F.array_remove(F.split(names, ","), "")
