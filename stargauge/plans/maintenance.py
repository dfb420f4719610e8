"""Jobs that bring stored tables up to date with newly delivered data. All of them can be repeated safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models.bias import DEFAULT_LAM
from stargauge.models.incremental import ItemSumsTable, item_sums
from stargauge.operators.joins import null_safe_join
from stargauge.operators.materialize import materialize, materialize_with
from stargauge.operators.merges import (
    PAIR_KEYS,
    classify_catalogue_changes,
    current_ratings,
    superseding_ratings,
)
from stargauge.session import output_folder
from stargauge.sources.archive import (
    MOVIE_COLUMNS,
    select_valid_rows,
    parse_movies,
    select_rejected_rows,
)
from stargauge.sources.store import Table
from stargauge.sources.tables import RATING_COLUMNS, read_table

_LOG_BATCH = "log"


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each user's current rating of each movie, with its ``source``.

    The first run builds the table from the log. Every run merges the feed, in which a late event never
    overwrites a newer rating.
    """
    current = Table(
        spark,
        f"{output_folder(spark, output_dir, 'upsert_latest_ratings')}/current_ratings",
    )
    if not current.exists():
        current.replace(current_ratings(read_table(spark, data_dir, "ratings")))
    newer = superseding_ratings(current, read_table(spark, data_dir, "rating_feed"))
    current.upsert(newer.drop("replaced_rating"), PAIR_KEYS)
    source = F.when(F.col("event_id").isNull(), "log").otherwise("feed")
    return current.read().select(*RATING_COLUMNS, source.alias("source"))


def upsert_movie_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a delivered catalogue file into a stored copy of the catalogue, and report each movie's ``action``."""
    folder = output_folder(spark, output_dir, "upsert_movie_catalogue")
    catalogue = Table(spark, f"{folder}/catalogue")
    if not catalogue.exists():
        catalogue.replace(read_table(spark, data_dir, "movies"))

    lines = parse_movies(read_table(spark, data_dir, "movie_lines"))
    Table(spark, f"{folder}/quarantine").replace(select_rejected_rows(lines, "line_no"))
    changes = materialize(
        classify_catalogue_changes(
            catalogue.read(), select_valid_rows(lines, "line_no", *MOVIE_COLUMNS)
        )
    )
    catalogue.upsert(
        changes.where(F.col("action") != "same").drop("action"), ["item_id"]
    )
    return (
        catalogue.read()
        .join(changes.select("item_id", "action"), "item_id", "left")
        .fillna({"action": "kept"})
    )


def refresh_item_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Merge the feed into stored item effects month by month, and show each effect before and after."""
    ledger = ItemSumsTable(
        spark, f"{output_folder(spark, output_dir, 'refresh_item_effects')}/item_sums"
    )
    if _LOG_BATCH not in ledger.batches:
        ledger.merge(_LOG_BATCH, item_sums(read_table(spark, data_dir, "ratings")))

    month = F.substring(F.col("logged_at").cast("string"), 1, len("yyyy-mm")).alias(
        "month"
    )
    events = (
        read_table(spark, data_dir, "rating_feed")
        .select("event_id", "item_id", "rating", month)
        .distinct()
    )
    monthly, seen = materialize_with(
        item_sums(events, "month"), months=F.collect_set("month")
    )
    for name in sorted(seen["months"]):
        ledger.merge(name, monthly.where(F.col("month") == name))

    before = ledger.effects(lam, _LOG_BATCH).select(
        "item_id", F.col("effect").alias("effect_before")
    )
    compared = null_safe_join(ledger.effects(lam), before, ["item_id"], "left")
    return compared.select("item_id", "n", "effect_before", "effect")
