"""Streaming ingestion of raw rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stargauge.sources.archive import (
    select_valid_rows,
    parse_ratings,
    select_rejected_rows,
)
from stargauge.sources.store import Table
from stargauge.sources.tables import RATING_COLUMNS
from stargauge.streaming.runner import is_batch_uncommitted, start_query


def start_ingest(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to the ``ratings`` table, and invalid lines with a rejection reason to ``quarantine``.

    ``lines`` must have a ``line`` column and exactly one lineage column, such as the line number or source file.
    """
    (lineage_col,) = lines.drop("line").columns
    ratings, quarantine = (
        Table(lines.sparkSession, f"{output_dir}/{name}")
        for name in ("ratings", "quarantine")
    )

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        outputs = {
            ratings: select_valid_rows(parsed_df, lineage_col, *RATING_COLUMNS),
            quarantine: select_rejected_rows(parsed_df, lineage_col),
        }
        for table, df in outputs.items():
            if is_batch_uncommitted(table, batch_id):
                table.append(df, batch_id=batch_id)

    return start_query(parse_ratings(lines), ratings, process_batch, every)
