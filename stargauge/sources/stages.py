"""Split long-running jobs into persisted stages, so a rerun resumes where the previous run stopped."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stargauge.session import run_concurrently
from stargauge.sources.files import Folder
from stargauge.sources.store import Table, store_tables

log = logging.getLogger(__name__)


def fingerprint(
    spark: SparkSession, input_paths: Sequence[str], **parameters: Any
) -> str:
    """Hash a job's input file metadata and parameters. Stage outputs are reused only while the hash is unchanged."""
    payload = [[Folder(spark, path).signature() for path in input_paths], parameters]
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()


class StagedRun:
    """A resumable job whose tables are stored under ``output_dir`` and tagged with the job's fingerprint."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        input_paths: Sequence[str],
        **parameters: Any,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.fingerprint = fingerprint(spark, input_paths, **parameters)

    def table(self, name: str) -> Table:
        """Return the job's output table with the given name."""
        return Table(self.spark, f"{self.output_dir}/{name}")

    def finished(self, name: str) -> bool:
        """Return whether the table was already written with the same inputs and parameters."""
        return self.table(name).properties.get("fingerprint") == self.fingerprint

    def stage(
        self, names: Sequence[str], build: Callable[[], Mapping[str, DataFrame]]
    ) -> list[DataFrame]:
        """Read the named tables, calling ``build`` first only if any of them is missing or stale."""
        pending = [name for name in names if not self.finished(name)]
        log.info(
            "%s %s", "Writing" if pending else "Reusing", ", ".join(pending or names)
        )
        if pending:
            outputs = build()
            store_tables(
                {name: outputs[name] for name in pending},
                self.output_dir,
                fingerprint=self.fingerprint,
            )
        return [self.table(name).read() for name in names]

    def independent_stages(
        self,
        source: DataFrame,
        builders: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> None:
        """Run one stage per builder concurrently. Each stage depends only on ``source``."""

        def run_stage(name: str) -> None:
            self.stage([name], lambda: {name: builders[name](source)})

        run_concurrently(self.spark, run_stage, builders)
