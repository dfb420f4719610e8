"""Run a job from the command line. Each job's parameters are its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from stargauge.plans import (
    charts,
    effects,
    estimates,
    evaluation,
    exploration,
    holdouts,
    ingest,
    maintenance,
    recommendations,
    streams,
    study,
    tuning,
)
from stargauge.session import build_session
from stargauge.sources.tables import write_results

_MODULES = (
    study,
    ingest,
    maintenance,
    exploration,
    charts,
    estimates,
    holdouts,
    effects,
    tuning,
    evaluation,
    recommendations,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that return a DataFrame, keyed by name. Searches :mod:`stargauge.plans` by default."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function)["return"] is DataFrame
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="stargauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_infer_argument_options(parameter.default),
            )
        command.add_argument(
            "--export",
            metavar="FOLDER",
            help="write the whole result there instead of showing it",
        )
        command.add_argument(
            "--format",
            default="parquet",
            help="file format of the export (default: parquet)",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to show (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job, and show or export its result."""
    options = vars(build_parser(modules).parse_args(argv))
    name, export_dir, file_format, n_rows = (
        options.pop(key) for key in ("job", "export", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stargauge").setLevel(logging.INFO)

    result = discover_jobs(modules)[name](build_session(f"stargauge {name}"), **options)
    if export_dir:
        write_results({name: result}, export_dir, file_format)
    else:
        result.show(n_rows, truncate=60)


def _infer_argument_options(default: object) -> dict:
    """Infer ``add_argument`` options from a parameter's default value."""
    if default is inspect.Parameter.empty:
        return {"required": True}
    options = {"default": default, "help": f"default: {default}"}
    if isinstance(default, bool):
        return options | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return options | {"nargs": "+"}
    return options | {"type": str if default is None else type(default)}
