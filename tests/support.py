"""Test helpers for writing small tables, querying them with SQL and comparing results."""

import re
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stargauge.sources.files import Folder

_ID = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_RATING_COLUMN_TYPES = {"user_id": _ID, "item_id": _ID, "rating": _REAL, "ts": _ID}
_LINE_COLUMN_TYPES = {"line_no": _ID, "line": _TEXT}
TABLE_COLUMN_TYPES = {
    "ratings": _RATING_COLUMN_TYPES,
    "probe_ratings": _RATING_COLUMN_TYPES,
    "movies": {"item_id": _ID, "title": _TEXT, "genres": _TEXT},
    "rating_lines": _LINE_COLUMN_TYPES,
    "movie_lines": _LINE_COLUMN_TYPES,
    "rating_feed": {
        "event_id": _ID,
        **_RATING_COLUMN_TYPES,
        "logged_at": pa.timestamp("us"),
    },
    "score_requests": {"request_id": _ID, "user_id": _ID, "item_id": _ID, "ts": _ID},
    "lineitem": {
        "l_partkey": _ID,
        "l_suppkey": _ID,
        "l_returnflag": _TEXT,
        "l_quantity": _REAL,
    },
}


def write_tables(data_dir, tables, files=1):
    """Append each table's rows to its Parquet directory as new part files."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            records = [
                dict(zip(TABLE_COLUMN_TYPES[name], row, strict=True))
                for row in rows[part::files]
            ]
            table = pa.Table.from_pylist(records, pa.schema(TABLE_COLUMN_TYPES[name]))
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            )
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table):
    """Return the sorted rows of a DataFrame or Arrow table, with timestamps as Unix seconds."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("s")).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that a result matches the expected tuples, ignoring row order."""
    actual = collect_sorted_rows(actual)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_same_rows(actual, expected):
    """Assert that a result has the same column names and rows as the expected Arrow table."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.column_names == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_downstream_operators(df, leaf_pattern):
    """Return the names of the operators downstream of each matching physical plan node, in execution order."""
    ancestors, operator_chains = [], []
    for line in get_physical_plan(df).partition("== Initial Plan ==")[0].splitlines():
        indent, operator = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w*)", line).groups()
        ancestors = [(depth, name) for depth, name in ancestors if depth < len(indent)]
        if re.search(leaf_pattern, line):
            operator_chains.append([name for _, name in reversed(ancestors)])
        ancestors.append((len(indent), operator))
    return operator_chains


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def interrupt_commit(table_path, after=0, committed=False):
    """Allow ``after`` table commits, then interrupt the job just before the next (just after it if ``committed``)."""
    commit_counter = count()

    def publish_or_interrupt(folder, name, text):
        should_interrupt = next(commit_counter) >= after
        if committed or not should_interrupt:
            _publish(folder, name, text)
        if should_interrupt:
            raise Interrupted("Interrupted")

    _publishers[str(table_path)] = publish_or_interrupt
    try:
        with pytest.raises(Exception, match="Interrupted"):
            yield
    finally:
        del _publishers[str(table_path)]


# Tests run concurrently, so the fault injection hooks are keyed by table path.
_publish, _publishers = Folder.publish_text, {}
Folder.publish_text = lambda folder, name, text: _publishers.get(folder.path, _publish)(
    folder, name, text
)


def _close(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return abs(actual - expected) <= tolerance
    return actual == expected


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
