from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from stargauge.functions import dates, numeric, text
from stargauge.sources.tables import create_local_dataframe


def apply_column_function(spark, function, data_type, values):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def assert_column_function(spark, function, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_release_year_is_parsed_by_position(spark):
    cases = {
        "A (1995)": 1995,
        "2046 (2004)": 2004,
        "1984": 198,
        "X (1991-1994)": 1994,
        "🎬 2001🎬": 2001,
    }
    null_cases = dict.fromkeys(
        [
            "No Year",
            "A (1995) ",
            "",
            "7",
            None,
            "A（２００４）",
            "A (-995)",
            "A (199\n)",
        ]
    )
    assert_column_function(spark, text.release_year, "STRING", cases | null_cases)


def test_split_fixed_pads_missing_fields_and_keeps_remainder(spark):
    cases = {
        '1::"Quoted" Film, The (1995)::A': ["1", '"Quoted" Film, The (1995)', "A"],
        "2::X (1999)::A::B": ["2", "X (1999)", "A::B"],
        "3::Short (2000)": ["3", "Short (2000)", ""],
        "4:::a": ["4", ":a", ""],
        "": ["", "", ""],
    }
    assert_column_function(
        spark, lambda line: text.split_fixed(line, "::", 3), "STRING", cases
    )


def test_separators_are_literal(spark):
    assert_column_function(
        spark,
        lambda line: text.split_fixed(line, ".|", 2),
        "STRING",
        {"a.b.|c.|d": ["a.b", "c.|d"]},
    )
    assert_column_function(
        spark,
        lambda line: text.split_line(line, ".|"),
        "STRING",
        {"a.b.|.|": ["a.b", "", ""]},
    )
    assert_column_function(
        spark,
        lambda line: text.replace_delimiter(line, "::", "\t"),
        "STRING",
        {"a:::b::": "a\t:b\t"},
    )


def test_lenient_cast_accepts_only_plain_decimals(spark):
    malformed = dict.fromkeys(
        [
            "",
            " ",
            "NA",
            "NaN",
            "Infinity",
            "+1",
            "1e3",
            "3,5",
            "１",
            "1\t",
            str(2**63),
            None,
        ]
    )
    integers = {" -007 ": -7, str(-(2**63)): -(2**63), "1.0": None}
    decimals = {" 03.50 ": 3.5, "-1": -1.0, "3.": None, ".5": None, "4d": None}
    assert_column_function(
        spark,
        lambda field: text.lenient_cast(field, LongType()),
        "STRING",
        integers | malformed,
    )
    assert_column_function(
        spark,
        lambda field: text.lenient_cast(field, DoubleType()),
        "STRING",
        decimals | malformed,
    )


def test_genre_list_normalises(spark):
    assert_column_function(
        spark,
        text.genre_list,
        "STRING",
        {" Drama |drama|RÊVERIE|": ["drama", "rêverie"], "| |": [], None: []},
    )


def test_nearest_week_rolls_over_at_wednesday_noon(any_spark):
    sundays = {
        946_771_200: (2000, 1, 2),
        947_073_599: (2000, 1, 2),
        947_073_600: (2000, 1, 9),
        947_375_999: (2000, 1, 9),
        0: (1970, 1, 4),
        -43_200: (1970, 1, 4),
        -43_201: (1969, 12, 28),
    }
    cases = {ts: datetime(*day, tzinfo=UTC) for ts, day in sundays.items()}
    assert_column_function(
        any_spark,
        dates.nearest_week,
        "BIGINT",
        cases | dict.fromkeys([None, 2**63 - 1, -(2**63)]),
    )


def test_calendar_year_is_utc(any_spark):
    assert_column_function(
        any_spark,
        dates.calendar_year,
        "BIGINT",
        {-1: 1969, 0: 1970, 1_514_764_799: 2017, 1_514_764_800: 2018},
    )


def test_numeric_helpers(spark):
    assert_column_function(
        spark,
        numeric.star_kind,
        "DOUBLE",
        {1.0: "whole", 4.5: "half", 0.0: "other", 5.5: "other", None: "other"},
    )
    assert_column_function(
        spark,
        numeric.nearest_half_star,
        "DOUBLE",
        {3.25: 3.5, 3.24: 3.0, -0.25: 0.0, 5.8: 6.0},
    )
    assert_column_function(
        spark,
        lambda year: numeric.annual_rate(F.lit(50), year, 2018),
        "INT",
        {1993: 2.0, 2018: None, 2019: -50.0},
    )
    edge_cases = [1e308, float("nan"), float("inf"), float("-inf"), None]
    assert apply_column_function(spark, numeric.is_finite, "DOUBLE", edge_cases) == [
        True,
        False,
        False,
        False,
        None,
    ]
