"""Tests for column expressions using synthetic values."""

import statistics
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from adloom.functions import dates, delimited, numbers, paths, predicates
from adloom.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP_NTZ, build_schema
from adloom.sources.tables import create_local_df
from tests.support import brute_force
from tests.support.compare import collect_tuples


def value():
    return col("value")


def evaluate(spark, expression, values, data_type=STRING):
    rows = [{"position": index, "value": item} for index, item in enumerate(values)]
    df = create_local_df(spark, rows, build_schema(position=INT, value=data_type))
    return [
        result
        for _, result in sorted(collect_tuples(df.select("position", expression)))
    ]


def assert_evaluates_to(spark, expression, expected: dict, data_type=STRING):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_date_requires_valid_date_in_exact_format(spark, either_mode):
    invalid = [
        None,
        "",
        "junk",
        "2021-1-9",
        "2021-02-29",
        "0000-01-01",
        "2021-01-09\n",
        "２０２１-01-09",
    ]
    assert_evaluates_to(
        spark,
        dates.parse_date(value()),
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )
    assert_evaluates_to(
        spark,
        dates.parse_date(value(), dates.US_DATE),
        {
            "03/14/2021": date(2021, 3, 14),
            "3/14/2021": None,
            "02/30/2021": None,
            "": None,
        },
    )


def test_dates_are_shifted_and_formatted(spark):
    shifted = dates.format_date(
        dates.shift_days(dates.parse_date(value()), -4), dates.US_DATE
    )
    assert_evaluates_to(spark, shifted, {"2021-03-02": "02/26/2021", None: None})


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_ts = datetime(2021, 3, 14, 2, 30, 0, 500)
    assert_evaluates_to(
        spark,
        dates.hour_start(value()),
        {dst_gap_ts: datetime(2021, 3, 14, 2), None: None},
        TIMESTAMP_NTZ,
    )
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 500)
    assert_evaluates_to(
        spark,
        dates.epoch_seconds(value()),
        {dst_gap_ts: 1615689000, pre_epoch_ts: -1},
        TIMESTAMP_NTZ,
    )


def test_lookback_window_is_half_open(spark):
    in_window = predicates.in_lookback_window(
        value(), date(2024, 1, 10), date(2024, 1, 20)
    )
    assert_evaluates_to(
        spark,
        in_window,
        {
            "2024-01-05": False,
            "2024-01-06": True,
            "2024-01-19": True,
            "2024-01-20": False,
        },
    )


def test_allow_list_predicate_never_returns_null(spark):
    assert_evaluates_to(
        spark,
        predicates.in_allow_list(value(), ["a"]),
        {"a": True, "A": False, None: False},
    )
    assert_evaluates_to(
        spark, predicates.in_allow_list(value(), [None]), {"a": False, None: True}
    )


def test_allow_list_accepts_sentinel_dates(spark, either_mode):
    allowed_dates = [date.min, date(1582, 10, 10), date.max]
    expected = {
        **dict.fromkeys(allowed_dates, True),
        date(1582, 10, 15): False,
        None: False,
    }
    assert_evaluates_to(
        spark, predicates.in_allow_list(value(), allowed_dates), expected, DATE
    )


def test_path_functions(spark):
    assert_evaluates_to(
        spark,
        paths.base_name(value()),
        {"a/b/c.v2.json": "c.v2.json", "c": "c", "a/": ""},
    )
    assert_evaluates_to(
        spark, paths.file_stem(value()), {"a.b/c.v2.json": "c", "a/c": "c", "a/.c": ""}
    )
    assert_evaluates_to(spark, paths.parent_folder(value()), {"a/b/c": "a/b", "c": ""})
    assert_evaluates_to(
        spark, paths.path_segment(value(), 2), {"a/b/c/d": "c", "a/b/": "", "a/b": None}
    )
    assert_evaluates_to(
        spark, paths.build_target_key("to/", value()), {"a/b": "to/a/b"}
    )
    matches = paths.path_matches(value(), "a_", "zip", "%")
    assert_evaluates_to(
        spark,
        matches,
        {"a_%zip": True, "ab%zip": False, "a_1zip": False, "a_%ZIP": False},
    )


def test_dollars_to_cents_returns_exact_amount_or_null(spark, either_mode):
    valid_amounts = {
        "$1,250.00": 125000,
        "-0.5": -50,
        "9" * 15 + ".99": 10**17 - 1,
        "1 0": 1000,
    }
    invalid_amounts = dict.fromkeys(
        [None, "", "n/a", "1.", ".5", "1.234", "+1", "9" * 16, "1e3"]
    )
    assert_evaluates_to(
        spark, numbers.dollars_to_cents(value()), valid_amounts | invalid_amounts
    )


def test_stddev_of_large_equal_numbers_is_zero(spark):
    sums_df = spark.range(1).agg(*numbers.power_sums(lit(10**12 + 1), lit(10**6)))
    stddev = numbers.stddev_from_sums(
        col("n"), col("total"), col("squares"), col("squares_high")
    )
    assert sums_df.select(stddev).first()[0] == 0


@pytest.mark.parametrize(
    "values", [[10**12 + 1, 10**12 + 2, None], [2**63 - 1, -(2**63), 5, None]]
)
def test_weighted_moments_of_large_numbers(spark, either_mode, values):
    df = create_local_df(
        spark, [{"value": item} for item in values], build_schema(value=BIGINT)
    )
    non_null_values = [item for item in values if item is not None]
    expected = statistics.mean(non_null_values), statistics.pstdev(non_null_values)
    assert tuple(
        df.agg(*numbers.weighted_moments(value(), lit(1000))).first()
    ) == pytest.approx(expected)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text('ab,"\\ é', max_size=9), min_size=100, max_size=100))
def test_split_fields_matches_reference_parser(spark, lines):
    fields = delimited.split_fields(value())
    assert evaluate(spark, fields, lines) == [
        brute_force.split_line(line) for line in lines
    ]
