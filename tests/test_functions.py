"""Test column expressions against hand-computed cases and plain Python implementations."""

import csv
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, fuzz_settings, collect_tuples
from tillhouse.config import (
    FALLBACK_DATE_FORMATS,
    SALE_TIME_FORMATS,
    SUBSTRING_RULES,
    WORD_RULES,
    LabelRule,
)
from tillhouse.functions import dates, json_fields, measures, numbers, text
from tillhouse.operators.columns import standard_name


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], value=data_type)
    return [result for (result,) in collect_tuples(df.select(function(F.col("value"))))]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, function, cases, data_type), strict=True))
        == cases
    )


def text_batch_strategy(*pieces, max_pieces):
    return st.lists(
        st.lists(st.sampled_from(pieces), max_size=max_pieces).map("".join),
        min_size=150,
        max_size=150,
    )


def test_parse_mixed_date(spark):
    valid = [
        "1/5/2023",
        " 01/05/2023 ",
        "1/5/2023 7:06",
        "2023-01-05 07:06:11",
        "2023-01-05T07:06",
    ]
    invalid = [
        "13/1/2023",
        "2/30/2023",
        "1/5/23",
        "2023-1-5",
        "1/5/20231",
        "1/1/0000",
        "unknown",
        "",
        None,
    ]
    edge_cases = {
        "2/29/2024": date(2024, 2, 29),
        "2/29/1900": None,
        "0001-01-01": date.min,
        "10/10/1582": date(1582, 10, 10),
    }
    cases = dict.fromkeys(valid, date(2023, 1, 5)) | dict.fromkeys(invalid) | edge_cases
    assert_maps(spark, dates.parse_mixed_date, cases)


@fuzz_settings
@given(st.lists(st.dates(), min_size=50, max_size=50))
def test_dates_round_trip_through_both_formats_and_date_key(spark, days):
    date_strings = [f"{day.month}/{day.day}/{day.year:04d}" for day in days] + [
        day.isoformat() for day in days
    ]
    keys = evaluate(
        spark, lambda value: dates.date_key(dates.parse_mixed_date(value)), date_strings
    )
    assert (
        evaluate(spark, dates.date_from_key, [f"{key:08d}" for key in keys]) == days * 2
    )


@fuzz_settings
@given(
    text_batch_strategy(
        "12/31/2024",
        "1/5/2024",
        "2024-01-05",
        "1/5",
        "2024",
        "/",
        " ",
        "7",
        ":",
        "x",
        max_pieces=4,
    )
)
def test_date_prefix_parses_same_as_full_string(spark, date_strings):
    parsed_prefixes = evaluate(
        spark,
        lambda value: dates.parse_mixed_date(dates.extract_date_prefix(value)),
        date_strings,
    )
    assert parsed_prefixes == evaluate(spark, dates.parse_mixed_date, date_strings)


def test_date_key_must_be_valid_eight_digit_date(spark):
    assert_maps(
        spark,
        dates.date_from_key,
        dict.fromkeys(["20230230", "2023011", " 20230101", "20230101\n", "0", None]),
    )


def test_timestamps_preserve_local_time_in_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    cases = dict.fromkeys(
        ["3/10/2024 2:30", " 2024-03-10 02:30:00", "2024-03-10T02:30"], dst_gap_time
    )
    cases |= {"03/10/2024": datetime(2024, 3, 10)}
    cases |= dict.fromkeys(
        ["2/30/2024", "3/10/24", "3/10/2024 noon", "1/1/0000", " ", None]
    )
    assert_maps(
        spark, lambda value: dates.parse_timestamp(value, SALE_TIME_FORMATS), cases
    )


def test_partial_format_match_falls_through_to_later_formats(spark):
    formats = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d/M/yyyy"]
    cases = {
        "2023-01-05 07:06:11": datetime(2023, 1, 5, 7, 6, 11),
        "13/1/2023": datetime(2023, 1, 13),
        "2/1/2023": datetime(2023, 2, 1),
    }
    assert_maps(spark, lambda value: dates.parse_timestamp(value, formats), cases)


def test_fallback_date_formats_apply_only_when_defaults_fail(spark):
    cases = dict.fromkeys(
        ["1/13/2023", " 2023/01/13 ", "13.01.2023", "13/1/2023"], date(2023, 1, 13)
    )
    cases |= {
        "2/1/2023": date(2023, 2, 1),
        **dict.fromkeys(["2023/1/13", "31.02.2023", "13.01.2023 x", "", None]),
    }
    assert_maps(
        spark, lambda value: dates.parse_sale_date(value, FALLBACK_DATE_FORMATS), cases
    )


@pytest.mark.parametrize(("week_start", "sunday"), [("monday", 6), ("sunday", 0)])
def test_calendar_columns(spark, week_start, sunday):
    days = create_df(spark, [(date(2023, 1, 1),), (None,)], day="date")
    calendar = days.withColumns(dates.calendar_columns(F.col("day"), week_start)).drop(
        "day"
    )
    assert collect_tuples(calendar) == [
        (20230101, 2023, 1, sunday, 1),
        (0, None, None, None, 0),
    ]


def test_parse_hour(spark):
    invalid_cases = dict.fromkeys(
        ["24:00:00", "7:05", "7:5:09", "7:05:09 AM", "007:05:09", None]
    )
    assert_maps(
        spark,
        dates.parse_hour,
        {"0:00:00": 0, "07:05:09": 7, "23:59:59": 23} | invalid_cases,
    )


@pytest.mark.parametrize(("rules", "column"), [(WORD_RULES, 0), (SUBSTRING_RULES, 1)])
def test_classify_with_word_and_substring_rules(spark, rules, column):
    labels = {
        "House espresso": ("coffee", "coffee"),
        " GREEN\xa0TEA ": ("tea", "tea"),
        "Chai latte": ("coffee", "coffee"),
        "Chocolate croissant": ("chocolate", "chocolate"),
        "Brewed herbal tea": ("coffee", "tea"),
        "Roasted beans": (None, "coffee"),
        "Steamed milk": (None, "tea"),
        "Choc muffin": ("chocolate", "bakery"),
        "Cold  brew": ("coffee", None),
        "Teaçaí": (None, "tea"),
        "x" * 50000 + " scone": ("bakery", "bakery"),
        "Clothing": (None, None),
        None: (None, None),
    }
    assert_maps(
        spark,
        lambda value: text.classify(value, rules),
        {name: pair[column] for name, pair in labels.items()},
    )


def test_custom_rules_match_literally(spark):
    rules = [LabelRule("juice", words=("o.j.", "açaí"), terms=("vitamin c+",))]
    cases = {
        "Fresh O.J.": "juice",
        "AÇAÍ": "juice",
        "vitamin  c+": "juice",
        "oxjx": None,
        "vitamin cc": None,
    }
    assert_maps(spark, lambda value: text.classify(value, rules), cases)


def test_column_name_normalisation():
    names = [" Unit - Price ($)", "isPartial", "Unnamed: 0", "\ufeffid", "Büro N°", "%"]
    assert list(map(standard_name, names)) == [
        "unit_price_",
        "ispartial",
        "unnamed_0",
        "id",
        "büro_n",
        "",
    ]


@fuzz_settings
@given(
    text_batch_strategy(
        "A",
        "ß",
        "É",
        "7",
        "_",
        "-",
        " ",
        "\t",
        "\n",
        "\xa0",
        "$",
        "\ufeff",
        "茶",
        max_pieces=8,
    )
)
def test_column_name_normalisation_matches_python_and_is_idempotent(spark, names):
    expected = list(map(standard_name, names))
    assert (
        evaluate(spark, text.normalize_column_name, names)
        == expected
        == list(map(standard_name, expected))
    )


def test_content_keys_distinguish_shifted_null_and_empty_values(spark):
    contents = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        ("-", None),
        (None, "-"),
        ("1:a", ""),
    ]
    keys = create_df(spark, contents * 2, a="string", b="string").select(
        text.content_key([F.col("a"), F.col("b")])
    )
    assert len(set(collect_tuples(keys))) == len(contents)


def test_parse_integer(spark):
    invalid_cases = dict.fromkeys([str(2**63), "1.0", "1e3", "7\n", "٧", ""])
    assert_maps(
        spark,
        numbers.parse_integer,
        {" -7 ": -7, "+007": 7, str(2**63 - 1): 2**63 - 1} | invalid_cases,
    )


def test_parse_double(spark):
    invalid_cases = dict.fromkeys(["$3", "2,50", "1f", "NaN", "1e999", "."])
    assert_maps(
        spark,
        numbers.parse_double,
        {" 2.5 ": 2.5, "-.5": -0.5, "3.": 3.0, "1E2": 100.0} | invalid_cases,
    )


def test_non_finite_numbers_become_null(spark):
    cases = dict.fromkeys([math.nan, math.inf, -math.inf, None]) | {-1e308: -1e308}
    assert_maps(spark, numbers.finite_or_null, cases, "double")


def test_rounding_modes(spark):
    assert_maps(
        spark,
        numbers.round_scaled,
        {0.125: 0.13, -0.125: -0.13, 1.005: 1.0, None: None},
        "double",
    )
    assert_maps(
        spark,
        lambda value: numbers.round_scaled(value, halves_to_even=True),
        {0.125: 0.12, 0.375: 0.38},
        "double",
    )


@pytest.mark.parametrize(
    ("null_as_zero", "expected"),
    [(False, [(60, 80), (None, None)]), (True, [(40, 80), (0, 0)])],
)
def test_row_mean_and_max(spark, null_as_zero, expected):
    df = create_df(
        spark,
        [(80.0, 40.0, None), (None, None, None)],
        a="double",
        b="double",
        c="double",
    )
    columns = [F.col(name) for name in "abc"]
    aggregates = [
        agg_fn(columns, null_as_zero=null_as_zero)
        for agg_fn in (measures.row_mean, measures.row_max)
    ]
    assert collect_tuples(df.select(aggregates)) == expected


def test_json_line_must_be_exactly_one_object(spark):
    # Synthetic malformed JSON lines.
    malformed = [
        '{"a": "x"}]',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"},{"_checksum": 1}]',
        '{"a": "x", "b": NaN}',
        '{"a": "x",}',
    ]
    cases = {
        ' {"a": "\\u00e9"} ': "é",
        '{"a": "x", "a": "y"}': "y",
        '{"A": "x"}': None,
    } | dict.fromkeys(malformed)
    assert_maps(
        spark,
        lambda line: json_fields.json_string(
            json_fields.parse_json_object(line, ["a"])["a"]
        ),
        cases,
    )


def test_nested_json_field_parses_despite_duplicate_sibling_keys(spark):
    cases = {
        '{"a":{"b":"x","k":1,"k":2}}': "x",
        '{"a":"x"}': None,
        '{"a":[{"b":"x"}]}': None,
        '{"a":{"b":5}}': None,
    }
    assert_maps(
        spark,
        lambda line: json_fields.json_string(
            json_fields.parse_json_object(line, ["a.b"])["a"]["b"]
        ),
        cases,
    )
