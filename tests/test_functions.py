"""Tests for column expressions: rounding, number parsing, timestamps, strict JSON and labels."""

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.functions import clock, labels, numbers
from fareline.functions.strict_json import is_json_object, parse_json_object
from tests.builders import INF, NAN, make_df, make_payload
from tests.compare import collect_tuples


def evaluate_expression(expression, values, data_type):
    df = make_df(enumerate(values), {"n": "int", "value": data_type})
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("n", expression(F.col("value"))))
        )
    ]


def assert_expression_results(expression, cases, data_type):
    assert (
        dict(zip(cases, evaluate_expression(expression, cases, data_type), strict=True))
        == cases
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-50_000, 50_000), min_size=1, max_size=6), min_size=30
    )
)
def test_rounded_mean_and_exact_sum_match_decimal_arithmetic(spark, groups):
    groups += [[267, 268], [-267, -268], [100, 101], [0, -1, 0]]
    rows = [
        (group_id, cents / 100)
        for group_id, group in enumerate(groups)
        for cents in group
    ]
    grouped = make_df(rows, {"number": "int", "x": "double"}).groupBy("number")

    actual = sorted(
        collect_tuples(grouped.agg(numbers.rounded_mean("x"), numbers.exact_sum("x")))
    )

    def decimal_mean(group):
        exact_mean = Decimal(sum(group)) / len(group) / 100
        return float(exact_mean.quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert actual == [
        (group_id, decimal_mean(group), sum(group) / 100)
        for group_id, group in enumerate(groups)
    ]


@pytest.mark.parametrize("values", [[0.001, 0.0023], [1e30, 1.5]])
def test_exact_sum_preserves_precision_and_does_not_overflow(spark, values):
    df = make_df([(value,) for value in values], {"x": "double"})
    assert df.agg(numbers.exact_sum("x")).first()[0] == pytest.approx(
        sum(values), rel=1e-15
    )


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        "12": 12.0,
        " 31.5 ": 31.5,
        "1e2": 100.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "2E-1": 0.2,
    }
    invalid_inputs = [None, "", " ", "n/a", "NaN", "Infinity", "1e999"]
    invalid_inputs += ["12,50", "$1", "3f", "0x10", "١٢", "1\n"]
    assert_expression_results(
        numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs), "string"
    )


def test_finite_and_nan_to_null(spark):
    values = [1.5, None, NAN, INF, -INF]
    assert evaluate_expression(numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(numbers.nan_to_null, values, "double") == [
        1.5,
        None,
        None,
        INF,
        -INF,
    ]


def test_date_parsers_require_valid_dates_in_exact_format(spark):
    leap_day = date(2024, 2, 29)
    invalid_months = dict.fromkeys(
        ["2024-13", "2024-2", "2024/02", " 2024-02", "2024-02-01", ""]
    )
    assert_expression_results(
        clock.parse_month, {"2024-02": date(2024, 2, 1)} | invalid_months, "string"
    )
    invalid_days = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-29\n", "2024-02-29T00", "2024"]
    )
    assert_expression_results(
        clock.parse_day, {"2024-02-29": leap_day} | invalid_days, "string"
    )
    invalid_times = [
        "2024-02-30T00:00",
        "2024-02-29T24:00",
        "2024-02-29 10:00",
        "2024-02-29T10:00:00",
    ]
    cases = {"2024-02-29T23:59": leap_day} | dict.fromkeys(invalid_times)
    assert_expression_results(clock.day_of_minute_text, cases, "string")


def test_ntz_timestamps_are_unaffected_by_session_timezone_dst_gap(spark):
    timestamps = ["2025-03-09 02:30:15.5", "1969-12-31 23:59:59"]
    expected_strings = ["20250309023015", "19691231235959"]
    assert (
        evaluate_expression(clock.second_stamp, timestamps, "timestamp_ntz")
        == expected_strings
    )
    expected_hours = [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]
    assert (
        evaluate_expression(clock.hour_start, timestamps, "timestamp_ntz")
        == expected_hours
    )
    assert evaluate_expression(clock.epoch_micros, timestamps, "timestamp_ntz") == [
        1741487415500000,
        -1000000,
    ]


def test_utc_clock_distinguishes_instants_in_dst_overlap(spark):
    instants = ["2024-11-03 05:30Z", "2024-11-03 06:30Z"]
    expected = [datetime(2024, 11, 3, 5, 30), datetime(2024, 11, 3, 6, 30)]
    assert evaluate_expression(clock.utc_clock, instants, "timestamp") == expected


def test_is_json_object_matches_strict_parser_on_malformed_input(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parses_as_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    # Truncate and corrupt a synthetic payload at every position.
    payload = make_payload(note='a "b" \\ é', nested={"list": [1, {"x": None}]})
    texts = [payload + suffix for suffix in ("", "\n", "x", ",{}", "]", payload)] + [
        '{"a": NaN}',
        "[{}]",
    ]
    for pos in range(len(payload)):
        texts += [
            payload[:pos],
            *(payload[:pos] + char + payload[pos + 1 :] for char in ",\"'}]0\t\\"),
        ]

    assert evaluate_expression(is_json_object, texts, "string") == [
        parses_as_object(text) for text in texts
    ]


def test_json_field_type_mismatch_does_not_affect_other_fields(spark):
    def parse(json_col):
        return parse_json_object(json_col, {"a": "int", "b": "double"})

    cases = {
        '{"a": [1], "b": 2}': {"a": None, "b": 2.0},
        '{"a": 1, "B": 2}': {"a": 1, "b": None},
    }
    assert_expression_results(parse, cases | {'{"a": 1': None, None: None}, "string")


def test_labels_change_at_their_thresholds(spark):
    precipitation_cases = {
        0: "Sec",
        0.01: "Pluie légère",
        5: "Pluie légère",
        5.01: "Pluie forte",
        None: "Sec",
    }
    assert_expression_results(labels.precipitation_band, precipitation_cases, "double")
    temperature_cases = {
        -0.01: "Gel",
        0: "Froid",
        4.99: "Froid",
        5: "Frais",
        15: "Doux",
        None: "Doux",
    }
    assert_expression_results(labels.temperature_band, temperature_cases, "double")
    assert_expression_results(
        labels.month_label, {1: "Jan", 2: "Fev", 3: "Mar", 4: "Avr", 5: None}, "int"
    )
