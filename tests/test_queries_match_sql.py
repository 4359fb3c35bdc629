"""Check that every query with an exact SQL equivalent matches the DuckDB result."""

import re

import pytest

from fareline.operators.events import borough_amounts
from fareline.operators.quality import EmptyTableError
from fareline.queries.catalog import QUERIES
from fareline.queries.extract import Extract
from fareline.queries.sql import load_sql_statements
from tests.compare import assert_matches_sql, get_formatted_plan

SQL_STATEMENTS = load_sql_statements()
QUERIES_REJECTING_EMPTY_INPUT = (
    "bronze_to_silver",
    "silver_trips",
    "silver_weather",
    "republished_months_run",
)
CASES = [
    (extract, name)
    for extract in ("odd_extract", "empty_extract", "generated_extract")
    for name in SQL_STATEMENTS
    if extract != "empty_extract" or name not in QUERIES_REJECTING_EMPTY_INPUT
]
SORT_KEYS = {
    "gold_kpi_daily": lambda row: row.day,
    "gold_kpi_zone": lambda row: (-row.nb_trips, row.zone_id),
    "monthly_comparison": lambda row: (row.month_num, row.year),
    "live_borough_report": lambda row: (-row.nb_events, row.borough),
    "live_payment_mix": lambda row: (-row.nb_events, row.payment_type),
}


def assert_query_matches_sql(spark, extract_dir, name):
    result_df = QUERIES[name](spark.newSession(), extract_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_formatted_plan(result_df)
    )
    assert_matches_sql(result_df, SQL_STATEMENTS[name], extract_dir)


@pytest.mark.parametrize("name", SORT_KEYS)
def test_query_returns_rows_in_expected_order(spark, generated_extract, name):
    rows = QUERIES[name](spark, generated_extract).collect()
    assert len(rows) > 3 and rows == sorted(rows, key=SORT_KEYS[name])


def test_borough_amounts_are_sorted_by_avg_amount_ascending(spark, generated_extract):
    rows = borough_amounts(
        Extract(spark, generated_extract).table("ride_events")
    ).collect()
    assert len(rows) > 3 and rows == sorted(rows, key=lambda row: row.avg_amount)


@pytest.mark.parametrize("name", QUERIES_REJECTING_EMPTY_INPUT)
def test_cleaning_queries_reject_empty_tables(spark, empty_extract, name):
    with pytest.raises(EmptyTableError):
        QUERIES[name](spark, empty_extract)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_estimate_queries_return_no_rows_for_empty_tables(spark, empty_extract, name):
    assert QUERIES[name](spark, empty_extract).collect() == []
