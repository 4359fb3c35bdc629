"""Data quality checks and control totals for published tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.frames import union_by_name
from fareline.functions.numbers import exact_sum, coalesce_zero


class EmptyTableError(ValueError):
    """Raised when a job would overwrite a table with an empty result."""


def require_non_empty(df: DataFrame, table_name: str) -> None:
    """Raise ``EmptyTableError`` if ``df`` is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise EmptyTableError(f"{table_name} would be empty, so nothing was replaced")


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's column count, row count, total trips and revenue for reconciliation.

    A total is null if the table lacks its source column, and 0 if the table is empty.
    """

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        trips, revenue = F.lit(None), F.lit(None)
        if "nb_trips" in table.columns:
            trips = coalesce_zero(F.sum("nb_trips"))
        if "total_revenue_usd" in table.columns:
            revenue = coalesce_zero(exact_sum("total_revenue_usd"))
        return table.agg(
            F.lit(name).alias("table_name"),
            F.lit(len(table.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            trips.cast("bigint").alias("total_trips"),
            revenue.cast("double").alias("total_revenue_usd"),
        )

    return union_by_name(compute_totals(name, table) for name, table in tables.items())


def count_rows_per_day(
    table_name: str, table: DataFrame, date_column: str
) -> DataFrame:
    """Count a table's rows by date, returning ``table_name``, ``day`` and ``row_count``."""
    by_day = table.groupBy(
        F.lit(table_name).alias("table_name"), F.col(date_column).alias("day")
    )
    return by_day.agg(F.count("*").alias("row_count"))
