"""Trip validation, deduplication and pseudonymization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.schemas import PICKUP_TIME, TRIP_TIMES, TRIP_ZONES


@dataclass(frozen=True)
class Limit:
    """Valid range for a column: above zero and below ``high``, or equal to it if ``inclusive``."""

    column: str
    high: float
    inclusive: bool = False

    def holds(self) -> Column:
        """Check the range. Null yields null; NaN fails because Spark sorts it above infinity."""
        value = F.col(self.column)
        return (value > 0) & (
            value <= self.high if self.inclusive else value < self.high
        )


REQUIRED_TRIP_COLUMNS = (*TRIP_TIMES, *TRIP_ZONES)
RIDE_KEY = ("vendorid", *REQUIRED_TRIP_COLUMNS)

FARE_LIMIT = Limit("fare_amount", 500)
DISTANCE_LIMIT = Limit("trip_distance", 200)
PASSENGER_LIMIT = Limit("passenger_count", 8, inclusive=True)
TRIP_LIMITS = (FARE_LIMIT, DISTANCE_LIMIT, PASSENGER_LIMIT)

OUTLIER_LIMITS = (
    Limit("trip_distance", 100),
    Limit("total_amount", math.inf, inclusive=True),
)


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))


def drop_missing(
    df: DataFrame, columns: Sequence[str] = REQUIRED_TRIP_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of ``columns``: by default both timestamps and both zones."""
    return df.filter(all_not_null(columns))


def filter_within_limits(
    trips: DataFrame, limits: Sequence[Limit] = TRIP_LIMITS
) -> DataFrame:
    """Keep the trips that pass every range check in ``limits``."""
    return trips.filter(reduce(and_, (limit.holds() for limit in limits)))


def deduplicate(trips: DataFrame) -> DataFrame:
    """Remove duplicate trips within and across monthly files.

    Trips have no id, so all columns except ``file_month`` are compared, even those no mart reads.
    Duplicates are combined map-side before the shuffle, so a heavily duplicated trip does not
    cause partition skew.
    """
    return trips.drop("file_month").distinct()


def deduplicate_by(
    df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep one whole row per key, optionally adding the key's row count as ``count_as``.

    The row that sorts first is kept, so the result does not depend on row order or task retries.
    """
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        F.min(F.struct(*value_columns)).alias("kept"), F.count("*").alias("versions")
    )
    count_columns = [F.col("versions").alias(count_as)] if count_as else []
    return deduplicated.select(*keys, "kept.*", *count_columns)


def pseudonymize(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Replace an id with the hex SHA-256 of its string value, in place or renamed to ``output``.

    The hash is unsalted, so small ids can be recovered by brute force: this is not anonymization.
    """
    hashed = df.withColumn(output or column, F.sha2(F.col(column).cast("string"), 256))
    return hashed if output in (None, column) else hashed.drop(column)


def impute_missing(df: DataFrame, column: str, value: float) -> DataFrame:
    """Replace null and NaN in one column with a constant."""
    return df.fillna({column: value})


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add the wall-clock date of the pickup as ``pickup_date``."""
    return trips.withColumn("pickup_date", F.col(PICKUP_TIME).cast("date"))


def filter_valid_trips(raw: DataFrame) -> DataFrame:
    """Keep the trips that have both timestamps and both zones, and pass the range checks."""
    return filter_within_limits(drop_missing(raw))


def collect_pickup_dates(raw: DataFrame) -> set[date]:
    """Collect the pickup dates for which the raw trips contribute rows to the silver layer."""
    dates = with_pickup_date(filter_valid_trips(raw)).select("pickup_date").distinct()
    return {row.pickup_date for row in dates.collect()}


def prepare_trips(raw: DataFrame) -> DataFrame:
    """Validate and deduplicate trips and add ``pickup_date``, leaving the vendor id unhashed."""
    return with_pickup_date(deduplicate(filter_valid_trips(raw)))


def hide_vendor(trips: DataFrame) -> DataFrame:
    """Replace the vendor id with its pseudonym, ``vendor_pseudo``."""
    return pseudonymize(trips, "vendorid", "vendor_pseudo")


def clean_trips(raw: DataFrame) -> DataFrame:
    """Build silver trips: validate, deduplicate, add ``pickup_date`` and hash the vendor id.

    A downstream filter on ``pickup_date`` is pushed down through the deduplication to the scan.
    """
    return hide_vendor(prepare_trips(raw))


def screen_outliers(raw: DataFrame) -> DataFrame:
    """Apply light cleaning: drop distance and amount outliers, deduplicate and hash the vendor."""
    return pseudonymize(
        deduplicate(filter_within_limits(raw, OUTLIER_LIMITS)), "vendorid"
    )
