"""Date ranges covered by the marts and reports."""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first} and end on {self.last}"
            )

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def contains(self, day: str) -> Column:
        """Return a range predicate on a date column, allowing partition and row group pruning."""
        return F.col(day).between(self.first, self.last)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one ``day`` row per date in the period."""
        offsets = spark.range(self.days, numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias("day")
        )


@dataclass(frozen=True)
class Season:
    """A range of months repeated across several years."""

    years: tuple[int, ...]
    first_month: int
    last_month: int

    def period(self, year: int) -> Period:
        """Return the season's date range for ``year``."""
        _, last_day = monthrange(year, self.last_month)
        return Period(
            date(year, self.first_month, 1), date(year, self.last_month, last_day)
        )

    def contains(self, day: str) -> Column:
        """Return a predicate that checks whether a date column falls within the season."""
        return reduce(or_, (self.period(year).contains(day) for year in self.years))


def is_in_days(day: str, days: Iterable[date]) -> Column:
    """Match a date column against ``days`` using ranges, which push down unlike an IN list."""
    runs = groupby(
        enumerate(sorted(set(days))), lambda entry: entry[1].toordinal() - entry[0]
    )
    date_ranges = ([d for _, d in run] for _, run in runs)
    predicates = [
        Period(dates[0], dates[-1]).contains(day) for dates in date_ranges
    ] or [F.lit(False)]
    # Combine predicates pairwise to keep the expression tree shallow with hundreds of ranges.
    while len(predicates) > 1:
        predicates = [
            reduce(or_, predicates[i : i + 2]) for i in range(0, len(predicates), 2)
        ]
    return predicates[0]


REPORTING_PERIOD = Period(date(2024, 1, 1), date(2025, 3, 31))
FIRST_QUARTERS = Season(years=(2024, 2025), first_month=1, last_month=3)
