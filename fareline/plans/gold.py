"""Gold job: build the marts from the silver layer."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.frames import cached
from fareline.operators import marts
from fareline.operators.changes import diff_revenue_marts
from fareline.operators.cleaning import clean_trips, collect_pickup_dates
from fareline.operators.quality import control_totals
from fareline.operators.weather import weather_daily
from fareline.operators.zones import normalize_zones
from fareline.periods import REPORTING_PERIOD, Period, is_in_days
from fareline.session import run_concurrently
from fareline.sources.lake import GoldLayer, SilverLayer
from fareline.sources.raw import RawLayer, collect_file_months
from fareline.sources.scratch import materialize
from fareline.sources.tables import Table
from fareline.sources.trip_files import conform_trips


def write_marts(
    gold: GoldLayer,
    trips: DataFrame,
    weather: DataFrame,
    zones: DataFrame,
    with_export: bool = True,
    only_days: Collection[date] | None = None,
) -> list[Table]:
    """Overwrite the marts in a single pass over the cleaned trips and return the tables written.

    The export can be skipped when only feeding the warehouse, which does not read it. If
    ``only_days`` is set, marts partitioned by day have only those partitions overwritten.
    """

    def write_mart(table: Table, df: DataFrame) -> None:
        if only_days is None or not table.partition_by or not table.exists():
            table.overwrite(df)
        else:
            partitions = [f"day={day}" for day in only_days]
            table.replace_partitions(
                partitions, df.filter(is_in_days("day", only_days))
            )

    with cached(marts.aggregate_trip_totals(trips)) as totals:
        daily = marts.kpi_daily(totals)
        outputs = [
            (gold.kpi_daily, daily.orderBy("day")),
            (
                gold.kpi_zone,
                marts.kpi_zone(totals, zones).orderBy(F.desc("nb_trips"), "zone_id"),
            ),
            (gold.weather_impact, marts.weather_impact(daily, weather_daily(weather))),
            (gold.performance, marts.zone_day_performance(totals, zones)),
        ]
        if with_export:
            outputs.append((gold.api_exports, marts.zone_day_export(totals, zones)))
        run_concurrently(
            trips.sparkSession, (partial(write_mart, *output) for output in outputs)
        )
    return [table for table, _ in outputs]


def build_gold(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    gold_dir: str,
    period: Period = REPORTING_PERIOD,
    only_days: Collection[date] | None = None,
) -> DataFrame:
    """Rebuild the five marts and return the control totals of the written tables.

    Only silver trip partitions within ``period`` are scanned. Zone names come from the raw layer.
    Pass the dates that changed in silver as ``only_days`` to leave other day partitions untouched.
    """
    silver = SilverLayer(spark, silver_dir)
    written_tables = write_marts(
        GoldLayer(spark, gold_dir),
        silver.trips.read().filter(period.contains("pickup_date")),
        silver.weather.read(),
        normalize_zones(RawLayer(spark, raw_dir).zones.read()),
        only_days=only_days,
    )
    return control_totals({table.name: table.read() for table in written_tables})


def _zone_day_revenue(raw: DataFrame, predicate: Column) -> DataFrame:
    return marts.zone_day_revenue(
        marts.aggregate_trip_totals(clean_trips(raw).filter(predicate))
    )


def build_revenue_mart(
    gold_dir: str, raw: DataFrame, period: Period = REPORTING_PERIOD
) -> None:
    """Write trip counts and revenue by day and zone. Update them with ``refresh_revenue_mart``."""
    mart = GoldLayer(raw.sparkSession, gold_dir).zone_day_revenue
    mart.overwrite(
        _zone_day_revenue(conform_trips(raw), period.contains("pickup_date"))
    )


def refresh_revenue_mart(
    gold_dir: str,
    raw: DataFrame,
    incoming: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Incrementally refresh the revenue mart from republished files and return the changes.

    Only days present in the old or new version of an incoming file are recomputed, and only
    partitions that differ from the stored mart are overwritten. The refresh is idempotent.

    Args:
        raw: The monthly files that the mart was built from.
        incoming: Complete monthly files, either new or replacing months in ``raw``. Deduplication
            uses the columns common to both inputs.
    """
    mart = GoldLayer(raw.sparkSession, gold_dir).zone_day_revenue
    raw, incoming = conform_trips(raw), conform_trips(incoming)
    common_columns = [f"`{name}`" for name in raw.columns if name in incoming.columns]
    raw, incoming = raw.select(common_columns), incoming.select(common_columns)
    is_replaced = F.col("file_month").isin(collect_file_months(incoming))

    affected_days = collect_pickup_dates(raw.filter(is_replaced).union(incoming))
    days = [day for day in affected_days if day in period]

    updated_trips = raw.filter(~is_replaced).union(incoming)
    with cached(
        _zone_day_revenue(updated_trips, is_in_days("pickup_date", days))
    ) as recomputed:
        existing = mart.read().filter(F.col("day").isin(days))
        # Materialize the diff because its source files are about to be overwritten.
        changes = materialize(diff_revenue_marts(existing, recomputed))
        replacement_rows = recomputed.join(changes, "day", "left_semi")
        mart.replace_partitions(mart.partitions_of(changes), replacement_rows)
    return changes
