"""Propagate republished monthly files, including deletions and corrections, through the lake."""

from datetime import date

from pyspark.sql import DataFrame

from fareline.frames import union_by_name
from fareline.operators.cleaning import clean_trips, collect_pickup_dates
from fareline.periods import REPORTING_PERIOD, Period, is_in_days
from fareline.plans.gold import build_gold
from fareline.plans.ingest_trips import replace_trip_months
from fareline.plans.warehouse import publish_warehouse
from fareline.sources import files
from fareline.sources.lake import Lake, SilverLayer
from fareline.sources.raw import RawLayer, collect_file_months
from fareline.sources.trip_files import conform_trips
from fareline.sources.warehouses import FolderWarehouse, Warehouse


def apply_republished_months(
    lake: Lake,
    incoming: DataFrame,
    period: Period = REPORTING_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite or add complete raw months and update each existing layer to match a full rebuild.

    Only pickup dates present in the old or new files are reprocessed. They are read from all
    months, since a deleted trip may also exist in another file. The dates are saved to a marker
    file before the old files are overwritten, so an interrupted run can be recovered by rerunning
    it. A stage failure propagates and downstream stages do not run.

    Returns:
        A change summary for each month in the raw layer.
    """
    spark = incoming.sparkSession
    incoming = conform_trips(incoming)
    raw = RawLayer(spark, lake.raw).trips
    silver = SilverLayer(spark, lake.silver).trips
    marker_path = f"{lake.raw}/_republished_days"
    days = collect_pickup_dates(
        union_by_name([raw.read(collect_file_months(incoming)), incoming])
    )
    days.update(map(date.fromisoformat, files.read_marker(spark, marker_path).split()))
    files.write_marker(spark, marker_path, " ".join(map(str, sorted(days))))

    report = replace_trip_months(lake.raw, incoming)
    if files.exists(spark, silver.path):
        raw.require_finished()
        trips = clean_trips(raw.read()).filter(is_in_days("pickup_date", days))
        silver.replace_partitions([f"pickup_date={day}" for day in sorted(days)], trips)
        if files.exists(spark, lake.gold):
            build_gold(spark, lake.raw, lake.silver, lake.gold, period, only_days=days)
        if warehouse or files.exists(spark, lake.warehouse):
            publish_warehouse(
                spark, lake.gold, warehouse or FolderWarehouse(spark, lake.warehouse)
            )
    files.write_marker(spark, marker_path)
    return report
