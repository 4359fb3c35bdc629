"""Monthly job: run the pipeline from the landing zone to the warehouse."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.load_requests import (
    FAILED,
    NOT_AVAILABLE,
    PUBLICATION_LAG_MONTHS,
    utc_today,
)
from fareline.periods import REPORTING_PERIOD, Period
from fareline.plans.gold import build_gold
from fareline.plans.ingest_trips import ingest_trip_month
from fareline.plans.ingest_weather import ingest_weather_month
from fareline.plans.silver import build_silver
from fareline.plans.warehouse import publish_warehouse
from fareline.session import run_concurrently
from fareline.sources.lake import Lake
from fareline.sources.warehouses import FolderWarehouse, Warehouse

log = logging.getLogger(__name__)

STAGES = ("silver", "gold", "warehouse")


@dataclass(frozen=True)
class MonthlyRun:
    """Ingestion statuses and completed stages of one monthly run."""

    month: str
    trip_status: str
    weather_status: str
    stages: tuple[str, ...]

    @property
    def rebuilt(self) -> bool:
        """Whether the run completed all stages, including the warehouse."""
        return self.stages == STAGES


class WeatherLoadError(ValueError):
    """The month's weather data is missing or invalid. ``run`` holds the ingestion statuses."""

    def __init__(self, run: MonthlyRun) -> None:
        super().__init__(f"no sound weather for {run.month}, so nothing was rebuilt")
        self.run = run


def _log_row_counts(stage: str, report: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        counts = report.groupBy("table_name").sum("row_count").collect()
        log.info("%s rebuilt: %s", stage, dict(sorted(counts)))


def run_month(
    spark: SparkSession,
    lake: Lake,
    month: str | None = None,
    run_date: date | None = None,
    *,
    lag: int = PUBLICATION_LAG_MONTHS,
    period: Period = REPORTING_PERIOD,
    warehouse: Warehouse | None = None,
    stop_after: str = STAGES[-1],
    require_weather: bool = False,
) -> MonthlyRun:
    """Ingest one month's trips and weather, then rebuild silver, gold and the warehouse in order.

    If the month's trips are not published yet, the run exits cleanly without rebuilding. If they
    are already stored, the rebuild still runs, so an interrupted run can be recovered by rerunning
    it. A stage failure propagates and downstream stages do not run.

    Args:
        month: The month as ``yyyy-MM``. Defaults to ``lag`` months before ``run_date``.
        warehouse: The target warehouse. Defaults to the lake's warehouse directory.
        stop_after: The last stage to run, e.g. to inspect silver before publishing.
        require_weather: Raise ``WeatherLoadError`` instead of continuing without the month's
            weather.
    """
    stages = STAGES[: STAGES.index(stop_after) + 1]
    ingest_args = (spark, lake.landing, lake.raw, month, run_date or utc_today(), lag)
    tasks = [
        partial(ingest_trip_month, *ingest_args),
        partial(ingest_weather_month, *ingest_args),
    ]
    trips, weather = run_concurrently(spark, tasks)
    log.info("%s: trips %s, weather %s", trips.month, trips.status, weather.status)
    if require_weather and weather.status == FAILED:
        raise WeatherLoadError(
            MonthlyRun(trips.month, trips.status, weather.status, stages=())
        )
    if trips.status == NOT_AVAILABLE:
        stages = ()

    target = warehouse or FolderWarehouse(spark, lake.warehouse)
    jobs = {
        "silver": partial(build_silver, spark, lake.raw, lake.silver),
        "gold": partial(build_gold, spark, lake.raw, lake.silver, lake.gold, period),
        "warehouse": partial(publish_warehouse, spark, lake.gold, target),
    }
    for stage in stages:
        _log_row_counts(stage, jobs[stage]())
    return MonthlyRun(trips.month, trips.status, weather.status, stages)
