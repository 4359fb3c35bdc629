"""Lake folder layout and table definitions for the silver and gold layers."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from fareline import schemas
from fareline.sources.tables import Table


@dataclass(frozen=True)
class Lake:
    """The location of each layer, as a path or URI accessible from every executor."""

    landing: str
    raw: str
    silver: str
    gold: str
    warehouse: str
    live: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a lake with one subfolder per layer under ``root``."""
        return cls(*(f"{root.rstrip('/')}/{layer.name}" for layer in fields(cls)))


class SilverLayer:
    """The cleaned tables of the silver layer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.trips = Table(
            spark,
            f"{folder}/taxi_clean",
            schemas.CLEAN_TRIP_SCHEMA,
            ("pickup_date",),
            extensible=True,
        )
        self.weather = Table(
            spark, f"{folder}/weather_clean", schemas.CLEAN_WEATHER_SCHEMA
        )


class GoldLayer:
    """The data marts of the gold layer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.kpi_daily = Table(spark, f"{folder}/kpi_daily", schemas.KPI_DAILY_SCHEMA)
        self.kpi_zone = Table(spark, f"{folder}/kpi_zone", schemas.KPI_ZONE_SCHEMA)
        self.performance = Table(
            spark, f"{folder}/dm_performance", schemas.PERFORMANCE_SCHEMA, ("day",)
        )
        self.weather_impact = Table(
            spark, f"{folder}/dm_weather_impact", schemas.WEATHER_IMPACT_SCHEMA
        )
        self.api_exports = Table(
            spark, f"{folder}/api_exports", schemas.API_EXPORT_SCHEMA, ("day",)
        )
        self.zone_day_revenue = Table(
            spark,
            f"{folder}/zone_day_revenue",
            schemas.ZONE_DAY_REVENUE_SCHEMA,
            ("day",),
        )
