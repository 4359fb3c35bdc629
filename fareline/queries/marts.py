"""Queries that build the gold marts and the warehouse from an extract."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import marts, star, weather
from fareline.plans.gold import (
    build_gold,
    build_revenue_mart,
    refresh_revenue_mart,
    write_marts,
)
from fareline.plans.warehouse import publish_warehouse
from fareline.queries.extract import Extract, create_scratch_lake
from fareline.session import run_concurrently
from fareline.sources.lake import GoldLayer, SilverLayer
from fareline.sources.raw import RawLayer
from fareline.sources.tables import Table
from fareline.sources.warehouses import FolderWarehouse


def _create_scratch_gold(spark: SparkSession) -> GoldLayer:
    return GoldLayer(spark, create_scratch_lake(spark).gold)


def _write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    table.overwrite(df)
    return table.read()


def gold_kpi_daily(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the daily KPI mart and return it sorted by day."""
    kpi_daily = Extract(spark, extract_dir).daily()
    return _write_and_read_back(
        _create_scratch_gold(spark).kpi_daily, kpi_daily
    ).orderBy("day")


def gold_kpi_zone(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the zone KPI mart and return it sorted by descending trip count."""
    kpi_zone = Extract(spark, extract_dir).zone_mart()
    return _write_and_read_back(_create_scratch_gold(spark).kpi_zone, kpi_zone).orderBy(
        F.desc("nb_trips"), "zone_id"
    )


def gold_zone_day_performance(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the performance mart, partitioned by day, and return it."""
    extract = Extract(spark, extract_dir)
    performance = marts.zone_day_performance(
        marts.aggregate_trip_totals(extract.trips()), extract.zones()
    )
    return _write_and_read_back(_create_scratch_gold(spark).performance, performance)


def gold_api_exports(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the API export, partitioned by day, and return it."""
    extract = Extract(spark, extract_dir)
    export = marts.zone_day_export(
        marts.aggregate_trip_totals(extract.trips()), extract.zones()
    )
    return _write_and_read_back(_create_scratch_gold(spark).api_exports, export)


def gold_weather_impact(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the weather impact mart and return it."""
    extract = Extract(spark, extract_dir)
    impact = marts.weather_impact(
        extract.daily(), weather.weather_daily(extract.weather())
    )
    return _write_and_read_back(_create_scratch_gold(spark).weather_impact, impact)


def weather_daily(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Aggregate temperature, precipitation and wind for each date with weather data."""
    return weather.weather_daily(Extract(spark, extract_dir).weather())


def silver_to_gold(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the gold marts from stored silver tables and return their control totals."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    silver = SilverLayer(spark, lake.silver)
    writes = [
        partial(silver.trips.overwrite, extract.clean_trips()),
        partial(silver.weather.overwrite, extract.weather()),
        partial(RawLayer(spark, lake.raw).zones.overwrite, extract.zone_lookup()),
    ]
    run_concurrently(spark, writes)
    return build_gold(spark, lake.raw, lake.silver, lake.gold).drop("column_count")


def gold_incremental_refresh(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the zone-day revenue mart, apply the republished files and return the changes."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    raw_trips = extract.raw_trips()
    build_revenue_mart(lake.gold, raw_trips)
    return refresh_revenue_mart(
        lake.gold, raw_trips, extract.raw_trips("trip_reissues")
    )


def gold_to_warehouse(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Publish stored marts to the warehouse and return its control totals."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    gold = GoldLayer(spark, lake.gold)
    write_marts(
        gold, extract.trips(), extract.weather(), extract.zones(), with_export=False
    )
    return publish_warehouse(spark, lake.gold, FolderWarehouse(spark, lake.warehouse))


def warehouse_dim_date(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the date dimension of the star schema."""
    return star.dim_date(Extract(spark, extract_dir).daily())


def warehouse_dim_zone(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the zone dimension of the star schema."""
    return star.dim_zone(Extract(spark, extract_dir).zone_mart())


def warehouse_dim_weather(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the weather dimension of the star schema."""
    extract = Extract(spark, extract_dir)
    daily_weather = weather.weather_daily(extract.weather())
    return star.dim_weather(marts.weather_impact(extract.daily(), daily_weather))


def warehouse_star_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Publish the fact table and the date and weather dimensions, then query demand by weather."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    kpi_daily = _write_and_read_back(
        GoldLayer(spark, lake.gold).kpi_daily, extract.daily()
    )
    impact = marts.weather_impact(kpi_daily, weather.weather_daily(extract.weather()))
    tables = {
        "fact_trips": star.fact_trips(kpi_daily),
        "dim_date": star.dim_date(kpi_daily),
        "dim_weather": star.dim_weather(impact),
    }
    warehouse = FolderWarehouse(spark, lake.warehouse)
    run_concurrently(
        spark, (partial(warehouse.replace, name, df) for name, df in tables.items())
    )
    return star.demand_by_weather(*map(warehouse.read, tables))
