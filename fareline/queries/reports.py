"""Dashboard summaries and chart data, computed from an extract."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import marts, reports, weather
from fareline.periods import FIRST_QUARTERS
from fareline.queries.extract import Extract, create_scratch_lake
from fareline.sources.lake import GoldLayer, SilverLayer
from fareline.sources.scratch import materialize


def trip_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the daily KPI mart and compute each requested summary from it."""
    extract = Extract(spark, extract_dir)
    mart = GoldLayer(spark, create_scratch_lake(spark).gold).kpi_daily
    mart.overwrite(extract.daily())
    return reports.trip_summaries(mart.read(), extract.table("summary_requests"))


def weather_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the silver weather table and return a single-row summary of it."""
    table = SilverLayer(spark, create_scratch_lake(spark).silver).weather
    table.overwrite(Extract(spark, extract_dir).weather())
    return weather.weather_summary(table.read())


def season_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute the overall KPIs for both first quarters combined."""
    return reports.season_summary(Extract(spark, extract_dir).daily(FIRST_QUARTERS))


def monthly_comparison(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compare both first quarters month by month."""
    return reports.monthly_comparison(Extract(spark, extract_dir).daily(FIRST_QUARTERS))


def daily_overlay(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return daily trip counts for both first quarters, aligned by calendar day."""
    return reports.daily_overlay(Extract(spark, extract_dir).daily(FIRST_QUARTERS))


def top_zones(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the top 15 pickup zones by revenue."""
    return reports.top_zones(Extract(spark, extract_dir).zone_mart())


def dashboard_scaled_figures(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Scale the performance page's revenue and trips to thousands and millions, with labels."""
    extract = Extract(spark, extract_dir)
    totals = materialize(marts.aggregate_trip_totals(extract.trips()))
    return reports.scaled_metrics(
        marts.kpi_daily(totals), marts.kpi_zone(totals, extract.zones())
    )


def demand_weather_pairs(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Join each day's trip count with its mean temperature and total precipitation."""
    extract = Extract(spark, extract_dir)
    return reports.demand_weather_pairs(extract.daily(), extract.weather_features())


def temperature_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Fit a linear regression of daily trip count on mean temperature for each year."""
    return reports.demand_trend(demand_weather_pairs(spark, extract_dir), "avg_temp")


def precipitation_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Fit a linear regression of daily trip count on total precipitation for each year."""
    return reports.demand_trend(
        demand_weather_pairs(spark, extract_dir), "total_precip"
    )
