"""Warehouse job: publish the gold marts as a star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.quality import control_totals
from fareline.operators.star import build_star_schema
from fareline.session import run_concurrently
from fareline.sources.lake import GoldLayer
from fareline.sources.warehouses import Warehouse


def publish_warehouse(
    spark: SparkSession, gold_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the six star schema tables and return control totals read back from the warehouse.

    Nothing is written unless all four source marts are complete. The writes are not atomic across
    tables, so the job must be rerun after a failure.
    """
    gold = GoldLayer(spark, gold_dir)
    tables = build_star_schema(
        gold.kpi_daily.read(),
        gold.kpi_zone.read(),
        gold.performance.read(),
        gold.weather_impact.read(),
    )
    run_concurrently(
        spark, (partial(warehouse.replace, name, df) for name, df in tables.items())
    )
    return control_totals({name: warehouse.read(name) for name in tables})
