"""Temporary views that let analysts query the cleaned tables with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from fareline.periods import REPORTING_PERIOD, Period

# Pre-aggregate by zone and month so that trip rows are not joined or expanded per grouping set.
_BOROUGH_MONTH_TOTALS_SQL = """
WITH zone_months AS (
    SELECT pulocationid AS zone_id,
           trunc(pickup_date, 'month') AS first_day,
           count(*) AS trips,
           sum(rint(fare_amount * 100)) AS cents
    FROM taxi
    WHERE pickup_date BETWEEN :first AND :last
    GROUP BY ALL
),
labelled AS (
    SELECT coalesce(borough, 'Unknown') AS in_borough,
           date_format(first_day, 'yyyy-MM') AS in_month,
           zone_id, trips, cents
    FROM zone_months LEFT JOIN zones USING (zone_id)
)
SELECT CASE grouping_id(in_borough, in_month)
           WHEN 0 THEN 'borough_month' WHEN 1 THEN 'borough' WHEN 2 THEN 'month' ELSE 'total'
       END AS level,
       coalesce(in_borough, 'ALL') AS borough,
       coalesce(in_month, 'ALL') AS month,
       sum(trips) AS nb_trips,
       count(DISTINCT zone_id) AS nb_zones,
       sum(cents) / 100 AS total_revenue_usd,
       sum(cents) / sum(trips) / 100 AS avg_fare_usd
FROM labelled
GROUP BY CUBE (in_borough, in_month)
"""


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def borough_month_totals(
    spark: SparkSession, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Aggregate the ``taxi`` and ``zones`` views by borough and month, with subtotals."""
    return spark.sql(
        _BOROUGH_MONTH_TOTALS_SQL, args={"first": period.first, "last": period.last}
    )
