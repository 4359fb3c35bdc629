"""Metrics for comparing pseudonymised meter vendors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.clock import format_month
from fareline.functions.numbers import exact_mean, to_hundredths, nan_to_null


def monthly_vendor_summary(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue, revenue share and average tip by vendor and pickup month.

    Trips without a vendor are grouped under a null pseudonym.
    """
    vendor_totals = trips.groupBy(
        F.trunc("pickup_date", "month").alias("first_day"), "vendor_pseudo"
    ).agg(
        F.count("*").alias("nb_trips"),
        F.sum(to_hundredths("fare_amount")).alias("cents"),
        exact_mean(nan_to_null("tip_amount")).alias("avg_tip_usd"),
    )
    month_cents = F.sum("cents").over(Window.partitionBy("first_day"))
    return vendor_totals.select(
        format_month("first_day").alias("month"),
        "vendor_pseudo",
        "nb_trips",
        (F.col("cents") / 100).alias("total_revenue_usd"),
        (F.col("cents") / month_cents).alias("revenue_share"),
        "avg_tip_usd",
    )
