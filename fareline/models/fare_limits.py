"""Compute fare outlier limits per pickup zone using iterative sigma clipping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.numbers import to_hundredths, coalesce_zero
from fareline.schemas import PICKUP_ZONE

# Prevents rounding error from removing a fare that lies exactly on a limit.
_TOLERANCE_USD = 0.000001


def fare_limits(
    trips: DataFrame, max_stddevs: float = 3, max_passes: int = 5
) -> DataFrame:
    """Return each zone's fare range and mean after sigma clipping, and the number of passes used.

    Each pass permanently removes fares more than ``max_stddevs`` population standard deviations
    from the mean of the remaining fares. Passes run on a per-zone histogram with at most one row
    per cent below the fare limit, so trips are scanned once and all passes share one shuffle.
    Once a pass removes nothing, later passes are no-ops.
    """
    fare, count = F.col("fare_amount"), F.col("count")
    histogram = trips.groupBy(F.col(PICKUP_ZONE).alias("zone_id"), fare).count()
    histogram = histogram.withColumn("removed_in", F.lit(None).cast("int"))

    zone_window = Window.partitionBy("zone_id")
    is_inlier = F.isnull("removed_in")
    nb_inliers = F.when(is_inlier, count)
    deviation = F.col("offset")
    for pass_number in range(1, max_passes + 1):
        mean = (
            F.sum(nb_inliers * to_hundredths(fare)).over(zone_window)
            / F.sum(nb_inliers).over(zone_window)
            / 100
        )
        stddev = F.sqrt(
            F.sum(nb_inliers * deviation * deviation).over(zone_window)
            / F.sum(nb_inliers).over(zone_window)
        )
        removal_pass = F.when(
            deviation > stddev * max_stddevs + _TOLERANCE_USD, pass_number
        )
        histogram = histogram.withColumn("offset", F.abs(fare - mean))
        histogram = histogram.withColumn(
            "removed_in", F.coalesce("removed_in", removal_pass)
        )

    return histogram.groupBy("zone_id").agg(
        F.sum(count).alias("nb_trips"),
        F.sum(nb_inliers).alias("nb_kept"),
        coalesce_zero(F.max("removed_in")).alias("rounds"),
        F.min(F.when(is_inlier, fare)).alias("low_fare"),
        F.max(F.when(is_inlier, fare)).alias("high_fare"),
        (F.sum(nb_inliers * to_hundredths(fare)) / F.sum(nb_inliers) / 100).alias(
            "mean_fare"
        ),
    )
