"""Incrementally update silver and the daily mart from new trip files between monthly rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.operators import marts
from fareline.operators.cleaning import filter_valid_trips, with_pickup_date
from fareline.periods import REPORTING_PERIOD, Period
from fareline.plans.silver import merge_into_silver
from fareline.sources.lake import GoldLayer, SilverLayer
from fareline.sources.trip_files import read_listed_trip_files
from fareline.streaming.sinks import UpsertWriter, start


def track_daily_mart(
    file_stream: DataFrame,
    silver_dir: str,
    gold_dir: str,
    checkpoint: str,
    every: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> StreamingQuery:
    """Merge the files listed by ``stream_trip_files`` into silver and update the daily mart.

    Files are read exactly as in the monthly load. A duplicate may arrive any number of batches
    after the original. Silver already stores every trip by date, so deduplicating against it
    avoids a state store as large as the data. A day in the batch is recomputed only if its trip
    count differs between silver and the mart, which makes batch retries idempotent.
    """
    spark = file_stream.sparkSession
    silver = SilverLayer(spark, silver_dir).trips
    mart = GoldLayer(spark, gold_dir).kpi_daily
    upsert_writer = UpsertWriter(mart, ["day"], checkpoint)

    def recompute_stale_days(trips: DataFrame) -> DataFrame:
        period_trips = with_pickup_date(filter_valid_trips(trips)).filter(
            period.contains("pickup_date")
        )
        affected_trips = silver.read_partitions(silver.partitions_of(period_trips))
        daily_counts = affected_trips.groupBy("pickup_date").agg(
            F.count("*").alias("nb_trips")
        )
        stale_days = daily_counts.subtract(
            mart.read_or_empty().select("day", "nb_trips")
        )
        stale_day_trips = silver.read_partitions(silver.partitions_of(stale_days))
        return marts.kpi_daily(
            marts.aggregate_trip_totals(stale_day_trips, by=("day",))
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := sorted(row.path for row in batch_df.collect()):
            trips = read_listed_trip_files(spark, paths)
            merge_into_silver(silver_dir, trips)
            upsert_writer.apply(lambda: recompute_stale_days(trips), batch_id)

    return start(file_stream.writeStream.foreachBatch(write_batch), checkpoint, every)
