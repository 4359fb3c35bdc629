"""The live layer: the tables maintained by streaming queries, and their checkpoints."""

from dataclasses import replace

from pyspark.sql import SparkSession

from fareline.schemas import (
    COORDINATES,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    RIDE_SCHEMA,
    Columns,
)
from fareline.sources.tables import Table
from fareline.sources.versions import KeyedTable, VersionedTable

RECEIPT_DATE_FIELDS: Columns = {"year": "int", "month": "int", "day": "int"}

LIVE_EVENT_SCHEMA: Columns = {
    **MESSAGE_KEY,
    "event_id": "string",
    "taxi_id": "bigint",
    "timestamp": "double",
    **COORDINATES,
    "speed": "int",
    "fare": "double",
    "ingested_at": "timestamp_ntz",
    "total_amount": "double",
    "trip_distance": "double",
    "passenger_count": "double",
    "pickup_borough": "string",
    "payment_type": "string",
}

REJECTED_MESSAGE_SCHEMA: Columns = {
    **MESSAGE_KEY,
    "reason": "string",
    "field": "string",
    "payload": "string",
}

LIVE_KPI_SCHEMA: Columns = {
    "events_count": "bigint",
    "avg_amount": "double",
    "sum_amount": "double",
    "avg_distance": "double",
    "nb_anomalies": "bigint",
    "alert": "boolean",
}

PANEL_SCHEMA: Columns = {
    "panel": "string",
    "label": "string",
    "nb_events": "bigint",
    "share": "double",
    "avg_amount": "double",
}

ALERT_SCHEMA: Columns = {
    "event_id": "bigint",
    "taxi_id": "bigint",
    "event_time": "timestamp_ntz",
    "pickup_borough": "string",
    "pickup_lat": "double",
    "pickup_lon": "double",
    "amount": "double",
}

BOROUGH_WINDOW_SCHEMA: Columns = {
    "window_start": "timestamp_ntz",
    "borough": "string",
    "nb_events": "bigint",
    "sum_amount": "double",
    "nb_anomalies": "bigint",
}

WEATHER_HOUR_SCHEMA: Columns = {
    "local_hour": "timestamp_ntz",
    "nb_events": "bigint",
    "avg_speed": "double",
    "temperature_2m": "double",
    "precipitation": "double",
}

LATEST_RIDE_SCHEMA: Columns = {
    "taxi_id": "bigint",
    "event_id": "bigint",
    "event_time": "timestamp_ntz",
    "dropoff_lat": "double",
    "dropoff_lon": "double",
    "speed": "int",
    "fare": "double",
    "nb_events": "bigint",
}

SHIFT_SCHEMA: Columns = {
    "taxi_id": "bigint",
    "shift_start": "timestamp_ntz",
    "shift_end": "timestamp_ntz",
    "nb_events": "bigint",
    "total_fare": "double",
}


def archive_table(spark: SparkSession, path: str) -> Table:
    """Return the raw message archive, stored as JSON and partitioned by receipt date."""
    columns = {**MESSAGE_SCHEMA, **RECEIPT_DATE_FIELDS}
    return Table(
        spark,
        path,
        columns,
        tuple(RECEIPT_DATE_FIELDS),
        file_format="json",
        gather=False,
    )


class LiveLayer:
    """The live layer's tables under a common root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder

        def make_table(
            name: str, columns: Columns, partition_cols: Columns | None = None
        ) -> Table:
            partition_cols = partition_cols or {}
            return Table(
                spark,
                f"{folder}/{name}",
                {**columns, **partition_cols},
                tuple(partition_cols),
            )

        # A micro-batch spans only one or two dates, so rebalancing by date would just add a shuffle.
        def make_receipt_date_table(name: str, columns: Columns) -> Table:
            return replace(make_table(name, columns, RECEIPT_DATE_FIELDS), gather=False)

        self.archive = archive_table(spark, f"{folder}/archive")
        self.events = make_receipt_date_table("events", LIVE_EVENT_SCHEMA)
        self.rejects = make_receipt_date_table("rejects", REJECTED_MESSAGE_SCHEMA)
        self.kpis = VersionedTable(spark, f"{folder}/kpis", LIVE_KPI_SCHEMA)
        self.panels = VersionedTable(spark, f"{folder}/panels", PANEL_SCHEMA)
        self.alerts = make_table("alerts", ALERT_SCHEMA)
        self.borough_windows = KeyedTable(
            spark,
            f"{folder}/borough_windows",
            BOROUGH_WINDOW_SCHEMA,
            keys=("window_start", "borough"),
        )
        self.weather_hours = VersionedTable(
            spark, f"{folder}/weather_hours", WEATHER_HOUR_SCHEMA
        )
        self.rides = replace(
            make_table("rides", RIDE_SCHEMA, {"batch_ms": "bigint"}), gather=False
        )
        self.latest_rides = KeyedTable(
            spark, f"{folder}/latest_rides", LATEST_RIDE_SCHEMA, keys=("taxi_id",)
        )
        self.shifts = make_table(
            "shifts", SHIFT_SCHEMA, {"first_day": "date", "last_day": "date"}
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.folder}/checkpoints/{stream_name}"
