"""Schemas for the lake's source feeds and its silver and gold tables.

A schema is an ordered mapping from column name to Spark SQL type. Trip and weather timestamps are
in the city's local time and all others are in UTC. Both are stored as ``timestamp_ntz``, so that no
result depends on the session time zone.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

CITY_TIME_ZONE = "America/New_York"

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"
TRIP_TIMES = (PICKUP_TIME, DROPOFF_TIME)
TRIP_ZONES = (PICKUP_ZONE, DROPOFF_ZONE)

TRIP_SCHEMA: Columns = {
    "vendorid": "bigint",
    PICKUP_TIME: "timestamp_ntz",
    DROPOFF_TIME: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "store_and_fwd_flag": "string",
    PICKUP_ZONE: "bigint",
    DROPOFF_ZONE: "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}

RAW_TRIP_SCHEMA: Columns = {"file_month": "string", **TRIP_SCHEMA}

ZONE_LOOKUP_SCHEMA: Columns = {
    "LocationID": "bigint",
    "Borough": "string",
    "Zone": "string",
    "service_zone": "string",
}

WEATHER_DOWNLOAD_SCHEMA: Columns = {
    "doc_id": "bigint",
    "file_month": "string",
    "loaded_at": "timestamp_ntz",
    "body": "string",
}

WEATHER_MEASURES: Columns = {
    "temperature_2m": "double",
    "precipitation": "double",
    "windspeed_10m": "double",
    "weathercode": "bigint",
}

LOAD_REQUEST_SCHEMA: Columns = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "target_month": "string",
}

SUMMARY_REQUEST_SCHEMA: Columns = {
    "request_id": "bigint",
    "date_from": "string",
    "date_to": "string",
}

MESSAGE_KEY: Columns = {
    "topic": "string",
    "partition_no": "int",
    "msg_offset": "bigint",
}

MESSAGE_SCHEMA: Columns = {
    **MESSAGE_KEY,
    "received_at": "timestamp_ntz",
    "payload": "string",
}

COORDINATES: Columns = {
    "pickup_lat": "double",
    "pickup_lon": "double",
    "dropoff_lat": "double",
    "dropoff_lon": "double",
}

# Fields required in every message, in the order that validation errors are reported.
REQUIRED_EVENT_FIELDS: Columns = {
    "taxi_id": "bigint",
    **COORDINATES,
    "speed": "int",
    "fare": "double",
    "timestamp": "double",
}

# Meters send the three numeric fields quoted or unquoted, so all optional fields are strings.
OPTIONAL_EVENT_FIELDS: Columns = {
    "total_amount": "string",
    "trip_distance": "string",
    "passenger_count": "string",
    "pickup_borough": "string",
    "payment_type": "string",
}

RIDE_SCHEMA: Columns = {
    "taxi_id": "bigint",
    "event_time": "timestamp_ntz",
    **COORDINATES,
    "speed": "int",
    "fare": "double",
}

RIDE_EVENT_SCHEMA: Columns = {
    "event_id": "bigint",
    "received_at": "timestamp_ntz",
    **RIDE_SCHEMA,
    **OPTIONAL_EVENT_FIELDS,
}

CLEAN_TRIP_SCHEMA: Columns = {
    **{name: dtype for name, dtype in TRIP_SCHEMA.items() if name != "vendorid"},
    "pickup_date": "date",
    "vendor_pseudo": "string",
}

CLEAN_WEATHER_SCHEMA: Columns = {
    "datetime": "string",
    **WEATHER_MEASURES,
    "date": "date",
}

_ZONE_FIELDS: Columns = {
    "zone_id": "bigint",
    "zone_name": "string",
    "borough": "string",
}

KPI_DAILY_SCHEMA: Columns = {
    "day": "date",
    "nb_trips": "bigint",
    "avg_distance_km": "double",
    "avg_fare_usd": "double",
    "total_revenue_usd": "double",
    "avg_passengers": "double",
}

KPI_ZONE_SCHEMA: Columns = {
    **_ZONE_FIELDS,
    "service_zone": "string",
    "nb_trips": "bigint",
    "avg_fare_usd": "double",
    "avg_distance_km": "double",
    "total_revenue_usd": "double",
}

PERFORMANCE_SCHEMA: Columns = {
    "day": "date",
    **_ZONE_FIELDS,
    "nb_trips": "bigint",
    "total_revenue_usd": "double",
    "avg_fare_usd": "double",
    "avg_distance_km": "double",
    "avg_passengers": "double",
    "avg_tip_usd": "double",
}

WEATHER_IMPACT_SCHEMA: Columns = {
    "day": "date",
    "nb_trips": "bigint",
    "avg_fare_usd": "double",
    "total_revenue_usd": "double",
    "avg_temp_c": "double",
    "min_temp_c": "double",
    "max_temp_c": "double",
    "total_precip_mm": "double",
    "avg_wind_kmh": "double",
    "weather_condition": "string",
    "temp_category": "string",
}

API_EXPORT_SCHEMA: Columns = {
    "day": "date",
    **_ZONE_FIELDS,
    "nb_trips": "bigint",
    "avg_fare_usd": "double",
}

ZONE_DAY_REVENUE_SCHEMA: Columns = {
    "day": "date",
    "zone_id": "bigint",
    "nb_trips": "bigint",
    "total_revenue_usd": "double",
}


def to_ddl(columns: Columns) -> str:
    """Convert a schema to a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
