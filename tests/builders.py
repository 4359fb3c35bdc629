"""Test data builders. Each row builder returns a valid row and accepts column overrides."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fareline import schemas

NAN = float("nan")
INF = float("inf")
ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ISO_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "timestamp": datetime.fromisoformat,
}


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: schemas.Columns
) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Dates and timestamps may be ISO strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]

    def parse_value(value: object, dtype: str) -> object:
        return (
            _ISO_PARSERS[dtype](value)
            if dtype in _ISO_PARSERS and isinstance(value, str)
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [parse_value(row.get(name), dtype) for row in records],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in schema.items()
        }
    )


def make_df(rows: Iterable[Mapping | Sequence], schema: schemas.Columns) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(rows, schema), schemas.to_ddl(schema)
    )


def write_parquet(
    path: str | Path, rows: Iterable[Mapping | Sequence], schema: schemas.Columns
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_text(path: str | Path, text: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(text, encoding="utf-8", newline="")


def data_files(directory: str | Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time, to detect rewrites."""
    return {
        str(file): file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")
    }


def trip(pickup: str | None = "2024-01-10 08:00", **overrides: object) -> dict:
    defaults = {
        "file_month": (pickup or "2024-01")[:7],
        "vendorid": 1,
        schemas.PICKUP_TIME: pickup,
        schemas.DROPOFF_TIME: f"{(pickup or '2024-01-10')[:10]} 23:59:59",
        "passenger_count": 1,
        "trip_distance": 2.5,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
    }
    return defaults | overrides


def trips(*rows: Mapping) -> DataFrame:
    return make_df(rows, schemas.RAW_TRIP_SCHEMA)


def make_weather_body(times: Sequence, **overrides: object) -> str:
    """Build weather JSON. Measures are constant unless overridden with an array or ``ABSENT``."""
    defaults = {
        "temperature_2m": 4.0,
        "precipitation": 0.5,
        "windspeed_10m": 10.0,
        "weathercode": 3,
    }
    default_arrays = {name: [value] * len(times) for name, value in defaults.items()}
    hourly = {"time": times} | default_arrays | overrides
    return json.dumps(
        {
            "hourly": {
                name: values for name, values in hourly.items() if values is not ABSENT
            }
        }
    )


def make_download(
    doc_id: int,
    body: str | None,
    loaded_at: str = "2025-05-01",
    file_month: str | None = None,
) -> dict:
    return {
        "doc_id": doc_id,
        "file_month": file_month,
        "loaded_at": loaded_at,
        "body": body,
    }


def make_downloads_df(*rows: Mapping) -> DataFrame:
    return make_df(rows, schemas.WEATHER_DOWNLOAD_SCHEMA)


_DEFAULT_RIDE = {
    "taxi_id": 7,
    "pickup_lat": 40.712345,
    "pickup_lon": -73.987654,
    "dropoff_lat": 40.801234,
    "dropoff_lon": -73.912345,
    "speed": 30,
    "fare": 20.0,
}


def event(
    event_id: int,
    event_time: str | datetime | None = "2025-03-05 10:00",
    **overrides: object,
) -> dict:
    defaults = {
        "event_id": event_id,
        "event_time": event_time,
        "received_at": event_time or "2025-03-05",
        **_DEFAULT_RIDE,
        "total_amount": "24.5",
        "trip_distance": "3.5",
        "passenger_count": "1",
        "pickup_borough": "North",
        "payment_type": "card",
    }
    return defaults | overrides


def events(*rows: Mapping) -> DataFrame:
    return make_df(rows, schemas.RIDE_EVENT_SCHEMA)


def make_payload(**overrides: object) -> str:
    """Build a valid JSON payload, with optional field overrides. ``ABSENT`` omits a field."""
    fields = _DEFAULT_RIDE | {"timestamp": 1741168800.25} | overrides
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def make_message(
    offset: int,
    text: str | None,
    received_at: str = "2025-03-05 10:00",
    **overrides: object,
) -> dict:
    message_key = {"topic": "rides", "partition_no": 0, "msg_offset": offset}
    return message_key | {"received_at": received_at, "payload": text} | overrides


def make_messages_df(*rows: Mapping) -> DataFrame:
    return make_df(rows, schemas.MESSAGE_SCHEMA)
