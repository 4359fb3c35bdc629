"""A small extract of edge cases: boundary values, ties, nulls, duplicates and malformed text.

All data, including the corrupted documents and messages, is synthetic.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from fareline import schemas
from fareline.queries.extract import TABLE_SCHEMAS
from tests.builders import (
    ABSENT,
    INF,
    NAN,
    make_download,
    event,
    make_message,
    make_payload,
    trip,
    make_weather_body,
    write_parquet,
)

# Covers the reporting period boundaries, a leap day and the DST transition dates.
DAYS = (
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-08",
    "2024-02-29",
    "2024-03-10",
    "2024-11-03",
    "2025-02-28",
    "2025-03-01",
    "2025-03-09",
    "2025-03-31",
    "2025-04-01",
)
REISSUED_TRIP_SCHEMA = {
    **{
        name: dtype
        for name, dtype in schemas.RAW_TRIP_SCHEMA.items()
        if name != "passenger_count"
    },
    "passenger_count": "bigint",
    "congestion_fee": "double",
}
_EDGE_CASE_TRIP_VALUES = {
    "file_month": ["2025-03", "2025-04", "2024/03", "", " 2024-01"],
    "vendorid": [None, 2, -7],
    schemas.PICKUP_TIME: [None, "1969-12-31 23:30", "2041-06-15 12:00"],
    schemas.DROPOFF_TIME: [None, "2020-01-01"],
    "passenger_count": [None, NAN, 0, 8, 9],
    "trip_distance": [None, NAN, 0, -1, 0.01, 100, 199.99, 200],
    "store_and_fwd_flag": [None, "", "n"],
    "pulocationid": [None, 999],
    "dolocationid": [None, 0],
    "fare_amount": [None, NAN, 0, -5, 0.01, 499.99, 500],
    "tip_amount": [None, NAN, -0.01, -3],
    "total_amount": [None, NAN, 0, 55, 55.01],
}
_EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "n/a",
    "NaN",
    "inf",
    "1e999",
    "12,50",
    "$14",
    "12d",
    "0x1p3",
    "1 2",
    ".",
]
_EDGE_CASE_NUMERIC_STRINGS += [
    " 31.5 ",
    "1e2",
    "+.5",
    "7.",
    "-8.25",
    "4.99",
    "5",
    "55",
    "55.01",
    "79.99",
    "80",
]
_REPEATED_LOCAL_HOUR = ["2024-11-03 05:30", "2024-11-03 06:30"]
_LABELS = [None, "", "north", "North ", "Île", "Île"]


def _generate_trips(rng: Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        time_of_day = rng.choice(
            ["00:00", "01:10", "02:30", "05:30", "05:30:01", "23:59:59.5"]
        )
        pickup = f"{rng.choice(DAYS)} {time_of_day}"
        duration = timedelta(seconds=rng.choice([0, 60, 60.25, 60.5, 900, 7200]))
        row = trip(
            pickup,
            tpep_dropoff_datetime=datetime.fromisoformat(pickup) + duration,
            pulocationid=rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 24)]),
            dolocationid=rng.choice([1, 2, 30]),
            fare_amount=rng.choice([10.0, 10.01, 2.67, 2.68]),
        )
        if rng.random() < 0.4:
            column = rng.choice(list(_EDGE_CASE_TRIP_VALUES))
            row[column] = rng.choice(_EDGE_CASE_TRIP_VALUES[column])
        rows += [row] * rng.choice([1, 1, 1, 3])
        if rng.random() < 0.1:
            rows.append(
                row | {"file_month": rng.choice(["2024-02", "2025-03", "2025-04"])}
            )
    return [*rows, trip(None, file_month="2024-06")]


def _generate_reissues(rng: Random, original_rows: list[dict]) -> list[dict]:
    retained = [
        row
        for row in original_rows
        if row["file_month"] == "2024-02" and rng.random() < 0.7
    ]
    added = [
        row | {"file_month": rng.choice(["2024-02", "2025-05"])}
        for row in _generate_trips(rng, 30)
    ]
    invalid_trip = trip(None, file_month="2024-11")
    return [
        row | {"congestion_fee": rng.choice([None, 0.75])}
        for row in [*retained, *added, invalid_trip]
        if row["passenger_count"] is not NAN
    ]


def _generate_weather_downloads(rng: Random) -> list[dict]:
    def generate_body(days: list[str]) -> str:
        times_of_day = ["00:00", "01:00", "01:00", "02:00", "02:30", "22:15"]
        times = [f"{day}T{time_of_day}" for day in days for time_of_day in times_of_day]
        times += [
            "junk",
            None,
            "2024-02-30T00:00",
            "2024-01-01T24:00",
            "2024-1-1T00:00",
        ]
        rng.shuffle(times)
        return make_weather_body(
            times,
            temperature_2m=[
                rng.choice([None, -0.01, -7.5, 0, 5, 14.99, 21]) for _ in times
            ],
            precipitation=[
                rng.choice([0, 0, 0, 0, 0, 0.01, 2.5, 5]) for _ in times[1:]
            ],
            windspeed_10m=[rng.choice([0, 3.33, 12.5]) for _ in [*times, "one more"]],
        )

    valid_downloads = [
        make_download(
            doc_id,
            generate_body(rng.sample([day for day in DAYS if day != "2024-01-08"], 4)),
            rng.choice(["2025-03-09 02:30:00.5", "2025-05-01"]),
            rng.choice(
                [None, None, "2024-01", "2024-02", "2025-03", "2025-04", "2024-13"]
            ),
        )
        for doc_id in range(1, 16)
    ]
    noon = ["2024-01-01T12:00"]
    valid_body = make_weather_body(noon)
    invalid_bodies = [
        None,
        "",
        "[]",
        "null",
        "<html>",
        '{"error": true}',
        '{"hourly": 3}',
    ]
    invalid_bodies += [
        valid_body[:-1],
        valid_body + "}",
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
    ]
    invalid_bodies += [
        make_weather_body([]),
        make_weather_body(noon, weathercode=ABSENT),
    ]
    return [
        *valid_downloads,
        *(
            make_download(100 + n, body, "2025-06-01")
            for n, body in enumerate(invalid_bodies)
        ),
        *(
            make_download(200 + n, body, "2024-01-01", "2024-02")
            for n, body in enumerate(invalid_bodies)
        ),
        make_download(300, "<html>", file_month="2024-06"),
    ]


def _generate_events(rng: Random) -> list[dict]:
    edge_case_values = {
        "taxi_id": [None],
        "event_time": [None, "2020-01-01", "1969-12-31 23:50", *_REPEATED_LOCAL_HOUR],
        "pickup_lat": [None, NAN, INF, 0.0, 40.705, 40.70, 40.85],
        "pickup_lon": [None, -0.0, -0.001, -73.985],
        "dropoff_lat": [None, NAN, 40.715],
        "speed": [None, 255],
        "fare": [None, NAN, 60.0],
    }
    rows = []
    for _ in range(250):
        event_time = datetime(2025, 3, 9) + timedelta(
            minutes=15 * rng.randrange(-20, 100)
        )
        event_time += timedelta(microseconds=rng.choice([0, 0, 1]))
        row = event(
            0,
            event_time,
            received_at=event_time
            + timedelta(seconds=rng.choice([-1.5, 0, 0.25, 0.5, 900, 200_000])),
            taxi_id=rng.choice([7, 7, 8, 9]),
            total_amount=rng.choice([None, None, *_EDGE_CASE_NUMERIC_STRINGS]),
            trip_distance=rng.choice(_EDGE_CASE_NUMERIC_STRINGS),
            passenger_count=rng.choice(_EDGE_CASE_NUMERIC_STRINGS),
            pickup_borough=rng.choice(_LABELS),
            payment_type=rng.choice(_LABELS),
        )
        if rng.random() < 0.4:
            column = rng.choice(list(edge_case_values))
            row[column] = rng.choice(edge_case_values[column])
        rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return [row | {"event_id": event_id} for event_id, row in enumerate(rows)]


def _generate_messages(rng: Random) -> list[dict]:
    payloads = [
        None,
        "",
        "null",
        "7",
        "{}",
        f"[{make_payload()}]",
        make_payload()[:-1],
        make_payload() + " x",
    ]
    payloads += [
        make_payload() * 2,
        make_payload().replace('"', "'"),
        make_payload(speed=21.0),
        make_payload(taxi_id=1.5),
    ]
    payloads += [
        make_payload(fare=ABSENT, Fare=3),
        make_payload(fare=ABSENT, meter={"fare": 3}),
    ]
    payloads += [
        make_payload(**{name: invalid_value})
        for name in schemas.REQUIRED_EVENT_FIELDS
        for invalid_value in (ABSENT, None, "12", "NaN", True, [1])
    ]
    payloads += [
        make_payload(total_amount=text, trip_distance=text)
        for text in _EDGE_CASE_NUMERIC_STRINGS
    ]
    payloads += [
        make_payload(total_amount=value, passenger_count=value)
        for value in (60, 2.5, True, [1], {})
    ]
    payloads += [
        make_payload(pickup_borough=label, payment_type=label) for label in _LABELS
    ]
    payloads += [
        make_payload(
            pickup_lat=40.705, pickup_lon=-73.985, fare=6, speed=-1, timestamp=0
        )
    ] * 3
    payloads += [" \n" + make_payload(note="\U0001f695").replace(", ", ",\r\n") + "\t"]
    received_times = [
        "2025-03-03 23:59:59.999999",
        "2025-03-04",
        "2025-03-08",
        "2025-03-09 02:30",
    ]
    received_times += ["2025-03-10", "2025-03-11 23:59:59", "2025-03-12", "2025-04-01"]
    return [
        make_message(
            n // 3 * 5,
            payload,
            rng.choice(received_times),
            partition_no=n % 3,
            topic=topic,
        )
        for topic in ("rides", "rides:0")
        for n, payload in enumerate(payloads)
    ]


def _generate_tables() -> dict[str, list]:
    rng = Random(11)
    original_trips = _generate_trips(rng, 500)
    months = [
        "2024-01",
        "2024-02",
        "2024-06",
        None,
        "",
        "2024-13",
        "2024/03",
        " 2024-01",
        "../x",
    ]
    date_bounds = [
        None,
        "",
        "soon",
        "2024-02-30",
        "2024-1-1",
        "2020-01-01",
        "2030-01-01",
        *DAYS[1:6],
    ]
    csv_lines = ["LocationID,Borough,Zone,service_zone", '1,"A, B","The ""Hub""",Core']
    csv_lines += ["", "2,, x ,N/A", '3,""," y ",']
    csv_lines += ["4,a,b", "5,a,b,c,", "x,a,b,c", ",a,b,c", "6,a,b,c", "06,a,b,c"]
    csv_lines += ['"7",a,\U0001f6eb,c', "8.0,a,b,c", "4,a,b,c", " ", "#9,a,b,c"]
    return {
        "trips": original_trips,
        "trip_reissues": _generate_reissues(rng, original_trips),
        "zones": [
            (1, "North", ' The "Hub", east \\ ', "Core"),
            (2, None, None, None),
            (3, "ALL", "\U0001f6eb" * 30, "N/A"),
            (4, "", "", "two\nlines"),
            (5, "Unknown", "N/A", "null"),
        ],
        "zone_lines": list(enumerate(csv_lines, start=5)),
        "weather_docs": _generate_weather_downloads(rng),
        "load_requests": [
            (
                90 - n,
                rng.choice(["2024-03-31 23:59", "2024-04-30", "2025-05-05"]),
                month,
            )
            for n, month in enumerate(months * 3)
        ],
        "summary_requests": [
            (n * len(date_bounds) + m, start, end)
            for n, start in enumerate(date_bounds)
            for m, end in enumerate(date_bounds)
        ],
        "ride_events": _generate_events(rng),
        "ride_messages": _generate_messages(rng),
    }


def write_edge_case_extract(output_dir: Path, empty: bool = False) -> str:
    """Write each edge-case table as a directory of two Parquet files, with no rows if `empty`."""
    table_schemas = {**TABLE_SCHEMAS, "trip_reissues": REISSUED_TRIP_SCHEMA}
    for name, rows in _generate_tables().items():
        for part in range(2):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, [] if empty else rows[part::2], table_schemas[name])
    return str(output_dir)
