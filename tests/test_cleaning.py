"""Tests for trip validation, deduplication and pseudonymisation, and for weather cleaning."""

from datetime import date, datetime
from hashlib import sha256

import pytest

from fareline.operators import cleaning, weather
from fareline.schemas import PICKUP_TIME, TRIP_SCHEMA
from fareline.sources.trip_files import conform_trips
from tests.builders import (
    ABSENT,
    NAN,
    make_download,
    make_downloads_df,
    make_df,
    trip,
    trips,
    make_weather_body,
)
from tests.compare import assert_same_rows, collect_tuples

MINIMAL_TRIP_SCHEMA = {
    "VendorID": "bigint",
    "trip_distance": "double",
    "total_amount": "double",
}


def digest(vendor_id):
    return sha256(str(vendor_id).encode()).hexdigest()


@pytest.mark.parametrize(
    ("column", "kept", "dropped"),
    [
        ("fare_amount", [0.01, 499.99], [-1, 0, 500]),
        ("trip_distance", [0.01, 150, 199.99], [-1, 0, 200]),
        ("passenger_count", [1, 8], [0, 9]),
    ],
)
def test_drops_trips_with_out_of_range_values(spark, column, kept, dropped):
    raw_df = trips(*(trip(**{column: value}) for value in [*kept, *dropped, None, NAN]))
    assert sorted(row[column] for row in cleaning.clean_trips(raw_df).collect()) == kept


def test_drops_trips_with_null_timestamps_or_zones(spark):
    raw_df = trips(
        trip(tip_amount=None),
        *(trip(**{name: None}) for name in cleaning.REQUIRED_TRIP_COLUMNS)
    )
    assert collect_tuples(cleaning.clean_trips(raw_df).select("tip_amount")) == [
        (None,)
    ]


def test_deduplicates_rows_with_nulls_and_nans_across_files(spark):
    original = trip(tip_amount=NAN, vendorid=None)
    raw_df = trips(original, original, original | {"file_month": "2024-02"})
    assert collect_tuples(cleaning.clean_trips(raw_df).select("vendor_pseudo")) == [
        (None,)
    ]


def test_deduplication_keeps_trips_that_differ_in_any_data_column(spark):
    rows = [
        trip(surcharge=1),
        trip(surcharge=2),
        trip(surcharge=1, store_and_fwd_flag="n"),
    ]
    raw_df = make_df(rows, {**TRIP_SCHEMA, "surcharge": "int"})
    assert cleaning.clean_trips(conform_trips(raw_df)).count() == 3


def test_clean_trips_adds_pickup_date_and_pseudonymises_vendor_id(spark):
    clean_df = cleaning.clean_trips(trips(trip("2024-01-10 23:59:59", vendorid=12)))
    assert not {"vendorid", "file_month"} & set(clean_df.columns)
    assert collect_tuples(clean_df.select("pickup_date", "vendor_pseudo")) == [
        (date(2024, 1, 10), digest(12))
    ]


def test_screen_outliers_filters_deduplicates_and_hashes_vendor_id_in_place(spark):
    valid_rows = [(4, 1.5, 9.0), (4, 1.5, 9.5), (6, 99.99, 0.01)]
    outliers = [(1, distance, 9.0) for distance in (-2, 0, 100, 150, None, NAN)]
    outliers += [(1, 1.5, amount) for amount in (-4, 0, None, NAN)]
    filtered_df = cleaning.screen_outliers(
        make_df([*valid_rows, valid_rows[0], *outliers], MINIMAL_TRIP_SCHEMA)
    )
    assert_same_rows(
        filtered_df, [(digest(vendor_id), *rest) for vendor_id, *rest in valid_rows]
    )


def test_impute_missing_fills_only_nulls_and_nans_in_target_column(spark):
    raw_df = make_df(
        [(1, None, None), (2, NAN, NAN), (3, -1.5, 2.0)], MINIMAL_TRIP_SCHEMA
    )
    imputed_df = cleaning.impute_missing(raw_df, "trip_distance", 0.0)
    assert_same_rows(imputed_df, [(1, 0.0, None), (2, 0.0, NAN), (3, -1.5, 2.0)])


def test_deduplicate_by_keeps_one_source_row_per_key_regardless_of_order(spark):
    versions = [
        (1, 2.0, 1.0),
        (1, 1.0, 9.0),
        (1, 1.0, 9.0),
        (None, NAN, 3.0),
        (None, None, 4.0),
    ]
    for rows in (versions, versions[::-1]):
        deduped_df = cleaning.deduplicate_by(
            make_df(rows, MINIMAL_TRIP_SCHEMA), ["VendorID"], "versions"
        )
        assert_same_rows(deduped_df, [(1, 1.0, 9.0, 3), (None, None, 4.0, 2)])


def test_conform_trips_normalises_case_and_types_and_adds_optional_columns(spark):
    drifted_schema = {
        name.upper(): dtype
        for name, dtype in reversed(TRIP_SCHEMA.items())
        if name != "tip_amount"
    }
    drifted_schema |= {
        "VENDORID": "double",
        PICKUP_TIME.upper(): "timestamp",
        "Airport.Fee": "double",
    }
    row = {name.upper(): value for name, value in trip("2024-03-10 02:30Z").items()}

    conformed_df = conform_trips(make_df([row], drifted_schema))

    assert conformed_df.dtypes == [*TRIP_SCHEMA.items(), ("airport.fee", "double")]
    clean_df = cleaning.clean_trips(conformed_df).select(
        PICKUP_TIME, "tip_amount", "vendor_pseudo"
    )
    assert collect_tuples(clean_df) == [(datetime(2024, 3, 10, 2, 30), None, digest(1))]


def test_conform_trips_error_lists_missing_required_columns(spark):
    with pytest.raises(ValueError, match="pulocationid, fare_amount"):
        conform_trips(trips(trip()).drop("fare_amount", "pulocationid"))


def test_flatten_hours_drops_incomplete_hours_and_preserves_array_positions(spark):
    times = [
        "2024-01-01T00:00",
        "junk",
        "2024-01-01T02:00",
        "2024-01-01T03:00",
        "2024-01-01T04:00",
    ]
    ragged_body = make_weather_body(
        times, temperature_2m=[1, 2, None, 4], weathercode=[3.0] * 9
    )
    downloads_df = make_downloads_df(
        make_download(1, ragged_body),
        make_download(2, make_weather_body(times, precipitation=ABSENT)),
    )
    hourly_df = weather.flatten_hours(downloads_df).select(
        "doc_id", "position", "temperature_2m", "weathercode"
    )
    assert_same_rows(hourly_df, [(1, 0, 1.0, 3), (1, 3, 4.0, 3)])


def test_clean_weather_uses_latest_download_with_valid_hours_per_date(spark):
    first_day = "2024-01-01T00:00"
    second_day = "2024-01-02T00:00"
    downloads_df = make_downloads_df(
        make_download(
            9,
            make_weather_body([first_day, "2024-01-01T01:00", second_day]),
            "2024-02-01",
        ),
        make_download(
            2, make_weather_body([first_day], temperature_2m=[20]), "2024-03-01"
        ),
        make_download(
            3,
            make_weather_body(
                [first_day, first_day, second_day], temperature_2m=[30, 31, None]
            ),
            "2024-03-01",
        ),
    )
    hourly_df = weather.clean_weather(downloads_df).select("datetime", "temperature_2m")
    assert_same_rows(
        hourly_df, [(first_day, 30.0), (first_day, 31.0), (second_day, 4.0)]
    )


def test_weather_summary_omits_metrics_for_missing_columns(spark):
    summary_df = weather.weather_summary(
        make_df([(0.1,), (0.2,)], {"precipitation": "double"})
    )
    assert summary_df.first().asDict() == {
        "total_precipitation_mm": 0.3,
        "records_count": 2,
    }
