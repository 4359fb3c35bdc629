"""Tests for messages, live metrics and event audits. Malformed payloads are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import ceil
from random import Random

import pytest

from fareline.operators import events as reports
from fareline.operators import fleet
from fareline.operators.event_audits import (
    range_partition_arrivals,
    count_out_of_order_events,
)
from fareline.operators.ranks import percentile_rank, upper_middle_rank, values_at_ranks
from fareline.session import default_settings
from tests.builders import event, events, make_df
from tests.compare import assert_same_rows, collect_tuples


def test_coordinates_round_half_away_from_zero(spark):
    midpoints = [
        Decimal(thousandths) / 1000 for thousandths in range(-179_995, 180_000, 10)
    ]
    coordinates_df = make_df(
        [(float(midpoint),) for midpoint in midpoints], {"pickup_lon": "double"}
    )
    expected = [
        (float(midpoint.quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for midpoint in midpoints
    ]
    assert (
        sorted(collect_tuples(reports.generalize_coordinates(coordinates_df)))
        == expected
    )


def test_histogram_bins_include_lower_bound(spark):
    amounts = ["4.99", "5", "9.999999999999998", "79.99", "80", "1e300", "n/a"]
    histogram_df = reports.amount_histogram(
        events(*(event(1, total_amount=a) for a in amounts))
    )
    expected = [
        (0, None, 5.0, 1),
        (1, 5.0, 10.0, 2),
        (15, 75.0, 80.0, 1),
        (16, 80.0, None, 2),
    ]
    assert_same_rows(histogram_df, expected)


def test_flags_only_amounts_strictly_above_threshold(spark):
    amounts = ["55", "55.01", "n/a", "NaN"]
    rows = [event(n, total_amount=amount) for n, amount in enumerate(amounts)]
    flagged_df = reports.flag_high_amounts(events(*rows)).filter("anomalie")
    assert collect_tuples(flagged_df.select("total_amount")) == [(55.01,)]


def test_gap_equal_to_session_timeout_continues_shift(spark):
    times = ["2025-03-05 10:00", "2025-03-05 10:30", "2025-03-05 11:00:00.000001"]
    shifts_df = fleet.sessionize_shifts(
        events(*(event(n, time) for n, time in enumerate(times)))
    )
    assert_same_rows(
        shifts_df.select("nb_events", "total_fare"), [(2, 40.0), (1, 20.0)]
    )


def test_skewed_taxi_events_are_evenly_partitioned_and_fully_counted(spark):
    # Events at even seconds share one arrival time; those at odd seconds arrive a microsecond later.
    skewed_df = spark.range(8000).selectExpr(
        "1L AS taxi_id",
        "timestampadd(MICROSECOND, id % 2, TIMESTAMP_NTZ '2025-03-03 12:00:00') AS received_at",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-03-03 00:00:00') AS event_time",
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        arrivals_df = range_partition_arrivals(skewed_df)
        partition_sizes = [
            size for _, size in collect_tuples(arrivals_df.groupBy("slice").count())
        ]
        assert len(partition_sizes) == 8 and max(partition_sizes) < 2000
        assert count_out_of_order_events(arrivals_df).first().nb_out_of_order == 3999


def test_out_of_order_counts_match_pairwise_comparison(spark):
    rng, noon = Random(3), datetime(2025, 3, 5, 12)
    rows = []
    for _ in range(400):
        received_at = noon + timedelta(seconds=20 * rng.randrange(150))
        event_time = received_at - timedelta(seconds=rng.choice([0, 0, 20, 40, 900]))
        rows.append(
            event(
                0, event_time, taxi_id=rng.choice([1, 2, None]), received_at=received_at
            )
        )

    def is_out_of_order(other, row):
        arrived_earlier = other["received_at"] < row["received_at"]
        same_taxi = row["taxi_id"] is not None and other["taxi_id"] == row["taxi_id"]
        return same_taxi and arrived_earlier and other["event_time"] > row["event_time"]

    expected_count = sum(
        any(is_out_of_order(other, row) for other in rows) for row in rows
    )
    assert collect_tuples(
        count_out_of_order_events(range_partition_arrivals(events(*rows)))
    ) == [(noon.date(), expected_count)]


def test_large_fleet_estimates_are_accurate_regardless_of_partitioning_and_duplicates(
    spark,
):
    event_time_expr = "TIMESTAMP_NTZ '2025-03-05 10:00:00' AS event_time"
    rides_df = spark.range(20_000).selectExpr(
        "id AS taxi_id", event_time_expr, "'North' AS pickup_borough"
    )
    input_dfs = (rides_df.coalesce(1), rides_df.union(rides_df).repartition(5))

    (estimate,) = {fleet.estimate_active_taxis(df).first()[-2:] for df in input_dfs}

    assert estimate == pytest.approx((20_000, 20_000), rel=0.03)


def test_values_at_ranks_match_sorted_list(spark):
    rng = Random(5)
    rows = [
        (group, rng.randrange(-(10**group), 10**group), rng.choice([1, 1, 40]))
        for group in range(12)
        for _ in range(rng.choice([1, 2, 100]))
    ]
    expected = []
    for group in range(12):
        values = sorted(
            value for key, value, count in rows if key == group for _ in range(count)
        )
        size = len(values)
        expected.append(
            (group, size, values[size // 2], values[ceil(size * 99 / 100) - 1])
        )

    counts_df = make_df(rows, {"key": "int", "value": "bigint", "count": "bigint"})
    actual_df = values_at_ranks(
        counts_df, ["key"], {"middle": upper_middle_rank, "p99": percentile_rank(99)}
    )
    assert_same_rows(actual_df, expected)


def test_live_kpis_do_not_overflow_on_large_finite_amount(spark):
    kpis = reports.live_kpis(events(event(1, total_amount="1e307"))).first()
    assert (kpis.avg_amount, kpis.sum_amount) == (1e307, 1e307)


def test_preview_without_limit_returns_all_events_with_total_count(spark):
    preview_df = reports.event_preview(events(*map(event, range(12))), None)
    actual_df = preview_df.select("event_id", "pickup_lat", "events_count")
    assert_same_rows(actual_df, [(n, 40.71, 12) for n in range(12)])
