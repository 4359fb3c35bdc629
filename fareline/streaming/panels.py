"""Streaming queries that update the live dashboard's KPIs, panels and alerts.

Their state has one row per label, hour or window, so it grows with time rather than event volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.numbers import coalesce_zero
from fareline.operators import events as reports
from fareline.operators.fleet import rides_by_local_hour, with_hourly_weather
from fareline.operators.messages import decode_messages, serving_events
from fareline.sources.lake import SilverLayer
from fareline.sources.live import LiveLayer
from fareline.sources.tables import Table
from fareline.streaming.sinks import (
    start_append_sink,
    start_overwrite_sink,
    start_upsert_sink,
)


def track_kpis(
    messages: DataFrame, live_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update the headline KPIs and the high-amount alert directly from raw messages."""
    live = LiveLayer(messages.sparkSession, live_dir)
    kpis = reports.live_kpis(serving_events(decode_messages(messages)))
    return start_overwrite_sink(kpis, live.kpis, live.checkpoint("kpis"), every)


def poll_live_metrics(live: LiveLayer) -> DataFrame:
    """Summarise the output of the consumer and ``track_kpis`` in one row, even while they run."""

    def count_rows(table: Table) -> Column:
        return table.read_or_empty().agg(F.count("*")).scalar()

    kpis = live.kpis.read_or_empty().agg(
        coalesce_zero(F.first("events_count")).alias("events_count"),
        F.first("avg_amount").alias("avg_amount"),
        *(
            coalesce_zero(F.first(name)).alias(name)
            for name in ("sum_amount", "nb_anomalies")
        ),
    )
    archived_count = count_rows(live.archive)
    rejected_count = count_rows(live.rejects)
    return kpis.select(
        archived_count.alias("archived"), rejected_count.alias("rejected"), "*"
    )


def track_panels(
    events: DataFrame, live_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update the borough, payment and amount panels."""
    live = LiveLayer(events.sparkSession, live_dir)
    counts = reports.panel_counts(events)
    checkpoint = live.checkpoint("panels")
    return start_overwrite_sink(
        counts, live.panels, checkpoint, every, reports.with_panel_shares
    )


def track_alerts(
    events: DataFrame, live_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert for every incoming event with a high amount."""
    live = LiveLayer(events.sparkSession, live_dir)
    alerts = reports.high_amount_alerts(events)
    return start_append_sink(alerts, live.alerts, live.checkpoint("alerts"), every)


def track_borough_windows(
    events: DataFrame, live_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert sliding one-hour windows per borough. With no watermark, all late events count."""
    live = LiveLayer(events.sparkSession, live_dir)
    windows = reports.borough_windows(events)
    checkpoint = live.checkpoint("borough_windows")
    return start_upsert_sink(windows, live.borough_windows, checkpoint, every)


def track_weather_hours(
    events: DataFrame, silver_dir: str, live_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update ride counts and speed by local hour, enriched with that hour's stored weather.

    Weather is reloaded and joined to the hourly totals after each batch, so late-arriving weather
    is backfilled for earlier hours.
    """
    live = LiveLayer(events.sparkSession, live_dir)
    weather = SilverLayer(events.sparkSession, silver_dir).weather
    return start_overwrite_sink(
        rides_by_local_hour(events),
        live.weather_hours,
        live.checkpoint("weather_hours"),
        every,
        lambda hourly_totals: with_hourly_weather(
            hourly_totals, weather.read_or_empty()
        ),
    )
