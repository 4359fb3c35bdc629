"""Registry of named lake reports for APIs, dashboards and analysts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from fareline.models.amount_risk import count_high_amounts, with_high_amount_risk
from fareline.models.demand_forecast import fit_demand
from fareline.models.fare_estimate import fit_fares
from fareline.models.fare_limits import fare_limits
from fareline.models.flow_rank import flow_rank
from fareline.models.hotspots import find_hotspots
from fareline.models.unusual_rides import fit_ride_baseline
from fareline.models.weather_regression import fit_weather_effects
from fareline.operators import (
    audits,
    event_audits,
    events,
    fleet,
    reports,
    vendors,
    views,
    weather,
    weather_demand,
    zone_insights,
)
from fareline.periods import Period
from fareline.plans.lake_reader import LakeReader
from fareline.sources.scratch import materialize

Report = Callable[[LakeReader], DataFrame]

FORECAST_DAYS = 31


def _borough_months(lake: LakeReader) -> DataFrame:
    lake.register_views()
    return views.borough_month_totals(lake.spark, lake.period())


def _enriched_trips(lake: LakeReader) -> DataFrame:
    trips = weather_demand.with_boroughs(lake.trips(), lake.zones())
    return weather_demand.with_latest_weather(
        trips, weather.keep_latest_download_per_date(lake.loaded_hours())
    )


def _demand_forecast(lake: LakeReader) -> DataFrame:
    """Train on the reader's period and forecast demand for the next ``FORECAST_DAYS`` days."""
    train_period = lake.period()
    features = lake.features()
    horizon = Period(
        train_period.last + timedelta(1), train_period.last + timedelta(FORECAST_DAYS)
    )
    return fit_demand(lake.zone_days(), features, train_period).forecast(
        horizon, features
    )


def _fare_estimates(lake: LakeReader) -> DataFrame:
    trips = lake.trips()
    return fit_fares(trips, as_of=lake.period().last).predict(trips)


def _amount_risk(lake: LakeReader) -> DataFrame:
    history = materialize(count_high_amounts(lake.trips()))
    return with_high_amount_risk(history, history)


def _ride_scores(lake: LakeReader) -> DataFrame:
    rides = materialize(lake.archived_events())
    return fit_ride_baseline(rides).score(rides)


def _hotspots(lake: LakeReader) -> DataFrame:
    return find_hotspots(
        materialize(lake.archived_events().select("pickup_lat", "pickup_lon"))
    )


DASHBOARD_REPORTS: dict[str, Report] = {
    "trips": lambda lake: reports.trip_summary(lake.daily()),
    "weather": lambda lake: weather.weather_summary(lake.hours()),
    "season": lambda lake: reports.season_summary(lake.daily()),
    "months": lambda lake: reports.monthly_comparison(lake.daily()),
    "overlay": lambda lake: reports.daily_overlay(lake.daily()).orderBy(
        "year", "day_of_year"
    ),
    "top-zones": lambda lake: reports.top_zones(lake.zone_revenue()),
    "scaled-figures": lambda lake: reports.scaled_metrics(
        lake.daily(), lake.zone_revenue()
    ),
    "revenue": lambda lake: reports.filter_days(
        lake.gold.zone_day_revenue.read(), *lake.bounds
    ),
    "demand-weather": lambda lake: lake.pairs().orderBy("day"),
    "temperature-trend": lambda lake: reports.demand_trend(lake.pairs(), "avg_temp"),
    "precipitation-trend": lambda lake: reports.demand_trend(
        lake.pairs(), "total_precip"
    ),
    "live-events": lambda lake: events.event_preview(lake.live_events()),
    "live-listing": lambda lake: events.event_listing(lake.live_events()),
    "live-table": lambda lake: lake.live_events(),
    "live-kpis": lambda lake: events.live_kpis(lake.live_events()),
    "live-amounts": lambda lake: events.amount_histogram(lake.live_events()).orderBy(
        "bucket"
    ),
    "live-boroughs": lambda lake: events.borough_report(lake.live_events()),
    "live-borough-amounts": lambda lake: events.borough_amounts(lake.live_events()),
    "live-payments": lambda lake: events.payment_mix(lake.live_events()),
}

INSIGHT_REPORTS: dict[str, Report] = {
    "top-zones-per-day": lambda lake: zone_insights.top_zones_per_day(lake.zone_days()),
    "rolling-revenue": lambda lake: zone_insights.rolling_revenue(lake.zone_days()),
    "year-over-year": lambda lake: zone_insights.year_over_year(
        lake.zone_days(), lake.zones()
    ),
    "borough-months": _borough_months,
    "hour-profile": lambda lake: zone_insights.hour_profile(lake.trips()),
    "flows": lambda lake: zone_insights.zone_flows(lake.trips()),
    "frequent-routes": lambda lake: zone_insights.frequent_routes(lake.trips()),
    "fare-quantiles": lambda lake: zone_insights.fare_quantiles(lake.trips()),
    "vendors": lambda lake: vendors.monthly_vendor_summary(lake.trips()),
    "rain": lambda lake: weather_demand.rain_sensitivity(
        lake.zone_days(), lake.features()
    ),
    "wet-hours": lambda lake: weather_demand.wet_and_dry_hours(
        lake.trips(), lake.silver.weather.read(), lake.period()
    ),
    "enriched-trips": _enriched_trips,
    "active-taxis": lambda lake: fleet.estimate_active_taxis(lake.live_events()),
}

MODEL_REPORTS: dict[str, Report] = {
    "flow-rank": lambda lake: flow_rank(zone_insights.route_counts(lake.trips())),
    "fare-limits": lambda lake: fare_limits(lake.trips()),
    "weather-effects": lambda lake: fit_weather_effects(
        lake.zone_days(), lake.features()
    ),
    "demand-forecast": _demand_forecast,
    "fare-estimates": _fare_estimates,
    "amount-risk": _amount_risk,
    "ride-scores": _ride_scores,
    "hotspots": _hotspots,
}

AUDIT_REPORTS: dict[str, Report] = {
    "funnel": lambda lake: audits.cleaning_funnel(lake.raw.trips.read()),
    "profile": lambda lake: audits.profile_measures(lake.raw.trips.read()),
    "late-trips": lambda lake: audits.audit_late_trips(
        lake.raw.trips.read(), lake.period()
    ),
    "quality-gate": lambda lake: audits.quality_gate(
        lake.raw.trips.read(),
        weather.keep_latest_download_per_date(lake.loaded_hours()),
    ),
    "weather-coverage": lambda lake: audits.weather_coverage(
        lake.loaded_hours(), lake.period()
    ),
    "event-delays": lambda lake: event_audits.delay_report(
        lake.live_events().withColumnRenamed("ingested_at", "received_at")
    ),
    "location-privacy": lambda lake: event_audits.audit_location_privacy(
        lake.live_events()
    ),
}

REPORTS = DASHBOARD_REPORTS | INSIGHT_REPORTS | MODEL_REPORTS | AUDIT_REPORTS

# Reports with one row per trip or event, which are too large to print.
ROW_LEVEL_REPORTS = {
    "enriched-trips",
    "fare-estimates",
    "ride-scores",
    "live-listing",
    "live-table",
}

# Reports that read the live layer or the entire raw layer and do not accept a date range.
UNDATED_REPORTS = {name for name in REPORTS if name.startswith("live-")} | {
    "active-taxis",
    "ride-scores",
    "hotspots",
    "funnel",
    "profile",
    "quality-gate",
    "event-delays",
    "location-privacy",
}
