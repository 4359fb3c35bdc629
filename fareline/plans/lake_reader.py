"""Read lake tables and prepare them as report inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.numbers import exact_sum
from fareline.operators import reports, weather
from fareline.operators.messages import decode_messages, ride_events, with_event_time
from fareline.operators.views import register_views
from fareline.operators.zones import normalize_zones
from fareline.periods import REPORTING_PERIOD, Period
from fareline.sources.lake import GoldLayer, Lake, SilverLayer
from fareline.sources.live import LiveLayer
from fareline.sources.raw import RawLayer


class LakeReader:
    """Reader for a lake. Reading a table that was never built raises ``MissingTableError``.

    ``date_from`` and ``date_to`` filter trips, marts and weather by day. Both are optional. For
    cleaned trips, a missing bound defaults to the reporting period, consistent with the marts.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        date_from: date | None = None,
        date_to: date | None = None,
    ) -> None:
        self.spark = spark
        self.raw = RawLayer(spark, lake.raw)
        self.silver = SilverLayer(spark, lake.silver)
        self.gold = GoldLayer(spark, lake.gold)
        self.live = LiveLayer(spark, lake.live)
        self.bounds = (date_from, date_to)

    def period(self) -> Period:
        """Return the reader's date range, filling missing bounds from the reporting period."""
        date_from, date_to = self.bounds
        return Period(
            date_from or REPORTING_PERIOD.first, date_to or REPORTING_PERIOD.last
        )

    def trips(self) -> DataFrame:
        """Read the cleaned trips within the reader's period."""
        return self.silver.trips.read().filter(self.period().contains("pickup_date"))

    def hours(self) -> DataFrame:
        """Read the cleaned hourly weather records."""
        return reports.filter_days(
            self.silver.weather.read(), *self.bounds, column="date"
        )

    def zone_revenue(self) -> DataFrame:
        """Return the name and total revenue of each pickup zone."""
        revenue = exact_sum("total_revenue_usd").alias("total_revenue_usd")
        return self.zone_days().groupBy("zone_id", "zone_name").agg(revenue)

    def daily(self) -> DataFrame:
        """Read the daily KPI mart."""
        return reports.filter_days(self.gold.kpi_daily.read(), *self.bounds)

    def zone_days(self) -> DataFrame:
        """Read the zone-by-day performance mart."""
        return reports.filter_days(self.gold.performance.read(), *self.bounds)

    def zones(self) -> DataFrame:
        """Read the zone snapshot, with columns renamed to match the marts."""
        return normalize_zones(self.raw.zones.read())

    def loaded_hours(self) -> DataFrame:
        """Return complete hourly records from all weather downloads, including superseded ones."""
        return weather.flatten_hours(self.raw.weather.read_or_empty())

    def features(self) -> DataFrame:
        """Return the unrounded mean temperature and total precipitation per date."""
        return weather.weather_features(self.silver.weather.read())

    def pairs(self) -> DataFrame:
        """Join daily trip counts with daily weather features."""
        return reports.demand_weather_pairs(self.daily(), self.features())

    def live_events(self) -> DataFrame:
        """Read all events the consumer has written to the live table, with coarsened locations."""
        return with_event_time(self.live.events.read())

    def archived_events(self) -> DataFrame:
        """Read all valid events from the archive, at full precision."""
        return ride_events(decode_messages(self.live.archive.read()))

    def register_views(self) -> None:
        """Expose ``taxi``, ``weather``, ``zones``, ``kpi_daily`` and ``weather_daily`` to SQL."""
        hourly_weather = self.silver.weather.read()
        register_views(
            taxi=self.silver.trips.read(all_columns=True),
            weather=hourly_weather,
            zones=self.zones(),
            kpi_daily=self.daily(),
            weather_daily=weather.weather_daily(hourly_weather),
        )
