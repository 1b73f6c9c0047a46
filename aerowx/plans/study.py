"""The shared building blocks of the study over one folder of input tables.

A ``Study`` resolves the requested months once (from the small archive
listing) and exposes each derived table as a lazy DataFrame: ingested
flights, the station map, flown airports with a station, monthly weather,
the aircraft lookup and the enriched flights. Jobs compose these.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import aircraft as ac
from aerowx.operators import enrich as en
from aerowx.operators import stations as st
from aerowx.operators import utc
from aerowx.operators import weather as wx
from aerowx.operators.sizing import spread
from aerowx.sources.archives import ArchivePlan, Month, plan_archives
from aerowx.sources.flights import canonicalize_flights, ingest_flight_months
from aerowx.sources.tables import FAA_REGISTRY, OPENSKY_REGISTRY, STATION_HISTORY, WEATHER_LINES, Tables


class Study:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        months: Iterable[Month] | None = None,
        *,
        with_optional: bool = False,
        archives: ArchivePlan | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)
        self._months = None if months is None else [tuple(m) for m in months]
        self.with_optional = with_optional
        self._counts: dict[str, int] = {}
        self._archives = archives

    @cached_property
    def archive_plan(self) -> ArchivePlan:
        return self._archives or plan_archives(self.tables.archives, self._months)

    @property
    def months(self) -> list[Month]:
        return self.archive_plan.months

    @cached_property
    def flights(self) -> DataFrame:
        rows = ingest_flight_months(
            self.tables.flight_layouts(),
            self.tables.archives,
            plan=self.archive_plan,
            with_optional=self.with_optional,
        )
        return spread(rows, self.tables.flight_layouts())

    def all_archive_rows(self) -> DataFrame:
        return canonicalize_flights(self.tables.flight_layouts(), self.tables.archives)

    @cached_property
    def station_map(self) -> DataFrame:
        return st.build_station_map(self.tables.station_history)

    @cached_property
    def stations_flown(self) -> DataFrame:
        return st.airports_with_station(self.flights, self.station_map)

    @cached_property
    def weather(self) -> DataFrame:
        return wx.ingest_weather_months(
            self.tables.weather_lines,
            self.stations_flown,
            self.months,
            stations_bound=self.row_count(STATION_HISTORY),
        )

    def weather_of(self, months: list[Month]) -> DataFrame:
        """Weather of the flown airports for any months, with or without an archive."""
        return wx.ingest_weather_months(
            self.tables.weather_lines, self.stations_flown, months, stations_bound=self.row_count(STATION_HISTORY)
        )

    @cached_property
    def departures(self) -> DataFrame:
        """Flights with their scheduled departure in UTC."""
        return utc.with_departure(self.flights, self.tables.time_zones)

    @cached_property
    def utc_enriched(self) -> DataFrame:
        """Enriched rows that meet the weather of their true departure hour."""
        flights = self.departures.withColumn("utc_hour", utc.utc_hour("dep_utc"))
        weather = self.weather_of(utc.months_of(self.departures, "dep_utc"))
        return self.enrich(
            flights, weather.withColumn("utc_hour", utc.utc_hour("ts_utc")), on=["utc_hour"], keep=("dep_utc",)
        )

    def row_count(self, name: str) -> int:
        """Rows of an input table (answered from Parquet metadata)."""
        if name not in self._counts:
            self._counts[name] = self.tables.read(name).count()
        return self._counts[name]

    @cached_property
    def aircraft(self) -> DataFrame:
        return ac.build_aircraft_lookup(self.tables.faa, self.tables.opensky)

    @cached_property
    def enriched(self) -> DataFrame:
        """Enriched rows of all requested months in one plan.

        Rows filed late in a later month's archive meet the weather of their own date.
        """
        return self.enrich(self.flights, self.weather)

    def flights_of(self, month: Month) -> DataFrame:
        """Rows of one month's chosen archive (only that archive is scanned)."""
        path = next(p for p, m in self.archive_plan.paths.items() if m == tuple(month))
        rows = ingest_flight_months(
            self.tables.flight_layouts(),
            self.tables.archives,
            plan=ArchivePlan({path: tuple(month)}),
            with_optional=self.with_optional,
        )
        return spread(rows, self.tables.flight_layouts())

    @cached_property
    def weather_bound(self) -> int:
        """Proven maximum of weather rows: every row is a line of a wanted
        station file, repeated once per airport code sharing that station."""
        share = (
            self.station_map.groupBy("USAF", "WBAN").count().agg(F.max("count").alias("m")).first().m or 0
        )
        return self.row_count(WEATHER_LINES) * share

    def enrich(
        self, flights: DataFrame, weather: DataFrame, *, on: Sequence[str] = en.LOCAL_HOUR, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Enriched rows of some flights; ``weather`` covers all requested months."""
        keep += ("CANCELLED",) if self.with_optional else ()
        return en.enrich_flights(
            flights,
            weather,
            self.aircraft,
            keep=keep,
            on=on,
            weather_bound=self.weather_bound,
            aircraft_bound=self.row_count(FAA_REGISTRY) + self.row_count(OPENSKY_REGISTRY),
        )

    def scored_weather(self) -> DataFrame:
        return wx.score_weather(self.tables.weather_lines)
