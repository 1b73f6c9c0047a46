"""Job entry points: one function per report or table, taking (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``. Each job reads what it
needs, builds one lazy plan and returns the result DataFrame; jobs that store
tables write them under the session's checkpoint folder and return the stored
rows. Month-scoped jobs default to every month with a usable archive.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import aircraft as ac
from aerowx.operators import approx as apx
from aerowx.operators import airports as ap
from aerowx.operators import quality as qa
from aerowx.operators import reports as rp
from aerowx.operators import risk as rk
from aerowx.operators import confidence, features, gaps, known_weather, rotations
from aerowx.operators import stations as st
from aerowx.operators import utc
from aerowx.operators import weather as wx
from aerowx.operators.enrich import ENRICHED_COLUMNS
from aerowx.plans.editions import daily_counts, store_edition
from aerowx.plans.station_hours import latest_lines, merge_station_hours
from aerowx.plans.storage import open_partitions, settled, store_months, store_root, table_exists, text_exists, write_partitions
from aerowx.plans.study import Study
from aerowx.sources.archives import ArchivePlan, Month, fallback_archives, select_flight_source as _select
from aerowx.sources.flights import FLIGHT_COLUMNS, ingest_flight_months as _ingest
from aerowx.sources.tables import Tables

Months = Iterable[Month] | None

# ------------------------------------------------------------ ingestion ---


def select_flight_source(spark: SparkSession, folder: str) -> DataFrame:
    return _select(Tables(spark, folder).archives)


def ingest_flight_months(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return Study(spark, folder, months).flights


def canonicalize_flights(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).all_archive_rows()


def build_station_map(spark: SparkSession, folder: str) -> DataFrame:
    return st.build_station_map(Tables(spark, folder).station_history)


def station_map_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_map_conflicts(Tables(spark, folder).station_history)


def flown_airports(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return st.flown_airports(Study(spark, folder, months).flights)


def airports_with_station(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return Study(spark, folder, months).stations_flown


def score_weather(spark: SparkSession, folder: str) -> DataFrame:
    return wx.score_weather(Tables(spark, folder).weather_lines)


def score_weather_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return wx.score_weather_legacy(Tables(spark, folder).weather_lines)


def ingest_weather_months(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return Study(spark, folder, months).weather


def weather_file_manifest(spark: SparkSession, folder: str, years: Iterable[int] = (2023, 2024)) -> DataFrame:
    """Expected station-year file per mapped station and whether it has lines.

    Only the file names of the weather lines are read, reduced to distinct ones
    before the join.
    """
    t = Tables(spark, folder)
    smap = st.build_station_map(t.station_history)
    yrs = F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")
    want = smap.select("IATA", "USAF", "WBAN", yrs).withColumn(
        "file_name", wx.station_file_name(F.col("USAF"), F.col("WBAN"), F.col("year"))
    )
    present = t.weather_lines.select("file_name").distinct().withColumn("present", F.lit(True))
    return want.join(present, "file_name", "left").select(
        "IATA", "year", "USAF", "WBAN", "file_name", F.coalesce("present", F.lit(False)).alias("present")
    )


def union_registries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ac.union_registries(t.faa, t.opensky)


def build_aircraft_lookup(spark: SparkSession, folder: str, *, refresh: bool = False) -> DataFrame:
    """The aircraft lookup, stored once and reused unless ``refresh`` is set."""
    path = f"{store_root(spark, folder)}/aircraft_lookup"
    if refresh or not table_exists(spark, path):
        t = Tables(spark, folder)
        ac.build_aircraft_lookup(t.faa, t.opensky).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ac.LOOKUP_COLUMNS)


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ac.registry_conflicts(t.faa, t.opensky)


# ----------------------------------------------------------- enrichment ---


def _stored_enriched(spark: SparkSession, path: str, months: list[Month]) -> DataFrame:
    df = spark.read.parquet(path)
    if months:
        cond = None
        for y, m in months:
            c = (F.col("year") == y) & (F.col("month") == m)
            cond = c if cond is None else cond | c
        df = df.filter(cond)
    return df.select(*ENRICHED_COLUMNS)


def store_enriched(study: Study, path: str) -> None:
    store_months(study.enriched, path, study.months, study.flights)


def enrich_flights(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Enrich the requested months and store them, one partition per archive month."""
    study = Study(spark, folder, months)
    path = f"{store_root(spark, folder)}/enriched"
    store_enriched(study, path)
    return _stored_enriched(spark, path, study.months)


def _enriched(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return Study(spark, folder, months).enriched


# -------------------------------------------------------------- reports ---


def delay_crosstab(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.delay_crosstab(_enriched(spark, folder, months))


def delay_crosstab_by_origin(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.delay_crosstab(_enriched(spark, folder, months), by=["ORIGIN"])


def delay_crosstab_by_route(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.delay_crosstab(_enriched(spark, folder, months), by=["ORIGIN", "DEST"])


def delay_crosstab_by_carrier(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.delay_crosstab(_enriched(spark, folder, months), by=["OP_UNIQUE_CARRIER"])


def delay_crosstab_by_aircraft_model(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.delay_crosstab(_enriched(spark, folder, months), by=["MANUFACTURER", "MODEL"])


def delay_crosstab_by_destination(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Late and other arrivals per arrival airport and adverse-weather flag."""
    return rp.delay_crosstab(_enriched(spark, folder, months), by=["DEST"])


def late_rate_by_weather_cause(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Late rate of flights by the weather tests (wind, precipitation, sky)
    that were met at the origin at the scheduled departure hour."""
    from aerowx.operators.enrich import WEATHER_BROADCAST_ROWS, with_time_keys
    from aerowx.operators.sizing import broadcaster

    study = Study(spark, folder, months)
    causes = wx.ingest_weather_months(
        study.tables.weather_lines, study.stations_flown, study.months, with_causes=True
    )
    causes = broadcaster(causes, WEATHER_BROADCAST_ROWS)(causes)
    return rp.late_rate_by_weather_cause(with_time_keys(study.flights), causes)


def bad_weather_share(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.bad_weather_share(_enriched(spark, folder, months))


def bad_weather_share_by_airport_month(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.bad_weather_share_by(_enriched(spark, folder, months), ["ORIGIN", "year", "month"])


def carrier_bad_weather_reliability(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.reliability_gap(_enriched(spark, folder, months), "OP_UNIQUE_CARRIER")


def tail_bad_weather_reliability(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    e = _enriched(spark, folder, months).filter(F.col("TAIL_STD").isNotNull())
    return rp.reliability_gap(e, "TAIL_STD")


def aircraft_models_in_bad_weather(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.models_in_bad_weather(_enriched(spark, folder, months))


def airport_hour_weather_impact(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.airport_hour_impact(_enriched(spark, folder, months))


def route_delay_risk(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.route_delay_risk(_enriched(spark, folder, months))


def late_rate_by_hour_and_weather(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.late_rate_by_hour(_enriched(spark, folder, months))


def origin_dest_weather_matrix(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.origin_dest_matrix(_enriched(spark, folder, months))


def daily_airport_delay_summary(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return rp.daily_airport_summary(_enriched(spark, folder, months))


def cancellation_rate_by_weather(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    study = Study(spark, folder, months, with_optional=True)
    return rp.cancellation_rate(study.enriched)


def weather_join_fanout(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Per month: flight rows, enriched rows and the extra rows repeated
    weather hours create. Each count is one aggregation combined map-side;
    requested months without rows report zeros."""
    study = Study(spark, folder, months)
    e = study.enriched
    flights = study.flights.groupBy("year", "month").agg(F.count(F.lit(1)).alias("flight_rows"))
    rows = e.groupBy("year", "month").agg(F.count(F.lit(1)).alias("enriched_rows"))
    req = spark.createDataFrame(study.months, "year int, month int")
    return (
        req.join(flights, ["year", "month"], "left")
        .join(rows, ["year", "month"], "left")
        .select(
            "year",
            "month",
            F.coalesce("flight_rows", F.lit(0)).cast("bigint").alias("flight_rows"),
            F.coalesce("enriched_rows", F.lit(0)).cast("bigint").alias("enriched_rows"),
        )
        .withColumn("extra_rows", F.col("enriched_rows") - F.col("flight_rows"))
    )


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def ingest_coverage(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Per requested month: flight rows, weather rows, flown airports with a
    station and those whose weather was found that month."""
    study = Study(spark, folder, months)
    req = spark.createDataFrame(study.months, "year int, month int")
    fl = study.flights
    flight_rows = fl.groupBy("year", "month").agg(F.count(F.lit(1)).alias("flight_rows"))
    codes = (
        fl.select("year", "month", F.explode(F.array("ORIGIN", "DEST")).alias("IATA"))
        .filter(F.col("IATA").isNotNull())
        .distinct()
        .join(study.station_map.select("IATA"), "IATA", "left_semi")
    )
    w = wx.ingest_weather_months(
        study.tables.weather_lines, study.stations_flown, study.months, with_month=True
    ).select(F.col("station").alias("IATA"), "year", "month")
    weather_rows = w.groupBy("year", "month").agg(F.count(F.lit(1)).alias("weather_rows"))
    found = w.distinct()
    cov = codes.groupBy("year", "month").agg(F.count(F.lit(1)).alias("airports_with_station"))
    hit = codes.join(found, ["IATA", "year", "month"], "left_semi").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("airports_with_weather")
    )
    return (
        req.join(flight_rows, ["year", "month"], "left")
        .join(weather_rows, ["year", "month"], "left")
        .join(cov, ["year", "month"], "left")
        .join(hit, ["year", "month"], "left")
        .select(
            "year",
            "month",
            *[_zero(c) for c in ("flight_rows", "weather_rows", "airports_with_station", "airports_with_weather")],
        )
    )


def delay_report_with_subtotals(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Late arrivals by weather per month, carrier and departure airport, with all subtotals in one table."""
    return rp.delays_with_subtotals(_enriched(spark, folder, months))


def weather_delay_cost(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Minutes of arrival delay that adverse weather costs each departure airport."""
    return rp.weather_delay_cost(_enriched(spark, folder, months))


def carrier_gap_confidence(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Each carrier's late-rate gap between adverse and good weather, with its 95 % range."""
    return confidence.gap_confidence(_enriched(spark, folder, months), "OP_UNIQUE_CARRIER")


def delay_model_features(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Training rows for delay models, from the stored enriched flights."""
    return features.delay_features(enrich_flights(spark, folder, months))


# ------------------------------------------------------- the UTC clock ---


def utc_aligned_enrich_flights(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Enriched flights with the weather of their true departure hour, across month ends too."""
    return Study(spark, folder, months).utc_enriched


def arrival_weather_crosstab(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Late and other arrivals by the destination's weather at the scheduled arrival hour."""
    study = Study(spark, folder, months)
    flights = utc.with_arrival(study.departures, study.tables.block_times)
    return utc.arrival_weather_crosstab(flights, study.weather_of(utc.months_of(flights, "arr_utc")))


def adverse_weather_spells(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Unbroken spells of adverse weather per airport and the departures they hit."""
    study = Study(spark, folder, months)
    return utc.adverse_spells(study.weather, study.departures)


def knock_on_delays(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Per airport, late departures of aircraft that had come in late."""
    return utc.knock_on_delays(settled(utc.aircraft_legs(Study(spark, folder, months).utc_enriched)))


def delay_chains(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Runs of late flights of an aircraft, traced back to the delay that began them."""
    return rotations.delay_chains(Study(spark, folder, months).utc_enriched)


def aircraft_parked_in_adverse_weather(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Which aircraft stood at an airport during each spell of adverse weather, and for how long."""
    study = Study(spark, folder, months)
    grounded = rotations.stays(utc.with_arrival(study.departures, study.tables.block_times))
    return rotations.parked_in_spells(utc.adverse_spells(study.weather, study.departures), grounded)


# -------------------------------------------------------- weather gaps ---


def enrich_with_last_known_weather(
    spark: SparkSession, folder: str, months: Months = None, *, max_age_hours: int = 3
) -> DataFrame:
    """Flights with the weather of their departure hour or, in a gap, the last known before it."""
    study = Study(spark, folder, months)
    stations = study.stations_flown.select(F.col("IATA").alias("station"), "USAF", "WBAN")
    observed = latest_lines(study.scored_weather()).join(stations, ["USAF", "WBAN"])
    return known_weather.enrich_with_last_known(study.departures, observed, max_age_hours)


def sort_weather(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Scored weather of the flown airports, each station's observations together and in time order."""
    return wx.sort_weather(Study(spark, folder, months).weather)


def airports_without_weather(
    spark: SparkSession, folder: str, months: Months = None, *, strict: bool = False
) -> DataFrame:
    """Flown airports without weather in a requested month, and why. ``strict`` fails on files without rows."""
    study = Study(spark, folder, months)
    lines = study.tables.weather_lines
    weather = wx.ingest_weather_months(lines, study.stations_flown, study.months, with_month=True)
    return gaps.airports_without_weather(study.flights, weather, study.station_map, lines, strict=strict)


def substitute_weather_stations(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """The nearest station with observations for each airport and month without weather."""
    return gaps.nearest_observed_stations(
        airports_without_weather(spark, folder, months),
        _geo(spark, folder),
        Tables(spark, folder).station_history,
        score_weather(spark, folder),
    )


def merge_weather_corrections(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """Merge weather lines (default all) into the stored table of one observation per station hour."""
    path = f"{store_root(spark, folder)}/station_hours"
    new = wx.score_weather(Tables(spark, folder).weather_lines if lines is None else lines)
    return merge_station_hours(spark, new, path)


# -------------------------------------------------------- data quality ---


def compare_flight_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and late arrivals of both archives of a month, by day and departure airport."""
    t = Tables(spark, folder)
    usable = t.archives.where("length > 0").select("path", "year", "month", "kind").collect()
    kinds: dict[Month, set[str]] = {}
    for a in usable:
        kinds.setdefault((a.year, a.month), set()).add(a.kind)
    paired = [a for a in usable if kinds[a.year, a.month] >= {"Reporting", "Marketing"}]
    plan = ArchivePlan({a.path: (a.year, a.month) for a in paired})
    rows = _ingest(t.flight_layouts(), t.archives, plan=plan)
    return rp.compare_archives(rows, {kind: [a.path for a in paired if a.kind == kind] for kind in ("Reporting", "Marketing")})


def flight_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return qa.flight_validation_report(Study(spark, folder).all_archive_rows())


def duplicate_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_flight_rows(Study(spark, folder).all_archive_rows())


def late_archive_rows(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return qa.late_archive_rows(Study(spark, folder, months).flights)


def unmatched_tails_report(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    study = Study(spark, folder, months)
    return qa.unmatched_tails_report(study.flights, study.aircraft)


def quarantine_invalid_flights(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Store valid and quarantined rows apart; return the quarantined rows.

    One pass tags every row with its reason (null when valid) and writes it
    partitioned by ``status``, so the two stored sets always add up to the
    ingested rows.
    """
    study = Study(spark, folder, months)
    tagged = qa.with_quarantine_reason(study.flights).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )
    path = f"{store_root(spark, folder)}/flights_checked"
    with open_partitions(spark):
        tagged.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = spark.read.parquet(path)
    return stored.filter(F.col("status") == "quarantined").select(*FLIGHT_COLUMNS, "reason")


def duplicate_weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_weather_hours(score_weather(spark, folder))


def weather_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return qa.weather_coverage_gaps(score_weather(spark, folder))


def station_month_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    return qa.station_month_weather_summary(score_weather(spark, folder))


def weather_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return qa.weather_cause_breakdown(score_weather(spark, folder))


def weather_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    both = wx.score_lines(Tables(spark, folder).weather_lines, legacy_wind_limit_raw=30.0)
    return qa.weather_rule_comparison(both)


def station_observation_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return qa.to_observation_sequence(score_weather(spark, folder))


# ------------------------------------------------------------- airports ---


def _geo(spark: SparkSession, folder: str, keep_order: bool = False) -> DataFrame:
    return ap.build_airport_geo(Tables(spark, folder).airport_codes, keep_order=keep_order)


def build_airport_geo(spark: SparkSession, folder: str) -> DataFrame:
    return _geo(spark, folder)


def split_airport_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return ap.split_airport_coordinates(Tables(spark, folder).airport_codes)


def airport_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return ap.airport_code_collisions(_geo(spark, folder))


def classify_airport_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return ap.classify_airport_tokens(Tables(spark, folder).airport_queries)


def fuzzy_airport_candidates(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    q = Tables(spark, folder).airport_queries.select(ap.search_text("query").alias("text"))
    return ap.fuzzy_airport_candidates(q, _geo(spark, folder, keep_order=True), limit=limit)


def top_airport_matches(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ap.top_airport_matches(Tables(spark, folder).airport_queries, _geo(spark, folder, True), k=k)


def pick_airport_match(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ap.pick_airport_match(Tables(spark, folder).airport_queries, _geo(spark, folder, True), k=k)


def resolve_airports(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ap.resolve_airports(Tables(spark, folder).airport_queries, _geo(spark, folder, True), k=k)


def nearest_airport_matches(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ap.nearest_airport_matches(Tables(spark, folder).airport_queries, _geo(spark, folder, True), k=k)


def nearest_airports_to_point(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    store_root(spark, folder)
    return ap.nearest_airports_to_point(Tables(spark, folder).airport_queries, _geo(spark, folder), k=k)


# ---------------------------------------------------------- one month ---


def monthly_delay_report(
    spark: SparkSession,
    folder: str,
    year: int = 2023,
    month: int = 12,
    airport: str = "ATL",
) -> DataFrame:
    """The single-month run: store the month's enriched rows, report its
    crosstab and adverse share. The airport token only labels the output; it
    is resolved like a look-up (code, or the first fuzzy city match)."""
    study = Study(spark, folder, [(year, month)])
    path = f"{store_root(spark, folder)}/enriched"
    store_enriched(study, path)
    stored = _stored_enriched(spark, path, study.months)
    token = spark.createDataFrame([(0, airport, None, None, None)], "query_id long, query string, pick int, lat double, lon double")
    code_rows = ap.resolve_airports(token, _geo(spark, folder, True)).select("iata_code").collect()
    code = code_rows[0].iata_code if code_rows else None
    return rp.monthly_delay_report(stored, code, year, month)


# ---------------------------------------------------------- approximate ---


def approx_distinct_tails_by_carrier(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    return apx.approx_distinct_tails(Study(spark, folder, months).flights)


def approx_arrival_delay_quantiles_by_origin(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    fl = Study(spark, folder, months).flights
    return apx.approx_delay_quantiles(fl, "ORIGIN", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_delay_quantiles_by_weather(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    e = _enriched(spark, folder, months)
    return apx.approx_delay_quantiles(e, "bad_wx_flag", {"p50": 0.5, "p90": 0.9})


def approx_top_routes(spark: SparkSession, folder: str, k: int = 20, months: Months = None) -> DataFrame:
    return apx.top_routes(Study(spark, folder, months).flights, k)


# ------------------------------------------------------------- backfill ---


def backfill_enriched_history(
    spark: SparkSession,
    folder: str,
    months: Months = None,
    *,
    redo: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Enrich and store many months, one month at a time, resumably.

    Each month is written with dynamic partition overwrite (a partly written
    month is replaced, never appended to) and then logged, with the months its
    rows are dated in and the months of weather it was built with. A restart
    skips a logged month unless the weather now requested differs in a month
    that its rows need, so the result equals one run over all requested months.
    ``redo`` rewrites every requested month, which leaves the same content.
    Months stored earlier and not requested are untouched.
    """
    root = store or store_root(spark, folder)
    path, log = f"{root}/enriched_history", f"{root}/enriched_history_log"
    study = Study(spark, folder, months)
    requested = {f"{y}-{m:02d}" for y, m in study.months}
    stands: set[Month] = set()
    if table_exists(spark, log) and not redo:
        for r in spark.read.parquet(log).collect():  # one row per stored month
            if requested.intersection(r.dated) == set(r.weather).intersection(r.dated):
                stands.add((r.year, r.month))
    if pending := [ym for ym in study.months if ym not in stands]:
        weather = settled(study.weather)
        for year, month in pending:
            flights = study.flights_of((year, month))
            store_months(study.enrich(flights, weather), path, [(year, month)], flights)
            stored = _stored_enriched(spark, path, [(year, month)])
            dated = stored.select(F.date_format("flight_date", "yyyy-MM").alias("m")).distinct().dropna().collect()
            entry = [(year, month, [r.m for r in dated], sorted(requested))]
            write_partitions(
                spark.createDataFrame(entry, "year int, month int, dated array<string>, weather array<string>"),
                log, ["year", "month"],
            )
    return _stored_enriched(spark, path, study.months)


def apply_republished_month(
    spark: SparkSession, folder: str, months: Months = None, *, store: str | None = None
) -> DataFrame:
    """Store each month from its fallback archive, then replace it by its preferred one and correct the daily counts.

    ``store`` is a folder that already holds editions; by default a new one is begun.
    """
    root = store or f"{store_root(spark, folder)}/editions-{uuid.uuid4().hex}"
    preferred = Study(spark, folder, months)
    first = Study(spark, folder, archives=fallback_archives(preferred.tables.archives, preferred.months))
    for edition, study in enumerate([first, preferred], start=1):
        store_edition(study.enriched, study.flights, root, preferred.months, edition)
    return daily_counts(spark, root, edition=2)


# ----------------------------------------------------------- risk model ---


def _model_path(spark: SparkSession, folder: str, months: list[Month]) -> str:
    """Each set of months has a model of its own."""
    tag = "_".join(f"{y}{m:02d}" for y, m in sorted(months))
    return f"{store_root(spark, folder)}/delay_risk_model/{tag}"


def delay_risk_classifier(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Train the late-arrival model, store it, and return held-out metrics."""
    listed = Study(spark, folder, months).months
    model, metrics = rk.train(enrich_flights(spark, folder, listed))
    model.write().overwrite().save(_model_path(spark, folder, listed))
    return metrics


def delay_risk_scores(spark: SparkSession, folder: str, months: Months = None, *, retrain: bool = False) -> DataFrame:
    """Mean predicted risk and observed late rate per tail, route and carrier,
    from the model stored for these months (trained first when absent or
    ``retrain`` is set)."""
    from pyspark.ml import PipelineModel

    listed = Study(spark, folder, months).months
    path = _model_path(spark, folder, listed)
    enriched = enrich_flights(spark, folder, listed)
    if retrain or not text_exists(spark, f"{path}/metadata"):
        model, _ = rk.train(enriched)
        model.write().overwrite().save(path)
    return rk.risk_scores(PipelineModel.load(path), enriched)
