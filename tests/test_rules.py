"""Header reconciliation, archive choice, deduplication order and plan shape."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

import helpers
from aerowx.operators import aircraft as ac
from aerowx.operators import gaps
from aerowx.operators import stations as st
from aerowx.operators import utc
from aerowx.plans import jobs
from aerowx.sources.archives import select_flight_source
from aerowx.sources.flights import MissingFieldsError, conform_layout, ingest_flight_months

HEADER = ["FlightDate", "Reporting_Airline", "Tail_Number", "Origin", "Dest", "DepTime", "Wheels_Off",
          "CRSDepTime", "DepDelay", "ArrDelay", "source_file"]


def _layout(spark, names, rows):
    return spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))


def test_aliases_are_matched_trimmed_and_by_priority(spark):
    names = [f" {n} " if n == "FlightDate" else n for n in HEADER]
    row = ("12/5/2023 12:00:00 AM", "AA", " n1 ", "JFK", "LAX", "0810", "0825", "0800", "10.00", "31.00", "a.zip")
    out = conform_layout(_layout(spark, names, [row]), {"a.zip": (2023, 12)}).first()
    assert out.FL_DATE == "12/5/2023 12:00:00 AM" and out.OP_UNIQUE_CARRIER == "AA"
    assert out.DEP_TIME == 825 and out.TAIL_NUM == " n1 " and (out.year, out.month) == (2023, 12)
    assert out.ARR_DELAY == 31.0


def test_missing_fields_named_in_one_error(spark):
    names = [n for n in HEADER if n not in ("Dest", "ArrDelay")]
    with pytest.raises(MissingFieldsError) as err:
        conform_layout(_layout(spark, names, []), None)
    assert "DEST" in str(err.value) and "ARR_DELAY" in str(err.value)


def test_archive_choice(spark):
    listing = spark.createDataFrame(
        [("r1", 2023, 12, "Reporting", 0, 10), ("m1", 2023, 12, "Marketing", 1, 10),
         ("r2", 2024, 1, "Reporting", 0, 0), ("m2", 2024, 1, "Marketing", 1, 10),
         ("m3", 2024, 2, "Marketing", 1, 0)],
        "path string, year int, month int, kind string, priority int, length long")
    got = {(r.year, r.month): r.path for r in select_flight_source(listing).collect()}
    assert got == {(2023, 12): "r1", (2024, 1): "m2", (2024, 2): None}


def test_station_map_last_row_wins_under_any_partitioning(spark):
    folder = helpers.scale_dir("odd")
    hist = spark.read.parquet(f"{folder}/isd_history.parquet")
    base = sorted(st.build_station_map(hist).collect())
    for n in (1, 3, 7):
        shuffled = hist.repartition(n, F.rand(n))
        assert sorted(st.build_station_map(shuffled).collect()) == base


def test_aircraft_first_row_wins_whole(spark):
    faa = spark.createDataFrame(
        [(2, "1 ", "M1", None), (3, "1", "M2", "LATER")], "line_no long, N_NUMBER string, MFR_MDL_CODE string, MFR_NAME string")
    sky = spark.createDataFrame(
        [(2, " n1 ", "SKY", "X", "T"), (3, None, "NOKEY", "Y", "T")],
        "line_no long, registration string, manufacturericao string, model string, typecode string")
    rows = {r.TAIL_NUM: r for r in ac.build_aircraft_lookup(faa, sky).collect()}
    assert set(rows) == {"N1"}
    assert (rows["N1"].MANUFACTURER, rows["N1"].MODEL, rows["N1"].TYPECODE) == (None, "M1", None)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_enrichment_plan_is_native_and_pushes_archive_filter(spark):
    folder = helpers.scale_dir("sf0.001")
    plan = _plan(jobs.delay_crosstab(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    scans = _plan(jobs.ingest_flight_months(spark, folder))
    assert scans.count("PushedFilters: [In(source_file, [") == 2


def test_flight_scan_reads_only_needed_columns(spark):
    folder = helpers.scale_dir("sf0.001")
    plan = _plan(jobs.flown_airports(spark, folder))
    assert "ReadSchema: struct<ORIGIN:string,DEST:string,source_file:string>" in plan
    assert "ReadSchema: struct<Origin:string,Dest:string,source_file:string>" in plan


@pytest.mark.parametrize("name", ["fuzzy_airport_candidates", "nearest_airports_to_point", "resolve_airports"])
def test_airport_plans_have_no_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, helpers.scale_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_observation_numbering_splits_a_hot_station_hour(spark):
    from aerowx.operators.quality import to_observation_sequence

    # Invented rows: one station hour repeated many times, other hours sparse,
    # a second station, and a row without a valid time.
    rows = [("000001-00001-2023.gz", i, 1, 1, "2023-12-01 05:00:00") for i in range(3000)]
    rows += [("000001-00001-2023.gz", 5000 + h, 1, 1, f"2023-12-01 {h:02d}:00:00") for h in range(24)]
    rows += [("000002-00002-2023.gz", 1, 2, 2, "2023-12-02 00:00:00"), ("000001-00001-2024.gz", 1, 1, 1, None)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, USAF int, WBAN int, ts string").select(
        "file_name", "line_no", "USAF", "WBAN", F.to_timestamp("ts").alias("ts_utc"))
    got = to_observation_sequence(df, partitions=7).toPandas()
    ref = df.toPandas().sort_values(["USAF", "WBAN", "ts_utc", "file_name", "line_no"], na_position="first")
    ref["seq"] = ref.groupby(["USAF", "WBAN"]).cumcount() + 1
    key = ["file_name", "line_no"]
    merged = got.merge(ref[key + ["seq"]], on=key, suffixes=("", "_ref"))
    assert len(merged) == len(ref) and (merged.seq == merged.seq_ref).all()


def test_observation_numbers_do_not_need_exchange_reuse(spark):
    from aerowx.operators.quality import to_observation_sequence
    from aerowx.plans import jobs

    scored = jobs.score_weather(spark, helpers.scale_dir("sf0.001"))
    want = helpers.rows_of(to_observation_sequence(scored).toPandas(), ["file_name", "line_no", "seq"])
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = to_observation_sequence(scored, partitions=5).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert helpers.rows_of(got, ["file_name", "line_no", "seq"]) == want
    assert not got.duplicated(["USAF", "WBAN", "seq"]).any()


def test_station_months_are_in_utc_in_any_session(spark):
    from aerowx.plans import jobs

    folder = helpers.scale_dir("sf0.001")
    reports = [jobs.station_month_weather_summary, jobs.weather_cause_breakdown, jobs.weather_rule_comparison]
    want = [report(spark, folder).toPandas() for report in reports]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [report(spark, folder).toPandas() for report in reports]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(got, want):
        assert helpers.diff(a, b) is None


def test_text_that_only_starts_like_a_number_is_null(spark):
    from aerowx.functions.columns import to_number

    rows = spark.createDataFrame([("5d",), ("7F",), (" 12.50 ",), ("1e3",), ("",), ("-.5",)], "t string")
    assert [r[0] for r in rows.select(to_number("t")).collect()] == [None, None, 12.5, 1000.0, None, -0.5]


def test_departures_on_the_utc_clock(spark):
    # Made-up flights around the clock changes of 2024 in New York.
    flights = spark.createDataFrame(
        [("2024-01-15", "0905", "JFK"), ("2024-03-10", "0230", "JFK"), ("2024-11-03", "0130", "JFK"),
         ("2024-01-15", "2400", "JFK"), ("2024-01-15", "0905", "XXX"), ("2024-01-15", "0905", None), (None, "0905", "JFK")],
        "FL_DATE string, CRS_DEP_TIME string, ORIGIN string")
    zones = spark.createDataFrame([("JFK", "America/New_York"), ("XXX", None)], "iata_code string, time_zone string")
    rows = utc.with_departure(flights, zones).select("FL_DATE", F.date_format("dep_utc", "MM-dd HH:mm").alias("at")).collect()
    known = {r.FL_DATE: r["at"] for r in rows if r["at"]}
    assert known == {"2024-01-15": "01-15 14:05", "2024-03-10": "03-10 07:30", "2024-11-03": "11-03 05:30"}
    assert len(rows) == 7 and sum(r["at"] is None for r in rows) == 4


def test_strict_mode_names_airports_whose_weather_file_is_empty(spark):
    # Made-up month with one airport whose file has no rows for it.
    flights = spark.createDataFrame([(2024, 1, "AAA", "BBB"), (2024, 1, "AAA", "AAA")], "year int, month int, ORIGIN string, DEST string")
    weather = spark.createDataFrame([], "station string, year int, month int")
    stations = spark.createDataFrame([("AAA", 1, 2)], "IATA string, USAF int, WBAN int")
    lines = spark.createDataFrame([("000001-00002-2024.gz",)], "file_name string")
    found = gaps.airports_without_weather(flights, weather, stations, lines).collect()
    assert {(r.airport, r.reason, r.flight_rows) for r in found} == {("AAA", "no rows", 2), ("BBB", "no station", 1)}
    with pytest.raises(gaps.EmptyWeatherError, match="AAA 2024-01"):
        gaps.airports_without_weather(flights, weather, stations, lines, strict=True)
