"""Invariants of the enrichment and property tests of the parsers."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import helpers
from aerowx.functions.columns import scheduled_hour
from aerowx.operators import enrich as en
from aerowx.operators import reports as rp
from aerowx.plans import jobs
from aerowx.plans.study import Study

FOLDER = "sf0.001"


def test_crosstab_cells_sum_to_enriched_rows(spark):
    folder = helpers.scale_dir(FOLDER)
    e = jobs.enrich_flights(spark, folder)
    cells = rp.delay_crosstab(e).agg(F.sum(F.col("late") + F.col("not_late"))).first()[0]
    assert cells == e.count()


def test_unique_weather_keys_keep_the_flight_count(spark):
    study = Study(spark, helpers.scale_dir(FOLDER))
    unique = study.weather.dropDuplicates(["station", "flight_date", "hour"])
    out = en.enrich_flights(study.flights, unique, study.aircraft)
    assert out.count() == study.flights.count()


def _rows(df):
    return helpers.rows_of(df.toPandas(), df.columns)


def test_results_do_not_depend_on_session_time_zone(spark):
    folder = helpers.scale_dir(FOLDER)
    base = _rows(jobs.daily_airport_delay_summary(spark, folder))
    gaps = _rows(jobs.weather_coverage_gaps(spark, folder))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _rows(jobs.daily_airport_delay_summary(spark, folder)) == base
        assert _rows(jobs.weather_coverage_gaps(spark, folder)) == gaps
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _expected_hour(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return -1
    if math.isnan(v) or math.isinf(v):
        return -1
    return math.floor(int(v) / 100)


schedules = st.one_of(
    st.integers(min_value=-3000, max_value=9999).map(str),
    st.integers(min_value=0, max_value=2400).map(lambda i: f"{i:04d}"),
    st.floats(min_value=-3000, max_value=9999, allow_nan=False).map(lambda f: f"{f:.1f}"),
    st.sampled_from(["", "bad", "NA", " 0930 ", None]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(schedules, min_size=1, max_size=40))
def test_scheduled_hour_matches_truncate_then_floor(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.h for r in df.select(scheduled_hour("v").alias("h")).collect()]
    assert got == [_expected_hour(v) for v in values]


_WS = " \t\n\x0b\x0c\r"


def _py_int(tok):
    if not re.fullmatch(r"[+-]?[0-9]+", tok or ""):
        return None
    v = int(tok)
    return v if -(2**31) <= v < 2**31 else None


def _py_parse(line):
    body = line.strip(_WS)
    toks = re.split(r"[ \t\n\x0b\x0c\r]+", body) if body else [""]
    vals = [_py_int(toks[i]) if i < len(toks) else None for i in range(12)]
    if any(v is None for v in vals[:4]):
        return None
    vals = [None if v == -9999 else v for v in vals]
    wind, sky, p1 = vals[8], vals[9], vals[10]
    score = int((wind is not None and wind / 10 * 1.94384 > 30) or (p1 is not None and p1 > 0)
                or (sky is not None and sky >= 8))
    return (p1, sky, score)


tokens = st.one_of(
    st.integers(min_value=-20000, max_value=20000).map(str),
    st.sampled_from(["-9999", "2023", "12", "1", "0", "23", "8", "155", "-1", "x", "1.5", "+7", "99999999999"]),
)
seps = st.sampled_from([" ", "  ", "\t", " \t ", "   "])


@st.composite
def weather_lines(draw):
    n = draw(st.integers(min_value=0, max_value=13))
    toks = draw(st.lists(tokens, min_size=n, max_size=n))
    line = ""
    for t in toks:
        line += draw(seps) + t
    return draw(st.sampled_from(["", " ", "\t"])) + line + draw(st.sampled_from(["", " ", "\t "]))


@settings(max_examples=40, deadline=None)
@given(st.lists(weather_lines(), min_size=1, max_size=30))
def test_weather_parsing_matches_plain_parser(spark, lines):
    from aerowx.operators.weather import score_weather

    rows = [("000001-00002-2023.gz", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: (r.precip_1hr, r.sky_code, r.wx_score) for r in score_weather(df).collect()}
    want = {i: p for i, p in enumerate(_py_parse(line) for line in lines) if p is not None}
    assert got == want
