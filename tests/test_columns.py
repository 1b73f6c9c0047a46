"""Boundary cases of the column helpers, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from aerowx.functions import columns as C
from aerowx.operators import weather as wx


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "text,hour",
    [("5", 0), ("0059", 0), ("100", 1), ("1530.0", 15), ("2359", 23), ("2400", 24), ("bad", -1), (None, -1),
     ("", -1), ("NaN", -1), ("-5", -1)],
)
def test_scheduled_hour(spark, text, hour):
    assert one(spark, C.scheduled_hour("v"), text, "v string") == hour


@pytest.mark.parametrize(
    "text,iso",
    [("2023-12-05", "2023-12-05"), ("12/5/2023 12:00:00 AM", "2023-12-05"), ("2024-02-30", None),
     ("12/32/2023", None), ("", None), (None, None)],
)
def test_parse_flight_date(spark, text, iso):
    got = one(spark, C.parse_flight_date("v"), text, "v string")
    assert (None if got is None else got.isoformat()) == iso


@pytest.mark.parametrize("delay,late", [(30.0, False), (31.0, True), (None, False), (30.5, True)])
def test_is_late(spark, delay, late):
    assert one(spark, C.is_late(F.col("v")), delay, "v double") is late


def test_either_flag(spark):
    df = spark.createDataFrame([(0, 1), (1, None), (None, None), (0, 0)], "a tinyint, b tinyint")
    assert [r.f for r in df.select(C.either_flag("a", "b").alias("f")).collect()] == [1, 1, 0, 0]


# (raw wind tenths m/s, 1-hour precip, sky code, current rule, legacy rule)
SCORE_CASES = [
    (154, 0, 7, 0, 1),
    (155, 0, 0, 1, 1),
    (30, 0, 0, 0, 0),
    (31, 0, 0, 0, 1),
    (0, 1, 0, 1, 1),
    (0, -1, 0, 0, 0),
    (0, 0, 8, 1, 1),
    (None, None, 9, 1, 1),
    (None, None, None, 0, 0),
]


def _raw(v):
    return "-9999" if v is None else str(v)


def _line(wind, precip, sky):

    return f"2023 12 01 00    10 -9999 10132   270 {_raw(wind):>5} {_raw(sky):>5} {_raw(precip):>5} -9999"


def test_weather_rules(spark):
    rows = [("000001-00002-2023.gz", i, _line(w, p, s)) for i, (w, p, s, _, _) in enumerate(SCORE_CASES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    cur = {r.line_no: r.wx_score for r in wx.score_weather(lines).collect()}
    old = {r.line_no: r.wx_score_legacy for r in wx.score_weather_legacy(lines).collect()}
    assert [cur[i] for i in range(len(SCORE_CASES))] == [c[3] for c in SCORE_CASES]
    assert [old[i] for i in range(len(SCORE_CASES))] == [c[4] for c in SCORE_CASES]


def test_weather_line_parsing(spark):
    rows = [
        ("722950-03167-2023.gz", 1, "2023\t12 1 5 1 2 3 4 155 0 0 0"),
        ("722950-03167-2023.gz", 2, "  2023 12 31 23 1 2 3"),
        ("722950-03167-2023.gz", 3, "2023 12 1"),
        ("722950-03167-2023.gz", 4, "2023 12 xx 5 1 2 3 4 155 0 0 0"),
        ("722950-03167-2023.gz", 5, "2023 2 30 5 1 2 3 4 155 0 0 0"),
        ("722950-03167-2023.gz", 6, ""),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    out = {r.line_no: r for r in wx.score_weather(lines).collect()}
    assert sorted(out) == [1, 2, 5]
    assert out[1].USAF == 722950 and out[1].WBAN == 3167 and out[1].hour == 5 and out[1].wx_score == 1
    assert out[2].wind_kt is None and out[2].wx_score == 0 and out[2].flight_date.isoformat() == "2023-12-31"
    assert out[5].ts_utc is None and out[5].flight_date is None


def test_station_file_name(spark):
    df = spark.createDataFrame([(722950, 3167, 2023)], "u int, w int, y int")
    assert df.select(wx.station_file_name(F.col("u"), F.col("w"), F.col("y")).alias("f")).first().f == (
        "722950-03167-2023.gz"
    )


@pytest.mark.parametrize(
    "text,lon,lat",
    [("-73.78, 40.64", -73.78, 40.64), ("12.5", None, None), (None, None, None), ("a, 3", None, None),
     ("1, 2, 3", None, None), (" 5 ,6 ", 5.0, 6.0)],
)
def test_split_coordinates(spark, text, lon, lat):
    lo, la = C.split_coordinates("v")
    r = spark.createDataFrame([(text,)], "v string").select(lo.alias("lon"), la.alias("lat")).first()
    assert (r.lon, r.lat) == (lon, lat)


def test_tail_normalization(spark):
    df = spark.createDataFrame([(" n1 ",), ("N1",), ("\tn2\t",), (None,), ("  ",)], "v string")
    assert [r.t for r in df.select(C.normalize_tail("v").alias("t")).collect()] == ["N1", "N1", "N2", None, ""]
    faa = spark.createDataFrame([("101AA ",), ("N5",), ("  ",)], "v string")
    assert [r.t for r in faa.select(C.faa_tail("v").alias("t")).collect()] == ["N101AA", "N5", ""]


def test_haversine(spark):
    df = spark.createDataFrame([(40.64, -73.78, 33.94, -118.41)], "a double, b double, c double, d double")
    km = df.select(C.haversine_km("a", "b", "c", "d").alias("k")).first().k
    assert 3970 < km < 3990
