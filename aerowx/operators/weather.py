"""Hourly weather: parsing text lines, scoring adverse hours, monthly ingest.

Input rows are text lines of station-year files (``file_name``, ``line_no``,
``line``), each holding twelve whitespace-separated integers: year, month,
day, hour (UTC), temperature, dew point, pressure, wind direction, wind speed
(tenths of m/s), sky cover code, 1-hour and 6-hour precipitation (tenths of
mm, -1 for a trace). -9999 marks a missing value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.columns import adverse_weather, null_sentinel, strip_space, wind_knots
from aerowx.operators.sizing import broadcaster, spread

# The fields that the study reads, by their place in a line.
LINE_FIELDS = {"year": 0, "month": 1, "day": 2, "hour": 3, "wind_ms_tenths": 8, "sky_code": 9, "precip_1hr": 10}

SCORED_COLUMNS = [
    "file_name",
    "line_no",
    "USAF",
    "WBAN",
    "ts_utc",
    "flight_date",
    "hour",
    "wind_kt",
    "precip_1hr",
    "sky_code",
    "wx_score",
]

def station_file_name(usaf: Column, wban: Column, year: Column) -> Column:
    """``{USAF:06d}-{WBAN:05d}-{year}.gz``."""
    return F.format_string("%06d-%05d-%d.gz", usaf, wban, year)


def parse_lines(lines: DataFrame) -> DataFrame:
    """The fields of each line that the study reads, as integers; -9999 becomes null.

    Lines whose first four fields are not integers are dropped. Station IDs
    and the file year come from the file name. The check on the first four
    fields is a single predicate over the split array, so the split runs once
    for the filter and once for the projection.
    """
    fields = F.split(strip_space(F.col("line")), r"\s+")
    head_ok = (F.size(fields) >= 4) & F.forall(F.slice(fields, 1, 4), lambda v: v.try_cast("int").isNotNull())
    split = lines.filter(head_ok).select("file_name", "line_no", fields.alias("_f"))
    return split.select(
        "file_name",
        "line_no",
        F.substring_index("file_name", "-", 1).try_cast("int").alias("USAF"),
        F.substring_index(F.substring_index("file_name", "-", 2), "-", -1).try_cast("int").alias("WBAN"),
        *[null_sentinel(F.get("_f", F.lit(i)).try_cast("int")).alias(name) for name, i in LINE_FIELDS.items()],
    )


def _time_keys(parsed: DataFrame) -> DataFrame:
    ts = F.try_make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0), F.lit("UTC")
    )
    timed = parsed.select("*", ts.alias("ts_utc"))
    valid = F.col("ts_utc").isNotNull()
    return timed.select(
        "*",
        F.when(valid, F.make_date("year", "month", "day")).alias("flight_date"),
        F.when(valid, F.col("hour")).alias("obs_hour"),
    )


def score_lines(
    lines: DataFrame,
    *,
    wind_limit_kt: float = 30.0,
    legacy_wind_limit_raw: float | None = None,
) -> DataFrame:
    """Parsed weather lines with time keys, wind in knots and ``wx_score``.

    ``legacy_wind_limit_raw`` adds ``wx_score_legacy``: the older rule that
    compares the raw wind field (tenths of m/s) with the limit, unconverted.
    """
    p = _time_keys(parse_lines(lines)).withColumn("wind_kt", wind_knots("wind_ms_tenths"))
    out = p.withColumn(
        "wx_score", adverse_weather("wind_kt", "precip_1hr", "sky_code", wind_limit=wind_limit_kt)
    )
    if legacy_wind_limit_raw is not None:
        out = out.withColumn(
            "wx_score_legacy",
            adverse_weather("wind_ms_tenths", "precip_1hr", "sky_code", wind_limit=legacy_wind_limit_raw),
        )
    return out


def score_weather(lines: DataFrame, *, wind_limit_kt: float = 30.0) -> DataFrame:
    """One scored row per parseable weather line (repeats and corrections kept)."""
    s = score_lines(lines, wind_limit_kt=wind_limit_kt)
    return s.select(
        "file_name",
        "line_no",
        "USAF",
        "WBAN",
        "ts_utc",
        "flight_date",
        F.col("obs_hour").alias("hour"),
        "wind_kt",
        "precip_1hr",
        "sky_code",
        "wx_score",
    )


def score_weather_legacy(lines: DataFrame, *, wind_limit_raw: float = 30.0) -> DataFrame:
    """The older rule: raw wind field (tenths of m/s) above 30, unconverted."""
    s = score_lines(lines, legacy_wind_limit_raw=wind_limit_raw)
    return s.select("file_name", "line_no", "wx_score_legacy")


def wanted_weather_files(stations: DataFrame, months: Sequence[tuple[int, int]]) -> DataFrame:
    """(station code, file name, year, month) for each station and month.

    ``stations`` has ``IATA``, ``USAF`` and ``WBAN``. The months are a short
    literal list, expanded with a generator rather than a join.
    """
    ym = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in months])
    if not months:
        ym = F.array().cast("array<struct<year:int,month:int>>")
    return (
        stations.select("IATA", "USAF", "WBAN", F.explode(ym).alias("ym"))
        .select(
            F.col("IATA").alias("station"),
            "USAF",
            "WBAN",
            F.col("ym.year").alias("year"),
            F.col("ym.month").alias("month"),
        )
        .withColumn("file_name", station_file_name(F.col("USAF"), F.col("WBAN"), F.col("year")))
    )


def ingest_weather_months(
    lines: DataFrame,
    stations: DataFrame,
    months: Sequence[tuple[int, int]],
    *,
    max_broadcast_rows: int = 1_000_000,
    stations_bound: int | None = None,
    with_causes: bool = False,
    with_month: bool = False,
) -> DataFrame:
    """Scored hourly weather of the given stations for the given months.

    ``stations`` holds the station code and IDs of every airport to cover.
    Only the wanted station-year files are parsed: a semi-join on the file name
    runs before the line split. The wanted-file table has one row per
    station and month, so it is broadcast when its counted size allows.
    Absent files and station-months without rows simply yield nothing.
    ``stations_bound`` is a proven maximum of station rows (the station list's
    length), which spares counting the wanted files. ``with_causes`` adds the
    three 0/1 tests behind the score (``wind_bad``, ``precip_bad``, ``sky_bad``);
    ``with_month`` keeps the requested ``year`` and ``month`` of each row.
    """
    # Cached: deriving it takes a pass over the flights (to find the flown
    # airports), which the later join on it must not repeat.
    wanted = wanted_weather_files(stations, months).cache()
    bound = None if stations_bound is None else stations_bound * len(months)
    hint = broadcaster(wanted, max_broadcast_rows, bound)
    picked = lines.join(hint(wanted.select("file_name")), "file_name", "left_semi")
    picked = spread(picked, [lines])
    scored = score_lines(picked)
    causes = []
    if with_causes:
        causes = [
            adverse_weather("wind_kt", F.lit(None), F.lit(None)).alias("wind_bad"),
            adverse_weather(F.lit(None), "precip_1hr", F.lit(None)).alias("precip_bad"),
            adverse_weather(F.lit(None), F.lit(None), "sky_code").alias("sky_bad"),
        ]
    return scored.join(
        hint(wanted.select("file_name", "year", "month", "station")),
        ["file_name", "year", "month"],
        "inner",
    ).select(
        "station",
        "ts_utc",
        "flight_date",
        F.col("obs_hour").alias("hour"),
        "wx_score",
        *causes,
        *(["year", "month"] if with_month else []),
    )


def sort_weather(weather: DataFrame) -> DataFrame:
    """Observations ordered by station and time, for callers that need the
    series in order (the joins do not)."""
    return weather.orderBy("station", "ts_utc")
