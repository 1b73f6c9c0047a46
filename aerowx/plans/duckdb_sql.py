"""Reference SQL for the jobs, in DuckDB's dialect, used by the tests.

Each statement reads the input tables as views under their own names and
states independently (with plain joins and window functions) what the Spark
job computes. Shared steps are common table expressions assembled below.
"""

from __future__ import annotations

# Chosen archive per listed month: usable (length > 0), smallest priority.
_SELECTED = """
sel AS (
  SELECT y.year, y.month, c.kind, c.path
  FROM (SELECT DISTINCT year, month FROM flight_archives) y
  LEFT JOIN (
    SELECT year, month, kind, path,
           row_number() OVER (PARTITION BY year, month ORDER BY priority, path) AS rn
    FROM flight_archives WHERE length > 0) c
  ON y.year = c.year AND y.month = c.month AND c.rn = 1
)"""


def _num(x: str) -> str:
    return f"(CASE WHEN isnan(try_cast({x} AS DOUBLE)) OR isinf(try_cast({x} AS DOUBLE)) THEN NULL ELSE try_cast({x} AS DOUBLE) END)"


def _whole(x: str) -> str:
    return f"CAST(trunc({_num(x)}) AS INTEGER)"


def _layouts(where: str, year: str, month: str, join: str) -> str:
    return f"""
  SELECT {year} AS year, {month} AS month, r.source_file, r.FL_DATE, r.OP_UNIQUE_CARRIER, r.TAIL_NUM,
         r.ORIGIN, r.DEST, {_whole('r.DEP_TIME')} AS DEP_TIME, r.CRS_DEP_TIME,
         {_num('r.DEP_DELAY')} AS DEP_DELAY, {_num('r.ARR_DELAY')} AS ARR_DELAY, r.CANCELLED AS CANCELLED
  FROM ontime_reporting r {join.format(t='r')} {where}
  UNION ALL
  SELECT {year} AS year, {month} AS month, m.source_file, m.FlightDate, m.Marketing_Airline_Network, m.Tail_Number,
         m.Origin, m.Dest, {_whole('m.Wheels_Off')}, m.CRSDepTime,
         {_num('m.DepDelay')}, {_num('m.ArrDelay')}, m.Cancelled
  FROM ontime_marketing m {join.format(t='m')} {where}"""


# Canonical rows of the chosen archives of every usable month.
_FLIGHTS = f"""
fl AS ({_layouts('', 's.year', 's.month', 'JOIN sel s ON {t}.source_file = s.path')}
)"""

# Canonical rows of every archive, year and month from the listing.
_ALL_ROWS = f"""
allrows AS ({_layouts('', 'a.year', 'a.month', 'LEFT JOIN flight_archives a ON {t}.source_file = a.path')}
)"""

_FLIGHT_DATE = (
    "coalesce(CAST(try_strptime({c}, '%Y-%m-%d') AS DATE), "
    "CAST(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') AS DATE))"
)
_HOUR = "coalesce(CAST(floor(trunc(" + _num("{c}") + ") / 100) AS INTEGER), -1)"

_STATION_MAP = """
cand AS (
  SELECT substr(ICAO, 2) AS IATA, line_no, CAST(USAF AS INTEGER) AS USAF, CAST(WBAN AS INTEGER) AS WBAN
  FROM isd_history
  WHERE CTRY = 'US' AND starts_with(ICAO, 'K') AND regexp_full_match(USAF, '[0-9]+')
    AND regexp_full_match(WBAN, '[0-9]+') AND USAF <> '999999' AND WBAN <> '99999'
),
smap AS (
  SELECT IATA, USAF, WBAN FROM (
    SELECT *, row_number() OVER (PARTITION BY IATA ORDER BY line_no DESC) AS rn FROM cand) WHERE rn = 1
)"""

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

_INT_FIELD = "(CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') THEN try_cast(f[{i}] AS INTEGER) END)"


def _field(i: int) -> str:
    return f"nullif({_INT_FIELD.format(i=i)}, -9999)"


_SCORED = f"""
splitl AS (
  SELECT file_name, line_no, regexp_split_to_array({_STRIP.format(c='line')}, '\\s+') AS f FROM isd_lines
),
parsed AS (
  SELECT file_name, line_no,
         try_cast(regexp_extract(file_name, '^(\\d+)-(\\d+)-(\\d+)\\.gz$', 1) AS INTEGER) AS USAF,
         try_cast(regexp_extract(file_name, '^(\\d+)-(\\d+)-(\\d+)\\.gz$', 2) AS INTEGER) AS WBAN,
         {_field(1)} AS y, {_field(2)} AS mo, {_field(3)} AS d, {_field(4)} AS h,
         {_field(9)} AS wind, {_field(10)} AS sky_code, {_field(11)} AS precip_1hr
  FROM splitl
  WHERE {_INT_FIELD.format(i=1)} IS NOT NULL AND {_INT_FIELD.format(i=2)} IS NOT NULL
    AND {_INT_FIELD.format(i=3)} IS NOT NULL AND {_INT_FIELD.format(i=4)} IS NOT NULL
),
timed AS (
  SELECT *, (h BETWEEN 0 AND 23 AND y BETWEEN 1 AND 9999
             AND try_cast(printf('%04d-%02d-%02d', y, mo, d) AS DATE) IS NOT NULL) AS ok
  FROM parsed
),
scored AS (
  SELECT file_name, line_no, USAF, WBAN, y, mo,
         CASE WHEN ok THEN make_timestamp(y, mo, d, h, 0, 0) END AS ts_utc,
         CASE WHEN ok THEN make_date(y, mo, d) END AS flight_date,
         CASE WHEN ok THEN h END AS hour,
         CAST(wind AS DOUBLE) / 10.0 * 1.94384 AS wind_kt, precip_1hr, sky_code, wind,
         CAST((coalesce(CAST(wind AS DOUBLE) / 10.0 * 1.94384 > 30, false) OR coalesce(precip_1hr > 0, false)
               OR coalesce(sky_code >= 8, false)) AS TINYINT) AS wx_score,
         CAST((coalesce(wind > 30, false) OR coalesce(precip_1hr > 0, false)
               OR coalesce(sky_code >= 8, false)) AS TINYINT) AS wx_score_legacy,
         CAST(coalesce(CAST(wind AS DOUBLE) / 10.0 * 1.94384 > 30, false) AS TINYINT) AS wind_bad,
         CAST(coalesce(precip_1hr > 0, false) AS TINYINT) AS precip_bad,
         CAST(coalesce(sky_code >= 8, false) AS TINYINT) AS sky_bad
  FROM timed
)"""

_WEATHER = f"""
flown AS (SELECT ORIGIN AS IATA FROM fl WHERE ORIGIN IS NOT NULL UNION SELECT DEST FROM fl WHERE DEST IS NOT NULL),
sflown AS (SELECT * FROM smap WHERE IATA IN (SELECT IATA FROM flown)),
months AS (SELECT DISTINCT year, month FROM sel WHERE path IS NOT NULL),
wanted AS (
  SELECT s.IATA AS station, m.year, m.month, printf('%06d-%05d-%d.gz', s.USAF, s.WBAN, m.year) AS file_name
  FROM sflown s, months m
),
wxm AS (
  SELECT w.station, s.ts_utc, s.flight_date, s.hour, s.wx_score, s.wind_bad, s.precip_bad, s.sky_bad
  FROM scored s JOIN wanted w ON s.file_name = w.file_name AND s.y = w.year AND s.mo = w.month
)"""

_LOOKUP = f"""
regs AS (
  SELECT 'faa' AS source, 0 AS source_rank, line_no,
         CASE WHEN t = '' OR starts_with(t, 'N') THEN t ELSE 'N' || t END AS TAIL_NUM,
         MFR_NAME AS MANUFACTURER, MFR_MDL_CODE AS MODEL, CAST(NULL AS VARCHAR) AS TYPECODE
  FROM (SELECT *, upper({_STRIP.format(c='N_NUMBER')}) AS t FROM faa_master)
  UNION ALL
  SELECT 'opensky', 1, line_no, upper({_STRIP.format(c='registration')}), manufacturericao, model, typecode
  FROM opensky_aircraft
),
lookup AS (
  SELECT TAIL_NUM, MANUFACTURER, MODEL, TYPECODE FROM (
    SELECT *, row_number() OVER (PARTITION BY TAIL_NUM ORDER BY source_rank, line_no) AS rn
    FROM regs WHERE TAIL_NUM IS NOT NULL AND TAIL_NUM <> '') WHERE rn = 1
)"""

_ENRICHED = f"""
flk AS (
  SELECT *, {_FLIGHT_DATE.format(c='FL_DATE')} AS flight_date, {_HOUR.format(c='CRS_DEP_TIME')} AS hour,
         upper({_STRIP.format(c='TAIL_NUM')}) AS TAIL_STD
  FROM fl
),
enr AS (
  SELECT f.year, f.month, f.source_file, f.FL_DATE, f.OP_UNIQUE_CARRIER, f.TAIL_NUM, f.ORIGIN, f.DEST,
         f.DEP_TIME, f.CRS_DEP_TIME, f.DEP_DELAY, f.ARR_DELAY, f.flight_date, f.hour,
         o.station AS station, o.wx_score AS wx_score, d.station AS station_DESTWX, d.wx_score AS wx_score_DESTWX,
         CAST(coalesce(o.wx_score, 0) | coalesce(d.wx_score, 0) AS TINYINT) AS bad_wx_flag,
         f.TAIL_STD, coalesce(a.MANUFACTURER, 'UNKNOWN') AS MANUFACTURER, a.MODEL, a.TYPECODE, f.CANCELLED
  FROM flk f
  LEFT JOIN wxm o ON o.flight_date = f.flight_date AND o.hour = f.hour AND o.station = f.ORIGIN
  LEFT JOIN wxm d ON d.flight_date = f.flight_date AND d.hour = f.hour AND d.station = f.DEST
  LEFT JOIN lookup a ON a.TAIL_NUM = f.TAIL_STD
)"""

_BASE = "WITH " + ",".join([_SELECTED, _FLIGHTS, _STATION_MAP, _SCORED, _WEATHER, _LOOKUP, _ENRICHED])
_LATE = "coalesce(ARR_DELAY > 30, false)"
_ENRICHED_COLS = (
    "year, month, source_file, FL_DATE, OP_UNIQUE_CARRIER, TAIL_NUM, ORIGIN, DEST, DEP_TIME, CRS_DEP_TIME, "
    "DEP_DELAY, ARR_DELAY, flight_date, hour, station, wx_score, station_DESTWX, wx_score_DESTWX, bad_wx_flag, "
    "TAIL_STD, MANUFACTURER, MODEL, TYPECODE"
)
_FLIGHT_COLS = (
    "year, month, source_file, FL_DATE, OP_UNIQUE_CARRIER, TAIL_NUM, ORIGIN, DEST, DEP_TIME, CRS_DEP_TIME, "
    "DEP_DELAY, ARR_DELAY"
)


def _crosstab(keys: str) -> str:
    rate = ", CAST(count_if(" + _LATE + ") AS DOUBLE) / count(*) AS late_rate" if keys else ""
    sel = keys + ", " if keys else ""
    return (
        f"{_BASE} SELECT {sel}bad_wx_flag, count_if(NOT {_LATE}) AS not_late, count_if({_LATE}) AS late{rate} "
        f"FROM enr GROUP BY ALL"
    )


SELECT_FLIGHT_SOURCE = f"WITH {_SELECTED} SELECT year, month, kind, path FROM sel"
INGEST_FLIGHT_MONTHS = f"WITH {_SELECTED}, {_FLIGHTS} SELECT {_FLIGHT_COLS} FROM fl"
CANONICALIZE_FLIGHTS = f"WITH {_ALL_ROWS} SELECT {_FLIGHT_COLS} FROM allrows"
BUILD_STATION_MAP = f"WITH {_STATION_MAP} SELECT IATA, USAF, WBAN FROM smap"
STATION_MAP_CONFLICTS = f"""WITH {_STATION_MAP}
SELECT IATA, count(*) AS candidates, arg_max(line_no, line_no) AS chosen_line_no,
       arg_max(USAF, line_no) AS USAF, arg_max(WBAN, line_no) AS WBAN
FROM cand GROUP BY IATA HAVING count(*) > 1"""
SCORE_WEATHER = f"""WITH {_SCORED}
SELECT file_name, line_no, USAF, WBAN, ts_utc, flight_date, hour, wind_kt, precip_1hr, sky_code, wx_score FROM scored"""
SCORE_WEATHER_LEGACY = f"WITH {_SCORED} SELECT file_name, line_no, wx_score_legacy FROM scored"
FLOWN_AIRPORTS = f"""WITH {_SELECTED}, {_FLIGHTS},
codes AS (SELECT ORIGIN AS airport, 1 AS dep, 0 AS arr FROM fl UNION ALL SELECT DEST, 0, 1 FROM fl)
SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM codes WHERE airport IS NOT NULL GROUP BY airport"""
AIRPORTS_WITH_STATION = f"""WITH {_SELECTED}, {_FLIGHTS}, {_STATION_MAP},
flown AS (SELECT ORIGIN AS IATA FROM fl UNION SELECT DEST FROM fl)
SELECT IATA, USAF, WBAN FROM smap WHERE IATA IN (SELECT IATA FROM flown)"""
INGEST_WEATHER_MONTHS = f"""{_BASE} SELECT station, ts_utc, flight_date, hour, wx_score FROM wxm"""
UNION_REGISTRIES = f"WITH {_LOOKUP} SELECT source, line_no, TAIL_NUM, MANUFACTURER, MODEL, TYPECODE FROM regs"
BUILD_AIRCRAFT_LOOKUP = f"WITH {_LOOKUP} SELECT TAIL_NUM, MANUFACTURER, MODEL, TYPECODE FROM lookup"
REGISTRY_CONFLICTS = f"""WITH {_LOOKUP}
SELECT TAIL_NUM, count(*) AS rows, count_if(source = 'faa') AS faa_rows, count_if(source = 'opensky') AS opensky_rows,
       count(DISTINCT MANUFACTURER) AS manufacturers,
       arg_min(source, source_rank * 1e15 + line_no) AS winner_source,
       arg_min(line_no, source_rank * 1e15 + line_no) AS winner_line_no
FROM regs WHERE TAIL_NUM IS NOT NULL AND TAIL_NUM <> '' GROUP BY TAIL_NUM HAVING count(*) > 1"""
ENRICH_FLIGHTS = f"{_BASE} SELECT {_ENRICHED_COLS} FROM enr"
DELAY_CROSSTAB = _crosstab("")
DELAY_CROSSTAB_BY_ORIGIN = _crosstab("ORIGIN")
DELAY_CROSSTAB_BY_ROUTE = _crosstab("ORIGIN, DEST")
DELAY_CROSSTAB_BY_CARRIER = _crosstab("OP_UNIQUE_CARRIER")
DELAY_CROSSTAB_BY_DESTINATION = _crosstab("DEST")
DELAY_CROSSTAB_BY_AIRCRAFT_MODEL = _crosstab("MANUFACTURER, MODEL")
BAD_WEATHER_SHARE = f"""{_BASE}
SELECT count(*) AS rows, count_if(bad_wx_flag = 1) AS bad_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(bad_wx_flag = 1) / count(*) END AS bad_share_pct FROM enr"""
BAD_WEATHER_SHARE_BY_AIRPORT_MONTH = f"""{_BASE}
SELECT ORIGIN, year, month, count(*) AS rows, count_if(bad_wx_flag = 1) AS bad_rows,
       100.0 * count_if(bad_wx_flag = 1) / count(*) AS bad_share_pct FROM enr GROUP BY ALL"""


def _reliability(key: str, where: str = "") -> str:
    return f"""{_BASE}
SELECT {key}, count_if(bad_wx_flag = 0) AS rows_good, count_if(bad_wx_flag = 0 AND {_LATE}) AS late_good,
       count_if(bad_wx_flag = 1) AS rows_bad, count_if(bad_wx_flag = 1 AND {_LATE}) AS late_bad,
       CAST(count_if(bad_wx_flag = 0 AND {_LATE}) AS DOUBLE) / nullif(count_if(bad_wx_flag = 0), 0) AS late_rate_good,
       CAST(count_if(bad_wx_flag = 1 AND {_LATE}) AS DOUBLE) / nullif(count_if(bad_wx_flag = 1), 0) AS late_rate_bad,
       CAST(count_if(bad_wx_flag = 1 AND {_LATE}) AS DOUBLE) / nullif(count_if(bad_wx_flag = 1), 0)
         - CAST(count_if(bad_wx_flag = 0 AND {_LATE}) AS DOUBLE) / nullif(count_if(bad_wx_flag = 0), 0) AS rate_gap
FROM enr {where} GROUP BY {key}"""


CARRIER_BAD_WEATHER_RELIABILITY = _reliability("OP_UNIQUE_CARRIER")
TAIL_BAD_WEATHER_RELIABILITY = _reliability("TAIL_STD", "WHERE TAIL_STD IS NOT NULL")
AIRCRAFT_MODELS_IN_BAD_WEATHER = f"""{_BASE}, g AS (
  SELECT MANUFACTURER, MODEL, count(*) AS rows, count_if(bad_wx_flag = 1) AS bad_rows FROM enr GROUP BY ALL)
SELECT MANUFACTURER, MODEL, rows, bad_rows, CAST(bad_rows AS DOUBLE) / rows AS bad_share,
       CAST(rank() OVER (ORDER BY bad_rows DESC) AS INTEGER) AS rank FROM g"""
AIRPORT_HOUR_WEATHER_IMPACT = f"""{_BASE}
SELECT ORIGIN, hour, count(*) AS rows, count_if(bad_wx_flag = 1) AS bad_rows,
       count_if(bad_wx_flag = 1 AND {_LATE}) AS late_bad,
       CAST(count_if(bad_wx_flag = 1 AND {_LATE}) AS DOUBLE) / nullif(count_if(bad_wx_flag = 1), 0) AS late_rate_bad
FROM enr GROUP BY ALL"""
ROUTE_DELAY_RISK = f"""{_BASE}
SELECT ORIGIN, DEST, count(*) AS rows, count_if({_LATE}) AS late, CAST(count_if({_LATE}) AS DOUBLE) / count(*) AS late_rate,
       avg(ARR_DELAY) AS mean_arr_delay, CAST(count_if(bad_wx_flag = 1) AS DOUBLE) / count(*) AS bad_share
FROM enr GROUP BY ALL"""
LATE_RATE_BY_HOUR_AND_WEATHER = f"""{_BASE}
SELECT hour, bad_wx_flag, count(*) AS rows, count_if({_LATE}) AS late,
       CAST(count_if({_LATE}) AS DOUBLE) / count(*) AS late_rate FROM enr GROUP BY ALL"""
ORIGIN_DEST_WEATHER_MATRIX = f"""{_BASE}
SELECT wx_score, wx_score_DESTWX, count(*) AS rows, count_if({_LATE}) AS late FROM enr GROUP BY ALL"""
DAILY_AIRPORT_DELAY_SUMMARY = f"""{_BASE}
SELECT ORIGIN, flight_date, count(*) AS rows, count_if({_LATE}) AS late, count_if(bad_wx_flag = 1) AS bad_rows,
       avg(ARR_DELAY) AS mean_arr_delay FROM enr GROUP BY ALL"""
CANCELLATION_RATE_BY_WEATHER = f"""{_BASE}
SELECT bad_wx_flag, count(*) AS rows, count_if(try_cast(CANCELLED AS DOUBLE) = 1) AS cancelled,
       CAST(count_if(try_cast(CANCELLED AS DOUBLE) = 1) AS DOUBLE) / count(*) AS cancel_rate FROM enr GROUP BY ALL"""
WEATHER_JOIN_FANOUT = f"""{_BASE}, m AS (SELECT year, month FROM months),
a AS (SELECT year, month, count(*) AS n FROM fl GROUP BY ALL),
b AS (SELECT year, month, count(*) AS n FROM enr GROUP BY ALL)
SELECT m.year, m.month, coalesce(a.n, 0) AS flight_rows, coalesce(b.n, 0) AS enriched_rows,
       coalesce(b.n, 0) - coalesce(a.n, 0) AS extra_rows
FROM m LEFT JOIN a USING (year, month) LEFT JOIN b USING (year, month)"""
INGEST_COVERAGE = f"""{_BASE},
mc AS (SELECT DISTINCT year, month, ORIGIN AS IATA FROM fl WHERE ORIGIN IS NOT NULL
       UNION SELECT DISTINCT year, month, DEST FROM fl WHERE DEST IS NOT NULL),
ms AS (SELECT * FROM mc WHERE IATA IN (SELECT IATA FROM smap)),
wy AS (SELECT w.station, w.year, w.month FROM wanted w JOIN scored s ON s.file_name = w.file_name AND s.y = w.year AND s.mo = w.month),
a AS (SELECT year, month, count(*) AS n FROM fl GROUP BY ALL),
b AS (SELECT year, month, count(*) AS n FROM wy GROUP BY ALL),
c AS (SELECT year, month, count(*) AS n FROM ms GROUP BY ALL),
d AS (SELECT year, month, count(*) AS n FROM ms WHERE (IATA, year, month) IN (SELECT (station, year, month) FROM wy) GROUP BY ALL)
SELECT m.year, m.month, coalesce(a.n, 0) AS flight_rows, coalesce(b.n, 0) AS weather_rows,
       coalesce(c.n, 0) AS airports_with_station, coalesce(d.n, 0) AS airports_with_weather
FROM months m LEFT JOIN a USING (year, month) LEFT JOIN b USING (year, month)
LEFT JOIN c USING (year, month) LEFT JOIN d USING (year, month)"""
FLIGHT_VALIDATION_REPORT = f"""WITH {_ALL_ROWS},
d AS (SELECT DISTINCT {_FLIGHT_COLS} FROM allrows)
SELECT source_file, count(*) AS rows,
       count_if({_FLIGHT_DATE.format(c='FL_DATE')} IS NULL) AS bad_date,
       count_if({_num('CRS_DEP_TIME')} IS NULL) AS bad_schedule,
       count_if(TAIL_NUM IS NULL OR {_STRIP.format(c='TAIL_NUM')} = '') AS no_tail,
       count_if(ARR_DELAY IS NULL) AS no_arr_delay,
       count(*) - (SELECT count(*) FROM d WHERE d.source_file = allrows.source_file) AS repeated_rows
FROM allrows GROUP BY source_file"""
DUPLICATE_FLIGHT_ROWS = f"""WITH {_ALL_ROWS}
SELECT {_FLIGHT_COLS}, count(*) AS copies FROM allrows GROUP BY ALL HAVING count(*) > 1"""
LATE_ARCHIVE_ROWS = f"""WITH {_SELECTED}, {_FLIGHTS},
d AS (SELECT year, month, {_FLIGHT_DATE.format(c='FL_DATE')} AS fd FROM fl)
SELECT year, month, year(fd) AS flight_year, month(fd) AS flight_month, count(*) AS rows
FROM d WHERE fd IS NOT NULL AND (year(fd) <> year OR month(fd) <> month) GROUP BY ALL"""
UNMATCHED_TAILS_REPORT = f"""WITH {_SELECTED}, {_FLIGHTS}, {_LOOKUP},
t AS (SELECT OP_UNIQUE_CARRIER, upper({_STRIP.format(c='TAIL_NUM')}) AS ts FROM fl)
SELECT OP_UNIQUE_CARRIER, count(*) AS rows, count_if(ts IS NULL OR ts = '') AS no_tail,
       count_if(ts <> '' AND ts NOT IN (SELECT TAIL_NUM FROM lookup)) AS unmatched,
       count_if(ts <> '' AND ts IN (SELECT TAIL_NUM FROM lookup)) AS matched
FROM t GROUP BY ALL"""
QUARANTINE_INVALID_FLIGHTS = f"""WITH {_SELECTED}, {_FLIGHTS},
r AS (SELECT *, CASE WHEN {_FLIGHT_DATE.format(c='FL_DATE')} IS NULL THEN 'date'
                     WHEN {_num('CRS_DEP_TIME')} IS NULL THEN 'schedule'
                     WHEN ORIGIN IS NULL OR {_STRIP.format(c='ORIGIN')} = '' OR DEST IS NULL
                          OR {_STRIP.format(c='DEST')} = '' THEN 'airport' END AS reason FROM fl)
SELECT {_FLIGHT_COLS}, reason FROM r WHERE reason IS NOT NULL"""
DUPLICATE_WEATHER_HOURS = f"""WITH {_SCORED}
SELECT USAF, WBAN, ts_utc, count(*) AS rows, CAST(count(DISTINCT wx_score) AS INTEGER) AS distinct_scores
FROM scored WHERE ts_utc IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
WEATHER_COVERAGE_GAPS = f"""WITH {_SCORED}
SELECT USAF, WBAN, flight_date, CAST(count(DISTINCT hour) AS INTEGER) AS observed_hours,
       CAST(24 - count(DISTINCT hour) AS INTEGER) AS missing_hours
FROM scored WHERE flight_date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT hour) < 24"""
STATION_MONTH_WEATHER_SUMMARY = f"""WITH {_SCORED},
s AS (SELECT *, year(ts_utc) AS year, month(ts_utc) AS month FROM scored WHERE ts_utc IS NOT NULL)
SELECT USAF, WBAN, year, month, count(*) AS rows, count(DISTINCT ts_utc) AS observed_hours,
       24 * day(last_day(make_date(year, month, 1))) - count(DISTINCT ts_utc) AS missing_hours,
       count(DISTINCT CASE WHEN wx_score = 1 THEN ts_utc END) AS bad_hours
FROM s GROUP BY USAF, WBAN, year, month"""
WEATHER_CAUSE_BREAKDOWN = f"""WITH {_SCORED}
SELECT USAF, WBAN, year(ts_utc) AS year, month(ts_utc) AS month, count(*) AS rows,
       count_if(wind_kt > 30) AS wind_rows, count_if(precip_1hr > 0) AS precip_rows,
       count_if(sky_code >= 8) AS sky_rows, count_if(wx_score = 1) AS bad_rows
FROM scored WHERE ts_utc IS NOT NULL GROUP BY ALL"""
WEATHER_RULE_COMPARISON = f"""WITH {_SCORED}
SELECT USAF, WBAN, year(ts_utc) AS year, month(ts_utc) AS month, count(*) AS rows,
       count_if(wx_score = 1) AS current_bad, count_if(wx_score_legacy = 1) AS legacy_bad,
       count_if(wx_score = 1 AND wx_score_legacy = 1) AS both_bad
FROM scored WHERE ts_utc IS NOT NULL GROUP BY ALL"""
STATION_OBSERVATION_SEQUENCE = f"""WITH {_SCORED}
SELECT file_name, line_no, USAF, WBAN, ts_utc,
       row_number() OVER (PARTITION BY USAF, WBAN ORDER BY ts_utc NULLS FIRST, file_name, line_no) AS seq
FROM scored"""
WEATHER_FILE_MANIFEST = f"""WITH {_STATION_MAP}, yrs AS (SELECT unnest([2023, 2024]) AS year)
SELECT s.IATA, y.year, s.USAF, s.WBAN, printf('%06d-%05d-%d.gz', s.USAF, s.WBAN, y.year) AS file_name,
       printf('%06d-%05d-%d.gz', s.USAF, s.WBAN, y.year) IN (SELECT file_name FROM isd_lines) AS present
FROM smap s, yrs y"""

_COORDS = f"""
coords AS (
  SELECT *, string_split(coordinates, ',') AS parts FROM airport_codes
),
xy AS (
  SELECT *,
    CASE WHEN len(parts) >= 2 THEN {_num(_STRIP.format(c='parts[1]'))} END AS lon0,
    CASE WHEN len(parts) >= 2 THEN {_num(_STRIP.format(c="array_to_string(parts[2:], ',')"))} END AS lat0
  FROM coords
),
xy2 AS (
  SELECT *, CASE WHEN lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lon0 END AS longitude,
            CASE WHEN lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lat0 END AS latitude FROM xy
),
geo AS (
  SELECT ident, iata_code, name, municipality, iso_country, latitude, longitude FROM xy2
  WHERE type IN ('large_airport', 'medium_airport') AND iata_code IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""

SPLIT_AIRPORT_COORDINATES = f"WITH {_COORDS} SELECT ident, longitude, latitude FROM xy2"
BUILD_AIRPORT_GEO = f"WITH {_COORDS} SELECT * FROM geo"
AIRPORT_CODE_COLLISIONS = f"""WITH {_COORDS}
SELECT iata_code, count(*) AS rows, list_sort(list(ident)) AS idents FROM geo GROUP BY iata_code HAVING count(*) > 1"""
CLASSIFY_AIRPORT_TOKENS = f"""WITH t AS (SELECT query_id, {_STRIP.format(c='query')} AS token FROM airport_queries)
SELECT query_id, token,
  CASE WHEN regexp_full_match(token, '\\p{{L}}{{4}}') THEN 'icao'
       WHEN regexp_full_match(token, '\\p{{L}}{{3}}') THEN 'iata' ELSE 'text' END AS kind,
  CASE WHEN regexp_full_match(token, '\\p{{L}}{{4}}') THEN regexp_replace(upper(token), '^K', '')
       WHEN regexp_full_match(token, '\\p{{L}}{{3}}') THEN upper(token) END AS code
FROM t"""
NEAREST_AIRPORTS_TO_POINT = f"""WITH {_COORDS},
d AS (
  SELECT q.query_id, g.ident, g.iata_code,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((radians(g.latitude) - radians(q.lat)) / 2), 2)
           + cos(radians(q.lat)) * cos(radians(g.latitude))
             * pow(sin((radians(g.longitude) - radians(q.lon)) / 2), 2)))) AS distance_km
  FROM airport_queries q, geo g WHERE q.lat IS NOT NULL AND q.lon IS NOT NULL
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, ident, iata_code, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance_km, ident) AS rank FROM d) WHERE rank <= 5"""

MONTHLY_DELAY_REPORT = f"""{_BASE.replace('FROM sel WHERE path IS NOT NULL', 'FROM sel WHERE path IS NOT NULL AND year = 2023 AND month = 12').replace('JOIN sel s ON r.source_file = s.path', 'JOIN sel s ON r.source_file = s.path AND s.year = 2023 AND s.month = 12').replace('JOIN sel s ON m.source_file = s.path', 'JOIN sel s ON m.source_file = s.path AND s.year = 2023 AND s.month = 12')}
SELECT 'ATL' AS airport, 2023 AS year, 12 AS month, bad_wx_flag, count_if(NOT {_LATE}) AS not_late,
       count_if({_LATE}) AS late, count(*) AS flights,
       100.0 * (SELECT avg(bad_wx_flag) FROM enr) AS bad_share_pct
FROM enr GROUP BY bad_wx_flag"""

LATE_RATE_BY_WEATHER_CAUSE = f"""{_BASE}
SELECT o.wind_bad, o.precip_bad, o.sky_bad, count(*) AS rows, count_if(coalesce(f.ARR_DELAY > 30, false)) AS late,
       CAST(count_if(coalesce(f.ARR_DELAY > 30, false)) AS DOUBLE) / count(*) AS late_rate
FROM flk f LEFT JOIN wxm o ON o.flight_date = f.flight_date AND o.hour = f.hour AND o.station = f.ORIGIN
GROUP BY ALL"""

# Weather of the flown airports for every month that has any.
_ALL_WEATHER = """
wxa AS (
  SELECT s.IATA AS station, c.ts_utc, c.wx_score
  FROM scored c JOIN sflown s ON c.file_name = printf('%06d-%05d-%d.gz', s.USAF, s.WBAN, c.y)
)"""

# Flights with their departure in UTC. A wall clock hour is looked up among the
# UTC hours around it: the first that shows it, or the hour after if none does.
_DEPARTURES = f"""
walls AS (
  SELECT DISTINCT f.flight_date, f.hour, z.time_zone, make_timestamp(year(f.flight_date), month(f.flight_date), day(f.flight_date), f.hour, 0, 0) AS wall
  FROM flk f JOIN airport_time_zones z ON z.iata_code = f.ORIGIN
  WHERE f.flight_date IS NOT NULL AND f.hour BETWEEN 0 AND 23 AND z.time_zone IS NOT NULL
),
shown AS (
  SELECT w.*, w.wall + to_hours(k.k) AS moment, timezone(w.time_zone, timezone('UTC', w.wall + to_hours(k.k))) AS clock
  FROM walls w, (SELECT unnest(range(-14, 15)) AS k) k
),
started AS (SELECT flight_date, hour, time_zone, min(moment) AS moment FROM shown WHERE clock >= wall GROUP BY ALL),
dep AS (
  SELECT f.*, s.moment + to_minutes(CAST(trunc({_num('f.CRS_DEP_TIME')}) AS INTEGER) % 100) AS dep_utc
  FROM flk f LEFT JOIN airport_time_zones z ON z.iata_code = f.ORIGIN
  LEFT JOIN started s ON s.flight_date = f.flight_date AND s.hour = f.hour AND s.time_zone = z.time_zone
),
uenr AS (
  SELECT f.year, f.month, f.source_file, f.FL_DATE, f.OP_UNIQUE_CARRIER, f.TAIL_NUM, f.ORIGIN, f.DEST,
         f.DEP_TIME, f.CRS_DEP_TIME, f.DEP_DELAY, f.ARR_DELAY, f.flight_date, f.hour,
         o.station AS station, o.wx_score AS wx_score, d.station AS station_DESTWX, d.wx_score AS wx_score_DESTWX,
         CAST(coalesce(o.wx_score, 0) | coalesce(d.wx_score, 0) AS TINYINT) AS bad_wx_flag,
         f.TAIL_STD, coalesce(a.MANUFACTURER, 'UNKNOWN') AS MANUFACTURER, a.MODEL, a.TYPECODE, f.dep_utc
  FROM dep f
  LEFT JOIN wxa o ON o.ts_utc = date_trunc('hour', f.dep_utc) AND o.station = f.ORIGIN
  LEFT JOIN wxa d ON d.ts_utc = date_trunc('hour', f.dep_utc) AND d.station = f.DEST
  LEFT JOIN lookup a ON a.TAIL_NUM = f.TAIL_STD
)"""
_UTC_BASE = f"{_BASE}, {_ALL_WEATHER}, {_DEPARTURES}"

UTC_ALIGNED_ENRICH_FLIGHTS = f"{_UTC_BASE} SELECT {_ENRICHED_COLS}, dep_utc FROM uenr"
ARRIVAL_WEATHER_CROSSTAB = f"""{_UTC_BASE},
arr AS (
  SELECT f.DEST, f.ARR_DELAY, date_trunc('hour', f.dep_utc + to_minutes(b.block_minutes)) AS arr_hour
  FROM dep f LEFT JOIN route_block_times b ON b.origin = f.ORIGIN AND b.dest = f.DEST
)
SELECT CAST(coalesce(w.wx_score, 0) AS TINYINT) AS arr_wx, count_if(NOT {_LATE}) AS not_late, count_if({_LATE}) AS late,
       count_if(w.wx_score IS NULL) AS unmatched
FROM arr LEFT JOIN wxa w ON w.station = arr.DEST AND w.ts_utc = arr.arr_hour GROUP BY 1"""
_SPELLS = """
bad AS (SELECT DISTINCT station, ts_utc FROM wxm WHERE wx_score = 1 AND ts_utc IS NOT NULL),
starts AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts_utc) AS n FROM bad b
  WHERE NOT EXISTS (SELECT 1 FROM bad p WHERE p.station = b.station AND p.ts_utc = b.ts_utc - INTERVAL 1 HOUR)
),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts_utc) AS n FROM bad b
  WHERE NOT EXISTS (SELECT 1 FROM bad p WHERE p.station = b.station AND p.ts_utc = b.ts_utc + INTERVAL 1 HOUR)
),
spells AS (SELECT s.station, s.ts_utc AS start_utc, e.ts_utc AS end_utc FROM starts s JOIN ends e USING (station, n))"""
ADVERSE_WEATHER_SPELLS = f"""{_UTC_BASE}, {_SPELLS}
SELECT s.station, s.start_utc, s.end_utc, 1 + date_diff('hour', s.start_utc, s.end_utc) AS hours,
       count(f.dep_utc) AS flights, count_if({_LATE}) AS late
FROM spells s LEFT JOIN dep f
  ON f.ORIGIN = s.station AND f.dep_utc >= s.start_utc AND f.dep_utc < s.end_utc + INTERVAL 1 HOUR
GROUP BY s.station, s.start_utc, s.end_utc"""
# Flights by aircraft, and the departure of each one's previous legs.
_LEGS = f"""
legs AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT {_FLIGHT_COLS}, TAIL_STD, dep_utc, max(bad_wx_flag) AS bad FROM uenr
    WHERE TAIL_STD <> '' AND dep_utc IS NOT NULL GROUP BY ALL)
),
prev AS (
  SELECT f.id, max(p.dep_utc) AS at FROM legs f JOIN legs p
    ON p.TAIL_STD = f.TAIL_STD AND p.dep_utc < f.dep_utc AND p.dep_utc >= f.dep_utc - INTERVAL 24 HOUR
  GROUP BY f.id
)"""
KNOCK_ON_DELAYS = f"""{_UTC_BASE}, {_LEGS},
turns AS (
  SELECT f.id, f.ORIGIN, coalesce(any_value(f.DEP_DELAY) > 30, false) AS left_late,
         bool_or(coalesce(i.ARR_DELAY > 30, false)) AS came_late,
         bool_or(coalesce(i.ARR_DELAY > 30, false) AND i.bad = 1) AS weather
  FROM legs f JOIN prev USING (id) JOIN legs i ON i.TAIL_STD = f.TAIL_STD AND i.dep_utc = prev.at AND i.DEST = f.ORIGIN
  GROUP BY f.id, f.ORIGIN
)
SELECT ORIGIN, count(*) AS turns, count_if(came_late) AS late_inbound, count_if(came_late AND left_late) AS knock_on,
       count_if(came_late AND left_late AND weather) AS weather_knock_on, count_if(NOT came_late AND left_late) AS late_anyway
FROM turns GROUP BY ORIGIN"""

_GAPS = """
codes AS (
  SELECT year, month, ORIGIN AS airport FROM fl
  UNION ALL SELECT year, month, DEST FROM fl WHERE DEST IS DISTINCT FROM ORIGIN
),
gaps AS (
  SELECT c.year, c.month, c.airport, any_value(s.USAF) AS USAF, any_value(s.WBAN) AS WBAN, count(*) AS flight_rows,
         CASE WHEN any_value(s.IATA) IS NULL THEN 'no station'
              WHEN printf('%06d-%05d-%d.gz', any_value(s.USAF), any_value(s.WBAN), c.year) NOT IN (SELECT file_name FROM isd_lines)
              THEN 'no file' ELSE 'no rows' END AS reason
  FROM codes c LEFT JOIN smap s ON s.IATA = c.airport
  WHERE c.airport IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM wanted w JOIN scored x ON x.file_name = w.file_name AND x.y = w.year AND x.mo = w.month
    WHERE w.station = c.airport AND w.year = c.year AND w.month = c.month)
  GROUP BY c.year, c.month, c.airport
)"""
AIRPORTS_WITHOUT_WEATHER = f"""{_BASE}, {_GAPS}
SELECT year, month, airport, reason, USAF, WBAN, flight_rows FROM gaps"""
SUBSTITUTE_WEATHER_STATIONS = f"""{_BASE}, {_GAPS}, {_COORDS},
place AS (SELECT iata_code, arg_min(latitude, ident) AS lat, arg_min(longitude, ident) AS lon FROM geo GROUP BY iata_code),
seen AS (SELECT DISTINCT USAF, WBAN, year(ts_utc) AS year, month(ts_utc) AS month FROM scored WHERE ts_utc IS NOT NULL),
hist AS (
  SELECT CAST(USAF AS INTEGER) AS USAF, CAST(WBAN AS INTEGER) AS WBAN, LAT, LON FROM isd_history
  WHERE regexp_full_match(USAF, '[0-9]+') AND regexp_full_match(WBAN, '[0-9]+') AND USAF <> '999999' AND WBAN <> '99999'
    AND LAT IS NOT NULL AND LON IS NOT NULL
),
near AS (
  SELECT g.year, g.month, g.airport, h.USAF, h.WBAN,
         2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(h.LAT) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(h.LAT)) * pow(sin((radians(h.LON) - radians(p.lon)) / 2), 2)))) AS distance_km
  FROM gaps g JOIN place p ON p.iata_code = g.airport JOIN seen s ON s.year = g.year AND s.month = g.month
  JOIN hist h ON h.USAF = s.USAF AND h.WBAN = s.WBAN
)
SELECT g.year, g.month, g.airport, n.USAF, n.WBAN, n.distance_km FROM gaps g LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY year, month, airport ORDER BY distance_km, USAF, WBAN) AS rn FROM near) n
ON n.year = g.year AND n.month = g.month AND n.airport = g.airport AND n.rn = 1"""
MERGE_WEATHER_CORRECTIONS = f"""WITH {_SCORED}
SELECT USAF, WBAN, ts_utc, file_name, line_no, wind_kt, precip_1hr, sky_code, wx_score FROM (
  SELECT *, row_number() OVER (PARTITION BY USAF, WBAN, ts_utc ORDER BY file_name DESC, line_no DESC) AS rn
  FROM scored WHERE ts_utc IS NOT NULL) WHERE rn = 1"""
COMPARE_FLIGHT_ARCHIVES = f"""WITH {_ALL_ROWS},
kinds AS (SELECT path, kind, year, month FROM flight_archives WHERE length > 0),
both_kinds AS (
  SELECT year, month FROM kinds WHERE kind IN ('Reporting', 'Marketing') GROUP BY ALL HAVING count(DISTINCT kind) = 2
)
SELECT a.year, a.month, {_FLIGHT_DATE.format(c='a.FL_DATE')} AS flight_date, a.ORIGIN,
       count_if(k.kind = 'Reporting') AS reporting_rows, count_if(k.kind = 'Marketing') AS marketing_rows,
       count_if(k.kind = 'Reporting' AND {_LATE}) AS reporting_late, count_if(k.kind = 'Marketing' AND {_LATE}) AS marketing_late
FROM allrows a JOIN kinds k ON k.path = a.source_file JOIN both_kinds b ON b.year = a.year AND b.month = a.month
GROUP BY ALL"""

SORT_WEATHER = INGEST_WEATHER_MONTHS
DELAY_REPORT_WITH_SUBTOTALS = f"""{_BASE}
SELECT grouping(year) = 1 AS all_months, grouping(OP_UNIQUE_CARRIER) = 1 AS all_carriers, grouping(ORIGIN) = 1 AS all_origins,
       year, month, OP_UNIQUE_CARRIER, ORIGIN,
       count_if(bad_wx_flag = 0 AND NOT {_LATE}) AS good_not_late, count_if(bad_wx_flag = 0 AND {_LATE}) AS good_late,
       count_if(bad_wx_flag = 1 AND NOT {_LATE}) AS bad_not_late, count_if(bad_wx_flag = 1 AND {_LATE}) AS bad_late
FROM enr GROUP BY CUBE ((year, month), OP_UNIQUE_CARRIER, ORIGIN)"""
WEATHER_DELAY_COST = f"""{_BASE},
bad AS (SELECT row_number() OVER () AS id, * FROM enr WHERE bad_wx_flag = 1 AND ARR_DELAY IS NOT NULL),
peers AS (
  SELECT b.id, avg(g.ARR_DELAY) AS usual FROM bad b JOIN enr g
    ON g.ORIGIN IS NOT DISTINCT FROM b.ORIGIN AND g.DEST IS NOT DISTINCT FROM b.DEST AND g.hour = b.hour
  WHERE g.bad_wx_flag = 0 AND g.ARR_DELAY IS NOT NULL GROUP BY b.id
)
SELECT b.ORIGIN, count(*) AS adverse, count(p.id) AS compared, sum(b.ARR_DELAY - p.usual) AS extra_minutes,
       sum(b.ARR_DELAY - p.usual) / nullif(count(p.id), 0) AS extra_per_flight
FROM bad b LEFT JOIN peers p USING (id) GROUP BY b.ORIGIN"""


def _rate_before(keys: str) -> str:
    """Share of late rows of the same group on earlier days."""
    over = f"OVER (PARTITION BY {keys} ORDER BY flight_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"
    dated = "flight_date IS NOT NULL"
    return (
        f"CASE WHEN {dated} THEN sum(CAST({_LATE} AND {dated} AS INTEGER)) {over} / "
        f"nullif(CAST(count(flight_date) {over} AS DOUBLE), 0) END"
    )


DELAY_MODEL_FEATURES = f"""{_BASE}
SELECT year, month, flight_date, hour, OP_UNIQUE_CARRIER, TAIL_STD, ORIGIN, DEST, MANUFACTURER, MODEL, wx_score,
       wx_score_DESTWX, bad_wx_flag, {_rate_before('OP_UNIQUE_CARRIER')} AS carrier_late_rate,
       {_rate_before('ORIGIN, DEST')} AS route_late_rate, {_rate_before('MANUFACTURER, MODEL')} AS model_late_rate,
       CAST({_LATE} AS TINYINT) AS late
FROM enr"""
_MERGED_HOURS = """
merged AS (
  SELECT m.IATA AS station, s.ts_utc, arg_max(s.wx_score, (s.file_name, s.line_no)) AS wx_score
  FROM scored s JOIN smap m ON m.USAF = s.USAF AND m.WBAN = s.WBAN WHERE s.ts_utc IS NOT NULL GROUP BY ALL
)"""


def _known(end: str, name: str) -> str:
    """The latest observation at one end of each flight, at most three hours old."""
    return f"""
{name} AS (
  SELECT d.id, arg_max(m.wx_score, m.ts_utc) AS score, date_diff('hour', max(m.ts_utc), any_value(date_trunc('hour', d.dep_utc))) AS age
  FROM flown_at d JOIN merged m ON m.station = d.{end} AND m.ts_utc <= date_trunc('hour', d.dep_utc)
    AND m.ts_utc >= date_trunc('hour', d.dep_utc) - INTERVAL 3 HOUR
  GROUP BY d.id
)"""


ENRICH_WITH_LAST_KNOWN_WEATHER = f"""{_UTC_BASE}, {_MERGED_HOURS},
flown_at AS (SELECT row_number() OVER () AS id, * FROM dep), {_known('ORIGIN', 'at_origin')}, {_known('DEST', 'at_dest')}
SELECT {_FLIGHT_COLS}, dep_utc, o.score AS wx_score, o.age AS wx_age_hours, d.score AS wx_score_DESTWX, d.age AS wx_age_hours_DESTWX,
       CAST(coalesce(o.score, 0) | coalesce(d.score, 0) AS TINYINT) AS bad_wx_flag
FROM flown_at f LEFT JOIN at_origin o ON o.id = f.id LEFT JOIN at_dest d ON d.id = f.id"""
AIRCRAFT_PARKED_IN_ADVERSE_WEATHER = f"""{_UTC_BASE}, {_SPELLS},
went AS (
  SELECT DISTINCT f.TAIL_STD, f.ORIGIN, f.DEST, f.dep_utc + to_microseconds(CAST(f.DEP_DELAY * 60000000 AS BIGINT)) AS left_utc,
         f.dep_utc + to_minutes(b.block_minutes) + to_microseconds(CAST(f.ARR_DELAY * 60000000 AS BIGINT)) AS arrived_utc
  FROM dep f LEFT JOIN route_block_times b ON b.origin = f.ORIGIN AND b.dest = f.DEST
  WHERE f.TAIL_STD <> '' AND f.dep_utc IS NOT NULL AND f.DEP_DELAY IS NOT NULL
),
next_one AS (
  SELECT a.TAIL_STD, a.DEST AS station, a.arrived_utc, min(n.left_utc) AS left_utc
  FROM went a JOIN went n ON n.TAIL_STD = a.TAIL_STD AND n.left_utc >= a.arrived_utc GROUP BY ALL
),
stood AS (
  SELECT * FROM next_one s WHERE EXISTS (
    SELECT 1 FROM went n WHERE n.TAIL_STD = s.TAIL_STD AND n.ORIGIN = s.station AND n.left_utc = s.left_utc)
)
SELECT p.station, p.start_utc, s.TAIL_STD, s.arrived_utc, s.left_utc,
       date_diff('microsecond', greatest(p.start_utc, s.arrived_utc), least(p.end_utc + INTERVAL 1 HOUR, s.left_utc)) / 60000000.0 AS minutes
FROM spells p JOIN stood s ON s.station = p.station AND greatest(p.start_utc, s.arrived_utc) < least(p.end_utc + INTERVAL 1 HOUR, s.left_utc)"""
# Each chain is walked leg by leg from its first.
DELAY_CHAINS = f"""WITH RECURSIVE {_UTC_BASE.removeprefix('WITH ')},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TAIL_STD, dep_utc
    ORDER BY ORIGIN NULLS LAST, DEST NULLS LAST, ARR_DELAY DESC NULLS LAST, DEP_DELAY DESC NULLS LAST, bad_wx_flag DESC) AS rn
  FROM uenr WHERE TAIL_STD <> '' AND dep_utc IS NOT NULL
),
leg AS (
  SELECT *, row_number() OVER (PARTITION BY TAIL_STD ORDER BY dep_utc) AS n FROM ranked WHERE rn = 1
),
onward AS (
  SELECT a.TAIL_STD, a.n, b.dep_utc, b.DEST, b.DEP_DELAY FROM leg a JOIN leg b ON b.TAIL_STD = a.TAIL_STD AND b.n = a.n + 1
  WHERE b.dep_utc <= a.dep_utc + INTERVAL 24 HOUR AND b.ORIGIN = a.DEST AND a.ARR_DELAY > 30 AND b.DEP_DELAY > 30
),
walk AS (
  SELECT l.TAIL_STD, l.n AS first_n, l.n, 1 AS legs, l.DEST AS last_dest, CAST(0 AS DOUBLE) AS passed_on FROM leg l
  WHERE NOT EXISTS (SELECT 1 FROM onward o WHERE o.TAIL_STD = l.TAIL_STD AND o.n = l.n - 1)
  UNION ALL
  SELECT w.TAIL_STD, w.first_n, w.n + 1, w.legs + 1, o.DEST, w.passed_on + o.DEP_DELAY
  FROM walk w JOIN onward o ON o.TAIL_STD = w.TAIL_STD AND o.n = w.n
)
SELECT l.TAIL_STD, l.dep_utc AS start_utc, l.ORIGIN, l.DEST, l.ARR_DELAY AS first_delay, l.bad_wx_flag AS weather_began,
       max(w.legs) AS legs, arg_max(w.last_dest, w.legs) AS last_dest, max(w.passed_on) AS passed_on
FROM walk w JOIN leg l ON l.TAIL_STD = w.TAIL_STD AND l.n = w.first_n GROUP BY ALL HAVING max(w.legs) > 1"""

# The enriched rows once more, from the fallback archives, under the name ``enr1``.
_FIRST_EDITION = _BASE.removeprefix("WITH ").replace("ORDER BY priority, path", "ORDER BY priority DESC, path DESC")
APPLY_REPUBLISHED_MONTH = f"""WITH first_edition AS (WITH {_FIRST_EDITION} SELECT * FROM enr),
second_edition AS ({_BASE} SELECT * FROM enr),
sizes AS (
  SELECT year, month, flight_date, hour, ORIGIN, DEST, TAIL_STD, ARR_DELAY, bad_wx_flag, count_if(e = 1) AS before, count_if(e = 2) AS after
  FROM (SELECT 1 AS e, * FROM first_edition UNION ALL SELECT 2, * FROM second_edition) GROUP BY ALL
)
SELECT flight_date, ORIGIN, CAST(sum(greatest(before - after, 0)) AS BIGINT) AS removed,
       CAST(sum(greatest(after - before, 0)) AS BIGINT) AS added, CAST(sum(after) AS BIGINT) AS rows,
       CAST(coalesce(sum(after) FILTER (ARR_DELAY > 30), 0) AS BIGINT) AS late,
       CAST(coalesce(sum(after) FILTER (bad_wx_flag = 1), 0) AS BIGINT) AS bad_rows
FROM sizes GROUP BY flight_date, ORIGIN"""

# Statements by the name of the job they describe.
BY_JOB = {
    "apply_republished_month": APPLY_REPUBLISHED_MONTH,
    "sort_weather": SORT_WEATHER,
    "delay_report_with_subtotals": DELAY_REPORT_WITH_SUBTOTALS,
    "weather_delay_cost": WEATHER_DELAY_COST,
    "delay_model_features": DELAY_MODEL_FEATURES,
    "enrich_with_last_known_weather": ENRICH_WITH_LAST_KNOWN_WEATHER,
    "aircraft_parked_in_adverse_weather": AIRCRAFT_PARKED_IN_ADVERSE_WEATHER,
    "delay_chains": DELAY_CHAINS,
    "utc_aligned_enrich_flights": UTC_ALIGNED_ENRICH_FLIGHTS,
    "arrival_weather_crosstab": ARRIVAL_WEATHER_CROSSTAB,
    "adverse_weather_spells": ADVERSE_WEATHER_SPELLS,
    "knock_on_delays": KNOCK_ON_DELAYS,
    "airports_without_weather": AIRPORTS_WITHOUT_WEATHER,
    "substitute_weather_stations": SUBSTITUTE_WEATHER_STATIONS,
    "merge_weather_corrections": MERGE_WEATHER_CORRECTIONS,
    "compare_flight_archives": COMPARE_FLIGHT_ARCHIVES,
    "delay_crosstab_by_destination": DELAY_CROSSTAB_BY_DESTINATION,
    "late_rate_by_weather_cause": LATE_RATE_BY_WEATHER_CAUSE,
    "select_flight_source": SELECT_FLIGHT_SOURCE,
    "ingest_flight_months": INGEST_FLIGHT_MONTHS,
    "canonicalize_flights": CANONICALIZE_FLIGHTS,
    "build_station_map": BUILD_STATION_MAP,
    "station_map_conflicts": STATION_MAP_CONFLICTS,
    "score_weather": SCORE_WEATHER,
    "score_weather_legacy": SCORE_WEATHER_LEGACY,
    "flown_airports": FLOWN_AIRPORTS,
    "airports_with_station": AIRPORTS_WITH_STATION,
    "ingest_weather_months": INGEST_WEATHER_MONTHS,
    "union_registries": UNION_REGISTRIES,
    "build_aircraft_lookup": BUILD_AIRCRAFT_LOOKUP,
    "registry_conflicts": REGISTRY_CONFLICTS,
    "enrich_flights": ENRICH_FLIGHTS,
    "delay_crosstab": DELAY_CROSSTAB,
    "delay_crosstab_by_origin": DELAY_CROSSTAB_BY_ORIGIN,
    "delay_crosstab_by_route": DELAY_CROSSTAB_BY_ROUTE,
    "delay_crosstab_by_carrier": DELAY_CROSSTAB_BY_CARRIER,
    "delay_crosstab_by_aircraft_model": DELAY_CROSSTAB_BY_AIRCRAFT_MODEL,
    "bad_weather_share": BAD_WEATHER_SHARE,
    "bad_weather_share_by_airport_month": BAD_WEATHER_SHARE_BY_AIRPORT_MONTH,
    "carrier_bad_weather_reliability": CARRIER_BAD_WEATHER_RELIABILITY,
    "tail_bad_weather_reliability": TAIL_BAD_WEATHER_RELIABILITY,
    "aircraft_models_in_bad_weather": AIRCRAFT_MODELS_IN_BAD_WEATHER,
    "airport_hour_weather_impact": AIRPORT_HOUR_WEATHER_IMPACT,
    "route_delay_risk": ROUTE_DELAY_RISK,
    "late_rate_by_hour_and_weather": LATE_RATE_BY_HOUR_AND_WEATHER,
    "origin_dest_weather_matrix": ORIGIN_DEST_WEATHER_MATRIX,
    "daily_airport_delay_summary": DAILY_AIRPORT_DELAY_SUMMARY,
    "cancellation_rate_by_weather": CANCELLATION_RATE_BY_WEATHER,
    "weather_join_fanout": WEATHER_JOIN_FANOUT,
    "ingest_coverage": INGEST_COVERAGE,
    "flight_validation_report": FLIGHT_VALIDATION_REPORT,
    "duplicate_flight_rows": DUPLICATE_FLIGHT_ROWS,
    "late_archive_rows": LATE_ARCHIVE_ROWS,
    "unmatched_tails_report": UNMATCHED_TAILS_REPORT,
    "quarantine_invalid_flights": QUARANTINE_INVALID_FLIGHTS,
    "duplicate_weather_hours": DUPLICATE_WEATHER_HOURS,
    "weather_coverage_gaps": WEATHER_COVERAGE_GAPS,
    "station_month_weather_summary": STATION_MONTH_WEATHER_SUMMARY,
    "weather_cause_breakdown": WEATHER_CAUSE_BREAKDOWN,
    "weather_rule_comparison": WEATHER_RULE_COMPARISON,
    "station_observation_sequence": STATION_OBSERVATION_SEQUENCE,
    "weather_file_manifest": WEATHER_FILE_MANIFEST,
    "split_airport_coordinates": SPLIT_AIRPORT_COORDINATES,
    "build_airport_geo": BUILD_AIRPORT_GEO,
    "airport_code_collisions": AIRPORT_CODE_COLLISIONS,
    "classify_airport_tokens": CLASSIFY_AIRPORT_TOKENS,
    "nearest_airports_to_point": NEAREST_AIRPORTS_TO_POINT,
    "monthly_delay_report": MONTHLY_DELAY_REPORT,
}

# Building blocks for statements composed elsewhere: the enriched rows (``enr``)
# the scored weather lines (``scored``), the rows enriched on the UTC clock (``uenr``)
# and the legs of each aircraft (``legs``, ``prev``) as common table expressions.
ENRICHED_BASE = _BASE
SCORED_BASE = "WITH " + _SCORED
UTC_ENRICHED_BASE = _UTC_BASE
AIRCRAFT_LEGS = _LEGS
LATE_TEST = _LATE
