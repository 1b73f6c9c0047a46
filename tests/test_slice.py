"""The core slice (weather scoring, both weather joins, the combined flag and
the crosstab) on synthetic flight and weather views derived from the generic
order and event tables, against crosstab counts worked out beforehand."""

import os

import pytest
from pyspark.sql import functions as F

import helpers
from aerowx.operators import enrich as en
from aerowx.operators import reports as rp
from aerowx.operators import weather as wx

FX_FLIGHTS = """
SELECT o_orderkey AS flight_id,
       concat('2024-01-', lpad(CAST(1 + o_orderkey % 31 AS STRING), 2, '0')) AS FL_DATE,
       concat('C', substr(o_orderpriority, 1, 1)) AS OP_UNIQUE_CARRIER,
       CASE WHEN o_orderkey % 53 = 0 THEN NULL
            WHEN o_orderkey % 7 = 0 THEN concat(' n', o_custkey, ' ')
            ELSE concat('N', o_custkey) END AS TAIL_NUM,
       concat('A', chr(CAST(65 + o_custkey % 26 AS INT)), 'X') AS ORIGIN,
       concat('A', chr(CAST(65 + (o_custkey + 1 + o_orderkey % 25) % 26 AS INT)), 'X') AS DEST,
       CAST((o_orderkey % 24) * 100 + o_orderkey % 59 AS INT) AS DEP_TIME,
       CASE WHEN o_orderkey % 97 = 0 THEN NULL
            WHEN o_orderkey % 101 = 0 THEN '2400'
            WHEN o_orderkey % 103 = 0 THEN 'bad'
            ELSE CAST((o_orderkey % 24) * 100 + o_custkey % 60 AS STRING) END AS CRS_DEP_TIME,
       CAST(o_custkey % 70 - 15 AS DOUBLE) AS DEP_DELAY,
       CASE WHEN o_orderkey % 41 <> 0 THEN CAST(floor(o_totalprice) % 67 - 25 AS DOUBLE) END AS ARR_DELAY
FROM orders
"""

FX_ISD = """
SELECT concat('A', chr(CAST(65 + user_id % 25 AS INT)), 'X') AS station,
       year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour,
       CASE WHEN event_id % 17 = 0 THEN -9999 ELSE CAST(floor(value) AS INT) END AS wind_ms_tenths,
       CASE WHEN event_id % 13 = 0 THEN -9999 ELSE CAST(event_id % 9 AS INT) END AS sky_cover_code,
       CASE event_type WHEN 'error' THEN CAST(event_id % 4 - 1 AS INT)
                       WHEN 'view' THEN -9999 ELSE 0 END AS precip_1hr_mm_tenths
FROM (SELECT *, row_number() OVER (PARTITION BY user_id % 25, date_trunc('hour', ts)
                                   ORDER BY event_id) AS rn FROM events) e
WHERE rn = 1
"""

# (flights, good not late, good late, bad not late, bad late) per scale.
EXPECTED = {
    "sf0.001": (1500, 1246, 217, 31, 6),
    "sf0.01": (15000, 10437, 2002, 2161, 400),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_crosstab_of_synthetic_slice(spark, scale):
    folder = helpers.scale_dir(scale)
    for name in ("orders", "events"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).createOrReplaceTempView(name)
    flights = spark.sql(FX_FLIGHTS)
    isd = spark.sql(FX_ISD)
    # Each synthetic observation becomes a text line of the hourly format,
    # with the fields the rule does not read marked missing.
    fields = ["year", "month", "day", "hour", F.lit(-9999), F.lit(-9999), F.lit(-9999), F.lit(-9999),
              "wind_ms_tenths", "sky_cover_code", "precip_1hr_mm_tenths", F.lit(-9999)]
    lines = isd.select(
        F.concat(F.col("station"), F.lit("-0-2024.gz")).alias("file_name"),
        (F.col("day") * 100 + F.col("hour")).cast("long").alias("line_no"),
        F.concat_ws(" ", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in fields]).alias("line"),
    )
    weather = wx.score_lines(lines).select(
        F.substring("file_name", 1, 3).alias("station"), "flight_date", F.col("obs_hour").alias("hour"), "wx_score"
    )
    canon = flights.select(
        F.lit(2024).alias("year"), F.lit(1).alias("month"), F.lit("fx").alias("source_file"),
        "FL_DATE", "OP_UNIQUE_CARRIER", "TAIL_NUM", "ORIGIN", "DEST", "DEP_TIME", "CRS_DEP_TIME",
        "DEP_DELAY", "ARR_DELAY")
    no_aircraft = spark.createDataFrame([], "TAIL_NUM string, MANUFACTURER string, MODEL string, TYPECODE string")
    enriched = en.enrich_flights(canon, weather, no_aircraft)
    got = {r.bad_wx_flag: (r.not_late, r.late) for r in rp.delay_crosstab(enriched).collect()}
    n, gn, gl, bn, bl = EXPECTED[scale]
    assert enriched.count() == n
    assert got == {0: (gn, gl), 1: (bn, bl)}
