"""Airports whose flights meet no weather, why, and which station could stand in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.columns import haversine_km
from aerowx.operators.stations import valid_station_ids
from aerowx.operators.weather import station_file_name

STATION_BLOCK = 1000


class EmptyWeatherError(RuntimeError):
    """Raised when weather files lack rows for requested months."""

    def __init__(self, gaps: list[tuple[str, int, int]]):
        self.gaps = gaps
        super().__init__("No weather rows for: " + ", ".join(f"{a} {y:04d}-{m:02d}" for a, y, m in gaps))


def airports_without_weather(
    flights: DataFrame, weather: DataFrame, station_map: DataFrame, lines: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Flown airports without a weather row in a month, with the reason and their flight rows.

    ``weather`` has ``station``, ``year`` and ``month``. With ``strict``, a month for
    which an existing file has no rows is an error that names every such airport.
    """
    codes = F.array_distinct(F.array("ORIGIN", "DEST"))
    flown = (
        flights.select("year", "month", F.explode(codes).alias("airport"))
        .where("airport is not null")
        .groupBy("year", "month", "airport")
        .agg(F.count(F.lit(1)).alias("flight_rows"))
    )
    covered = weather.select("year", "month", F.col("station").alias("airport")).distinct()
    stations = station_map.select(F.col("IATA").alias("airport"), "USAF", "WBAN", F.lit(True).alias("mapped"))
    files = lines.select("file_name").distinct().withColumn("present", F.lit(True))
    reason = F.when(F.col("mapped").isNull(), "no station").when(F.col("present").isNull(), "no file").otherwise("no rows")
    gaps = (
        flown.join(covered, ["year", "month", "airport"], "left_anti")
        .join(stations, "airport", "left")
        .withColumn("file_name", F.when(F.col("mapped"), station_file_name(F.col("USAF"), F.col("WBAN"), F.col("year"))))
        .join(files, "file_name", "left")
        .select("year", "month", "airport", reason.alias("reason"), "USAF", "WBAN", "flight_rows")
    )
    if strict:
        empty = gaps.where("reason = 'no rows'").select("airport", "year", "month").collect()
        if empty:
            raise EmptyWeatherError(sorted(tuple(r) for r in empty))
    return gaps


def nearest_observed_stations(gaps: DataFrame, geo: DataFrame, history: DataFrame, scored: DataFrame) -> DataFrame:
    """For each airport and month of ``gaps``, the nearest station with observations in that month.

    Stations of any country count. They lie in blocks of bounded size, and an
    airport takes only the best of each block along, so pairs are never rows.
    Ties go to the smaller USAF, then WBAN.
    """
    located = geo.groupBy(F.col("iata_code").alias("airport")).agg(
        F.min_by(F.struct("latitude", "longitude"), "ident").alias("at")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts_utc") / F.lit(86400)).cast("int"))
    observed = (
        scored.where("ts_utc is not null")
        .select("USAF", "WBAN", F.year(day).alias("year"), F.month(day).alias("month"))
        .distinct()
    )
    places = history.where(valid_station_ids() & F.col("LAT").isNotNull() & F.col("LON").isNotNull()).select(
        F.col("USAF").try_cast("int").alias("USAF"), F.col("WBAN").try_cast("int").alias("WBAN"), "LAT", "LON"
    )
    blocks = history.count() // STATION_BLOCK + 1
    stations = (
        observed.join(places, ["USAF", "WBAN"])
        .groupBy("year", "month", F.pmod(F.xxhash64("USAF", "WBAN"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("USAF", "WBAN", "LAT", "LON")).alias("stations"))
    )

    def away(s):
        km = haversine_km(F.col("at.latitude"), F.col("at.longitude"), s["LAT"], s["LON"])
        return F.struct(km.alias("distance_km"), s["USAF"].alias("USAF"), s["WBAN"].alias("WBAN"))

    best = F.when(F.col("at").isNotNull(), F.array_min(F.transform("stations", away)))
    return (
        gaps.select("year", "month", "airport")
        .join(located, "airport", "left")
        .join(stations, ["year", "month"], "left")
        .groupBy("year", "month", "airport")
        .agg(F.min(best).alias("best"))
        .select("year", "month", "airport", "best.USAF", "best.WBAN", "best.distance_km")
    )
