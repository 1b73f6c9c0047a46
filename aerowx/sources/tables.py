"""Reading the input tables by name from a folder of Parquet files.

Each input is stored as ``<folder>/<name>.parquet`` (a file or a directory of
part files). The readers only declare scans; Catalyst prunes the columns and
pushes the filters that the jobs apply afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REPORTING_FLIGHTS = "ontime_reporting"
MARKETING_FLIGHTS = "ontime_marketing"
FLIGHT_LAYOUTS = (REPORTING_FLIGHTS, MARKETING_FLIGHTS)
FLIGHT_ARCHIVES = "flight_archives"
WEATHER_LINES = "isd_lines"
STATION_HISTORY = "isd_history"
FAA_REGISTRY = "faa_master"
OPENSKY_REGISTRY = "opensky_aircraft"
AIRPORT_CODES = "airport_codes"
AIRPORT_QUERIES = "airport_queries"
TIME_ZONES = "airport_time_zones"
BLOCK_TIMES = "route_block_times"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Tables:
    """The inputs of one study, read lazily from one folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def flight_layouts(self) -> list[DataFrame]:
        """One DataFrame per archive header layout."""
        return [self.read(n) for n in FLIGHT_LAYOUTS]

    @property
    def archives(self) -> DataFrame:
        return self.read(FLIGHT_ARCHIVES)

    @property
    def weather_lines(self) -> DataFrame:
        return self.read(WEATHER_LINES)

    @property
    def station_history(self) -> DataFrame:
        return self.read(STATION_HISTORY)

    @property
    def faa(self) -> DataFrame:
        return self.read(FAA_REGISTRY)

    @property
    def opensky(self) -> DataFrame:
        return self.read(OPENSKY_REGISTRY)

    @property
    def airport_codes(self) -> DataFrame:
        return self.read(AIRPORT_CODES)

    @property
    def time_zones(self) -> DataFrame:
        return self.read(TIME_ZONES)

    @property
    def block_times(self) -> DataFrame:
        return self.read(BLOCK_TIMES)

    @property
    def airport_queries(self) -> DataFrame:
        return self.read(AIRPORT_QUERIES)
