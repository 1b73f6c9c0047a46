"""Column expressions used across the jobs.

Every helper returns a native Spark ``Column`` so that parsing and scoring stay
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value marker of the hourly weather text format.
WEATHER_MISSING = -9999

# Formats a flight date may arrive in: ISO dates (Reporting archives) and the
# month/day/year timestamp text of Marketing archives.
ISO_DATE_FORMAT = "yyyy-MM-dd"
US_TIMESTAMP_FORMAT = "M/d/yyyy h:mm:ss a"

# 1 m/s in knots; the raw wind field is tenths of m/s.
KNOTS_PER_MS = 1.94384

EARTH_RADIUS_KM = 6371.0088


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space as matched by ``\s`` in patterns: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Casts alone also read endings such as the d of ``5d``.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def to_number(c: str | Column) -> Column:
    """Read text as a double; null when it is not a finite decimal number."""
    d = F.when(col(c).cast("string").rlike(NUMBER), col(c).try_cast("double"))
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def to_whole_number(c: str | Column) -> Column:
    """Read text as a number and truncate it toward zero to an integer."""
    return to_number(c).try_cast("bigint").try_cast("int")


def parse_flight_date(c: str | Column) -> Column:
    """Flight date from ``yyyy-MM-dd`` or ``M/d/yyyy h:mm:ss a`` text, else null.

    A cheap pattern test picks the format first, so each value goes through
    one date parser instead of failing through the other.
    """
    c = col(c)
    return (
        F.when(c.rlike(r"^\d{4}-"), F.try_to_date(c, ISO_DATE_FORMAT))
        .when(c.rlike(r"^\d{1,2}/"), F.to_date(F.try_to_timestamp(c, F.lit(US_TIMESTAMP_FORMAT))))
    )


def scheduled_hour(c: str | Column) -> Column:
    """Departure hour bucket from an HHMM schedule.

    The number is truncated to an integer and floor-divided by 100, so ``0859``
    gives 8 and ``2400`` gives 24; null or non-numeric text gives -1.
    """
    whole = to_number(c).try_cast("bigint")
    return F.coalesce(F.floor(whole / F.lit(100)).try_cast("int"), F.lit(-1))


def normalize_tail(c: str | Column) -> Column:
    """Tail number with surrounding white space removed, upper-cased."""
    return F.upper(strip_space(c))


def faa_tail(c: str | Column) -> Column:
    """FAA N-number to a registration: normalized and prefixed with ``N``."""
    t = normalize_tail(c)
    return F.when((t == "") | t.startswith("N"), t).otherwise(F.concat(F.lit("N"), t))


def null_sentinel(c: str | Column, sentinel: int = WEATHER_MISSING) -> Column:
    return F.nullif(col(c), F.lit(sentinel))


def wind_knots(raw_tenths_ms: str | Column) -> Column:
    """Raw wind field (tenths of m/s) to knots."""
    return col(raw_tenths_ms).cast("double") / F.lit(10.0) * F.lit(KNOTS_PER_MS)


def adverse_weather(
    wind: str | Column,
    precip_1hr: str | Column,
    sky_code: str | Column,
    *,
    wind_limit: float = 30.0,
    sky_limit: int = 8,
) -> Column:
    """1 when wind exceeds the limit, any 1-hour precipitation fell, or the
    sky code is overcast or worse; 0 otherwise, unknown inputs included."""
    tests = [
        F.coalesce(col(wind) > F.lit(wind_limit), F.lit(False)),
        F.coalesce(col(precip_1hr) > F.lit(0), F.lit(False)),
        F.coalesce(col(sky_code) >= F.lit(sky_limit), F.lit(False)),
    ]
    return (tests[0] | tests[1] | tests[2]).cast("tinyint")


def either_flag(a: str | Column, b: str | Column) -> Column:
    """OR of two 0/1 scores, a missing score counting as 0."""
    return F.coalesce(col(a), F.lit(0)).bitwiseOR(F.coalesce(col(b), F.lit(0))).cast("tinyint")


def is_late(arr_delay: str | Column, minutes: float = 30.0) -> Column:
    """Strictly more than ``minutes`` late; a missing delay is not late."""
    return F.coalesce(col(arr_delay) > F.lit(minutes), F.lit(False))


def split_coordinates(c: str | Column) -> tuple[Column, Column]:
    """``"lon, lat"`` text to (longitude, latitude) doubles.

    Split at the first comma only; without a comma, or with a part that is not
    a number, both values are null.
    """
    parts = F.split(col(c), ",", 2)
    lon = to_number(strip_space(F.get(parts, 0)))
    lat = to_number(strip_space(F.get(parts, 1)))
    ok = (F.size(parts) == 2) & lon.isNotNull() & lat.isNotNull()
    none = F.lit(None).cast("double")
    return F.when(ok, lon).otherwise(none), F.when(ok, lat).otherwise(none)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    d = col(den)
    return F.when(d != 0, col(num).cast("double") / d.cast("double"))
