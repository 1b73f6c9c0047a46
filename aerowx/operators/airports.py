"""Airport geography, look-up classification, fuzzy city matching and distance ranking.

Look-ups are free-form: a 3-letter IATA code, a 4-letter ICAO code or city
text. Codes are taken as they are; city text is matched against airport
municipalities.

Fuzzy matching scores every look-up text against every city, so no city is
left out. The cities lie in blocks of bounded size; a text meets each block
once and takes only the block's best cities along, so pairs are never rows.
The score is the best of the edit-distance similarity, 0.95 x the same over
word-sorted text (so word order matters little) and 0.9 x the share of the
look-up's trigrams found in the city (a partial-match term, so "new" ranks
"new ulfencal city" high).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.columns import EARTH_RADIUS_KM, haversine_km, split_coordinates, strip_space, to_number
from aerowx.operators.sizing import broadcaster
from aerowx.sources.flights import normalize_headers

GEO_TYPES = ("large_airport", "medium_airport")
GEO_COLUMNS = ["ident", "iata_code", "name", "municipality", "iso_country", "latitude", "longitude"]
CITY_BLOCK = 1000
AIRPORT_BROADCAST_ROWS = 1_000_000


# ----------------------------------------------------------- geography ---


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the row's position in its source file (``_file``, ``_row``).

    Taken from the Parquet scan's metadata, so it is stable across runs and
    partitionings and survives later shuffles. Rows read from text files
    already carry ``line_no``, which is used instead.
    """
    if "line_no" in df.columns:
        return df.select("*", F.lit("").alias("_file"), F.col("line_no").alias("_row"))
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def split_airport_coordinates(codes: DataFrame) -> DataFrame:
    lon, lat = split_coordinates("coordinates")
    return codes.select("ident", lon.alias("longitude"), lat.alias("latitude"))


def airport_position(columns: Sequence[str]) -> tuple[Column, Column]:
    """(longitude, latitude) of an airport list in either published layout.

    The newer list has one ``coordinates`` text, the older one ``latitude_deg`` and ``longitude_deg``.
    """
    if "coordinates" in columns:
        return split_coordinates("coordinates")
    return to_number(strip_space("longitude_deg")), to_number(strip_space("latitude_deg"))


def build_airport_geo(codes: DataFrame, *, keep_order: bool = False) -> DataFrame:
    """Large and medium airports with a code and valid coordinates.

    Headers are compared trimmed and lower-cased.

    Codes are not deduplicated. ``keep_order`` carries the file position
    columns for tie-breaking (the input must then be a file scan).
    """
    src = normalize_headers(with_file_order(codes) if keep_order else codes, "lower")
    lon, lat = airport_position(src.columns)
    cols = [
        "ident",
        "iata_code",
        "name",
        "municipality",
        "iso_country",
        lat.alias("latitude"),
        lon.alias("longitude"),
    ]
    if keep_order:
        cols += ["_file", "_row"]
    return (
        src.filter(F.col("type").isin(*GEO_TYPES) & F.col("iata_code").isNotNull())
        .select(*cols)
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )


def airport_code_collisions(geo: DataFrame) -> DataFrame:
    """Codes held by several geography rows, with their idents (ascending).

    A code is shared by a handful of rows at most, so the ident list per
    group stays small.
    """
    return (
        geo.groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("ident")).alias("idents"))
        .filter(F.col("rows") > 1)
    )


# -------------------------------------------------------------- tokens ---


def token_columns() -> list[Column]:
    """The trimmed look-up ``token``, its ``kind`` and the ``code`` it stands for."""
    token = strip_space("query")
    up = F.upper(token)
    icao = token.rlike(r"^\p{L}{4}$")
    iata = token.rlike(r"^\p{L}{3}$")
    code = F.when(icao, F.regexp_replace(up, r"^K", "")).when(iata, up)
    kind = F.when(icao, F.lit("icao")).when(iata, F.lit("iata")).otherwise(F.lit("text"))
    return [token.alias("token"), kind.alias("kind"), code.alias("code")]


def classify_airport_tokens(queries: DataFrame) -> DataFrame:
    """Token kind ('icao', 'iata' or 'text') and derived code per look-up."""
    return queries.select(F.col("query_id").cast("bigint").alias("query_id"), *token_columns())


# ------------------------------------------------------------- fuzzy -----


def search_text(c: str | Column) -> Column:
    """Look-up and city text as compared: trimmed and lower-cased."""
    return F.lower(strip_space(c))


def trigrams(c: Column) -> Column:
    """Distinct character trigrams of the text padded with two leading and one
    trailing space (so short words and word starts have grams)."""
    padded = F.concat(F.lit("  "), c, F.lit(" "))
    n = F.length(padded) - 2
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(padded, i, 3)))


def best_cities(texts: DataFrame, cities: DataFrame, limit: int) -> DataFrame:
    """(text, city, score) of the ``limit`` best cities of each block of cities per text.

    ``texts`` has ``text`` (trimmed and lower-cased), ``cities`` has ``city`` and
    ``first``, which decides ties.
    """
    blocks = max(1, math.ceil(cities.count() / CITY_BLOCK))
    city = F.struct("city", "first", _word_sorted(F.col("city")).alias("words"), trigrams(F.col("city")).alias("grams"))
    blocked = cities.groupBy(F.pmod(F.xxhash64("city"), F.lit(blocks)).alias("block")).agg(F.collect_list(city).alias("cities"))
    asked = (
        texts.select("text").distinct().filter(F.length("text") > 0)
        .select("text", _word_sorted(F.col("text")).alias("words"), trigrams(F.col("text")).alias("grams"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )

    def alike(a: Column, b: Column) -> Column:
        return F.lit(1.0) - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))

    def scored(c: Column) -> Column:
        partial = F.lit(0.9) * F.size(F.array_intersect("grams", c["grams"])) / F.size("grams")
        best = F.greatest(alike(F.col("text"), c["city"]), F.lit(0.95) * alike(F.col("words"), c["words"]), partial)
        return F.struct((F.lit(-100.0) * best).alias("below"), c["first"].alias("first"), c["city"].alias("city"))

    top = F.slice(F.array_sort(F.transform("cities", scored)), 1, limit)
    return (
        asked.join(blocked, "block").select("text", F.explode(top).alias("c"))
        .select("text", "c.city", (-F.col("c.below")).alias("score"))
    )


def _word_sorted(c: Column) -> Column:
    """Words of the text in sorted order, single-spaced (word order ignored)."""
    words = F.filter(F.split(c, r"\s+"), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def fuzzy_airport_candidates(texts: DataFrame, geo: DataFrame, *, limit: int = 25) -> DataFrame:
    """Best ``limit`` airports per look-up text by score, ties by file order.

    Ties follow file order when ``geo`` carries ``_file``/``_row``
    (``build_airport_geo(keep_order=True)``), else ``ident``.
    The row-number filter is planned as a window group limit, which trims each
    text's candidates before the shuffle.
    """
    order = ["_file", "_row"] if "_row" in geo.columns else ["ident"]
    airports = geo.filter(F.col("municipality").isNotNull()).withColumn("city", search_text("municipality"))
    # The best airports lie in the best cities, ties by a city's first airport.
    cities = airports.groupBy("city").agg(F.min(F.struct(*order)).alias("first"))
    cand = best_cities(texts, cities, limit).join(airports, "city", "inner")
    w = Window.partitionBy("text").orderBy(F.desc("score"), *order)
    return (
        cand.select(
            "text",
            F.row_number().over(w).alias("rank"),
            "ident",
            "iata_code",
            "municipality",
            "name",
            "latitude",
            "longitude",
            "score",
        )
        .filter(F.col("rank") <= limit)
    )


def lookups(queries: DataFrame) -> DataFrame:
    """Look-ups with their token kind, code, compared text, pick and location."""
    return queries.select(
        F.col("query_id").cast("bigint").alias("query_id"),
        F.col("pick").cast("int").alias("pick"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        search_text("query").alias("text"),
        *token_columns(),
    )


def top_airport_matches(queries: DataFrame, geo: DataFrame, *, k: int = 5) -> DataFrame:
    """Top ``k`` candidates of each free-text look-up, with municipality and name."""
    lk = lookups(queries).filter(F.col("kind") == "text")
    cand = fuzzy_airport_candidates(lk.select("text"), geo, limit=k)
    return lk.select("query_id", "text").join(cand, "text").select(
        "query_id", "rank", "iata_code", "municipality", "name", "score"
    )


def pick_airport_match(queries: DataFrame, geo: DataFrame, *, k: int = 5) -> DataFrame:
    """Each free-text look-up's picked candidate: the nth (default first).

    A pick of 0 counts as none. Any other outside 1..number of candidates, or no
    candidate at all, gives nulls.
    """
    lk = lookups(queries).filter(F.col("kind") == "text")
    top = top_airport_matches(queries, geo, k=k)
    want = F.coalesce(F.nullif("pick", F.lit(0)), F.lit(1))
    chosen = top.select(
        "query_id", F.col("rank").alias("picked_rank"), "iata_code", "municipality", "name", "score"
    )
    return lk.select("query_id", "token", "pick", want.alias("wanted")).join(
        chosen.withColumn("wanted", F.col("picked_rank")), ["query_id", "wanted"], "left"
    ).select("query_id", "token", "pick", "picked_rank", "iata_code", "municipality", "name", "score")


def resolve_airports(queries: DataFrame, geo: DataFrame, *, k: int = 5) -> DataFrame:
    """One airport code per look-up: the code itself, or the picked fuzzy match."""
    lk = lookups(queries)
    picked = pick_airport_match(queries, geo, k=k).select("query_id", F.col("iata_code").alias("matched"))
    return lk.join(picked, "query_id", "left").select(
        "query_id",
        "token",
        "kind",
        "pick",
        F.when(F.col("kind") == "text", F.col("matched")).otherwise(F.col("code")).alias("iata_code"),
    )


def nearest_airport_matches(queries: DataFrame, geo: DataFrame, *, k: int = 5) -> DataFrame:
    """Each located free-text look-up's fuzzy shortlist (5 x k) re-ranked by
    distance from the look-up's location; the nearest ``k`` are kept."""
    lk = lookups(queries).filter((F.col("kind") == "text") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cand = fuzzy_airport_candidates(lk.select("text"), geo, limit=5 * k)
    near = lk.select("query_id", "text", "lat", "lon").join(cand.withColumnRenamed("rank", "fuzzy_rank"), "text")
    near = near.withColumn("distance_km", haversine_km("lat", "lon", "latitude", "longitude"))
    w = Window.partitionBy("query_id").orderBy("distance_km", "fuzzy_rank")
    return (
        near.select(
            "query_id",
            F.row_number().over(w).alias("rank"),
            "ident",
            "iata_code",
            "distance_km",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


# ------------------------------------------------------- nearest points ---


def _band(lat: Column, width_deg: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(width_deg)).cast("int")


def nearest_airports_to_point(
    points: DataFrame,
    geo: DataFrame,
    *,
    k: int = 5,
    band_deg: float = 1.0,
) -> DataFrame:
    """The ``k`` nearest airports to each located look-up, exactly.

    Airports are indexed by latitude band. A point first looks in the bands
    within ``w`` of its own; an airport outside them is at least
    ``R * (latitude gap)`` away, because the great-circle distance is never
    shorter than the north-south separation. A point whose k-th candidate is
    closer than that bound is final; the others retry with twice the width
    until the window spans the globe. Each round only emits pairs inside the
    window, never all points against all airports.
    """
    n_bands = int(math.ceil(180.0 / band_deg))
    pts = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("query_id").cast("bigint").alias("query_id"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    )
    ap = geo.select("ident", "iata_code", "latitude", "longitude").withColumn("band", _band(F.col("latitude"), band_deg))
    ap = broadcaster(ap, AIRPORT_BROADCAST_ROWS)(ap)
    rank_w = Window.partitionBy("query_id").orderBy("distance_km", "ident")

    results: list[DataFrame] = []
    pending = pts
    width = 1
    while pending is not None:
        full = 2 * width + 1 >= 2 * n_bands
        b = _band(F.col("lat"), band_deg)
        probe = pending.withColumn("qband", b).withColumn(
            "band", F.explode(F.sequence(F.col("qband") - width, F.col("qband") + width))
        )
        pairs = probe.join(ap, "band", "inner").withColumn(
            "distance_km", haversine_km("lat", "lon", "latitude", "longitude")
        )
        ranked = pairs.withColumn("rank", F.row_number().over(rank_w)).filter(F.col("rank") <= k)
        lo = (F.col("qband") - width) * band_deg - 90.0
        hi = (F.col("qband") + width + 1) * band_deg - 90.0
        gap = F.least(F.col("lat") - lo, hi - F.col("lat"))
        bound = F.radians(gap) * F.lit(EARTH_RADIUS_KM)
        summary = ranked.groupBy("query_id", "lat", "qband").agg(
            F.count(F.lit(1)).alias("found"), F.max("distance_km").alias("kth")
        )
        if full:
            done = summary.select("query_id")
        else:
            done = summary.filter((F.col("found") >= k) & (F.col("kth") < bound)).select("query_id")
        done = done.checkpoint() if _can_checkpoint(done) else done.cache()
        results.append(ranked.join(done, "query_id", "left_semi"))
        if full:
            pending = None
            break
        pending = pending.join(done, "query_id", "left_anti")
        pending = pending.checkpoint() if _can_checkpoint(pending) else pending.cache()
        if pending.isEmpty():
            pending = None
            break
        width *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("query_id", F.col("rank").cast("int").alias("rank"), "ident", "iata_code", "distance_km")


def _can_checkpoint(df: DataFrame) -> bool:
    return df.sparkSession.sparkContext.getCheckpointDir() is not None
