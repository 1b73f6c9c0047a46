"""Reconciling flight archive rows into the canonical flight fields.

Archives come in several header layouts. Each layout is mapped on its own
(column names are trimmed and upper-cased, then each canonical field takes the
first alias present as a column) and the mapped layouts are stacked by name.
Mapping one layout at a time matters: a single read over files with different
headers would pair columns by position and silently swap values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.columns import to_number, to_whole_number
from aerowx.sources.archives import ArchivePlan, Month, plan_archives

# Canonical flight fields and the archive headers accepted for each, in
# priority order (headers are compared after trimming and upper-casing).
CANONICAL_FIELDS: dict[str, list[str]] = {
    "FL_DATE": ["FL_DATE", "FLIGHTDATE"],
    "OP_UNIQUE_CARRIER": [
        "OP_UNIQUE_CARRIER",
        "REPORTING_AIRLINE",
        "IATA_CODE_REPORTING_AIRLINE",
        "MKT_UNIQUE_CARRIER",
        "MARKETING_AIRLINE_NETWORK",
        "IATA_CODE_MARKETING_AIRLINE",
        "OPERATING_AIRLINE",
    ],
    "TAIL_NUM": ["TAIL_NUM", "TAIL_NUMBER"],
    "ORIGIN": ["ORIGIN"],
    "DEST": ["DEST"],
    "DEP_TIME": ["DEP_TIME", "WHEELS_OFF", "DEPTIME"],
    "CRS_DEP_TIME": ["CRS_DEP_TIME", "CRSDEPTIME"],
    "DEP_DELAY": ["DEP_DELAY", "DEPDELAY"],
    "ARR_DELAY": ["ARR_DELAY", "ARRDELAY"],
}

# Fields carried along when present, for reports beyond the canonical nine.
OPTIONAL_FIELDS: dict[str, list[str]] = {
    "CANCELLED": ["CANCELLED"],
}

SOURCE_FILE = "source_file"

FLIGHT_COLUMNS = ["year", "month", SOURCE_FILE, *CANONICAL_FIELDS]


class MissingFieldsError(RuntimeError):
    """Raised when a header layout lacks canonical fields."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        parts = [f"{layout}: {', '.join(fields)}" for layout, fields in missing.items()]
        super().__init__("Flight archive layout lacks canonical fields: " + "; ".join(parts))


def _convert(field: str, c: Column) -> Column:
    if field == "DEP_TIME":
        return to_whole_number(c.cast("string"))
    if field in ("DEP_DELAY", "ARR_DELAY"):
        return to_number(c.cast("string"))
    return c.cast("string")


def _resolve(columns: Sequence[str], fields: dict[str, list[str]]) -> tuple[dict[str, str], list[str]]:
    """The column that each field reads, and the fields that no column serves.

    Every column claims the field it is an alias of. Claims sorted by the
    alias's place in its list, then by the column's, put each field's best first.
    """
    aliases = {alias: (rank, field) for field, names in fields.items() for rank, alias in enumerate(names)}
    headers = [(name.strip().upper(), name) for name in columns]
    claims = sorted((*aliases[header], place) for place, (header, _) in enumerate(headers) if header in aliases)
    best = {field: columns[place] for _, field, place in reversed(claims)}
    return best, sorted(fields.keys() - best.keys(), key=list(fields).index)


def normalize_headers(df: DataFrame, case: str = "upper") -> DataFrame:
    """Column names trimmed and upper- (or lower-) cased."""
    fold = str.upper if case == "upper" else str.lower
    return df.toDF(*[fold(c.strip()) for c in df.columns])


def with_canonical_names(layout: DataFrame) -> DataFrame:
    """``layout`` with each field's column under the field's own name, so that layouts can be stacked by name."""
    found, _ = _resolve(layout.columns, CANONICAL_FIELDS | OPTIONAL_FIELDS)
    names = {column: field for field, column in found.items()} | {SOURCE_FILE: SOURCE_FILE}
    return layout.toDF(*[names.get(c, c.strip().upper()) for c in layout.columns])


def missing_fields(layout: DataFrame) -> list[str]:
    return _resolve(layout.columns, CANONICAL_FIELDS)[1]


def conform_layout(
    layout: DataFrame,
    archive_months: dict[str, Month] | None,
    *,
    with_optional: bool = False,
) -> DataFrame:
    """Map one header layout onto the canonical columns.

    ``archive_months`` maps archive paths to their (year, month); rows of other
    archives get null year and month. There are one or two archives a month, so
    the rows meet them in a broadcast join.
    """
    found, missing = _resolve(layout.columns, CANONICAL_FIELDS)
    if missing:
        raise MissingFieldsError({"layout": missing})
    src = F.col(SOURCE_FILE).cast("string") if SOURCE_FILE in layout.columns else F.lit(None).cast("string")
    cols = [src.alias(SOURCE_FILE)]
    cols += [_convert(f, F.col(found[f])).alias(f) for f in CANONICAL_FIELDS]
    if with_optional:
        opt, _ = _resolve(layout.columns, OPTIONAL_FIELDS)
        for f in OPTIONAL_FIELDS:
            c = F.col(opt[f]).cast("string") if f in opt else F.lit(None).cast("string")
            cols.append(c.alias(f))
    rows = layout.select(*cols)
    if not archive_months:
        return rows.select(F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "*")
    listed = [(path, year, month) for path, (year, month) in archive_months.items()]
    months = layout.sparkSession.createDataFrame(listed, f"{SOURCE_FILE} string, year int, month int")
    return rows.join(F.broadcast(months), SOURCE_FILE, "left").select("year", "month", *rows.columns)


def check_layouts(layouts: Iterable[DataFrame]) -> None:
    """Fail once, naming every canonical field each layout lacks."""
    missing = {}
    for i, layout in enumerate(layouts):
        gaps = missing_fields(layout)
        if gaps:
            missing[f"layout {i + 1} ({', '.join(layout.columns[:4])}, ...)"] = gaps
    if missing:
        raise MissingFieldsError(missing)


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def canonicalize_flights(
    layouts: Sequence[DataFrame],
    archives: DataFrame,
    *,
    with_optional: bool = False,
) -> DataFrame:
    """Every row of every archive layout in canonical form, repeats kept.

    ``year`` and ``month`` come from the archive listing row whose path equals
    the row's ``source_file`` (null when none does).
    """
    check_layouts(layouts)
    listing = {r.path: (r.year, r.month) for r in archives.select("path", "year", "month").collect()}
    return _stack([conform_layout(l, listing, with_optional=with_optional) for l in layouts])


def ingest_flight_months(
    layouts: Sequence[DataFrame],
    archives: DataFrame,
    months: Iterable[Month] | None = None,
    *,
    with_optional: bool = False,
    plan: ArchivePlan | None = None,
) -> DataFrame:
    """Rows of the chosen archive of each requested month, in canonical form.

    The chosen paths become an ``IN`` filter on ``source_file`` that reaches the
    Parquet scan, so archives that were not chosen are skipped at read time.
    """
    check_layouts(layouts)
    plan = plan or plan_archives(archives, months)
    paths = sorted(plan.paths)
    frames = [
        conform_layout(l.filter(F.col(SOURCE_FILE).isin(paths)), plan.paths, with_optional=with_optional)
        for l in layouts
    ]
    return _stack(frames)
