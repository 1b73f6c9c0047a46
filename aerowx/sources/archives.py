"""Choosing which flight archive to read for each month.

The archive listing is a manifest: one row per archive file with its month,
kind, priority and byte length. It holds one or two rows per month, so it is
the only input that the jobs collect to the driver (to fail early on months
without data and to turn the choice into a pushed-down path filter).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Month = tuple[int, int]


class MissingArchiveError(RuntimeError):
    """Raised when requested months have no usable flight archive."""

    def __init__(self, months: list[Month]):
        self.months = sorted(months)
        named = ", ".join(f"{y:04d}-{m:02d}" for y, m in self.months)
        super().__init__(f"No usable flight archive for month(s): {named}")


def select_flight_source(archives: DataFrame) -> DataFrame:
    """Per listed (year, month): the usable archive with the smallest priority.

    An archive is usable when its length is positive. Months whose archives
    are all empty keep a row with null ``kind`` and ``path``.
    """
    usable = F.col("length") > 0
    best = F.min_by(
        F.when(usable, F.struct("kind", "path")),
        F.when(usable, F.struct("priority", "path")),
    )
    return (
        archives.groupBy("year", "month")
        .agg(best.alias("pick"))
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.col("pick.kind").alias("kind"),
            F.col("pick.path").alias("path"),
        )
    )


@dataclass(frozen=True)
class ArchivePlan:
    """The chosen archive path of every requested month."""

    paths: dict[str, Month]

    @property
    def months(self) -> list[Month]:
        return sorted(set(self.paths.values()))


def plan_archives(archives: DataFrame, months: Iterable[Month] | None = None) -> ArchivePlan:
    """Resolve requested months to archive paths, failing on unusable months.

    ``months=None`` means every listed month that has a usable archive.
    """
    chosen = {(r.year, r.month): r.path for r in select_flight_source(archives).collect()}
    if months is None:
        wanted = sorted(m for m, p in chosen.items() if p is not None)
    else:
        wanted = sorted({(int(y), int(m)) for y, m in months})
        missing = [m for m in wanted if chosen.get(m) is None]
        if missing:
            raise MissingArchiveError(missing)
    return ArchivePlan({chosen[m]: m for m in wanted})


def fallback_archives(archives: DataFrame, months: Iterable[Month]) -> ArchivePlan:
    """The usable archive with the largest priority of each month, which is the first to be published."""
    wanted = {(int(y), int(m)) for y, m in months}
    last = archives.where("length > 0").groupBy("year", "month").agg(F.max_by("path", F.struct("priority", "path")).alias("path"))
    return ArchivePlan({r.path: (r.year, r.month) for r in last.collect() if (r.year, r.month) in wanted})
