"""Lines that many documents share, found batch by batch and taken out.

The index of lines grows with the corpus. It consists of runs: tables of line
hashes, sorted, with the number of documents that hold each line. A new batch
is counted, merge-anti-joined with the lines that the runs already know to be
frequent, and added as a run of its own. When a level has several runs, they
are merged into one run of the next level, so the number of runs grows with
the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.columns import WHITE_SPACE
from aerowx.llm.corpus import documents, packed, restored
from aerowx.operators.sizing import broadcaster
from aerowx.plans.storage import checkpoint_root

#: Two hashes of a line; together they don't collide in a corpus of any size.
LINE = ["line", "line_check"]
#: Frequent lines up to this number are broadcast (about 50 MB).
FREQUENT_BROADCAST_ROWS = 2_000_000
#: A table of files is indexed in at most this many batches.
BATCHES = 8


def line_keys(text: Column) -> Column:
    """What makes lines equal: white space at both ends and the case of A-Z don't count."""

    def key(line: Column) -> Column:
        plain = F.octet_length(line) == F.length(line)
        return F.when(plain, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))

    stripped = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    return F.transform(stripped, key)


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias(LINE[0]), F.xxhash64(F.lit(1), key).alias(LINE[1])]


class LineRuns:
    """How many documents hold each line, over all batches added so far.

    ``folder`` is a new folder in shared storage. ``least`` is the number of
    documents that makes a line frequent, ``shortest`` the code points of the
    shortest line that counts. Every row counts as a document.
    """

    def __init__(self, spark: SparkSession, folder: str, *, least: int = 10, shortest: int = 1, fan_in: int = 4):
        self.spark, self.folder, self.least, self.shortest, self.fan_in = spark, folder, least, shortest, fan_in
        self.levels: list[list[str]] = []

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch and add them as a run, without those already known to be frequent."""
        lines = F.array_distinct(F.filter(line_keys(F.col("text")), lambda k: F.length(k) >= self.shortest))
        counts = (
            docs.select(F.explode(lines).alias("key")).select(*_hashes(F.col("key")))
            .groupBy(*LINE).agg(F.count(F.lit(1)).alias("documents"))
        )
        if any(self.levels):
            known = self._rows([p for runs in self.levels for p in runs]).where(F.col("documents") >= self.least)
            counts = counts.join(known.hint("merge"), LINE, "left_anti")
        self._store(counts, 0)

    def frequent(self) -> DataFrame:
        """The lines that at least ``least`` documents hold."""
        runs = [p for level in self.levels for p in level]
        return self._merged(runs).where(F.col("documents") >= self.least).select(*LINE)

    def _rows(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema("line long, line_check long, documents long").parquet(*runs)

    def _merged(self, runs: list[str]) -> DataFrame:
        return self._rows(runs).groupBy(*LINE).agg(F.sum("documents").alias("documents"))

    def _store(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/{level}-{uuid.uuid4().hex}"
        run.sortWithinPartitions(*LINE).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)


def without_lines(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``docs`` without the ``frequent`` lines in ``text``, with ``n_lines`` (before) and ``n_dropped``.

    ``docs`` has ``doc_id`` and ``text``; its other columns stay, but for any of
    those two names. A null text stays null and counts as one empty line. The
    places of frequent lines are found first, one number each, and then cut out
    of the whole texts; repeated rows are treated alike.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    row = [F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text", "doc_id").alias("row_check")]
    rows = packed(docs.select(*[F.col(f"`{c}`") for c in columns]), ["doc_id", "text"]).select("*", *row)
    hint = broadcaster(frequent, FREQUENT_BROADCAST_ROWS)
    places = (
        rows.select("row", "row_check", F.posexplode(line_keys(F.col("text"))).alias("place", "key"))
        .where("key <> ''").select("row", "row_check", "place", *_hashes(F.col("key")))
        .join(hint(frequent), LINE)
        .groupBy("row", "row_check").agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    none = F.array().cast("array<int>")
    found = rows.join(places, ["row", "row_check"], "left").select(
        "doc_id", "text", "aside", F.coalesce("places", none).alias("places"),
        F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"),
    )
    # The runs of lines before, between and after the places. Naming ``lines`` twice has it split once a row.
    starts = F.concat(F.array(F.lit(1)), F.transform("places", lambda p: p + 2))
    stops = F.concat("places", F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, stops, lambda start, stop: F.slice("lines", start, stop - start + 1)))
    text = F.when(F.size("places") == 0, F.col("text")).otherwise(F.array_join(kept, "\n"))
    return found.select(
        "doc_id", text.alias("text"), "aside", F.size("lines").cast("long").alias("n_lines"),
        F.size("places").cast("long").alias("n_dropped"),
    ).select(*restored(columns, ["doc_id", "text"]), "n_lines", "n_dropped")


def file_batches(df: DataFrame, most: int = BATCHES) -> Iterator[DataFrame]:
    """The files of a scan in at most ``most`` groups, each read as a table; every file is in one."""
    files = sorted(df.inputFiles())
    for first in range(min(most, len(files))):
        yield df.sparkSession.read.schema(df.schema).parquet(*files[first::most])


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more of them share: line counts and a digest of the rest."""
    docs = documents(spark, folder).select("doc_id", "text")
    runs = LineRuns(spark, f"{checkpoint_root(spark)}/line-runs-{uuid.uuid4().hex}")
    for batch in file_batches(docs):
        runs.add(batch)
    found = without_lines(docs, runs.frequent())
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
