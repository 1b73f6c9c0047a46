"""Mixing sources to target weights by systematic sampling.

Sources share the words of the whole corpus by weight, but none may pass a
fixed multiple of its own words; what a source can't take goes to the others.
A source's documents then expect ``target / source words`` copies each. Along
the running sum of expected copies, shifted by one random offset per source, a
document is emitted once for each whole number that its step crosses.

Documents run in order of size, so that every stretch of sizes is taken at the
same rate and the words taken come within about one document of the target.
The running sum is exact without one task per source: documents fall into
many small buckets (source, size band, hash), whose counts give each bucket
its offset, and only the rows of one bucket are ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerowx.llm.corpus import documents, packed, restored, settled

#: Words are runs of anything but the ASCII space and ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"

USED = ["doc_id", "text", "source"]
ADDED = ["size", "source_size", "target", "copies"]

#: Rows that one bucket holds on average when all have the same source and size band.
BUCKET_ROWS = 20_000


def _unit(*parts: Column) -> Column:
    """A number in (0, 1) fixed by ``parts``."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) + 0.5) / float(1 << 30)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code point order, null last, weigh ``weights``, repeated. All share the
    total by weight; a source stops at ``most`` times its size. With sources in
    order of size per weight, those that stop are a first part of the list: the
    rest shares what is left at one level per weight.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place).cast("double"))
    limit = most * F.col("source_size")
    by_room = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_room.rowsBetween(0, W.unboundedFollowing))
    levels = weighed.withColumn("level", level).withColumn("stops", limit <= F.col("level") * F.col("weight"))
    # The level of the first source that doesn't stop holds for all after it.
    final = F.min(F.when(~F.col("stops"), F.struct(limit / F.col("weight"), "level"))).over(W.partitionBy())["level"]
    target = F.least(limit, F.coalesce(final * F.col("weight"), limit))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def with_copies(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 7
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Needs ``doc_id``, ``text`` and ``source``; other columns stay, those named
    like the new ones are replaced. A null or blank text has size 0 and counts
    no words. Null sources form one source. Reruns agree: the offset comes from
    ``seed``, and equal rows are interchangeable. No rows in, no rows out.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    salts = max(1, docs.count() // BUCKET_ROWS)
    sized = (
        packed(docs, USED)
        .withColumn("size", size)
        .withColumn("__band", F.floor(4 * F.log2(F.col("size") + 1.0)))
        .withColumn("__salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .withColumn("__text", F.xxhash64("text"))
    )
    buckets = settled(
        sized.groupBy("source", "__band", "__salt").agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    )
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most
    ).withColumnRenamed("source", "t_source")
    earlier = W.partitionBy("source").orderBy("__band", "__salt").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        buckets.withColumn("__start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("t_source")))
        .select(
            F.col("source").alias("b_source"), F.col("__band").alias("b_band"), F.col("__salt").alias("b_salt"),
            "__start", "source_size", "target",
        )
    )
    placed = sized.join(
        starts,
        F.col("source").eqNullSafe(F.col("b_source"))
        & (F.col("__band") == F.col("b_band"))
        & F.col("__salt").eqNullSafe(F.col("b_salt")),
    )
    within = W.partitionBy("source", "__band", "__salt").orderBy("size", "doc_id", "__text")
    end = F.col("__start") + F.row_number().over(within)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda at: F.floor(at * F.col("__rate") + _unit(F.col("source"), F.lit(seed)))
    return (
        placed.withColumn("__end", end)
        .withColumn("__rate", rate)
        .withColumn("copies", (crossed(F.col("__end")) - crossed(F.col("__end") - 1)).cast("int"))
        .select(*restored([c for c in docs.columns if c not in ADDED], USED), *ADDED)
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as it is taken."""
    return (
        with_copies(packed(docs, USED), **settings)
        .where("copies > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(*restored(docs.columns, USED))
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
