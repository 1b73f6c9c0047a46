"""Joining texts whose word 5-grams overlap, through a MinHash LSH forest.

Every text gets a signature of small MinHash values, split into the labels of
several trees. Texts under the same label prefix in any tree are candidates.
The search starts at full labels, where close copies meet, and then shortens
the prefixes until the target recall is reached. It is measured on sampled
texts, each with counterparts that are just similar enough. On the way up,
prefixes whose texts are all of one cluster already aren't compared again.
Candidates whose signatures disagree clearly are dropped; the rest form
clusters, within which different texts are verified on the exact sets of 5-grams.

Texts with equal sets are one class from the start, so copies are never
compared with each other. Prefixes or clusters with very many different texts
are cut into parts that meet pairwise, one bounded group each, and only counts
of links and a spanning forest leave a group, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.components import connected_components
from aerowx.llm.corpus import documents, looked_up, packed, restored, settled, slices
from aerowx.llm.hashing import ngrams, word_hashes

WORDS = 5
THRESHOLD = 0.8

TREES = 16
LABEL = 8  # values in the label of one tree

#: Share of pairs just at the threshold that must meet in some tree.
TARGET_RECALL = 0.995

#: Texts that recall is measured on, at most, the counterparts of each, and the least 5-grams that such a text has.
MEASURED_TEXTS = 1000
COUNTERPARTS = 4
MEASURED_SIZE = 10

#: Standard errors by which an estimate from signatures may miss the threshold and still count as a candidate.
MARGIN = 4

#: Different texts of one prefix or cluster that are compared in one group, and full parts that one task takes on average.
PART_ROWS = 1000
PART_SHINGLES = 4_000_000
TASK_PARTS = 8

_VALUES = TREES * LABEL
_FACTORS = (np.random.default_rng(17).integers(1, 1 << 31, _VALUES, np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFTS = np.random.default_rng(18).integers(0, 1 << 32, _VALUES, np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of hashed 5-grams of words; shorter texts are one shingle, blank ones have none."""
    return np.unique(ngrams(word_hashes(text), WORDS))


def signature(found: np.ndarray) -> bytes:
    """The low byte of the least value of each of the hash functions."""
    least = np.full(_VALUES, np.iinfo(np.uint32).max, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 512):
        values = short[start : start + 512, None] * _FACTORS + _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def shared_prefix(a: bytes, b: bytes) -> int:
    """The length of the longest label prefix that two signatures share in any tree."""
    same = (np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).reshape(TREES, LABEL)
    return int(np.logical_and.accumulate(same, axis=1).sum(axis=1).max())


def measured_prefixes(found: np.ndarray, threshold: float) -> list[int]:
    """The prefix that a set of 5-grams shares with each of its random subsets whose similarity to it is ``threshold``."""
    draws, own = np.random.default_rng(len(found)), signature(found)
    size = int(np.ceil(threshold * len(found)))
    return [shared_prefix(own, signature(draws.choice(found, size, replace=False))) for _ in range(COUNTERPARTS)]


def prefix_length(threshold: float, measured: np.ndarray) -> int:
    """Shortens full labels until pairs at the threshold meet with the target recall, both as ``measured`` and as expected."""
    length = LABEL
    while length > 1 and min(1 - (1 - threshold**length) ** TREES, (measured >= length).mean() if len(measured) else 1) < TARGET_RECALL:
        length -= 1
    return length


def _row_key() -> Column:
    """Tells rows apart by id and text; only repeated rows share it."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), F.coalesce("text", F.lit(""))))


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``row_key`` of each row, the code of its set of 5-grams, and its signature."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                found = shingles(text)
                code = blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
                rows.append((code, len(found), signature(found) if len(found) else None))
            yield batch.assign(**dict(zip(("code", "size", "signature"), zip(*rows)))) if rows else batch.assign(code=None, size=0, signature=None)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "row_key", "text").mapInPandas(
        sign, f"doc_id {kind}, row_key string, code binary, size int, signature binary"
    )


def _dealt(rows: DataFrame, group: str, load: Column) -> DataFrame:
    """The rows of every ``group`` in parts, one where ``load`` sums to 1 or less, repeated for each ``tile`` of two parts.

    ``within`` marks the tiles that compare a part with itself; in the others either part may be empty.
    Tiles are dealt to as many values of ``task`` as keep each at a few full parts on average.
    """
    sizes = (
        rows.groupBy(group).agg(F.count("*").alias("members"), F.sum(load).alias("load")).where("members > 1")
        .withColumn("parts", F.ceil("load"))
    )
    own, other = F.col("own"), F.col("other")
    # Every row is repeated once for each part of its group.
    tasks = int((sizes.agg(F.sum(F.col("load") * F.col("parts"))).first()[0] or 0) // TASK_PARTS) + 1
    return (
        looked_up(rows, sizes.drop("members", "load"), group)
        .withColumn("own", F.pmod(F.xxhash64("code"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("tile", F.xxhash64(group, F.least(own, other), F.greatest(own, other)))
        .withColumn("within", own == other)
        .withColumn("task", F.pmod("tile", F.lit(tasks)))
        .drop("other", "parts", group)
    )


def _compared(rows: DataFrame, group: str, load: Column, compare: Callable, schema: str) -> DataFrame:
    """``compare`` applied to all rows of every ``group``, in parts that meet pairwise where ``load`` sums above 1.

    ``compare`` gets the rows of one or two parts and a mask of their pairs to
    look at. Many small groups share one task.
    """

    def work(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop_duplicates(["tile", "code"]).sort_values("tile", ignore_index=True)
        tile, own = batch["tile"].to_numpy(), batch["own"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        found = []
        for start, stop in zip(starts[:-1], starts[1:]):
            if stop - start > 1:
                side = own[start:stop]
                pairs = ~np.eye(stop - start, dtype=bool) if columns["within"][start] else side[:, None] != side
                if pairs.any():
                    found += compare({c: v[start:stop] for c, v in columns.items()}, pairs)
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    return _dealt(rows, group, load).groupBy("task").applyInPandas(work, schema)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it is connected to."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] < 0:
            root[first] = first
            front = [first]
            while front:
                new = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[new] = first
                front = new.tolist()
    return root


def _measured(keyed: DataFrame, classes: DataFrame, threshold: float) -> np.ndarray:
    """Prefixes shared by sampled texts and their counterparts, which are made where the texts are."""
    sample = classes.where(F.col("size") >= MEASURED_SIZE).orderBy("code").limit(MEASURED_TEXTS).select("row_key")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prefix": [n for text in batch["text"] for n in measured_prefixes(shingles(text), threshold)]}, dtype="int32")

    return keyed.join(F.broadcast(sample), "row_key").select("text").mapInPandas(measure, "prefix int").toPandas()["prefix"].to_numpy()


def _clusters(classes: DataFrame, threshold: float, length: int) -> DataFrame:
    """``code`` and ``cluster`` of all texts that may be similar to another one, found under prefixes down to ``length``."""
    error = (threshold * (1 - threshold) / _VALUES) ** 0.5
    least = (threshold - MARGIN * error) * _VALUES

    def compare(group: dict[str, np.ndarray], pairs: np.ndarray) -> list[tuple]:
        codes = group["code"]
        signs = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(codes), _VALUES)
        agree = np.stack([(signs == row).sum(axis=1) >= least for row in signs])
        root = _roots(agree & pairs)
        return [(codes[i], codes[r]) for i, r in enumerate(root) if i != r]

    signed = classes.select("code", "signature")
    found = None
    for size in sorted({LABEL, length}, reverse=True):
        label = lambda tree: F.concat(F.lit(bytes([tree])), F.substring("signature", tree * LABEL + 1, size))
        known = signed.join(found, "code", "left") if found else signed.withColumn("cluster", F.lit(None).cast("binary"))
        placed = known.select("code", F.coalesce("cluster", "code").alias("cluster"), F.explode(F.array(*map(label, range(TREES)))).alias("prefix"))
        undecided = placed.groupBy("prefix").agg(F.min("cluster").alias("a"), F.max("cluster").alias("b")).where("a < b").select("prefix")
        met = settled(placed.drop("cluster").join(undecided, "prefix").join(signed, "code"))
        links = _compared(met, "prefix", F.lit(1 / PART_ROWS), compare, "a binary, b binary")
        found = connected_components(links.union(found) if found else links).withColumnsRenamed({"node": "code", "component": "cluster"})
    return found


def _overlaps(sets: list[np.ndarray], asked: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the ``asked`` sets with all of them."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    rows, column = rows[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((len(asked), len(sets)), np.float32)
    width = 1024
    for start in range(0, int(shared.sum()), width):
        first, last = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        held[rows[first:last], column[first:last] - start] = 1
        total += held[asked] @ held.T
    return total


def _links(sets: list[np.ndarray], threshold: float, every: bool) -> np.ndarray:
    """Which sets are similar: ``every`` link, or enough of them to connect the same sets.

    In the second case sets like the first one are connected through it, and only
    the others are compared with all.
    """
    sizes = np.array([len(s) for s in sets], np.float64)
    similar = lambda both, own: both >= threshold * (own + sizes - both) - 1e-6
    linked, rest = np.zeros((len(sets), len(sets)), bool), np.arange(len(sets))
    if not every:
        held, starts = np.isin(np.concatenate(sets), sets[0]), np.cumsum([0, *map(len, sets[:-1])])
        linked[0] = similar(np.add.reduceat(held, starts, dtype=np.int64), sizes[0])
        rest = np.flatnonzero(~linked[0])
    if len(rest):
        for row, both in zip(rest, _overlaps(sets, rest)):
            linked[row] = similar(both, sizes[row])
    return linked | linked.T


def similar_groups(docs: DataFrame, threshold: float = THRESHOLD, counted: bool = True) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``row_key``, ``n_links`` and ``group``.

    Two rows are linked if the Jaccard similarity of their sets of word 5-grams
    (letter case ignored) is ``threshold`` or more; ``n_links`` counts the other
    rows linked to one. Links connect the rows of a group. Null and blank texts
    link with nothing. ``row_key`` tells rows with different ids or texts apart.
    Unless links are ``counted``, ``n_links`` is null and texts that are already
    connected aren't compared.
    """
    keyed = docs.select("doc_id", "text").withColumn("row_key", _row_key())
    signed = settled(_signed(keyed))
    classes = settled(
        signed.where("code is not null").groupBy("code")
        .agg(F.min("row_key").alias("row_key"), F.count("*").alias("copies"), F.first("size").alias("size"),
             F.first("signature").alias("signature"))
    )
    length = prefix_length(threshold, _measured(keyed, classes, threshold))
    wanted = _clusters(classes, threshold, length).join(classes.drop("signature"), "code")

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield batch.assign(shingles=[shingles(t).tobytes() for t in batch.pop("text")])

    sets = settled(
        keyed.join(wanted, "row_key").select("code", "cluster", "copies", "size", "text")
        .mapInPandas(shingle, "code binary, cluster binary, copies long, size int, shingles binary")
    )

    def compare(group: dict[str, np.ndarray], pairs: np.ndarray) -> list[tuple]:
        codes, linked = group["code"], _links([np.frombuffer(s, np.uint64) for s in group["shingles"]], threshold, counted)
        linked &= pairs if counted else ~np.eye(len(codes), dtype=bool)
        count, root = np.array([group["copies"][row].sum() for row in linked]), _roots(linked)
        return [(codes[i], int(count[i]), codes[root[i]]) for i in np.flatnonzero(count)]

    load = F.greatest(F.lit(1 / PART_ROWS), F.col("size") / PART_SHINGLES)
    verified = settled(_compared(sets, "cluster", load, compare, "code binary, links long, root binary"))
    links = verified.groupBy("code").agg(F.sum("links").alias("links"))
    components = connected_components(verified.select(F.col("code").alias("a"), F.col("root").alias("b")))
    found = (
        classes.join(links, "code", "left").join(components.withColumnRenamed("node", "code"), "code", "left")
        .select("code", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.hex(F.coalesce("component", "code")).alias("group"))
    )
    n_links = F.coalesce("n_links", F.lit(0)) if counted else F.lit(None).cast("long")
    return looked_up(signed, settled(found), "code", how="left").select(
        "doc_id", "row_key", n_links.alias("n_links"), F.coalesce("group", "row_key").alias("group")
    )


def one_of_each_group(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of similar texts, unchanged; of repeated rows one."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = similar_groups(docs, threshold, counted=False).groupBy("group").agg(F.min(order).alias("first")).select("first.row_key")
    used = ["doc_id", "text"]
    return (
        packed(docs, used).withColumn("row_key", _row_key()).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"])
        .select(*restored(docs.columns, used))
    )


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of others similar to it and the smallest id of its group (``class_id``)."""
    found = settled(similar_groups(documents(spark, folder)))
    smallest = found.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return looked_up(found, smallest, "group").select("doc_id", "class_id", "n_links")
