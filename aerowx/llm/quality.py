"""Quality filtering by importance resampling.

Two generative models over hashed word unigrams and bigrams, one of texts
labelled good and one of the whole corpus, give each document the mean log
ratio of their probabilities. Its importance weight is the likelihood ratio of
a passage of ``passage`` words and pairs with that mean, so that the length of a
text doesn't count. Gumbel noise on the log weights and a cut at the k-th largest
sum draw k documents without replacement, in proportion to their weights: near
the cut chance decides, far from it hardly ever. k is
the number of documents whose ratio passes the cut that best separates the
labelled good from the labelled bad. In the corpus model the near copies of a
frequent text count as one text together; otherwise a good text would become
suspect by being copied. Half of the labelled rows teach the good
model, the other half sets the cut, so unlabelled texts are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.corpus import documents, settled
from aerowx.llm.hashing import ngrams, token_hashes
from aerowx.sources.tables import read_table

BUCKETS = 1 << 16

#: Words and pairs whose likelihood ratio weighs a document.
PASSAGE = 100

#: Labelled documents that the good model and the cut are fitted on, at most.
LABELLED_ROWS = 50_000


#: A wording that more than this share of all texts have is frequent, so there are fewer than 1000 of them.
FREQUENT = 0.001

#: What a text counts in the corpus model if its wording isn't frequent. Whole numbers add up alike in any order.
FULL_WEIGHT = 1 << 16


def features(tokens: np.ndarray) -> np.ndarray:
    """Buckets of all words, punctuation runs and pairs of neighbours."""
    pairs = ngrams(tokens, 2) if len(tokens) > 1 else tokens[:0]
    return (np.concatenate([tokens, pairs]) % np.uint64(BUCKETS)).astype(np.intp)


def wording(tokens: np.ndarray) -> int | None:
    """The least hash among the runs of five tokens, which near copies mostly share; null without tokens."""
    return int(ngrams(tokens, 5).min().view(np.int64)) if len(tokens) else None


def weights_of_copies(docs: DataFrame) -> dict[int, int]:
    """What each text of a frequent wording counts, so that together they count as one text."""

    @F.pandas_udf("long")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([wording(token_hashes(text)) for text in texts], dtype="Int64")

    sizes = settled(docs.select(found("text").alias("wording")).dropna().groupBy("wording").count())
    total = sizes.agg(F.sum("count")).first()[0] or 0
    frequent = sizes.where((F.col("count") > 1) & (F.col("count") > total * FREQUENT)).collect()  # fewer than 1000 rows
    return {r["wording"]: max(1, FULL_WEIGHT // r["count"]) for r in frequent}


def label_sample(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids, always the same ones, with ``good`` and whether they ``teach`` or set the cut.

    A repeated id keeps its lowest label.
    """
    one = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0).alias("teaches")
    )


def fit(docs: DataFrame, sample: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each bucket's share in good texts to its share in all of ``docs``."""
    weights = weights_of_copies(docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        everything, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"]):
                tokens = token_hashes(text)
                found = np.bincount(features(tokens), minlength=BUCKETS)
                everything += found * weights.get(wording(tokens), FULL_WEIGHT)
                if is_good:
                    good += found
        full = np.flatnonzero(everything)
        yield pd.DataFrame({"bucket": full, "everything": everything[full], "good": good[full]})

    counts = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
        .select("text", F.coalesce(F.col("good") & F.col("teaches"), F.lit(False)).alias("good"))
        .mapInPandas(count, "bucket int, everything long, good long")
        .groupBy("bucket").agg(F.sum("everything").alias("everything"), F.sum("good").alias("good"))
        .toPandas()  # one row per bucket
    )
    counts["everything"] /= FULL_WEIGHT
    totals = np.full((2, BUCKETS), smoothing)
    totals[:, counts["bucket"]] += counts[["good", "everything"]].to_numpy().T
    good, everything = np.log(totals / totals.sum(axis=1, keepdims=True))
    return (good - everything).astype(np.float32)


def log_ratio(model: np.ndarray) -> Callable[[str], Column]:
    """A column function: the mean log ratio of a text's features; null without any."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = (features(token_hashes(text)) for text in batch)
            yield pd.Series([float(model[f].mean(dtype=np.float64)) if len(f) else None for f in found], dtype="float64")

    return score


def best_cut(scores: np.ndarray, good: np.ndarray, keeping: float = 3.0) -> float:
    """The value that best keeps the good (at or above) and rejects the others (below).

    The share of good kept weighs ``keeping`` times the share of others rejected.
    The cut lies midway between two scores, so that where good and bad are far
    apart a text a little below the lowest good one still passes.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    kept_good = 1 - (np.cumsum(good) - good) / good.sum()
    rejected = (np.cumsum(~good) - ~good) / (~good).sum()
    first = np.concatenate([[True], scores[1:] > scores[:-1]])
    place = np.argmax(np.where(first, keeping * kept_good + rejected, -1))
    return float(scores[max(place - 1, 0) : place + 1].mean())


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of the column ``key``; ``-inf`` if there are no more than k values.

    Counts the values in a thousand steps of their range and goes on inside
    the step that holds the place sought, until it holds a single value.
    """
    low, high, total = values.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k >= total:
        return -np.inf
    if k <= 0:
        return np.inf
    while low < high:
        step = F.floor((F.col("key") - low) / (high - low) * 1000)
        steps = (
            values.where(F.col("key").between(low, high)).groupBy(step.alias("step"))
            .agg(F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
            .orderBy(F.desc("step")).collect()  # at most 1001 rows
        )
        for found in steps:
            if found["n"] >= k:
                low, high = found["low"], found["high"]
                break
            k -= found["n"]
    return low


def _with_key(docs: DataFrame, model: np.ndarray, passage: int, seed: int) -> DataFrame:
    """Adds ``log_ratio`` and ``key``, the log weight with Gumbel noise fixed by the row and ``seed``."""
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = docs.withColumn("log_ratio", log_ratio(model)("text"))
    return scored.withColumn("key", passage * F.col("log_ratio") - F.log(-F.log(uniform)))


def draw(
    docs: DataFrame, labels: DataFrame, passage: int = PASSAGE, seed: int = 11, labelled_rows: int = LABELLED_ROWS
) -> tuple[DataFrame, np.ndarray, float]:
    """Scores of all documents (``doc_id``, ``log_ratio``, ``key``), the model, and the least key drawn."""
    sample = settled(label_sample(labels, labelled_rows))
    model = fit(docs, sample)
    scores = settled(_with_key(docs.select("doc_id", "text"), model, passage, seed).drop("text"))
    known = scores.join(F.broadcast(sample.where("not teaches")), "doc_id").select("log_ratio", "good").dropna().limit(2 * labelled_rows).toPandas()
    cut = best_cut(known["log_ratio"].to_numpy(), known["good"].to_numpy(bool))
    return scores, model, kth_largest(scores, scores.where(F.col("log_ratio") >= float(cut)).count())


def resample(docs: DataFrame, labels: DataFrame, passage: int = PASSAGE, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` that are drawn, unchanged.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); ids may repeat or be
    unknown. Null texts and texts without any word are never drawn. Equal rows
    are drawn together. Without both good and bad labels all others stay.
    """
    _, model, least = draw(docs, labels, passage, seed)
    kept = _with_key(docs.withColumnsRenamed({c: f"own_{c}" for c in ("log_ratio", "key") if c in docs.columns}), model, passage, seed)
    return kept.where(F.col("key") >= float(least)).drop("log_ratio", "key").withColumnsRenamed(
        {f"own_{c}": c for c in ("log_ratio", "key") if c in docs.columns}
    )


def draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn (``doc_id``), with their log ratio and noisy log weight."""
    scores, _, least = draw(documents(spark, folder), read_table(spark, folder, "labels"))
    return scores.where(F.col("key") >= float(least)).withColumnRenamed("key", "noisy_log_weight")
