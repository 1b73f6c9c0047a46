"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams (1 to 3 characters, hashed to a fixed number of
buckets) of all labelled texts by language. The model is one matrix of log
probabilities, buckets by languages, whose size doesn't depend on the corpus;
workers get it with the function and sum the rows of each text's n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.corpus import documents

BITS = 16
BUCKETS = 1 << BITS
LONGEST = 3

#: Characters looked at together; the n-grams of a longer text are summed piece by piece.
PIECE = 1 << 18

UNKNOWN = "und"
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def char_ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text in lower case, an array at a time."""
    text = text.lower()
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE + LONGEST - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        owned = min(PIECE, len(text) - start)  # n-grams that begin in this piece
        hashed = np.full(len(codes), np.uint64(0))
        for n in range(min(LONGEST, len(codes))):
            hashed = hashed[: len(codes) - n] + (codes[n:] + np.uint64(n + 1)) * _FACTORS[n]
            yield ((hashed[:owned] * _FACTORS[0]) >> np.uint64(64 - BITS)).astype(np.intp)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    log_probability: np.ndarray  # buckets by languages
    log_prior: np.ndarray


def fit(labelled: DataFrame, smoothing: float = 0.5) -> Model:
    """Learn from all rows of ``labelled`` (``text``, ``lang``); null texts or labels teach nothing.

    The driver gets one count per language and bucket, however many rows there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                texts[lang] = texts.get(lang, 0) + 1
                for found in char_ngrams(text):
                    total += np.bincount(found, minlength=BUCKETS)
        for lang, total in totals.items():
            full = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": full, "n": total[full]})
            yield pd.DataFrame({"lang": [lang], "bucket": [-1], "n": [texts[lang]]})

    counts = (
        labelled.select("text", "lang").dropna()
        .mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    texts = np.zeros(len(languages))
    table = np.full((BUCKETS, len(languages)), smoothing)
    for place, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        texts[place] = own.loc[own["bucket"] < 0, "n"].sum()
        own = own[own["bucket"] >= 0]
        table[own["bucket"], place] += own["n"]
    if not languages:
        return Model([], table, texts)
    return Model(languages, np.log(table / table.sum(axis=0)).astype(np.float32), np.log(texts / texts.sum()))


def classifier(model: Model) -> Callable[[str], Column]:
    """A column function: text to ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.
    """

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                if not text or not model.languages or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0))
                    continue
                log = model.log_prior.copy()
                for found in char_ngrams(text):
                    log += model.log_probability[found].sum(axis=0, dtype=np.float64)
                best = int(log.argmax())
                rows.append((model.languages[best], float(1 / np.exp(log - log[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return classify


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every whole document, learned from three quarters of the labelled ones.

    The held-out quarter has ``crc32(doc_id as text) mod 4 = 2``. Documents
    without an id are neither learned from nor held out.
    """
    docs = documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), classifier(model)("text").alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")
