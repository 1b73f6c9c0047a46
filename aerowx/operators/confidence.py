"""How certain the late-rate gap between adverse and good weather is."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.columns import is_late

RESAMPLES = 10_000
#: Resamples drawn at a time, which bounds memory.
CHUNK = 500


def rate_gaps(days: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Late rate in adverse less that in good weather, for each row of weights of the days; NaN without rows of both.

    ``days`` has the columns good rows, good late, bad rows, bad late.
    """
    good, good_late, bad, bad_late = (weights @ days).T.astype(np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        return bad_late / bad - good_late / good


def gap_range(days: np.ndarray, low: float, high: float, seed: int = 11) -> tuple[float, float]:
    """Quantiles of the gap when every day counts a Poisson number of times."""
    draws, found = np.random.default_rng(seed), []
    for _ in range(0, RESAMPLES, CHUNK):
        found.append(rate_gaps(days, draws.poisson(1.0, (CHUNK, len(days)))))
    gaps = np.concatenate(found)
    gaps = gaps[np.isfinite(gaps)]
    if not len(gaps):
        return np.nan, np.nan
    return tuple(np.quantile(gaps, [low, high], method="inverted_cdf"))


def gap_confidence(enriched: DataFrame, key: str, level: float = 0.95) -> DataFrame:
    """Per ``key`` the late-rate gap and the range that holds it at ``level``, days being drawn as a whole.

    Flights of one day share their weather, so they are resampled together. Rows
    are first added up by day; a group of the resampling holds one row a day.
    Null where a key has no flights in good or none in adverse weather.
    """
    late, bad = is_late("ARR_DELAY"), F.col("bad_wx_flag") == 1
    daily = enriched.groupBy(key, "flight_date").agg(
        F.count_if(~bad).alias("good"), F.count_if(~bad & late).alias("good_late"),
        F.count_if(bad).alias("bad"), F.count_if(bad & late).alias("bad_late"),
    )
    tail = (1 - level) / 2

    def resample(group: pd.DataFrame) -> pd.DataFrame:
        days = group.sort_values("flight_date")[["good", "good_late", "bad", "bad_late"]].to_numpy(np.int64)
        gap = rate_gaps(days, np.ones((1, len(days)), np.int64))[0]
        low, high = gap_range(days, tail, 1 - tail) if np.isfinite(gap) else (np.nan, np.nan)
        row = [group[key].iloc[0], *(None if np.isnan(x) else float(x) for x in (gap, low, high))]
        return pd.DataFrame([row], columns=[key, "rate_gap", "gap_low", "gap_high"], dtype=object)

    return daily.groupBy(key).applyInPandas(resample, f"{key} string, rate_gap double, gap_low double, gap_high double")
