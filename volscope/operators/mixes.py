"""How to split money between the members of a watchlist for the least volatility."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volscope.operators.market import usable
from volscope.operators.watchlists import members

#: How far a mix's deviation may lie above the lowest one: a share of it, or this much.
SHARE, LEAST = 2e-4, 2e-7


def calmest_weights(cov: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that add up to 1 and minimise w'Cw.

    Each step moves weight between two members: to the one with the lowest
    slope, from one that loses most by it. For a convex function the slopes also
    bound how far the lowest value can be, which ends the search."""
    own = np.diag(cov)
    w = np.zeros(len(cov))
    w[own.argmin()] = 1.0
    slope = cov @ w
    while True:
        value, up = w @ slope, slope.argmin()
        bound = max(value - 2 * (value - slope[up]), 0.0)
        gap = np.sqrt(max(value, 0.0)) - np.sqrt(bound)
        if gap <= max(SHARE * np.sqrt(bound), LEAST):
            return w / w.sum()
        bend = np.maximum(own + own[up] - 2 * cov[up], 1e-300)
        lead = np.where(w > 0, slope - slope[up], 0.0)
        step = np.minimum(lead / bend, w)
        down = (step * (2 * lead - step * bend)).argmax()
        if step[down] <= 0:  # nothing left to gain in floating point
            return w / w.sum()
        w[up] += step[down]
        w[down] = 0.0 if step[down] == w[down] else w[down] - step[down]
        slope += step[down] * (cov[up] - cov[down])


def mix_of_list(part: pd.DataFrame) -> pd.DataFrame:
    """The calmest mix of one list's members, from their days and returns."""
    part = part.sort_values("symbol")
    common = reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), part["days"])
    if len(common) <= len(part):
        return pd.DataFrame(columns=["list_id", "symbol", "weight", "n_days", "mix_stddev"])
    r = np.stack([gains[np.searchsorted(days, common)] for days, gains in zip(part["days"], part["gains"])])
    w = calmest_weights(np.atleast_2d(np.cov(r)))
    return pd.DataFrame({
        "list_id": part["list_id"], "symbol": part["symbol"], "weight": w,
        "n_days": len(common), "mix_stddev": np.std(w @ r, ddof=1),
    })


def safest_mix(entries: DataFrame, instruments: DataFrame, returns: DataFrame) -> DataFrame:
    """Per list and listed member with returns: its weight in the mix whose
    returns deviate least, over the n_days on which all members have one.

    Lists need more such days than members, so those with as many members as one
    of them has returns are left out before anything is gathered. What remains of
    a list is at most as many members as there are trading days."""
    listed = instruments.where("delisted_on is null").select("symbol")
    days = F.array_sort(F.collect_list(F.struct(F.unix_date("bar_date").alias("day"), F.col("daily_return").alias("gain"))))
    told = usable(returns).join(listed, "symbol", "left_semi").groupBy("symbol").agg(days.alias("r"), F.count("*").alias("n"))
    held = members(entries).join(told.select("symbol", "n"), "symbol")
    fits = held.groupBy("list_id").agg(F.min("n").alias("n"), F.count("*").alias("size")).where("n > size")
    kept = held.drop("n").join(fits, "list_id", "left_semi").join(told, "symbol")
    kept = kept.select("list_id", "symbol", F.col("r.day").alias("days"), F.col("r.gain").alias("gains"))
    return kept.groupBy("list_id").applyInPandas(
        mix_of_list, "list_id long, symbol string, weight double, n_days long, mix_stddev double"
    )
