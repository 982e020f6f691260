"""Symbols beside the whole market: how they move with it, what calm ones earn,
and what the next weeks may bring.

All operators take daily returns as `volscope.operators.returns` gives them.
Returns of -1 come from a zero price and are left out.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volscope.functions.numbers import safe_ratio

GROUPS = 5
HORIZON = 21
FUTURES = 20_000


def usable(returns: DataFrame) -> DataFrame:
    """(symbol, bar_date, daily_return) without missing returns and those of -1."""
    return returns.where("daily_return > -1").select("symbol", "bar_date", "daily_return")


def market_beta(returns: DataFrame) -> DataFrame:
    """Per symbol: the slope of its returns against the market's (beta) and the
    share of its variance that the market explains. The market's return is the
    mean over all symbols of a day; one row per trading day is broadcast."""
    r = usable(returns)
    market = r.groupBy("bar_date").agg(F.avg("daily_return").alias("market"))
    together = F.covar_samp("daily_return", "market")
    found = r.join(F.broadcast(market), "bar_date").groupBy("symbol").agg(
        F.count("*").alias("n_returns"), together.alias("both"),
        F.when(F.min("market") < F.max("market"), F.var_samp("market")).alias("of_market"),
        F.when(F.min("daily_return") < F.max("daily_return"), F.var_samp("daily_return")).alias("own"),
    )
    beta = safe_ratio(F.col("both"), F.col("of_market"))
    share = safe_ratio(beta * F.col("both"), F.col("own"))
    return found.select(
        "symbol", "n_returns", beta.alias("beta"),
        F.when(share.isNotNull(), F.least(share, F.lit(1.0))).alias("market_share"),
    )


def monthly_results(returns: DataFrame) -> DataFrame:
    """(symbol, month_start, past, gain): each symbol's gain from the last usable
    close of the previous calendar month to that of this one, and the deviation
    of all its returns before this month. Months without either are left out."""
    month = F.year("bar_date") * 12 + F.month("bar_date")
    before = Window.partitionBy("symbol").orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    r = F.when(F.col("daily_return") > -1, F.col("daily_return"))
    rows = returns.withColumn("month", month).withColumn("past", F.stddev_samp(r).over(before))
    months = rows.where("adj_close > 0").groupBy("symbol", "month").agg(
        F.trunc(F.min("bar_date"), "month").alias("month_start"),
        F.max_by("adj_close", "bar_date").alias("last"), F.first("past").alias("past"),
    )
    order = Window.partitionBy("symbol").orderBy("month")
    previous = F.when(F.lag("month").over(order) == F.col("month") - 1, F.lag("last").over(order))
    found = months.select("symbol", "month_start", "past", (F.col("last") / previous - 1).alias("gain"))
    return found.where("past is not null and gain is not null")


def calm_stock_backtest(returns: DataFrame) -> DataFrame:
    """Per month, the mean gain of symbols in five groups by their deviation so
    far, 1 being the calmest, and what steady investment in a group grew to. A
    month has one row per symbol, a group one per month."""
    month = Window.partitionBy("month_start")
    calmer, n = F.rank().over(month.orderBy("past")) - 1, F.count("*").over(month)
    grouped = monthly_results(returns).withColumn("risk_group", (1 + F.floor(GROUPS * calmer / n)).cast("int"))
    found = grouped.groupBy("month_start", "risk_group").agg(
        F.count("*").alias("n_symbols"), F.avg("gain").alias("mean_return")
    )
    so_far = Window.partitionBy("risk_group").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return found.withColumn("growth", F.product(1 + F.col("mean_return")).over(so_far))


def simulated_return_range(returns: DataFrame, horizon: int = HORIZON, futures: int = FUTURES) -> DataFrame:
    """Per symbol, the 5th, 50th and 95th percentile of its total return over the
    next `horizon` days, if each day repeats a past one at random.

    The standard error of a percentile's rank is at most 0.5 / sqrt(futures),
    0.35 percentage points by default. Draws are seeded by the symbol, and past
    returns are sorted first, so reruns agree. A symbol's history, one return per
    trading day, is what a task holds at a time."""

    def simulate(part: pd.DataFrame) -> pd.DataFrame:
        symbol = part["symbol"].iloc[0]
        growth = 1 + np.sort(part["daily_return"].to_numpy())
        draw = np.random.default_rng(zlib.crc32(symbol.encode()))
        outcome = np.ones(futures)
        for _ in range(horizon):
            outcome *= growth[draw.integers(len(growth), size=futures)]
        low, middle, high = np.quantile(outcome - 1, [0.05, 0.5, 0.95], method="inverted_cdf")
        return pd.DataFrame([(symbol, len(growth), low, middle, high)], columns=["symbol", "n_returns", "p05", "p50", "p95"])

    past = usable(returns).select("symbol", "daily_return")
    return past.groupBy("symbol").applyInPandas(simulate, "symbol string, n_returns long, p05 double, p50 double, p95 double")
