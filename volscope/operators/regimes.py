"""Volatility from one calendar period to the next: regimes and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volscope.operators.compare import running_rank


def quarter_regimes(returns: DataFrame) -> DataFrame:
    """(symbol, quarter, regime): whether the deviation of a symbol's returns in
    a calendar quarter is in the lowest, middle or highest third of those of all
    symbols and quarters. Quarters are numbered through; those with fewer than
    two returns have no regime."""
    quarter = F.year("bar_date") * 4 + F.quarter("bar_date")
    found = returns.groupBy("symbol", quarter.alias("quarter")).agg(F.stddev_samp("daily_return").alias("deviation"))
    found = found.where("deviation is not null")
    counts = found.groupBy("deviation").agg(F.count("*").alias("c"))
    lower = 3 * (F.col("rank") - 1)
    regime = F.when(lower < F.col("n"), "low").when(lower < 2 * F.col("n"), "medium").otherwise("high")
    ranked = running_rank(counts, "deviation", "c").select("deviation", regime.alias("regime"))
    return found.join(ranked, "deviation").select("symbol", "quarter", "regime")


def regime_transitions(regimes: DataFrame) -> DataFrame:
    """How often each symbol goes from one regime to another (or the same) in
    the next quarter, and the share of all its steps out of that regime. A
    missing quarter is never stepped over."""
    order = Window.partitionBy("symbol").orderBy("quarter")
    steps = regimes.select(
        "symbol", "quarter", F.col("regime").alias("from_regime"),
        F.lead("regime").over(order).alias("to_regime"), F.lead("quarter").over(order).alias("next"),
    ).where(F.col("next") == F.col("quarter") + 1)
    n = steps.groupBy("symbol", "from_regime", "to_regime").agg(F.count("*").alias("n_transitions"))
    out = F.sum("n_transitions").over(Window.partitionBy("symbol", "from_regime"))
    return n.withColumn("share", F.col("n_transitions") / out)


def preference_backtest(pairs: DataFrame, yearly: DataFrame) -> DataFrame:
    """Per year, how many pairs (symbol_a, symbol_b) had a less volatile stock
    (n_pairs), and for how many it was the less volatile one in the next year
    too (n_kept). Order and repeats of pairs don't matter; `yearly` has the
    deviation of each symbol and year."""
    a, b = F.col("symbol_a"), F.col("symbol_b")
    asked = pairs.where((a != "") & (b != "") & (a != b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    years = yearly.where("stddev_return is not null").select("symbol", "year", F.col("stddev_return").alias("now"))
    following = years.select("symbol", (F.col("year") - 1).alias("year"), F.col("now").alias("later"))
    both = years.join(following, ["symbol", "year"])
    sides = [both.select(F.col("symbol").alias(s), "year", F.col("now").alias(f"now_{s}"), F.col("later").alias(f"later_{s}")) for s in "ab"]
    met = asked.join(sides[0], "a").join(sides[1], ["b", "year"]).where("now_a <> now_b")
    kept = F.when(F.col("now_a") < F.col("now_b"), F.col("later_a") < F.col("later_b")).otherwise(F.col("later_b") < F.col("later_a"))
    n = met.groupBy("year").agg(F.count("*").alias("n_pairs"), F.count_if(kept).alias("n_kept"))
    return n.withColumn("hit_rate", F.col("n_kept") / F.col("n_pairs"))
