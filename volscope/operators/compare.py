"""Verdicts between symbols and least-volatile selections.

Two rules decide between a pair on standard deviation alone, exactly, with no
tolerance:

* console rule: 'first' if sa < sb, 'second' if sa > sb, 'tie' if equal;
* dashboard rule: as the console rule, but a tie goes to the second symbol.

Either rule gives 'undefined' (no preferred symbol) when a deviation is NULL:
an unknown symbol, or fewer than two returns. The mean plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONSOLE = "console"
DASHBOARD = "dashboard"


def outcome(sa: Column, sb: Column, rule: str = CONSOLE) -> Column:
    """The verdict text for two deviations."""
    undefined = sa.isNull() | sb.isNull() | F.isnan(sa) | F.isnan(sb)
    equal = F.lit("tie") if rule == CONSOLE else F.lit("second")
    return (
        F.when(undefined, F.lit("undefined"))
        .when(sa < sb, F.lit("first"))
        .when(sa > sb, F.lit("second"))
        .otherwise(equal)
    )


def preferred(result: Column, a: Column, b: Column) -> Column:
    """symbol_a on 'first', symbol_b on 'second', NULL otherwise."""
    return F.when(result == "first", a).when(result == "second", b)


def with_verdict(df: DataFrame, rule: str = CONSOLE) -> DataFrame:
    """Add outcome and preferred to a frame with symbol_a/b and stddev_a/b."""
    o = outcome(F.col("stddev_a"), F.col("stddev_b"), rule)
    return df.withColumn("outcome", o).withColumn(
        "preferred", preferred(F.col("outcome"), F.col("symbol_a"), F.col("symbol_b"))
    )


def attach_stddev(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Look up each side's whole-history deviation (NULL when absent).

    `profile` has one row per symbol; the two lookups are left joins that
    adaptive execution turns into broadcasts while the profile is small and
    into shuffled joins when it is not.
    """
    p = profile.select("symbol", "stddev_return")
    pa = p.select(F.col("symbol").alias("symbol_a"), F.col("stddev_return").alias("stddev_a"))
    pb = p.select(F.col("symbol").alias("symbol_b"), F.col("stddev_return").alias("stddev_b"))
    return pairs.join(pa, "symbol_a", "left").join(pb, "symbol_b", "left")


def compare_pairs(pairs: DataFrame, profile: DataFrame, rule: str = CONSOLE) -> DataFrame:
    """Verdict for each pair on whole-history profiles. `pairs` carries a key
    column (request_id or pair_id) and symbol_a, symbol_b."""
    keys = [c for c in pairs.columns if c not in ("symbol_a", "symbol_b")]
    out = with_verdict(attach_stddev(pairs, profile), rule)
    return out.select(
        *keys, "symbol_a", "symbol_b", "stddev_a", "stddev_b", "outcome", "preferred"
    )


def least_volatile(profile: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Lowest non-NULL stddev_return, all exact ties kept.

    Without `members`: over all symbols, by joining to the one-row minimum
    (a broadcast of one row). With `members` (list_id, symbol): per list, by a
    per-list minimum joined back, so no list is sorted.
    """
    p = profile.where(F.col("stddev_return").isNotNull() & ~F.isnan("stddev_return"))
    cols = ["symbol", "n_returns", "mean_return", "stddev_return"]
    if members is None:
        low = p.agg(F.min("stddev_return").alias("stddev_return"))
        return p.join(F.broadcast(low), "stddev_return", "left_semi").select(*cols)
    m = members.select("list_id", "symbol").distinct().join(p, "symbol")
    low = m.groupBy("list_id").agg(F.min("stddev_return").alias("stddev_return"))
    return m.join(low, ["list_id", "stddev_return"], "left_semi").select("list_id", *cols)


def with_ranges(rows: DataFrame, value: str, partitions: int = 64) -> DataFrame:
    """`rows` with _pid, the range that `value` falls in; ranges are cut at
    approximate quantiles and ascend."""
    cuts = rows.approxQuantile(value, [i / partitions for i in range(1, partitions)], 0.001)
    above = [F.when(F.col(value) > c, 1).otherwise(0) for c in sorted(set(cuts))]
    return rows.withColumn("_pid", sum(above, F.lit(0)))


def efficient_symbols(profile: DataFrame) -> DataFrame:
    """Symbols that no other one beats: none has at least their mean return and
    at most their deviation, and is better in one of the two. Symbols equal in
    both stand or fall together.

    Going up in deviation, a symbol stays if its mean is above all before it.
    Only the best mean of each deviation matters, the running maximum is taken
    within ranges of the deviation, and each range starts from the best mean of
    those below it. So no symbols are compared in pairs or sorted in one task.
    """
    sd, mean = F.col("stddev_return"), F.col("mean_return")
    p = profile.where(sd.isNotNull() & mean.isNotNull()).select("symbol", "mean_return", "stddev_return")
    best = with_ranges(p.groupBy("stddev_return").agg(F.max("mean_return").alias("mean_return")), "stddev_return")
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    start = best.groupBy("_pid").agg(F.max("mean_return").alias("top")).select("_pid", F.max("top").over(earlier).alias("start"))
    within = Window.partitionBy("_pid").orderBy("stddev_return").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.col("start"), F.max("mean_return").over(within))
    front = best.join(F.broadcast(start), "_pid").withColumn("before", before)
    front = front.where(F.col("before").isNull() | (mean > F.col("before"))).select("stddev_return", "mean_return")
    return p.join(front, ["stddev_return", "mean_return"], "left_semi").select("symbol", "mean_return", "stddev_return")


def running_rank(counts: DataFrame, value: str, count: str, partitions: int = 64) -> DataFrame:
    """1 + the total `count` of rows with a strictly lower `value`, for each
    distinct value, plus the grand total `n`.

    Distributed: the values are cut into ranges at approximate quantiles, each
    range computes its running sum, and its offset comes from the totals of
    the ranges below (one small row per range). The cuts are found first, so
    every use of a range agrees on what is in it. No step sorts all values in
    one task.
    """
    parted = with_ranges(counts, value, partitions)
    totals = parted.groupBy("_pid").agg(F.sum(count).alias("_tot"))
    # One row per partition: ordering the partition totals is bounded.
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_tot").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
        F.sum("_tot").over(Window.partitionBy()).alias("n"),
    )
    within = Window.partitionBy("_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = parted.join(F.broadcast(offsets), "_pid").select(
        value,
        (F.col("_off") + F.coalesce(F.sum(count).over(within), F.lit(0)) + 1)
        .cast("long")
        .alias("rank"),
        "n",
    )
    return ranked


def volatility_ranking(profile: DataFrame) -> DataFrame:
    """Rank symbols by stddev_return, lowest first: exact ties share a rank
    and leave gaps; pct_rank = (rank - 1) / (n - 1), 0 when n is 1.

    The rank is 1 + the number of symbols with a strictly lower deviation,
    computed as a distributed running sum over per-value counts.
    """
    p = profile.where(F.col("stddev_return").isNotNull() & ~F.isnan("stddev_return"))
    counts = p.groupBy("stddev_return").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_rank(counts, "stddev_return", "c").withColumnRenamed("rank", "vol_rank")
    pct = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(
        (F.col("vol_rank") - 1) / (F.col("n") - 1)
    )
    return p.join(ranked, "stddev_return").select(
        "symbol", "stddev_return", "vol_rank", pct.alias("pct_rank")
    )


def top_volatile(profile: DataFrame, n: int = 20) -> DataFrame:
    """Symbols whose stddev_return is at least the n-th highest, ties at the
    boundary kept; desc_rank = 1 + the number of strictly higher values.

    Only the n highest distinct values can qualify, so a top-n over distinct
    values (a bounded `limit`) feeds a broadcast semi-join.
    """
    p = profile.where(F.col("stddev_return").isNotNull() & ~F.isnan("stddev_return"))
    counts = p.groupBy("stddev_return").agg(F.count(F.lit(1)).alias("c"))
    top = counts.orderBy(F.col("stddev_return").desc()).limit(n)
    w = Window.orderBy(F.col("stddev_return").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = top.select(
        "stddev_return",
        "c",
        (F.coalesce(F.sum("c").over(w), F.lit(0)) + 1).cast("long").alias("desc_rank"),
    ).where(F.col("desc_rank") <= n)
    return p.join(F.broadcast(ranked), "stddev_return").select(
        "symbol", "stddev_return", "desc_rank"
    )
