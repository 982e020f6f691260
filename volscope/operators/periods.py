"""Return statistics of any period, from summaries of blocks of days.

The calendar is cut into blocks of 1, 16, 256 and 4096 days. A block's summary
holds count, mean and summed squared deviations of the returns between its own
bars, and its first and last price. Two neighbours merge into one by adding the
return from the last price of one to the first of the other. So a period's
statistics follow from the few blocks that fill it, found by equi-joins, and no
price outside the period touches them. Symbols whose bars are equal in a period
get exactly equal statistics there, since blocks follow the calendar alone.

The same summaries exist by time of delivery: a block gets a new version with
each delivery that changes it, made from the versions of the 16 blocks below.
What was known at any moment is then found without going through all bars.

A period takes dozens of blocks, which no estimate from file sizes knows of. So
joins of periods are sort-merge joins by hint: the table of periods would
otherwise be taken for a small one and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volscope.functions.numbers import safe_ratio
from volscope.operators.returns import by_symbol

BITS = 4
LEVELS = 4
BLOCK = ["symbol", "level", "block"]


def day_number(date: Column | str) -> Column:
    """Days since the first of January of the year 1."""
    return F.unix_date(date) + 719_162


def summary(n: Column, mean: Column, m2: Column, first: Column, last: Column) -> Column:
    fields = {"n": n.cast("long"), "mean": mean.cast("double"), "m2": m2.cast("double"), "first": first, "last": last}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def merged(blocks: Column) -> Column:
    """The summary of an array of neighbours' summaries, in order of date."""
    count = F.size(blocks)
    between = F.zip_with(
        F.slice(blocks, F.lit(1), F.greatest(count - 1, F.lit(0))),
        F.slice(blocks, F.lit(2), F.greatest(count - 1, F.lit(0))),
        lambda a, b: safe_ratio(b["first"] - a["last"], a["last"]),
    )
    none, nil = F.lit(None).cast("double"), F.lit(0.0)
    single = F.transform(F.filter(between, lambda r: r.isNotNull()), lambda r: summary(F.lit(1), r, nil, none, none))

    def add(x: Column, y: Column) -> Column:
        n, gap = F.greatest(x["n"] + y["n"], F.lit(1)), y["mean"] - x["mean"]
        mean = x["mean"] + gap * y["n"] / n
        return summary(x["n"] + y["n"], mean, x["m2"] + y["m2"] + gap * gap * x["n"] * y["n"] / n, none, none)

    return F.aggregate(
        F.concat(blocks, single), summary(F.lit(0), nil, nil, none, none), add,
        lambda x: summary(x["n"], x["mean"], x["m2"], F.get(blocks, F.lit(0))["first"], F.get(blocks, count - 1)["last"]),
    )


def in_blocks(returns: DataFrame) -> DataFrame:
    """Each return once for every size of block that its day lies in, with the
    block that the bar before lies in."""
    day, before = day_number("bar_date"), day_number(F.lag("bar_date").over(by_symbol()))
    levels = F.array(*(
        F.struct(
            F.lit(k).alias("level"), F.shiftright(day, BITS * k).alias("block"),
            F.shiftright(F.col("before"), BITS * k).alias("previous"),
        )
        for k in range(LEVELS)
    ))
    return returns.withColumn("before", before).select("symbol", "bar_date", "adj_close", "daily_return", F.inline(levels))


def return_blocks(returns: DataFrame) -> DataFrame:
    """(symbol, level, block, s): the summary of every block with bars."""
    r = F.when(F.col("block") == F.col("previous"), F.col("daily_return"))
    zero, n = F.lit(0.0), F.count(r)
    return in_blocks(returns).groupBy(*BLOCK).agg(
        summary(
            n, F.coalesce(F.avg(r), zero), F.coalesce(F.var_pop(r) * n, zero),
            F.min_by("adj_close", "bar_date"), F.max_by("adj_close", "bar_date"),
        ).alias("s")
    )


def blocks_between(start: Column, end: Column) -> Column:
    """The fewest blocks that hold the days from `start` to before `end`, as an
    array of (level, block, day), day being a block's first one."""
    parts = []

    def blocks(k: int, a: Column, b: Column) -> Column:
        numbers = F.when(a < b, F.sequence(a, F.greatest(a, b - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda x: F.struct(F.lit(k).alias("level"), x.alias("block"), F.shiftleft(x, BITS * k).alias("day")))

    for k in range(LEVELS):
        a, b = F.shiftright(start + ((1 << BITS * k) - 1), BITS * k), F.shiftright(end, BITS * k)
        up, down = F.shiftright(a + ((1 << BITS) - 1), BITS), F.shiftright(b, BITS)
        if k == LEVELS - 1:
            parts.append(blocks(k, a, b))
        else:  # leave the middle to larger blocks, if one fits
            fits = up < down
            parts.append(blocks(k, a, F.when(fits, F.shiftleft(up, BITS)).otherwise(b)))
            parts.append(blocks(k, F.when(fits, F.shiftleft(down, BITS)).otherwise(b), b))
    return F.concat(*parts)


PERIOD = ["symbol", "start_eff", "end_eff"]


def with_moments(sides: DataFrame, keys: list[str], parts: DataFrame) -> DataFrame:
    """`sides` with the statistics of their periods. `parts` has the summaries
    (day, s) of the blocks in each of `keys`."""
    found = parts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("day", "s"))).alias("b"))
    found = found.select(*keys, merged(F.col("b.s")).alias("m"))
    n = F.coalesce(F.col("m.n"), F.lit(0).cast("long"))
    var = F.when(n > 1, F.col("m.m2") / F.greatest(n - 1, F.lit(1)))
    return sides.join(found.hint("merge"), keys, "left").select(
        *sides.columns,
        n.alias("n_returns"),
        F.when(n > 0, F.col("m.mean")).alias("mean_return"),
        var.alias("var_return"),
        F.sqrt(var).alias("stddev_return"),
    )


def period_profiles(sides: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count, mean and sample deviation of each side's returns inside its
    period [start_eff, end_eff), from `return_blocks`. Unknown or NULL symbols
    give n_returns 0 and NULL statistics. Sides that ask for the same symbol and
    period are answered once."""
    asked = sides.select(*PERIOD).distinct()
    wanted = asked.select(*PERIOD, F.inline(blocks_between(day_number("start_eff"), day_number("end_eff"))))
    return with_moments(sides, PERIOD, wanted.hint("merge").join(blocks, BLOCK))


def farthest_returns(sides: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct `sides` (of PERIOD and mean_return) with the day and value of the return
    in its period that is farthest from the mean, the earliest among equal ones.

    It is the lowest or highest one of a block, or the return of a block's first
    bar, which counts unless that bar is the first of the whole period."""
    r, day = F.col("daily_return"), F.col("bar_date")
    inner = F.when((F.col("block") == F.col("previous")) & r.isNotNull(), r)
    told = F.struct(r.alias("r"), day.alias("on"))
    ends = in_blocks(returns).groupBy(*BLOCK).agg(
        F.min_by(told, F.struct("bar_date")).alias("first"),
        F.min_by(told, F.when(inner.isNotNull(), F.struct(inner, day))).alias("low"),
        F.min_by(told, F.when(inner.isNotNull(), F.struct(-inner, day))).alias("high"),
    )
    wanted = sides.select("*", F.inline(blocks_between(day_number("start_eff"), day_number("end_eff"))))
    found = wanted.hint("merge").join(ends, BLOCK).groupBy(*sides.columns).agg(
        F.array_sort(F.collect_list(F.struct("day", "first", "low", "high"))).alias("b")
    )
    later = F.slice("b.first", F.lit(2), F.size("b"))
    told = found.withColumn("r", F.filter(F.concat(later, "b.low", "b.high"), lambda x: x["r"].isNotNull()))
    far = F.array_max(F.transform("r", lambda x: F.struct(
        F.abs(x["r"] - F.col("mean_return")).alias("far"), (-F.unix_date(x["on"])).alias("back"), x["on"].alias("on"), x["r"].alias("r")
    )))
    return told.withColumn("far", far).select(*sides.columns, F.col("far.on").alias("bar_date"), F.col("far.r").alias("daily_return"))


# --- as known at a moment ---------------------------------------------------------


def latest_before(asked: DataFrame, told: DataFrame, keys: list[str], value: str) -> DataFrame:
    """`asked` (keys, at, ...) with the latest `value` that `told` (keys, at,
    value) has at or before each `at`; rows without one are dropped. One sorted
    pass over both, instead of a join of every moment with every version."""
    both = told.select(*keys, "at", F.lit(0).alias("asks"), value).unionByName(
        asked.withColumn("asks", F.lit(1)), allowMissingColumns=True
    )
    order = Window.partitionBy(*keys).orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(value, F.last(value, True).over(order)).where((F.col("asks") == 1) & F.col(value).isNotNull()).drop("asks")


def block_versions(deliveries: DataFrame) -> DataFrame:
    """(symbol, level, block, at, s): the summary of every block from each
    moment `at` on at which `deliveries` (with `at`) changed it. Of those of one
    bar at one moment the latest counts, then the greatest (close, adj_close)."""
    bars = deliveries.groupBy("symbol", "bar_date", "at").agg(
        F.max(F.struct("loaded_at", "close", "adj_close"))["adj_close"].alias("px")
    )
    nil, px = F.lit(0.0), F.col("px")
    level = bars.select("symbol", day_number("bar_date").alias("block"), "at", summary(F.lit(0), nil, nil, px, px).alias("s"))
    out = level.withColumn("level", F.lit(0))
    for k in range(1, LEVELS):
        changed = level.groupBy("symbol", F.shiftright("block", BITS).alias("parent"), "at").agg(
            F.map_from_entries(F.collect_list(F.struct(F.col("block") % (1 << BITS), "s"))).alias("new")
        )
        so_far = Window.partitionBy("symbol", "parent").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        newest = [F.last(F.try_element_at("new", F.lit(i)), True).over(so_far) for i in range(1 << BITS)]
        held = changed.select("symbol", F.col("parent").alias("block"), "at", F.array_compact(F.array(*newest)).alias("held"))
        level = held.select("symbol", "block", "at", merged(F.col("held")).alias("s"))
        out = out.unionByName(level.withColumn("level", F.lit(k)))
    return out


def profiles_as_known(sides: DataFrame, deliveries: DataFrame) -> DataFrame:
    """`period_profiles` of each side (with requested_at), from the deliveries
    loaded at or before that moment alone. Sides of one symbol and period
    between two of its deliveries share one answer."""
    # Nobody asks before the first request, so all deliveries until then are one.
    first = sides.agg(F.min("requested_at")).scalar()
    deliveries = deliveries.withColumn("at", F.greatest("loaded_at", first))
    times = deliveries.select("symbol", "at", F.col("at").alias("known_at")).distinct()
    asked = sides.select("symbol", F.col("requested_at").alias("at")).where("symbol is not null").distinct()
    known = latest_before(asked, times, ["symbol"], "known_at").withColumnRenamed("at", "requested_at")
    sides = sides.join(known.hint("merge"), ["symbol", "requested_at"], "left")
    keys = [*PERIOD, "known_at"]
    wanted = sides.where("known_at is not null").select(*keys).distinct().select(
        *keys, F.col("known_at").alias("at"), F.inline(blocks_between(day_number("start_eff"), day_number("end_eff")))
    )
    return with_moments(sides, keys, latest_before(wanted, block_versions(deliveries), BLOCK, "s"))
