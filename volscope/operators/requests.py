"""Comparison requests: "which of these two is less volatile over this period?"

Users type tickers freely and choose a period [start, end). The period rule:
each symbol's returns are computed on its bars inside the period only, so the
first bar in the period has no return. For whole-history returns r_j of bars
ordered by date this means: the period's returns are exactly the r_j whose own
bar and previous bar both lie inside the period.

How such statistics are found without going through all bars is described in
`volscope.operators.periods`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volscope.functions.symbols import clean_symbol
from volscope.functions.timeutil import utc_date
from volscope.operators.compare import with_verdict
from volscope.operators.periods import farthest_returns, period_profiles, profiles_as_known

DEFAULT_START = "2001-01-01"
REPEAT_WINDOW_SECONDS = 60


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Cleaned tickers and the effective period of each request: start NULL
    means 2001-01-01, end NULL means the UTC date the request was made."""
    return requests.select(
        "request_id",
        "user_id",
        "requested_at",
        "start_date",
        "end_date",
        clean_symbol("first_symbol").alias("symbol_a"),
        clean_symbol("second_symbol").alias("symbol_b"),
        F.coalesce(F.col("start_date"), F.lit(DEFAULT_START).cast("date")).alias(
            "start_eff"
        ),
        F.coalesce(F.col("end_date"), utc_date("requested_at")).alias("end_eff"),
    )


def validate_requests(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """Status of each request (its first defect, or 'ok') and whether it
    repeats the same user's identical request made at most 60 seconds earlier.
    """
    n = normalize_requests(requests)
    known = instruments.select("symbol").distinct()
    ka = known.select(F.col("symbol").alias("symbol_a"), F.lit(True).alias("known_a"))
    kb = known.select(F.col("symbol").alias("symbol_b"), F.lit(True).alias("known_b"))
    n = n.join(ka, "symbol_a", "left").join(kb, "symbol_b", "left")
    a, b = F.col("symbol_a"), F.col("symbol_b")
    status = (
        F.when(a.isNull() | b.isNull() | (a == "") | (b == ""), "missing_symbol")
        .when(F.col("known_a").isNull() | F.col("known_b").isNull(), "unknown_symbol")
        .when(a == b, "same_symbol")
        .when(F.col("end_eff") <= F.col("start_eff"), "empty_period")
        .otherwise("ok")
    )
    same = Window.partitionBy(
        "user_id", "symbol_a", "symbol_b", "start_date", "end_date"
    ).orderBy("requested_at", "request_id")
    prev = F.lag("requested_at").over(same)
    gap = F.unix_micros(F.col("requested_at")) - F.unix_micros(prev)
    repeat = F.coalesce(gap <= REPEAT_WINDOW_SECONDS * 1_000_000, F.lit(False))
    return n.select(
        "request_id",
        "symbol_a",
        "symbol_b",
        "start_eff",
        "end_eff",
        status.alias("status"),
        repeat.alias("is_repeat"),
    )


def request_sides(norm: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per request and side: (request_id, side, symbol, start_eff,
    end_eff, *extra). Side 1 is the first typed symbol, side 2 the second."""
    extra = extra or []
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.col("symbol_a").alias("symbol")),
        F.struct(F.lit(2).alias("side"), F.col("symbol_b").alias("symbol")),
    )
    return norm.select(
        "request_id", "start_eff", "end_eff", *extra, F.inline(sides)
    )


def side_profiles(norm: DataFrame, blocks: DataFrame) -> DataFrame:
    """Period profile of both sides of every request: request_id, side,
    symbol, n_returns, mean_return, var_return, stddev_return."""
    return period_profiles(request_sides(norm), blocks).drop("start_eff", "end_eff")


def verdict_frame(norm: DataFrame, sides: DataFrame) -> DataFrame:
    """Per request: both sides' deviations and means side by side, with the
    console-rule verdict. Columns: request_id, symbol_a, symbol_b, stddev_a,
    stddev_b, mean_a, mean_b, outcome, preferred. Both sides are pivoted in
    one aggregate."""
    one, two = F.col("side") == 1, F.col("side") == 2
    wide = sides.groupBy("request_id").agg(
        F.max(F.when(one, F.col("stddev_return"))).alias("stddev_a"),
        F.max(F.when(two, F.col("stddev_return"))).alias("stddev_b"),
        F.max(F.when(one, F.col("mean_return"))).alias("mean_a"),
        F.max(F.when(two, F.col("mean_return"))).alias("mean_b"),
    )
    base = norm.select("request_id", "symbol_a", "symbol_b")
    return with_verdict(base.join(wide, "request_id", "left"))


def pair_period_frame(norm: DataFrame, blocks: DataFrame) -> DataFrame:
    """`verdict_frame` over the period profiles of `norm`'s requests, from
    `return_blocks` of the bars."""
    return verdict_frame(norm, side_profiles(norm, blocks))


VERDICT_COLUMNS = [
    "request_id",
    "symbol_a",
    "symbol_b",
    "stddev_a",
    "stddev_b",
    "outcome",
    "preferred",
]


def verdicts_as_requested(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Verdicts reproduced from only the deliveries known when each request
    was made. `deliveries` are normalized raw rows (see
    `bars.normalized_deliveries`)."""
    norm = normalize_requests(requests)
    sides = profiles_as_known(request_sides(norm, extra=["requested_at"]), deliveries)
    return verdict_frame(norm, sides).select(*VERDICT_COLUMNS)


def outdated_verdicts(
    requests: DataFrame, then: DataFrame, now: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Requests whose answer changed between two verdict tables: another
    outcome, or a deviation that exists in one only or moved by more than
    `tolerance` times its value then. Both answers stand side by side."""
    shown = ["outcome", "stddev_a", "stddev_b"]
    sides = [t.select("request_id", *(F.col(c).alias(f"{c}_{name}") for c in shown)) for name, t in (("then", then), ("now", now))]

    def moved(c: str) -> Column:
        a, b = F.col(f"{c}_then"), F.col(f"{c}_now")
        return (a.isNull() != b.isNull()) | F.coalesce(F.abs(b - a) > tolerance * F.abs(a), F.lit(False))

    changed = (F.col("outcome_then") != F.col("outcome_now")) | moved("stddev_a") | moved("stddev_b")
    # No estimate knows how many verdicts there are: none of them is broadcast.
    both = sides[0].hint("merge").join(sides[1], "request_id").where(changed)
    return requests.select("request_id", "user_id").join(both.hint("merge"), "request_id").select(
        "request_id", "user_id", *(f"{c}_{name}" for c in shown for name in ("then", "now"))
    )


def one_day_verdicts(norm: DataFrame, verdicts: DataFrame, returns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Verdicts that hang on a single day: without its most unusual return, the
    other symbol (the loser) would have the lower deviation.

    `verdicts` is the `pair_period_frame` of `norm`, `blocks` the `return_blocks`
    of `returns`. What remains without a day are the periods before and from it,
    since a period's first bar has no return. Both are answered from blocks, so
    nothing is subtracted and no request goes through its bars."""
    first = F.col("outcome") == "first"

    def of(side: str, other: str) -> Column:
        return F.when(first, F.col(other)).otherwise(F.col(side))

    decided = norm.select("request_id", "start_eff", "end_eff").join(verdicts.where("outcome in ('first', 'second')"), "request_id")
    lost = decided.select(
        "request_id", "preferred", "start_eff", "end_eff", of("symbol_a", "symbol_b").alias("symbol"),
        of("stddev_b", "stddev_a").alias("stddev_preferred"), of("stddev_a", "stddev_b").alias("stddev_loser"),
        of("mean_a", "mean_b").alias("mean_return"),
    )
    days = farthest_returns(lost.select("symbol", "start_eff", "end_eff", "mean_return").distinct(), returns)
    day = F.col("bar_date")
    parts = F.array(
        F.struct(F.col("start_eff").alias("from"), day.alias("to")), F.struct(day.alias("from"), F.col("end_eff").alias("to"))
    )
    asked = days.select("symbol", F.col("start_eff").alias("start"), F.col("end_eff").alias("end"), F.inline(parts))
    told = period_profiles(asked.withColumnsRenamed({"from": "start_eff", "to": "end_eff"}), blocks).where("n_returns > 0")
    n = F.sum("n_returns")
    within = F.sum(F.coalesce("var_return", F.lit(0.0)) * (F.col("n_returns") - 1))
    # Two parts at most: their means lie this far apart.
    apart = F.max("mean_return") - F.min("mean_return")
    between = apart * apart * F.min("n_returns") * (n - F.min("n_returns")) / n
    rest = told.groupBy("symbol", F.col("start").alias("start_eff"), F.col("end").alias("end_eff")).agg(
        F.when(n > 1, F.sqrt((within + between) / F.greatest(n - 1, F.lit(1)))).alias("stddev_without")
    )
    keys = ["symbol", "start_eff", "end_eff"]
    found = lost.drop("mean_return").join(days.drop("mean_return"), keys).join(rest, keys)
    return found.where("stddev_without < stddev_preferred").select(
        "request_id", "preferred", F.col("symbol").alias("loser"), "bar_date", "daily_return",
        "stddev_preferred", "stddev_loser", "stddev_without",
    )


def shared_spans(norm: DataFrame, bars: DataFrame) -> DataFrame:
    """Each request with the part of its period, [start, end), in which both of its
    symbols have a history; `fewer` is the symbol with fewer bars, `more` the other.
    All are NULL or hold no day if there is no such part."""
    # The last bar is taken with its price: so this reads the same shuffle of clean
    # bars as joins that need prices.
    last = F.max(F.struct("bar_date", "adj_close"))["bar_date"]
    spans = bars.groupBy("symbol").agg(F.count("*").alias("n"), F.min("bar_date").alias("from"), F.date_add(last, 1).alias("to"))
    for side in "ab":
        norm = norm.join(spans.withColumnsRenamed({c: f"{c}_{side}" for c in spans.columns}), f"symbol_{side}", "left")
    sides = [F.struct(F.col(f"n_{side}").alias("n"), F.col(f"symbol_{side}").alias("symbol")) for side in "ab"]
    known = F.col("n_a").isNotNull() & F.col("n_b").isNotNull() & F.col("end_eff").isNotNull()
    found = {
        "fewer": F.least(*sides)["symbol"], "more": F.greatest(*sides)["symbol"],
        "start": F.greatest("start_eff", "from_a", "from_b"), "end": F.least("end_eff", "to_a", "to_b"),
    }
    return norm.select("request_id", "symbol_a", "symbol_b", *(F.when(known, c).alias(name) for name, c in found.items()))


def aligned_verdicts(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare both symbols over the dates on which both have a bar.

    Only days of both histories can be such dates, and the bars of the symbol that
    has fewer are looked up among the other's. So a request costs what its shorter
    history holds, even if the other symbol is one that very many ask for. Requests
    with the same symbols and days are computed once and joined back.
    """
    from volscope.functions.numbers import safe_ratio

    px = bars.select("symbol", "bar_date", "adj_close")
    asked = shared_spans(normalize_requests(requests), px)
    keys = ["fewer", "more", "start", "end"]
    spans = asked.select(*keys).where("start < end").distinct()
    one, two = (px.withColumnsRenamed({"symbol": name, "adj_close": p}) for name, p in (("fewer", "p1"), ("more", "p2")))
    inside = (F.col("bar_date") >= F.col("start")) & (F.col("bar_date") < F.col("end"))
    common = spans.join(one, "fewer").where(inside).join(two, ["more", "bar_date"])
    w = Window.partitionBy(*keys).orderBy("bar_date")
    p1, p2 = F.col("p1"), F.col("p2")
    l1, l2 = F.lag(p1).over(w), F.lag(p2).over(w)
    rets = common.select(
        *keys,
        safe_ratio(p1 - l1, l1).alias("r1"),
        safe_ratio(p2 - l2, l2).alias("r2"),
    )
    stats = rets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_common"),
        F.stddev_samp("r1").alias("s1"),
        F.stddev_samp("r2").alias("s2"),
    )
    in_order = F.col("symbol_a") == F.col("fewer")
    out = asked.join(stats, keys, "left").select(
        "request_id", "symbol_a", "symbol_b", "n_common",
        F.when(in_order, F.col("s1")).otherwise(F.col("s2")).alias("stddev_a"),
        F.when(in_order, F.col("s2")).otherwise(F.col("s1")).alias("stddev_b"),
    )
    out = with_verdict(out)
    return out.select(
        "request_id",
        F.coalesce("n_common", F.lit(0)).cast("long").alias("n_common"),
        "stddev_a",
        "stddev_b",
        "outcome",
    )
