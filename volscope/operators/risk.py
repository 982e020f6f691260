"""Risk statistics over daily returns: whole-history, calendar-period,
rolling and exponentially weighted volatility, distributions and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, StringType, DateType

from volscope.functions.moments import moment_aggs
from volscope.operators.returns import by_symbol


def risk_profile(returns: DataFrame) -> DataFrame:
    """Count, mean, sample variance and sample deviation of each symbol's
    returns: one aggregate, partially computed before the shuffle."""
    return returns.groupBy("symbol").agg(*moment_aggs("daily_return"))


def calendar_profile(returns: DataFrame, unit: str) -> DataFrame:
    """Risk profile per symbol and calendar year (`unit='year'`) or month
    (`unit='month'`). Returns come from the whole history, so a period's first
    return compares with the previous period's last bar."""
    if unit == "year":
        key = F.year("bar_date").alias("year")
    elif unit == "month":
        key = F.trunc("bar_date", "month").alias("month_start")
    else:
        raise ValueError("unit must be 'year' or 'month'")
    return returns.groupBy("symbol", key).agg(*moment_aggs("daily_return"))


def rolling_volatility(returns: DataFrame, bars: int = 21) -> DataFrame:
    """Sample deviation of the non-NULL returns among this row and the
    previous `bars - 1` rows of the symbol, by row order."""
    w = Window.partitionBy("symbol").orderBy("row_num").rowsBetween(-(bars - 1), 0)
    r = F.col("daily_return")
    n = F.count(r).over(w)
    return returns.select(
        "symbol",
        "bar_date",
        n.cast("int").alias("n_window"),
        F.when(n >= 2, F.stddev_samp(r).over(w)).alias("rolling_stddev"),
    )


EWMA_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("bar_date", DateType()),
        StructField("ewma_stddev", DoubleType()),
    ]
)


def ewma_volatility(returns: DataFrame, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility, updated bar by bar.

    v starts at the first return squared; each later non-NULL return r gives
    v = lam * v + (1 - lam) * r^2; a NULL return leaves v unchanged. The
    recursion runs per symbol in a grouped pandas function: a symbol's clean
    history is bounded by the calendar, so each group is small, and Spark
    shuffles and schedules the groups.
    """

    def per_symbol(pdf):
        import numpy as np

        pdf = pdf.sort_values("row_num")
        r = pdf["daily_return"].astype("float64")
        # adjust=False is the recursion above; ignore_na carries v over NULLs.
        v = (r * r).ewm(alpha=1.0 - lam, adjust=False, ignore_na=True).mean()
        pdf = pdf.assign(ewma_stddev=np.sqrt(v.to_numpy()))
        return pdf[["symbol", "bar_date", "ewma_stddev"]]

    cols = returns.select("symbol", "bar_date", "row_num", "daily_return")
    return cols.groupBy("symbol").applyInPandas(per_symbol, EWMA_SCHEMA)


def return_histogram(returns: DataFrame, width: float = 0.005) -> DataFrame:
    """Count of returns per symbol in buckets `width` wide; a return on an
    edge belongs to the bucket above."""
    r = F.col("daily_return")
    bucket = F.floor(r / F.lit(width)).cast("long")
    return (
        returns.where(r.isNotNull())
        .groupBy("symbol", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "symbol",
            "bucket",
            (F.col("bucket") * F.lit(width)).alias("lower_edge"),
            "n",
        )
    )


def period_total_return(bars: DataFrame) -> DataFrame:
    """Total return from the first to the last usable (positive, non-NULL)
    adjusted close; 0 for a single usable bar."""
    a = F.col("adj_close")
    usable = bars.where(a.isNotNull() & (a > 0))
    g = usable.groupBy("symbol").agg(
        F.min_by(a, F.col("bar_date")).alias("first_px"),
        F.max_by(a, F.col("bar_date")).alias("last_px"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    )
    return g.select(
        "symbol",
        "first_date",
        "last_date",
        (F.col("last_px") / F.col("first_px") - 1).alias("total_return"),
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Each symbol's greatest fall from one usable (positive, non-NULL) adjusted
    close to a later one: max_drawdown (0 without any), peak_date, trough_date
    and recovered_on, the first later day at the peak's price or above. Of equal
    falls the earliest trough counts, then the earliest peak."""
    px, day = F.col("adj_close"), F.col("bar_date")
    usable = bars.where(px > 0).select("symbol", "bar_date", "adj_close")
    earlier = by_symbol().rowsBetween(Window.unboundedPreceding, -1)
    top = F.max(F.struct("adj_close", (-F.unix_date(day)).alias("back"))).over(earlier)
    falls = usable.withColumn("top", top).withColumn("fall", 1 - px / F.col("top.adj_close"))
    # The greatest fall, and among equal ones the greatest (that is, earliest) days counted back.
    order = F.struct("fall", (-F.unix_date(day)).alias("back"), F.col("top.back").alias("peak_back"), F.col("top.adj_close").alias("peak"))
    worst = falls.groupBy("symbol").agg(F.max(F.when(F.col("fall") > 0, order)).alias("w"))

    def date(back: str):
        return F.date_from_unix_date(-F.col(back))

    worst = worst.select(
        "symbol", F.coalesce("w.fall", F.lit(0.0)).alias("max_drawdown"),
        date("w.peak_back").alias("peak_date"), date("w.back").alias("trough_date"), F.col("w.peak").alias("peak"),
    )
    good = (day > F.col("trough_date")) & (px >= F.col("peak"))
    return usable.join(worst, "symbol").groupBy("symbol", "max_drawdown", "peak_date", "trough_date").agg(
        F.min(F.when(good, day)).alias("recovered_on")
    )


def return_quantiles(
    returns: DataFrame, probs=(0.05, 0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of each symbol's returns (Greenwald-Khanna
    sketch, mergeable, so partial aggregation applies) with the exact count."""
    r = F.col("daily_return")
    q = F.percentile_approx(r, list(probs), accuracy)
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    g = returns.where(r.isNotNull()).groupBy("symbol").agg(
        F.count(r).alias("n_returns"), q.alias("qs")
    )
    return g.select(
        "symbol",
        "n_returns",
        *[F.col("qs")[i].alias(n) for i, n in enumerate(names)],
    )


def volatility_percentiles(
    profile: DataFrame, probs=(0.1, 0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of stddev_return across symbols, one row."""
    s = F.col("stddev_return")
    q = F.percentile_approx(s, list(probs), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    g = profile.where(s.isNotNull()).agg(F.count(s).alias("n_symbols"), q.alias("qs"))
    return g.select(
        "n_symbols", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)]
    )


__all__ = [
    "by_symbol",
    "risk_profile",
    "calendar_profile",
    "rolling_volatility",
    "ewma_volatility",
    "return_histogram",
    "period_total_return",
    "max_drawdown",
    "return_quantiles",
    "volatility_percentiles",
]
