"""Daily simple returns of the adjusted close.

All windows here partition by symbol and order by bar_date. A symbol's clean
history is bounded by the calendar (one bar per trading day), so one task per
symbol sorts at most a few thousand rows, and the window shares its exchange
with any later aggregate keyed by symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volscope.functions.numbers import nan_to_null, safe_ratio


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("bar_date")


def adj_close_series(bars: DataFrame) -> DataFrame:
    """(symbol, bar_date, adj_close); NaN prices become NULL for callers that
    pass raw rather than clean bars."""
    return bars.select("symbol", "bar_date", nan_to_null("adj_close").alias("adj_close"))


def row_sequence(series: DataFrame) -> DataFrame:
    """Number each symbol's observations from 1 in date order."""
    return series.withColumn("row_num", F.row_number().over(by_symbol()))


def previous_close(series: DataFrame) -> DataFrame:
    """The adjusted close of the previous row of the same symbol, whatever the
    calendar gap and even when that price is NULL."""
    return series.withColumn("prev_close", F.lag("adj_close", 1).over(by_symbol()))


def daily_returns(bars: DataFrame) -> DataFrame:
    """(symbol, bar_date, row_num, adj_close, prev_close, daily_return).

    daily_return = (adj_close - prev_close) / prev_close, NULL when either price
    is NULL or the previous price is zero; so a NULL price voids its own return
    and the next. Zero and negative prices are otherwise used as they are.
    """
    s = previous_close(row_sequence(adj_close_series(bars)))
    ret = safe_ratio(F.col("adj_close") - F.col("prev_close"), F.col("prev_close"))
    return s.select(
        "symbol",
        "bar_date",
        "row_num",
        "adj_close",
        "prev_close",
        ret.alias("daily_return"),
    )
