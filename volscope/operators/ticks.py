"""Trade feed: deduplication, bars built from prints, delays and realized
volatility.

The feed replays messages unchanged and re-sends them later under the same
tick_id. Deduplication groups by tick_id, which spreads evenly whatever the
symbol mix. Bars group by (symbol, day) or (symbol, minute) with partial
aggregation, so a symbol carrying a large share of all prints is reduced on
the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volscope.functions.numbers import nan_to_null, safe_ratio
from volscope.functions.symbols import clean_symbol
from volscope.functions.timeutil import utc_date, utc_floor

LATE_AFTER_SECONDS = 60


def first_copies(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per tick_id: received_at, `columns` and n_copies (raw copies) of
    the copy received first, ties broken on `columns` so reruns agree."""
    pick = F.min(F.struct("received_at", *columns)).alias("w")
    g = raw.groupBy("tick_id").agg(pick, F.count(F.lit(1)).alias("n_copies"))
    return g.select("tick_id", "w.*", "n_copies")


def dedup_ticks(raw: DataFrame) -> DataFrame:
    """One row per tick_id: the copy received first, with a clean ticker, NaN
    price as NULL, and the number of raw copies."""
    first = first_copies(raw, ["traded_at", "symbol", "venue_code", "price", "size", "trade_cond"])
    return first.select(
        "tick_id",
        clean_symbol("symbol").alias("symbol"),
        "venue_code",
        "traded_at",
        "received_at",
        nan_to_null("price").alias("price"),
        "size",
        "trade_cond",
        "n_copies",
    )


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicated prints with a positive price and a positive size."""
    return ticks.where((F.col("price") > 0) & (F.col("size") > 0))


def ohlcv(ticks: DataFrame, keys: list) -> DataFrame:
    """Open, high, low, close, volume and trade count over valid ticks.

    open: earliest print by traded_at (ties: smaller tick_id); close: latest
    (ties: larger tick_id).
    """
    return ticks.groupBy(*keys).agg(
        F.min_by("price", F.struct("traded_at", "tick_id")).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.struct("traded_at", "tick_id")).alias("close"),
        F.sum("size").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Daily bars per symbol and UTC trade date from deduplicated ticks."""
    v = valid_ticks(ticks).withColumn("trade_date", utc_date("traded_at"))
    return ohlcv(v, ["symbol", "trade_date"])


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bars per symbol (minute_start = traded_at truncated to the
    UTC minute) from deduplicated ticks."""
    v = valid_ticks(ticks).withColumn("minute_start", utc_floor("traded_at", 60))
    return ohlcv(v, ["symbol", "minute_start"])


def late_report(ticks: DataFrame) -> DataFrame:
    """Per UTC trade date and venue: ticks, ticks received more than a minute
    after the trade, and the largest delay in seconds."""
    delay = (F.unix_micros("received_at") - F.unix_micros("traded_at")) / F.lit(1e6)
    t = ticks.select(utc_date("traded_at").alias("trade_date"), "venue_code", delay.alias("d"))
    return t.groupBy("trade_date", "venue_code").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(F.when(F.col("d") > LATE_AFTER_SECONDS, 1)).alias("n_late"),
        F.max("d").alias("max_delay_seconds"),
    )


def realized_volatility(ticks: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Realized volatility per symbol and UTC day from five-minute log price
    changes between consecutive non-empty buckets.

    Ticks are first reduced to one price per (symbol, day, bucket) with a
    partial aggregate; the window then sorts at most one day's buckets
    (288 for five minutes) per symbol and day.
    """
    v = valid_ticks(ticks).select(
        "symbol",
        utc_date("traded_at").alias("trade_date"),
        utc_floor("traded_at", bucket_seconds).alias("bucket"),
        "traded_at",
        "tick_id",
        "price",
    )
    b = v.groupBy("symbol", "trade_date", "bucket").agg(
        F.max_by("price", F.struct("traded_at", "tick_id")).alias("px")
    )
    w = Window.partitionBy("symbol", "trade_date").orderBy("bucket")
    prev = F.lag("px").over(w)
    steps = b.select("symbol", "trade_date", F.log(F.col("px") / prev).alias("lr"))
    g = steps.groupBy("symbol", "trade_date").agg(
        F.count("lr").cast("int").alias("n_intervals"),
        F.sum(F.col("lr") * F.col("lr")).alias("ss"),
    )
    return g.select(
        "symbol",
        "trade_date",
        "n_intervals",
        F.when(F.col("n_intervals") > 0, F.sqrt("ss")).alias("realized_vol"),
    )


def reconcile(tick_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Close built from prints against the vendor close, per symbol and day
    present on both sides."""
    v = bars.select(
        "symbol",
        F.col("bar_date").alias("trade_date"),
        F.col("close").alias("vendor_close"),
        F.col("volume").alias("vendor_volume"),
    )
    t = tick_bars.select(
        "symbol",
        "trade_date",
        F.col("close").alias("tick_close"),
        F.col("volume").alias("tick_volume"),
    )
    j = t.join(v, ["symbol", "trade_date"])
    return j.select(
        "symbol",
        "trade_date",
        "tick_close",
        "vendor_close",
        (safe_ratio(F.col("tick_close"), F.col("vendor_close")) - 1).alias("rel_diff"),
        "tick_volume",
        "vendor_volume",
    )


def venue_share(ticks: DataFrame) -> DataFrame:
    """Each venue's share of a symbol's daily traded volume. The per-day total
    is a window over the already aggregated (symbol, day, venue) rows, which
    share the aggregate's partitioning on (symbol, trade_date)."""
    v = valid_ticks(ticks).withColumn("trade_date", utc_date("traded_at"))
    g = v.groupBy("symbol", "trade_date", "venue_code").agg(
        F.sum("size").cast("long").alias("volume")
    )
    total = F.sum("volume").over(Window.partitionBy("symbol", "trade_date"))
    return g.select(
        "symbol", "trade_date", "venue_code", "volume", (F.col("volume") / total).alias("share")
    )


def venue_symbol_count(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and venue: exact tick count and a HyperLogLog++ estimate of
    distinct symbols (mergeable sketch, partial aggregation)."""
    t = ticks.select(utc_date("traded_at").alias("trade_date"), "venue_code", "symbol")
    return t.groupBy("trade_date", "venue_code").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.greatest(F.approx_count_distinct("symbol", rsd), F.lit(1)).alias("approx_symbols"),
    )


def top_traded(ticks: DataFrame, n: int = 10) -> DataFrame:
    """The n most traded symbols by print count.

    Counting per symbol is a partially aggregated group-by, so a symbol with a
    large share of all prints is summed on the map side; the result has one
    row per symbol and the top n is a bounded `limit` over it.
    """
    c = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("approx_trades"))
    return c.orderBy(F.col("approx_trades").desc(), F.col("symbol")).limit(n)
