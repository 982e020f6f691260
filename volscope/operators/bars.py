"""Vendor bar deliveries: the clean bar table and its quality checks.

The vendor re-delivers bars: exact repeats, single-bar corrections and full
history reloads with rescaled adjusted closes. The newest delivery of a
(symbol, bar_date) is the truth. Deduplication groups by (symbol, bar_date),
not by symbol, so a symbol with a huge delivery history still spreads over
many tasks, and the partial aggregation collapses repeats before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volscope.functions.numbers import nan_to_null, safe_ratio
from volscope.functions.symbols import clean_symbol
from volscope.functions.timeutil import utc_date

BAR_COLUMNS = [
    "symbol",
    "bar_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "loaded_at",
]


#: Columns that don't decide which delivery of a bar is the newest.
OPTIONAL = ("open", "high", "low", "volume")


def as_instant(value: dt.datetime | dt.date | str | Column) -> Column:
    """A point in time as a timestamp column. Naive values are taken as UTC,
    whatever the session time zone."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def normalized_deliveries(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw deliveries with clean ticker text and NaN adjusted closes as NULL;
    rows with a blank ticker or no date are dropped. `keep` names extra
    columns to carry along. Prices and volumes that `raw` lacks are left out."""
    rest = [c for c in OPTIONAL if c in raw.columns]
    return raw.select(
        *keep,
        clean_symbol("symbol").alias("symbol"),
        "bar_date",
        "close",
        nan_to_null("adj_close").alias("adj_close"),
        *rest,
        "loaded_at",
    ).where((F.col("symbol") != "") & F.col("bar_date").isNotNull())


def latest_delivery(deliveries: DataFrame) -> DataFrame:
    """One row per (symbol, bar_date): the newest delivery.

    Order: latest loaded_at, then greatest close, then greatest adj_close
    (NULL lowest); remaining columns only make the pick deterministic, so a
    caller that needs adjusted closes alone can leave them out.
    """
    rest = [c for c in OPTIONAL if c in deliveries.columns]
    pick = F.max(F.struct("loaded_at", "close", "adj_close", *rest)).alias("w")
    prices = [c for c in ("open", "high", "low") if c in rest]
    volume = ["volume"] if "volume" in rest else []
    out = [*prices, "close", "adj_close", *volume, "loaded_at"]
    return deliveries.groupBy("symbol", "bar_date").agg(pick).select(
        "symbol", "bar_date", *[f"w.{c}" for c in out]
    )


def clean_bars(raw: DataFrame, as_of=None) -> DataFrame:
    """The clean daily bar table from every vendor delivery.

    With `as_of`, only deliveries loaded at or before that instant count, which
    rebuilds the table as it was known then.
    """
    deliveries = normalized_deliveries(raw)
    if as_of is not None:
        deliveries = deliveries.where(F.col("loaded_at") <= as_of_instant(as_of))
    return latest_delivery(deliveries)


def as_of_instant(as_of) -> Column:
    return as_instant(as_of)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw deliveries failing validation, one row per row and failed check.

    Checks: missing_price (adj_close NULL or NaN), nonpositive_price
    (adj_close a number <= 0), inverted_range (high < low, both present),
    blank_symbol (empty once trimmed). Flagged rows stay in the clean bars;
    this is a side output for the data team. No shuffle: a filter and explode.
    """
    adj = F.col("adj_close")
    sym = clean_symbol("symbol")
    reasons = F.array(
        F.when(adj.isNull() | F.isnan(adj), F.lit("missing_price")),
        F.when(~F.isnan(adj) & (adj <= 0), F.lit("nonpositive_price")),
        F.when(
            F.col("high").isNotNull()
            & F.col("low").isNotNull()
            & (F.col("high") < F.col("low")),
            F.lit("inverted_range"),
        ),
        F.when(sym == "", F.lit("blank_symbol")),
    )
    failed = F.filter(reasons, lambda r: r.isNotNull())
    return raw.select(
        F.explode(failed).alias("reason"),
        sym.alias("symbol"),
        F.col("symbol").alias("raw_symbol"),
        "bar_date",
        "loaded_at",
        "adj_close",
    )


def quality_summary(raw: DataFrame) -> DataFrame:
    """Per symbol, defect counts of its raw deliveries.

    First collapses identical raw rows (raw ticker text included) with their
    multiplicity, then aggregates per clean symbol; both steps aggregate
    partially before shuffling.
    """
    whole = raw.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
    adj, hi, lo = F.col("adj_close"), F.col("high"), F.col("low")
    cnt = F.col("cnt")
    late = F.datediff(utc_date("loaded_at"), F.col("bar_date")) > 1
    per_row = whole.select(
        clean_symbol("symbol").alias("symbol"),
        "bar_date",
        cnt,
        F.when(adj.isNull() | F.isnan(adj), cnt).otherwise(0).alias("c_missing"),
        F.when(hi < lo, cnt).otherwise(0).alias("c_inverted"),
        F.when(late, cnt).otherwise(0).alias("c_late"),
    ).where(F.col("symbol") != "")
    per_bar = per_row.groupBy("symbol", "bar_date").agg(
        F.sum("cnt").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("c_missing").alias("c_missing"),
        F.sum("c_inverted").alias("c_inverted"),
        F.sum("c_late").alias("c_late"),
    )
    return per_bar.groupBy("symbol").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.col("bar_date")).alias("n_bars"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("n_repeated"),
        (F.sum(F.when(F.col("bar_date").isNotNull(), F.col("distinct_rows") - 1)))
        .cast("long")
        .alias("n_superseded"),
        F.sum("c_missing").cast("long").alias("n_missing_price"),
        F.sum("c_inverted").cast("long").alias("n_inverted"),
        F.sum("c_late").cast("long").alias("n_late"),
    ).fillna(0, subset=["n_superseded"])


def restatements(raw: DataFrame) -> DataFrame:
    """Bars whose adjusted close changed between deliveries.

    first/last: adj_close of the earliest/latest delivery carrying one, ties
    at equal loaded_at going to the greater close, then greater adj_close.
    """
    d = normalized_deliveries(raw)
    adj, close = F.col("adj_close"), F.col("close")
    has = adj.isNotNull()
    first_key = F.when(has, F.struct(F.col("loaded_at"), -close, -adj))
    last_key = F.when(has, F.struct(F.col("loaded_at"), close, adj))
    g = d.groupBy("symbol", "bar_date").agg(
        F.min_by(adj, first_key).alias("first_adj_close"),
        F.max_by(adj, last_key).alias("last_adj_close"),
        F.count_distinct("loaded_at").alias("n_versions"),
        F.min(adj).alias("least"),
        F.max(adj).alias("most"),
    )
    return g.where(F.col("least") < F.col("most")).select(
        "symbol",
        "bar_date",
        "first_adj_close",
        "last_adj_close",
        "n_versions",
        (safe_ratio(F.col("last_adj_close"), F.col("first_adj_close")) - 1).alias(
            "change"
        ),
    )


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Clean bars whose prices contradict each other, one row per broken rule.
    A rule is checked only when all prices it names are present."""
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    a, v = F.col("adj_close"), F.col("volume")
    rules = F.array(
        F.when(h < l, F.lit("high_below_low")),
        F.when((o < l) | (o > h), F.lit("open_outside_range")),
        F.when((c < l) | (c > h), F.lit("close_outside_range")),
        F.when(c <= 0, F.lit("nonpositive_close")),
        F.when(a <= 0, F.lit("nonpositive_adj_close")),
        F.when(v < 0, F.lit("negative_volume")),
    )
    broken = F.filter(rules, lambda r: r.isNotNull())
    return bars.select("symbol", "bar_date", F.explode(broken).alias("violation"))


def market_days(bars: DataFrame) -> DataFrame:
    """Every bar_date on which any symbol has a bar, numbered in order.

    The table is bounded by the calendar (at most 366 rows a year whatever the
    data volume), so numbering it in one partition and broadcasting it is safe.
    """
    from pyspark.sql import Window

    days = bars.select("bar_date").distinct()
    return days.select(
        "bar_date", F.row_number().over(Window.orderBy("bar_date")).alias("day_idx")
    )


def gap_report(bars: DataFrame) -> DataFrame:
    """Market days missing strictly inside each symbol's history, with the
    length of the run of missing days they belong to."""
    from pyspark.sql import Window

    days = F.broadcast(market_days(bars))
    idx = bars.select("symbol", "bar_date").join(days, "bar_date")
    w = Window.partitionBy("symbol").orderBy("day_idx")
    runs = idx.select(
        "symbol",
        F.lag("day_idx").over(w).alias("prev_idx"),
        "day_idx",
    ).where(F.col("day_idx") - F.col("prev_idx") > 1)
    missing = runs.select(
        "symbol",
        (F.col("day_idx") - F.col("prev_idx") - 1).cast("int").alias("gap_len"),
        F.explode(
            F.sequence(F.col("prev_idx") + 1, F.col("day_idx") - 1)
        ).alias("day_idx"),
    )
    return missing.join(days, "day_idx").select(
        "symbol", F.col("bar_date").alias("missing_date"), "gap_len"
    )


def coverage(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bar history against the instrument master, one row per symbol known to
    either side."""
    master = instruments.select("symbol", "listed_on", "delisted_on")
    d = F.col("bar_date")
    per_symbol = (
        bars.select("symbol", "bar_date")
        .join(master, "symbol", "left")
        .groupBy("symbol")
        .agg(
            F.min(d).alias("first_bar"),
            F.max(d).alias("last_bar"),
            F.count(d).alias("n_bars"),
            F.count(F.when(d < F.col("listed_on"), 1)).alias("n_before_listing"),
            F.count(F.when(d >= F.col("delisted_on"), 1)).alias("n_after_delisting"),
        )
    )
    flagged = master.select("symbol", F.lit(True).alias("in_master"))
    out = per_symbol.join(flagged, "symbol", "full")
    return out.select(
        "symbol",
        F.coalesce("in_master", F.lit(False)).alias("in_master"),
        "first_bar",
        "last_bar",
        F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"),
        F.when(F.col("in_master").isNull(), F.lit(0))
        .otherwise(F.coalesce("n_before_listing", F.lit(0)))
        .cast("long")
        .alias("n_before_listing"),
        F.when(F.col("in_master").isNull(), F.lit(0))
        .otherwise(F.coalesce("n_after_delisting", F.lit(0)))
        .cast("long")
        .alias("n_after_delisting"),
    )


def select_symbols(bars: DataFrame, symbols) -> DataFrame:
    """Bars of the requested tickers. `symbols` is a list of ticker texts
    (cleaned, repeats ignored) or a DataFrame with a `symbol` column."""
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(clean_symbol("symbol").alias("symbol")).distinct()
        return bars.join(wanted, "symbol", "left_semi")
    wanted = sorted({str(s).strip().upper() for s in symbols if s is not None})
    return bars.where(F.col("symbol").isin(wanted))


def date_range(bars: DataFrame, start="2001-01-01", end=None) -> DataFrame:
    """Bars with start <= bar_date < end; `end` defaults to today's UTC date."""
    from volscope.functions.timeutil import utc_today

    lo = F.lit(start).cast("date") if not isinstance(start, Column) else start
    if end is None:
        hi = utc_today()
    elif isinstance(end, Column):
        hi = end
    else:
        hi = F.lit(str(end)).cast("date")
    return bars.where((F.col("bar_date") >= lo) & (F.col("bar_date") < hi))
