"""Named jobs over a warehouse folder.

Each job takes a SparkSession and the folder holding the raw tables
(`<base_dir>/<table>.parquet`) and returns a DataFrame; nothing is collected.
Jobs whose result others build on save it as a table first, which
`volscope.sources.sinks.newest_saved` finds. Jobs compose the operators of
`volscope.operators`; the clean bar table, returns and whole-history profiles
are shared building blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volscope.functions.numbers import first5, fixed4
from volscope.functions.symbols import clean_symbol
from volscope.functions.timeutil import utc_today
from volscope.operators import bands as B
from volscope.operators import bars as BR
from volscope.operators import compare as C
from volscope.operators import market as M
from volscope.operators import regimes as G
from volscope.operators import report as R
from volscope.operators import requests as Q
from volscope.operators import risk as K
from volscope.operators import ticks as T
from volscope.operators import watchlists as W
from volscope.operators.mixes import safest_mix
from volscope.operators.periods import return_blocks
from volscope.operators.returns import daily_returns as returns_of
from volscope.sources.sinks import saved
from volscope.sources.tables import read_table

DEFAULT_START = Q.DEFAULT_START


# --- shared building blocks ---------------------------------------------------


def clean(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return BR.clean_bars(read_table(spark, base_dir, "daily_bars"), as_of=as_of)


def returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily returns, read from the columns that decide the adjusted close."""
    raw = read_table(spark, base_dir, "daily_bars")
    return returns_of(BR.clean_bars(raw.select("symbol", "bar_date", "loaded_at", "close", "adj_close")))


def profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.risk_profile(returns(spark, base_dir))


def normalized_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.normalize_requests(read_table(spark, base_dir, "compare_requests"))


def whole_history_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_requests(spark, base_dir).select("request_id", "symbol_a", "symbol_b")


# --- vendor bars -----------------------------------------------------------------


def ingest_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean daily bars: newest delivery per symbol and day, saved as table
    `clean_bars`. Deliveries that fail validation are saved as `quarantine`."""
    quarantine_bad_bars(spark, base_dir)
    return saved(clean(spark, base_dir), "clean_bars")


def quarantine_bad_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw deliveries failing validation, one row per failed check; saved as
    table `quarantine`."""
    return saved(BR.quarantine(read_table(spark, base_dir, "daily_bars")), "quarantine")


def point_in_time_bars(
    spark: SparkSession, base_dir: str, as_of="2015-06-30T00:00:00+00:00"
) -> DataFrame:
    """The clean bars as known at `as_of` (an instant; naive values are UTC)."""
    return clean(spark, base_dir, as_of=as_of)


def symbol_history(
    spark: SparkSession, base_dir: str, symbols=("QAAAA", " qaaab", "NOPE")
) -> DataFrame:
    """Clean bars of the requested tickers (case and padding ignored)."""
    return BR.select_symbols(clean(spark, base_dir), list(symbols))


def bars_in_date_range(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=None
) -> DataFrame:
    """Clean bars with start <= bar_date < end (end defaults to today, UTC)."""
    return BR.date_range(clean(spark, base_dir), start, end)


def bar_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol defect counts of the raw deliveries."""
    return BR.quality_summary(read_table(spark, base_dir, "daily_bars"))


def restated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose adjusted close changed between deliveries."""
    return BR.restatements(read_table(spark, base_dir, "daily_bars"))


def ohlc_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bars with contradictory prices, one row per broken rule."""
    return BR.ohlc_violations(clean(spark, base_dir))


def bar_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market days missing inside each symbol's history."""
    return BR.gap_report(clean(spark, base_dir))


def instrument_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar history against the instrument master."""
    return BR.coverage(clean(spark, base_dir), read_table(spark, base_dir, "instruments"))


# --- returns and risk -------------------------------------------------------------


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple daily return of each clean bar against the previous one."""
    return returns(spark, base_dir)


def risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history count, mean, variance and deviation of returns."""
    return profile(spark, base_dir)


def yearly_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk profile per symbol and calendar year."""
    return K.calendar_profile(returns(spark, base_dir), "year")


def monthly_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk profile per symbol and calendar month."""
    return K.calendar_profile(returns(spark, base_dir), "month")


def rolling_volatility_21d(spark: SparkSession, base_dir: str, bars: int = 21) -> DataFrame:
    """Rolling deviation over each symbol's last 21 bars."""
    return K.rolling_volatility(returns(spark, base_dir), bars)


def ewma_volatility(spark: SparkSession, base_dir: str, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility, lambda 0.94."""
    return K.ewma_volatility(returns(spark, base_dir), lam)


def return_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns per symbol in half-percent buckets."""
    return K.return_histogram(returns(spark, base_dir))


def period_total_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """First to last usable adjusted close, per symbol."""
    return K.period_total_return(clean(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each symbol's returns."""
    return K.return_quantiles(returns(spark, base_dir))


def approx_volatility_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of deviation across symbols."""
    return K.volatility_percentiles(profile(spark, base_dir))


def volatility_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols ranked by whole-history deviation, lowest first."""
    return C.volatility_ranking(profile(spark, base_dir))


def top_volatile_symbols(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n most volatile symbols, ties at the boundary kept."""
    return C.top_volatile(profile(spark, base_dir), n)


def universe_least_volatile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The least volatile symbol(s) of all."""
    return C.least_volatile(profile(spark, base_dir))


def efficient_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols that no other one beats on both mean return and deviation."""
    return C.efficient_symbols(profile(spark, base_dir))


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's worst fall from a high to a later low, and its recovery."""
    return K.max_drawdown(clean(spark, base_dir))


def volatility_regime_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each symbol moves between volatility regimes by the quarter."""
    return G.regime_transitions(G.quarter_regimes(returns(spark, base_dir)))


def preference_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the less volatile stock of a pair stays so in the next year."""
    return G.preference_backtest(whole_history_pairs(spark, base_dir), yearly_risk_profile(spark, base_dir))


def market_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each symbol moves with the market, and how much that explains."""
    return M.market_beta(returns(spark, base_dir))


def calm_stock_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month, what the calmest fifth of symbols earned beside the others;
    saved as a table."""
    return saved(M.calm_stock_backtest(returns(spark, base_dir)), "calm_stock_backtest")


def simulated_return_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range of each symbol's return over the next 21 trading days."""
    return M.simulated_return_range(returns(spark, base_dir))


# --- bands and text ---------------------------------------------------------------


def return_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """sigma -/+ k*mean bands per symbol."""
    return B.return_bands(profile(spark, base_dir))


def sigma_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """mean -/+ k*sigma bands per symbol."""
    return B.sigma_bands(profile(spark, base_dir))


def band_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often returns fall inside each band."""
    return B.band_coverage(returns(spark, base_dir))


def profile_rounded_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation as four-decimal console text."""
    p = profile(spark, base_dir)
    return p.select(
        "symbol",
        fixed4("mean_return").alias("mean_text"),
        fixed4("stddev_return").alias("stddev_text"),
    )


def band_truncated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band ends as five-character dashboard text."""
    b = B.return_bands(profile(spark, base_dir))
    return b.select(
        "symbol", "k", first5("band_from").alias("from_text"), first5("band_to").alias("to_text")
    )


# --- verdicts ---------------------------------------------------------------------


def compare_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console-rule verdict per request on whole-history profiles."""
    return C.compare_pairs(whole_history_pairs(spark, base_dir), profile(spark, base_dir))


def pick_preferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard-rule verdict (ties to the second symbol) per request."""
    return C.compare_pairs(
        whole_history_pairs(spark, base_dir), profile(spark, base_dir), C.DASHBOARD
    )


def preferred_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands of each request's preferred symbol, both on a tie."""
    p = profile(spark, base_dir)
    v = C.compare_pairs(whole_history_pairs(spark, base_dir), p)
    return B.preferred_bands(v, B.return_bands(p))


def compare_pair_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console-rule verdict of every request over its requested period."""
    return _period_frame(spark, base_dir).select(*Q.VERDICT_COLUMNS)


def _period_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    norm = normalized_requests(spark, base_dir)
    return Q.pair_period_frame(norm, return_blocks(returns(spark, base_dir)))


def pair_verdict_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered console report lines per request."""
    return R.verdict_report(_period_frame(spark, base_dir))


def pair_chart_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six dashboard band charts per request as plotted points."""
    return R.chart_points(_period_frame(spark, base_dir))


def pair_dashboard_headline(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dashboard sentence per request (ties to the second symbol)."""
    return R.headline(_period_frame(spark, base_dir))


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and double-submission flag of each request. Those with a defect are
    saved as table `rejected_requests`."""
    checked = saved(Q.validate_requests(
        read_table(spark, base_dir, "compare_requests"),
        read_table(spark, base_dir, "instruments"),
    ), "checked_requests")
    saved(checked.where("status <> 'ok'"), "rejected_requests")
    return checked


def pair_verdict_as_requested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts from only the deliveries known when each request was made."""
    raw = read_table(spark, base_dir, "daily_bars")
    return Q.verdicts_as_requested(
        read_table(spark, base_dir, "compare_requests"), BR.normalized_deliveries(raw)
    )


def outdated_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that bars delivered since would answer differently."""
    return Q.outdated_verdicts(
        read_table(spark, base_dir, "compare_requests"),
        pair_verdict_as_requested(spark, base_dir),
        compare_pair_volatility(spark, base_dir),
    )


def one_day_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts that a single day's return decides. The blocks of returns and the
    verdicts are each needed several times, so they are written once."""
    norm, r = normalized_requests(spark, base_dir), returns(spark, base_dir)
    blocks = saved(return_blocks(r), "return_blocks")
    verdicts = saved(Q.pair_period_frame(norm, blocks), "period_verdicts")
    return Q.one_day_verdicts(norm, verdicts, r, blocks)


def aligned_pair_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts over the dates on which both symbols have a bar."""
    return Q.aligned_verdicts(read_table(spark, base_dir, "compare_requests"), clean(spark, base_dir))


def compare_two_symbols(
    spark: SparkSession,
    base_dir: str,
    first: str = "QAAAA",
    second: str = "QAAAB",
    start=DEFAULT_START,
    end=None,
) -> DataFrame:
    """Which of two tickers was less volatile from `start` up to `end`
    (exclusive, default today's UTC date): one verdict row."""
    _, _, frame = two_symbol_frame(spark, base_dir, first, second, start, end)
    return frame.select(
        "symbol_a", "symbol_b", "stddev_a", "stddev_b", "outcome", "preferred"
    )


def two_symbol_frame(spark, base_dir, first, second, start=DEFAULT_START, end=None):
    """The one-request verdict frame behind `compare_two_symbols`."""
    end_col = utc_today() if end is None else F.lit(str(end)).cast("date")
    # The id comes from the one-row range rather than a literal, so the
    # optimizer keeps the joins on request_id as equi-joins.
    req = spark.range(1).select(
        F.col("id").alias("request_id"),
        clean_symbol(F.lit(first).cast("string")).alias("symbol_a"),
        clean_symbol(F.lit(second).cast("string")).alias("symbol_b"),
        F.lit(str(start)).cast("date").alias("start_eff"),
        end_col.alias("end_eff"),
    )
    wanted = [s for s in {str(first).strip().upper(), str(second).strip().upper()}]
    r = returns_of(BR.select_symbols(clean(spark, base_dir), wanted))
    sides = Q.side_profiles(req, return_blocks(r))
    return req, sides, Q.verdict_frame(req, sides)


# --- watchlists and demand -------------------------------------------------------


def watchlist_least_volatile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each list's least volatile member(s)."""
    m = W.members(read_table(spark, base_dir, "watchlist_entries"))
    return C.least_volatile(profile(spark, base_dir), m)


def watchlist_basket_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volatility of each list held in equal parts, beside its calmest member."""
    entries, r = read_table(spark, base_dir, "watchlist_entries"), returns(spark, base_dir)
    return W.basket_volatility(entries, r, K.risk_profile(r))


def watchlist_safest_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How to split money between each list's members for the least volatility;
    saved as a table."""
    mixes = safest_mix(
        read_table(spark, base_dir, "watchlist_entries"),
        read_table(spark, base_dir, "instruments"),
        returns(spark, base_dir),
    )
    return saved(mixes, "watchlist_safest_mix")


def clean_watchlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per list and distinct cleaned ticker, saved as table `watchlist_members`."""
    return saved(W.clean_watchlists(
        read_table(spark, base_dir, "watchlist_entries"),
        read_table(spark, base_dir, "instruments"),
    ), "watchlist_members")


def watchlist_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per list: assessable members and spread of their deviations."""
    return W.watchlist_risk_summary(
        read_table(spark, base_dir, "watchlist_entries"),
        read_table(spark, base_dir, "instruments"),
        profile(spark, base_dir),
    )


def symbol_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, lists and distinct users per ticker."""
    return W.symbol_demand(
        read_table(spark, base_dir, "compare_requests"),
        read_table(spark, base_dir, "watchlist_entries"),
        read_table(spark, base_dir, "instruments"),
    )


def unresolved_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker texts per source that match no instrument."""
    return W.unresolved_symbols(
        read_table(spark, base_dir, "daily_bars"),
        read_table(spark, base_dir, "trade_ticks"),
        read_table(spark, base_dir, "compare_requests"),
        read_table(spark, base_dir, "watchlist_entries"),
        read_table(spark, base_dir, "instruments"),
    )


def sector_least_volatile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sector, the listed symbol(s) with the lowest deviation."""
    inst = read_table(spark, base_dir, "instruments").where(F.col("sector").isNotNull())
    p = profile(spark, base_dir).where(F.col("stddev_return").isNotNull())
    j = p.join(inst.select("symbol", "sector"), "symbol")
    low = j.groupBy("sector").agg(F.min("stddev_return").alias("stddev_return"))
    return j.join(low, ["sector", "stddev_return"], "left_semi").select(
        "sector", "symbol", "stddev_return", "mean_return"
    )


def sector_volatility_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sector: symbols, defined deviations and their spread."""
    inst = read_table(spark, base_dir, "instruments").select("symbol", "sector")
    p = profile(spark, base_dir).select("symbol", "stddev_return")
    s = F.col("stddev_return")
    return inst.join(p, "symbol", "left").groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count(s).alias("n_defined"),
        F.avg(s).alias("avg_stddev"),
        F.min(s).alias("min_stddev"),
        F.max(s).alias("max_stddev"),
    )


# --- trade feed -------------------------------------------------------------------


def ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.dedup_ticks(read_table(spark, base_dir, "trade_ticks"))


def dedup_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per trade from the replayed and re-sent feed."""
    return ticks(spark, base_dir)


def ticks_to_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars built from trade prints."""
    return T.daily_bars_from_ticks(ticks(spark, base_dir))


def tick_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute bars built from trade prints."""
    return T.minute_bars(ticks(spark, base_dir))


def late_tick_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late prints and worst delay per day and venue."""
    raw = read_table(spark, base_dir, "trade_ticks")
    return T.late_report(T.first_copies(raw, ["traded_at", "venue_code"]))


def intraday_realized_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute realized volatility per symbol and day."""
    return T.realized_volatility(ticks(spark, base_dir))


def tick_bar_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close from prints against the vendor close."""
    return T.reconcile(T.daily_bars_from_ticks(ticks(spark, base_dir)), clean(spark, base_dir))


def venue_volume_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each venue's share of a symbol's daily volume."""
    return T.venue_share(ticks(spark, base_dir))


def approx_venue_symbol_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct symbols per venue and day."""
    return T.venue_symbol_count(ticks(spark, base_dir))


def approx_top_traded_symbols(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most traded symbols by prints."""
    return T.top_traded(ticks(spark, base_dir), n)
