"""Approximate jobs against exact answers computed by plain aggregation."""

from __future__ import annotations

from pyspark.sql import functions as F

from volscope.plans import jobs


def test_return_quantiles_within_rank_bound(spark, sf001):
    got = {r.symbol: r for r in jobs.approx_return_quantiles(spark, sf001).collect()}
    rets = jobs.daily_returns(spark, sf001).where(F.col("daily_return").isNotNull())
    by_sym = {}
    for r in rets.select("symbol", "daily_return").collect():
        by_sym.setdefault(r.symbol, []).append(r.daily_return)
    assert set(got) == set(by_sym)
    for sym, xs in by_sym.items():
        xs.sort()
        n = len(xs)
        assert got[sym].n_returns == n
        for p, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            v = got[sym][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (sym, col)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (sym, col)


def test_top_traded_and_distinct_counts(spark, sf001):
    ticks = jobs.dedup_ticks(spark, sf001)
    exact = {r.symbol: r["count"] for r in ticks.groupBy("symbol").count().collect()}
    total = sum(exact.values())
    top = jobs.approx_top_traded_symbols(spark, sf001).collect()
    assert len(top) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    listed = {r.symbol for r in top}
    for r in top:
        assert abs(r.approx_trades - exact[r.symbol]) <= 0.001 * total
        assert exact[r.symbol] >= tenth - 0.002 * total
    for s, c in exact.items():
        if c > tenth + 0.002 * total:
            assert s in listed
    approx = jobs.approx_venue_symbol_count(spark, sf001)
    truth = ticks.groupBy(
        F.to_date("traded_at").alias("trade_date"), "venue_code"
    ).agg(F.count_distinct("symbol").alias("exact"))
    for r in approx.join(truth, ["trade_date", "venue_code"]).collect():
        assert r.approx_symbols >= 1
        assert abs(r.approx_symbols - r.exact) <= 0.05 * r.exact


def test_volatility_percentiles_rank_bound(spark, sf001):
    row = jobs.approx_volatility_percentiles(spark, sf001).collect()[0]
    xs = sorted(
        r.stddev_return for r in jobs.risk_profile(spark, sf001).collect() if r.stddev_return is not None
    )
    n = len(xs)
    assert row.n_symbols == n
    for p, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
        ranks = [i + 1 for i, x in enumerate(xs) if x == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
