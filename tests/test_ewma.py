"""Exponentially weighted volatility against the recursion written out
directly, on every symbol's returns."""

from __future__ import annotations

import math

from volscope.plans import jobs


def test_ewma_matches_recursion(spark, sf001):
    lam = 0.94
    rets = {}
    for r in jobs.daily_returns(spark, sf001).collect():
        rets.setdefault(r.symbol, []).append((r.row_num, r.bar_date, r.daily_return))
    got = {(r.symbol, r.bar_date): r.ewma_stddev for r in jobs.ewma_volatility(spark, sf001).collect()}
    assert len(got) == sum(len(v) for v in rets.values())
    for sym, rows in rets.items():
        v = None
        for _, d, x in sorted(rows):
            if x is not None:
                v = x * x if v is None else lam * v + (1 - lam) * x * x
            g = got[(sym, d)]
            if v is None:
                assert g is None or math.isnan(g)
            else:
                assert math.isclose(g, math.sqrt(v), rel_tol=1e-9)
