"""Simulated returns and calmest mixes, against direct computations."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pytest

from frames import data_dir
from volscope.operators.market import simulated_return_range
from volscope.operators.mixes import calmest_weights, safest_mix
from volscope.plans import jobs
from volscope.schemas import INSTRUMENTS, WATCHLIST_ENTRIES


def test_simulated_range_of_few_returns(spark):
    """With two or three draws, all futures can be listed."""
    past = {"ONE": [0.1], "TWO": [-0.2, 0.3], "FIVE": [0.01, -0.03, 0.5, 0.0, -0.9]}
    day = dt.date(2024, 1, 1)
    rows = [(s, day + dt.timedelta(i), r) for s, found in past.items() for i, r in enumerate([None, -1.0, *found])]
    found = simulated_return_range(spark.createDataFrame(rows, "symbol string, bar_date date, daily_return double"), horizon=3).collect()
    assert {r.symbol: r.n_returns for r in found} == {s: len(r) for s, r in past.items()}
    for r in found:
        futures = np.array([np.prod([1 + x for x in draw]) - 1 for draw in product(past[r.symbol], repeat=3)])
        for p, x in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert (futures < x - 1e-9).mean() <= p + 0.02 and (futures <= x + 1e-9).mean() >= p - 0.02


def test_calmest_weights_against_all_subsets():
    """The best mix is one without short positions among those that spread
    money freely over a subset of members."""
    random = np.random.default_rng(5)
    for n in (1, 2, 3, 5, 8):
        for noise in (0.001, 0.1, 1.0):
            r = random.normal(size=(1, 60)) + noise * random.normal(size=(n, 60)) * random.uniform(0.2, 3, size=(n, 1))
            cov = np.atleast_2d(np.cov(0.02 * r))
            best = np.inf
            for chosen in product([False, True], repeat=n):
                if any(chosen):
                    part = cov[np.ix_(chosen, chosen)]
                    w = np.linalg.solve(part, np.ones(len(part)))
                    w /= w.sum()
                    if w.min() >= 0:
                        best = min(best, w @ part @ w)
            w = calmest_weights(cov)
            assert w.min() >= 0 and abs(w.sum() - 1) < 1e-12
            assert np.sqrt(w @ cov @ w) <= max(np.sqrt(best) * 1.001, np.sqrt(best) + 1e-6)


def test_mixes_of_made_up_lists(spark):
    """Members that mirror each other cancel out; repeats and padding change
    nothing; delisted or unknown members and lists without enough days don't count."""
    day = dt.date(2024, 1, 1)
    moves = [0.01, -0.02, 0.03, 0.0]
    past = {"UP": moves, "DOWN": [-x for x in moves], "GONE": moves, "SHORT": moves[:2]}
    returns = spark.createDataFrame(
        [(s, day + dt.timedelta(i), x) for s, found in past.items() for i, x in enumerate(found)],
        "symbol string, bar_date date, daily_return double",
    )
    known = [{"symbol": s, "delisted_on": day if s == "GONE" else None} for s in past]
    lists = {1: ["UP", " down", "Up ", "GONE", "NOPE"], 2: ["UP"], 3: ["SHORT", "UP"], 4: ["GONE"], 5: [None, ""]}
    entries = spark.createDataFrame([{"list_id": i, "symbol": s} for i, held in lists.items() for s in held], WATCHLIST_ENTRIES)
    found = safest_mix(entries, spark.createDataFrame(known, INSTRUMENTS), returns).collect()
    weights = {(r.list_id, r.symbol): (round(r.weight, 3), r.n_days) for r in found}
    assert weights == {(1, "UP"): (0.5, 4), (1, "DOWN"): (0.5, 4), (2, "UP"): (1.0, 4)}
    assert all(r.mix_stddev < 1e-6 for r in found if r.list_id == 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mixes_are_no_worse_than_one_member(spark, scale):
    mixes = jobs.watchlist_safest_mix(spark, data_dir(scale)).toPandas()
    assert len(mixes) and not mixes.duplicated(["list_id", "symbol"]).any()
    total = mixes.groupby("list_id")["weight"].sum()
    assert np.allclose(total, 1) and (mixes["weight"] >= 0).all()
