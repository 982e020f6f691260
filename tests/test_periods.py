"""Period verdicts (from summaries of blocks of days) against a brute-force
computation that filters each symbol's bars to the period and recomputes the
returns from scratch. The requests are made up for the test and cover
periods before, inside, across and after the data, empty and inverted
periods, a symbol against itself, unknown, blank and NULL tickers."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics

from volscope.operators.bars import clean_bars, normalized_deliveries
from volscope.operators.periods import farthest_returns, return_blocks
from volscope.operators.requests import aligned_verdicts, normalize_requests, outdated_verdicts, pair_period_frame, shared_spans, verdicts_as_requested
from volscope.operators.returns import daily_returns
from volscope.schemas import COMPARE_REQUESTS, DAILY_BARS


def make_bars(spark):
    rnd = random.Random(5)
    rows, truth = [], {}
    start = dt.date(2020, 1, 1)
    for sym in ("AAA", "BBB", "CCC"):
        d, px, hist = start, 100.0, []
        for _ in range(120):
            d += dt.timedelta(days=rnd.choice([1, 1, 1, 3]))
            px = px * (1 + rnd.gauss(0, 0.02))
            p = None if rnd.random() < 0.03 else round(px, 4)
            hist.append((d, p))
            rows.append((sym, d, 1.0, 1.0, 1.0, 1.0, p, 10, dt.datetime(2021, 1, 1)))
        truth[sym] = hist
    # A flat symbol and one with a single bar.
    for i in range(6):
        rows.append(("FLAT", start + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 5.0, 1, dt.datetime(2021, 1, 1)))
    rows.append(("SOLO", start, 1.0, 1.0, 1.0, 1.0, 5.0, 1, dt.datetime(2021, 1, 1)))
    truth["FLAT"] = [(start + dt.timedelta(days=i), 5.0) for i in range(6)]
    truth["SOLO"] = [(start, 5.0)]
    return spark.createDataFrame(rows, DAILY_BARS).repartition(4), truth


def brute(truth, sym, s, e):
    if sym not in truth:
        return None
    px = [p for d, p in truth[sym] if s <= d < e]
    rets = []
    for prev, cur in zip(px, px[1:]):
        if prev is None or cur is None or prev == 0:
            continue
        rets.append((cur - prev) / prev)
    return statistics.stdev(rets) if len(rets) >= 2 else None


def test_period_verdicts_match_brute_force(spark):
    bars, truth = make_bars(spark)
    d = dt.date
    periods = [
        (d(2001, 1, 1), d(2030, 1, 1)), (d(2019, 1, 1), d(2020, 3, 1)),
        (d(2020, 2, 10), d(2020, 4, 1)), (d(2020, 3, 5), d(2020, 3, 9)),
        (d(2020, 5, 1), d(2020, 4, 1)), (d(2021, 6, 1), d(2022, 1, 1)),
        (d(2020, 1, 2), d(2020, 1, 5)),
    ]
    names = ["AAA", "BBB", "CCC", "FLAT", "SOLO", " aaa ", "NOPE", "", None]
    rows, rid = [], 0
    for s, e in periods:
        for a in names[:-1]:
            for b in names:
                rows.append((rid, dt.datetime(2021, 7, 1), 1, a, b, s, e))
                rid += 1
    req = spark.createDataFrame(rows, COMPARE_REQUESTS)
    out = pair_period_frame(normalize_requests(req), return_blocks(daily_returns(bars))).collect()
    assert len(out) == len(rows)
    for r in out:
        _, _, _, a, b, s, e = rows[r.request_id]
        na = None if a is None else a.strip().upper()
        nb = None if b is None else b.strip().upper()
        for got, sym in ((r.stddev_a, na), (r.stddev_b, nb)):
            want = brute(truth, sym, s, e)
            if want is None:
                assert got is None, (r, sym)
            else:
                assert got is not None and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12), (r, sym, want)
        if na == nb and r.stddev_a is not None:
            assert r.outcome == "tie"
        if r.stddev_a is None or r.stddev_b is None:
            assert r.outcome == "undefined" and r.preferred is None


def test_quiet_stretches_tie_and_outside_prices_do_not_matter(spark):
    """Made-up prices: both symbols stand still in the period, one after wild
    moves; a third had a price near zero long before its period."""
    day, loaded = dt.date(2020, 1, 1), dt.datetime(2021, 1, 1)
    rnd, rows = random.Random(9), []
    for i in range(300):
        still = 100 <= i < 200
        prices = {"CALM": 7.0 if still else 7.0 + i % 5, "WILD": 31.7 if still else rnd.uniform(0.01, 900)}
        prices["TINY"] = 0.000001 if i == 60 else 50 + rnd.gauss(0, 1)
        for sym, px in prices.items():
            rows.append((sym, day + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, px, 1, loaded))
    returns = return_blocks(daily_returns(spark.createDataFrame(rows, DAILY_BARS)))
    ask = [(n, loaded, 1, a, b, day + dt.timedelta(days=s), day + dt.timedelta(days=e))
           for n, (a, b, s, e) in enumerate([("CALM", "WILD", 100 + k, 200 - k) for k in range(40)] + [("TINY", "CALM", 100, 260)])]
    out = {r.request_id: r for r in pair_period_frame(normalize_requests(spark.createDataFrame(ask, COMPARE_REQUESTS)), returns).collect()}
    for n in range(40):
        assert (out[n].stddev_a, out[n].stddev_b, out[n].outcome) == (0.0, 0.0, "tie")
    tiny = [r[6] for r in rows if r[0] == "TINY"][100:260]
    want = statistics.stdev((b - a) / a for a, b in zip(tiny, tiny[1:]))
    assert math.isclose(out[40].stddev_a, want, rel_tol=1e-12)


def test_equal_moving_prices_tie_in_every_period(spark):
    """Made-up prices: one symbol is listed 37 days after the other and is
    delisted earlier, and both have the same prices in between."""
    day, loaded = dt.date(2020, 1, 1), dt.datetime(2021, 1, 1)
    rnd, rows = random.Random(2), []
    for i in range(420):
        px = rnd.uniform(20, 30)
        rows += [(s, day + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, px, 1, loaded)
                 for s, first, last in (("OLD", 0, 420), ("NEW", 37, 400)) if first <= i < last and i % 7 < 5]
    blocks = return_blocks(daily_returns(spark.createDataFrame(rows, DAILY_BARS).repartition(5)))
    periods = [sorted(rnd.sample(range(37, 400), 2)) for _ in range(80)]
    ask = [(n, loaded, 1, "OLD", "NEW", day + dt.timedelta(days=a), day + dt.timedelta(days=b + 3)) for n, (a, b) in enumerate(periods) if b < 397]
    requests = normalize_requests(spark.createDataFrame(ask, COMPARE_REQUESTS))
    outcomes = {r.outcome for r in pair_period_frame(requests, blocks).where("stddev_a is not null").collect()}
    assert outcomes == {"tie"}


def test_answers_from_what_was_known_then(spark):
    """Made-up deliveries: bars come late, are corrected, and whole histories
    are delivered anew. Every answer equals one from the clean bars as of then."""
    rnd, day, rows = random.Random(8), dt.date(2020, 1, 1), []
    for s in ("AAA", "BBB"):
        for i in range(90):
            at = dt.datetime(2020, 1, 2) + dt.timedelta(days=i + rnd.choice([0, 0, 0, 9]))
            for k in range(rnd.choice([1, 1, 2])):
                px = rnd.choice([None, 0.0]) if rnd.random() < 0.04 else rnd.uniform(20, 30)
                rows.append((s, day + dt.timedelta(days=i), 1.0, 1.0, 1.0, 5.0 + k, px, 1, at + dt.timedelta(days=k * 20)))
    rows += [(*r[:6], r[6] and r[6] * 1.5, 1, dt.datetime(2020, 5, 1)) for r in rows if r[0] == "AAA"]
    raw = spark.createDataFrame(rows, DAILY_BARS).repartition(6)
    moments = [dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 2), dt.datetime(2020, 2, 10, 7), dt.datetime(2020, 3, 1), dt.datetime(2020, 6, 1)]
    spans = [(None, None), (day, dt.date(2020, 2, 1)), (dt.date(2020, 1, 14), dt.date(2020, 3, 20)), (dt.date(2020, 3, 1), day)]
    ask = [(10 * m + p, at, 7, "aaa", s, a, b) for m, at in enumerate(moments) for p, (a, b) in enumerate(spans) for s in [("BBB", "AAA", None, "NO")[(m + p) % 4]]]
    requests = spark.createDataFrame(ask + [(900 + r[0], *r[1:]) for r in ask], COMPARE_REQUESTS)
    then = verdicts_as_requested(requests, normalized_deliveries(raw))
    found = {r.request_id: r for r in then.collect()}
    assert len(found) == 2 * len(ask)
    for m, at in enumerate(moments):
        blocks = return_blocks(daily_returns(clean_bars(raw, as_of=at)))
        for r in pair_period_frame(normalize_requests(requests.where(f"request_id % 900 div 10 = {m}")), blocks).collect():
            got = found[r.request_id]
            assert got.outcome == r.outcome
            for x, y in ((got.stddev_a, r.stddev_a), (got.stddev_b, r.stddev_b)):
                assert x == y or math.isclose(x, y, rel_tol=1e-9)
    now = pair_period_frame(normalize_requests(requests), return_blocks(daily_returns(clean_bars(raw))))
    outdated = {r.request_id for r in outdated_verdicts(requests, then, now).collect()}
    answers = {r.request_id: r for r in now.collect()}

    def same(x, y):
        return x == y or (x is not None and y is not None and abs(x - y) <= 1e-6 * x)

    assert outdated == {
        i for i, r in found.items()
        if r.outcome != answers[i].outcome or not (same(r.stddev_a, answers[i].stddev_a) and same(r.stddev_b, answers[i].stddev_b))
    }
    assert outdated and not any(i % 900 // 10 == 4 for i in outdated)


def test_periods_are_never_broadcast(spark, tmp_path):
    """Small files hold many periods, and each takes dozens of blocks."""
    at = dt.datetime(2021, 1, 1)
    make_bars(spark)[0].write.parquet(f"{tmp_path}/bars")
    spark.createDataFrame([(1, at, 1, "AAA", "BBB", None, None)], COMPARE_REQUESTS).write.parquet(f"{tmp_path}/asked")
    bars, asked = clean_bars(spark.read.parquet(f"{tmp_path}/bars")), spark.read.parquet(f"{tmp_path}/asked")
    norm, returns = normalize_requests(asked), daily_returns(bars)
    sides = norm.selectExpr("symbol_a symbol", "start_eff", "end_eff", "0D mean_return")
    for found in (
        pair_period_frame(norm, return_blocks(returns)), farthest_returns(sides, returns),
        verdicts_as_requested(asked, normalized_deliveries(spark.read.parquet(f"{tmp_path}/bars"))),
    ):
        keys = re.findall(r"BroadcastHashJoin \[(\w+)#", found._jdf.queryExecution().executedPlan().toString())
        assert "symbol" not in keys


def test_aligned_verdicts_look_at_shared_history_only(spark):
    """Made-up prices: one symbol has a long history, the other a short one with
    gaps; requests come twice and lack symbols, dates or any shared day."""
    day, loaded, rnd = dt.date(2020, 1, 1), dt.datetime(2021, 1, 1), random.Random(4)
    truth = {
        "LONG": {day + dt.timedelta(days=i): rnd.uniform(20, 30) for i in range(300)},
        "SHORT": {day + dt.timedelta(days=i): None if i == 130 else rnd.uniform(20, 30) for i in range(100, 160) if i % 9},
        "LATE": {day + dt.timedelta(days=i): 5.0 for i in range(400, 420)},
    }
    bars = spark.createDataFrame([(s, d, p) for s, px in truth.items() for d, p in px.items()], "symbol string, bar_date date, adj_close double")
    pairs = [("LONG", "short "), ("SHORT", "LONG"), ("LONG", "LONG"), ("LONG", "LATE"), ("LONG", "NOPE"), ("LONG", None), ("", "SHORT")]
    spans = [(None, None), (day + dt.timedelta(days=110), day + dt.timedelta(days=140)), (day + dt.timedelta(days=140), day)]
    ask = [(i, loaded, 1, *pair, *span) for i, (pair, span) in enumerate((p, s) for p in pairs for s in spans)]
    ask += [ask[0], (99, None, 1, "LONG", "SHORT", None, None)]
    requests = spark.createDataFrame(ask, COMPARE_REQUESTS)
    found = aligned_verdicts(requests, bars).collect()
    assert sorted(r.request_id for r in found) == sorted(r[0] for r in ask)
    told = {r[0]: r for r in ask}
    for r in found:
        _, at, _, a, b, start, end = told[r.request_id]
        end = end or (at and at.date())
        one, two = (truth.get((s or "").strip().upper(), {}) for s in (a, b))
        days = sorted(d for d in one if d in two and end and (start or day) <= d < end)
        assert r.n_common == len(days)
        for px, got in ((one, r.stddev_a), (two, r.stddev_b)):
            steps = [(px[y] - px[x]) / px[x] for x, y in zip(days, days[1:]) if px[x] and px[y]]
            assert got is None if len(steps) < 2 else math.isclose(got, statistics.stdev(steps), rel_tol=1e-9)
    shared = {r.request_id: r for r in shared_spans(normalize_requests(requests), bars).collect()}
    for i in (0, 3):
        assert tuple(shared[i])[3:] == ("SHORT", "LONG", day + dt.timedelta(days=100), day + dt.timedelta(days=160))
