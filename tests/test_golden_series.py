"""Hand-made price series with known statistics, bands, verdicts and text.

The series are invented for the tests. Prices fall on five trading days,
2024-01-03, -04, -05, -08 and -09 (the weekend gap is deliberate). Rows are
shuffled and repartitioned before every use, so no result may depend on
arrival order or partitioning.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from volscope.operators import bands as B
from volscope.operators import compare as C
from volscope.operators import report as R
from volscope.operators.returns import daily_returns
from volscope.operators.risk import risk_profile
from volscope.functions.numbers import first5, fixed4
from volscope.schemas import DAILY_BARS

DAYS = [dt.date(2024, 1, d) for d in (3, 4, 5, 8, 9)]
NAN = float("nan")
SERIES = {
    "CALM": [100, 101, 100, 102, 103],
    "TWIN": [200, 202, 200, 204, 206],
    "WILD": [50, 55, 44, 55, 66],
    "DOWN": [100, 90, 85, 70, 68],
    "FLAT": [10, 10, 10, 10, 10],
    "ONE": [10],
    "TWO": [10, 11],
    "ZERO": [10, 0, 5, 6, 3],
    "GAP": [10, None, 12, 15, 12],
    "NAN": [10, NAN, 12, 15, 12],
}
# symbol: (n_returns, mean, variance, stddev), six decimals
EXPECTED = {
    "CALM": (4, 0.007476, 0.000157, 0.012525),
    "TWIN": (4, 0.007476, 0.000157, 0.012525),
    "WILD": (4, 0.0875, 0.040625, 0.201556),
    "DOWN": (4, -0.090149, 0.004179, 0.064645),
    "FLAT": (4, 0.0, 0.0, 0.0),
    "ONE": (0, None, None, None),
    "TWO": (1, 0.1, None, None),
    "ZERO": (3, -0.433333, 0.363333, 0.602771),
    "GAP": (2, 0.025, 0.10125, 0.318198),
    "NAN": (2, 0.025, 0.10125, 0.318198),
}


@pytest.fixture()
def bars(spark):
    rows = []
    for sym, prices in SERIES.items():
        for d, p in zip(DAYS, prices):
            px = None if p is None else float(p)
            rows.append((sym, d, px, px, px, px if px is not None else 1.0, px, 100,
                         dt.datetime(2024, 2, 1)))
    random.Random(11).shuffle(rows)
    df = spark.createDataFrame(rows, DAILY_BARS)
    # close must be present in raw deliveries; adj_close carries the series.
    return df.withColumn("close", F.coalesce("close", F.lit(1.0))).repartition(5)


def r6(x):
    return None if x is None else round(x + 0.0, 6)


def test_profiles(bars):
    got = {r.symbol: r for r in risk_profile(daily_returns(bars)).collect()}
    assert set(got) == set(EXPECTED)
    for sym, (n, mean, var, sd) in EXPECTED.items():
        row = got[sym]
        assert row.n_returns == n, sym
        assert r6(row.mean_return) == mean, sym
        assert r6(row.var_return) == var, sym
        assert r6(row.stddev_return) == sd, sym


def test_returns_rules(bars):
    r = {(x.symbol, x.row_num): x for x in daily_returns(bars).collect()}
    assert r[("WILD", 1)].daily_return is None and r[("WILD", 1)].prev_close is None
    assert [round(r[("WILD", i)].daily_return, 9) for i in range(2, 6)] == [0.1, -0.2, 0.25, 0.2]
    # A zero divisor gives NULL, not a failure or infinity.
    assert r[("ZERO", 3)].daily_return is None
    # A NULL (or NaN) price voids its own return and the next one.
    for sym in ("GAP", "NAN"):
        assert r[(sym, 2)].daily_return is None and r[(sym, 3)].daily_return is None
        assert r[(sym, 2)].adj_close is None
    assert r[("CALM", 4)].bar_date == dt.date(2024, 1, 8)


BANDS = [
    ("WILD", 1, 0.114056, 0.289056, -0.114056, 0.289056),
    ("WILD", 2, 0.026556, 0.376556, -0.315613, 0.490613),
    ("WILD", 3, -0.060944, 0.464056, -0.517169, 0.692169),
    ("DOWN", 1, 0.154794, -0.025504, -0.154794, -0.025504),
    ("DOWN", 2, 0.244944, -0.115654, -0.219440, 0.039141),
    ("DOWN", 3, 0.335093, -0.205803, -0.284085, 0.103786),
]


def test_bands(bars):
    p = risk_profile(daily_returns(bars))
    ref = {(b.symbol, b.k): b for b in B.return_bands(p).collect()}
    sig = {(b.symbol, b.k): b for b in B.sigma_bands(p).collect()}
    for sym, k, rf, rt, sf, st in BANDS:
        assert (r6(ref[(sym, k)].band_from), r6(ref[(sym, k)].band_to)) == (rf, rt)
        assert (r6(sig[(sym, k)].band_from), r6(sig[(sym, k)].band_to)) == (sf, st)
    assert [ref[("WILD", k)].label_pct for k in (1, 2, 3)] == [68.3, 95.5, 99.3]
    assert [sig[("WILD", k)].label_pct for k in (1, 2, 3)] == [68.3, 95.4, 99.7]
    # Symbols without a deviation have no bands.
    assert not any(s in ("ONE", "TWO") for s, _ in ref)
    # FLAT: zero-width bands.
    assert ref[("FLAT", 1)].band_from == ref[("FLAT", 1)].band_to == 0.0


VERDICTS = [
    # pair, console outcome, dashboard outcome, preferred-band rows, report lines, chart rows
    (("CALM", "WILD"), "first", "first", 3, 4, 12),
    (("WILD", "DOWN"), "second", "second", 3, 4, 12),
    (("CALM", "TWIN"), "tie", "second", 6, 9, 12),
    (("CALM", "CALM"), "tie", "second", 6, 9, 12),
    (("CALM", "TWO"), "undefined", "undefined", 0, 1, 6),
    (("CALM", "NOPE"), "undefined", "undefined", 0, 1, 6),
]


def with_means(frame, p):
    """Attach each side's mean return, as the report generators expect."""
    m = p.select("symbol", "mean_return")
    return frame.join(
        m.toDF("symbol_a", "mean_a"), "symbol_a", "left"
    ).join(m.toDF("symbol_b", "mean_b"), "symbol_b", "left")


@pytest.fixture()
def pairs(spark):
    rows = [(i, a, b) for i, ((a, b), *_rest) in enumerate(VERDICTS)]
    return spark.createDataFrame(rows, "request_id long, symbol_a string, symbol_b string")


def test_verdicts_bands_reports_and_charts(spark, bars, pairs):
    p = risk_profile(daily_returns(bars))
    console = {r.request_id: r for r in C.compare_pairs(pairs, p).collect()}
    dash = {r.request_id: r for r in C.compare_pairs(pairs, p, C.DASHBOARD).collect()}
    bands = B.return_bands(p)
    pref = B.preferred_bands(C.compare_pairs(pairs, p), bands).groupBy("request_id").count()
    pref = {r.request_id: r["count"] for r in pref.collect()}

    frame = with_means(C.compare_pairs(pairs, p), p)
    lines = R.verdict_report(frame).groupBy("request_id").count().collect()
    lines = {r.request_id: r["count"] for r in lines}
    charts = R.chart_points(frame)
    charts = {r.request_id: r["count"] for r in charts.groupBy("request_id").count().collect()}

    for i, (_pair, o_console, o_dash, n_pref, n_lines, n_charts) in enumerate(VERDICTS):
        assert console[i].outcome == o_console, i
        assert dash[i].outcome == o_dash, i
        assert pref.get(i, 0) == n_pref, i
        assert lines.get(i, 0) == n_lines, i
        assert charts.get(i, 0) == n_charts, i
    # DOWN beats WILD although it loses money every day: deviation alone decides.
    assert console[1].preferred == "DOWN"


def test_report_text(spark, bars, pairs):
    p = risk_profile(daily_returns(bars))
    frame = with_means(C.compare_pairs(pairs, p), p)
    text = {(r.request_id, r.line_no): r.text for r in R.verdict_report(frame).collect()}
    assert text[(0, 1)] == "Prefer CALM over WILD. Standard deviation: CALM 0.0125, WILD 0.2016"
    assert text[(0, 2)].startswith("CALM 68.3% band: ")
    assert text[(2, 1)].startswith("CALM and TWIN are equally volatile. Standard deviation: ")
    assert text[(2, 2)] == "Bands for CALM" and text[(2, 6)] == "Bands for TWIN"
    assert text[(4, 1)] == "Not enough data to compare CALM and TWO"
    head = {r.request_id: r for r in R.headline(frame).collect()}
    assert head[1].headline == "Prefer DOWN (0.064) over WILD (0.201)"
    assert head[2].preferred == "TWIN"


NUMBERS = [
    (0.0199, "0.0199", "0.019"),
    (-0.01239, "-0.0124", "-0.01"),
    (0.0005, "0.0005", "0.000"),
    (0.03125, "0.0313", "0.031"),
    (0.5, "0.5000", "0.500"),
    (1.234e-05, "0.0000", "0.000"),
    (None, None, None),
]


def test_number_text(spark):
    df = spark.createDataFrame([(v,) for v, *_ in NUMBERS], "x double")
    got = [(r.a, r.b) for r in df.select(fixed4("x").alias("a"), first5("x").alias("b")).collect()]
    assert got == [(a, b) for _, a, b in NUMBERS]


def test_laws(spark, bars):
    """Scaling prices keeps returns; n positive prices give n - 1 returns that
    compound to last / first; sigma squared is the variance."""
    scaled = bars.withColumn("adj_close", F.col("adj_close") * 3.7)
    a = {(r.symbol, r.row_num): r.daily_return for r in daily_returns(bars).collect()}
    b = {(r.symbol, r.row_num): r.daily_return for r in daily_returns(scaled).collect()}
    for k, v in a.items():
        if v is None:
            assert b[k] is None
        else:
            assert math.isclose(v, b[k], rel_tol=1e-12, abs_tol=1e-15)
    prod = 1.0
    for i in range(2, 6):
        prod *= 1 + a[("DOWN", i)]
    assert math.isclose(prod, 68 / 100, rel_tol=1e-12)
    for r in risk_profile(daily_returns(bars)).collect():
        if r.stddev_return is not None:
            assert math.isclose(r.stddev_return ** 2, r.var_return, rel_tol=1e-12, abs_tol=1e-18)


def test_four_decimals_round_the_exact_binary_value(spark):
    """Values whose shortest decimal form sits on a fifth-decimal midpoint
    round by their exact binary value, half away from zero."""
    import decimal
    from decimal import Decimal, ROUND_HALF_UP

    decimal.getcontext().prec = 60
    rnd = random.Random(17)
    vals = [0.00015, -0.00015, 0.03125, 1.00005, -7.00005, 0.12345]
    vals += [rnd.randint(-10**6, 10**6) / 1e5 + 0.00005 for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for r in df.select("x", fixed4("x").alias("t")).collect():
        want = f"{Decimal(r.x).quantize(Decimal('0.0001'), rounding=ROUND_HALF_UP):.4f}"
        if want.lstrip("-") == "0.0000":
            assert r.t.lstrip("-") == "0.0000"
        else:
            assert r.t == want, (r.x, r.t, want)
