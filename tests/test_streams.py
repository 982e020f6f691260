"""Streaming jobs: stopping and restarting from the checkpoint, and replaying
a micro-batch, end with the same tables as the batch jobs, with no row lost
or doubled."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from frames import assert_same, data_dir, duck
from volscope.operators.bars import clean_bars
from volscope.operators.returns import daily_returns
from volscope.plans import jobs
from volscope.plans.reference_sql import BAND_BREACHES, REQUEST_QUOTES
from volscope.sources.sinks import scratch_root
from volscope.sources.tables import read_table
from volscope.streaming.feed_watch import BandBreaches, daily_bands, start_band_breaches, start_late_report
from volscope.streaming.logs import BatchLog
from volscope.streaming.request_quotes import start_request_quotes
from volscope.streaming.request_stream import start_request_stream
from volscope.streaming.tick_stream import TICK_BLOCK, TickStreamState, process_ticks, start_tick_stream


def fresh(spark, name):
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def land(df, col, landing, parts, which):
    """Append the chosen arrival-ordered slices of df as one file each."""
    t = df.withColumn("_t", F.unix_micros(col))
    cuts = t.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    t = t.withColumn("_c", sum((F.col("_t") > F.lit(c)).cast("int") for c in cuts))
    for i in which:
        t.where(F.col("_c") == i).drop("_t", "_c").coalesce(1).write.mode("append").parquet(landing)


def same(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_request_stream_answers_each_request_once(spark, sf0001):
    root = fresh(spark, "requests")
    req = read_table(spark, sf0001, "compare_requests")
    bars = clean_bars(read_table(spark, sf0001, "daily_bars"))
    land(req, "requested_at", f"{root}/in", 3, [0])
    q, _ = start_request_stream(spark, f"{root}/in", f"{root}/state", bars)
    q.awaitTermination()
    land(req, "requested_at", f"{root}/in", 3, [1, 2])
    q, state = start_request_stream(spark, f"{root}/in", f"{root}/state", bars)
    q.awaitTermination()
    out = state.current_verdicts()
    assert out.count() == req.count()
    assert same(out, jobs.compare_pair_volatility(spark, sf0001))


def test_tick_stream_survives_restart(spark, sf0001):
    root = fresh(spark, "ticks")
    raw = read_table(spark, sf0001, "trade_ticks")
    land(raw, "received_at", f"{root}/in", 4, [0, 1])
    q, _ = start_tick_stream(spark, f"{root}/in", f"{root}/state")
    q.awaitTermination()
    land(raw, "received_at", f"{root}/in", 4, [2, 3])
    q, state = start_tick_stream(spark, f"{root}/in", f"{root}/state")
    q.awaitTermination()
    assert same(state.current_ticks(), jobs.dedup_ticks(spark, sf0001))
    # Bars closed at 01:00 UTC: every counted tick is on time, the rest are late.
    on_time = state.current_daily_bars().agg(F.sum("n_trades")).first()[0] or 0
    late = state.current_late().count()
    valid = jobs.dedup_ticks(spark, sf0001).where("price > 0 AND size > 0").count()
    assert on_time + late == valid


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_watch_counts_each_trade_once_across_restarts(spark, scale):
    base, root = data_dir(scale), fresh(spark, "watch")
    raw = read_table(spark, base, "trade_ticks")
    bands = daily_bands(jobs.returns(spark, base), jobs.clean(spark, base))
    for parts in ([0, 1], [2], [3]):
        land(raw, "received_at", f"{root}/in", 4, parts)
        for query, _ in (start_late_report(spark, f"{root}/in", f"{root}/late"), start_band_breaches(spark, f"{root}/in", f"{root}/bands", bands)):
            query.awaitTermination()
    # All messages once more, long after: nothing may change.
    raw.coalesce(1).write.mode("append").parquet(f"{root}/in")
    query, late = start_late_report(spark, f"{root}/in", f"{root}/late")
    query.awaitTermination()
    query, breaches = start_band_breaches(spark, f"{root}/in", f"{root}/bands", bands)
    query.awaitTermination()
    assert_same(late.current().toPandas(), jobs.late_tick_report(spark, base).toPandas())
    assert_same(breaches.current().toPandas(), duck(base).execute(BAND_BREACHES).df())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_requests_are_quoted_the_price_known_then(spark, scale):
    """Requests are moved into the days of the feed for the test."""
    base, root = data_dir(scale), fresh(spark, "quotes")
    ticks, asked = read_table(spark, base, "trade_ticks"), read_table(spark, base, "compare_requests")
    first, last = ticks.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    moved = F.timestamp_micros(F.lit(first) + F.pmod(F.xxhash64("request_id"), F.lit(last - first)))
    asked = asked.withColumn("requested_at", moved)
    cuts = [0, *(first + (last - first) * i // 3 for i in (1, 2)), 2**62]
    for low, high in zip(cuts, cuts[1:]):
        for table, at, landing in ((ticks, "received_at", "ticks"), (asked, "requested_at", "asked")):
            table.where(F.unix_micros(at).between(low + 1, high)).write.mode("append").parquet(f"{root}/{landing}")
        query, state = start_request_quotes(spark, f"{root}/ticks", f"{root}/asked", f"{root}/state")
        query.awaitTermination()
    found, con = state.current().toPandas(), duck(base)
    con.execute(f"CREATE OR REPLACE VIEW compare_requests AS SELECT * FROM read_parquet('{root}/asked/*.parquet')")
    assert found["price_a"].notna().any()
    assert_same(found, con.execute(REQUEST_QUOTES).df())


def test_ticks_of_a_batch_are_never_broadcast(spark, sf0001, monkeypatch):
    plans, write = [], BatchLog.write

    def watched(log, df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(log, df, batch_id)

    monkeypatch.setattr(BatchLog, "write", watched)
    state, ticks = TickStreamState(spark, fresh(spark, "ticks")), read_table(spark, sf0001, "trade_ticks")
    for batch_id in range(2):
        process_ticks(state, ticks, batch_id, clean_bars(read_table(spark, sf0001, "daily_bars")))
    assert len(plans) == 10 and "SortMergeJoin" in plans[-1]
    assert not any("Broadcast" in plan for plan in plans)


def test_a_batch_lands_one_file_for_each_block_of_ticks(spark):
    """However many tasks write it."""
    at = "timestamp'2026-11-02 15:00:00'"
    ticks = spark.range(0, 4 * TICK_BLOCK, 64).selectExpr(
        "id tick_id", "'AAA' symbol", "'X' venue_code", f"{at} traded_at", f"{at} received_at", "1D price", "1L size", "'' trade_cond"
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        state = TickStreamState(spark, fresh(spark, "ticks"))
        for batch_id in range(2):
            process_ticks(state, ticks, batch_id, None)
    finally:
        spark.conf.set(setting, before)
    landed = state.landed.all()
    assert landed.count() == 2 * ticks.count()
    assert landed.select(F.input_file_name()).distinct().count() == 2 * 4


def test_a_batch_reads_its_ticks_and_bars_once_for_each_table(spark, sf0001, monkeypatch):
    """The log of landed ticks is merged for one table only, and the bars are
    looked through for one."""
    plans, write = {}, BatchLog.write

    def watched(log, df, batch_id):
        plans[log.path.rpartition("/")[2]] = df._jdf.queryExecution().optimizedPlan().toString()
        write(log, df, batch_id)

    monkeypatch.setattr(BatchLog, "write", watched)
    state, ticks = TickStreamState(spark, fresh(spark, "ticks")), read_table(spark, sf0001, "trade_ticks")
    for batch_id in range(2):
        process_ticks(state, ticks, batch_id, clean_bars(read_table(spark, sf0001, "daily_bars")))
    assert {name: plan.count("Relation [") for name, plan in plans.items()} == {
        "landed": 2, "bars_all": 1, "bars_on_time": 1, "late": 1, "live": 3
    }


def test_odd_ticks_and_a_batch_done_twice(spark):
    """Made-up messages: copies in one batch and in several, one trade after its
    bar was closed, and trades without symbol, time, price or size."""
    columns = "tick_id long, symbol string, venue_code string, traded_at timestamp, received_at timestamp, price double, size long, trade_cond string"
    day, bars = dt.datetime(2026, 11, 2, 15), [("AAA", dt.date(2026, 10, 30), 8.0), ("AAA", dt.date(2026, 11, 1), None), ("AAA", dt.date(2026, 11, 2), 50.0)]

    def tick(tick_id, minutes=0, symbol=" aaa", price=10.0, size=1, late=0, traded=day):
        at = traded and traded + dt.timedelta(minutes=minutes)
        return (tick_id, symbol, "X", at, day + dt.timedelta(minutes=minutes, hours=late), price, size, None)

    batches = [
        [tick(1), tick(1), tick(2, 1, price=12.0), tick(3, symbol=None), tick(4, traded=None), tick(5, price=float("nan")), tick(6, size=None)],
        [tick(1, late=1), tick(7, 2, price=16.0, late=12), tick(8, symbol="BBB")],
        [tick(1, late=2), tick(2, 1, price=12.0, late=2)],
    ]
    bars = spark.createDataFrame(bars, "symbol string, bar_date date, close double")
    state = TickStreamState(spark, fresh(spark, "ticks"))
    for batch_id in (0, 1, 1, 2):
        process_ticks(state, spark.createDataFrame(batches[batch_id], columns), batch_id, bars)
    assert {r.tick_id: r.n_copies for r in state.current_ticks().collect()} == {1: 4, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1}
    assert [r.tick_id for r in state.current_late().collect()] == [7]
    bar = state.current_daily_bars().where("symbol = 'AAA' and trade_date is not null").first()
    assert (bar.open, bar.close, bar.volume, bar.n_trades) == (10.0, 12.0, 2, 2)
    live = {r.symbol: tuple(r)[1:] for r in state.current_live().collect()}
    assert live == {"AAA": (day.date(), 16.0, 8.0, 1.0), "BBB": (day.date(), 10.0, None, None)}


def test_a_batch_reads_only_bands_that_hold_on_its_days(spark, monkeypatch):
    """Made-up prices: one symbol has had no bar for years, and its last band still
    holds. A batch without any valid trade finds nothing."""
    root, write, plans = fresh(spark, "bands"), BatchLog.write, []

    def watched(log, df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(log, df, batch_id)

    monkeypatch.setattr(BatchLog, "write", watched)
    days = {"OLD": dt.date(2020, 1, 1), "NEW": dt.date(2026, 10, 29)}
    prices = [10.0, 10.1, 10.0, 10.1, 10.0, 90.0]
    bars = spark.createDataFrame(
        [(s, day + dt.timedelta(days=i), px, px) for s, day in days.items() for i, px in enumerate(prices[: 5 if s == "OLD" else 6])],
        "symbol string, bar_date date, close double, adj_close double",
    )
    daily_bands(daily_returns(bars), bars).write.parquet(f"{root}/known")
    at = dt.datetime(2026, 11, 3, 15)
    ticks = [(1, "OLD", at, 20.0, 1), (2, "OLD", at, 10.0, 1), (3, "NEW", at, 20.0, 1), (4, "NEW", at, 10.0, 1), (5, "NONE", at, 10.0, 1)]
    ticks = spark.createDataFrame(ticks, "tick_id long, symbol string, traded_at timestamp, price double, size long")
    breaches = BandBreaches(spark, root, spark.read.parquet(f"{root}/known"))
    breaches.update(ticks, 0)
    breaches.update(ticks.where("size = 0"), 1)
    found = {r.symbol: (r.breach_price, r.n_breaches) for r in breaches.current().collect()}
    assert found == {"OLD": (20.0, 1), "NEW": (20.0, 1)}
    assert "LessThanOrEqual(at,2026-11-02)" in plans[0] and "GreaterThan(until,2026-11-02)" in plans[0]
