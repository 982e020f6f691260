"""Batch merges into the stored clean bar table: resuming after a stop,
re-applying batches and choosing other batch boundaries all end equal to a
full rebuild."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from volscope.plans import jobs
from volscope.plans.merge import BarStore, month_key
from volscope.sources.sinks import scratch_root
from volscope.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resume_and_reapply(spark, sf0001):
    root = f"{scratch_root(spark)}/store-{uuid.uuid4().hex[:8]}"
    raw = read_table(spark, sf0001, "daily_bars").withColumn("batch", month_key())
    keys = sorted(r.batch for r in raw.select("batch").distinct().collect())
    store = BarStore(spark, root)
    first = store.apply(raw.where(F.col("batch") < keys[len(keys) // 2]))
    assert first and store.committed() == set(first)
    # A stop here, then a new run: only the missing batches are applied.
    rest = BarStore(spark, root).apply(raw)
    assert rest and not set(rest) & set(first)
    assert BarStore(spark, root).apply(raw) == []
    assert same(store.table(), jobs.ingest_daily_bars(spark, sf0001))


def test_other_batch_boundaries(spark, sf0001):
    root = f"{scratch_root(spark)}/store-{uuid.uuid4().hex[:8]}"
    raw = read_table(spark, sf0001, "daily_bars").withColumn(
        "batch", F.date_format("bar_date", "yyyy")
    )
    store = BarStore(spark, root)
    store.apply(raw)
    assert same(store.table(), jobs.ingest_daily_bars(spark, sf0001))


def test_a_batch_in_two_parts(spark, sf0001):
    """Half of every month first; then all rows, or only the missing ones."""
    raw = read_table(spark, sf0001, "daily_bars").withColumn("batch", month_key())
    half = F.pmod(F.xxhash64("symbol", "bar_date", "loaded_at"), F.lit(2)) == 0
    for second in (raw, raw.where(~half)):
        store = BarStore(spark, f"{scratch_root(spark)}/store-{uuid.uuid4().hex[:8]}")
        store.apply(raw.where(half))
        store.compact()
        assert store.apply(second)
        assert same(store.table(), jobs.ingest_daily_bars(spark, sf0001))
