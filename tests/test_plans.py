"""Physical plan checks: the core jobs push filters and column pruning into
the Parquet scan, keep Python out of the hot path, and do not funnel the
return window through a single partition."""

from __future__ import annotations

from volscope.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan(spark, sf001):
    p = plan(jobs.risk_profile(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "SinglePartition" not in p
    # Two exchanges: deduplication by (symbol, bar_date), then the window and
    # the aggregate share one exchange by symbol.
    assert p.count("Exchange hashpartitioning") == 2, p


def scanned(spark, df, entry: str) -> str:
    """An entry of the Parquet scan in the plan, in full."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    fresh = df.select("*")
    text = plan(fresh).split(f"{entry}: ")[1].split("\n")[0]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    return text


def columns_read(spark, df) -> set[str]:
    schema = scanned(spark, df, "ReadSchema")
    return {part.split(":")[0] for part in schema.removeprefix("struct<").rstrip(">").split(",")}


def test_filters_reach_the_scan(spark, sf001):
    df = jobs.bars_in_date_range(spark, sf001, end="2026-07-01")
    assert "LessThan(bar_date,2026-07-01)" in scanned(spark, df, "PushedFilters")


def test_column_pruning(spark, sf001):
    bars = columns_read(spark, jobs.risk_profile(spark, sf001))
    assert bars == {"symbol", "bar_date", "loaded_at", "close", "adj_close"}
    ticks = columns_read(spark, jobs.late_tick_report(spark, sf001))
    assert ticks == {"tick_id", "traded_at", "received_at", "venue_code"}


def test_ranks_do_not_depend_on_reused_exchanges(spark):
    """Twenty thousand different deviations get as many different ranks."""
    from pyspark.sql import functions as F

    from volscope.operators.compare import volatility_ranking

    spark.conf.set("spark.sql.exchange.reuse", "false")
    profile = spark.range(20_000).select(F.col("id").cast("string").alias("symbol"), F.rand(3).alias("stddev_return"))
    ranks = volatility_ranking(profile.checkpoint())
    spark.conf.unset("spark.sql.exchange.reuse")
    assert ranks.agg(F.count_distinct("vol_rank"), F.max("vol_rank")).first() == (20_000, 20_000)
