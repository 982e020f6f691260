"""SQL over named views of the analysis, and its results as saved tables."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volscope.operators.bars import clean_bars
from volscope.operators.returns import daily_returns
from volscope.operators.risk import risk_profile
from volscope.plans import jobs
from volscope.sources.sinks import scratch_root, write_results
from volscope.sources.tables import read_table

#: Returns more than three standard deviations away from their symbol's mean.
EXTREME_RETURNS = """
    SELECT r.symbol, r.bar_date, r.daily_return, b.volume
    FROM returns r
    JOIN profile p ON p.symbol = r.symbol
    JOIN bars b ON b.symbol = r.symbol AND b.bar_date = r.bar_date
    WHERE r.daily_return < p.mean_return - 3 * p.stddev_return
       OR r.daily_return > p.mean_return + 3 * p.stddev_return
"""

#: What `publish_result_tables` saves.
RESULTS = {
    "bars": jobs.ingest_daily_bars,
    "returns": jobs.daily_returns,
    "profile": jobs.risk_profile,
    "bands": jobs.return_bands,
    "verdicts": jobs.compare_pair_volatility,
    "report": jobs.pair_verdict_report,
    "chart_points": jobs.pair_chart_points,
}


def sql_views(deliveries: DataFrame) -> None:
    """Name the clean bars of `deliveries`, their returns and the profile of
    each symbol as temporary views: bars, returns, profile."""
    bars = clean_bars(deliveries)
    returns = daily_returns(bars)
    for name, view in {"bars": bars, "returns": returns, "profile": risk_profile(returns)}.items():
        view.createOrReplaceTempView(name)


def sql_analysis(spark: SparkSession, base_dir: str, statement: str = EXTREME_RETURNS) -> DataFrame:
    """The answer to any SELECT over the views bars, returns and profile."""
    sql_views(read_table(spark, base_dir, "daily_bars"))
    return spark.sql(statement)


def current_results(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete run under `root`."""
    return spark.read.parquet(f"{root}/runs").agg(F.max(F.struct("finished", "folder")).alias("r")).first()["r"]["folder"]


def publish_result_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Save every result of the analysis; table_name and n_rows as read back.

    Each run writes to a folder of its own under `root` and is listed there when
    all its tables are complete. From then on `current_results` names it, so
    readers never see a mixture of two runs, and a failed run changes nothing.
    """
    root = root or f"{scratch_root(spark)}/results"
    folder = f"{root}/run-{uuid.uuid4().hex}"
    for name, job in RESULTS.items():
        write_results(job(spark, base_dir), f"{folder}/{name}")
    run = spark.createDataFrame([(time.time(), folder)], "finished double, folder string")
    write_results(run, f"{root}/runs", mode="append")
    saved = current_results(spark, root)
    counts = [
        spark.read.parquet(f"{saved}/{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name in RESULTS
    ]
    return reduce(DataFrame.unionAll, counts)
