"""Watch the trade feed for late prints and for prices that leave their band.

Both jobs count a trade once, by the copy received first, however late another
copy comes. The stream itself remembers which trades it has seen: its state has
one bit for each trade id and never expires. What a micro-batch finds goes to a
folder of its own, which a replay writes anew, and state, input and output are
tied to one checkpoint. So a restart neither loses nor doubles anything.

The feed is read in arrival order: copies in one micro-batch may come in any
order, but none may come in an earlier batch than one received before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from volscope.functions.numbers import nan_to_null
from volscope.functions.symbols import clean_symbol
from volscope.functions.timeutil import utc_date
from volscope.operators.periods import latest_before
from volscope.operators.returns import by_symbol
from volscope.operators.ticks import late_report, valid_ticks
from volscope.schemas import TRADE_TICKS
from volscope.streaming.logs import BatchLog

#: Trade ids that are equal but for so many last bits share one piece of state.
ID_BITS = 12
BAND_WIDTH = 3
NEVER = dt.date(9999, 12, 31)

REPORT = StructType([
    StructField("trade_date", DateType()), StructField("venue_code", StringType()),
    StructField("n_ticks", LongType()), StructField("n_late", LongType()), StructField("max_delay_seconds", DoubleType()),
])
BREACHES = StructType([
    StructField("symbol", StringType()), StructField("trade_date", DateType()),
    StructField("first_breach_at", TimestampType()), StructField("tick_id", LongType()),
    StructField("breach_price", DoubleType()), StructField("breach_return", DoubleType()),
    StructField("n_breaches", LongType()),
])


def unseen(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Trades of one group of ids that no earlier micro-batch had, each by the
    copy received first."""
    seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(1 << ID_BITS >> 3, np.uint8)
    flags = np.unpackbits(seen).astype(bool)
    fresh = None
    for part in parts:  # copies of a part are dropped before the next one comes
        part = part[~flags[part["tick_id"].to_numpy() & ((1 << ID_BITS) - 1)]]
        part = part if fresh is None else pd.concat([fresh, part])
        fresh = part.sort_values("received_at", kind="stable").drop_duplicates("tick_id")
    flags[fresh["tick_id"].to_numpy() & ((1 << ID_BITS) - 1)] = True
    state.update((np.packbits(flags).tobytes(),))
    yield fresh.drop(columns="block")


def first_copies(feed: DataFrame) -> DataFrame:
    """A stream of raw messages to one of trades, each given out once."""
    return (
        feed.withColumn("block", F.shiftright("tick_id", ID_BITS)).groupBy("block")
        .applyInPandasWithState(unseen, feed.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    )


def start_feed(
    spark: SparkSession, landing_dir: str, root: str, on_batch: Callable[[DataFrame, int], None], max_files: int
) -> StreamingQuery:
    """Hand the first copies in all files of `landing_dir` to `on_batch` and stop."""
    feed = spark.readStream.schema(TRADE_TICKS).option("maxFilesPerTrigger", max_files).parquet(landing_dir)
    writer = first_copies(feed).writeStream.foreachBatch(on_batch)
    return writer.option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint").trigger(availableNow=True).start()


class LateReport:
    """The stored report of late prints under `root`: after every micro-batch a
    complete one, as small as the number of days and venues."""

    def __init__(self, spark: SparkSession, root: str):
        self.reports = BatchLog(spark, f"{root.rstrip('/')}/reports", REPORT)

    def update(self, ticks: DataFrame, batch_id: int) -> None:
        both = late_report(ticks).unionByName(self.reports.newest(before=batch_id))
        total = both.groupBy("trade_date", "venue_code").agg(
            F.sum("n_ticks").alias("n_ticks"), F.sum("n_late").alias("n_late"), F.max("max_delay_seconds").alias("max_delay_seconds")
        )
        self.reports.write(total, batch_id)

    def current(self) -> DataFrame:
        return self.reports.newest()


def start_late_report(spark: SparkSession, landing_dir: str, root: str, max_files: int = 1) -> tuple[StreamingQuery, LateReport]:
    report = LateReport(spark, root)
    return start_feed(spark, landing_dir, root, report.update, max_files), report


def daily_bands(returns: DataFrame, bars: DataFrame) -> DataFrame:
    """(symbol, at, until, band): what holds from the day after `at`, a bar's date, to
    the day of the next bar, `until`: its close, and the mean -/+ BAND_WIDTH deviations
    of all returns so far. In order of `until`, so readers of a stored table can skip
    what no longer held on the days they ask for."""
    so_far = by_symbol().rowsBetween(-(2**63), 0)
    mean, deviation = F.avg("daily_return").over(so_far), F.stddev_samp("daily_return").over(so_far)
    known = returns.join(bars.select("symbol", "bar_date", "close"), ["symbol", "bar_date"])
    known = known.withColumn("mean", mean).withColumn("reach", BAND_WIDTH * deviation)
    band = F.struct("close", (F.col("mean") - F.col("reach")).alias("low"), (F.col("mean") + F.col("reach")).alias("high"))
    until = F.coalesce(F.lead("bar_date").over(by_symbol()), F.lit(NEVER))
    return known.select("symbol", F.col("bar_date").alias("at"), until.alias("until"), band.alias("band")).sortWithinPartitions("until")


class BandBreaches:
    """Alerts under `root`, one part for every micro-batch."""

    def __init__(self, spark: SparkSession, root: str, bands: DataFrame):
        self.alerts, self.bands = BatchLog(spark, f"{root.rstrip('/')}/alerts", BREACHES), bands

    def update(self, ticks: DataFrame, batch_id: int) -> None:
        told = ticks.withColumn("symbol", clean_symbol("symbol")).withColumn("price", nan_to_null("price"))
        told = valid_ticks(told).withColumn("at", F.date_sub(utc_date("traded_at"), 1)).persist()
        first, last = told.agg(F.min("at"), F.max("at")).first()
        held = self.bands.where((F.col("at") <= F.lit(last)) & (F.col("until") > F.lit(first)))
        band = latest_before(told.select("symbol", "at").distinct(), held, ["symbol"], "band")
        gain = F.col("price") / F.col("band.close") - 1
        out = told.join(band.where("band.close > 0 and not isnan(band.close)"), ["symbol", "at"]).withColumn("gain", gain)
        out = out.where((F.col("gain") < F.col("band.low")) | (F.col("gain") > F.col("band.high")))
        first = F.min(F.struct("traded_at", "tick_id", "price", "gain")).alias("first")
        found = out.groupBy("symbol", F.date_add("at", 1).alias("trade_date")).agg(first, F.count("*").alias("n_breaches"))
        names = ["first_breach_at", "tick_id", "breach_price", "breach_return"]
        first_fields = [F.col(f"first.{c}").alias(n) for c, n in zip(("traded_at", "tick_id", "price", "gain"), names)]
        self.alerts.write(found.select("symbol", "trade_date", *first_fields, "n_breaches"), batch_id)
        told.unpersist()

    def current(self) -> DataFrame:
        """One row per symbol and day with a breach."""
        shown = F.min(F.struct("first_breach_at", "tick_id", "breach_price", "breach_return")).alias("first")
        found = self.alerts.all().groupBy("symbol", "trade_date").agg(shown, F.sum("n_breaches").alias("n_breaches"))
        return found.select("symbol", "trade_date", "first.first_breach_at", "first.breach_price", "first.breach_return", "n_breaches")


def start_band_breaches(
    spark: SparkSession, landing_dir: str, root: str, bands: DataFrame, max_files: int = 1
) -> tuple[StreamingQuery, BandBreaches]:
    """`bands` as `daily_bands` gives them, best read from a stored table, since
    every micro-batch looks its symbols up there."""
    breaches = BandBreaches(spark, root, bands)
    return start_feed(spark, landing_dir, root, breaches.update, max_files), breaches
