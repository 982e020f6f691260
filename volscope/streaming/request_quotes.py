"""Answer comparison requests as they arrive with the latest price of both stocks.

Trades and requests are two streams read by one query. A request knows the
trades received at or before it. The feed remembers which trades it has seen, so
a re-sent message changes nothing. Between micro-batches only the latest trade
of each symbol is kept. What a micro-batch answers goes to a folder of its own,
which a replay writes anew: a restart answers no request twice and loses none.

Both folders are read in order of arrival: no micro-batch may bring a trade that
was received before a request of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from volscope.functions.numbers import nan_to_null
from volscope.functions.symbols import clean_symbol
from volscope.operators.requests import request_sides
from volscope.operators.ticks import valid_ticks
from volscope.schemas import COMPARE_REQUESTS, TRADE_TICKS
from volscope.streaming.feed_watch import first_copies
from volscope.streaming.logs import BatchLog

SPAN_SECONDS = 60

TRADE = StructType([
    StructField("traded_at", TimestampType()), StructField("tick_id", LongType()), StructField("price", DoubleType()),
])
LATEST = StructType([StructField("symbol", StringType()), StructField("trade", TRADE)])
QUOTES = StructType([
    StructField("request_id", LongType()),
    StructField("symbol_a", StringType()), StructField("price_a", DoubleType()), StructField("traded_at_a", TimestampType()),
    StructField("symbol_b", StringType()), StructField("price_b", DoubleType()), StructField("traded_at_b", TimestampType()),
])


def latest_trades(asked: DataFrame, trades: DataFrame, earlier: DataFrame) -> DataFrame:
    """`asked` (symbol, at, ...) with the latest `trade` of each symbol among
    `trades` (symbol, at, trade) up to that moment and `earlier` (symbol, trade).

    Moments are grouped in spans of a minute: what came before a span is one row,
    and only trades of the same span are put in order with the questions. So a
    symbol with a large part of the feed is spread over many tasks."""
    span = F.floor(F.unix_micros("at") / (SPAN_SECONDS * 1_000_000))
    both = trades.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), True).withColumn("span", span)
    inside = Window.partitionBy("symbol", "span").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    answered = both.withColumn("trade", F.max("trade").over(inside)).where("asks = 1").drop("asks")
    spans = both.groupBy("symbol", "span").agg(F.max("trade").alias("newest"))
    spans = spans.unionByName(earlier.select("symbol", F.lit(-(2**62)).alias("span"), F.col("trade").alias("newest")))
    so_far = Window.partitionBy("symbol").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select("symbol", "span", F.max("newest").over(so_far).alias("before"))
    found = answered.join(before, ["symbol", "span"])
    return found.withColumn("trade", F.greatest("trade", "before")).drop("span", "before")


class RequestQuotes:
    """The stored answers under `root`, one part for every micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.quotes = BatchLog(spark, f"{root.rstrip('/')}/quotes", QUOTES)
        self.latest = BatchLog(spark, f"{root.rstrip('/')}/latest", LATEST)

    def update(self, arrived: DataFrame, batch_id: int) -> None:
        arrived = arrived.persist()
        ticks = arrived.where("tick is not null").select("tick.*")
        ticks = ticks.withColumn("symbol", clean_symbol("symbol")).withColumn("price", nan_to_null("price"))
        trades = valid_ticks(ticks).select(
            "symbol", F.col("received_at").alias("at"), F.struct("traded_at", "tick_id", "price").alias("trade")
        )
        earlier = self.latest.newest(before=batch_id)
        requests = arrived.where("request is not null").select("request.*").select(
            "request_id", F.col("requested_at").alias("at"), F.lit(None).alias("start_eff"), F.lit(None).alias("end_eff"),
            clean_symbol("first_symbol").alias("symbol_a"), clean_symbol("second_symbol").alias("symbol_b"),
        )
        asked = request_sides(requests, extra=["at"]).where("symbol <> ''").select("request_id", "side", "symbol", "at")
        told = latest_trades(asked, trades, earlier)
        sides = told.groupBy("request_id").agg(*(
            F.max(F.when(F.col("side") == i, F.col("trade"))).alias(name) for i, name in ((1, "a"), (2, "b"))
        ))
        columns = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("price", "traded_at")]
        self.quotes.write(requests.join(sides, "request_id", "left").select("request_id", "symbol_a", "symbol_b", *columns), batch_id)
        known = earlier.unionByName(trades.select("symbol", "trade"))
        self.latest.write(known.groupBy("symbol").agg(F.max("trade").alias("trade")), batch_id)
        arrived.unpersist()

    def current(self) -> DataFrame:
        """One row for each request answered so far."""
        return self.quotes.all().drop("batch")


def start_request_quotes(spark: SparkSession, ticks_dir: str, requests_dir: str, root: str) -> tuple[StreamingQuery, RequestQuotes]:
    """Answer all requests in `requests_dir` from the trades in `ticks_dir`, and
    stop. Whatever has arrived in both since the last start is one micro-batch."""
    ticks = first_copies(spark.readStream.schema(TRADE_TICKS).parquet(ticks_dir))
    requests = spark.readStream.schema(COMPARE_REQUESTS).parquet(requests_dir)
    both = ticks.select(F.struct("*").alias("tick")).unionByName(requests.select(F.struct("*").alias("request")), True)
    state = RequestQuotes(spark, root)
    writer = both.writeStream.foreachBatch(state.update).option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
    return writer.trigger(availableNow=True).start(), state
