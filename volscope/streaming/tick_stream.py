"""Land the trade feed continuously: deduplicated ticks, daily bars closed one
hour after UTC midnight, late prints, and live daily returns.

Per micro-batch:

1. Copies of the same tick within the batch are reduced to the earliest
   received one and counted.
2. The batch's tick_ids are looked up in the landed-tick log (partitioned by
   blocks of tick ids, so a batch reads only the blocks it touches) and merged:
   the earliest copy wins and copy counts add up. A copy of an already landed
   tick changes n_copies and nothing else. The log marks ticks seen for the first
   time, so the steps below read them back instead of merging again.
3. Ticks seen for the first time are valid if price and size are positive; a
   valid tick whose earliest copy arrived before 01:00 UTC on the day after
   its trade date counts toward that day's bar, a later one goes to the late
   log instead. Bar contributions are written as mergeable partial aggregates
   (open and close keep their ordering keys), combined when read.
4. Live returns of the (symbol, day) pairs touched by the batch are
   recomputed against the previous vendor close.

Each step writes to its own `batch=<id>` folder, so a replayed batch replaces
its rows; the streaming checkpoint records consumed files, so a restart
neither loses nor repeats input. The feed is read in arrival order, which is
what makes the first landed copy the earliest one.

Joins are sort-merge joins by hint: small files hold many ticks, so a batch would
otherwise be taken for a small table, and several of them be broadcast each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from volscope.functions.numbers import nan_to_null, safe_ratio
from volscope.functions.symbols import clean_symbol
from volscope.functions.timeutil import day_start, utc_date
from volscope.schemas import DEDUP_TICKS, TRADE_TICKS
from volscope.streaming.logs import BatchLog

TICK_BLOCK = 1 << 16
CLOSE_AFTER_MIDNIGHT_SECONDS = 3600

KEY = StructType([StructField("traded_at", TimestampType()), StructField("tick_id", LongType())])
LANDED = StructType(
    [
        StructField("tick_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("traded_at", TimestampType()),
        StructField("symbol", StringType()),
        StructField("venue_code", StringType()),
        StructField("price", DoubleType()),
        StructField("size", LongType()),
        StructField("trade_cond", StringType()),
        StructField("n_copies", LongType()),
        StructField("is_new", BooleanType()),
        StructField("block", LongType()),
    ]
)
PARTIAL = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", DoubleType()),
        StructField("open_key", KEY),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("close_key", KEY),
        StructField("volume", LongType()),
        StructField("n_trades", LongType()),
    ]
)
#: A day's trades that came before its bar was closed, and later ones, apart.
ALL_PARTIAL = StructType([*PARTIAL.fields, StructField("on_time", BooleanType())])
LIVE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", DateType()),
        StructField("last_price", DoubleType()),
        StructField("prev_close", DoubleType()),
        StructField("live_return", DoubleType()),
    ]
)

_COPY_FIELDS = ["received_at", "traded_at", "symbol", "venue_code", "price", "size", "trade_cond"]


def finalize_ticks(landed: DataFrame) -> DataFrame:
    """Landed rows in the deduplicated tick layout (clean ticker, NaN price
    as NULL)."""
    return landed.select(
        "tick_id",
        clean_symbol("symbol").alias("symbol"),
        "venue_code",
        "traded_at",
        "received_at",
        nan_to_null("price").alias("price"),
        "size",
        "trade_cond",
        "n_copies",
    )


def bar_partials(ticks: DataFrame, *keys: str) -> DataFrame:
    """Mergeable daily-bar contributions of valid deduplicated ticks, apart for
    each value of `keys`."""
    v = ticks.where((F.col("price") > 0) & (F.col("size") > 0))
    key = F.struct("traded_at", "tick_id")
    return v.groupBy("symbol", utc_date("traded_at").alias("trade_date"), *keys).agg(
        F.min_by("price", key).alias("open"),
        F.min(key).alias("open_key"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.max(key).alias("close_key"),
        F.sum("size").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial bars into final daily bars."""
    return partials.groupBy("symbol", "trade_date").agg(
        F.min_by("open", "open_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("n_trades").cast("long").alias("n_trades"),
    )


def previous_close(keys: DataFrame, bars: DataFrame) -> DataFrame:
    """`keys` (symbol, trade_date, ...) with prev_close, the close of the symbol's
    latest clean bar strictly before that date: an as-of lookup done as one
    ordered pass per symbol over its bars and the requested dates together."""
    k = keys.withColumnRenamed("trade_date", "d").withColumn("is_key", F.lit(1))
    b = bars.select("symbol", F.col("bar_date").alias("d"), F.lit(0).alias("is_key"), "close")
    w = (
        Window.partitionBy("symbol")
        .orderBy("d", F.col("is_key").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    both = k.unionByName(b, allowMissingColumns=True)
    both = both.withColumn("prev_close", F.last("close", ignorenulls=True).over(w))
    return both.where(F.col("is_key") == 1).withColumnRenamed("d", "trade_date").drop("is_key", "close")


def live_returns(day_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Latest trade price of each (symbol, day) against the previous vendor
    close."""
    last = day_bars.select("symbol", "trade_date", F.col("close").alias("last_price"))
    return previous_close(last, bars).select(
        "symbol",
        "trade_date",
        "last_price",
        "prev_close",
        (safe_ratio(F.col("last_price"), F.col("prev_close")) - 1).alias("live_return"),
    )


class TickStreamState:
    """The logs of one tick-stream deployment under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        r = root.rstrip("/")
        self.spark = spark
        self.root = r
        self.landed = BatchLog(spark, f"{r}/landed", LANDED, ["block"])
        self.all_partials = BatchLog(spark, f"{r}/bars_all", ALL_PARTIAL)
        self.on_time_partials = BatchLog(spark, f"{r}/bars_on_time", PARTIAL)
        self.late = BatchLog(spark, f"{r}/late", DEDUP_TICKS)
        self.live = BatchLog(spark, f"{r}/live", LIVE)

    def current_ticks(self) -> DataFrame:
        return finalize_ticks(self.landed.latest_by_key(["tick_id"]))

    def current_daily_bars(self) -> DataFrame:
        return merge_partials(self.on_time_partials.all().drop("batch"))

    def current_late(self) -> DataFrame:
        return self.late.all().drop("batch")

    def current_live(self) -> DataFrame:
        return self.live.latest_by_key(["symbol", "trade_date"])


def process_ticks(state: TickStreamState, batch: DataFrame, batch_id: int,
                  bars: DataFrame | None) -> None:
    """Apply one micro-batch of raw feed messages."""
    spark = state.spark
    b = batch.groupBy("tick_id").agg(
        F.min(F.struct(*_COPY_FIELDS)).alias("w"), F.count(F.lit(1)).alias("n")
    ).withColumn("block", F.floor(F.col("tick_id") / TICK_BLOCK).cast("long"))
    # Stage the reduced batch once; later steps read it back.
    stage = f"{state.root}/_stage/batch={batch_id}"
    b.write.mode("overwrite").parquet(stage)
    b = spark.read.parquet(stage)

    # A bounded set of block numbers reaches the Spark driver to prune the log read.
    blocks = [r.block for r in b.select("block").distinct().collect()]
    log = state.landed.all().where((F.col("batch") < batch_id) & F.col("block").isin(blocks))
    prior = log.select("tick_id", "batch", F.struct(*_COPY_FIELDS, "n_copies").alias("p"))
    # A tick has a version for each batch that brought a copy: the newest one counts.
    j = b.join(prior.hint("merge"), "tick_id", "left").groupBy("tick_id").agg(
        *[F.any_value(c).alias(c) for c in ("w", "n", "block")], F.max_by("p", "batch").alias("p")
    )
    pw = F.struct(*[F.col(f"p.{c}").alias(c) for c in _COPY_FIELDS])
    w = F.when(F.col("p").isNull(), F.col("w")).otherwise(F.least(F.col("w"), pw))
    merged = j.select(
        "tick_id",
        w.alias("m"),
        (F.col("n") + F.coalesce(F.col("p.n_copies"), F.lit(0))).alias("n_copies"),
        F.col("p").isNull().alias("is_new"),
        "block",
    ).select("tick_id", *[F.col(f"m.{c}").alias(c) for c in _COPY_FIELDS], "n_copies", "is_new", "block")
    # One file for each block of ids: otherwise every task writes one for each, and
    # the Spark driver has to list them all. A block holds TICK_BLOCK ticks at most.
    state.landed.write(merged.repartition("block"), batch_id)

    fresh = finalize_ticks(state.landed.of(batch_id).where("is_new"))
    deadline = F.timestamp_micros(
        F.unix_micros(day_start(F.date_add(utc_date("traded_at"), 1)))
        + F.lit(CLOSE_AFTER_MIDNIGHT_SECONDS * 1_000_000)
    )
    valid = fresh.where((F.col("price") > 0) & (F.col("size") > 0)).withColumn(
        "on_time", F.col("received_at") < deadline
    )
    state.all_partials.write(bar_partials(valid, "on_time"), batch_id)
    partials = state.all_partials.of(batch_id)
    state.on_time_partials.write(partials.where("on_time"), batch_id)
    state.late.write(valid.where("not on_time"), batch_id)

    if bars is not None:
        touched = partials.select("symbol", "trade_date")
        day_bars = merge_partials(
            state.all_partials.all().drop("batch").join(touched.hint("merge"), ["symbol", "trade_date"], "left_semi")
        )
        state.live.write(live_returns(day_bars, bars), batch_id)


def start_tick_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    bars: DataFrame | None = None,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Stream feed files from `landing_dir` (in arrival order) into the logs
    under `root`. `bars` (the clean vendor bars) enables live returns; they are best
    read from a stored table, since every micro-batch looks up closes there."""
    state = TickStreamState(spark, root)
    src = (
        spark.readStream.schema(TRADE_TICKS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        process_ticks(state, df, batch_id, bars)

    writer = src.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{state.root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), state


__all__ = [
    "TickStreamState",
    "start_tick_stream",
    "process_ticks",
    "finalize_ticks",
    "bar_partials",
    "merge_partials",
    "live_returns",
    "previous_close",
]
