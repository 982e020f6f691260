"""Upsert vendor deliveries batch by batch into a stored clean bar table.

Deliveries arrive in batches (here: the UTC calendar month of loaded_at). Every
application writes the winning rows of its batches to a delta folder of its
own, `deltas/<n>`, and then one marker per batch that names what it read. The
stored clean table is the newest-wins fold of the latest base snapshot and all
committed deltas after it: a row replaces another only when its loaded_at is
later, or equal with a greater close, then a greater adj_close (NULL lowest);
new keys are inserted and nothing is deleted.

Because the fold is an order-independent maximum, applying rows twice changes
nothing, other batch boundaries or orders give the same table, and a batch
may come in several parts. A batch is skipped only if exactly the same rows
were applied before. A run that stopped before its markers left nothing that
readers see. `compact` folds the deltas into a new base. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volscope.functions.timeutil import utc_date
from volscope.operators.bars import latest_delivery, normalized_deliveries
from volscope.schemas import CLEAN_BARS
from volscope.sources.sinks import scratch_root
from volscope.sources.tables import read_table
from volscope.streaming.logs import path_exists


def month_key(ts_col: str = "loaded_at"):
    return F.date_format(F.trunc(utc_date(ts_col), "month"), "yyyy-MM")


class BarStore:
    """A stored clean bar table fed by batches of deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self) -> list[list[str]]:
        """What was committed: [number, batch key, fingerprint], or [number,
        "base"] for a snapshot of everything before that number."""
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName().split("~") for s in fs.listStatus(p)]

    def _commit(self, names: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{name}")
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()

    def committed(self) -> set[str]:
        """Keys of the batches applied so far."""
        return {m[1] for m in self._markers() if len(m) == 3}

    def _next(self) -> int:
        return 1 + max((int(m[0]) for m in self._markers()), default=-1)

    def apply(self, deliveries: DataFrame, batch_col: str = "batch") -> list[str]:
        """Merge every batch of `deliveries` (raw rows with a `batch_col` key)
        whose rows weren't applied before; returns the keys applied."""
        done = {(m[1], m[2]) for m in self._markers() if len(m) == 3}
        columns = [c for c in deliveries.columns if c != batch_col]
        # One row per batch (a calendar month here): a bounded list.
        prints = deliveries.groupBy(batch_col).agg(
            F.concat_ws("-", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).alias("print")
        )
        new = sorted((str(k), p) for k, p in prints.collect() if (str(k), p) not in done)
        if not new:
            return []
        keys, number = [k for k, _ in new], self._next()
        pending = deliveries.where(F.col(batch_col).cast("string").isin(keys))
        rows = latest_delivery(normalized_deliveries(pending)).select(*CLEAN_BARS.fieldNames())
        rows.write.mode("overwrite").parquet(f"{self.root}/deltas/{number}")
        self._commit([f"{number}~{k}~{p}" for k, p in new])
        return keys

    def compact(self) -> None:
        """Fold everything committed into a new base snapshot."""
        number = self._next()
        self.table().write.mode("overwrite").parquet(f"{self.root}/base/{number}")
        self._commit([f"{number}~base"])

    def table(self) -> DataFrame:
        """The stored clean bar table: newest row per (symbol, bar_date)."""
        markers = self._markers()
        base = max((int(m[0]) for m in markers if len(m) == 2), default=None)
        deltas = sorted({int(m[0]) for m in markers if len(m) == 3 and (base is None or int(m[0]) > base)})
        paths = [f"{self.root}/deltas/{n}" for n in deltas]
        paths += [f"{self.root}/base/{base}"] if base is not None else []
        if not paths:
            return self.spark.createDataFrame([], CLEAN_BARS)
        return latest_delivery(self.spark.read.schema(CLEAN_BARS).parquet(*paths)).select(*CLEAN_BARS.fieldNames())


def merge_bar_deliveries(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge all of `daily_bars` into a store, one batch per UTC month of
    loaded_at, and return the stored table. The store lives under `root`
    (default: a new folder in the shared checkpoint location)."""
    import uuid

    if root is None:
        root = f"{scratch_root(spark)}/bar-store-{uuid.uuid4().hex[:10]}"
    raw = read_table(spark, base_dir, "daily_bars").withColumn("batch", month_key())
    store = BarStore(spark, root)
    store.apply(raw)
    return store.table()
