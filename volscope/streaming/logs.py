"""Batch-versioned tables written by streaming micro-batches.

A streaming job keeps its outputs as append-only logs under the shared
checkpoint folder: micro-batch `n` writes its rows to `<log>/batch=<n>/`,
replacing that folder if the batch is replayed after a failure, so a replay
is idempotent. Structured Streaming's own checkpoint records which source
files each batch consumed, so a restarted query neither skips nor repeats
input. The current table is the newest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class BatchLog:
    """An append-only log of row versions, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or rewrite) the rows of one micro-batch."""
        w = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.path}/batch={batch_id}")

    def all(self) -> DataFrame:
        """Every version, with its `batch` number. Read with the declared
        schema, so a log whose batches were all empty still reads."""
        from pyspark.sql.types import LongType, StructField

        full = StructType(list(self.schema.fields) + [StructField("batch", LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)

    def of(self, batch_id: int) -> DataFrame:
        """The rows that one micro-batch wrote; no other folder is listed or read."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch_id}")

    def newest(self, before: int | None = None) -> DataFrame:
        """The rows of the newest batch (before batch number `before`), for small
        tables that every batch writes as a whole."""
        rows = self.all() if before is None else self.all().where(F.col("batch") < before)
        return rows.join(F.broadcast(rows.agg(F.max("batch").alias("batch"))), "batch", "left_semi").drop("batch")

    def latest_by_key(self, keys: list[str]) -> DataFrame:
        """The newest version of each key."""
        cols = [c for c in self.schema.fieldNames() if c not in keys]
        g = self.all().groupBy(*keys).agg(
            F.max_by(F.struct(*cols), F.col("batch")).alias("v")
        )
        return g.select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])

    def latest_group(self, group: list[str]) -> DataFrame:
        """All rows of the newest batch of each group (for tables rewritten
        group by group, such as a symbol's whole return history)."""
        a = self.all()
        newest = a.groupBy(*group).agg(F.max("batch").alias("batch"))
        return a.join(newest, [*group, "batch"], "left_semi").drop("batch")
