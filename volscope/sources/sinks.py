"""Result sinks and the shared working folder.

Jobs that keep state between runs (streams, batch merges, lineage cuts) work
under the cluster's shared checkpoint folder, `spark.checkpoint.dir`, and
never in a machine-local temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_results(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write a result table. CSV gets a header row; Parquet keeps types. Earlier
    results at `path` are left alone unless `mode` says otherwise."""
    writer = df.write.mode(mode).format(format)
    if format == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def scratch_root(spark: SparkSession) -> str:
    """The shared working folder: the one the cluster names in
    `spark.checkpoint.dir`, or else one inside the session's warehouse, which
    all machines share as well."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        found = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = found.get() if found.isDefined() else None
    return (value or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a new version of a table under the shared working folder and
    read it back. Earlier versions stay, so readers of one aren't disturbed."""
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/tables/{name}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    write_results(df, path)
    return spark.read.schema(df.schema).parquet(path)


def newest_saved(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete version of a table that `saved` wrote."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    done = files.Path(f"{scratch_root(spark)}/tables/{name}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        raise FileNotFoundError(f"no table {name} has been saved")
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in found))
