"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from volscope.sources.sinks import scratch_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone, under the folder `spark.checkpoint.dir` names."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and read it back: what builds on it starts from files
    that every executor can read, also after executors are lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
