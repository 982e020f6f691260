"""Raw table access.

A warehouse folder holds one Parquet dataset per raw table
(`<base>/<name>.parquet`). Every read applies the table's explicit schema, so
Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volscope.schemas import RAW_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table `name` from `base_dir` with its declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
