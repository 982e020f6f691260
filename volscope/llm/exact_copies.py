"""Exact copies, found by a stream with one lasting entry per distinct text.

Arriving documents are reduced to small records (digest, doc_id, file). A
streaming aggregation keeps, for every digest ever seen, the identifier that
stays, how many documents had it and the file that holds its text. That state
lives in RocksDB on disk, never expires and is restored from the checkpoint
folder when an executor or the whole job is lost. Records of one digest are
added up before the shuffle, so a text with very many copies is no hot key.

A digest only proposes a copy. Every hit is then compared, byte by byte, with
the text it points to; texts that merely share a digest are grouped by their
own bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from volscope.llm.store import new_folder
from volscope.streaming.logs import BatchLog

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FILES_PER_BATCH = 2000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def records(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """What the stream needs of a document; a null text is empty."""
    return docs.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("digest"), F.input_file_name().alias("file"))


def follow_copies(spark: SparkSession, landing: str, state: str) -> tuple[StreamingQuery, BatchLog]:
    """Read all records that have landed and not been read before. Calling it
    again with the same `state` folder continues where the last call ended.
    The log gets the new entry of every digest that a batch touched."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # disk only as it fills
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    landed = spark.read.parquet(landing).schema
    seen = (
        session.readStream.schema(landed)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(landing)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "file")).alias("keep"), F.count("*").alias("n"))
    )
    log = BatchLog(spark, f"{state}/entries", seen.schema)
    query = (
        seen.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(log.write)
        .start()
    )
    return query, log


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id (of equal texts, the greatest
    doc_id), group_size, kept, digest. Null and empty texts are equal; an
    empty table gives no rows. Other columns of `docs` are not touched."""
    spark = docs.sparkSession
    landing = new_folder(spark, "text-records")
    records(docs, digest).write.parquet(landing)
    query, log = follow_copies(spark, landing, new_folder(spark, "seen-texts"))
    query.awaitTermination()
    entries = log.all().groupBy("digest").agg(F.max("keep").alias("keep"), F.max("n").alias("n"))
    found = spark.read.parquet(landing).drop("file").join(entries, "digest")
    alone = found.where("n = 1").select("doc_id", F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"), "digest")

    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hits = found.where("n > 1").select("digest", "doc_id", F.col("keep.doc_id").alias("first")).join(text, "doc_id")
    content = hits.where("doc_id = first").select("first", F.col("text").alias("content"))
    checked = hits.join(content, "first").select(
        "digest", "doc_id", F.when(F.col("text") != F.col("content"), F.col("text")).alias("other")
    )
    groups = checked.groupBy("digest", "other").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    same = (F.col("c.digest") == F.col("g.digest")) & F.col("c.other").eqNullSafe(F.col("g.other"))
    copies = checked.alias("c").join(groups.alias("g"), same).select("doc_id", "keep_id", "group_size", "c.digest")
    return alone.unionByName(copies).withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` without the documents whose text another one keeps."""
    return docs.join(exact_copies(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
