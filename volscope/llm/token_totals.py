"""Token totals by source, language and tokenizer version, kept by deltas.

A batch of changes says how many tokens documents have now: new documents,
revised counts, and deletions. Each is compared with the last count known for
that document, and only the signed difference is added to the totals, so a
batch costs what it changes and totals never have to be counted again.

A batch first writes the counts it brings to `counts/batch=<n>`, then its
signed sums to `deltas/batch=<n>`. Spark's success marker in the second folder
commits both. A batch that was committed is skipped when it comes again; one
that stopped midway is ignored by readers and written anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volscope.llm import arrays as A
from volscope.llm.tokens import token_ids
from volscope.streaming.logs import path_exists

COUNTS = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
DELTAS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, path: str, version: str) -> DataFrame:
    """The tokens of each document (0 for a null or empty text), in COUNTS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            _, rows = token_ids(part.column("text"), path)
            names = ["doc_id", "source", "lang"]
            columns = [*map(part.column, names), pa.array([version] * part.num_rows), pa.array(np.diff(rows))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "tokenizer", "n_tokens"])

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(count, COUNTS)


class TokenTotals:
    """Totals stored under `root`, a folder that all machines share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, kind: str, schema: str, before: int | None = None) -> DataFrame:
        """Rows of the committed batches (those under `before`)."""
        done, n = [], 0
        while path_exists(self.spark, f"{self.root}/deltas/batch={n}/_SUCCESS"):
            done.append(f"{self.root}/{kind}/batch={n}")
            n += 1
        if not done[:before]:
            return self.spark.createDataFrame([], f"{schema}, batch int")
        return self.spark.read.schema(f"{schema}, batch int").option("basePath", f"{self.root}/{kind}").parquet(*done[:before])

    def apply(self, batch: int, changes: DataFrame) -> bool:
        """Add batch number `batch` (they count from 0), rows of COUNTS; a null
        n_tokens deletes the document. Of several rows for a document and
        tokenizer the greatest count holds. False if it was there already."""
        if path_exists(self.spark, f"{self.root}/deltas/batch={batch}/_SUCCESS"):
            return False
        if batch and not path_exists(self.spark, f"{self.root}/deltas/batch={batch - 1}/_SUCCESS"):
            raise ValueError(f"batch {batch - 1} is missing")
        key, place = ["doc_id", "tokenizer"], ["source", "lang"]
        here = f"{self.root}/counts/batch={batch}"
        one = changes.groupBy(key).agg(F.max(F.struct("n_tokens", *place)).alias("x")).select(*key, "x.*")
        one.select("doc_id", *place, "tokenizer", "n_tokens").write.mode("overwrite").parquet(here)
        new = self.spark.read.schema(COUNTS).parquet(here)
        old = self._read("counts", COUNTS, batch).join(new.select(key), key, "left_semi")
        old = old.groupBy(key).agg(F.max_by(F.struct(*place, "n_tokens"), "batch").alias("x")).select(*key, "x.*")
        signed = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1))).where("n_tokens is not null")
        sums = signed.groupBy(*place, "tokenizer").agg(
            F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")
        )
        sums.write.mode("overwrite").parquet(f"{self.root}/deltas/batch={batch}")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, n_docs, n_tokens, where documents are left."""
        sums = self._read("deltas", DELTAS).groupBy("source", "lang", "tokenizer")
        return sums.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0")
