"""A quality score from naive Bayes support vectors.

A text is the set of its hashed byte n-grams. Each n-gram is weighted by the
log ratio of how common it is among good and among bad texts, counted over all
labelled texts; a linear hinge-loss model is then fitted to the weighted sets
by dual coordinate descent. That last step works on a bounded sample, so one
machine can do it at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volscope.llm import arrays as A

BITS = 18
GRAM = 4
#: Labelled texts, about, that the linear model is fitted to.
FITTED = 5_000
PASSES = 10
COST = 10.0
#: Turns the distance from the plane into a score.
STEEPNESS = 4.0


def gram_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of n-grams of each text, and where each text starts."""
    small = np.uint32 if len(column) < 1 << (32 - BITS) else np.int64  # sorts faster
    pieces = A.byte_grams(*A.text_bytes(column), GRAM, BITS)
    keys = np.sort(np.concatenate([(row << BITS | bucket).astype(small) for bucket, row in pieces]))
    seen = keys[np.diff(keys, prepend=keys[:1] + 1) != 0].astype(np.int64)
    return seen & ((1 << BITS) - 1), np.searchsorted(seen, np.arange(len(column) + 1) << BITS)


def weighted(ratio: np.ndarray, bucket: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log ratios of the buckets of each row, scaled to a length of 1."""
    value = ratio[bucket]
    total = np.concatenate([[0], np.cumsum(value.astype(np.float64) ** 2)])
    length = np.sqrt(np.maximum(total[rows[1:]] - total[rows[:-1]], 1e-12))
    return value / np.repeat(length, np.diff(rows))


@dataclass(frozen=True)
class Model:
    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """From 0 to 1, higher for better; an empty text gets the bias alone."""
        bucket, rows = gram_sets(column)
        total = np.concatenate([[0], np.cumsum(weighted(self.ratio, bucket, rows) * self.weight[bucket])])
        return 1 / (1 + np.exp(-STEEPNESS * (total[rows[1:]] - total[rows[:-1]] + self.bias)))


def separate(sets: list[np.ndarray], values: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the plane with the least hinge loss."""
    weight, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(sets))
    order, sign = np.random.default_rng(0), np.where(good, 1.0, -1.0)
    for _ in range(PASSES):
        for i in order.permutation(len(sets)):
            at, x = sets[i], values[i]
            slope = sign[i] * (weight[at] @ x + bias) - 1
            new = min(max(alpha[i] - slope / (x @ x + 1), 0.0), COST)
            step, alpha[i] = (new - alpha[i]) * sign[i], new
            weight[at] += step * x
            bias += step
    return weight, bias


def fit(labelled: DataFrame) -> Model:
    """Learn from `labelled` (doc_id, text, good). Rows without a label are
    ignored, a null text is empty. With one class alone every score leans its
    way. doc_id only serves to draw the sample, so that copies of a text are in
    it as often as among all rows."""
    labelled = labelled.where("good is not null").select("doc_id", "text", "good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for part in A.slices(batches):
            bucket, rows = gram_sets(part.column("text"))
            good = part.column("good").to_numpy(zero_copy_only=False)
            total += np.bincount(bucket + (np.repeat(good, np.diff(rows)).astype(np.int64) << BITS), minlength=2 << BITS).reshape(2, -1)
        seen = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (seen, total[0][seen], total[1][seen]))), ["bucket", "bad", "good"])

    counts = labelled.mapInArrow(count, "bucket long, bad long, good long").groupBy("bucket").sum("bad", "good").toPandas()
    shares = np.ones((2, 1 << BITS))
    shares[:, counts["bucket"]] += counts[["sum(bad)", "sum(good)"]].to_numpy().T
    shares /= shares.sum(1, keepdims=True)
    ratio = np.log(shares[1] / shares[0]).astype(np.float32)

    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(part < FITTED / max(labelled.count(), 1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for each in A.slices(batches):
            bucket, rows = gram_sets(each.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([lists, each.column("good")], ["grams", "good"])

    rows = sample.mapInArrow(sets, "grams array<int>, good boolean").toArrow()
    found = [x.values.to_numpy() for x in rows.column("grams")]
    values = [weighted(ratio, x, np.array([0, len(x)])) for x in found]
    weight, bias = separate(found, values, rows.column("good").to_numpy())
    return Model(ratio, weight.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every document, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            scores = shared.value.scores(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
