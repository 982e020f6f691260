"""Quality rules: counted defects, and a likelihood ratio against trusted text.

Texts are compared with two multinomials over hashed n-grams of bytes: one
from the whole corpus and one from the documents named as trusted. The mean
log ratio of a document's n-grams says whether it reads more like trusted text
than like the corpus at large; how low it may be follows from the trusted texts'
own ratios. Both multinomials cover every document; a task
adds its counts up before anything is shuffled, and what reaches the driver
is one number for each of the 2 ** BITS buckets, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volscope.llm import arrays as A

BITS = 18
GRAM = 4
#: A document is rejected if its mean log ratio is by more than MARGIN under the
#: one that all but a share of LOWEST of the trusted texts reach.
LOWEST = 0.01
MARGIN = 0.1
MIN_WORDS = 20
MAX_REPEAT_PCT = 30
WINDOW = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def gram_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each bucket of n-grams in all texts: bucket, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for part in A.slices(batches):
            for bucket, _ in A.byte_grams(*A.text_bytes(part.column("text")), GRAM, BITS):
                total += np.bincount(bucket, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    part = docs.select("text").mapInArrow(count, "bucket long, n long")
    return part.groupBy("bucket").agg(F.sum("n").alias("n"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """log(trusted share / corpus share) of every bucket, each count with one
    half added. Without any trusted text all ratios are 0."""
    both = (
        gram_counts(docs)
        .withColumnRenamed("n", "corpus")
        .join(gram_counts(trusted).withColumnRenamed("n", "good"), "bucket", "left")
        .toPandas()
    )
    corpus, good = np.full(1 << BITS, 0.5), np.full(1 << BITS, 0.5)
    corpus[both["bucket"]] += both["corpus"]
    good[both["bucket"]] += both["good"].fillna(0)
    if both["good"].isna().all():
        return np.zeros(1 << BITS, np.float32)
    return np.log(good / good.sum() * corpus.sum() / corpus).astype(np.float32)


def mean_ratios(data: np.ndarray, rows: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of the n-grams of each text, 0 without any."""
    n, total = np.zeros((2, len(rows) - 1))
    for bucket, row in A.byte_grams(data, rows, GRAM, BITS):
        n += np.bincount(row, minlength=len(n))
        total += np.bincount(row, ratios[bucket], minlength=len(n))
    return total / np.maximum(n, 1)


def least_ratio(trusted: DataFrame, ratios: Broadcast) -> float:
    """The mean log ratio that a document needs. Rounding bounds the number of
    different values that the percentile is taken from."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            found = mean_ratios(*A.text_bytes(part.column("text")), ratios.value)
            yield pa.RecordBatch.from_arrays([pa.array(found)], ["ratio"])

    found = trusted.select("text").mapInArrow(measure, "ratio double")
    low = found.agg(F.percentile(F.round("ratio", 3), LOWEST)).first()[0]
    return -np.inf if low is None else low - MARGIN


def defects(data: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: words, characters in words, symbols, repeated lines,
    and words inside a run of WINDOW words that the text has twice or more."""
    n = len(rows) - 1
    solid = ~A.SPACE[data]
    start, end, before = A.words(data, rows)
    owner = A.row_numbers(before)

    line_start, line_end, lines = A.runs(data != 10, rows)
    inked = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_row = A.row_numbers(lines)[inked]
    h = A.span_hashes(data, line_start[inked], line_end[inked])
    again = equal_before(h, line_row)

    g, at = A.grams(A.span_hashes(data, start, end), before, WINDOW)
    order = np.lexsort((g, owner[at]))
    same = (g[order][1:] == g[order][:-1]) & (owner[at][order][1:] == owner[at][order][:-1])
    twice = np.zeros(len(g), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    depth = np.zeros(len(start) + 1, np.int64)
    depth[at[twice]] += 1
    np.subtract.at(depth, at[twice] + WINDOW, 1)
    return {
        "n_words": np.diff(before),
        "word_chars": A.row_sums(solid & (data & 0xC0 != 0x80), rows),
        "n_symbols": A.row_sums(SYMBOLS[data], rows),
        "n_dup_lines": np.bincount(line_row[again], minlength=n),
        "n_repeat_words": A.row_sums(np.cumsum(depth)[:-1] > 0, before),
    }


def equal_before(h: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Positions whose value occurs earlier in the same row."""
    order = np.lexsort((h, row))
    same = (h[order][1:] == h[order][:-1]) & (row[order][1:] == row[order][:-1])
    return order[1:][same]


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per document: doc_id, the five counts of `defects`, base_failed
    (under MIN_WORDS words, or over MAX_REPEAT_PCT percent of them repeated),
    ratio (mean log ratio of its n-grams) and kept.

    `trusted` holds texts to resemble. A null text is empty; texts too short
    for an n-gram have ratio 0. Documents with equal texts get equal verdicts.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))
    least = least_ratio(trusted, ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            data, rows = A.text_bytes(part.column("text"))
            out = defects(data, rows)
            ratio = mean_ratios(data, rows, ratios.value)
            failed = (out["n_words"] < MIN_WORDS) | (
                100 * out["n_repeat_words"] > MAX_REPEAT_PCT * out["n_words"]
            )
            columns = {"doc_id": part.column("doc_id")} | {k: pa.array(v) for k, v in out.items()}
            columns |= {"base_failed": failed, "ratio": ratio, "kept": ~failed & (ratio >= least)}
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, ratio double, kept boolean",
    )
