"""Passages that occur more than once, found with longest-previous-factor arrays.

Every string of LENGTH bytes has an anchor, the GRAM bytes in it whose hash is
smallest (the leftmost if equal). Equal strings have equal anchors, so only
strings with the same anchor need comparing. Neighbouring strings mostly share
their anchor and travel as one window of text, of which first only hashes are
shuffled: anchors that occur once end there, and windows that occur again as a
whole are repeats throughout.

What is left are different windows around one anchor. Their texts are dealt
out by anchor in blocks of a bounded size. In a block the strings are put into
suffix order; for each, the nearest neighbours in that order that begin earlier
in the corpus (the previous and next smaller positions) include its longest
earlier match. Anchors with more windows than fit into a block are settled by
hashes of their single strings, which are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volscope.llm import arrays as A
from volscope.llm.store import stored

LENGTH = 200
GRAM = 32
PLACE_BITS = 28
#: Windows of text in a block, on average, and most of one anchor.
BLOCK_WINDOWS = 4_000
CROWD = 10_000


def least_in_windows(key: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours."""
    done = 1
    while 2 * done <= width:
        key, done = np.minimum(key[:-done], key[done:]), 2 * done
    return np.minimum(key[: len(key) - (width - done)], key[width - done :])


def windows_of(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: first string, number of strings, hash
    of the anchor, row."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.view(np.uint64), none
    at = np.arange(len(data) - GRAM + 1)
    h = A.span_hashes(data, at, at + GRAM)
    place = np.uint64((1 << PLACE_BITS) - 1)
    anchor = least_in_windows(h & ~place | at.astype(np.uint64), length - GRAM + 1) & place
    row = A.row_numbers(rows)
    anchor = np.where(row[: len(anchor)] == row[length - 1 :], anchor.astype(np.int64), -1)
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    n = np.diff(first, append=len(anchor))
    inside = anchor[first] >= 0
    first, n = first[inside], n[inside]
    return first, n, h[anchor[first]], row[first]


def windows(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, at, n (strings), anchor and window (hashes)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            data, rows = A.text_bytes(part.column("text"))
            first, n, anchor, row = windows_of(data, rows, length)
            whole = A.span_hashes(data, first, first + n + length - 1)
            columns = [part.column("doc_id").take(pa.array(row)), pa.array((first - rows[row]).astype(np.int32))]
            columns += [pa.array(n.astype(np.int32)), *(pa.array(x.view(np.int64)) for x in (anchor, whole))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "n", "anchor", "window"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, at int, n int, anchor long, window long")


def nearest_smaller(order: np.ndarray) -> np.ndarray:
    """For each value the index of the last smaller one before it, or -1. All
    jump at once, each over values known to be greater than the one it is at."""
    to, todo = np.arange(-1, len(order) - 1), np.arange(len(order))
    while len(todo):
        todo = todo[(to[todo] >= 0)]
        todo = todo[order[to[todo]] > order[todo]]
        to[todo] = to[to[todo]]
    return to


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, most: int, later: bool = False) -> np.ndarray:
    """For the string at each of `starts` (ascending), how many bytes, up to
    `most`, it has in common with one at an earlier start, or with `later` at
    any other start."""
    padded = np.concatenate([data, np.zeros(most + 8, np.uint8)])
    packed = np.zeros(len(data) + most, np.uint64)
    for j in range(8):
        packed = packed << np.uint64(8) | padded[j : j + len(packed)]
    ranks = {k: packed >> np.uint64(64 - 8 * k) for k in (1, 2, 4)}
    rank, k = np.unique(packed, return_inverse=True)[1], 8
    ranks[8] = rank.astype(np.int32)
    while 2 * k <= most:
        pair = rank * np.int64(len(packed) + 1)
        pair[: len(pair) - k] += rank[k:] + 1
        rank, k = np.unique(pair, return_inverse=True)[1], 2 * k
        ranks[k] = rank.astype(np.int32)
    # `k` bytes and the last `k` bytes cover all `most` bytes.
    suffixes = np.lexsort((starts, rank[starts + most - k], rank[starts]))
    at = starts[suffixes]
    best = np.zeros(len(at), np.int64)
    for age in (at, -at) if later else (at,):
        before, after = nearest_smaller(age), nearest_smaller(age[::-1])[::-1]
        for near in (before, np.where(after < 0, -1, len(at) - 1 - after)):
            mine = np.flatnonzero(near >= 0)
            a, b, common = at[mine], at[near[mine]], np.zeros(len(mine), np.int64)
            for size in sorted(ranks, reverse=True) * 2:
                here = np.minimum(np.stack([a, b]) + common, len(packed) - 1)
                common += size * ((common + size <= most) & (ranks[size][here[0]] == ranks[size][here[1]]))
            best[mine] = np.maximum(best[mine], common)
    out = np.zeros(len(starts), np.int64)
    out[suffixes] = best
    return out


def repeats_in_block(table: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """Strings of a block that occur before, or (unless `keep_first`) anywhere
    else in it, as runs: doc_id, start, end."""
    table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])
    data, rows = A.text_bytes(pa.concat_arrays([x.cast(pa.large_binary()) for x in table.column("text").chunks]))
    n, at = (table.column(x).to_numpy().astype(np.int64) for x in ("n", "at"))
    row = np.repeat(np.arange(len(n)), n)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    common = longest_previous_factors(data, rows[row] + inner, length, later=not keep_first)
    first, end, _ = A.runs(common >= length, np.concatenate([[0], np.cumsum(n)]))
    start = at[row[first]] + inner[first]
    doc = table.column("doc_id").take(pa.array(row[first]))
    return pa.table({"doc_id": doc, "start": start, "end": start + (end - first) + length - 1})


def texts_of(docs: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """`spans` (doc_id, at, n and more) with their text as bytes."""
    some = spans.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "anchor", "copies")).alias("spans"))
    whole = docs.select("doc_id", F.encode("text", "utf-8").alias("text")).join(some, "doc_id")
    return whole.select("doc_id", "text", F.explode("spans").alias("s")).select(
        "doc_id", "s.*", F.substring("text", F.col("s.at") + 1, F.col("s.n") + length - 1).alias("text")
    )


def single_strings(crowded: DataFrame, length: int) -> DataFrame:
    """doc_id, at, copies and the hash of each single string in windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            data, rows = A.text_bytes(part.column("text"))
            n, at = (part.column(x).to_numpy().astype(np.int64) for x in ("n", "at"))
            row = np.repeat(np.arange(len(n)), n)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = rows[row] + inner
            h = A.span_hashes(data, start, start + length).view(np.int64)
            out = part.select(["doc_id", "anchor", "copies"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(at[row] + inner), pa.array(h)], ["doc_id", "anchor", "copies", "at", "string"])

    return crowded.select("doc_id", "anchor", "copies", "at", "n", "text").mapInArrow(
        cut, "doc_id long, anchor long, copies long, at long, string long"
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Bytes covered by a string of `length` bytes that occurs more than once:
    doc_id, start, end (exclusive), possibly overlapping. With `keep_first` the
    first occurrence, by doc_id and place, isn't listed. Texts are compared as
    UTF-8; null and short texts have no spans, and no match crosses texts.
    `length` is from 128 to 255."""
    found = stored(windows(docs, length), "text-windows")
    # Written first, so that Spark can split an anchor with very many windows.
    common = stored(found.groupBy("anchor").agg(F.count("*").alias("m")).where("m > 1").select("anchor"), "common-anchors")
    found = stored(found.join(common, "anchor"), "common-windows")
    kinds = found.groupBy("anchor", "window").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at", "n")).alias("first"))
    kinds = stored(kinds, "window-kinds")

    whole = found.join(kinds.where("copies > 1").select("anchor", "window", "first"), ["anchor", "window"])
    if keep_first:
        whole = whole.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") != F.col("first.at")))
    whole = whole.select("doc_id", F.col("at").cast("long").alias("start"), (F.col("at") + F.col("n") + length - 1).cast("long").alias("end"))

    mixed = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed-anchors")
    open_ = kinds.join(mixed, "anchor").select("anchor", "copies", "kinds", "first.*")
    text = stored(texts_of(docs, open_, length).join(mixed, "anchor"), "mixed-windows")

    blocks = 1 + text.count() // BLOCK_WINDOWS
    few = text.where(f"kinds <= {CROWD}").withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)))
    matched = few.select("block", "doc_id", "at", "n", "text").groupBy("block").applyInArrow(
        lambda table: repeats_in_block(table, length, keep_first), "doc_id long, start long, end long"
    )
    single = single_strings(text.where(f"kinds > {CROWD}"), length)
    counted = single.groupBy("anchor", "string").agg(F.sum("copies").alias("m"), F.min(F.struct("doc_id", "at")).alias("first"))
    again = single.join(counted.where("m > 1"), ["anchor", "string"])
    if keep_first:
        again = again.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") != F.col("first.at")))
    again = again.select("doc_id", F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    return whole.union(matched).union(again)


def cut_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the bytes that are left."""
    spans = repeated_spans(docs, length, keep_first).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            data, rows = A.text_bytes(part.column("text"))
            depth = np.zeros(len(data) + 1, np.int64)
            for name, step in (("starts", 1), ("ends", -1)):
                lists = part.column(name)
                row = lists.value_parent_indices().to_numpy()
                np.add.at(depth, rows[row] + lists.flatten().to_numpy(), step)
            gone = np.cumsum(depth)[:-1] > 0
            _, _, runs = A.runs(gone, rows)
            removed = A.row_sums(gone, rows)
            left = np.concatenate([[0], np.cumsum(np.diff(rows) - removed)])
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            columns = [part.column("doc_id"), *map(pa.array, (np.diff(rows), removed, np.diff(runs))), kept.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
