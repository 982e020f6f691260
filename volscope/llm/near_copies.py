"""Near copies: documents whose sets of word shingles overlap by 80 % or more.

Every set is reduced to a sketch by rounds of hashed bin placement: in a round
each shingle falls into one bin and leaves its hash there, the smallest of the
first round to reach a bin stays, and rounds go on until no bin is empty. So
every coordinate is filled, also for very short texts, and two sketches agree
in a share of bins that concentrates around the similarity of the sets. Bands
of coordinates propose candidates; a link counts only after the full sets have
been compared.

A large group of near copies is never paired off. In each band's bucket the
member with the smallest share of shingles of its own (the likely original) is
compared with the others. After that only pairs that still lie in different
components can matter, and of those only pairs whose shared part can be large
enough: a shingle that no other candidate has can't be in an intersection. In
crowded buckets the same holds for shingles that few members have, unless both
members of a pair have one of them; such pairs are found by that shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volscope.llm import arrays as A
from volscope.llm.components import components
from volscope.llm.store import stored

#: Two sets at 0.8 share no band with a probability of (1 - 0.8 ** 4) ** 32, or 5e-8.
BANDS, WIDTH = 32, 4
BINS = BANDS * WIDTH
EMPTY = np.uint64(2**64 - 1)
#: Members of a bucket that is searched through its rare shingles, which at most
#: RARE members of such buckets have.
CROWDED, RARE = 50, 20
SEEDS = A.mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(A.BASE))


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of `n` words of every text, sorted within a row,
    and where each row starts. A-Z count as a-z. A text of fewer words has one
    shingle, its whole sequence; a text without words has none."""
    data, rows = A.text_bytes(column)
    start, end, before = A.words(data, rows)
    h = A.span_hashes(data, start, end, A.LOWER_CODES)
    value, at = A.grams(h, before, n)
    row = A.row_numbers(before)[at]
    for k in range(1, n):
        few = np.flatnonzero(np.diff(before) == k)
        whole = sum((h[before[few] + j] * np.uint64(2 * j + 3) for j in range(k)), np.uint64(k))
        value, row = np.concatenate([value, A.mix(whole + np.zeros(len(few), np.uint64))]), np.concatenate([row, few])
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(rows)))


def sketches(value: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """BINS coordinates for each row; only rows without values stay EMPTY. The
    second half of the rounds fills one given bin each, so that all end full."""
    n = len(rows) - 1
    out, row = np.full(n * BINS, EMPTY), A.row_numbers(rows)
    for i, seed in enumerate(SEEDS):
        h = A.mix(value ^ seed)
        place = (h % np.uint64(BINS)).astype(np.int64) if i < BINS else i - BINS
        np.minimum.at(out, row * BINS + place, np.uint64(i << 55) | (h >> np.uint64(9)))
        short = (out.reshape(n, BINS) == EMPTY).any(1)[row]
        value, row = value[short], row[short]
        if not len(value):
            break
    return out.reshape(n, BINS)


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, the set's 128-bit identity (x, y) and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = np.arange(1, 2 * BINS, 2, dtype=np.uint64) * np.uint64(A.BASE)
        for part in A.slices(batches):
            value, rows = shingle_sets(part.column("text"), n)
            keys = A.mix((sketches(value, rows) * odd).reshape(-1, BANDS, WIDTH).sum(2, dtype=np.uint64))
            size = np.diff(rows)
            bands = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(BANDS * (size > 0))]), pa.int32()),
                pa.array(keys[size > 0].ravel().view(np.int64)),
            )
            x, y = (A.row_sums(A.mix(value ^ s).view(np.int64), rows) for s in SEEDS[:2])
            names = ["doc_id", "n_shingles", "x", "y", "bands"]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (size, x, y)), bands], names)

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, x long, y long, bands array<long>"
    )


def sets_of(docs: DataFrame, n: int) -> DataFrame:
    """doc_id and its distinct shingles."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches, limit=A.SLICE_BYTES // 4):
            value, rows = shingle_sets(part.column("text"), n)
            lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(value.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(gather, "doc_id long, shingles array<long>")


def overlap(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether `shared` elements of sets of `a` and `b` make them similar."""
    return 100 * shared >= percent * (a + b - shared)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("p")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("q")), "b"
    )
    shared = F.size(F.array_intersect("p", "q"))
    return both.where(overlap(shared, F.size("p"), F.size("q"), percent)).select("a", "b")


def pairs_across(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in one bucket but in different components that can be
    similar. `placed` has key, doc_id, size, common and component."""

    def joined(a: DataFrame, b: DataFrame, on: str, fits: Column = F.lit(True)) -> DataFrame:
        met = a.alias("a").join(b.alias("b"), (F.col(f"a.{on}") == F.col(f"b.{on}")) & (F.col("a.component") != F.col("b.component")) & fits)
        return met.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))

    def with_keys(members: DataFrame) -> DataFrame:
        return members.join(members.groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "doc_id")

    # Near copies share many buckets; they meet in the first of these only.
    fits = overlap(F.least("a.common", "b.common"), F.col("a.size"), F.col("b.size"), percent)
    fits &= F.col("a.key") == F.array_min(F.array_intersect("a.keys", "b.keys"))
    buckets = placed.groupBy("key").agg(F.count("*").alias("m"), F.mode("component", True).alias("main"))
    placed = placed.join(buckets, "key")
    few = with_keys(placed.where(f"m <= {CROWDED}"))

    crowd = placed.where(f"m > {CROWDED}")
    held = crowd.select("doc_id", "component").distinct().join(sets, "doc_id").select("doc_id", "component", F.explode("shingles").alias("s"))
    rare = held.groupBy("s").agg(F.count("*").alias("n")).where(f"n <= {RARE}").select("s")
    held = stored(held.join(rare, "s"), "rare-shingles")
    less = held.groupBy("doc_id").agg(F.count("*").alias("rare"))
    crowd = crowd.join(less, "doc_id", "left").withColumn("common", F.col("size") - F.coalesce("rare", F.lit(0)))
    crowd = stored(with_keys(crowd.where(100 * F.col("common") >= percent * F.col("size"))), "crowded-buckets")
    # Of any two components in a bucket one isn't its main one.
    aside = crowd.where("component <> main")
    return joined(few, few, "key", fits).union(joined(held, held, "s")).union(joined(aside, crowd, "key", fits)).distinct()


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest
    doc_id that it is linked with, directly or through others) and kept, which
    is true for that document alone. Texts without words, null ones included,
    are linked with nothing. Documents with equal sets are linked and count
    once in the search. Needs a checkpoint folder."""
    spark = docs.sparkSession
    signed = stored(signatures(docs, n), "signatures")
    some = signed.where("n_shingles > 0")
    first = some.groupBy("x", "y").agg(F.min("doc_id").alias("first"))
    # One document speaks for all with the same set.
    keys = some.join(first, ["x", "y"]).where("doc_id = first").select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("m")).where("m > 1").select("key")
    members = stored(keys.join(shared, "key"), "candidates")
    sets = stored(sets_of(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), n), "shingle-sets")

    lone = (
        sets.select("doc_id", F.explode("shingles").alias("s")).groupBy("s")
        .agg(F.count("*").alias("m"), F.min("doc_id").alias("doc_id")).where("m = 1")
        .groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    able = (
        sets.select("doc_id", F.size("shingles").cast("long").alias("size")).join(lone, "doc_id", "left")
        .select("doc_id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
        .where(100 * F.col("common") >= percent * F.col("size"))
    )
    members = stored(members.join(able, "doc_id"), "members")
    hubs = members.groupBy("key").agg(F.min(F.struct(-F.col("common") / F.col("size"), "doc_id", "size", "common")).alias("hub"))
    least = F.least("common", "hub.common")
    to_hub = members.join(hubs, "key").where(
        (F.col("doc_id") != F.col("hub.doc_id")) & overlap(least, F.col("size"), F.col("hub.size"), percent)
    )
    links = stored(verified(to_hub.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct(), sets, percent), "links")

    placed = members.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("key").agg(F.min("component").alias("u"), F.max("component").alias("v")).where("u < v")
    placed = stored(placed.join(split.select("key"), "key"), "split-buckets")
    more = verified(pairs_across(placed, sets, percent), sets, percent)

    found = components(links.union(more)).withColumnRenamed("node", "first")
    rest = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = (
        some.drop("bands").join(first, ["x", "y"]).join(found, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )
    return linked.unionByName(rest).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near copies."""
    return docs.join(near_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
