"""Packing documents into training sequences of a fixed size.

Only the number of pieces of each length matters for a good packing, and there
are at most `size` lengths. So the plan is made from that histogram, however
many documents there are: the longest piece left opens a sequence, a subset-sum
table over bit sets finds the combination of available lengths that leaves the
least slack, and the combination is taken as often as the counts allow. Spark
then gives every piece its place: the k-th piece of a length gets the k-th slot
that the plan has for that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volscope.llm import arrays as A
from volscope.llm.store import stored
from volscope.llm.tokens import token_ids

SEQUENCE = 4096
#: Pieces ranked together in one window.
RANKED = 50_000


def pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE) -> DataFrame:
    """Tokens of each document, with `end_id` after it, cut every `size`:
    doc_id, piece, start, length and the crc32 of its ids as 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            ids, rows = token_ids(part.column("text"), tokenizer, end_id)
            data, n = memoryview(ids.astype("<u4")).cast("B"), -(-np.diff(rows) // size)
            piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = piece * size
            length = np.minimum(np.repeat(np.diff(rows), n) - start, size)
            at = np.repeat(rows[:-1], n) + start
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at, at + length)]
            doc = part.column("doc_id").take(pa.array(np.repeat(np.arange(part.num_rows), n)))
            columns = [doc, *map(pa.array, (piece.astype(np.int32), start, length)), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Of the multisets of the available lengths that fit into `room`, one with
    the greatest sum; longer pieces are preferred. Bit s of a set says that
    some combination of the lengths seen so far has the sum s."""
    sums, steps, mask = 1, [], (2 << room) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:
            take = min(take, left)
            grown = (sums | sums << take * length) & mask
            if grown != sums:
                steps.append((length, take, sums))
                sums = grown
            left, take = left - take, 2 * take
        if sums >> room:
            break
    at, found = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            found[length] = found.get(length, 0) + take
            at -= take * length
    return found


def plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """Sequences as (how many, {length: how many of it in each})."""
    left, out = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest({k: v for k, v in rest.items() if v}, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        out.append((times, chosen))
        left = {k: v for k, v in ((k, v - times * chosen.get(k, 0)) for k, v in left.items()) if v}
    return out


def slots(made: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, rank of the first piece, first sequence, pieces of this
    length in a sequence, their offset), sorted."""
    rank, sequence, out = {}, 0, []
    for times, chosen in made:
        offset = 0
        for length in sorted(chosen, reverse=True):
            n = chosen[length]
            out.append((length, rank.get(length, 0), sequence, n, offset))
            rank[length] = rank.get(length, 0) + times * n
            offset += n * length
        sequence += times
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def packed(cut: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """`cut` (doc_id, piece, length and more) with sequence_id and offset.
    Pieces in a sequence follow each other without a gap. Equal lengths are
    told apart by doc_id and piece; an empty table stays empty."""
    cut = stored(cut, "pieces")
    counts = {k: v for k, v in cut.groupBy("length").count().collect()}
    share = 1 + sum(counts.values()) // RANKED
    table = cut.sparkSession.sparkContext.broadcast(slots(plan(counts, size)))

    dealt = cut.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(share)))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    base = dealt.groupBy("length", "deal").count().select(
        "length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("length", "deal").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(base, ["length", "deal"])
    ranked = ranked.select(*cut.columns, (F.col("rank") + F.col("base")).alias("rank"))

    names = cut.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, n, offset = table.value.T
        for part in batches:
            own, rank = (part.column(x).to_numpy() for x in ("length", "rank"))
            at = np.searchsorted((length << 48) + first, (own << 48) + rank, side="right") - 1
            nth = rank - first[at]
            to = [sequence[at] + nth // n[at], offset[at] + nth % n[at] * own]
            columns = [part.column(x) for x in names] + list(map(pa.array, to))
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in cut.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
