"""Token ids in compressed blocks, in the order of doc_id.

A segment holds the ids of some neighbouring documents in blocks of BLOCK ids.
Each block stores its smallest id and the differences to it, packed at the
width that fits PERCENT percent of them. The others are exceptions, kept whole
in a list of (position, difference). The layout of a segment, little-endian:

    uint32      number of ids
    uint32[b]   where each block starts, in bytes from the end of this index
    blocks      uint32 minimum, uint8 width, uint8 number of exceptions,
                packed differences (BLOCK * width bits),
                uint8 positions and uint32 differences of the exceptions

Any block can so be read by itself. Segments are values of a Parquet table
next to the doc_ids and sizes of their documents, which gives them Spark's
commit protocol and any file system that Spark can reach.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from volscope.llm import arrays as A
from volscope.llm.tokens import token_ids

BLOCK = 128
PERCENT = 90
SEGMENT_IDS = 1 << 18
#: Rows sorted together in one range of doc_ids.
RANGE_ROWS = 5_000


def pack(ids: np.ndarray) -> bytes:
    """Ids below 2 ** 32 as a segment."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.uint32(0).tobytes()
    grid = np.concatenate([ids, np.full(blocks * BLOCK - n, ids[-1])]).astype(np.uint32).reshape(blocks, BLOCK)
    low = grid.min(1)
    rest = grid - low[:, None]
    most = np.partition(rest, BLOCK * PERCENT // 100, 1)[:, BLOCK * PERCENT // 100]
    width = np.frexp(most.astype(np.float64))[1].astype(np.uint8)
    over = rest >> np.minimum(width, 31)[:, None] > (width == 32)[:, None]
    packed: list[bytes] = [b""] * blocks
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        bits = (rest[at][:, :, None] >> np.arange(w, dtype=np.uint32) & 1).astype(np.uint8)
        for i, x in zip(at, np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")):
            packed[i] = x.tobytes()
    out = []
    for i in range(blocks):
        where = np.flatnonzero(over[i])
        head = low[i].tobytes() + bytes([width[i], len(where)])
        out.append(head + packed[i] + where.astype(np.uint8).tobytes() + rest[i, where].tobytes())
    starts = np.cumsum([0, *map(len, out[:-1])]).astype(np.uint32)
    return np.uint32(n).tobytes() + starts.tobytes() + b"".join(out)


def unpack(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks `first` to `last` (exclusive; all by default)."""
    n = int(np.frombuffer(segment, np.uint32, 1)[0])
    blocks = -(-n // BLOCK)
    starts = np.frombuffer(segment, np.uint32, blocks, 4).astype(np.int64) + 4 + 4 * blocks
    data, starts = np.frombuffer(segment, np.uint8), starts[first:last]
    if not len(starts):
        return np.zeros(0, np.uint32)
    head = data[starts[:, None] + np.arange(6)]
    low, width, extra = np.ascontiguousarray(head[:, :4]).view(np.uint32)[:, 0], head[:, 4], head[:, 5]
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        bits = np.unpackbits(data[starts[at][:, None] + 6 + np.arange(BLOCK // 8 * int(w))], axis=1, bitorder="little")
        for k in range(w):
            out[at] |= bits.reshape(len(at), BLOCK, w)[:, :, k].astype(np.uint32) << np.uint32(k)
    for i in np.flatnonzero(extra):
        a, m = starts[i] + 6 + BLOCK // 8 * int(width[i]), int(extra[i])
        out[i, data[a : a + m]] = np.frombuffer(segment, np.uint32, m, a + m)
    return (out + low[:, None]).ravel()[: n - first * BLOCK]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts, `end_id` after each, and write them in ascending order
    of doc_id. A null text is empty. Documents are never split between
    segments; range and segment number the segments in that order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, part_id = 0, TaskContext.get().partitionId()
        for part in A.slices(batches):
            ids, rows = token_ids(part.column("text"), tokenizer, end_id)
            at = 0
            while at < part.num_rows:
                to = max(at + 1, int(np.searchsorted(rows, rows[at] + SEGMENT_IDS, side="right")) - 1)
                value = {
                    "range": [part_id], "segment": [segment], "doc_ids": [part.column("doc_id")[at:to].to_pylist()],
                    "sizes": [np.diff(rows[at : to + 1])], "ids": [pack(ids[rows[at] : rows[to]])],
                }
                yield pa.RecordBatch.from_pydict(value, SEGMENTS)
                at, segment = to, segment + 1

    ranges = 1 + docs.count() // RANGE_ROWS
    ordered = docs.select("doc_id", "text").repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SEGMENT_COLUMNS).write.option("compression", "none").parquet(path)


SEGMENT_COLUMNS = "range int, segment int, doc_ids array<long>, sizes array<long>, ids binary"
SEGMENTS = pa.schema(
    {"range": pa.int32(), "segment": pa.int32(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "ids": pa.binary()}
)


def segment_starts(files: DataFrame) -> DataFrame:
    """(range, segment, before): ids in all earlier segments. Sums of whole
    ranges come first, so only one small row for each range is ordered at once."""
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = files.select("range", "segment", size.alias("n"))

    def so_far(*group: str) -> WindowSpec:
        return Window.partitionBy(*group[:-1]).orderBy(group[-1]).rowsBetween(Window.unboundedPreceding, -1)

    ranges = sizes.groupBy("range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(so_far("range")), F.lit(0)).alias("ahead"))
    within = F.coalesce(F.sum("n").over(so_far("range", "segment")), F.lit(0))
    return sizes.withColumn("within", within).join(ranges, "range").select(
        "range", "segment", (F.col("ahead") + F.col("within")).alias("before")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files at `path`: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 (of its ids as 32-bit integers)."""
    files = spark.read.schema(SEGMENT_COLUMNS).parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for x in part.to_pylist():
                ids = memoryview(unpack(x["ids"]).astype("<u4")).cast("B")
                ends = np.cumsum(x["sizes"])
                starts = ends - x["sizes"]
                crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends)]
                place = [np.full(len(ends), x[c]) for c in ("range", "segment")]
                columns = [*place, x["doc_ids"], starts, x["sizes"], crc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["range", "segment", "doc_id", "start", "n_tokens", "ids_crc32"]
                )

    found = files.mapInArrow(read, "range long, segment long, doc_id long, start long, n_tokens long, ids_crc32 long")
    start = F.col("start") + F.col("before")
    return found.join(segment_starts(files), ["range", "segment"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
