"""SentencePiece encoding and decoding where the texts are.

Texts are cut into units that no piece reaches across (spaces with the word
after them), and a slice of texts encodes each of its distinct units once. In a
byte-pair model the two neighbours whose common piece has the best score are
joined step by step, the leftmost if equal. All units of one length take a step
together, after which they are one symbol shorter. Characters without a piece
become bytes. Only the piece table is sent around: no word is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from volscope.llm import arrays as A
from volscope.llm.tokens import picked

SPACE = "▁"
#: Units of more characters are joined one by one, in n log n steps.
LONG = 48
#: Symbols are numbers of pieces, or code points after them, below 2 ** BITS.
BITS = 21


def piece_table(spark: SparkSession, path: str) -> DataFrame:
    """piece, id, score, bytes (hex) of a model with byte fallback. Its size
    is that of the vocabulary."""
    model, rows = SentencePieceProcessor(model_file=path), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((None, i, 0.0, piece[3:5]))
        elif not (model.is_control(i) or model.is_unknown(i)):
            rows.append((piece, i, model.get_score(i), piece.replace(SPACE, " ").encode().hex()))
    return spark.createDataFrame(rows, "piece string, id int, score double, bytes string")


class Joiner:
    """Joins characters to pieces."""

    def __init__(self, table: pd.DataFrame):
        self.zero = int(table.loc[table["piece"].isna() & (table["bytes"] == "00"), "id"].iloc[0])
        known = table[table["piece"].notna()]
        self.ids, n = known["id"].to_numpy(np.int32), len(known)
        # Lower ranks are joined first; the last one stands for no common piece.
        self.rank = np.append(np.unique(-known["score"], return_inverse=True)[1], n).astype(np.int32)
        number = {piece: i for i, piece in enumerate(known["piece"])}
        self.of_char = np.arange(n, n + 0x110000, dtype=np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_char[ord(" ")] = self.of_char[ord(SPACE)]

        def symbol(text: str) -> int | None:
            return int(self.of_char[ord(text)]) if len(text) == 1 else number.get(text)

        pairs = {}
        for piece, i in number.items():
            for k in range(1, len(piece)):
                a, b = symbol(piece[:k]), symbol(piece[k:])
                if a is not None and b is not None:
                    pairs[a << BITS | b] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.common = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    @cached_property
    def pairs(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.common.tolist()))

    def pieces_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common piece of each two neighbours, len(ids) if there is none."""
        key = a << BITS | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.common[at], len(self.ids))

    def join_long(self, symbols: list[int]) -> list[int]:
        """What is left of the symbols of one unit."""
        after, before, waiting = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1)), []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(symbols):
                piece = self.pairs.get(symbols[i] << BITS | symbols[j])
                if piece is not None:
                    heappush(waiting, (int(self.rank[piece]), i, j, symbols[i], symbols[j], piece))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while waiting:
            _, i, j, a, b, piece = heappop(waiting)
            if symbols[i] == a and symbols[j] == b and after[i] == j:
                symbols[i], symbols[j], after[i] = piece, -1, after[j]
                if after[i] < len(symbols):
                    before[after[i]] = i
                offer(before[i], i)
                offer(i, after[i])
        return [s for s in symbols if s >= 0]

    def join(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of the symbols of all units, end to end, and how many
        each unit has."""
        starts, done = np.cumsum(sizes) - sizes, []
        for i in np.flatnonzero(sizes > LONG):
            left = self.join_long(symbols[starts[i] : starts[i] + sizes[i]].tolist())
            done.append((np.array([i]), np.array([left])))
        units, now = np.zeros(0, np.int64), np.zeros((0, LONG), np.int64)
        common = np.zeros((0, LONG - 1), np.int64)
        for size in range(LONG, 0, -1):
            new = np.flatnonzero(sizes == size)
            these = symbols[starts[new][:, None] + np.arange(size)]
            units, now = np.concatenate([units, new]), np.concatenate([now, these])
            common = np.concatenate([common, self.pieces_of(these[:, :-1], these[:, 1:])])
            if size == 1:
                done.append((units, now))
                break
            at, rows = self.rank[common].argmin(1), np.arange(len(units))
            piece = common[rows, at]
            ends = piece == len(self.ids)
            done.append((units[ends], now[ends]))
            units, now, common, at, piece = (x[~ends] for x in (units, now, common, at, piece))
            rows = np.arange(len(units))
            now[rows, at] = piece
            now = now[np.arange(size) != at[:, None] + 1].reshape(len(at), size - 1)
            common = common[np.arange(size - 1) != at[:, None]].reshape(len(at), size - 2)
            for i, j in ((at - 1, at), (at, at + 1)):
                has = np.flatnonzero((i >= 0) & (j < size - 1))
                common[has, i[has]] = self.pieces_of(now[has, i[has]], now[has, j[has]])
        left = np.zeros(len(sizes), np.int64)
        for units, now in done:
            left[units] = now.shape[1]
        starts, out = np.cumsum(left) - left, np.zeros(left.sum(), np.int64)
        for units, now in done:
            out[starts[units][:, None] + np.arange(now.shape[1])] = now
        return out, left

    def encode(self, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units that lie end to end in `text`, and how many each has."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols, left = self.join(self.of_char[points].astype(np.int64), sizes)
        plain, single = symbols < len(self.ids), symbols[symbols >= len(self.ids)] - len(self.ids)
        width = np.ones(len(symbols), np.int64)
        width[~plain] += (single > 0x7F).astype(np.int64) + (single > 0x7FF) + (single > 0xFFFF)
        whole = np.repeat(plain, width)
        ids = np.zeros(len(whole), np.int32)
        ids[whole] = self.ids[symbols[plain]]
        ids[~whole] = np.frombuffer("".join(map(chr, single.tolist())).encode(), np.uint8).astype(np.int32) + self.zero
        return ids, A.row_sums(width, np.concatenate([[0], np.cumsum(left)]))

    def rows(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and where each text starts."""
        text = pc.replace_substring(pc.fill_null(column, ""), SPACE, " ")
        marked = pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise("", text, " "))
        data, rows = A.text_bytes(marked)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(rows), np.int64)
        gap, line = data == 32, data == 10
        first = line.copy()
        first[1:] |= line[:-1] | (gap[1:] & ~gap[:-1])
        first[rows[:-1][rows[:-1] < rows[1:]]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))
        which, distinct = pd.factorize(A.span_hashes(data, start, end))
        one = np.zeros(len(distinct), np.int64)
        one[which[::-1]] = np.arange(len(which))[::-1]
        size = end[one] - start[one]
        units = picked(data, start[one], size)
        chars = A.row_sums(units & 0xC0 != 0x80, np.concatenate([[0], np.cumsum(size)]))
        ids, sizes = self.encode(units.tobytes().decode("utf-8"), chars)
        total = np.concatenate([[0], np.cumsum(sizes[which])])
        return picked(ids, (np.cumsum(sizes) - sizes)[which], sizes[which]), total[np.searchsorted(start, rows)]


Batches = Iterator[pa.RecordBatch]


def encoder(pieces: DataFrame) -> Callable[[Batches], Batches]:
    """Turns batches of (doc_id, text) into (doc_id, ids)."""
    joiner = pieces.sparkSession.sparkContext.broadcast(Joiner(pieces.toPandas()))

    def encode(batches: Batches) -> Batches:
        for part in A.slices(batches):
            ids, rows = joiner.value.rows(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return encode


def decoder(pieces: DataFrame) -> Callable[[Batches], Batches]:
    """Turns batches of (doc_id, ids) into (doc_id, ids, raw), the bytes of each text."""
    table = pieces.select("id", "bytes").toPandas().set_index("id")["bytes"]
    # The last entry stands for all ids without a text.
    texts = [bytes.fromhex(x) for x in table.reindex(range(table.index.max() + 2), fill_value="")]
    shared = pieces.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(texts), np.uint8), np.array([len(x) for x in texts])))

    def decode(batches: Batches) -> Batches:
        data, sizes = shared.value
        starts, none = np.cumsum(sizes) - sizes, len(sizes) - 1
        for part in A.slices(batches, "ids", A.SLICE_BYTES // 4):
            lists = part.column("ids")
            ids = pc.fill_null(lists.flatten(), none).to_numpy(zero_copy_only=False)
            ids = np.where((ids < 0) | (ids > none), none, ids)
            count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], np.cumsum(count)])]
            raw = picked(data, starts[ids], sizes[ids]).tobytes()
            found = pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, found], ["doc_id", "ids", "raw"])

    return decode


def _ids_and_texts(table: DataFrame, step: Callable[[Batches], Batches]) -> DataFrame:
    kind = table.schema["doc_id"].dataType.simpleString()
    found = table.mapInArrow(step, f"doc_id {kind}, ids array<int>, raw binary")
    return found.select("doc_id", "ids", F.substring(F.decode("raw", "utf-8"), 2, 2**31 - 1).alias("text"))


def encode_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """doc_id and ids of each text; none for a null or empty one."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoder(pieces), f"doc_id {kind}, ids array<int>")


def decode_texts(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """doc_id and text of rows (doc_id, ids); empty for no ids. Ids that stand
    for no text, such as the end of a sequence, are left out."""
    return _ids_and_texts(encoded.select("doc_id", "ids"), decoder(pieces)).select("doc_id", "text")


def encode_and_decode(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """doc_id, ids, and the text that these decode to, by the same worker."""
    encode, decode = encoder(pieces), decoder(pieces)
    return _ids_and_texts(docs.select("doc_id", "text"), lambda batches: decode(encode(batches)))
