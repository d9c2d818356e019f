"""Packing of tokenized documents into sequences of fixed length by best-two-fit.

A sequence is filled greedily with the longest piece that still fits. If a gap
remains, its smallest piece may give way to two unpacked ones that fill the
widened gap more tightly. Only documents longer than a sequence are cut.

Pieces are dealt evenly to tasks of a bounded number of pieces, which pack
independently; each leaves about one sequence unfilled. A null text counts as
empty and still gets its end mark. Repeated rows are packed like any others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.bpe import quick_codec
from tickerbook.llm.graph import stored

LENGTH = 2048
#: Pieces that one task packs: enough to fill sequences tightly, few enough for its memory.
PIECES_AT_ONCE = 100_000
END = (0).to_bytes(4, "little")


def cut(total: int, length: int = LENGTH) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first, which takes the rest."""
    start, size = 0, total % length or min(total, length)
    while start < total:
        yield start, size
        start, size = start + size, length


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, key: str = "doc_id") -> DataFrame:
    """``key, piece, start, length, ids_crc32`` for each piece of each document's ids with the end mark."""
    docs = docs.select(key, F.col("text").alias("_text"))

    def run(batches):
        encode = quick_codec(tokenizer).encode
        for batch in batches:
            rows, at = [], []
            for i, text in enumerate(batch.column(1)):
                ids = b"".join(encode(text.as_py() or "")) + END
                for piece, (start, size) in enumerate(cut(len(ids) // 4, length)):
                    rows.append((piece, start, size, crc32(ids[4 * start : 4 * (start + size)])))
                    at.append(i)
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            names = [key, "piece", "start", "length", "ids_crc32"]
            arrays = [pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *arrays], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


class _Unpacked:
    """Pieces not packed yet, by size. The sizes at hand are the set bits of one integer."""

    def __init__(self, sizes: np.ndarray, length: int):
        order = np.argsort(sizes, kind="stable")
        ends = np.searchsorted(sizes[order], np.arange(length + 2))
        self.of = [order[ends[s] : ends[s + 1]].tolist() for s in range(length + 1)]
        self.length = length
        self.sizes = sum(1 << s for s in range(1, length + 1) if self.of[s])
        self.mirrored = sum(1 << (length - s) for s in range(1, length + 1) if self.of[s])

    def largest(self, room: int) -> int:
        """The largest size that fits the room; 0 if none does."""
        return max((self.sizes & ((2 << room) - 1)).bit_length() - 1, 0)

    def take(self, size: int) -> int:
        piece = self.of[size].pop()
        if not self.of[size]:
            self.sizes ^= 1 << size
            self.mirrored ^= 1 << (self.length - size)
        return piece

    def put(self, size: int, piece: int) -> None:
        if not self.of[size]:
            self.sizes ^= 1 << size
            self.mirrored ^= 1 << (self.length - size)
        self.of[size].append(piece)

    def best_two(self, room: int, over: int) -> tuple[int, int] | None:
        """Two sizes with the largest sum that fits the room and exceeds ``over``."""
        for total in range(room, over, -1):
            both = self.sizes & (self.mirrored >> (self.length - total))
            if not total % 2 and both >> (total // 2) & 1 and len(self.of[total // 2]) < 2:
                both ^= 1 << (total // 2)
            if both:
                size = both.bit_length() - 1
                return size, total - size
        return None


def best_two_fit(sizes: np.ndarray, length: int = LENGTH) -> Iterator[list[int]]:
    """Sequences as lists of positions in ``sizes``, each size between 1 and ``length``."""
    unpacked = _Unpacked(sizes, length)
    while unpacked.sizes:
        packed, room = [], length
        while size := unpacked.largest(room):
            packed.append((size, unpacked.take(size)))
            room -= size
        if room and len(packed) > 1:
            size, piece = packed[-1]  # the last one taken is the smallest
            if two := unpacked.best_two(room + size, size):
                packed[-1:] = [(s, unpacked.take(s)) for s in two]
                unpacked.put(size, piece)
        yield [piece for _, piece in packed]


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, a piece's place in its sequence; pieces have a column ``length``."""
    tasks = -(-pieces.count() // PIECES_AT_ONCE) or 1
    at = pieces.columns.index("length")

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        sizes = table.column(at).to_numpy()
        order, sequence, offset = [], [], []
        for number, members in enumerate(best_two_fit(sizes, length)):
            place = 0
            for piece in members:
                order.append(piece)
                sequence.append(number)
                offset.append(place)
                place += int(sizes[piece])
        table = table.take(pa.array(order, pa.int64()))
        table = table.append_column("sequence_id", pa.array(sequence, pa.int64()))
        yield from table.append_column("offset", pa.array(offset, pa.int64())).to_batches(max_chunksize=10_000)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = pieces.repartition(tasks).mapInArrow(run, f"{fields}, sequence_id long, offset long")
    # Tasks number their sequences from 0: the task's own number tells them apart.
    return packed.withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence_id"))


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenize ``docs`` and pack them; one row per piece."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(tokenized_pieces(docs, tokenizer, length), "pieces"), length)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
