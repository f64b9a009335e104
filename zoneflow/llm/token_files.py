"""Token ids of a corpus as one long array with compressed document boundaries.

The file format is a Parquet folder of blocks in document order.  A block holds
the ids of many documents end to end, two bytes an id where the vocabulary
allows, and where each document ends as an Elias-Fano sequence: the low bits of
each offset packed, the high bits as a bitmap with one set bit per document.
That is about ``2 + log2(tokens / documents)`` bits per document instead of 64,
and one offset can be found without decoding the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.tokens import byte_batches, codec, tokenizer_path
from zoneflow.llm.words import cut_batches
from zoneflow.storage import fresh_dir
from zoneflow.tables import read_table

_DIRECTORY_STEP = 64  # bytes of bitmap per entry of the select directory
_BROADCAST_BLOCKS = 500_000  # 8 MB of block starts; more are joined by a shuffle


class EliasFano:
    """A non-decreasing sequence of unsigned integers in near-minimal space."""

    def __init__(self, count: int, width: int, low: bytes, high: bytes):
        self.count, self.width, self.low, self.high = count, width, low, high
        self._bits = np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self._bits)
        starts = np.arange(0, len(ones), _DIRECTORY_STEP)
        self._before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, starts, dtype=np.int64))]) if len(ones) \
            else np.zeros(1, np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"")
        width = max(int(values[-1]) // n, 1).bit_length() - 1
        low = ((values[:, None] >> np.arange(width)) & 1).astype(np.uint8)
        marks = (values >> width) + np.arange(n)
        high = np.zeros(int(marks[-1]) + 1, np.uint8)
        high[marks] = 1
        return cls(n, width, np.packbits(low, bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def __getitem__(self, i: int) -> int:
        """The ``i``-th value: select the bitmap's ``i``-th set bit, then add the low bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, "right")) - 1
        first = block * _DIRECTORY_STEP
        bits = np.unpackbits(self._bits[first:first + _DIRECTORY_STEP], bitorder="little")
        mark = first * 8 + int(np.flatnonzero(bits)[i - self._before[block]])
        at, low = i * self.width, 0
        if self.width:
            part = int.from_bytes(self.low[at // 8:(at + self.width + 7) // 8], "little")
            low = part >> at % 8 & (1 << self.width) - 1
        return (mark - i) << self.width | low

    def all(self) -> np.ndarray:
        if not self.count:
            return np.zeros(0, np.int64)
        marks = np.flatnonzero(np.unpackbits(self._bits, bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.width, bitorder="little")
        low = bits.reshape(self.count, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))
        return (marks - np.arange(self.count)) << self.width | low


_BLOCK = ("block bigint, n_docs bigint, n_tokens bigint, keys array<bigint>, id_bytes int, ids binary, "
          "low_width int, ends_low binary, ends_high binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text", block_tokens: int = 4 << 20) -> None:
    """Encode every document, append ``end_id`` to each, and write them to ``path`` in ascending key order.

    Keys are integers; rows without a key come first.  A null or empty text
    holds the end id alone, and repeated rows are written each.  Blocks close
    once they hold ``block_tokens`` ids, so no task keeps more than that and
    one document.
    """
    rows = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .repartitionByRange("key").sortWithinPartitions("key"))
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer).encode
        number = TaskContext.get().partitionId() << 32
        keys, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(ids), "<u4")
            ends = EliasFano.encode(np.cumsum([len(x) // 4 for x in ids]))
            size = 2 if joined.max() < 1 << 16 else 4
            row = {"block": number, "n_docs": len(keys), "n_tokens": len(joined), "keys": keys, "id_bytes": size,
                   "ids": joined.astype(f"<u{size}").tobytes(), "low_width": ends.width,
                   "ends_low": ends.low, "ends_high": ends.high}
            return pa.RecordBatch.from_pylist([row], _arrow_schema())

        for batch in cut_batches(batches):
            texts, names = batch.column(1).to_pylist(), batch.column(0).to_pylist()
            for a, b in byte_batches(texts):
                new = [x + end for x in encode(texts[a:b])]
                keys += names[a:b]
                ids += new
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    yield close()
                    keys, ids, held, number = [], [], 0, number + 1
        if keys:
            yield close()

    rows.mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


def _arrow_schema() -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in _BLOCK.split(", "))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4").tobytes()
                ends = EliasFano(row["n_docs"], row["low_width"], row["ends_low"], row["ends_high"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(ends), pa.int64()), pa.array(row["keys"], pa.int64()),
                     pa.array(starts, pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["block", "key", "place", "ids"])

    found = blocks.drop("n_tokens").mapInArrow(documents, "block bigint, key bigint, place bigint, ids binary")
    # One small row per block of millions of ids meets in the one ordered window.
    before = F.sum("n_tokens").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("block", F.coalesce(before, F.lit(0)).alias("before"))
    if blocks.count() <= _BROADCAST_BLOCKS:
        starts = F.broadcast(starts)
    return found.join(starts, "block").select("key", (F.col("before") + F.col("place")).alias("start"), "ids")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Write ``documents`` as a token file in scratch space and describe each document as read back from it."""
    path = fresh_dir(spark, "token-files") + "/blocks"
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      tokenizer or tokenizer_path("word_bpe_49k.json"), end_id)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
