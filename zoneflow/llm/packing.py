"""Packing of documents into training sequences of a fixed number of tokens.

Packing depends on lengths alone, and there are at most as many lengths as a
sequence has tokens.  So the plan is made from the count of pieces by length,
which stays small whatever the corpus: large lengths are put in groups of equal
size and rounded up to the largest of their group, full combinations of these
few sizes are chosen and repeated as often as the counts allow, the documents
of each group then take its places, and small lengths go where they fit best.
Spark numbers the pieces of each length and gives each its place in the plan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.tokens import byte_batches, codec, tokenizer_path
from zoneflow.llm.words import cut_batches
from zoneflow.storage import fresh_dir
from zoneflow.tables import read_table


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Token ids of every document, with ``end_id`` appended, in pieces of at most ``capacity`` tokens.

    Returns the key, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  Only
    documents longer than a sequence are cut.  A null or empty text is the end
    id alone.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer).encode
        for batch in cut_batches(batches):
            texts, keys = batch.column(1).to_pylist(), batch.column(0)
            for a, b in byte_batches(texts):
                ids = [x + end for x in encode(texts[a:b])]
                at = [(a + i, k) for i, x in enumerate(ids) for k in range(0, len(x), step)]
                parts = [ids[i - a][k:k + step] for i, k in at]
                starts = np.array([k // 4 for _, k in at])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array([i for i, _ in at], pa.int64())), pa.array(starts // capacity, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in parts], pa.int64()),
                     pa.array(parts, pa.binary())], ["key", "piece", "start", "length", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(pieces, f"key {kind}, piece int, start bigint, length bigint, ids binary") \
        .withColumnRenamed("key", key)


class _Bins:
    """Sequences by free room; equal ones are held as runs (first sequence, number)."""

    def __init__(self, capacity: int):
        self.capacity, self.made = capacity, 0
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.used: dict[int, int] = defaultdict(int)  # pieces placed, by length
        self.places: list[tuple[int, int, int, int]] = []  # length, first piece, first sequence, offset

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.places.append((length, self.used[length], sequence, offset))
        self.used[length] += count

    def fit(self, length: int, count: int) -> None:
        """Put pieces of one length where the least room stays; open sequences for the rest."""
        while count:
            free = min((r for r, runs in self.room.items() if r >= length and runs), default=None)
            if free is None:
                runs = self.room[self.capacity]
                runs.append((self.made, max(1, count // (self.capacity // length))))
                self.made += runs[-1][1]
                continue
            first, number = self.room[free].pop()
            each = min(free // length, max(1, count // number))
            taken = min(number, count // each)
            if taken < number:
                self.room[free].append((first + taken, number - taken))
            for i in range(each):
                self.place(length, taken, first, self.capacity - free + i * length)
            self.room[free - each * length].append((first, taken))
            count -= taken * each


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 128,
                 small: float = 0.125) -> list[tuple[int, int, int, int]]:
    """Places for all pieces, from the number of pieces of each length.

    A place ``(length, first, sequence, offset)`` says that the pieces of this
    length numbered from ``first`` up to the next place of the length go to
    consecutive sequences from ``sequence``, each at ``offset``.  Lengths up to
    ``small`` of the capacity are packed last, by best fit.
    """
    bins = _Bins(capacity)
    large = sorted((n for n in counts if n > small * capacity), reverse=True)
    share = max(1, math.ceil(sum(counts[n] for n in large) / groups))
    members: list[list[list[int]]] = []  # by group: [length, pieces left], longest first
    held = 0
    for n in large:
        left = counts[n]
        while left:
            if held % share == 0:
                members.append([])
            taken = min(left, share - held % share)
            members[-1].append([n, taken])
            held, left = held + taken, left - taken
    sizes = [group[0][0] for group in members]
    left = [sum(n for _, n in group) for group in members]
    for g, size in enumerate(sizes):
        while left[g]:
            pattern = _fullest(sizes, left, g, capacity)
            times = min(left[i] // n for i, n in pattern.items())
            slots = [i for i, n in pattern.items() for _ in range(n)]
            for i in slots:
                left[i] -= times
            _substitute(bins, members, slots, times)
    for n in sorted((n for n in counts if n <= small * capacity), reverse=True):
        bins.fit(n, counts[n])
    return bins.places


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The group ``first`` with the groups after it that fill a sequence best, as uses by group."""
    room = capacity - sizes[first]
    last = np.full(room + 1, -1)  # group that reached a sum last; -1: not reached
    last[0] = first
    for g in range(first, len(sizes)):
        if last[room] >= 0:
            break
        size, spare = sizes[g], left[g] - (g == first)
        if size > room:
            continue
        for _ in range(min(spare, room // size)):
            new = np.flatnonzero((last[:room + 1 - size] >= 0) & (last[size:] < 0)) + size
            if not len(new):
                break
            last[new] = g
    total = int(np.flatnonzero(last >= 0)[-1])
    pattern = defaultdict(int, {first: 1})
    while total:
        g = int(last[total])
        pattern[g] += 1
        total -= sizes[g]
    return pattern


def _substitute(bins: _Bins, members: list[list[list[int]]], slots: list[int], times: int) -> None:
    """Fill ``times`` sequences of one pattern with the actual lengths of each slot's group."""
    uses = {g: slots.count(g) for g in slots}
    while times:
        # As many sequences as keep every slot at one length; one, if a length ends within a sequence.
        run = min(times, *(max(1, members[g][0][1] // n) for g, n in uses.items()))
        offset = 0
        for g in slots:
            head = members[g][0]
            bins.place(head[0], run, bins.made, offset)
            offset += head[0]
            head[1] -= run
            if not head[1]:
                members[g].pop(0)
        bins.room[bins.capacity - offset].append((bins.made, run))
        bins.made += run
        times -= run


def place_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset`` of their place.

    Lengths must lie between 1 and ``capacity``.  ``pieces`` is read twice, so
    hand in stored rows rather than a long computation.  Rows of one length,
    which may be a third of all, are numbered in lots of about the square root
    of the number of rows, and the lots by a running sum of their counts.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most ``capacity`` rows
    places = plan_packing(counts, capacity)
    lots = max(1, math.isqrt(sum(counts.values())))
    names = [c for c in pieces.columns]
    rows = pieces.select(F.struct(*names).alias("row"), F.col(length).cast("long").alias("size"),
                         F.pmod(F.xxhash64(*names), F.lit(lots)).alias("lot"))
    before = Window.partitionBy("size").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lot_starts = (rows.groupBy("size", "lot").count()
                  .select("size", "lot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    numbered = (rows.withColumn("nth", F.row_number().over(Window.partitionBy("size", "lot").orderBy(F.xxhash64("row"))))
                .join(lot_starts, ["size", "lot"])
                .select("row", "size", (F.col("before") + F.col("nth") - 1).alias("number")))

    places = np.array(sorted(places) or [(0, 0, 0, 0)], np.int64)
    order = places[:, 0] << 48 | places[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            found = places[np.searchsorted(order, size << 48 | number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[:, 2] + number - found[:, 1]), pa.array(found[:, 3])],
                ["row", "sequence_id", "offset"])

    kind = numbered.schema["row"].dataType.simpleString()
    return numbered.mapInArrow(look_up, f"row {kind}, sequence_id bigint, offset bigint") \
        .select("row.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place, and the checksum of its ids instead of the ids."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces") + "/pieces"
    pieces = cut_pieces(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id, capacity, key, text)
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return place_pieces(spark.read.parquet(path), capacity)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack ``documents`` into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
