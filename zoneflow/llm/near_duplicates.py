"""Near-duplicate documents by MinHash bands, odd sketches and exact comparison.

Documents with equal sets of shingles are one text.  Distinct texts that share
a band of MinHash values are candidates; an odd sketch, the parity bitmap of
the MinHash samples, tells similar from dissimilar ones in a few words of
memory, since the bits in which two sketches differ count the samples in which
the texts differ.  Candidates that hang together form a family, and all texts
of a family are compared on their full sets, in square blocks of bounded size.
Only links that join two groups leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.components import components
from zoneflow.llm.words import cut_batches, mix, ngrams, texts, utf8, word_hashes
from zoneflow.storage import stored
from zoneflow.tables import read_table

_BANDS, _ROWS = 20, 4
_SAMPLES = _BANDS * _ROWS
_SKETCH_BITS = 256
_FACTORS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_CROWD = 64  # texts that share a band before they are compared in blocks rather than by sketch
_BLOCK = 256  # texts on one side of a block
_BROADCAST_TEXTS = 1_000_000  # 16 MB of ids and families


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; of all its words as one run if it has fewer."""
    words = word_hashes().of(text)
    return np.unique(ngrams(words, min(size, len(words)))) if len(words) else words


def _samples(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set, a slice of it at a time."""
    least = np.full(_SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[None, i:i + 4096] * _FACTORS[:, None]).min(1), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of rows of samples, as rows of 64-bit words."""
    numbered = mix(samples + np.arange(samples.shape[1], dtype=np.uint64))
    bits = np.zeros((len(samples), _SKETCH_BITS), np.uint8)
    rows = np.repeat(np.arange(len(samples)), samples.shape[1])
    np.add.at(bits, (rows, (numbered >> np.uint64(20)).ravel() % np.uint64(_SKETCH_BITS)), 1)
    return np.packbits(bits & 1, axis=1).view(np.int64)


def sketch_limit(similarity: float) -> int:
    """Differing sketch bits that texts of at least this similarity exceed about once in a hundred million."""
    differ = _SAMPLES * (1 - similarity)
    differ = min(_SAMPLES, differ + 5.5 * math.sqrt(differ * similarity) + 1)
    return math.ceil(_SKETCH_BITS / 2 * (1 - math.exp(-4 * differ / _SKETCH_BITS)) + 6)


def _signatures(rows: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in texts(batches):
            counts, names, samples = [], [], []
            for value in values:
                found = shingle_set(value, size)
                counts.append(len(found))
                names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                samples.append(_samples(found))
            samples = np.array(samples, np.uint64).reshape(-1, _SAMPLES)
            bands = np.repeat(np.arange(_BANDS, dtype=np.uint64)[None], len(samples), 0)
            for i in range(_ROWS):
                bands = mix(bands + samples[:, i::_ROWS])
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(counts, pa.int64()), pa.array(names, pa.binary()),
                 *[pa.array(x.view(np.int64).tolist(), pa.list_(pa.int64())) for x in (bands, odd_sketches(samples))]],
                ["key", "n_shingles", "content", "bands", "sketch"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(sign, f"key {kind}, n_shingles bigint, content binary, bands array<bigint>, "
                                 "sketch array<bigint>")


def _candidates(distinct: DataFrame, similarity: float) -> DataFrame:
    """Links between texts that share a band, thinned by sketch where few share it."""
    banded = distinct.select("key", "sketch", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("key").alias("first")).where("n > 1")
    crowded = stored(banded.join(shared, "band"), "band-members")
    few = crowded.where(F.col("n") <= _CROWD).select("band", "key", "sketch")
    other = few.select("band", F.col("key").alias("other"), F.col("sketch").alias("other_sketch"))
    differing: Column = sum(
        F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(_SKETCH_BITS // 64))
    alike = few.join(other, "band").where((F.col("key") < F.col("other")) & (differing <= sketch_limit(similarity)))
    many = crowded.where((F.col("n") > _CROWD) & (F.col("key") != F.col("first")))
    return alike.select("key", "other").unionByName(many.select("key", F.col("first").alias("other"))).distinct()


def similar_groups(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the first one it is linked to, directly or through others.

    Shingles that only one set has cannot be shared, so the others, few in a
    family of copies, are laid out as a table of zeros and ones whose product
    with itself holds the size of every intersection.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    owner, column = owner[common], column[common]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.cumsum(np.diff(column[order], prepend=-1) != 0) - 1
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        shared += table @ table.T
    percent = round(100 * similarity)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        new = np.where(linked, group, len(sets)).min(1)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _confirm(rows: DataFrame, families: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between texts of a family that are similar on their full sets."""
    blocks = F.greatest(F.ceil(F.count("*") / _BLOCK), F.lit(1)).cast("int")
    members = stored(families.join(families.groupBy("family").agg(blocks.alias("blocks")), "family"), "families")
    if members.count() <= _BROADCAST_TEXTS:
        members = F.broadcast(members)
    named = rows.join(members, "key").select("key", "text", "family", "blocks")
    kind = rows.schema["key"].dataType.simpleString()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches):
            sets = pa.array([shingle_set(x, size).tobytes() for x in utf8(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets, batch.column(2), batch.column(3)],
                                             ["key", "shingles", "family", "blocks"])

    sets = named.mapInArrow(shingles, f"key {kind}, shingles binary, family {kind}, blocks int")
    # Every block of a family meets every other one, and itself, in one task each.
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    squares = (sets.withColumn("own", own)
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("family", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "key",
                       "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("key").combine_chunks()
        found = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        group = similar_groups(found, similarity)
        joined = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"key": keys.take(pa.array(joined)), "other": keys.take(pa.array(group[joined]))})

    return squares.groupBy("family", "a", "b").applyInArrow(compare, f"key {kind}, other {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """One row per document: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``size``-word shingles (A-Z
    lower-cased; all words where there are fewer) have at least this Jaccard
    similarity, in whole percent.  ``component_id`` is the smallest key linked
    to a document directly or through others, itself included, and ``kept``
    marks the document that bears it.  Texts without words are linked with
    nothing.  A document without a key is kept and takes its group's id, or
    null.  Rows that repeat a key are judged as one document.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    signed = stored(_signatures(rows, size), "signatures")
    whole = signed.where("key is not null and content is not null")
    firsts = whole.groupBy("content").agg(F.min("key").alias("key"))
    # Equal texts have equal bands and sketches, so any of the rows with the first key will do.
    distinct = stored(whole.join(firsts, ["content", "key"], "left_semi").dropDuplicates(["content"]), "distinct-texts")
    families = components(_candidates(distinct, similarity))
    families = families.select(F.col("node").alias("key"), F.col("component").alias("family"))
    families = families.unionByName(families.select(F.col("family").alias("key"), "family").distinct())
    groups = components(_confirm(rows, families, size, similarity))
    heads = distinct.select("content", F.col("key").alias("node")).join(groups, "node", "left").select(
        "content", F.coalesce("component", "node").alias("component"))
    found = signed.withColumn("content", F.coalesce("content", F.xxhash64("key").cast("string").cast("binary"))) \
        .join(heads, "content", "left")
    component = F.coalesce("component", "key")
    return found.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` whose three-word shingles are at least 85 percent alike."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, similarity=0.85)
