"""Deleted-interpolation language model: fitted on one part of a corpus, scoring all of it.

The probability of a word mixes the maximum-likelihood estimates of its n-grams
of every order and a uniform one.  The weights depend on how often the context
was seen and are learned by expectation-maximisation on documents whose counts
were left out (deleted) for that purpose.

No table of the corpus is held in one place.  Documents are encoded in blocks;
each block asks for the counts of its distinct n-grams, the questions meet by
n-gram hash, where the counts of all blocks are added, and the answers return
to the blocks.  So a frequent n-gram is sent once per block, not once per use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.words import cut_batches, mix, utf8, word_hashes
from zoneflow.storage import stored
from zoneflow.tables import read_table

_START, _END = np.uint64(1), np.uint64(2)
HELD_OUT, TUNING, REST = 0, 1, 2  # what a block's documents serve for
_STEPS = 4  # steps per factor of two in which estimates are told apart while weights are learned


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress whole numbers with equal bytes side by side; ascending ones as their differences."""
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.ZstdCompressor(1).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes()
                                                if len(values) else b"")


def unpack(packed: bytes, kind, ascending: bool = False) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    size = np.dtype(kind).itemsize
    values = np.ascontiguousarray(raw.reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values


def _encode(docs: DataFrame, order: int, block_tokens: int) -> DataFrame:
    """Blocks of documents of one part: keys, sizes, distinct words and each token's place among them."""
    kind = docs.schema["key"].dataType.simpleString()
    schema = f"block bigint, part int, keys array<{kind}>, sizes binary, words binary, tokens binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held = {part: ([], [], 0) for part in (HELD_OUT, TUNING, REST)}
        start = np.full(order - 1, _START)

        def close(part: int) -> pa.RecordBatch:
            nonlocal number
            keys, rows, _ = held[part]
            held[part] = ([], [], 0)
            number += 1
            words, tokens = np.unique(np.concatenate(rows), return_inverse=True)
            return pa.RecordBatch.from_arrays([
                pa.array([number - 1], pa.int64()), pa.array([part], pa.int32()), pa.array([keys], pa.list_(key_type)),
                *[pa.array([x], pa.binary()) for x in (
                    pack(np.array([len(x) - order + 1 for x in rows], np.int64)), pack(words, True),
                    pack(tokens.astype(np.uint32)))]],
                ["block", "part", "keys", "sizes", "words", "tokens"])

        for batch in cut_batches(batches):
            key_type = batch.column(0).type
            for key, value, part in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
                keys, rows, size = held[part]
                keys.append(key)
                rows.append(np.concatenate([start, word_hashes().of(value), [_END]]))
                held[part] = (keys, rows, size + len(rows[-1]))
                if held[part][2] >= block_tokens:
                    yield close(part)
        for part in held:
            if held[part][0]:
                yield close(part)

    return docs.mapInArrow(blocks, schema)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows one at a time, as each holds a whole block."""
    for i in range(len(batch)):
        yield batch.slice(i, 1).to_pylist()[0]


def _grams(row: dict, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which tokens are scored (not the padding), and the hashes of the n-grams that end at each token."""
    tokens = unpack(row["words"], np.uint64, True)[unpack(row["tokens"], np.uint32)]
    found = [mix(tokens + np.uint64(1))]
    for n in range(2, order + 1):
        shorter = np.concatenate([found[0][:1], found[-1][:-1]])
        found.append(mix(shorter * np.uint64(3) + tokens + np.uint64(n)))
    return tokens != _START, found


def _ask(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """Distinct n-grams of each block with their uses, cut at fixed hash values into one row per bucket."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                for n, grams in enumerate(_grams(row, order)[1], 1):
                    keys, uses = np.unique(grams, return_counts=True)
                    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
                    uses = uses.astype(np.uint32)
                    yield pa.RecordBatch.from_pylist([
                        {"bucket": i, "block": row["block"], "part": row["part"], "n": n,
                         "grams": pack(keys[a:b], True), "uses": pack(uses[a:b])}
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))], asked)

    asked = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("part", pa.int32()), ("n", pa.int32()),
                       ("grams", pa.binary()), ("uses", pa.binary())])
    return blocks.select("block", "part", "words", "tokens").mapInArrow(
        ask, "bucket int, block bigint, part int, n int, grams binary, uses binary")


def _answer(asked: DataFrame) -> DataFrame:
    """Counts over the training documents, in each block's order of n-grams.

    ``counts`` are those of all training documents, ``deleted`` those without
    the tuning part, for tuning blocks only.  One row of each bucket and order
    also carries how many n-grams are known and their uses.
    """
    def add(table: pa.Table) -> pa.Table:
        out = []
        rows = table.to_pylist()
        for n in sorted({r["n"] for r in rows}):
            own = [r for r in rows if r["n"] == n]
            grams = [unpack(r["grams"], np.uint64, True) for r in own]
            ends = np.cumsum([len(x) for x in grams])
            places = list(zip(own, ends - [len(x) for x in grams], ends))
            keys, at = np.unique(np.concatenate(grams), return_inverse=True)
            totals = {part: np.zeros(len(keys), np.int64) for part in (HELD_OUT, TUNING, REST)}
            for r, a, b in places:
                totals[r["part"]][at[a:b]] += unpack(r["uses"], np.uint32)  # a block names an n-gram once
            counts = totals[TUNING] + totals[REST]
            known, uses = int((counts > 0).sum()), int(counts.sum())
            for r, a, b in places:
                out.append({"block": r["block"], "n": n, "bucket": r["bucket"], "known": known, "uses": uses,
                            "counts": pack(counts[at[a:b]].astype(np.uint32)),
                            "deleted": pack(totals[REST][at[a:b]].astype(np.uint32)) if r["part"] == TUNING else None})
                known = uses = 0
        return pa.Table.from_pylist(out, pa.schema([
            ("block", pa.int64()), ("n", pa.int32()), ("bucket", pa.int32()), ("known", pa.int64()),
            ("uses", pa.int64()), ("counts", pa.binary()), ("deleted", pa.binary())]))

    return asked.groupBy("bucket").applyInArrow(
        add, "block bigint, n int, bucket int, known bigint, uses bigint, counts binary, deleted binary")


def _with_counts(blocks: DataFrame, answers: DataFrame, column: str) -> DataFrame:
    own = answers.groupBy("block").agg(F.collect_list(F.struct("n", "bucket", F.col(column).alias("counts"))).alias("answers"))
    return blocks.join(own, "block")


def _estimates(row: dict, order: int, total: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each scored token: its own count, its context's size class, and the estimate of each order."""
    scored, grams = _grams(row, order)
    answers = sorted(row["answers"], key=lambda x: (x["n"], x["bucket"]))
    before, found = None, []
    for n, own in enumerate(grams, 1):
        counts = np.concatenate([unpack(x["counts"], np.uint32) for x in answers if x["n"] == n])
        counts = counts[np.unique(own, return_inverse=True)[1]].astype(np.float64)
        if n == 1:
            single, context = counts, np.zeros(len(counts))
            found.append(counts[scored] / max(total, 1))
        else:
            context = np.concatenate([[0.0], before[:-1]])
            found.append((counts / np.maximum(context, 1))[scored])
        before = counts
    return single[scored], np.log2(context[scored] + 1).astype(np.int64), found


def _mixture(grid: list[tuple], order: int, vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Weights by context size class, uniform first, from counted classes of estimates."""
    weights = np.full((65, order + 1), 1 / (order + 1))
    if not grid:
        return weights
    size, uses = np.array([g[0] for g in grid]), np.array([g[-1] for g in grid], float)
    steps = np.array([g[1] for g in grid]).reshape(len(grid), order)
    estimates = np.column_stack([np.full(len(grid), 1 / (vocabulary + 1)),
                                 np.where(steps > 0, 0.0, np.exp2(steps / _STEPS))])
    for _ in range(rounds):
        parts = weights[size] * estimates
        parts *= (uses / parts.sum(1))[:, None]
        new = np.full_like(weights, 0.01)  # so that no weight is 0
        np.add.at(new, size, parts)
        weights = new / new.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, part, key: str = "doc_id", text: str = "text", order: int = 2,
                block_tokens: int = 1 << 20) -> DataFrame:
    """One row per document: its key, ``part``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``part`` is a column with ``HELD_OUT``, ``TUNING`` or ``REST``; the model
    learns from the last two.  Tokens are the words, with A-Z lower-cased, and
    one end.  ``score`` is the model's log10 probability of the whole text,
    ``base_score`` that of single-word counts with 0.1 added.  A null or empty
    text is the end alone, and repeated rows count and are scored each.  With
    nothing to learn from, all words are equally likely.
    """
    blocks = stored(_encode(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                                        part.cast("int").alias("part")), order, block_tokens), "encoded-texts")
    answers = stored(_answer(_ask(blocks, order, max(1, blocks.count()))), "ngram-counts")
    single = answers.where("n = 1")
    padding = blocks.where(F.col("part") != HELD_OUT).agg(F.sum(F.size("keys"))).first()[0] or 0
    known, total = single.agg(F.sum("known"), F.sum("uses")).first()
    padding *= order - 1
    vocabulary, total = (known or 0) - (padding > 0), (total or 0) - padding

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                _, size, found = _estimates(row, order, total)
                steps = [np.where(x > 0, np.round(_STEPS * np.log2(np.maximum(x, 1e-300))), 1).clip(-60 * _STEPS, 1)
                         for x in found]
                seen, uses = np.unique(np.column_stack([size, *steps]).astype(np.int64), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen[:, 0]), pa.array(seen[:, 1:].tolist(), pa.list_(pa.int64())), pa.array(uses)],
                    ["size", "steps", "uses"])

    # At most 65 size classes times 241 steps for each order, whatever the corpus.
    grid = (_with_counts(blocks.where(F.col("part") == TUNING), answers, "deleted")
            .mapInArrow(classes, "size bigint, steps array<bigint>, uses bigint")
            .groupBy("size", "steps").agg(F.sum("uses")).collect())
    weights = _mixture(grid, order, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_type = batch.schema.field("keys").type.value_type
            for row in _rows(batch):
                count, size, found = _estimates(row, order, total)
                mixed = weights[size]
                chance = mixed[:, 0] / (vocabulary + 1)
                for n, x in enumerate(found, 1):
                    chance += mixed[:, n] * x
                base = np.log10((count + 0.1) / (total + 0.1 * (vocabulary + 1)))
                sizes = unpack(row["sizes"], np.int64)
                starts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], key_type), pa.array([row["part"]] * len(sizes), pa.int32()),
                     pa.array(sizes), pa.array(sums[0]), pa.array(np.full(len(sizes), total)),
                     pa.array(sums[1]), pa.array(sums[2])],
                    ["key", "part", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return _with_counts(blocks, answers, "counts").mapInArrow(
        score, f"key {kind}, part int, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double").withColumnRenamed("key", key)


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score ``documents`` with a model of nine tenths of them, chosen by the checksum of the id."""
    docs = read_table(spark, tables_dir, "documents")
    tenth = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10, F.lit(0))
    part = F.when(tenth == 0, HELD_OUT).when(tenth == 1, TUNING).otherwise(REST)
    return score_texts(docs, part).select(
        "doc_id", (F.col("part") == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")
