"""Alignment of two tokenizers' tokens over the same texts, and which ids stand for each other.

Where tokens of both end at the same byte, a text can be cut.  Such cuts are found
by divide and conquer: the one nearest to the middle, by bisection, then those of
both halves; a stretch without any is a group.  Tokens never reach across white
space, so each distinct word is aligned once in a task and texts are put together
from their words.

How many documents link a pair of ids is counted over the whole corpus.  Texts are
kept in blocks that ask for the counts of their distinct pairs, so a pair that
nearly every document holds is sent once for each block, not for each document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.tokens import tokenizer_path
from zoneflow.llm.words import worker_table
from zoneflow.storage import stored
from zoneflow.tables import read_table

#: Places where a word starts: a space or line end after anything but white space.
_START = re.compile(r"(?<=\S)(?=[ \n])")
#: Texts with white space other than single spaces and line ends.
_UNUSUAL = re.compile(r"\s\s|[^\S \n]")
_KNOWN_BYTES, _LONG = 96 << 20, 200  # of words kept in a task; longer words are not kept
_TOGETHER = 1 << 19  # characters of words aligned at a time

def shared_cuts(first: np.ndarray, second: np.ndarray, leaf: int = 4096) -> np.ndarray:
    """Smallest groups of tokens that cover the same bytes, from the ascending ends of both tokenizers' tokens.

    One row per group: from and to among the first tokenizer's tokens, then the
    second's.  Both end at the same byte.  A stretch of over ``leaf`` tokens is cut
    at the common end nearest to its middle; in a shorter one, or one without
    such an end, all ends are looked up at once.
    """
    ends, open_ = [np.zeros((1, 2), np.int64)], [(0, len(first), 0, len(second))]
    while open_:
        a, b, c, d = open_.pop()
        middle, width = (a + b) // 2, 64 if b - a > leaf else b - a
        while True:
            low, high = max(a, middle - width), min(b, middle + width + 1)
            at = c + np.searchsorted(second[c:d], first[low:high])
            common = np.flatnonzero(second[at] == first[low:high])
            if width >= b - a or len(common) and low + common[0] < b - 1:
                break
            width *= 8
        if width >= b - a:
            ends.append(np.column_stack([low + common, at[common]]) + 1)
        else:
            near = common[np.argmin(np.abs(low + common - middle))]
            cut = low + near + 1, at[near] + 1
            open_ += [(cut[0], b, cut[1], d), (a, cut[0], c, cut[1])]
    ends = np.concatenate(ends)
    return np.column_stack([ends[:-1, 0], ends[1:, 0], ends[:-1, 1], ends[1:, 1]])


def links(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens whose bytes overlap, as places in both lists of ends, and where each overlap ends."""
    ends = np.sort(np.concatenate([first, second]), kind="stable")  # quick for two ascending runs
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return np.searchsorted(first, ends), np.searchsorted(second, ends), ends


class Aligner:
    """Aligns texts under a byte-level ``tokenizers`` file and a ``sentencepiece`` model; keeps words met before."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_file(first)
        self._first.encode_special_tokens = True  # their strings in a text are ordinary text
        self._second = SentencePieceProcessor(model_file=second)
        # Every letter of a byte-level token stands for one byte.
        vocabulary = self._first.get_vocab()
        self._first_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._first_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        piece = lambda i: self._second.id_to_piece(i)
        self._second_bytes = [bytes([int(piece(i)[3:5], 16)]) if self._second.is_byte(i)
                              else piece(i).replace("▁", " ").encode() for i in range(self._second.vocab_size())]
        self._second_sizes = np.array([len(x) for x in self._second_bytes], np.int64)
        # Each id in decimal digits, with room for the sign after it.
        said = [str(i).encode() for i in range(max(len(self._first_sizes), len(self._second_bytes)))]
        self._digits = np.array(said, f"S{len(said[-1]) + 1}").view(np.uint8).reshape(len(said), -1)
        self._n_digits = np.array([len(x) for x in said])
        # Encoded in front of each word, a line end keeps the model from adding a space of its own.
        self._lead = len(self._second.encode("\n"))
        self._known: dict[str, tuple | None] = {}
        self._size = 0

    def _first_ids(self, words: list[str], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words under the first tokenizer, and how many are each word's."""
        encode = lambda texts: [x.ids for x in self._first.encode_batch_fast(texts, add_special_tokens=False)]
        # Words are encoded faster in a row. White space at a word's end could join what follows.
        rows, start = [], 0
        for i, word in enumerate(words, 1):
            if i - start == 64 or i == len(words) or word[-1:].isspace():
                rows.append("".join(words[start:i]))
                start = i
        ids = np.fromiter(chain.from_iterable(encode(rows)), np.int64)
        ends, wanted = np.cumsum(self._first_sizes[ids]), np.cumsum(size)
        places = np.searchsorted(ends, wanted)
        if len(ends) and ends[-1] == wanted[-1] and (ends[places] == wanted).all():
            return ids, np.diff(places + 1, prepend=0)
        each = encode(words)
        return np.fromiter(chain.from_iterable(each), np.int64), np.fromiter(map(len, each), np.int64, len(each))

    def _encode(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of all words under both tokenizers, numbers of ids of each word, sizes, and which words both give back."""
        raw = [x.encode() for x in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        a, n_a = self._first_ids(words, size)
        two = [x[self._lead:] for x in self._second.encode(["\n" + x for x in words], num_threads=1)]
        b, n_b = np.fromiter(chain.from_iterable(two), np.int64), np.fromiter(map(len, two), np.int64, len(two))
        # A byte-level vocabulary gives every text back; its length shows that none of it was left out.
        lengths, ends = np.concatenate([[0], np.cumsum(self._first_sizes[a])]), np.cumsum(n_a)
        good = lengths[ends] - lengths[ends - n_a] == size
        if b"".join([self._second_bytes[i] for i in chain.from_iterable(two)]) != b"".join(raw):
            good &= [b"".join([self._second_bytes[i] for i in x]) == y for x, y in zip(two, raw)]
        return a, b, n_a, n_b, size, good

    def _align(self, words: list[str]) -> Iterator[tuple | None]:
        """For each word its groups as text, links as packed id pairs, and numbers of tokens and groups.

        None where the bytes differ.  The words are aligned as one text, as each ends
        with a token of both.
        """
        a, b, n_a, n_b, size, good = self._encode(words)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b, ends = n_a[good], n_b[good], np.cumsum(size[good])
        first, second = np.cumsum(self._first_sizes[a]), np.cumsum(self._second_sizes[b])
        groups = shared_cuts(first, second)
        one, two, overlaps = links(first, second)
        pairs = (a[one] << 32 | b[two]).tobytes()
        # Groups in a row, each with the first tokenizer's tokens before the second's.
        ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(groups[:, 2], groups[:, 1] - groups[:, 0])] = a
        ids[np.arange(len(b)) + np.repeat(groups[:, 1], groups[:, 3] - groups[:, 2])] = b
        signs[groups[:, 1] + groups[:, 2] - 1] = ord("|")
        signs[groups[:, 1] + groups[:, 3] - 1] = ord(";")
        digits, n_digits = self._digits[ids], self._n_digits[ids]
        digits[np.arange(len(ids)), n_digits] = signs
        said = digits[np.arange(digits.shape[1]) <= n_digits[:, None]].tobytes()
        letters = np.cumsum(n_digits + 1)[np.cumsum(n_a + n_b) - 1].tolist()
        linked = (8 * np.searchsorted(overlaps, ends, "right")).tolist()
        n_groups = np.diff(np.searchsorted(first[groups[:, 1] - 1], ends, "right"), prepend=0).tolist()
        found = zip([0, *letters], letters, [0, *linked], linked, n_a.tolist(), n_b.tolist(), n_groups)
        for fine in good.tolist():
            if fine:
                i, j, k, m, *counts = next(found)
                yield said[i:j], pairs[k:m], *counts
            else:
                yield None

    def align(self, texts: list[str | None]) -> list[list[tuple] | None]:
        """For each text its words' alignments, after a space put before it; None where there are no tokens."""
        split = []
        for text in texts:
            spaced = " " + (text or "")
            if _UNUSUAL.search(spaced):
                split.append(_START.split(spaced))
            else:
                split.append([x if x[:1] == "\n" else " " + x for x in spaced[1:].replace("\n", " \n").split(" ")])
        words = set().union(*split)
        if self._size > _KNOWN_BYTES:  # go on with the words in use
            self._known = {x: self._known[x] for x in words if x in self._known}
            self._size = 500 * len(self._known)
        new = list(words.difference(self._known))
        sizes = np.cumsum([len(x) for x in new]) // _TOGETHER
        for _, part in groupby(range(len(new)), sizes.__getitem__):
            part = [new[i] for i in part]
            for word, aligned in zip(part, self._align(part)):
                self._known[word] = aligned
                self._size += 400 + len(aligned[0]) + len(aligned[1]) if aligned and len(word) <= _LONG else 200
        rows = [[self._known[x] for x in words] if text else None for text, words in zip(texts, split)]
        for word in new:
            if len(word) > _LONG:
                del self._known[word]
        return [None if row is None or None in row else row for row in rows]


def _blocks(docs: DataFrame, first: str, second: str, block_links: int) -> DataFrame:
    """Blocks of aligned documents: distinct id pairs, how many documents hold each, and the documents packed."""
    kind = docs.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows, packed, held = [], [], 0

        def close() -> pa.RecordBatch:
            found = np.frombuffer(b"".join(packed), np.int64)
            at, pairs = pd.factorize(found)
            sizes = np.array([len(x) // 8 for x in packed], np.int64)
            own = pd.unique(np.repeat(np.arange(len(sizes)), sizes) * len(pairs) + at)
            uses = np.bincount(own % max(len(pairs), 1), minlength=len(pairs)).astype(np.int32)
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([pairs], pa.list_(pa.int64())),
                pa.array([uses], pa.list_(pa.int32())),
                pa.array([zstandard.ZstdCompressor(1).compress(at.astype(np.uint32).tobytes())], pa.binary()),
                pa.array([columns[0]], pa.list_(key_type)),
                *[pa.array([x], pa.list_(pa.int64())) for x in columns[1:5]],
                pa.array([columns[5]], pa.list_(pa.string()))],
                ["block", "pairs", "uses", "links", "keys", "n_a", "n_b", "n_groups", "n_links", "sha256"])

        for batch in batches:
            key_type = batch.column(0).type
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                for name, words in zip(part.column(0).to_pylist(),
                                       worker_table(Aligner, first, second).align(part.column(1).to_pylist())):
                    words = words or []
                    linked = b"".join([x[1] for x in words])
                    digest = hashlib.sha256(b"".join([x[0] for x in words])[:-1]).hexdigest() if words else ""
                    rows.append((name, *[sum([x[i] for x in words]) for i in (2, 3, 4)], len(linked) // 8, digest))
                    packed.append(linked)
                    held += len(linked) // 8
                    if held >= block_links:
                        yield close()
                        rows, packed, held, number = [], [], 0, number + 1
        if rows:
            yield close()

    return docs.mapInArrow(pack, f"block bigint, pairs array<bigint>, uses array<int>, links binary, "
                                 f"keys array<{kind}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
                                 "n_links array<bigint>, sha256 array<string>")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Documents that link each ``pair`` of ids, and whether no other id is linked more often to its first one."""
    counts = stored(blocks.select(F.explode(F.arrays_zip("pairs", "uses")).alias("x"))
                    .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.uses").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.withColumn("first", first).join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text",
                    block_links: int = 2 << 20) -> DataFrame:
    """One row per document: key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    ``first`` is a byte-level ``tokenizers`` file, which is given a space before
    each text, and ``second`` a ``sentencepiece`` model, which adds one.  Tokens
    are linked if their bytes overlap; a link's count is the number of documents
    with that pair of ids linked, ``n_best`` the links with no more frequent
    partner for the first id.  The digest is that of all groups, written as
    ``a1,a2|b1;a3|b2,b3``.  A null or empty text, or one that either tokenizer
    does not give back byte for byte, has no tokens.  Repeated rows count each.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    blocks = stored(_blocks(rows, first, second, block_links), "aligned-texts")
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(pair_counts(blocks), "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("x"))
    found = blocks.drop("pairs", "uses").join(answers, "block", "left").select(
        "links", "keys", "n_a", "n_b", "n_groups", "n_links", "sha256", F.col("x.n").alias("n"),
        F.col("x.best").alias("best"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                values = lambda name: row[name].values.to_numpy(zero_copy_only=False)
                sizes = values("n_links")
                sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
                if row["n"].is_valid:
                    at = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["links"].as_py()), np.uint32)
                    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
                    for total, name in zip(sums, ("best", "n")):
                        total[sizes > 0] = np.add.reduceat(values(name).astype(np.int64)[at], starts)
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, *[row[x].values for x in ("n_a", "n_b", "n_groups", "n_links")],
                     *map(pa.array, sums), row["sha256"].values],
                    ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = rows.schema["key"].dataType.simpleString()
    return found.mapInArrow(count, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                   "n_best bigint, count_sum bigint, groups_sha256 string").withColumnRenamed("key", key)


def document_alignment(spark: SparkSession, tables_dir: str, first: str | None = None,
                       second: str | None = None) -> DataFrame:
    """Align a byte-level and a piece vocabulary over ``documents``."""
    return align_documents(read_table(spark, tables_dir, "documents"), first or tokenizer_path("byte_bpe_50k.json"),
                           second or tokenizer_path("piece_bpe_32k.model"))
