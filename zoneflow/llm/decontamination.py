"""Benchmark passages in training documents, found through winnowed fingerprints.

Both sides hash every run of five words and keep the smallest hash of each six
consecutive runs.  Two texts that share ten words in a row share all six hashes
there, hence the kept one, so every shared window is found from about a third
of the fingerprints.  Each match is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.words import ALPHANUMERIC, mix, ngrams, texts, word_hashes
from zoneflow.tables import read_table

_GRAM = 5
_MAP_BITS = 23  # 1 MB: the presence map of benchmark fingerprints has this size whatever the benchmark
_BROADCAST_PRINTS = 50_000  # under 10 MB


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the last smallest value in any ``window`` consecutive values."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(window - 1, len(grams)) - views.argmin(1))


def _fingerprints(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    grams = ngrams(words, _GRAM)
    at = winnow(grams, window - _GRAM + 1)
    return at, grams[at]


def _whole(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of runs that stand for a whole short item, unlike those of runs within a window."""
    return mix(ngrams(words, n) + np.uint64(1))


def _context(words: np.ndarray, at: int, window: int) -> list[int]:
    """Hashes of the words that can lie in one window with the run at ``at``; 0 beyond the text's ends."""
    reach = window - _GRAM
    low, high = at - reach, at + _GRAM + reach
    found = words[max(low, 0):high].view(np.int64)
    return [0] * max(-low, 0) + found.tolist() + [0] * max(high - len(words), 0)


_FOUND = "print bigint, place bigint, context array<bigint>"


def _rows(keys: pa.Array, found: list[tuple], kind: str) -> pa.RecordBatch:
    """One row for each (index of the key, words of the text, fingerprint, place, context)."""
    columns = list(zip(*found)) or [()] * 5
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
         pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()),
         pa.array(columns[4], pa.list_(pa.int64()))], ["key", kind, "print", "place", "context"])


def benchmark_fingerprints(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Fingerprints of benchmark items with their context; an item shorter than a window is one fingerprint."""
    rows = items.select(F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in texts(batches):
            found = []
            for i, value in enumerate(values):
                words = word_hashes().of(value, ALPHANUMERIC)
                if len(words) >= window:
                    at, prints = _fingerprints(words, window)
                    found += [(i, window, p, a, _context(words, a, window))
                              for a, p in zip(at.tolist(), prints.view(np.int64).tolist())]
                elif len(words):
                    whole = int(_whole(words, len(words)).view(np.int64)[0])
                    found.append((i, len(words), whole, 0, []))
            yield _rows(keys, found, "size")

    return rows.mapInArrow(find, f"key string, size bigint, {_FOUND}").withColumnRenamed("key", "item")


def _presence(prints: DataFrame) -> np.ndarray:
    """Bitmap of the fingerprints' low bits, of a fixed size."""
    bit = F.col("print").bitwiseAND((1 << _MAP_BITS) - 1)
    parts = (prints.select(bit.alias("bit"))
             .groupBy(F.floor(F.col("bit") / 32768).alias("part"))
             .agg(F.bitmap_construct_agg((F.col("bit") % 32768).cast("long")).alias("bits")).collect())
    bits = np.zeros((1 << _MAP_BITS) // 8, np.uint8)
    for part, found in parts:
        bits[part * 4096:part * 4096 + 4096] = np.frombuffer(found, np.uint8)
    return np.unpackbits(bits, bitorder="little").astype(bool)


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: its key, ``n_words``, ``hits`` (word positions) and ``items``.

    Words are runs of letters and digits, with A-Z lower-cased; a window is
    ``window`` consecutive words of an item, or a shorter item whole.  ``hits``
    are the positions of all words inside any occurrence of a window, and
    ``items`` the sorted ids, as text, of the items with such windows.  A null
    or wordless text has no words and no hits, a wordless item is never found,
    and rows that repeat a key are reported once, as one document.
    """
    if window < _GRAM:
        raise ValueError(f"a window has at least {_GRAM} words")
    prints = benchmark_fingerprints(items, item_key, item_text, window)
    present = _presence(prints)
    short = sorted(r[0] for r in prints.where(F.col("size") < window).select("size").distinct().collect())
    low = np.uint64((1 << _MAP_BITS) - 1)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in texts(batches):
            found = []
            for i, value in enumerate(values):
                words = word_hashes().of(value, ALPHANUMERIC)
                found.append((i, len(words), None, None, None))
                at, prints = _fingerprints(words, window)
                known = present[prints & low]
                found += [(i, 0, p, a, _context(words, a, window))
                          for a, p in zip(at[known].tolist(), prints[known].view(np.int64).tolist())]
                for n in short:
                    grams = _whole(words, n)
                    at = np.flatnonzero(present[grams & low])
                    found += [(i, 0, p, a, []) for a, p in zip(at.tolist(), grams[at].view(np.int64).tolist())]
            yield _rows(keys, found, "n_words")

    kind = rows.schema["key"].dataType.simpleString()
    candidates = rows.mapInArrow(find, f"key {kind}, n_words bigint, {_FOUND}")
    known = prints.select("item", "size", "print", F.col("context").alias("passage"))
    if prints.count() <= _BROADCAST_PRINTS:
        known = F.broadcast(known)
    # The rows without a fingerprint are spread by their key, not gathered under null.
    spread = candidates.withColumn("print", F.coalesce("print", F.xxhash64("key")))
    matched = spread.join(known, "print", "left")
    # Words alike before and after the shared run, nearest first, up to a window's reach.
    reach = window - _GRAM
    same = F.zip_with("context", "passage", lambda a, b: (a == b) & (a != 0))
    before = F.array_position(F.reverse(F.slice(same, 1, reach)), False)
    after = F.array_position(F.slice(same, _GRAM + reach + 1, reach), False)
    matched = (matched
               .withColumn("back", F.when(before > 0, before - 1).otherwise(reach))
               .withColumn("ahead", F.when(after > 0, after - 1).otherwise(reach)))
    whole = F.col("size") < window
    # A fingerprint that passed the presence map by chance has met no item.
    hit = F.col("size").isNotNull() & F.col("place").isNotNull() & (whole | (F.col("back") + F.col("ahead") + _GRAM >= window))
    first = F.when(whole, F.col("place")).otherwise(F.col("place") - F.col("back"))
    end = F.when(whole, F.col("place") + F.col("size")).otherwise(F.col("place") + _GRAM + F.col("ahead"))
    spans = matched.select(
        "key", "n_words", F.when(hit, F.col("item")).alias("item"),
        F.when(hit, F.sequence(first, end - 1)).alias("span"))
    return (spans.groupBy("key")
            .agg(F.max("n_words").alias("n_words"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("span")))).alias("hits"),
                 F.array_sort(F.collect_set("item")).alias("items"))
            .withColumnRenamed("key", key))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document of ``documents`` with the items of ``benchmark``."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
