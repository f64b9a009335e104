"""Words of whole texts as arrays of 64-bit hashes, for operators that work on arrays in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
ASCII_LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
ALPHANUMERIC = bytes(
    ASCII_LOWER[b] if b >= 0x80 or chr(b).isalnum() else ord(" ") for b in range(256))

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_KNOWN_BYTES, _LONG = 48 << 20, 200  # of words kept in a task; longer words are not kept


class WordHashes(dict):
    """Hash of each word met so far in this worker; emptied when it holds too much."""

    size = 0

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= _LONG:
            self[word] = value
            self.size += 140 + len(word)
        return value

    def of(self, text: bytes | None, table: bytes = ASCII_LOWER) -> np.ndarray:
        """Hashes of the words of a text, split at ASCII white space after mapping its bytes by ``table``."""
        words = (text or b"").translate(table).split()
        if self.size > _KNOWN_BYTES:
            self.clear()
            self.size = 0
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_TABLES: dict[tuple, object] = {}


def worker_table(kind: Callable, *args):
    """``kind(*args)``, kept for later tasks of this worker until one needs a table of another kind."""
    key = (kind, *args)
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = kind(*args)
    return _TABLES[key]


def word_hashes() -> WordHashes:
    """This worker's known words."""
    return worker_table(WordHashes)


def mix(a: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    a = (a ^ (a >> _SHIFT)) * _MIX
    return a ^ (a >> np.uint64(29))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, by its first word's position."""
    count = max(len(words) - n + 1, 0)
    h = np.full(count, n, np.uint64)
    for i in range(n):
        h = mix(h + words[i:i + count])
    return h


def cut_batches(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut to about ``most`` bytes, at least a row each, as Python needs several times their memory."""
    for batch in batches:
        rows = max(1, len(batch) * most // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def utf8(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.binary()).to_pylist()


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    """Key column and UTF-8 texts of Arrow batches whose first two columns are these."""
    for batch in cut_batches(batches):
        yield batch.column(0), utf8(batch.column(1))
