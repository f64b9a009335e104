"""Binary fuse filters: immutable sets of 64-bit hashes in about nine bits each.

A filter answers whether a hash may be in its set.  It never misses a member and
takes one in 256 others for one.  Every member has three places in a byte table,
in neighbouring segments, whose values combine to its fingerprint.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from zoneflow.llm.words import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int  # places in a segment, a power of two
    table: bytes

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """For each unsigned 64-bit hash, whether it may be a member."""
        if not self.table:
            return np.zeros(len(hashes), bool)
        table = np.frombuffer(self.table, np.uint8)
        mixed = _seeded(hashes, self.seed)
        return np.bitwise_xor.reduce(table[_places(mixed, self.segment, len(table))], 0) == _fingerprints(mixed)


def _seeded(hashes: np.ndarray, seed: int) -> np.ndarray:
    return mix(mix(hashes + np.uint64(seed)))


def _fingerprints(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def _places(mixed: np.ndarray, segment: int, size: int) -> np.ndarray:
    """Three places of each hash, one in each of three segments in a row."""
    starts = np.uint64(size // segment - 2)
    first = ((mixed >> np.uint64(32)) * starts) >> np.uint64(32)
    within = np.uint64(segment - 1)
    return np.array([(first + np.uint64(i)) * np.uint64(segment) + ((mixed >> np.uint64(18 * i)) & within)
                     for i in range(3)]).astype(np.int64)


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (member, a place that no member left over uses); None if some members never come free."""
    members = np.arange(places.shape[1])
    uses = np.bincount(places.ravel(), minlength=size)
    users = np.zeros(size, np.int64)  # XOR of the members at a place: the member itself where there is one
    np.bitwise_xor.at(users, places, members)
    rounds, left, free = [], len(members), np.flatnonzero(uses == 1)
    while len(free):
        found, first = np.unique(users[free], return_index=True)
        rounds.append((found, free[first]))
        touched = places[:, found]
        np.subtract.at(uses, touched, 1)
        np.bitwise_xor.at(users, touched, found)
        left -= len(found)
        free = np.unique(touched[uses[touched] == 1])
    return None if left else rounds


def build_filter(hashes: np.ndarray) -> FuseFilter:
    """The filter of a set of unsigned 64-bit hashes; repeated ones count once."""
    hashes = np.unique(hashes)
    n = len(hashes)
    if not n:
        return FuseFilter(0, 1, b"")
    segment = 1 << min(18, int(math.log(n) / math.log(3.33) + 2.25))
    places = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    size = (max(1, math.ceil(places / segment) - 2) + 2) * segment
    for seed in range(1, 200):
        mixed = _seeded(hashes, seed)
        at = _places(mixed, segment, size)
        rounds = _peel(at, size)
        if rounds is not None:
            table = np.zeros(size, np.uint8)
            prints = _fingerprints(mixed)
            for members, own in reversed(rounds):
                # A member's own place is still 0, so all three combine to what its other two hold.
                table[own] = np.bitwise_xor.reduce(table[at[:, members]], 0) ^ prints[members]
            return FuseFilter(seed, segment, table.tobytes())
    raise RuntimeError(f"no filter found for {n} hashes")
