"""Exact duplicates against plain grouping, and the filters that screen them."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from zoneflow.llm import exact_duplicates
from zoneflow.llm.fuse_filter import build_filter


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 3000, 100_000])
def test_filters_hold_their_members_and_few_others(n):
    rng = np.random.default_rng(n)
    members = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2)
    found = build_filter(np.concatenate([members, members[:5]]))
    assert found.holds(members).all()
    assert found.holds(rng.integers(0, 2**63, 50_000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)).mean() < 0.006
    assert n < 100_000 or len(found.table) < 1.2 * n


@pytest.mark.parametrize("bucket,hot,broadcast", [(250_000, 100_000, 200_000), (7, 3, 0)])
def test_duplicates_across_deliveries(spark, corpus, monkeypatch, bucket, hot, broadcast):
    for name, value in (("_BUCKET", bucket), ("_HOT", hot), ("_BROADCAST_ROWS", broadcast)):
        monkeypatch.setattr(exact_duplicates, name, value)
    rows = [(3 * i, text) for i, text in corpus]
    rows += [(3 * i + 1, re.sub(" ", "\n\t ", text or "")) for i, text in corpus[::3]]
    rows += [(900_000 + i, "one text that many rows hold") for i in range(40)] + [(900_001, "one text that many rows hold")]
    rows += [(910_000, "x" * 3_000_000), (910_001, "x" * 3_000_000), (910_002, "x\xa0x"), (910_003, "x x")]
    rows = sorted(rows, key=lambda x: x[0] % 7)
    cuts = [0, len(rows) // 3, len(rows) // 2, len(rows)]
    table = lambda part: spark.createDataFrame([(*x, "a") for x in part], "doc_id long, text string, digest string")
    deliveries = [table(rows[a:b]) for a, b in zip(cuts, cuts[1:])]
    found = exact_duplicates.exact_duplicates([*deliveries[:1], table([]), *deliveries[1:]]).collect()
    groups, kept = defaultdict(int), {}
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        for key, text in rows[a:b]:
            groups[digest(text)] += 1
            kept[digest(text)] = min(kept.get(digest(text), (number, key)), (number, key))
    assert sorted(map(tuple, found)) == sorted(
        (key, kept[d][1], groups[d], kept[d][1] == key, d) for key, text in rows for d in [digest(text)])


def test_rows_without_ids_are_kept(spark):
    table = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    first, second = table((None, "a"), (5, "b"), (None, None)), table((None, "a"), (7, "b"), (8, "a"), (9, ""))
    found = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept)
             for r in exact_duplicates.exact_duplicates([first, second]).collect()}
    assert found[7, digest("b")] == (5, 2, False) and found[None, digest("a")][1:] == (3, True)
    assert found[5, digest("b")] == (5, 2, True)
    assert exact_duplicates.exact_duplicates([first.where("false")]).count() == 0
