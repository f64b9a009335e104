"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from zoneflow.llm.manifest import merkle_manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, digest string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes, arity):
    """The root, and for each node what stands before and after it on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            start, slot = at[i] - at[i] % arity, at[i] % arity
            run = nodes[start:start + arity]
            path.append(("".join(run[:slot]), "".join(run[slot + 1:])))
            at[i] //= arity
        nodes = [digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


def expected(rows, arity):
    written = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = defaultdict(list)
    for *fields, text, received, _ in rows:
        leaf, arrived = (digest(*map(written, [*fields, x])) for x in (text, received))
        groups[fields[1]].append(((fields[0] is not None, fields[0] or 0), leaf, arrived))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [plain_tree([leaf for _, leaf, _ in sorted(groups[x])], arity) for x in names]
    root, above = plain_tree([x for x, _ in trees], arity)
    for name, (subroot, paths), upper in zip(names, trees, above):
        for ((_, key), leaf, arrived), path in zip(sorted(groups[name]), paths):
            node = arrived
            for before, after in path + upper:
                node = digest(before, node, after)
            yield key, leaf, subroot, root, digest(*map("".join, path + upper)), node, node == root


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_manifest_equals_a_plain_tree(spark, arity):
    # Sources of one row, a full run, one row more than that and many; the texts are made up for the test.
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 40, "z": 1}
    rows = [(1000 * n + i, source, None if i % 3 else "en", i, text, text if i % 4 else "changed", "x")
            for n, (source, size) in enumerate(sizes.items()) for i in range(size)
            for text in [(None, "", "Some text", "é" * 9)[i % 4]]]
    rows += [rows[5], (rows[6][0], *rows[5][1:]), (None, "b", None, None, None, None, None), (None, "b", "x", 1, "y", "y", "")]
    found = merkle_manifest(spark.createDataFrame(rows, COLUMNS).repartition(5), arity=arity, received={"text": "received"})
    order = lambda x: (x[0] or 0, *x[1:])
    assert sorted([(x[0] or 0, *x[1:]) for x in found.collect()], key=order) == sorted(expected(rows, arity), key=order)


def test_manifest_of_little(spark):
    table = spark.createDataFrame([(1, "a", "en", 2, "ab", "ab", "")], COLUMNS)
    only = merkle_manifest(table).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified
    assert only.proof_sha256 == digest("")
    assert merkle_manifest(table.where("false")).count() == 0
