"""Merkle manifest of a dataset: one digest vouches for every row, and a short proof for each.

Rows are the leaves of a tree for each group, in order of their key; every run of
``arity`` nodes has one parent, and the groups' roots are the leaves of a last
tree.  A level is built by a self-join: the node at slot zero of a run computes
the places of its siblings, is joined with them there, and emits the parent.  So
no run, level or group is ever gathered as a whole, and rows are numbered within
their group by the sizes of sorted ranges rather than by one ordered window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.storage import stored

_PART_BITS = 33  # monotonically_increasing_id holds the row's number in as many low bits


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _written(field: str) -> Column:
    """A value with its length in front, so that no two rows are written alike; null is a dash."""
    text = F.col(field).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Stored leaves with ``i``, their place in their tree by key, and ``n``, the tree's number of leaves."""
    ordered = leaves.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    rows = stored(ordered.withColumn("id", F.monotonically_increasing_id()), "ordered-leaves")
    rows = rows.withColumn("part", F.shiftright("id", _PART_BITS))
    # A tree has one row here for each sorted range that holds some of it.
    ranges = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "part", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
                           F.sum("size").over(Window.partitionBy("tree")).alias("n"))
    return stored(rows.join(ranges, ["tree", "part"]).withColumn("i", F.col("id") - F.col("first") + F.col("before"))
                  .drop("part", "id", "first", "before"), "placed-leaves")


def _parents(nodes: DataFrame, arity: int) -> DataFrame:
    """Parents of nodes (``tree``, ``i``, ``n``, ``digest``), each with its ``run`` of children."""
    heads = nodes.where(F.col("i") % arity == 0)
    places = F.sequence("i", F.least(F.col("i") + arity, F.col("n")) - 1)
    siblings = heads.select("tree", "n", F.col("i").alias("head"), F.explode(places).alias("i"))
    runs = (siblings.join(nodes.select("tree", "i", "digest"), ["tree", "i"]).groupBy("tree", "head")
            .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "digest"))).alias("run")))
    return runs.select("tree", (F.col("head") / arity).cast("long").alias("i"),
                       F.ceil(F.col("n") / arity).alias("n"), F.col("run.digest").alias("run"),
                       _hash(F.array_join("run.digest", "")).alias("digest"))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The parents of every level, lowest first, until each tree has one node left."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels, nodes = [], leaves
    while most > 1:
        levels.append(stored(_parents(nodes.where("n > 1"), arity), "tree-level"))
        nodes, most = levels[-1], -(-most // arity)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    return reduce(DataFrame.unionByName, [x.where("n = 1").select("tree", "digest") for x in (leaves, *levels)])


def _step(run: str, slot: Column) -> Column:
    """What stands before and after a node in its run."""
    return F.struct(F.array_join(F.slice(run, F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice(run, slot + 2, F.size(run)), "").alias("after"))


def _with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """Leaves with ``path``, their siblings level by level, and the other columns that ``above`` has for their tree.

    ``above`` holds the path of each tree's root.  Paths are handed down the
    levels, by runs: a run's nodes share all but the first step.
    """
    known = [c for c in above.columns if c not in ("tree", "path")]

    def placed(nodes: DataFrame, upper: DataFrame | None) -> DataFrame:
        own = nodes.columns
        roots = nodes.where("n = 1").join(above, "tree").select(*own, "path", *known)
        if upper is None:
            return roots
        runs = upper.select("tree", F.col("i").alias("parent"), F.col("run").alias("beside"), "path", *known)
        path = F.concat(F.array(_step("beside", (F.col("i") % arity).cast("int"))), "path")
        below = nodes.where("n > 1").withColumn("parent", F.floor(F.col("i") / arity)).join(runs, ["tree", "parent"])
        return roots.unionByName(below.select(*own, path.alias("path"), *known))

    upper = None
    for level in reversed(levels):
        upper = stored(placed(level.drop("digest"), upper), "tree-paths")
    return placed(leaves, upper)


def merkle_manifest(docs: DataFrame, key: str = "doc_id", group: str = "source",
                    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), arity: int = 16,
                    received: dict[str, str] | None = None) -> DataFrame:
    """One row per document: its key, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    ``leaf`` is the SHA-256 of the document's ``fields``, ``subroot`` that of its
    group's tree, ``root`` that of all groups, in byte order of their names with
    null first.  ``proof_sha256`` is the digest of the document's siblings on the
    way to the root.  To audit a copy, join it to the documents and name in
    ``received`` the column that holds a field as it arrived: ``folded_root`` is
    the root that follows from those values and the original siblings, and
    ``verified`` tells whether it is the true one.

    Rows without a key come first in their group, and rows that repeat a key
    are leaves each, in order of their digests.  A null field differs from an
    empty one.  Without rows there is no root.
    """
    leaf = lambda names: _hash(F.concat(*[_written(x) for x in names]))
    arrived = leaf([(received or {}).get(x, x) for x in fields]) if received else F.lit(None).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(stored(docs.select(F.col(key).alias("key"), tree.alias("tree"), leaf(fields).alias("digest"),
                                        arrived.alias("arrived")), "leaves"))
    levels = _levels(leaves, arity)
    roots = _placed(_tops(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    last = _levels(roots, arity)
    top = _tops(roots, last).select("tree", F.col("digest").alias("root"),
                                    F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    above = stored(_with_paths(roots, last, top, arity).select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "group-paths")
    proven = _with_paths(leaves, levels, above, arity)
    beside = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    folded = F.aggregate("path", F.coalesce("arrived", "digest"),
                         lambda node, x: _hash(F.concat(x["before"], node, x["after"])))
    return proven.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root",
                         _hash(beside).alias("proof_sha256"), folded.alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
