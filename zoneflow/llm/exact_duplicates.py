"""Exact duplicates among deliveries of documents, by a static filter for each earlier one.

A delivery's own copies are grouped first, by the SHA-256 of their text.  What is
left is screened by the binary fuse filters of the deliveries before it, which
never change and take about nine bits a text, so new texts seldom touch older
data.  Texts that pass a filter are looked up among its exact digests, and only
those found there are compared byte by byte with the older documents.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.fuse_filter import FuseFilter, build_filter
from zoneflow.storage import fresh_dir, stored
from zoneflow.tables import read_table

_BUCKET = 250_000  # texts in one filter, and in one question to it
_BROADCAST_ROWS = 200_000  # under 20 MB of keys and digests
_HOT = 100_000  # copies of one text that are not gathered in one task


class Snapshot(NamedTuple):
    """A delivery that no longer changes: its documents, and the digests and filters of the texts new in it."""

    docs: DataFrame  # columns key and text
    digests: DataFrame
    filters: DataFrame


def plain_text(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(plain_text(text), 256)


def _bounded(rows: DataFrame) -> DataFrame:
    """Rows marked for broadcast while they are few."""
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def snapshot(docs: DataFrame, texts: DataFrame) -> Snapshot:
    """Store the digests of a delivery's new ``texts`` (``digest`` and ``first`` key) with their filters."""
    buckets = max(1, math.ceil(texts.count() / _BUCKET))
    hashed = F.xxhash64("digest")
    digests = stored(texts.select("digest", "first", hashed.alias("hash"), F.pmod(hashed, F.lit(buckets)).alias("bucket")),
                     "digests")

    def build(table: pa.Table) -> pa.Table:
        found = build_filter(table.column("hash").to_numpy().view(np.uint64))
        return pa.table({"bucket": table.column("bucket")[:1], "buckets": pa.array([buckets], pa.int64()),
                         "seed": pa.array([found.seed], pa.int64()), "segment": pa.array([found.segment], pa.int64()),
                         "table": pa.array([found.table], pa.binary())})

    filters = digests.select("bucket", "hash").groupBy("bucket").applyInArrow(
        build, "bucket bigint, buckets bigint, seed bigint, segment bigint, table binary")
    return Snapshot(docs, digests, stored(filters, "filters"))


def screened(texts: DataFrame, filters: DataFrame) -> DataFrame:
    """Texts (``digest`` and ``first`` key) that the filters of a snapshot may hold."""
    buckets = filters.agg(F.max("buckets")).first()[0]
    if not buckets:
        return texts.where("false")
    # A filter is asked in parts, so that a large delivery meets no small snapshot in few tasks.
    parts = max(1, math.ceil(texts.count() / (buckets * _BUCKET)))
    hashed = F.xxhash64("digest")
    asked = texts.select("digest", "first", hashed.alias("hash"), F.pmod(hashed, F.lit(buckets)).alias("bucket"),
                         F.pmod(F.shiftright(hashed, 32), F.lit(parts)).alias("part"))
    answering = filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def ask(asked: pa.Table, answering: pa.Table) -> pa.Table:
        own = asked.select(["digest", "first"])
        if not len(answering) or not len(asked):
            return own.slice(0, 0)
        row = answering.to_pylist()[0]
        held = FuseFilter(row["seed"], row["segment"], row["table"]).holds(
            asked.column("hash").to_numpy().view(np.uint64))
        return own.filter(pa.array(held))

    kind = texts.schema["first"].dataType.simpleString()
    return asked.groupBy("bucket", "part").cogroup(answering.groupBy("bucket", "part")).applyInArrow(
        ask, f"digest string, first {kind}")


def _same_bytes(found: DataFrame, docs: DataFrame, before: DataFrame) -> DataFrame:
    """``digest`` and older key (``keep``) of those ``found`` whose documents hold the same text, byte for byte."""
    def text_of(rows: DataFrame, column: str, name: str) -> DataFrame:
        wanted = found.select("digest", F.col(column).alias("key"))
        # The digest tells the right document where several rows bear one key.
        return (rows.join(_bounded(wanted), "key").where(_digest(F.col("text")) == F.col("digest"))
                .select("digest", plain_text(F.col("text")).alias(name)).dropDuplicates(["digest"]))

    same = text_of(docs, "first", "new_text").join(text_of(before, "keep", "old_text"), "digest").where(
        "new_text = old_text").select("digest")
    unnamed = found.where("first is null or keep is null").select("digest")
    return found.select("digest", "keep").join(same.unionByName(unnamed), "digest", "left_semi")


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with their text's group; groups of many copies are broadcast, their rows spread over tasks."""
    large = groups.where(F.col("size") > _HOT).select("digest", F.struct("keep", "size").alias("large"))
    spread = rows.join(F.broadcast(large), "digest", "left").withColumn(
        "at", F.when(F.col("large").isNull(), F.col("digest")).otherwise(F.xxhash64("key").cast("string")))
    others = groups.where(F.col("size") <= _HOT).select(F.col("digest").alias("at"), F.struct("keep", "size").alias("other"))
    return spread.join(others, "at", "left").select("key", "digest", F.coalesce("large", "other").alias("group"))


def exact_duplicates(deliveries: list[DataFrame], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document of all deliveries: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same bytes once each run of ASCII white
    space is one space; a null text is empty, and empty texts are equal.  Of
    equal texts the earliest delivery's stays, there the one with the smallest
    key.  A row without a key counts in its group and is kept; texts that only
    such rows hold are told by their SHA-256 alone.  Rows that repeat a key are
    counted each and kept or dropped alike.
    """
    before: list[Snapshot] = []
    signed, grouped = [], []
    for number, docs in enumerate(deliveries):
        rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        signed.append(stored(rows.select("key", _digest(F.col("text")).alias("digest")), "text-digests"))
        groups = stored(signed[-1].groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies")),
                        "equal-texts")
        known = []
        for old in before:
            passed = screened(groups, old.filters)
            exact = old.digests.select("digest", F.col("first").alias("keep"))
            found = stored(passed.join(exact, "digest"), "known-digests")
            known.append(_same_bytes(found, rows, old.docs))
        if known:
            earlier = stored(reduce(DataFrame.unionByName, known), "known-texts")
            new = groups.join(earlier, "digest", "left_anti")
            grouped += [groups.join(earlier, "digest").select("digest", "keep", "copies")]
        else:
            new = groups
        grouped.append(new.select("digest", F.col("first").alias("keep"), "copies"))
        if number < len(deliveries) - 1:
            before.append(snapshot(rows, new))
    # The smallest key of the earliest delivery is the only one a text is kept under.
    groups = stored(reduce(DataFrame.unionByName, grouped).groupBy("digest").agg(
        F.min("keep").alias("keep"), F.sum("copies").alias("size")), "text-groups")
    found = _with_groups(reduce(DataFrame.unionByName, signed), groups)
    return found.select(F.col("key").alias(key), F.col("group.keep").alias("keep_id"),
                        F.col("group.size").alias("group_size"),
                        F.coalesce(F.col("key") == F.col("group.keep"), F.lit(True)).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, tables_dir: str, deliveries: int = 3) -> DataFrame:
    """Exact duplicates in ``documents``, whose ids ascend in order of delivery, taken as that many deliveries."""
    docs = read_table(spark, tables_dir, "documents")
    cuts = docs.agg(F.percentile_approx("doc_id", [i / deliveries for i in range(1, deliveries)])).first()[0]
    bounds = sorted(set(cuts or []))
    own = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda cut: cut < F.col("doc_id"))) if bounds else F.lit(0)
    return exact_duplicates([docs.where(F.coalesce(own, F.lit(0)) == i) for i in range(len(bounds) + 1)])
