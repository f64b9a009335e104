"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as Parquet, and
returns those it keeps with all their columns; the last returns the places of
their pieces in training sequences.  Rows are judged one by one, whether or not
their ids are filled and unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.decontamination import benchmark_hits
from zoneflow.llm.near_duplicates import near_duplicates
from zoneflow.llm.packing import packed_documents
from zoneflow.llm.quality import judge_quality
from zoneflow.storage import fresh_dir, stored
from zoneflow.tables import read_table

_BROADCAST_KEYS = 1_000_000  # 8 MB of keys
_ROW = "corpus_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key for each row, stored so that every later read finds the same keys."""
    return stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "documents")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row is not among the rejected; the keys are broadcast while they are few."""
    found = stored(rejected.select(_ROW), "rejected")
    keys = F.broadcast(found) if found.count() <= _BROADCAST_KEYS else found
    return rows.join(keys, _ROW, "left_anti").drop(_ROW)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the plain limits or are outliers of their language and source."""
    rows = _keyed(docs)
    return _without(rows, judge_quality(rows, key=_ROW).where("not kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    rows = _keyed(docs)
    groups = near_duplicates(rows, key=_ROW).select(_ROW, "component_id")
    members = stored(groups.join(rows.select(_ROW, "doc_id"), _ROW), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", _ROW))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{_ROW}").alias(_ROW))
    return _without(rows, members.join(kept, _ROW, "left_anti"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    rows = _keyed(docs)
    hits = benchmark_hits(rows, read_table(spark, sf_dir, "benchmark"), key=_ROW)
    return _without(rows, hits.where(F.size("hits") > 0))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a sequence of 2048 tokens."""
    return packed_documents(docs)


STAGES = [("quality_rules", quality_rules), ("near_dedup", near_dedup), ("decontamination", decontamination),
          ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    root = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
