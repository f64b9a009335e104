"""Restarting loads: resume files whose last attempt failed, and quarantine malformed lines.

A load log records one row per attempt of a staged file.  A resumed run loads
each file whose latest attempt is not a success and appends its own attempts
to the log, so running it again loads nothing twice.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import storage
from zoneflow.functions.documents import declared_fields, encode_document
from zoneflow.functions.feedline import is_blank, parse_feed_lines, split_typed
from zoneflow.operators.identity import with_document_ids
from zoneflow.operators.loading import load_rows, new_load_id, staged_as_feed
from zoneflow.operators.loadlog import files_to_load
from zoneflow.schemas import FEED_COLUMNS, STATUS_FAILURE, STATUS_INVALID_DATA, STATUS_SUCCESS
from zoneflow.sources.collection import DocumentCollection

LOG = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType(), True),
    T.StructField("batch_date", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("mode", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("n_malformed", T.LongType(), True),
])


def resume_unloaded_files(spark: SparkSession, lines: DataFrame, log: DataFrame, collection: DocumentCollection,
                          log_path: str) -> DataFrame:
    """Load every staged file whose latest attempt did not succeed; return the rows this run loaded.

    ``lines`` are staged rows (``batch_date``, ``file_name`` and the typed
    feed columns); ``log`` the load log so far.  All pending files are written
    in one pass, each under a load id of its own, and one attempt row per file,
    with the rows counted in the collection, is appended to the log at
    ``log_path``.  If the write fails, no file is loaded, each records status
    101 and the error is raised.
    """
    run, started = new_load_id(), dt.datetime.now()
    batches = lines.groupBy("file_name").agg(F.min("batch_date").alias("batch_date"))
    load_id = F.concat(F.lit(f"{run}-"), F.substring(F.sha2("file_name", 256), 1, 16))
    pending = storage.stored(files_to_load(lines, log).join(batches, "file_name").withColumn("load_id", load_id),
                             "pending-files")
    rows = staged_as_feed(lines.join(pending.select("file_name", "load_id"), "file_name"), ["load_id"])
    docs = with_document_ids(rows, F.col("load_id"), "doc_id").select(
        "doc_id", "load_id", F.lit(started).cast("timestamp").alias("loaded_at"),
        encode_document(FEED_COLUMNS, names={}).alias("doc"))
    try:
        collection.append(spark, docs)
    except Exception:
        failed = pending.withColumns({"n_rows": F.lit(None), "n_malformed": F.lit(None)})
        _append_log(failed, f"{log_path}/attempt={run}", started, STATUS_FAILURE)
        raise
    loaded = collection.docs(spark).join(pending.select("file_name", "load_id"), "load_id")
    counts = pending.join(loaded.groupBy("load_id").agg(F.count("*").alias("n_rows")), "load_id", "left")
    _append_log(counts.withColumn("n_malformed", F.lit(0)), f"{log_path}/attempt={run}", started, STATUS_SUCCESS)
    fields = declared_fields("doc")
    return loaded.select("file_name", *[fields[c].alias(c) for c in FEED_COLUMNS])


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The load log: every attempt row under ``log_path`` (one folder per run)."""
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path).select(*LOAD_LOG_SCHEMA.names)


def _append_log(files: DataFrame, path: str, started: dt.datetime, status: int) -> None:
    """Write one attempt row per file to the run's own folder of the log."""
    rows = files.withColumns({"mode": F.lit("append"), "started_at": F.lit(started),
                              "finished_at": F.lit(dt.datetime.now()), "status": F.lit(status)})
    (rows.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_LOG_SCHEMA.fields])
     .write.mode("errorifexists").parquet(path))


def quarantine_malformed_lines(spark: SparkSession, feed: DataFrame, collection: DocumentCollection,
                               quarantine_path: str) -> tuple[DataFrame, int]:
    """Load the well-formed raw lines and set every malformed line aside with its file and line number.

    ``feed`` holds ``file_name``, ``line_no`` and ``line``.  Well-formed rows
    are appended to the collection as one load; malformed lines are written
    to the quarantine table at ``quarantine_path`` exactly as delivered.
    Returns the quarantine table and the load status (102 when any line was
    quarantined).
    """
    parsed = parse_feed_lines(feed, "line", keep=["file_name", "line_no", "line"])
    good = parsed.where(~F.col("malformed")).select(*FEED_COLUMNS)
    bad = parsed.where(F.col("malformed")).select("file_name", "line_no", "line")
    bad.write.mode("errorifexists").parquet(quarantine_path)
    result = load_rows(spark, good, collection, source="feed lines")
    quarantined = spark.read.parquet(quarantine_path)
    n_bad = quarantined.count()
    status = STATUS_INVALID_DATA if n_bad else STATUS_SUCCESS
    LOG.info("loaded %d rows, quarantined %d lines, status %d", result.n_rows, n_bad, status)
    return quarantined, status


_LINE = ["file_name", "line_no"]
_BROADCAST_LINES = 500_000  # under 50 MB of file names and line numbers
_REPAIR = "repair-"  # load ids of repaired lines start with it


def reconcile_quarantine(spark: SparkSession, feed: DataFrame, rejects: DataFrame, collection: DocumentCollection,
                         quarantine_path: str) -> DataFrame:
    """Judge every malformed or once rejected line anew, and act on what changed.

    ``feed`` holds the raw lines as now delivered, ``rejects`` one row per time
    a load set a line aside.  Returns one row per line with its ``outcome``:

    * ``new``: malformed and never set aside; added to the quarantine table
    * ``open``: malformed and set aside before
    * ``repaired``: set aside before, now well-formed; loaded into the collection
    * ``gone``: set aside before, now blank or missing

    A repaired line's document id follows from its file and line number, and
    lines already quarantined are known by the same two, so another run adds
    neither twice.  Run one reconciliation at a time.
    """
    seen = storage.stored(rejects.groupBy(*_LINE).agg(F.count_distinct("load_id").alias("n_loads"),
                                                      F.max("rejected_at").alias("last_rejected_at")), "rejected-lines")
    blank = F.coalesce(is_blank(F.col("line")), F.lit(True))
    lines = feed.select(*_LINE, "line", blank.alias("blank"), split_typed("line").alias("typed"))
    malformed = ~F.col("blank") & F.col("typed._corrupt").isNotNull()
    # Most lines are neither malformed nor in the log: they are left out where they are read.
    keys = seen.select(*_LINE)
    logged = feed.join(F.broadcast(keys) if keys.count() <= _BROADCAST_LINES else keys, _LINE, "left_semi")
    known = logged.select(*_LINE, "line", blank.alias("blank"), split_typed("line").alias("typed")).where(~malformed)
    concerned = lines.where(malformed).unionByName(known)
    rejected = F.col("n_loads").isNotNull()
    outcome = (F.when(malformed & ~rejected, "new").when(malformed, "open").when(F.col("blank"), "gone")
               .otherwise("repaired"))
    judged = storage.stored(
        concerned.join(seen, _LINE, "left")
        .select(*_LINE, outcome.alias("outcome"), "line", F.coalesce("n_loads", F.lit(0)).alias("n_loads"),
                "last_rejected_at", *[F.col(f"typed.{c}").alias(c) for c in FEED_COLUMNS]), "judged-lines")
    _load_repaired(spark, judged.where("outcome = 'repaired'"), collection)
    _set_aside(spark, judged.where("outcome = 'new'"), quarantine_path)
    missing = seen.join(judged.select(*_LINE), _LINE, "left_anti").withColumns(
        {"outcome": F.lit("gone"), "line": F.lit(None).cast("string")})
    columns = [*_LINE, "outcome", "line", "n_loads", "last_rejected_at"]
    return judged.select(*columns).unionByName(missing.select(*columns))


def _load_repaired(spark: SparkSession, repaired: DataFrame, collection: DocumentCollection) -> None:
    """Append repaired lines that no earlier run has appended, as one load."""
    line_id = F.substring(F.sha2(F.to_json(F.struct(*_LINE)), 256), 1, 24)
    loaded = collection.docs(spark).where(F.col("load_id").startswith(_REPAIR)).select("doc_id")
    rows = repaired.select(line_id.alias("doc_id"), *FEED_COLUMNS).join(loaded, "doc_id", "left_anti")
    if not rows.isEmpty():
        load_rows(spark, rows, collection, load_id=_REPAIR + new_load_id(), source="repaired lines", id_col="doc_id")


def _set_aside(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> None:
    """Add lines to the quarantine table that it does not hold yet."""
    rows = lines.select(*_LINE, "line")
    if storage.has_data_files(spark, quarantine_path):
        rows = rows.join(spark.read.parquet(quarantine_path).select(*_LINE), _LINE, "left_anti")
    rows.write.mode("append").parquet(quarantine_path)
