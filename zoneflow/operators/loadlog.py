"""Reports on the load log: attempts per file, reconciliation, retries and coverage.

A file's latest attempt is its log row with the greatest ``started_at``,
ties to the greatest ``load_id``; it is taken with a ``max`` over a struct,
which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.schemas import STATUS_FAILURE, STATUS_INVALID_DATA, STATUS_SUCCESS

_LOADED = [STATUS_SUCCESS, STATUS_INVALID_DATA]


def latest_attempts(log: DataFrame) -> DataFrame:
    """Per file: attempts, failed and unfinished counts, whether ever loaded, and the latest attempt."""
    latest = F.max(F.struct("started_at", "load_id", "status")).alias("_last")
    return (log.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("status") == STATUS_FAILURE, 1)).alias("n_failed"),
                 F.count(F.when(F.col("status").isNull(), 1)).alias("n_unfinished"),
                 F.coalesce(F.max(F.col("status").isin(_LOADED)), F.lit(False)).alias("ever_loaded"),
                 latest)
            .select("file_name", "attempts", "n_failed", "n_unfinished", "ever_loaded",
                    F.col("_last.status").alias("last_status"), F.col("_last.started_at").alias("last_started_at")))


def load_history_per_file(log: DataFrame) -> DataFrame:
    return latest_attempts(log)


def load_reconcile(log: DataFrame, docs: DataFrame) -> DataFrame:
    """Each attempt's reported row count against the documents carrying its load id."""
    per_load = docs.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_docs"))
    joined = log.join(per_load, "load_id", "left")
    n_docs = F.coalesce(F.col("n_docs"), F.lit(0)).cast("long")
    return joined.select("load_id", "file_name", "status", "n_rows", n_docs.alias("n_docs"),
                         F.coalesce(F.col("n_rows") == n_docs, F.lit(False)).alias("matches"))


def orphan_documents(docs: DataFrame, log: DataFrame) -> DataFrame:
    """Documents written by loads that are unknown, failed or unfinished: partial writes to clean up."""
    loads = log.select("load_id", "status", F.lit(True).alias("_known"))
    joined = docs.select("doc_id", "load_id").join(loads, "load_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_load"))
              .when(F.col("status") == STATUS_FAILURE, F.lit("failed_load"))
              .when(F.col("status").isNull(), F.lit("unfinished_load")))
    return joined.select("doc_id", "load_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def _staged_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.min("batch_date").alias("batch_date"),
                                          F.count(F.lit(1)).alias("n_rows"))


def _file_states(lines: DataFrame, log: DataFrame) -> DataFrame:
    files = _staged_files(lines)
    latest = latest_attempts(log).select("file_name", "attempts", "last_status")
    state = (F.when(F.col("attempts").isNull(), F.lit("never"))
             .when(F.col("last_status").isin(_LOADED), F.lit("loaded"))
             .when(F.col("last_status") == STATUS_FAILURE, F.lit("failed"))
             .when(F.col("last_status").isNull(), F.lit("unfinished"))
             .otherwise(F.lit("other")))
    return files.join(latest, "file_name", "left").withColumn("state", state)


def load_retry_plan(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Staged files whose latest attempt did not load: never tried, failed or unfinished."""
    states = _file_states(lines, log).where(F.col("state") != "loaded")
    return states.select("file_name", "batch_date", F.col("state").alias("reason"),
                         F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"), "n_rows")


def files_to_load(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Staged file names whose latest attempt is not a success (status 100 or 102)."""
    return _file_states(lines, log).where(F.col("state") != "loaded").select("file_name")


def staged_file_coverage(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Per batch: staged files, and how many are loaded, failed, unfinished or never attempted."""
    states = _file_states(lines, log)
    def count_of(s: str) -> F.Column:
        return F.count(F.when(F.col("state") == s, 1)).alias(f"n_{s}")

    return states.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_files"), count_of("loaded"), count_of("failed"),
        count_of("unfinished"), count_of("never"))


# Reference SQL (DuckDB) of each report, over the tables as views.
_LATEST = """latest AS (
    SELECT file_name, count(*) AS attempts,
           count(*) FILTER (WHERE status = 101) AS n_failed,
           count(*) FILTER (WHERE status IS NULL) AS n_unfinished,
           coalesce(bool_or(status IN (100, 102)), false) AS ever_loaded,
           arg_max(status, (started_at, load_id)) AS last_status,
           max(started_at) AS last_started_at
    FROM load_log GROUP BY file_name)"""

LOAD_HISTORY_PER_FILE_SQL = f"WITH {_LATEST} SELECT * FROM latest"

LOAD_RECONCILE_SQL = """SELECT l.load_id, l.file_name, l.status, l.n_rows, coalesce(d.n, 0)::BIGINT AS n_docs,
       coalesce(l.n_rows = coalesce(d.n, 0), false) AS matches
FROM load_log l LEFT JOIN (SELECT load_id, count(*) AS n FROM trade_docs GROUP BY load_id) d USING (load_id)"""

ORPHAN_DOCUMENTS_SQL = """SELECT d.doc_id, d.load_id,
       CASE WHEN l.load_id IS NULL THEN 'unknown_load' WHEN l.status = 101 THEN 'failed_load'
            WHEN l.status IS NULL THEN 'unfinished_load' END AS reason
FROM trade_docs d LEFT JOIN load_log l USING (load_id)
WHERE l.load_id IS NULL OR l.status = 101 OR l.status IS NULL"""

_STATES = f"""{_LATEST}, files AS (
    SELECT file_name, min(batch_date) AS batch_date, count(*) AS n_rows FROM trade_lines GROUP BY file_name),
states AS (
    SELECT f.*, l.attempts, CASE WHEN l.file_name IS NULL THEN 'never'
        WHEN l.last_status IN (100, 102) THEN 'loaded' WHEN l.last_status = 101 THEN 'failed'
        WHEN l.last_status IS NULL THEN 'unfinished' ELSE 'other' END AS state
    FROM files f LEFT JOIN latest l USING (file_name))"""

LOAD_RETRY_PLAN_SQL = f"""WITH {_STATES}
SELECT file_name, batch_date, state AS reason, coalesce(attempts, 0)::BIGINT AS attempts, n_rows
FROM states WHERE state <> 'loaded'"""

STAGED_FILE_COVERAGE_SQL = f"""WITH {_STATES}
SELECT batch_date, count(*) AS n_files, count(*) FILTER (WHERE state = 'loaded') AS n_loaded,
       count(*) FILTER (WHERE state = 'failed') AS n_failed,
       count(*) FILTER (WHERE state = 'unfinished') AS n_unfinished,
       count(*) FILTER (WHERE state = 'never') AS n_never
FROM states GROUP BY batch_date"""

OPERATION_TAG_SQL = """SELECT load_id, 'Comment ' || strftime(started_at, '%m/%d/%Y, %H:%M:%S') AS write_tag,
       'Comment READ ' || strftime(started_at, '%m/%d/%Y, %H:%M:%S') AS read_tag FROM load_log"""
