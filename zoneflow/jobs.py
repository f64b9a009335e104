"""Reports and checks bound to a folder of tables, one function per job.

Each function takes a Spark session and the folder holding the zone's tables
(``trade_lines``, ``feed_text``, ``trade_docs``, ``load_log`` as Parquet) and
returns a DataFrame.  The last ones also write tables, to a fresh scratch
folder; to write elsewhere, call their plans with paths of your own, as for
the jobs in ``plans`` and ``streaming`` that stage files or load collections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions import tags
from zoneflow.operators import approx, checks, loadlog, raw, trades
from zoneflow.operators.cross_rates import daily_cross_rates as fit_daily_cross_rates
from zoneflow.operators.query import preview as preview_rows
from zoneflow.operators.query import sql_view as run_sql_view
from zoneflow.operators.upsert import compact_latest_documents
from zoneflow.plans.analytics import refresh_analytics, update_analytics
from zoneflow.plans.bundles import load_bundles
from zoneflow.plans.drift import judge_batches, summarise_batches
from zoneflow.plans.erasure import erase_customers
from zoneflow.plans.export import export_customers
from zoneflow.plans.heavy_keys import heaviest_keys, sketch_batches
from zoneflow.plans.recovery import reconcile_quarantine
from zoneflow.plans.upgrade import upgrade_documents
from zoneflow.schemas import TRADE_EVENTS_VIEW, UPSERT_KEYS
from zoneflow.sources.clustered import clustered_scan, clustered_write
from zoneflow.sources.collection import DocumentCollection, declared_reading, inferred_reading
from zoneflow.sources.typed import typed_reading
from zoneflow.storage import fresh_dir
from zoneflow.tables import read_table


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "trade_lines")


def _docs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "trade_docs")


def _log(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "load_log")


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "feed_text")


# -- trade analytics -----------------------------------------------------
def daily_pair_volume(spark: SparkSession, d: str) -> DataFrame:
    return trades.daily_pair_volume(_lines(spark, d))


def customer_daily_turnover(spark: SparkSession, d: str) -> DataFrame:
    return trades.customer_daily_turnover(_lines(spark, d))


def customer_usd_turnover(spark: SparkSession, d: str) -> DataFrame:
    return trades.customer_usd_turnover(_lines(spark, d))


def daily_rate_stats(spark: SparkSession, d: str) -> DataFrame:
    return trades.daily_rate_stats(_lines(spark, d))


def daily_cross_rates(spark: SparkSession, d: str) -> DataFrame:
    return fit_daily_cross_rates(_lines(spark, d))


def rate_outliers(spark: SparkSession, d: str) -> DataFrame:
    return trades.rate_outliers(_lines(spark, d))


def top_customers_by_trades(spark: SparkSession, d: str) -> DataFrame:
    return trades.top_customers_by_trades(_lines(spark, d))


def currency_net_flow(spark: SparkSession, d: str) -> DataFrame:
    return trades.currency_net_flow(_lines(spark, d))


def customer_net_position(spark: SparkSession, d: str) -> DataFrame:
    return trades.customer_net_position(_lines(spark, d))


def customer_activity_span(spark: SparkSession, d: str) -> DataFrame:
    return trades.customer_activity_span(_lines(spark, d))


# -- approximate summaries -----------------------------------------------
def approx_distinct_customers_per_day(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_distinct_customers_per_day(_lines(spark, d))


def approx_amount_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_amount_quantiles(_lines(spark, d))


def approx_heavy_customers(spark: SparkSession, d: str) -> DataFrame:
    return approx.heavy_customers(_lines(spark, d))


def sample_documents(spark: SparkSession, d: str) -> DataFrame:
    return declared_reading(approx.sample_documents(_docs(spark, d)))


# -- staged-line checks --------------------------------------------------
def amount_anomaly_flags(spark: SparkSession, d: str) -> DataFrame:
    return checks.amount_anomaly_flags(_lines(spark, d))


def trading_date_normalize(spark: SparkSession, d: str) -> DataFrame:
    return checks.trading_date_normalize(_lines(spark, d))


def date_parts_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return checks.date_parts_mismatch(_lines(spark, d))


def currency_code_check(spark: SparkSession, d: str) -> DataFrame:
    return checks.currency_code_check(_lines(spark, d))


def late_rows_report(spark: SparkSession, d: str) -> DataFrame:
    return checks.late_rows_report(_lines(spark, d))


def validate_staging_batch(spark: SparkSession, d: str) -> DataFrame:
    return checks.validate_staging_batch(_lines(spark, d))


def resent_line_dedupe(spark: SparkSession, d: str) -> DataFrame:
    return checks.resent_line_dedupe(_lines(spark, d))


def seq_no_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return checks.seq_no_conflicts(_lines(spark, d))


def seq_no_gaps(spark: SparkSession, d: str) -> DataFrame:
    return checks.seq_no_gaps(_lines(spark, d))


def upsert_key_collapse(spark: SparkSession, d: str) -> DataFrame:
    return checks.upsert_key_collapse(_lines(spark, d))


def hash_repartition(spark: SparkSession, d: str) -> DataFrame:
    return checks.hash_repartition_report(_lines(spark, d), 3)


def shuffle_key_skew(spark: SparkSession, d: str) -> DataFrame:
    return checks.shuffle_key_skew(_lines(spark, d))


def malformed_reason_counts(spark: SparkSession, d: str) -> DataFrame:
    return checks.malformed_reason_counts(_feed(spark, d))


def json_promote(spark: SparkSession, d: str) -> DataFrame:
    return checks.json_promote(_lines(spark, d))


def document_encode(spark: SparkSession, d: str) -> DataFrame:
    return checks.document_encode(_lines(spark, d))


def document_id(spark: SparkSession, d: str) -> DataFrame:
    return checks.document_ids(_lines(spark, d), "L1")


def filter_select(spark: SparkSession, d: str) -> DataFrame:
    return checks.filter_staged(_lines(spark, d), "customer_id > 10")


# -- load log ------------------------------------------------------------
def operation_tag(spark: SparkSession, d: str) -> DataFrame:
    return _log(spark, d).select("load_id", tags.operation_tag("write", "started_at").alias("write_tag"),
                                 tags.operation_tag("read", "started_at").alias("read_tag"))


def load_history_per_file(spark: SparkSession, d: str) -> DataFrame:
    return loadlog.load_history_per_file(_log(spark, d))


def load_reconcile(spark: SparkSession, d: str) -> DataFrame:
    return loadlog.load_reconcile(_log(spark, d), _docs(spark, d))


def orphan_documents(spark: SparkSession, d: str) -> DataFrame:
    return loadlog.orphan_documents(_docs(spark, d), _log(spark, d))


def staged_file_coverage(spark: SparkSession, d: str) -> DataFrame:
    return loadlog.staged_file_coverage(_lines(spark, d), _log(spark, d))


def load_retry_plan(spark: SparkSession, d: str) -> DataFrame:
    return loadlog.load_retry_plan(_lines(spark, d), _log(spark, d))


# -- raw collection ------------------------------------------------------
def collection_scan(spark: SparkSession, d: str) -> DataFrame:
    return declared_reading(_docs(spark, d))


# Fields the inferred scan returns.
INFERRED_FIELDS = ["CustomerId", "FromCurrency", "ToCurrency", "Trading_Date",
                   "Trading_Date_YYYY", "Trading_Date_MM", "Trading_Date_DD"]


def collection_scan_inferred(spark: SparkSession, d: str) -> DataFrame:
    return inferred_reading(_docs(spark, d), INFERRED_FIELDS)


def collection_scan_typed(spark: SparkSession, d: str) -> DataFrame:
    """Every raw document with all its fields, typed as all documents together allow."""
    return typed_reading(_docs(spark, d))


def read_back_trade_events(spark: SparkSession, d: str) -> DataFrame:
    return run_sql_view(spark, declared_reading(_docs(spark, d)), TRADE_EVENTS_VIEW,
                        f"SELECT * FROM {TRADE_EVENTS_VIEW} WHERE CustomerId > 10")


def sql_view(spark: SparkSession, d: str) -> DataFrame:
    return run_sql_view(spark, declared_reading(_docs(spark, d)), TRADE_EVENTS_VIEW,
                        f"SELECT * FROM {TRADE_EVENTS_VIEW} WHERE Trading_Date_YYYY = :y AND Trading_Date_MM = :m",
                        {"y": 2026, "m": 4})


def preview(spark: SparkSession, d: str) -> DataFrame:
    rows = declared_reading(_docs(spark, d)).where(F.col("CustomerId") > 10)
    return preview_rows(rows, 20, ["_id"])


def raw_duplicate_documents(spark: SparkSession, d: str) -> DataFrame:
    return raw.raw_duplicate_documents(_docs(spark, d))


def raw_schema_drift(spark: SparkSession, d: str) -> DataFrame:
    return raw.raw_schema_drift(_docs(spark, d))


def raw_doc_type_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return raw.raw_doc_type_conflicts(_docs(spark, d))


def raw_compact_latest_per_key(spark: SparkSession, d: str) -> DataFrame:
    return declared_reading(compact_latest_documents(_docs(spark, d), UPSERT_KEYS))


# -- jobs that write -----------------------------------------------------
# Their tables go to a fresh folder under the session's ``spark.checkpoint.dir``.
ERASED_CUSTOMERS = [3, 11]


def customer_erasure(spark: SparkSession, d: str) -> DataFrame:
    """The raw collection without the documents of ``ERASED_CUSTOMERS``."""
    work = fresh_dir(spark, "erasure")
    return erase_customers(spark, _docs(spark, d), ERASED_CUSTOMERS, DocumentCollection(f"{work}/raw"),
                           f"{work}/erased")


def customer_day_scan(spark: SparkSession, d: str) -> DataFrame:
    """Store the raw documents along a curve over customer and day; read a block of customers' first week of April."""
    path = fresh_dir(spark, "curve") + "/docs"
    clustered_write(_docs(spark, d), path)
    return clustered_scan(spark, path, customers=(11, 40), days=(dt.date(2026, 4, 1), dt.date(2026, 4, 7)))


EXPORTED_CUSTOMERS = [3, 17]


def customer_data_export(spark: SparkSession, d: str) -> DataFrame:
    """Every record held on ``EXPORTED_CUSTOMERS``, written as an export for each."""
    return export_customers(spark, EXPORTED_CUSTOMERS, fresh_dir(spark, "exports") + "/customers", _lines(spark, d),
                            _feed(spark, d), read_table(spark, d, "reject_log"), _docs(spark, d))


def customer_day_documents(spark: SparkSession, d: str) -> DataFrame:
    """Load the staged trades as one document per customer and trade date parts."""
    return load_bundles(spark, _lines(spark, d), DocumentCollection(fresh_dir(spark, "bundles") + "/raw"))


def raw_upgrade_documents(spark: SparkSession, d: str) -> DataFrame:
    """Rewrite the raw documents in the declared form and tell what was lost."""
    work = fresh_dir(spark, "upgrade")
    return upgrade_documents(spark, _docs(spark, d), DocumentCollection(f"{work}/raw"), f"{work}/aside")


def raw_to_analytics(spark: SparkSession, d: str) -> DataFrame:
    """Build the analytics zone from the raw collection and return its trades."""
    return refresh_analytics(spark, _docs(spark, d), fresh_dir(spark, "analytics"))


def analytics_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Build the zone as of the middle load time, add what was loaded later, and return the totals that changed."""
    docs, zone = _docs(spark, d), fresh_dir(spark, "analytics")
    until = docs.select(F.expr("percentile_disc(0.5) within group (order by unix_micros(cast(loaded_at as timestamp)))"))
    cut = F.timestamp_micros(F.lit(int(until.first()[0] or 0)))
    refresh_analytics(spark, docs.where(F.col("loaded_at") <= cut), zone)
    return update_analytics(spark, docs, zone)


def batch_amount_drift(spark: SparkSession, d: str) -> DataFrame:
    """Summarise every staged batch and compare its sold amounts with those of all earlier ones."""
    path = fresh_dir(spark, "drift") + "/summaries"
    summarise_batches(_lines(spark, d), path)
    return judge_batches(spark, path)


def period_heavy_keys(spark: SparkSession, d: str) -> DataFrame:
    """Sketch the shuffle keys of every staged batch, then find the heaviest of April 2026 from the sketches."""
    path = fresh_dir(spark, "heavy-keys") + "/sketches"
    sketch_batches(_lines(spark, d), path)
    return heaviest_keys(spark, path, "2026-04-01", "2026-04-30")


def quarantine_reconcile(spark: SparkSession, d: str) -> DataFrame:
    """Judge malformed and once rejected lines anew; load those that were repaired."""
    work = fresh_dir(spark, "reconcile")
    return reconcile_quarantine(spark, _feed(spark, d), read_table(spark, d, "reject_log"),
                                DocumentCollection(f"{work}/raw"), f"{work}/quarantine")
