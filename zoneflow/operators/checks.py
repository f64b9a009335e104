"""Checks and profiles of staged lines before they are loaded.

Counts of distinct rows use two grouped aggregations: identical rows first
collapse to one row with a count (combined map-side, so a hot group of
copies shrinks before the shuffle), then the counts roll up to the report's
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.codes import currency_code, staged_trade_day, strip_space, trading_date_text
from zoneflow.functions.documents import encode_document, json_kind, strict_json_value
from zoneflow.functions.feedline import parse_feed_lines
from zoneflow.operators.identity import dealt_by_content, with_document_ids
from zoneflow.operators.ordering import previous_distinct
from zoneflow.sqlref import STAGED_DAY, code_sql
from zoneflow.schemas import (FEED_COLUMNS, STAGED_FEED_COLUMNS, STAGED_LINE_COLUMNS,
                              STAGED_SHUFFLE_KEYS, STAGED_TO_FEED, STAGED_UPSERT_KEYS)


def _copies(lines: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows over ``cols`` with ``_c``, their number of copies."""
    return dealt_by_content(lines.select(*cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))


def amount_anomaly_flags(lines: DataFrame) -> DataFrame:
    """Rows with a missing amount ('missing') or a zero or negative one ('not_positive')."""
    a, b = F.col("from_currency_amount"), F.col("to_currency_amount")
    reason = (F.when(a.isNull() | b.isNull(), F.lit("missing"))
              .when((a <= 0) | (b <= 0), F.lit("not_positive")))
    return lines.select(*STAGED_LINE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def trading_date_normalize(lines: DataFrame) -> DataFrame:
    """Every row with ``trade_date`` parsed from its trade date text (null when not a known format)."""
    return lines.select(*STAGED_LINE_COLUMNS, trading_date_text("trading_date").alias("trade_date"))


def date_parts_mismatch(lines: DataFrame) -> DataFrame:
    """Rows whose trade date text and date parts both name a day, but different days."""
    out = lines.select(*STAGED_LINE_COLUMNS, trading_date_text("trading_date").alias("trade_date"),
                       staged_trade_day().alias("parts_date"))
    return out.where(F.col("trade_date") != F.col("parts_date"))


def currency_code_check(lines: DataFrame) -> DataFrame:
    """Every raw currency value of either side, its cleaned code (or null) and its number of uses."""
    values = lines.select(F.explode(F.array("from_currency", "to_currency")).alias("raw_value"))
    return (values.groupBy("raw_value").agg(F.count(F.lit(1)).alias("n_uses"))
            .select("raw_value", currency_code("raw_value").alias("code"), "n_uses"))


def late_rows_report(lines: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Per batch: rows, rows with a trade day, rows more than ``max_lag_days`` behind, and the largest lag."""
    lag = F.datediff(F.to_date("batch_date"), staged_trade_day())
    return (lines.select("batch_date", lag.alias("lag"))
            .groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("lag").alias("n_dated"),
                 F.count(F.when(F.col("lag") > max_lag_days, 1)).alias("n_late"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def validate_staging_batch(lines: DataFrame) -> DataFrame:
    """Per staged file: rows, and rows failing the customer, currency, amount and date checks, and repeats."""
    flags = {
        "no_customer": F.col("customer_id").isNull(),
        "bad_currency": currency_code("from_currency").isNull() | currency_code("to_currency").isNull(),
        "bad_amount": (F.col("from_currency_amount").isNull() | F.col("to_currency_amount").isNull()
                       | (F.col("from_currency_amount") <= 0) | (F.col("to_currency_amount") <= 0)),
        "bad_date": staged_trade_day().isNull(),
    }
    distinct = _copies(lines, STAGED_LINE_COLUMNS)
    flagged = distinct.select("file_name", "batch_date", "_c", *[c.cast("long").alias(n) for n, c in flags.items()])
    return (flagged.groupBy("file_name", "batch_date")
            .agg(F.sum("_c").alias("n_rows"),
                 *[F.sum(F.col(n) * F.col("_c")).alias(f"n_{n}") for n in flags],
                 (F.sum("_c") - F.count(F.lit(1))).alias("n_repeats")))


def resent_line_dedupe(lines: DataFrame) -> DataFrame:
    """One row per distinct staged row over all columns (nulls equal)."""
    return dealt_by_content(lines.select(*STAGED_LINE_COLUMNS)).dropDuplicates(STAGED_LINE_COLUMNS)


def seq_no_conflicts(lines: DataFrame) -> DataFrame:
    """(file, sequence number) groups whose rows differ in content: corrections, not resends."""
    keyed = lines.where(F.col("seq_no").isNotNull())
    versions = _copies(keyed, ["file_name", *STAGED_FEED_COLUMNS])
    return (versions.groupBy("file_name", "seq_no")
            .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") > 1))


def seq_no_gaps(lines: DataFrame) -> DataFrame:
    """Per file, maximal runs of sequence numbers missing between 1 and the file's highest number."""
    present = lines.where(F.col("seq_no") >= 1).select("file_name", "seq_no")
    with_prev = previous_distinct(present, ["file_name"], "seq_no", "prev")
    start = F.coalesce(F.col("prev"), F.lit(0)) + 1
    gaps = with_prev.where(F.col("seq_no") > start)
    return gaps.select("file_name", start.cast("int").alias("missing_from"),
                       (F.col("seq_no") - 1).cast("int").alias("missing_to"),
                       (F.col("seq_no") - start).cast("long").alias("n_missing"))


def upsert_key_collapse(lines: DataFrame) -> DataFrame:
    """Upsert keys (customer and date parts) holding more than one row, and the rows an upsert drops."""
    distinct = _copies(lines, STAGED_LINE_COLUMNS)
    return (distinct.groupBy(*STAGED_UPSERT_KEYS)
            .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") > 1)
            .withColumn("n_lost", F.col("n_rows") - 1))


def hash_repartition(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Distribute rows so that equal keys share one partition; rows are unchanged."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def hash_repartition_report(lines: DataFrame, n: int = 3) -> DataFrame:
    """Per shuffle key after ``hash_repartition``: rows, partitions holding the key, non-empty partitions."""
    keys = STAGED_SHUFFLE_KEYS
    placed = hash_repartition(lines, keys, n).select(*keys, F.spark_partition_id().alias("_p"))
    all_parts = placed.select(F.count_distinct("_p").cast("long")).scalar()
    # Counted in as many tasks as the data needs: the n partitions would each hold all their keys in memory.
    return (placed.repartition(*keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_p").cast("long").alias("key_partitions"))
            .withColumn("all_partitions", all_parts))


def shuffle_key_skew(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest shuffle keys, with their share of all staged rows."""
    keys = STAGED_SHUFFLE_KEYS
    total = lines.select(F.count(F.lit(1)).cast("double")).scalar()
    order = [F.desc("n_rows")] + [F.asc_nulls_first(c) for c in keys]
    top = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *keys, "n_rows", (F.col("n_rows") / total).alias("share"))


def malformed_reason_counts(feed: DataFrame) -> DataFrame:
    """Per batch and reason ('field_count' or 'integer'): malformed raw lines, repeats each time."""
    parsed = parse_feed_lines(feed, "line", keep=["batch_date"])
    return (parsed.where("malformed").groupBy("batch_date", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def malformed_lines(feed: DataFrame) -> DataFrame:
    """Raw lines that fail parsing, with their file and line number, as delivered."""
    parsed = parse_feed_lines(feed, "line", keep=["file_name", "line_no", "line"])
    return parsed.where("malformed").select("file_name", "line_no", "line")


# Staged string columns examined for JSON promotion.
PROMOTED_COLUMNS = ["from_currency", "to_currency", "trading_date"]


def json_promote(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every string value that is exactly one strict JSON value, with its JSON kind and trimmed text."""
    cols = columns or PROMOTED_COLUMNS
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in cols]))
    exploded = lines.select("file_name", "seq_no", cells.alias("cell")).select(
        "file_name", "seq_no", "cell.column_name", "cell.text")
    value = strict_json_value(F.col("text"))
    promoted = exploded.where(F.col("text").isNotNull()).select(
        "file_name", "seq_no", "column_name", value.alias("v"), "text")
    return promoted.where(F.col("v").isNotNull()).select(
        "file_name", "seq_no", "column_name", json_kind(F.col("v")).alias("json_kind"),
        strip_space("text").alias("value"))


def document_encode(lines: DataFrame) -> DataFrame:
    """One JSON document per staged row under the feed's field names, nulls explicit."""
    return lines.select("file_name", "seq_no", encode_document(STAGED_FEED_COLUMNS, STAGED_TO_FEED).alias("doc"))


def document_ids(lines: DataFrame, load_id: str) -> DataFrame:
    """Every staged row as the feed's ten fields with a unique, repeatable ``_id`` for load ``load_id``."""
    feed = lines.select(*[F.col(s).alias(STAGED_TO_FEED[s]) for s in STAGED_FEED_COLUMNS])
    return with_document_ids(feed, load_id).select("_id", *FEED_COLUMNS)


def filter_staged(lines: DataFrame, predicate: Column | str = "customer_id > 10") -> DataFrame:
    """Staged rows satisfying ``predicate``, all columns."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return lines.where(cond).select(*STAGED_LINE_COLUMNS)


# Reference SQL (DuckDB) of each check, over the tables as views.
AMOUNT_ANOMALY_FLAGS_SQL = """SELECT * FROM (
    SELECT *, CASE WHEN from_currency_amount IS NULL OR to_currency_amount IS NULL THEN 'missing'
                   WHEN from_currency_amount <= 0 OR to_currency_amount <= 0 THEN 'not_positive' END AS reason
    FROM trade_lines) WHERE reason IS NOT NULL"""

_TEXT_DATE = """(CASE
    WHEN regexp_full_match(trim(trading_date, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(trim(trading_date, ' ' || chr(9) || chr(13) || chr(10)), '%Y-%m-%d')::DATE
    WHEN regexp_full_match(trim(trading_date, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN try_strptime(trim(trading_date, ' ' || chr(9) || chr(13) || chr(10)), '%m/%d/%Y')::DATE
    WHEN regexp_full_match(trim(trading_date, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{8}')
      THEN try_strptime(trim(trading_date, ' ' || chr(9) || chr(13) || chr(10)), '%Y%m%d')::DATE END)"""

TRADING_DATE_NORMALIZE_SQL = f"SELECT *, {_TEXT_DATE} AS trade_date FROM trade_lines"

DATE_PARTS_MISMATCH_SQL = f"""SELECT * FROM (
    SELECT *, {_TEXT_DATE} AS trade_date, {STAGED_DAY} AS parts_date FROM trade_lines)
WHERE trade_date <> parts_date"""

CURRENCY_CODE_CHECK_SQL = f"""SELECT raw_value, {code_sql('raw_value')} AS code, count(*) AS n_uses
FROM (SELECT from_currency AS raw_value FROM trade_lines UNION ALL SELECT to_currency FROM trade_lines)
GROUP BY raw_value"""

LATE_ROWS_REPORT_SQL = f"""SELECT batch_date, count(*) AS n_rows, count(lag) AS n_dated,
       count(*) FILTER (WHERE lag > 1) AS n_late, max(lag)::INTEGER AS max_lag_days
FROM (SELECT batch_date, (batch_date::DATE - {STAGED_DAY}) AS lag FROM trade_lines) GROUP BY batch_date"""

VALIDATE_STAGING_BATCH_SQL = f"""SELECT file_name, min(batch_date) AS batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS n_no_customer,
       count(*) FILTER (WHERE {code_sql('from_currency')} IS NULL OR {code_sql('to_currency')} IS NULL)
         AS n_bad_currency,
       count(*) FILTER (WHERE from_currency_amount IS NULL OR to_currency_amount IS NULL
                          OR from_currency_amount <= 0 OR to_currency_amount <= 0) AS n_bad_amount,
       count(*) FILTER (WHERE {STAGED_DAY} IS NULL) AS n_bad_date,
       count(*) - count(DISTINCT trade_lines) AS n_repeats
FROM trade_lines GROUP BY file_name"""

RESENT_LINE_DEDUPE_SQL = "SELECT DISTINCT * FROM trade_lines"

SEQ_NO_CONFLICTS_SQL = """SELECT file_name, seq_no, count(*) AS n_rows,
       count(DISTINCT (seq_no, customer_id, from_currency, to_currency, from_currency_amount, to_currency_amount,
                       trading_date, trading_date_yyyy, trading_date_mm, trading_date_dd)) AS n_versions
FROM trade_lines WHERE seq_no IS NOT NULL GROUP BY file_name, seq_no HAVING n_versions > 1"""

SEQ_NO_GAPS_SQL = """WITH s AS (SELECT DISTINCT file_name, seq_no FROM trade_lines WHERE seq_no >= 1),
p AS (SELECT file_name, seq_no, lag(seq_no) OVER (PARTITION BY file_name ORDER BY seq_no) AS prev FROM s)
SELECT file_name, (coalesce(prev, 0) + 1)::INTEGER AS missing_from, (seq_no - 1)::INTEGER AS missing_to,
       (seq_no - coalesce(prev, 0) - 1)::BIGINT AS n_missing
FROM p WHERE seq_no > coalesce(prev, 0) + 1"""

UPSERT_KEY_COLLAPSE_SQL = """SELECT customer_id, trading_date_yyyy, trading_date_mm, trading_date_dd,
       count(*) AS n_rows, count(DISTINCT trade_lines) AS n_distinct, count(*) - 1 AS n_lost
FROM trade_lines GROUP BY ALL HAVING count(*) > 1"""

HASH_REPARTITION_SQL = """SELECT customer_id, trading_date, from_currency, to_currency, count(*) AS n_rows,
       1::BIGINT AS key_partitions, 3::BIGINT AS all_partitions
FROM trade_lines GROUP BY ALL"""

SHUFFLE_KEY_SKEW_SQL = """SELECT (row_number() OVER (ORDER BY n_rows DESC, customer_id NULLS FIRST,
            trading_date NULLS FIRST, from_currency NULLS FIRST, to_currency NULLS FIRST))::INTEGER AS rank,
       customer_id, trading_date, from_currency, to_currency, n_rows,
       n_rows / (SELECT count(*) FROM trade_lines)::DOUBLE AS share
FROM (SELECT customer_id, trading_date, from_currency, to_currency, count(*) AS n_rows FROM trade_lines GROUP BY ALL)
ORDER BY rank LIMIT 10"""

FILTER_SELECT_SQL = "SELECT * FROM trade_lines WHERE customer_id > 10"

DOCUMENT_ENCODE_SQL = """SELECT file_name, seq_no, to_json(struct_pack(
    SeqNo := seq_no, CustomerId := customer_id, FromCurrency := from_currency, ToCurrency := to_currency,
    FromCurrencyAmount := from_currency_amount, ToCurrencyAmount := to_currency_amount,
    Trading_Date := trading_date, Trading_Date_YYYY := trading_date_yyyy, Trading_Date_MM := trading_date_mm,
    Trading_Date_DD := trading_date_dd))::VARCHAR AS doc
FROM trade_lines"""

JSON_PROMOTE_SQL = """WITH cells AS (
    SELECT file_name, seq_no, 'from_currency' AS column_name, from_currency AS text FROM trade_lines
    UNION ALL SELECT file_name, seq_no, 'to_currency', to_currency FROM trade_lines
    UNION ALL SELECT file_name, seq_no, 'trading_date', trading_date FROM trade_lines)
SELECT file_name, seq_no, column_name,
       CASE json_type(text::JSON) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_kind,
       trim(text, ' ' || chr(9) || chr(13) || chr(10)) AS value
FROM cells WHERE text IS NOT NULL AND json_valid(text)"""
