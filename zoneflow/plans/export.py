"""Everything held on given customers, as a separate export for each of them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.plans.erasure import document_customer
from zoneflow.schemas import STAGED_FEED_COLUMNS

_EDGES = r'^[\s\p{Z}"]+|[\s\p{Z}"]+$'
_COLUMNS = "source string, place string, content string, customer_id int"


def line_customer(line: str = "line") -> Column:
    """The customer id in a raw line's second field; null where that field is no plain number.

    Fields end at every comma, or at semicolons in a line without commas.
    Quotes and white space around the id are ignored.
    """
    text = F.col(line)
    field = F.get(F.split(text, F.when(text.contains(","), ",").otherwise(";"), 3), F.lit(1))
    digits = F.regexp_replace(field, _EDGES, "")
    return F.when(digits.rlike(r"\A(0|-?[1-9][0-9]*)\z"), digits.try_cast("bigint"))


def customer_records(spark: SparkSession, customers: Iterable[int], lines: DataFrame, feed: DataFrame,
                     rejects: DataFrame, docs: DataFrame) -> DataFrame:
    """Every record held on ``customers``.

    ``lines`` are staged rows, ``feed`` raw lines, ``rejects`` lines that loads
    set aside and ``docs`` raw documents.  A record has its ``source`` table,
    its ``place`` there (file or document id) and its ``content`` as stored; a
    staged row is written as its ten fields with commas between.
    """
    wanted = sorted({int(c) for c in customers})
    # The list goes to every task: Spark does not know how short it is and would shuffle and sort all tables.
    ids = F.broadcast(spark.createDataFrame([(c,) for c in wanted], "customer_id bigint"))
    fields = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in STAGED_FEED_COLUMNS])
    # The least and greatest id reach the scan of the staged rows.
    near = lines.where(F.col("customer_id").between(wanted[0], wanted[-1])) if wanted else lines
    found = None
    for rows, source, place, content, owner in (
            (near, "trade_lines", "file_name", fields, F.col("customer_id").cast("bigint")),
            (feed, "feed_text", "file_name", F.col("line"), line_customer()),
            (rejects, "reject_log", "file_name", F.col("line"), line_customer()),
            (docs, "trade_docs", "doc_id", F.col("doc"), document_customer())):
        own = rows.select(F.lit(source).alias("source"), F.col(place).alias("place"), content.alias("content"),
                          owner.alias("customer_id")).join(ids, "customer_id")
        found = own if found is None else found.unionByName(own)
    return found


def export_customers(spark: SparkSession, customers: Iterable[int], path: str, lines: DataFrame, feed: DataFrame,
                     rejects: DataFrame, docs: DataFrame) -> DataFrame:
    """Write the :func:`customer_records` below ``path``, a folder for each customer, and return all of them."""
    found = customer_records(spark, customers, lines, feed, rejects, docs)
    # A customer with very many records gets several files.
    (found.hint("rebalance", "customer_id").write.mode("errorifexists").partitionBy("customer_id").parquet(path))
    return spark.read.schema(_COLUMNS).parquet(path).select("customer_id", "source", "place", "content")


# Reference SQL (DuckDB): the records of customers 3 and 17.
_LINE_OWNER = r"""regexp_replace(CASE WHEN contains(line, ',') THEN string_split(line, ',')[2]
    ELSE string_split(line, ';')[2] END, '^[\s"]+|[\s"]+$', '', 'g')"""
CUSTOMER_DATA_EXPORT_SQL = f"""WITH found AS (
    SELECT customer_id::VARCHAR AS id, 'trade_lines' AS source, file_name AS place,
        {" || ',' || ".join(f"coalesce({c}::VARCHAR, '')" for c in STAGED_FEED_COLUMNS)} AS content FROM trade_lines
    UNION ALL SELECT {_LINE_OWNER}, 'feed_text', file_name, line FROM feed_text
    UNION ALL SELECT {_LINE_OWNER}, 'reject_log', file_name, line FROM reject_log
    UNION ALL SELECT regexp_replace(json_extract_string(doc, '$.CustomerId'), '^\\s+|\\s+$', '', 'g'),
        'trade_docs', doc_id, doc FROM trade_docs)
SELECT id::INTEGER AS customer_id, source, place, content FROM found WHERE id IN ('3', '17')"""
