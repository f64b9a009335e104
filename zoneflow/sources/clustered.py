"""Raw documents stored along a space-filling curve over customer and trade day.

Sorting by one field helps only filters on that field.  Here both are cut into
ranks of about equally many documents, and files follow the ranks' interleaved
bits, so each file covers few customers and few days.  A filter on either one,
or on both, then skips most files by Parquet's least and greatest values.  Ids
have no order worth keeping; a Bloom filter per file finds them.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.codes import parts_date
from zoneflow.functions.documents import declared_fields
from zoneflow.schemas import DATE_PARTS, DOC_TABLE_SCHEMA
from zoneflow.sources.collection import declared_reading
from zoneflow.sqlref import DECLARED_DOCS, FEED_DAY
from zoneflow.storage import stored

_SCHEMA = T.StructType(DOC_TABLE_SCHEMA.fields + [
    T.StructField("customer", T.IntegerType()), T.StructField("trade_day", T.DateType())])


def _rank(value: Column, cuts: list, bits: int) -> Column:
    """How many of the ``2 ** bits - 1`` ascending ``cuts`` lie below a value, by bisection; 0 for null."""
    steps, known = F.array(*[F.lit(1 << b) for b in reversed(range(bits))]), F.array(*[F.lit(c) for c in cuts])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(known[at + step - 1] < value, at + step).otherwise(at))


def curve_place(first: Column, second: Column, bits: int) -> Column:
    """Place on the curve: the bits of two ranks in turn, highest first."""
    bit = lambda rank, b, to: F.shiftleft(F.shiftright(rank, b).bitwiseAND(1), to)
    return sum([bit(first, b, 2 * b + 1) + bit(second, b, 2 * b) for b in range(bits)], F.lit(0))


def clustered_write(docs: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Store document rows along the curve in files of about ``rows_per_file``.

    Documents without a customer or a trade day lie with the lowest ones.  Those
    of a busy customer's day are told apart by their ids, so they too are spread
    over files and tasks.
    """
    fields = declared_fields("doc")
    rows = stored(docs.select(*DOC_TABLE_SCHEMA.names, fields.alias("f")).select(
        *DOC_TABLE_SCHEMA.names, F.col("f.CustomerId").alias("customer"),
        parts_date(*[F.col("f")[part] for part in DATE_PARTS]).alias("trade_day")), "curve-rows")
    files = max(1, math.ceil(rows.count() / rows_per_file))
    bits = min(10, math.ceil(math.log2(files) / 2) + 2)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    day = F.unix_date("trade_day")
    cuts = rows.agg(F.percentile_approx("customer", shares), F.percentile_approx(day, shares)).first()
    ranks = [_rank(value, own, bits) if own else F.lit(0) for value, own in zip((F.col("customer"), day), cuts)]
    (rows.withColumn("place", curve_place(*ranks, bits)).repartitionByRange(files, "place", "doc_id")
     .sortWithinPartitions("place", "customer", "trade_day").drop("place")
     .write.mode("errorifexists").option("parquet.bloom.filter.enabled#doc_id", "true")
     .option("parquet.bloom.filter.expected.ndv#doc_id", str(rows_per_file)).parquet(path))


def clustered_docs(spark: SparkSession, path: str, customers: tuple[int, int] | None = None,
                   days: tuple[dt.date, dt.date] | None = None, ids: Iterable[str] | None = None) -> DataFrame:
    """Stored document rows within inclusive ranges of customers and trade days, and with one of ``ids``."""
    rows = spark.read.schema(_SCHEMA).parquet(path)
    for column, bounds in (("customer", customers), ("trade_day", days)):
        if bounds is not None:
            rows = rows.where(F.col(column).between(*bounds))
    if ids is not None:
        rows = rows.where(F.col("doc_id").isin(list(ids)))
    return rows


def clustered_scan(spark: SparkSession, path: str, **filters) -> DataFrame:
    """Documents under the declared schema; filters as for :func:`clustered_docs`."""
    return declared_reading(clustered_docs(spark, path, **filters))


# Reference SQL (DuckDB): documents of customers 11 to 40 that traded in the first week of April 2026.
CUSTOMER_DAY_SCAN_SQL = f"""SELECT * FROM ({DECLARED_DOCS})
WHERE CustomerId BETWEEN 11 AND 40 AND {FEED_DAY} BETWEEN DATE '2026-04-01' AND DATE '2026-04-07'"""
