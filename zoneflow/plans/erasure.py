"""Erasure of customers from a raw collection.

The library deletes no files that it did not make, so an erasure writes the
remaining documents as a new collection with a single snapshot.  Once readers
use it, the owner of the storage removes the old collection's folder, and with
it every older snapshot that holds erased documents.  No erased document is
written anywhere on the way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.documents import json_kind
from zoneflow.sources.collection import DocumentCollection

_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def document_customer(doc: str = "doc") -> Column:
    """The customer id a document was written with, as a number or as its digits in a string; else null."""
    value = F.from_json(doc, "CustomerId variant")["CustomerId"]
    kind = json_kind(value)
    text = F.regexp_replace(F.try_variant_get(value, "$", "string"), _EDGES, "")
    number = F.try_variant_get(value, "$", "decimal(38,18)")
    whole = number.try_cast("bigint")
    return (F.when(kind == "string", F.when(text.rlike(r"\A(0|-?[1-9][0-9]*)\z"), text.try_cast("bigint")))
            .when((kind == "number") & (whole == number), whole))


def erase_customers(spark: SparkSession, docs: DataFrame, customers: Iterable[int], target: DocumentCollection,
                    report_path: str) -> DataFrame:
    """Write ``docs`` without those of ``customers`` to the new collection ``target`` and return its documents.

    The erased documents of each customer are counted in a table at
    ``report_path``.  ``target`` must be empty; it shows nothing before it is
    complete, and ``docs`` stay as they are, so a failed run loses nothing.
    """
    if target.current_path(spark) is not None:
        raise ValueError(f"{target.root} already holds documents; erase into a new collection")
    ids = spark.createDataFrame([(int(c),) for c in set(customers)], "customer_id bigint")
    owned = docs.withColumn("customer_id", document_customer())
    (ids.join(owned.groupBy("customer_id").agg(F.count("*").alias("n_erased")), "customer_id", "left")
     .select("customer_id", F.coalesce("n_erased", F.lit(0)).alias("n_erased"))
     .write.mode("errorifexists").parquet(report_path))
    target.replace(spark, owned.join(ids, "customer_id", "left_anti"))
    return target.docs(spark).select("doc_id", "load_id", "loaded_at", "doc")


# Reference SQL (DuckDB): documents that belong to neither customer 3 nor customer 11.
CUSTOMER_ERASURE_SQL = """SELECT doc_id, load_id, loaded_at, doc FROM trade_docs
WHERE NOT coalesce(CASE
    WHEN json_type(doc, '$.CustomerId') = 'VARCHAR'
        THEN regexp_replace(json_extract_string(doc, '$.CustomerId'), '^\\s+|\\s+$', '', 'g') IN ('3', '11')
    WHEN json_type(doc, '$.CustomerId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        THEN json_extract(doc, '$.CustomerId')::DOUBLE IN (3, 11) END, false)"""
