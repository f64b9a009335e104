"""Rewriting the raw documents of all loader versions in the declared form.

Loaders have stored numbers as strings, dates as numbers and values wrapped in
objects or arrays.  Such values read as null under the declared schema; after
an upgrade they have the declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.documents import fields_as_text
from zoneflow.schemas import FEED_COLUMNS, INT_FIELDS
from zoneflow.sources.collection import DocumentCollection
from zoneflow.storage import stored

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: JSON text of a value alone in any number of one-field objects and one-element arrays around it.
_WRAPPED = rf'\A(?:\[|\{{{_STRING}:)*+({_STRING}|[^\[\]{{}},":]++)[\]}}]*+\z'


def _upgraded(text: Column, is_string: Column, integer: bool) -> tuple[Column, Column]:
    """The value in its declared type, and whether a value that was there is lost."""
    inner = F.regexp_extract(text, _WRAPPED, 1)
    quoted = inner.startswith('"')
    said = F.when(is_string, text).when(quoted, F.from_json(F.concat(F.lit("["), inner, F.lit("]")), "array<string>")[0])
    number = F.when(~is_string & inner.rlike(r"\A-?[0-9]+\z"), inner)
    if integer:
        digits = F.when(said.rlike(r"\A[+-]?[0-9]+\z"), said)
        value = F.coalesce(digits, number).try_cast("int")
    else:
        value = F.coalesce(said, number)
    absent = text.isNull() | (~is_string & (inner == "null"))
    return value, value.isNull() & ~absent


def upgraded_fields(docs: DataFrame) -> DataFrame:
    """``docs`` with the ten declared fields of each document and ``n_lost``, how many had a value that fits none.

    An object with one field or an array with one element stands for what is
    in it.  Integers may be written as digits in a string, and strings as an
    integer.  Absent and null fields are null and not lost; a text that is no
    JSON object has no fields.
    """
    kinds = F.from_json("doc", ", ".join(f"`{c}` variant" for c in FEED_COLUMNS))
    parsed = docs.withColumn("_text", fields_as_text("doc")).withColumn("_kind", kinds)
    found = {}
    for name in FEED_COLUMNS:
        is_string = F.coalesce(F.schema_of_variant(F.col("_kind")[name]) == "STRING", F.lit(False))
        found[name] = _upgraded(F.col("_text")[name], is_string, name in INT_FIELDS)
    lost = sum([F.coalesce(gone, F.lit(False)).cast("bigint") for _, gone in found.values()], F.lit(0).cast("bigint"))
    return parsed.select(*docs.columns, *[value.alias(name) for name, (value, _) in found.items()], lost.alias("n_lost"))


def upgrade_documents(spark: SparkSession, docs: DataFrame, target: DocumentCollection, aside_path: str) -> DataFrame:
    """Make the upgraded ``docs`` the next snapshot of ``target``; return ``_id``, the fields and ``n_lost``.

    The originals of documents that lost a value are written to ``aside_path``
    first.  ``docs`` may be those of ``target`` itself: its readers see the old
    snapshot until the new one is complete.
    """
    changed = stored(upgraded_fields(docs).withColumn("doc", F.when(F.col("n_lost") > 0, F.col("doc"))), "upgraded")
    (changed.where("n_lost > 0").select("doc_id", "load_id", "loaded_at", "doc", "n_lost")
     .write.mode("errorifexists").parquet(aside_path))
    target.replace(spark, changed.select("doc_id", "load_id", "loaded_at", F.to_json(
        F.struct(*FEED_COLUMNS), {"ignoreNullFields": "false"}).alias("doc")))
    return changed.select(F.col("doc_id").alias("_id"), *FEED_COLUMNS, "n_lost")
