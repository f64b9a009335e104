"""Raw collections in a MongoDB database, through the public MongoDB Spark connector (10.x).

The connector is not bundled: add it to the session (for example with
``--packages org.mongodb.spark:mongo-spark-connector_2.13:10.3.0``).  These
helpers only build the option maps and call ``format("mongodb")``; the file
collections in :mod:`zoneflow.sources.collection` are the default store.
Connection URIs carry credentials: pass them in, never log them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONGODB_FORMAT = "mongodb"


def write_options(uri: str, database: str, collection: str, *, convert_json: str | None = "any",
                  id_fields: list[str] | None = None, upsert: bool = False, comment: str | None = None) -> dict:
    """Options of a connector write.

    ``convert_json='any'`` stores string values that are JSON text as JSON
    values.  ``id_fields`` with ``upsert=True`` replaces the document with the
    same values of those fields (the connector's ``idFieldList`` and
    ``operationType=replace``); without them every row is inserted.
    """
    opts = {"connection.uri": uri, "database": database, "collection": collection}
    if convert_json:
        opts["convertJson"] = convert_json
    if id_fields:
        opts["idFieldList"] = ",".join(id_fields)
        opts["operationType"] = "replace" if upsert else "insert"
        opts["upsertDocument"] = "true" if upsert else "false"
    if comment:
        opts["comment"] = comment
    return opts


def read_options(uri: str, database: str, collection: str, *, partitioner: str | None = None,
                 comment: str | None = None) -> dict:
    """Options of a connector read; ``partitioner`` names a connector partitioner class."""
    opts = {"connection.uri": uri, "database": database, "collection": collection}
    if partitioner:
        opts["partitioner"] = partitioner
    if comment:
        opts["comment"] = comment
    return opts


def append_to_mongodb(df: DataFrame, options: dict) -> None:
    """Append rows as documents (one per row) to a MongoDB collection."""
    df.write.format(MONGODB_FORMAT).mode("append").options(**options).save()


def read_mongodb(spark: SparkSession, options: dict, schema: T.StructType | None = None) -> DataFrame:
    """Read a MongoDB collection, under ``schema`` when given (else the connector infers one)."""
    reader = spark.read.format(MONGODB_FORMAT).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()
