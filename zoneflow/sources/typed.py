"""Reading raw documents with full types, nested ones included, inferred from all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def inferred_schema(docs: DataFrame, column: str = "doc") -> T.StructType:
    """The schema that fits every document, merged by Spark's JSON reader at each level.

    Whole numbers and fractions together are doubles; a field that mixes kinds,
    say numbers and objects, or that is always null is text.  Texts that are no
    JSON object don't count.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(column).isNotNull()).select(F.col(column).cast("string"))
    # The reader takes a dataset of texts, which Python has no word for.
    as_texts = getattr(texts._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(spark.read.option("mode", "DROPMALFORMED")._jreader.json(as_texts), spark).schema


def typed_reading(docs: DataFrame, schema: T.StructType | None = None, id_col: str = "doc_id") -> DataFrame:
    """Documents as ``_id`` and their fields in name order, typed by ``schema`` or, without one, as inferred.

    Where a field is text, other values than strings are their JSON text.  The
    inference is a scan of its own: keep its schema for collections read often.
    """
    schema = inferred_schema(docs) if schema is None else schema
    if not schema.fields:
        return docs.select(F.col(id_col).alias("_id"))
    return docs.select(F.col(id_col).alias("_id"), F.from_json("doc", schema).alias("f")).select(
        "_id", *[F.col("f")[name].alias(name) for name in schema.names])
