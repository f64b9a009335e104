"""Staged trades as one document per customer and trade date parts, none of them lost.

An upsert by that key keeps a single trade of each customer and day.  Here the
document of a key lists all of them.  Document stores limit the size of a
document, so a long list goes on in further parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.operators.loading import new_load_id, staged_as_feed
from zoneflow.schemas import FEED_SCHEMA, UPSERT_KEYS
from zoneflow.sources.collection import DocumentCollection
from zoneflow.storage import stored

_LISTED = [f for f in FEED_SCHEMA.fields if f.name not in UPSERT_KEYS]
#: Declared fields of such a document.
BUNDLE_SCHEMA = T.StructType(
    [FEED_SCHEMA[k] for k in UPSERT_KEYS]
    + [T.StructField("Part", T.IntegerType()), T.StructField("n_trades", T.LongType()),
       T.StructField("trades", T.ArrayType(T.StructType(_LISTED)))])

_FILE = ["batch_date", "file_name"]
_ORDER = ["SeqNo", "FromCurrency", "ToCurrency", "FromCurrencyAmount", "ToCurrencyAmount", "Trading_Date"]
_BLOCK = 1 << 16  # sequence numbers ordered in one task
_BUSY = 1 << 18  # a key with more trades is ordered by several tasks


def _before(window) -> F.Column:
    return F.coalesce(F.sum("copies").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _equal(columns: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


def bundle_trades(lines: DataFrame, most: int = 100, busy: int = _BUSY) -> DataFrame:
    """Documents under ``BUNDLE_SCHEMA``: each key's trades in order, at most ``most`` in a part.

    Trades are ordered by batch, file and sequence number, then by their other
    fields, nulls first.  Null key parts are equal to each other, and repeated
    rows are listed each.  Trades move once, to the task that orders their key;
    only those of keys with more than ``busy`` trades are ordered by several tasks.
    """
    rows = staged_as_feed(lines, _FILE)
    frequent = stored(rows.groupBy(*UPSERT_KEYS).agg(F.count("*").alias("n")).where(F.col("n") > busy).select(
        *[F.col(k).alias(f"_{k}") for k in UPSERT_KEYS]), "busy-keys")
    if frequent.isEmpty():
        return _bundle_by_key(rows, most)
    # At most one in ``busy`` rows is such a key, so their list is short.
    keys = F.broadcast(frequent)
    return _bundle_by_key(rows.join(keys, _equal(UPSERT_KEYS), "left_anti"), most).unionByName(
        _bundle_in_blocks(rows.join(keys, _equal(UPSERT_KEYS), "left_semi"), most))


def _bundle_by_key(rows: DataFrame, most: int) -> DataFrame:
    """Bundles of keys whose trades fit a task."""
    place = F.row_number().over(Window.partitionBy(*UPSERT_KEYS).orderBy(*_FILE, *_ORDER))
    placed = rows.repartition(*UPSERT_KEYS).select(
        *UPSERT_KEYS, place.alias("place"), F.struct(*[f.name for f in _LISTED]).alias("trade"))
    part = (F.floor((F.col("place") - 1) / most) + 1).cast("int")
    listed = F.sort_array(F.collect_list(F.struct("place", "trade")))
    return placed.groupBy(*UPSERT_KEYS, part.alias("Part")).agg(
        F.count("*").alias("n_trades"), F.transform(listed, lambda x: x["trade"]).alias("trades"))


def _bundle_in_blocks(rows: DataFrame, most: int) -> DataFrame:
    """Bundles of keys of any size.

    A key's trades are ordered in blocks of a file's sequence numbers; only the
    sizes of the blocks are added up per key, and copies of a row are counted
    before they move.
    """
    block = [*UPSERT_KEYS, *_FILE, "block"]
    counted = rows.groupBy(*_FILE, *FEED_SCHEMA.names).agg(
        F.count("*").alias("copies")).withColumn("block", F.floor(F.col("SeqNo") / _BLOCK))
    placed = counted.withColumn("within", _before(Window.partitionBy(*block).orderBy(*_ORDER)))
    sizes = counted.groupBy(*block).agg(F.sum("copies").alias("copies"))
    starts = sizes.select(*[F.col(c).alias(f"_{c}") for c in block],
                          _before(Window.partitionBy(*UPSERT_KEYS).orderBy(*_FILE, "block")).alias("earlier"))
    first, end = F.col("earlier") + F.col("within"), F.col("earlier") + F.col("within") + F.col("copies")
    part = F.explode(F.sequence(F.floor(first / most), F.floor((end - 1) / most)))
    spread = placed.join(starts, _equal(block)).select(
        *UPSERT_KEYS, first.alias("first"), end.alias("end"), F.struct(*[f.name for f in _LISTED]).alias("trade"),
        part.alias("part"))
    place = F.greatest("first", F.col("part") * most)
    held = (F.least("end", (F.col("part") + 1) * most) - place).cast("int")
    listed = F.transform(F.sort_array(F.collect_list(F.struct(place.alias("place"), held.alias("held"), "trade"))),
                         lambda x: F.array_repeat(x["trade"], x["held"]))
    return spread.groupBy(*UPSERT_KEYS, "part").agg(F.sum(held).alias("n_trades"), F.flatten(listed).alias("trades")).select(
        *UPSERT_KEYS, (F.col("part") + 1).cast("int").alias("Part"), "n_trades", "trades")


def load_bundles(spark: SparkSession, lines: DataFrame, target: DocumentCollection, most: int = 100) -> DataFrame:
    """Write the bundled trades of ``lines`` to ``target`` as one load and return its documents' fields.

    A document's id follows from its key and part, so the same rows give the
    same documents.  ``target`` must be empty: parts of two loads would not add up.
    """
    if target.current_path(spark) is not None:
        raise ValueError(f"{target.root} already holds documents; bundle into a new collection")
    text = lambda names: F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    load_id = new_load_id()
    docs = bundle_trades(lines, most).select(
        F.substring(F.sha2(text([*UPSERT_KEYS, "Part"]), 256), 1, 24).alias("doc_id"), F.lit(load_id).alias("load_id"),
        F.current_timestamp().alias("loaded_at"), text(BUNDLE_SCHEMA.names).alias("doc"))
    target.append(spark, docs, load_id)
    return DocumentCollection(target.root, schema=BUNDLE_SCHEMA).read(spark).drop("_id")
