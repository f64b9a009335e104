"""Raw document collections stored as files.

A collection holds one row per document: ``doc_id``, ``load_id``,
``loaded_at`` and the document as JSON text (``doc``), optionally laid out in
folders by document fields.  Documents are schemaless, as in a document
store; readers apply a schema on read.

Each collection folder holds numbered snapshots (``version-000001`` ...).  A
snapshot counts only once it carries its ``_SUCCESS`` marker, so a write that
fails midway never becomes visible: rewrites (upserts, compaction) build the
next snapshot and switch to it only on success.

In a collection without a folder layout, every load is its own folder
``load_id=<id>`` inside the snapshot.  Loads therefore commit independently
and may run concurrently (each Spark write has its own output folder and
committer), a failed load is one folder to remove, and counting a load's
documents reads folder names only.  A collection laid out by document fields
keeps ``load_id`` as a column and takes one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import storage
from zoneflow.functions.documents import declared_fields
from zoneflow.schemas import DOC_TABLE_SCHEMA, FEED_SCHEMA

_VERSION = re.compile(r"^version-(\d{6})$")
_SWAP = re.compile(r"^_swap-[0-9a-f]{32}$")
#: Writer option for files that count only once their snapshot is marked.
NO_MARKER = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
DOC_COLUMNS = [f.name for f in DOC_TABLE_SCHEMA.fields]


@dataclass(frozen=True)
class DocumentCollection:
    """A raw collection at ``root``, optionally laid out in folders by ``partition_by`` fields.

    ``partition_by`` names declared feed fields (for example the three trade
    date parts); their values are stored as folder columns next to ``doc`` so
    that filters on them prune folders.
    """

    root: str
    partition_by: tuple[str, ...] = field(default_factory=tuple)
    file_format: str = "parquet"
    schema: T.StructType = FEED_SCHEMA

    # -- snapshots -------------------------------------------------------
    def _versions(self, spark: SparkSession) -> list[tuple[int, bool]]:
        out = []
        for name, is_dir in storage.list_dir(spark, self.root):
            m = _VERSION.match(name)
            if is_dir and m:
                committed = storage.exists(spark, f"{self.root}/{name}/_SUCCESS")
                out.append((int(m.group(1)), committed))
        return sorted(out)

    def _version_path(self, n: int) -> str:
        return f"{self.root.rstrip('/')}/version-{n:06d}"

    def current_path(self, spark: SparkSession) -> str | None:
        """Folder of the newest committed snapshot, or None for an empty collection."""
        committed = [n for n, ok in self._versions(spark) if ok]
        return self._version_path(committed[-1]) if committed else None

    def _next_path(self, spark: SparkSession) -> str:
        versions = self._versions(spark)
        return self._version_path((versions[-1][0] if versions else 0) + 1)

    # -- reading ---------------------------------------------------------
    def physical_schema(self) -> T.StructType:
        parts = [f for f in self.schema.fields if f.name in self.partition_by]
        by_name = {f.name: f for f in parts}
        return T.StructType(DOC_TABLE_SCHEMA.fields + [by_name[c] for c in self.partition_by])

    def docs(self, spark: SparkSession) -> DataFrame:
        """The stored document rows of the current snapshot (empty if none)."""
        path = self.current_path(spark)
        schema = self.physical_schema()
        if path is None or not storage.has_data_files(spark, path):
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema)
        df = reader.json(path) if self.file_format == "json" else reader.parquet(path)
        return df.select(*schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """Documents under the declared raw schema: ``_id`` then the ten feed fields.

        Folder columns hold the declared value of their field (they are
        written from it), so those fields are read from the folder names: a
        filter on them prunes folders instead of parsing every document.
        """
        return declared_reading(self.docs(spark), from_columns=self.partition_by, schema=self.schema)

    # -- writing ---------------------------------------------------------
    def ensure_snapshot(self, spark: SparkSession) -> str:
        """The current snapshot folder, creating an empty committed one for a new collection."""
        path = self.current_path(spark)
        if path is None:
            path = self._next_path(spark)
            storage.mkdirs(spark, path)
            try:
                storage.write_text_file(spark, f"{path}/_SUCCESS", "")
            except FileExistsError:
                pass  # another writer created the same empty snapshot first
        return path

    def _layout(self) -> tuple[str, ...]:
        return self.partition_by or ("load_id",)

    def _prepare(self, docs: DataFrame, move: bool = True) -> DataFrame:
        # Times without a zone are read in the session's zone, so they come back as they were.
        rows = docs.select(*DOC_COLUMNS).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
        if not self.partition_by:
            # One writer per load, a large load split by its size: files follow the size of the data.
            return rows.hint("rebalance", "load_id") if move else rows
        from zoneflow.operators.sinks import spread_by_folders

        fields = declared_fields("doc", self.schema)
        rows = rows.select(*DOC_COLUMNS, *[fields[c].alias(c) for c in self.partition_by])
        # One writer per folder in general, several for a folder holding a
        # large share of the rows.
        return spread_by_folders(rows, list(self.partition_by))

    def _writer(self, rows: DataFrame, mode: str):
        return rows.write.mode(mode).partitionBy(*self._layout()).format(self.file_format)

    def append(self, spark: SparkSession, docs: DataFrame, load_id: str | None = None,
               replay: bool = False, as_read: bool = False) -> None:
        """Add the documents of one load to the current snapshot, keeping every existing one.

        Without a folder layout the load goes to its own ``load_id=<id>``
        folder; ``replay=True`` overwrites that folder, so writing the same
        load again (a replayed stream batch) leaves one copy.  Without a
        ``load_id`` the rows may belong to any number of loads; ``as_read``
        writes them from the tasks they are in, for loads of few files each.
        """
        path = self.ensure_snapshot(spark)
        rows = docs.select(*[c for c in DOC_COLUMNS if c != "load_id"])
        mode = "overwrite" if replay else "errorifexists"
        while path is not None:
            if self.partition_by or load_id is None:
                self._writer(self._prepare(docs, move=not as_read), "append").save(path)
            else:
                rows.write.mode(mode).format(self.file_format).save(f"{path}/load_id={load_id}")
            current = self.current_path(spark)
            path = None if current == path else current  # a rewrite took over meanwhile: join it

    def replace(self, spark: SparkSession, docs: DataFrame) -> str:
        """Write ``docs`` as the next snapshot; it becomes current only if the write commits.

        Fails, leaving the collection as it was, if a load was added or another
        rewrite finished meanwhile: ``docs`` would lack its documents.
        """
        return self.switch_to(spark, lambda path: (
            self._writer(self._prepare(docs), "errorifexists").option(*NO_MARKER).save(path)))

    def switch_to(self, spark: SparkSession, write: Callable[[str], None]) -> str:
        """Let ``write`` fill the next snapshot's folder, without a success marker, and make it current.

        Changes of the collection are noticed from when ``write`` is called.
        """
        read = self.current_path(spark)
        loads = storage.list_dir(spark, read) if read else []
        path = self._next_path(spark)
        write(path)
        if self.current_path(spark) != read or read and sorted(storage.list_dir(spark, read)) != sorted(loads):
            raise RuntimeError(f"{self.root} changed while it was rewritten; run the rewrite again")
        if not storage.exists(spark, f"{path}/_SUCCESS"):
            storage.write_text_file(spark, f"{path}/_SUCCESS", "")
        return path

    def swap_in(self, spark: SparkSession, stored: str) -> None:
        """Replace the folders that the document rows stored at ``stored`` belong to.

        Spark replaces folders one by one, so a stop midway can leave some
        missing.  The swap is therefore noted first, and :meth:`finish_swaps`
        repeats one that has no ``.done`` mark.  Keep the stored rows till then.
        """
        storage.write_text_file(spark, f"{self.root.rstrip('/')}/_swap-{uuid.uuid4().hex}", stored)
        self.finish_swaps(spark)

    def finish_swaps(self, spark: SparkSession) -> None:
        """Carry out every noted swap that was not completed."""
        names = {name for name, _ in storage.list_dir(spark, self.root)}
        for name in sorted(names):
            if _SWAP.match(name) and f"{name}.done" not in names:
                note = f"{self.root.rstrip('/')}/{name}"
                self.overwrite_partitions(spark, spark.read.parquet(storage.read_text_file(spark, note)))
                storage.write_text_file(spark, f"{note}.done", "")

    def overwrite_partitions(self, spark: SparkSession, docs: DataFrame) -> None:
        """Replace only the folders that ``docs`` has rows for; other folders keep their files.

        Uses Spark's dynamic partition overwrite: new files are staged and the
        touched folders are swapped in at job commit.
        """
        if not self.partition_by:
            raise ValueError("overwrite_partitions needs a partitioned collection")
        path = self.current_path(spark) or self._next_path(spark)
        (self._writer(self._prepare(docs), "overwrite")
         .option("partitionOverwriteMode", "dynamic").save(path))
        # The dynamic overwrite commits through a staging folder, whose success
        # marker does not reach the snapshot; the write has committed, so mark it.
        if not storage.exists(spark, f"{path}/_SUCCESS"):
            storage.write_text_file(spark, f"{path}/_SUCCESS", "")


def declared_reading(docs: DataFrame, id_col: str = "doc_id", from_columns: tuple[str, ...] = (),
                     schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Read document rows under the declared raw schema: ``_id`` then the ten feed fields.

    Each document is parsed once into a struct column; filters on the fields
    then apply to that struct instead of parsing the document again.  Fields
    named in ``from_columns`` are taken from the row's columns of that name.
    """
    parsed = docs.select(F.col(id_col).alias("_id"), *from_columns, declared_fields("doc", schema).alias("_f"))
    return parsed.select("_id", *[F.col(c) if c in from_columns else F.col(f"_f.{c}").alias(c)
                                  for c in schema.names])


def collection_scan(spark: SparkSession, collection: DocumentCollection) -> DataFrame:
    """Every document of the collection, earlier loads included, under the declared schema."""
    return collection.read(spark)


def inferred_reading(docs: DataFrame, fields: list[str] | None = None, id_col: str = "doc_id") -> DataFrame:
    """Read documents with field types inferred from all documents.

    A field is ``bigint`` when every non-null value is a JSON integer and
    ``string`` otherwise; a string column holds a JSON string's text or the
    JSON text of any other value.  Inference is one aggregation over the
    collection (a merged type per field); only that small schema reaches the
    driver.
    """
    merged = docs.select(F.schema_of_variant_agg(F.try_parse_json("doc")).alias("s")).first()["s"]
    types = _top_level_types(merged or "")
    names = fields or sorted(types)
    ddl_parts = []
    for name in names:
        kind = "bigint" if types.get(name) == "BIGINT" else "string"
        ddl_parts.append(f"`{name}` {kind}")
    parsed = F.from_json("doc", ", ".join(ddl_parts)) if ddl_parts else None
    cols = [F.col(id_col).alias("_id")]
    if parsed is not None:
        cols += [parsed[n].alias(n) for n in names]
    return docs.select(*cols)


def _top_level_types(schema_text: str) -> dict[str, str]:
    """Split ``OBJECT<a: BIGINT, b: OBJECT<...>>`` into its top-level field types."""
    if not schema_text.startswith("OBJECT<"):
        return {}
    body = schema_text[len("OBJECT<"):-1]
    out, depth, start = {}, 0, 0
    for i, ch in enumerate(body + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            item = body[start:i].strip()
            if item:
                name, _, typ = item.partition(": ")
                out[name.strip("`")] = typ.strip()
            start = i + 1
    return out


_MOST_RANGES = 200


def range_clustered_write(docs: DataFrame, path: str, key: str = "CustomerId",
                          pieces: int | None = None) -> None:
    """Store documents clustered by ranges of a declared integer field, sorted within each file.

    Each range is a folder of its own and holds about the same number of
    documents; null keys have a folder too.  Files follow the size of the data:
    a range that one frequent key makes large is written by several tasks.
    Parquet min/max statistics let a range filter skip files and row groups.
    """
    rows = docs.select(*DOC_COLUMNS, declared_fields("doc")[key].alias(key))
    n = pieces or min(docs.sparkSession.sparkContext.defaultParallelism, _MOST_RANGES)
    cuts = rows.agg(F.percentile_approx(key, [i / n for i in range(1, n)] or [1.0])).first()[0]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<int>")
    below = F.size(F.filter(bounds, lambda bound: bound < F.col(key)))
    (rows.withColumn("key_range", F.when(F.col(key).isNull(), -1).otherwise(below))
     .hint("rebalance", "key_range").sortWithinPartitions("key_range", key)
     .write.mode("errorifexists").partitionBy("key_range").parquet(path))


def range_split_scan(spark: SparkSession, path: str, key: str = "CustomerId",
                     lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read a range-clustered store for ``lower <= key < upper`` with the bounds pushed to the scan."""
    schema = T.StructType(DOC_TABLE_SCHEMA.fields + [T.StructField(key, T.IntegerType(), True)])
    df = spark.read.schema(schema).parquet(path)
    if lower is not None:
        df = df.where(F.col(key) >= lower)
    if upper is not None:
        df = df.where(F.col(key) < upper)
    return declared_reading(df)


# Reference SQL (DuckDB) of the inferred reading of trade_docs, with the field
# types its documents give: integers for the customer and date parts, text otherwise.
INFERRED_DOCS_SQL = """SELECT doc_id AS _id,
    CASE WHEN json_type(doc, '$.CustomerId') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.CustomerId')::BIGINT END
        AS CustomerId,
    CASE json_type(doc, '$.FromCurrency') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.FromCurrency')
        WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.FromCurrency')::VARCHAR END AS FromCurrency,
    CASE json_type(doc, '$.ToCurrency') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.ToCurrency')
        WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.ToCurrency')::VARCHAR END AS ToCurrency,
    CASE json_type(doc, '$.Trading_Date') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.Trading_Date')
        WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.Trading_Date')::VARCHAR END AS Trading_Date,
    CASE WHEN json_type(doc, '$.Trading_Date_YYYY') IN ('BIGINT', 'UBIGINT')
        THEN json_extract(doc, '$.Trading_Date_YYYY')::BIGINT END AS Trading_Date_YYYY,
    CASE WHEN json_type(doc, '$.Trading_Date_MM') IN ('BIGINT', 'UBIGINT')
        THEN json_extract(doc, '$.Trading_Date_MM')::BIGINT END AS Trading_Date_MM,
    CASE WHEN json_type(doc, '$.Trading_Date_DD') IN ('BIGINT', 'UBIGINT')
        THEN json_extract(doc, '$.Trading_Date_DD')::BIGINT END AS Trading_Date_DD
FROM trade_docs"""
