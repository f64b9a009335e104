"""Profiles and maintenance of the raw document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.codes import feed_trade_day
from zoneflow.functions.documents import canonical_json, fields_as_text, json_kind
from zoneflow.schemas import FEED_SCHEMA, INT_FIELDS
from zoneflow.sqlref import DECLARED_DOCS, FEED_DAY


def raw_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Groups of two or more documents equal as JSON values (key order and white space ignored).

    Documents are grouped by the SHA-256 digest of their canonical text, so
    the shuffle carries a fixed 32 bytes per document instead of its text.
    """
    keyed = docs.select(F.unhex(F.sha2(canonical_json("doc"), 256)).alias("_canon"), "doc_id", "load_id")
    return (keyed.groupBy("_canon")
            .agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("n_docs"),
                 F.count_distinct("load_id").alias("n_loads"))
            .where(F.col("n_docs") >= 2).drop("_canon"))


def _top_level_fields(docs: DataFrame) -> DataFrame:
    """One row per (document, top-level field): field name, variant value and its JSON text."""
    parsed = docs.select("doc_id", "load_id", "loaded_at", F.try_parse_json("doc").alias("_v"),
                         F.from_json("doc", "map<string,string>").alias("_text"))
    entries = parsed.select("doc_id", "load_id", "loaded_at", "_text",
                            F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "value"))
    return entries.select("doc_id", "load_id", "loaded_at", "field", "value",
                          F.col("_text")[F.col("field")].alias("text"))


def raw_schema_drift(docs: DataFrame) -> DataFrame:
    """Per top-level field and JSON kind: documents, and first and last load time among them."""
    fields = _top_level_fields(docs)
    kinded = fields.select("field", json_kind(F.col("value"), F.col("text")).alias("kind"), "doc_id", "loaded_at")
    return kinded.groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("n_docs"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))


def raw_doc_type_conflicts(docs: DataFrame) -> DataFrame:
    """(document, declared field) pairs whose value does not fit the declared type and reads as null."""
    v = F.try_parse_json("doc")
    text = fields_as_text("doc")
    cells = []
    for f in FEED_SCHEMA.fields:
        sub = F.try_variant_get(v, f"$['{f.name}']", "variant")
        cells.append(F.struct(F.lit(f.name).alias("field"), json_kind(sub, text[f.name]).alias("kind"),
                              text[f.name].alias("text")))
    exploded = docs.select("doc_id", "load_id", F.explode(F.array(*cells)).alias("c")).select(
        "doc_id", "load_id", "c.field", "c.kind", "c.text")
    int_ok = (F.col("kind") == "integer") & F.col("text").try_cast("int").isNotNull()
    is_int_field = F.col("field").isin(INT_FIELDS)
    present = F.col("kind").isNotNull() & (F.col("kind") != "null")
    conflict = present & F.when(is_int_field, ~int_ok).otherwise(F.col("kind") != "string")
    return exploded.where(conflict).select("doc_id", "load_id", "field", "kind")


def in_date_range(declared: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose trade date parts form a day within [start, end]; undated rows never qualify."""
    day = feed_trade_day()
    return declared.where(day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


# Reference SQL (DuckDB) of each profile, over the tables as views.
DECLARED_DOCS_SQL = DECLARED_DOCS

READ_BACK_TRADE_EVENTS_SQL = f"SELECT * FROM ({DECLARED_DOCS}) WHERE CustomerId > 10"

SQL_VIEW_SQL = f"SELECT * FROM ({DECLARED_DOCS}) WHERE Trading_Date_YYYY = 2026 AND Trading_Date_MM = 4"

PREVIEW_SQL = f"SELECT * FROM ({DECLARED_DOCS}) WHERE CustomerId > 10 ORDER BY _id LIMIT 20"

RAW_DATE_RANGE_SCAN_SQL = f"""SELECT * FROM ({DECLARED_DOCS})
WHERE {FEED_DAY} BETWEEN DATE '2026-03-25' AND DATE '2026-04-05'"""

RANGE_SPLIT_SCAN_SQL = f"SELECT * FROM ({DECLARED_DOCS}) WHERE CustomerId >= 11 AND CustomerId < 150000"

RAW_COMPACT_LATEST_PER_KEY_SQL = f"""SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY CustomerId, Trading_Date_YYYY, Trading_Date_MM, Trading_Date_DD
                                   ORDER BY t.loaded_at DESC, t.doc_id DESC) AS rn
    FROM ({DECLARED_DOCS}) d JOIN trade_docs t ON t.doc_id = d._id) WHERE rn = 1"""

RAW_DUPLICATE_DOCUMENTS_SQL = """SELECT min(doc_id) AS first_doc_id, count(*) AS n_docs,
       count(DISTINCT load_id) AS n_loads
FROM trade_docs GROUP BY list_sort(map_entries(json_transform(doc, '"MAP(VARCHAR, JSON)"')))::VARCHAR
HAVING count(*) >= 2"""

_KIND = """CASE WHEN v IS NULL THEN 'null' ELSE CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    ELSE CASE WHEN regexp_full_match(v::VARCHAR, '-?[0-9]+') THEN 'integer' ELSE 'number' END END END"""

RAW_SCHEMA_DRIFT_SQL = f"""WITH f AS (
    SELECT t.doc_id, t.loaded_at, e.key AS field, e.value AS v
    FROM trade_docs t, LATERAL (SELECT unnest(map_entries(json_transform(t.doc, '"MAP(VARCHAR, JSON)"')), recursive := true)) e)
SELECT field, {_KIND} AS kind, count(*) AS n_docs, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM f GROUP BY ALL"""

RAW_DOC_TYPE_CONFLICTS_SQL = f"""WITH f AS (
    SELECT t.doc_id, t.load_id, x.field, json_extract(t.doc, '$."' || x.field || '"') AS v, x.is_int
    FROM trade_docs t, (VALUES ('SeqNo', true), ('CustomerId', true), ('FromCurrency', false),
        ('ToCurrency', false), ('FromCurrencyAmount', true), ('ToCurrencyAmount', true), ('Trading_Date', false),
        ('Trading_Date_YYYY', true), ('Trading_Date_MM', true), ('Trading_Date_DD', true)) x(field, is_int))
SELECT doc_id, load_id, field, {_KIND} AS kind FROM f
WHERE v IS NOT NULL AND json_type(v) <> 'NULL'
  AND CASE WHEN is_int THEN NOT (json_type(v) IN ('BIGINT', 'UBIGINT') AND try_cast(v::VARCHAR AS INTEGER) IS NOT NULL)
           ELSE json_type(v) <> 'VARCHAR' END"""


def collection_file_layout(docs: DataFrame, folder_cols: list[str]) -> DataFrame:
    """Per folder of a laid-out collection: files, bytes and documents stored there.

    Reads file names and sizes from each row's file metadata, so it scans no
    document text; many small files in a folder signal a layout too fine for
    the data, and a folder far larger than the rest a hot value.
    """
    files = docs.select(*folder_cols, F.col("_metadata.file_path").alias("_path"),
                        F.col("_metadata.file_size").alias("_size"))
    per_file = files.groupBy(*folder_cols, "_path").agg(F.count(F.lit(1)).alias("_n"), F.max("_size").alias("_size"))
    return per_file.groupBy(*folder_cols).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("_size").alias("n_bytes"), F.sum("_n").alias("n_docs"))
