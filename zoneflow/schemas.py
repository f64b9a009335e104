"""Schemas and column names of the trade feed and of the raw document zone.

The staging feed is positional: ten fields in a fixed order.  The raw zone
stores one JSON document per trade under the feed's field names, plus a
string ``_id``.  Staged tables that already carry the feed as typed columns
(``trade_lines``) use snake_case names; ``STAGED_TO_FEED`` maps them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The feed's ten fields, in file order, with their declared Spark types.
FEED_SCHEMA = T.StructType([
    T.StructField("SeqNo", T.IntegerType(), True),
    T.StructField("CustomerId", T.IntegerType(), True),
    T.StructField("FromCurrency", T.StringType(), True),
    T.StructField("ToCurrency", T.StringType(), True),
    T.StructField("FromCurrencyAmount", T.IntegerType(), True),
    T.StructField("ToCurrencyAmount", T.IntegerType(), True),
    T.StructField("Trading_Date", T.StringType(), True),
    T.StructField("Trading_Date_YYYY", T.IntegerType(), True),
    T.StructField("Trading_Date_MM", T.IntegerType(), True),
    T.StructField("Trading_Date_DD", T.IntegerType(), True),
])

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
INT_FIELDS = [f.name for f in FEED_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)]
STRING_FIELDS = [f.name for f in FEED_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# The raw document as read back: string _id, then the feed fields.
RAW_SCHEMA = T.StructType([T.StructField("_id", T.StringType(), True)] + FEED_SCHEMA.fields)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The same feed as typed staged columns, in the same order.
STAGED_FEED_COLUMNS = [
    "seq_no", "customer_id", "from_currency", "to_currency",
    "from_currency_amount", "to_currency_amount", "trading_date",
    "trading_date_yyyy", "trading_date_mm", "trading_date_dd",
]
STAGED_TO_FEED = dict(zip(STAGED_FEED_COLUMNS, FEED_COLUMNS))

# All columns of a staged-lines table: delivery metadata, then the feed.
STAGED_LINE_COLUMNS = ["batch_date", "file_name", "received_at"] + STAGED_FEED_COLUMNS

# Shuffle key the loader distributes rows by before writing.
SHUFFLE_KEYS = ["CustomerId", "Trading_Date", "FromCurrency", "ToCurrency"]
STAGED_SHUFFLE_KEYS = ["customer_id", "trading_date", "from_currency", "to_currency"]

# Upsert identity of a raw document: customer and the three trade date parts.
UPSERT_KEYS = ["CustomerId", "Trading_Date_YYYY", "Trading_Date_MM", "Trading_Date_DD"]
STAGED_UPSERT_KEYS = ["customer_id", "trading_date_yyyy", "trading_date_mm", "trading_date_dd"]

# Folder layout of a partitioned raw collection.
DATE_PARTS = ["Trading_Date_YYYY", "Trading_Date_MM", "Trading_Date_DD"]

# Physical columns of a raw document collection (one row per document).
DOC_TABLE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("load_id", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
    T.StructField("doc", T.StringType(), True),
])

# Load status codes: success, failure, loaded with malformed rows.
STATUS_SUCCESS = 100
STATUS_FAILURE = 101
STATUS_INVALID_DATA = 102

# The session view the raw collection is queried through.
TRADE_EVENTS_VIEW = "Trade_Events"


def ddl(schema: T.StructType) -> str:
    """DDL string of a struct schema, for from_csv / from_json."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
