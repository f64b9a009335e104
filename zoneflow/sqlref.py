"""Reference SQL fragments (DuckDB dialect) shared by the reference queries of the reports.

Each report module states what its jobs return as plain SQL over the zone's
tables registered as views under their names; tests run that SQL in DuckDB
and compare it with the Spark job.  These fragments spell out the shared
definitions once.
"""

# White space stripped around codes and dates: space, tab, CR, LF.
_WS = "' ' || chr(9) || chr(13) || chr(10)"


def code_sql(col: str) -> str:
    """Cleaned currency code of ``col``: stripped, upper-cased, exactly three letters A-Z, else NULL."""
    cleaned = f"upper(trim({col}, {_WS}))"
    return f"(CASE WHEN regexp_full_match({cleaned}, '[A-Z]{{3}}') THEN {cleaned} END)"


def parts_date_sql(y: str, m: str, d: str) -> str:
    """Date formed by year, month and day parts, NULL when any is NULL or no such day exists."""
    return (f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
            f"THEN try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d')::DATE END)")


STAGED_DAY = parts_date_sql("trading_date_yyyy", "trading_date_mm", "trading_date_dd")
FEED_DAY = parts_date_sql("Trading_Date_YYYY", "Trading_Date_MM", "Trading_Date_DD")

# Distinct valid trades of trade_lines, with from_code, to_code and trade_day.
TRADES_CTE = f"""trades AS (
    SELECT *, {code_sql('from_currency')} AS from_code, {code_sql('to_currency')} AS to_code,
           {STAGED_DAY} AS trade_day
    FROM (SELECT DISTINCT * FROM trade_lines)
    WHERE customer_id IS NOT NULL AND from_currency_amount > 0 AND to_currency_amount > 0
      AND {code_sql('from_currency')} IS NOT NULL AND {code_sql('to_currency')} IS NOT NULL
      AND {STAGED_DAY} IS NOT NULL)"""


def declared_int_sql(field: str, doc: str = "doc") -> str:
    t = f"json_type({doc}, '$.\"{field}\"')"
    return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract({doc}, '$.\"{field}\"')::VARCHAR AS INTEGER) END)")


def declared_string_sql(field: str, doc: str = "doc") -> str:
    t = f"json_type({doc}, '$.\"{field}\"')"
    return (f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({doc}, '$.\"{field}\"') "
            f"WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
            f"ELSE json_extract({doc}, '$.\"{field}\"')::VARCHAR END)")


_FEED_FIELDS = [
    ("SeqNo", "int"), ("CustomerId", "int"), ("FromCurrency", "string"), ("ToCurrency", "string"),
    ("FromCurrencyAmount", "int"), ("ToCurrencyAmount", "int"), ("Trading_Date", "string"),
    ("Trading_Date_YYYY", "int"), ("Trading_Date_MM", "int"), ("Trading_Date_DD", "int"),
]

# The declared reading of trade_docs: _id then the ten feed fields.
DECLARED_DOCS = "SELECT doc_id AS _id, " + ", ".join(
    (declared_int_sql(f) if t == "int" else declared_string_sql(f)) + f" AS {f}" for f, t in _FEED_FIELDS
) + " FROM trade_docs"

STAGED_FEED = ("seq_no AS SeqNo, customer_id AS CustomerId, from_currency AS FromCurrency, "
               "to_currency AS ToCurrency, from_currency_amount AS FromCurrencyAmount, "
               "to_currency_amount AS ToCurrencyAmount, trading_date AS Trading_Date, "
               "trading_date_yyyy AS Trading_Date_YYYY, trading_date_mm AS Trading_Date_MM, "
               "trading_date_dd AS Trading_Date_DD")
