"""Cleaning of currency codes and trade dates, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around codes and date text: space, tab, CR, LF.
EDGE_SPACE = " \t\r\n"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(EDGE_SPACE))


def currency_code(col: Column | str) -> Column:
    """Cleaned ISO-style currency code, or null.

    The raw value is stripped of surrounding white space; it is a code only if
    exactly three ASCII letters are left, which are upper-cased.  Letters whose
    upper case is ASCII but that are not, such as the long s, make no code.
    """
    stripped = strip_space(col)
    return F.when(stripped.rlike(r"\A[A-Za-z]{3}\z"), F.upper(stripped))


def parts_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date formed by year, month and day parts; null if any part is null or no such day exists."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    zero = F.lit(0)
    made = F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")
    return F.when(y.between(1, 9999), made)


def trading_date_text(col: Column | str) -> Column:
    """Parse the feed's trade date text.

    Accepted, after stripping white space: ``YYYY-MM-DD``, ``MM/DD/YYYY`` and
    ``YYYYMMDD`` with zero-padded parts forming a real calendar date.  Any other
    text, or null, gives null.
    """
    s = strip_space(col)
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(s, "MM/dd/yyyy"))
        .when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))
    )


def staged_trade_day() -> Column:
    """Trade day of a staged line, from its three date-part columns."""
    return parts_date("trading_date_yyyy", "trading_date_mm", "trading_date_dd")


def feed_trade_day() -> Column:
    """Trade day of a feed or raw row, from its three date-part fields."""
    return parts_date("Trading_Date_YYYY", "Trading_Date_MM", "Trading_Date_DD")
