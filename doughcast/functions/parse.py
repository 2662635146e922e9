"""Column expressions that turn exported POS text into typed values.

All parsing runs as built-in Spark SQL expressions, so it stays inside
whole-stage code generation and never leaves the JVM.

Rules shared by every ingest path (line exports and landed CSV files):

* a sale date is ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``yyyyMMdd``, optionally
  followed by one space and ``HH:mm:ss``; surrounding white space is ignored,
  the time of day is dropped and impossible calendar dates fail;
* a quantity is an optional sign, digits and an optional decimal fraction,
  surrounding white space ignored; ``NaN``, infinity, thousands separators and
  units fail;
* a product name is kept exactly as typed, and only null or empty fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode-aware (the full-width space included).
_EDGE_WS = r"(?U)^\s+|\s+$"

# Accepted sale-date layouts: year, month, day with one consistent separator
# ("-", "/" or none, enforced by the back-reference), then an optional time.
_DATE = r"^(\d{4})([-/]?)(\d{2})\2(\d{2})( \d{2}:\d{2}:\d{2})?$"
# A valid time of day, for the optional time part.
_TIME = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"

# Accepted quantity text: optional sign, digits, optional decimal fraction.
_QTY = r"^[+-]?\d+(\.\d+)?$"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends of a string column."""
    return F.regexp_replace(c, _EDGE_WS, "")


def parse_sale_date(raw: Column, stripped: bool = False) -> Column:
    """Typed sale date from exported text, or null when the text does not parse.

    Only the calendar date is parsed (``try_to_date``), so no session time
    zone is involved; an impossible date such as 2023-02-30 gives null.
    ``stripped`` says that surrounding white space is already removed.
    """
    s = raw if stripped else strip_ws(raw)
    time_part = F.regexp_extract(s, _DATE, 5)
    ok = s.rlike(_DATE) & ((time_part == "") | time_part.rlike(_TIME))
    return F.when(ok, F.try_to_date(F.regexp_replace(s, _DATE, "$1-$3-$4"), "yyyy-MM-dd"))


def parse_qty(raw: Column, stripped: bool = False) -> Column:
    """Quantity as a double, or null when the text is not a plain decimal number."""
    s = raw if stripped else strip_ws(raw)
    return F.when(s.rlike(_QTY), s.try_cast("double"))


def valid_product(raw: Column) -> Column:
    """True when a product name is usable: not null and not empty."""
    return raw.isNotNull() & (raw != "")


def empty_as_null(raw: Column) -> Column:
    """Empty text becomes null; everything else is kept as is."""
    return F.when(raw != "", raw)
