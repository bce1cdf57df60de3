"""Column expressions that type the raw export text.

Every raw column is text. These functions turn that text into dates,
timestamps and whole numbers without ever failing a row: a value that does not
follow the expected shape becomes NULL and the row survives. All of them are
built from JVM-side Spark functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends before a value is parsed.
WHITESPACE = " \t\n\r\f\u000b"

# Shapes accepted by the parsers, matched against the whole (trimmed) text. Dates have no
# year 0, which no calendar has (and clients cannot represent).
DOTTED_DATE = r"(\d{1,2})\.(\d{1,2})\.((?!0000)\d{4})"
DOTTED_TIMESTAMP = DOTTED_DATE + r" (\d{1,2}:\d{1,2}:\d{1,2})"
SLASH_MONTH_FIRST = r"(\d{1,2})/(\d{1,2})/((?!0000)\d{4})"
SLASH_YEAR_FIRST = r"((?!0000)\d{4})/(\d{1,2})/(\d{1,2})"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spreadsheet serial day numbers count days after this date (45842 is 2025-07-04).
SERIAL_EPOCH = "1899-12-30"
# The last serial that is still a valid date (9999-12-31).
MAX_SERIAL = 2958465

# Yen signs and thousands separators dropped from freight amounts (U+00A5 and a comma).
MONEY_NOISE = "[¥,]"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove surrounding blanks, tabs and line breaks."""
    return F.btrim(as_column(c), F.lit(WHITESPACE))


def _rearranged(c: Column, shape: str, order: str, kind: str) -> Column:
    """Text of ``shape`` with its parts put in the ``order`` of an ISO ``kind`` and cast to it, else NULL.

    A cast reads ISO text many times faster than a date pattern does. Text of
    another shape keeps the mark in front of it, so that the cast can't read it.
    """
    return F.regexp_replace(F.concat(F.lit("#"), c), f"^#{shape}\\z", order).try_cast(kind)


def parse_dotted_date(c: str | Column) -> Column:
    """day.month.year with 1-2 digit day and month and a 4-digit year, else NULL.

    ``04.07.2025`` and ``4.7.2025`` give 2025-07-04; ``31.02.2025``, year
    ``0000``, ISO text and ``TBD`` give NULL.
    """
    return _rearranged(strip_whitespace(c), DOTTED_DATE, "$3-$2-$1", "date")


def parse_dotted_timestamp(c: str | Column) -> Column:
    """day.month.year hour:minute:second (24-hour clock) as a zone-free timestamp.

    The value is the same wall-clock time in every session time zone, including
    inside daylight-saving gaps. Invalid or differently shaped text is NULL.
    """
    return _rearranged(strip_whitespace(c), DOTTED_TIMESTAMP, "$3-$2-$1 $4", "timestamp_ntz")


def parse_number(c: str | Column) -> Column:
    """Decimal text (sign, fraction, exponent) rounded half away from zero to a bigint.

    ``12.5`` is 13, ``-12.5`` is -13, ``1e2`` is 100. Commas, symbols, letters,
    digits of other scripts and values beyond 64 bits give NULL.
    """
    s = strip_whitespace(c)
    return F.when(s.rlike(DECIMAL), s.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_money(c: str | Column) -> Column:
    """Freight text such as ``¥12,300``: drop yen signs and commas, then parse_number.

    The full-width yen sign is not removed, so such values stay NULL.
    """
    return parse_number(F.regexp_replace(as_column(c), MONEY_NOISE, ""))


def normalize_shipment_ref(c: str | Column) -> Column:
    """Keep only ASCII digits, so ``SH-7``, ``SH7`` and ``7`` join.

    The result stays text: leading zeros survive and ``TBD`` becomes the empty
    string, which is a value and not NULL.
    """
    return F.regexp_replace(as_column(c), "[^0-9]", "")


def excel_serial_to_date(c: str | Column) -> Column:
    """A spreadsheet serial day number (1 to 2958465) counted from 1899-12-30."""
    n = parse_number(c)
    return F.when(
        n.between(1, MAX_SERIAL),
        F.date_add(F.lit(SERIAL_EPOCH).cast("date"), n.cast("int")),
    )


def parse_mixed_date(c: str | Column) -> Column:
    """Tracking dates: month/day/year, else year/month/day, else a serial day number.

    The slash patterns must match the whole text. ``07/04/2025``, ``2025/7/4``
    and ``45842`` give 2025-07-04; ``7/4/25``, ``2025-07-04 00:00:00`` and
    ``20250704`` give NULL.
    """
    s = as_column(c)
    return F.coalesce(
        _rearranged(s, SLASH_MONTH_FIRST, "$3-$1-$2", "date"),
        _rearranged(s, SLASH_YEAR_FIRST, "$1-$2-$3", "date"),
        excel_serial_to_date(s),
    )
