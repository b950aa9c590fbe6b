"""Column expressions that parse text feed fields.

Each parser returns a pair ``(value, ok)``: ``value`` is the typed value or
NULL, and ``ok`` is true when the field is NULL or parses. A field that is
present but does not parse makes ``ok`` false, so staging can set the row
aside with a reason instead of silently loading a NULL.

All parsing is JVM-side (regular expressions and ``try_`` casts), so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, TimestampNTZType

# Accepted layouts of the text feeds.
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


# White space stripped around numbers, dates and timestamps: space, tab,
# line feed, carriage return, form feed and vertical tab.
BLANKS = " \t\n\r\f\u000b"


def strip_blanks(col: Column) -> Column:
    """Remove white space around a field."""
    return F.btrim(col, F.lit(BLANKS))


def _result(raw: Column, parsed: Column) -> tuple[Column, Column]:
    return parsed, raw.isNull() | parsed.isNotNull()


def parse_integer(raw: Column, text: Column | None = None) -> tuple[Column, Column]:
    """Optional minus and digits, fitting a 64-bit integer."""
    text = strip_blanks(raw) if text is None else text
    parsed = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(LongType()))
    return _result(raw, parsed)


def parse_money(raw: Column, text: Column | None = None,
                dtype: DecimalType = DecimalType(18, 2)) -> tuple[Column, Column]:
    """Digits with an optional point and one or two decimals; no separators or signs."""
    text = strip_blanks(raw) if text is None else text
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
    return _result(raw, parsed)


def parse_date(raw: Column, text: Column | None = None) -> tuple[Column, Column]:
    """A valid calendar date written ``yyyy-MM-dd``."""
    text = strip_blanks(raw) if text is None else text
    # The pattern fixes the layout; the cast rejects impossible days (2023-02-30).
    parsed = F.when(text.rlike(DATE_PATTERN), text.try_cast(DateType()))
    return _result(raw, parsed)


def parse_timestamp(raw: Column, text: Column | None = None) -> tuple[Column, Column]:
    """A valid zone-less timestamp written ``yyyy-MM-dd HH:mm:ss``."""
    text = strip_blanks(raw) if text is None else text
    # The pattern fixes the layout; the cast rejects impossible times.
    parsed = F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(TimestampNTZType()))
    return _result(raw, parsed)


def parse_text(raw: Column, text: Column | None = None) -> tuple[Column, Column]:
    """Text is kept exactly as given."""
    return raw, F.lit(True)


def parser_for(dtype: DataType):
    """The parser for a staging column type."""
    if isinstance(dtype, LongType):
        return parse_integer
    if isinstance(dtype, DecimalType):
        return lambda raw, text=None: parse_money(raw, text, dtype)
    if isinstance(dtype, DateType):
        return parse_date
    if isinstance(dtype, TimestampNTZType):
        return parse_timestamp
    return parse_text


# Other ways in which the feeds write a value: an amount with a dollar sign and grouped thousands, the day or the month
# first in a date, and a status with a closing note in brackets.
GROUPED_PATTERN = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?$"
SLASHED_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
NOTE_PATTERN = r"\s*\([^()]*\)$"
SLASHED_ORDER = {"PaymentDate": "$3-$2-$1", "DisbursementDate": "$3-$1-$2"}
LONGEST_STATUS = 20


def rewritten(raw: Column, column: str, dtype: DataType) -> Column:
    """A field's text in the layout that staging accepts, if it is merely written differently; else the text as it is."""
    if isinstance(dtype, DecimalType):
        text = strip_blanks(raw)
        return F.when(text.rlike(GROUPED_PATTERN), F.regexp_replace(text, "[$,]", "")).otherwise(raw)
    if column in SLASHED_ORDER:
        return F.regexp_replace(strip_blanks(raw), SLASHED_PATTERN, SLASHED_ORDER[column])
    if column == "PaymentStatus":
        return F.when(F.char_length(raw) > LONGEST_STATUS, F.regexp_replace(raw, NOTE_PATTERN, "")).otherwise(raw)
    return raw
