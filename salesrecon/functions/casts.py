"""Column functions that type raw feed text.

Each ``parse_*`` returns ``(value, bad)``: the typed value (NULL when the text
is NULL or does not cast) and a boolean that is true exactly when non-NULL
text fails to cast. Staging keeps rows with no bad column and sets the others
aside, so a bad value never turns silently into NULL. All of them are built
from Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO date and time with 'T' or a space, optional seconds and a fraction of up
# to six digits, then an optional zone offset that is ignored.
TIMESTAMP_PATTERN = (r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)"
                     r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$")
# Signed whole number, surrounding white space allowed.
INTEGER_PATTERN = r"^\s*([+-]?\d+)\s*$"
# Signed plain decimal, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
# A digit other than zero after the second decimal place.
EXTRA_DIGITS_PATTERN = r"\.\d{2}\d*[1-9]"
# ISO calendar date only, without anything around it.
DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})\z"


def _bad(text: Column, value: Column) -> Column:
    return text.isNotNull() & value.isNull()


def _matched(text: Column, pattern: str, groups: str) -> Column:
    """The ``groups`` of ``pattern``, which no cast accepts when ``text`` does not match.

    The text is searched once, however many groups are taken from it.
    """
    return F.regexp_replace(text, rf"{pattern}[\s\S]*|^[\s\S]*", groups)


def parse_timestamp(text: Column) -> tuple[Column, Column]:
    """ISO text to a zone-less timestamp; an offset is dropped, local time kept."""
    value = _matched(text, TIMESTAMP_PATTERN, "$1 $2").try_cast(T.TimestampNTZType())
    return value, _bad(text, value)


def parse_int(text: Column) -> tuple[Column, Column]:
    """Whole-number text to a 32-bit integer; fractions and words do not cast."""
    value = _matched(text, INTEGER_PATTERN, "$1").try_cast(T.IntegerType())
    return value, _bad(text, value)


def parse_decimal(text: Column, precision: int = 18, scale: int = 2) -> tuple[Column, Column]:
    """Decimal text to an exact decimal; trailing zeros are free, rounding is refused."""
    places = r"\.\d{0,%d}0*" % scale
    number = rf"^\s*([+-]?(?:\d+(?:{places})?|(?=\.\d){places}))\s*$"
    value = _matched(text, number, "$1").try_cast(T.DecimalType(precision, scale))
    return value, _bad(text, value)


def parse_date(text: Column) -> tuple[Column, Column]:
    """ISO 'YYYY-MM-DD' text to a date; other layouts and impossible dates fail."""
    day = F.regexp_extract(text, DATE_PATTERN, 1)
    value = F.when(day != "", day.try_cast(T.DateType()))
    return value, _bad(text, value)


def lower_email(text: Column) -> Column:
    """Lower-case by Unicode rules; no trimming and no validation."""
    return F.lower(text)


def email_address(text: Column) -> Column:
    """The address whatever its spelling: lower-cased, without white space around it; NULL if nothing is left."""
    address = F.lower(F.regexp_replace(text, r"(?U)\A\s+|\s+\z", ""))
    return F.when(address != "", address)


def sale_amount(quantity: Column, price: Column) -> Column:
    """Exact product of an integer quantity and a decimal price."""
    return quantity * price


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 of a zone-less timestamp, exact in every zone."""
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down, for zone-less timestamps."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def format_iso(ts: Column) -> Column:
    """Zone-less timestamp as 'YYYY-MM-DDTHH:MM:SS', a fraction only when non-zero.

    A string cast keeps the written wall-clock time whatever the session zone,
    drops trailing zeros of the fraction, and is then given the 'T' separator.
    """
    return F.regexp_replace(ts.cast("string"), " ", "T")


def format_decimal(value: Column) -> Column:
    """Decimal as plain text with its declared decimals, e.g. '12.50'."""
    return value.cast("string")
