"""Strict parsing of text cells into numbers, dates and timestamps.

Spark's own casts are lenient in ways the data contracts are not: they trim
blanks and read ``1e3`` or ``Infinity``. Every parser here checks the text
against an explicit pattern first and only then casts, so a value is either
the exact reading of well-formed text or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits: the only integer form accepted.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Decimal number text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
# A plain price: digits with an optional point and fraction, no sign, symbol or grouping.
PLAIN_DECIMAL = r"^[0-9]+(?:\.[0-9]+)?$"
# A date written as yyyy-MM-dd (its parts are not range-checked).
YMD_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A timestamp written exactly as 'yyyy-MM-dd HH:mm:ss UTC'.
UTC_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"


def is_integer_text(s: Column) -> Column:
    return s.rlike(INTEGER_TEXT)


def is_decimal_text(s: Column) -> Column:
    return s.rlike(DECIMAL_TEXT)


def is_plain_decimal(s: Column) -> Column:
    return s.rlike(PLAIN_DECIMAL)


def parse_integer(s: Column, spark_type: str = "bigint") -> Column:
    """Optional sign and ASCII digits within the range of ``spark_type``, else null."""
    return F.when(is_integer_text(s), s.try_cast(spark_type))


def parse_double(s: Column, spark_type: str = "double") -> Column:
    """Decimal number text as a floating point value, else null."""
    return F.when(is_decimal_text(s), s.try_cast(spark_type))


def parse_boolean(s: Column) -> Column:
    """``true`` in any letter case is true; any other text is false."""
    return F.lower(s) == F.lit("true")


def plain_price(s: Column) -> Column:
    """A price written as plain decimal text, else null."""
    return F.when(is_plain_decimal(s), s.try_cast("double"))


def is_ymd(s: Column) -> Column:
    return s.rlike(YMD_TEXT)


def year_of_ymd(s: Column) -> Column:
    """Leading four digits of yyyy-MM-dd text, whatever their value; else null."""
    return F.when(is_ymd(s), F.substring(s, 1, 4).cast("int"))


def decade_of(year: Column) -> Column:
    """Year minus year mod 10 (years here are never negative)."""
    return year - F.pmod(year, F.lit(10))


def civil_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of integer parts, or null when they name no real date."""
    y, m, d = year.try_cast("int"), month.try_cast("int"), day.try_cast("int")
    parts_ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    first = F.make_date(y, m, F.lit(1))
    return F.when(parts_ok & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def utc_text_timestamp(s: Column) -> Column:
    """Text exactly 'yyyy-MM-dd HH:mm:ss UTC' naming a real instant, else null."""
    return F.when(s.rlike(UTC_TIMESTAMP_TEXT), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss z")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
