"""Column expressions shared by the jobs: CSV tokenising, strict number and
date parsing, and text normalisation. All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python in the data path."""

from larder.functions.csv import csv_fields, csv_values, plain_tokens
from larder.functions.parse import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    PLAIN_DECIMAL,
    civil_date,
    decade_of,
    is_decimal_text,
    is_integer_text,
    is_plain_decimal,
    is_ymd,
    parse_boolean,
    parse_double,
    parse_integer,
    plain_price,
    utc_date,
    utc_text_timestamp,
    year_of_ymd,
)
from larder.functions.text import collapse_blanks, trim_blanks

__all__ = [
    "DECIMAL_TEXT", "INTEGER_TEXT", "PLAIN_DECIMAL", "civil_date", "collapse_blanks",
    "csv_fields", "csv_values", "decade_of", "is_decimal_text", "is_integer_text",
    "is_plain_decimal", "is_ymd", "parse_boolean", "parse_double", "parse_integer",
    "plain_price", "plain_tokens", "trim_blanks", "utc_date", "utc_text_timestamp",
    "year_of_ymd",
]
