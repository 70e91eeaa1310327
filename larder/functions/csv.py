"""Tokenising delimited lines with Spark regular expressions.

Two dialects are supported:

* ``quoted`` (RFC 4180 style): a field is either unquoted text without the
  delimiter or quote character, or a quoted string in which a doubled quote
  stands for one quote. A line that does not follow this grammar has no
  well-defined field list and is reported as malformed.
* ``plain``: the line is split at every delimiter match, quote characters are
  ordinary text, and trailing empty tokens are discarded (the behaviour of
  Java's ``String.split``), so quoted delimiters shift later fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _char(c: str) -> str:
    """A regex escape for one character, valid inside and outside classes."""
    if len(c) != 1:
        raise ValueError(f"expected a single character, got {c!r}")
    return "\\x{%x}" % ord(c)


def _field_pattern(delimiter: str, quote: str) -> str:
    d, q = _char(delimiter), _char(quote)
    # Possessive quantifiers keep matching linear and stack-free on long fields.
    return f"{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}|[^{d}{q}]*+"


def csv_fields(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Raw fields of a ``quoted`` line (quotes still in place), or null when
    the line is not well-formed. An empty line gives one empty field."""
    field = _field_pattern(delimiter, quote)
    d = _char(delimiter)
    prefixed = F.concat(F.lit(delimiter), line)
    well_formed = prefixed.rlike(f"^(?:{d}(?:{field}))++$")
    return F.when(well_formed, F.regexp_extract_all(prefixed, F.lit(f"{d}({field})"), 1))


def csv_values(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Unquoted field values of a ``quoted`` line, or null when malformed."""
    doubled = quote + quote
    return F.transform(
        csv_fields(line, delimiter, quote),
        lambda f: F.when(
            f.startswith(quote),
            F.replace(f.substr(F.lit(2), F.length(f) - 2),
                      F.lit(doubled), F.lit(quote)),
        ).otherwise(f),
    )


def plain_tokens(line: Column, delimiter: str = ",") -> Column:
    """Tokens of a ``plain`` line: split at every match of the ``delimiter``
    regular expression, trailing empty tokens removed. An empty line gives
    an empty array."""
    tokens = F.split(line, delimiter, -1)
    last_filled = F.array_position(F.transform(F.reverse(tokens), lambda t: t != F.lit("")), True)
    kept = F.when(last_filled == 0, F.lit(0)).otherwise(F.size(tokens) - last_filled + 1)
    return F.when(kept == 0, F.array().cast("array<string>")).otherwise(F.slice(tokens, 1, kept))
