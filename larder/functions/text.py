"""Text normalisation used to build grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Java's \s with UNICODE_CHARACTER_CLASS.
_BLANK = r"(?U)\s"


def trim_blanks(s: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(s, rf"^{_BLANK}+|{_BLANK}+$", "")


def collapse_blanks(s: Column) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.regexp_replace(trim_blanks(s), rf"{_BLANK}+", " ")
