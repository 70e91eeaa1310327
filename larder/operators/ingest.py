"""Typed ingestion of landed lines by a contract.

One operator covers every configuration: the CSV dialect (``quoted`` or
``plain``), the bad-line policy (``strict`` fails the job, ``lenient`` drops
malformed lines and nulls unparseable cells), required fields that must not be
empty, and header skipping. A companion operator lists every failing line with
its reason and field, so that nothing is dropped silently.

Tokenising and parsing are single built-in expressions per line, evaluated
once and reused by the checks and the typed projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.csv import csv_values, plain_tokens
from larder.functions.parse import parse_boolean, parse_double, parse_integer
from larder.sources.contracts import Contract

META_COLUMNS = ("file_name", "line_no", "landed_at")
_NUMERIC = {"INT": "int", "BIGINT": "bigint", "FLOAT": "float", "DOUBLE": "double"}


class BadLineError(RuntimeError):
    """A strict ingest met a line that breaks its contract."""


def typed_cell(value: Column, spark_type: str) -> Column:
    """Read one text cell as ``spark_type`` (null when it does not parse)."""
    if spark_type in ("INT", "BIGINT"):
        return parse_integer(value, _NUMERIC[spark_type])
    if spark_type in ("FLOAT", "DOUBLE"):
        return parse_double(value, _NUMERIC[spark_type])
    if spark_type == "BOOLEAN":
        return parse_boolean(value)
    return value


def _tokens(line: Column, dialect: str, delimiter: str, quote: str) -> Column:
    if dialect == "quoted":
        return csv_values(line, delimiter, quote)
    if dialect == "plain":
        return plain_tokens(line, delimiter)
    raise ValueError(f"unknown dialect {dialect!r}")


def _shape_ok(line: Column, tok: Column, n: int, dialect: str) -> Column:
    if dialect == "quoted":
        return (line != F.lit("")) & tok.isNotNull() & (F.size(tok) == n)
    return F.size(tok) >= n


def _problems(tok: Column, contract: Contract, required: Sequence[str]) -> Column:
    """Array of (reason, field) for a line of the right shape."""
    checks = []
    for i, f in enumerate(contract.fields):
        v = F.get(tok, i)
        cond = None
        if f.name in required:
            cond = F.when(v == F.lit(""), F.struct(F.lit("missing_required").alias("reason"),
                                                     F.lit(f.name).alias("field")))
        if f.spark_type in _NUMERIC:
            bad_value = F.struct(F.lit("bad_value").alias("reason"), F.lit(f.name).alias("field"))
            failed = typed_cell(v, f.spark_type).isNull()
            cond = cond.when(failed, bad_value) if cond is not None else F.when(failed, bad_value)
        if cond is not None:
            checks.append(cond)
    if not checks:
        return F.array().cast("array<struct<reason:string,field:string>>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def type_lines(
    lines: DataFrame,
    contract: Contract,
    *,
    dialect: str = "quoted",
    policy: str = "lenient",
    required: Sequence[str] = (),
    skip_header: bool = False,
    delimiter: str = ",",
    quote: str = '"',
    keep: Sequence[str] = META_COLUMNS,
) -> DataFrame:
    """Type a line table by ``contract``.

    Returns the contract's columns (in order) preceded by the ``keep`` columns
    of the line table. ``lenient`` drops empty lines, lines of the wrong shape,
    lines whose required fields are empty and (with ``skip_header``) header
    lines, and turns unparseable cells into nulls. ``strict`` fails the job on
    any line that ``lenient`` would drop or null.
    """
    if policy not in ("lenient", "strict"):
        raise ValueError(f"unknown policy {policy!r}")
    n = len(contract)
    names = contract.names
    staged = lines.select(*keep, F.col("line"), _tokens(F.col("line"), dialect, delimiter, quote).alias("_tok"))
    tok, line = F.col("_tok"), F.col("line")
    shape_ok = _shape_ok(line, tok, n, dialect)
    if policy == "strict":
        bad = ~shape_ok | (F.size(_problems(tok, contract, required)) > 0)
        location = [F.col(c).cast("string") for c in ("file_name", "line_no") if c in keep]
        message = F.concat_ws(":", F.lit(f"line breaks contract {contract.name}"), *location)
        keep_line = F.when(bad, F.raise_error(message)).otherwise(F.lit(True))
    else:
        keep_line = shape_ok
        for name in required:
            keep_line = keep_line & (F.get(tok, names.index(name)) != F.lit(""))
        if skip_header:
            header = F.array(*[F.lit(x) for x in names])
            keep_line = keep_line & ~F.coalesce(F.slice(tok, 1, n) == header, F.lit(False))
    record = F.struct(*[typed_cell(F.get(tok, i), f.spark_type).alias(f.name) for i, f in enumerate(contract.fields)])
    # Each line yields zero or one typed record through a generator rather than
    # a filter: a filter would be pushed below the tokenising projection (and
    # below any rebalancing) with the tokeniser inlined, parsing every line twice.
    records = F.filter(F.array(F.when(keep_line, record)), lambda r: r.isNotNull())
    return staged.select(*keep, F.inline(records))


def reject_lines(
    lines: DataFrame,
    contract: Contract,
    table_name: str,
    *,
    required: Sequence[str] = (),
    delimiter: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Every line of a ``quoted`` line table that breaks ``contract``.

    One row per failure: ``empty`` for an empty line, ``field_count`` for a
    line that is not well-formed or has the wrong number of fields, otherwise
    one ``bad_value`` per numeric field that does not parse, or
    ``missing_required`` for an empty required field.
    """
    n = len(contract)
    staged = lines.select("file_name", "line_no", "line",
                          csv_values(F.col("line"), delimiter, quote).alias("_tok"))
    tok, line = F.col("_tok"), F.col("line")
    row_problem = lambda reason: F.array(F.struct(F.lit(reason).alias("reason"),
                                                   F.lit(None).cast("string").alias("field")))
    problems = (
        F.when(line == F.lit(""), row_problem("empty"))
        .when(tok.isNull() | (F.size(tok) != n), row_problem("field_count"))
        .otherwise(_problems(tok, contract, required))
    )
    return (
        staged.select(F.lit(table_name).alias("table_name"), "file_name", "line_no", "line",
                      F.explode(problems).alias("p"))
        .select("table_name", "file_name", "line_no", "line",
                F.col("p.reason").alias("reason"), F.col("p.field").alias("field"))
    )


def line_verdicts(
    lines: DataFrame,
    contract: Contract,
    *,
    required: Sequence[str] = (),
    delimiter: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Per line of a ``quoted`` line table: whether lenient typing keeps it
    (``kept``) and the reasons it is rejected (``reasons``, empty when none),
    by the same rules as :func:`type_lines` and :func:`reject_lines`."""
    n = len(contract)
    names = contract.names
    staged = lines.select("file_name", "line_no", "line", csv_values(F.col("line"), delimiter, quote).alias("_tok"))
    tok, line = F.col("_tok"), F.col("line")
    kept = _shape_ok(line, tok, n, "quoted")
    for name in required:
        kept = kept & (F.get(tok, names.index(name)) != F.lit(""))
    reasons = (
        F.when(line == F.lit(""), F.array(F.lit("empty")))
        .when(tok.isNull() | (F.size(tok) != n), F.array(F.lit("field_count")))
        .otherwise(F.transform(_problems(tok, contract, required), lambda p: p["reason"]))
    )
    return staged.select("file_name", "line_no", "line", F.coalesce(kept, F.lit(False)).alias("kept"),
                         reasons.alias("reasons"))


def assert_no_bad_lines(lines: DataFrame, contract: Contract, *, dialect: str = "quoted",
                        required: Sequence[str] = (), delimiter: str = ",", quote: str = '"') -> None:
    """Validate a whole line table before anything is published.

    Runs one distributed pass; only the first offending line (if any) is
    brought back to the driver for the error message.
    """
    staged = lines.select("file_name", "line_no", "line",
                          _tokens(F.col("line"), dialect, delimiter, quote).alias("_tok"))
    tok = F.col("_tok")
    bad = ~_shape_ok(F.col("line"), tok, len(contract), dialect) | (F.size(_problems(tok, contract, required)) > 0)
    first = staged.filter(bad).select("file_name", "line_no").limit(1).collect()
    if first:
        raise BadLineError(f"line breaks contract {contract.name}: {first[0].file_name}:{first[0].line_no}")
