"""Ingest of delimited text lines into typed records, with a quarantine for malformed lines.

Each parser keeps the line's id columns and adds typed fields plus an ``error`` column that is null for a good
record and names the first failed check otherwise. :func:`records` and :func:`quarantine` split the two, so one
scan feeds both the record table and the quarantine sink.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.numbers import FLOAT_LITERAL, int_value, jtrim
from eddy.functions.text import field, jsplit

TOKENS = "__tokens"


@dataclass(frozen=True)
class Field:
    """A field taken from 1-based position ``pos``: kind is str, int, long, double, float, decimal or date.

    ``decimal`` gives a double from digits with an optional point and exponent; ``double`` also takes the JVM's other
    forms, such as NaN and hexadecimal numbers.
    """

    name: str
    pos: int
    kind: str = "str"
    trim: bool = False


def _typed(t: Column, kind: str) -> Column:
    """Typed value of an (already trimmed) token, null when it does not convert."""
    if kind == "str":
        return t
    if kind == "int":
        return int_value(t, trim=False)
    if kind == "long":
        return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))
    if kind in ("double", "float"):
        return F.when(t.rlike(FLOAT_LITERAL), t.try_cast(kind))
    if kind == "decimal":
        return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))
    if kind == "date":
        return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(t, "yyyy-MM-dd").isNotNull(), t)
    raise ValueError(f"unknown field kind {kind!r}")


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: list[Field],
    min_fields: int,
    max_fields: int | None = None,
    value: str = "value",
    keep: list[str] | None = None,
    count_empty: bool = False,
) -> DataFrame:
    """Split ``value`` on the literal ``sep`` and type the chosen fields.

    Empty tokens at a line's end are dropped, unless ``count_empty``.

    A line is a record when its token count lies in ``[min_fields, max_fields]`` and every field converts.
    Output: the ``keep`` columns (default all input columns), the fields, and ``error``. Each stage is its own
    projection, so every token is split, trimmed and converted exactly once.
    """
    keep = list(lines.columns) if keep is None else keep
    split = F.split(F.col(value), re.escape(sep), -1) if count_empty else jsplit(F.col(value), sep)
    tokens = lines.select(*keep, split.alias(TOKENS))
    raw = tokens.select(
        *keep, F.size(TOKENS).alias("__n"),
        *[(jtrim(field(F.col(TOKENS), f.pos)) if f.trim else field(F.col(TOKENS), f.pos)).alias(f"__r_{f.name}") for f in fields],
    )
    typed = raw.select(*keep, "__n", *[F.col(f"__r_{f.name}") for f in fields],
                       *[_typed(F.col(f"__r_{f.name}"), f.kind).alias(f.name) for f in fields])
    n = F.col("__n")
    arity_ok = n >= min_fields
    if max_fields is not None:
        arity_ok = arity_ok & (n <= max_fields)
    error = F.when(~arity_ok, F.lit("field_count"))
    for f in fields:
        error = error.when(F.col(f.name).isNull(), F.lit(f.name))
    row = F.struct(*[F.col(c) for c in keep], *[F.when(arity_ok, F.col(f.name)).alias(f.name) for f in fields],
                   error.alias("error"))
    # Emitting the row through a one-element inline keeps later filters on ``error`` above this point, so
    # the optimizer cannot push them down and re-evaluate every split and conversion inside the filter.
    return typed.select(F.inline(F.array(row)))


def records(parsed: DataFrame) -> DataFrame:
    """Good records only."""
    return parsed.filter(F.col("error").isNull()).drop("error")


def quarantine(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Malformed lines with their ids and the reason."""
    return parsed.filter(F.col("error").isNotNull()).select(*keep, F.col("error").alias("reason"))


def drop_header(lines: DataFrame, header: str, value: str = "value", mode: str = "equals") -> DataFrame:
    """Drop header lines wherever they occur.

    ``equals``: exact header lines and empty lines. ``contains``: any line holding the header text.
    ``trimmed``: lines that are empty or equal the header once trimmed. ``first_field``: lines whose first
    comma-separated field contains the header.
    """
    v = F.col(value)
    if mode == "equals":
        return lines.filter((v != "") & (v != header))
    if mode == "contains":
        return lines.filter(~v.contains(header))
    if mode == "trimmed":
        t = jtrim(v)
        return lines.filter((t != "") & (t != header))
    if mode == "first_field":
        return lines.filter((v != "") & ~F.split(v, ",", 2).getItem(0).contains(header))
    raise ValueError(f"unknown header mode {mode!r}")
