"""Numeric parsing and rounding with the semantics of the JVM's own number routines.

Feeds were written for programs that parse with ``Double.parseDouble`` and ``Integer.parseInt`` and round with
``Math.round``; these functions reproduce those rules as Spark Column expressions.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters the JVM's String.trim removes: every code point up to and including the space.
_EDGE_BLANKS = "".join(chr(c) for c in range(0x21))

# The text grammar of a JVM floating-point literal as accepted by Double.parseDouble: decimal with optional
# exponent, or hexadecimal with a binary exponent, each with an optional type suffix; or NaN / Infinity.
FLOAT_LITERAL = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)

# Integer.parseInt: optional sign and decimal digits (range checked by the cast).
INT_LITERAL = r"^[+-]?[0-9]+$"

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808


def jtrim(col: Column) -> Column:
    """String.trim: strip control characters and spaces at both ends (Spark's trim strips spaces only)."""
    return F.btrim(col, F.lit(_EDGE_BLANKS))


def is_float_text(col: Column) -> Column:
    """True when the trimmed text is a floating-point literal; never null for a non-null input."""
    return jtrim(col).rlike(FLOAT_LITERAL)


def float_value(col: Column, kind: str = "double") -> Column:
    """Double.parseDouble (or Float.parseFloat for ``kind='float'``) of the trimmed text; null when it is not
    a floating-point literal. Spark's string cast already reads the JVM literal syntax (hex, suffixes), so the
    grammar check only rejects what the JVM would reject."""
    t = jtrim(col)
    return F.when(t.rlike(FLOAT_LITERAL), t.try_cast(kind))


def int_value(col: Column, trim: bool = True) -> Column:
    """Integer.parseInt (after trimming when asked): null unless decimal digits within the 32-bit range."""
    t = jtrim(col) if trim else col
    return F.when(t.rlike(INT_LITERAL), t.try_cast("int"))


def java_round(x: Column) -> Column:
    """Math.round on a double: nearest long, halves towards positive infinity, NaN to 0, saturating."""
    fl = F.floor(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("long"))
        .when(F.isnan(x), F.lit(0).cast("long"))
        .when(x >= F.lit(9.223372036854775807e18), F.lit(LONG_MAX).cast("long"))
        .when(x <= F.lit(-9.223372036854775808e18), F.lit(LONG_MIN).cast("long"))
        .otherwise((fl + F.when(x - fl >= 0.5, 1).otherwise(0)).cast("long"))
    )


def java_round_places(x: Column, places: int) -> Column:
    """Round to ``places`` decimals the way ``Math.round(x * 10^p) / 10^p`` does."""
    scale = float(10**places)
    return java_round(x * F.lit(scale)) / F.lit(scale)


def _shortest_text(v: float) -> str:
    """Double.toString: shortest round-trip digits, plain between 1e-3 and 1e7, else d.dddE<n>."""
    if v is None:
        return None
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0.0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(v)).as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exponent += 1
    lead = len(digits) - 1 + exponent  # decimal exponent of the first digit
    text = "".join(map(str, digits))
    prefix = "-" if sign else ""
    if 1e-3 <= abs(v) < 1e7:
        if lead >= 0:
            whole = text[: lead + 1].ljust(lead + 1, "0")
            frac = text[lead + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-lead - 1) + text
        return f"{prefix}{whole}.{frac}"
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{lead}"


@pandas_udf(StringType())
def _double_text_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _shortest_text(float(v)))


def java_double_text(x: Column) -> Column:
    """Double.toString of a double column, null for null.

    Runs as an Arrow-batched pandas UDF; Arrow hands nulls over as NaN, so nulls are masked on the JVM side.
    """
    return F.when(x.isNotNull(), _double_text_batch(x))
