"""Text splitting with the semantics of the JVM's String.split on a literal separator."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def jsplit(col: Column, sep: str) -> Column:
    """String.split(sep): leading and inner empty tokens kept, trailing ones dropped.

    An empty string gives one empty token; a string made only of separators gives none.
    """
    pattern = re.escape(sep)
    stripped = F.regexp_replace(col, f"({pattern})+$", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def field(tokens: Column, n: int) -> Column:
    """1-based token access, null past the end."""
    return F.try_element_at(tokens, F.lit(n))


def chars(col: Column) -> Column:
    """Split into single characters; an empty string gives one empty string."""
    return F.when(col == "", F.array(F.lit(""))).otherwise(F.split(col, "", -1))
