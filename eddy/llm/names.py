"""Names for columns that an operator adds for a while to a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted`` after as many underscores as it takes to differ from every column of ``df``, whatever its case."""
    taken = {c.lower() for c in df.columns}
    name = f"_{wanted}"
    while name.lower() in taken:
        name = f"_{name}"
    return name
