"""Word and character operators over prose lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import chars, jsplit
from eddy.operators.running import running_count
from eddy.operators.scan import id_bucket


def split_words(lines: DataFrame, id_col: str = "line_id", value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token of each line split on single spaces, with its 0-based position."""
    keep = keep or []
    return lines.select(id_col, *keep, F.posexplode(jsplit(F.col(value), " ")).alias("position", "word"))


def token_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per lower-cased token (map-side partial counts absorb hot tokens)."""
    return words.groupBy(F.lower(F.col(word)).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def char_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences per lower-cased character; an empty line contributes one empty string."""
    return lines.select(F.explode(chars(F.lower(F.col(value)))).alias("char")).groupBy("char").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(words: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Per exact token, the number of its occurrences so far in (line, position) order."""
    return running_count(words, ["word"], [id_col, "position"], id_bucket(id_col), "running_count")


def word_pairs(words: DataFrame, id_col: str = "line_id", size: int = 2) -> DataFrame:
    """Count windows of ``size`` occurrences per token: one row at every ``size``-th occurrence."""
    counted = running_word_count(words, id_col)
    full = counted.filter(F.col("running_count") % size == 0)
    return full.select(
        "word",
        (F.col("running_count") / size).cast("long").alias("pair_no"),
        id_col,
        "position",
        F.lit(size).cast("long").alias("n"),
        F.concat(F.col("word"), F.lit(":"), F.lit(str(size))).alias("value"),
    )
