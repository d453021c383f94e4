"""Personal data in texts: fixed patterns as seeds, and identifiers found by the words that introduce them.

Emails, IP addresses, card numbers and phone numbers are matched by pattern. The two words before each match are a lexical
pattern, or the one word that follows a line start or punctuation, as in "Tel: ". Patterns and the identifiers that they introduce form a graph, scored in turns: a pattern is as sure as the mean
of its distinct identifiers, an identifier as sure as its best pattern, and seeds are certain. Patterns that end up above
a threshold, with seeds of their own, also mark the identifiers that no fixed pattern knows. All steps are built-in Spark
functions.

Regular expressions only start where a match can start and do not backtrack, so their time is in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.matches import blanked, matches, replaced
from eddy.llm.names import free_name
from eddy.session import stored

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BRACKET, _GROUP = r"\([0-9]++\)(?=[ .-]?[0-9])", r"[0-9]++(?:-[0-9]++)*+(?![A-Za-z_])"
#: A word with a digit in it and all groups of digits joined to it, which may be an identifier.
WORD = rf"(?:{_BRACKET}|(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+)(?:[ .]?{_BRACKET}|(?<=\))[ .-]?{_GROUP}|[ .]{_GROUP})*+"
#: Words of one line that introduce what follows.
BEFORE = r"(\p{L}+\h+\p{L}+|(?<=[\r\n\p{P}\p{S}&&[^'’]]\h{0,9})\p{L}+)\s*[:=#]?\s*[\"'(]?$"
KINDS = ("email", "ip", "card", "phone", "context")

ROUNDS, LEAST_SEEDS, LEAST_SCORE = 3, 3, 0.5

_SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def _matches(text: Column, kind: str, pattern: str, hint: Column, valid: Callable[[Column, Column], Column]) -> Column:
    """Matches with their place in code points and the words before them, if ``valid`` of value and words."""

    def span(m: Column, i: Column) -> Column:
        # a text starts like a line
        gap = F.concat(F.when(i == 0, "\n").otherwise(""), m["gap"])
        before = F.lower(F.regexp_extract(F.substring(gap, -60, 60), BEFORE, 1))
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), before.alias("before"))

    spans = F.filter(F.transform(matches(text, pattern), span), lambda s: valid(s["value"], s["before"]))
    return F.when(hint, spans).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def known_spans(text: Column) -> Column:
    """Emails, IP addresses, cards and phone numbers of a text, by kind and then place."""
    some = text.rlike("[0-9]")
    small = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
    digits = lambda v: F.length(_digits(v))
    return F.concat(
        _matches(text, "email", EMAIL, text.contains("@"), lambda v, _: F.lit(True)),
        _matches(text, "ip", IP, some, lambda v, _: v.rlike(small)),
        _matches(text, "card", CARD, some, lambda v, _: digits(v).between(16, 19) & F.call_function("luhn_check", _digits(v))),
        _matches(text, "phone", PHONE, text.contains("+"), lambda v, _: digits(v).between(8, 15)),
    )


def _row(id_col: str, text_col: str) -> list[Column]:
    """What tells a row's spans apart: its id and a hash of its text."""
    return [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row")]


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, row, spans) for each row of ``docs``; row is a hash of the text.

    spans is an array<struct<kind, start, end, value, before>> ordered by kind (see KINDS) and place; start and end count
    code points, end exclusive. Those of kind ``context`` come from learned patterns. A null or empty text has none.
    Repeated rows have equal spans and do not add to what is learned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    likely = lambda value, before: (F.length(value) >= 5) & (F.length(_digits(value)) >= 3) & (before != "")
    found = docs.select(*_row(id_col, text_col), text.alias("text"), known_spans(text).alias("known"))
    words = _matches(blanked(F.col("text"), F.col("known")), "context", WORD, F.col("text").rlike("[0-9]"), likely)
    found = stored(found.select("id", "row", "known", words.alias("words")), "private-spans")

    marked = found.select("id", "row", F.explode("words").alias("w")).join(_sure_patterns(found), F.col("w.before") == F.col("pattern"))
    more = marked.groupBy(F.col("id").alias("of"), F.col("row").alias("of_row")).agg(F.sort_array(F.collect_set("w")).alias("more"))
    met = found.join(more, (F.col("row") == F.col("of_row")) & F.col("id").eqNullSafe(F.col("of")), "left")
    return met.select("id", "row", F.concat("known", F.coalesce("more", F.array().cast(_SPANS))).alias("spans"))


def redacted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each stretch of personal data in the text replaced by its kind, as in ``[email]``.

    Spans that overlap are replaced together, by the kind of the first. All rows and columns are kept.
    """
    spans = private_spans(docs, id_col, text_col).filter(F.size("spans") > 0).dropDuplicates(["id", "row"])
    cut = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    of = {c: free_name(docs, c) for c in ("id", "row", "spans")}
    spans = spans.select(F.col("id").alias(of["id"]), F.col("row").alias(of["row"]), F.array_sort(cut).alias(of["spans"]))

    text = replaced(F.col(text_col), F.col(of["spans"]), "if(s.`start` >= reach, concat('[', s.kind, ']'), '')")
    met = docs.join(spans, (F.xxhash64(text_col) == F.col(of["row"])) & F.col(id_col).eqNullSafe(F.col(of["id"])), "left")
    return met.withColumn(text_col, F.when(F.col(of["spans"]).isNull(), F.col(text_col)).otherwise(text)).select(docs.columns)


def _sure_patterns(found: DataFrame) -> DataFrame:
    """Patterns that introduce personal data: one column ``pattern``."""
    edges = found.select(F.explode(F.concat("known", "words")).alias("s")).filter("s.before != ''")
    edges = edges.groupBy(F.col("s.before").alias("pattern"), F.col("s.value").alias("value")).agg(F.max(F.col("s.kind") != "context").alias("seed"))
    # only patterns with enough seeds can pass, and only their identifiers can be scored
    seeded = edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds")).filter(F.col("seeds") >= LEAST_SEEDS)
    edges = stored(edges.join(seeded, "pattern").select("pattern", "value", "seed"), "private-patterns")
    scored = edges.withColumn("sure", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("sure").alias("score"))
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("score"))).alias("sure"))
        scored = edges.join(values, "value")
    return scored.groupBy("pattern").agg(F.avg("sure").alias("score")).filter(F.col("score") >= LEAST_SCORE).select("pattern")
