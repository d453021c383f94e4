"""Secrets in texts, told apart by how many owners hold them.

Keys that documentation prints are copied by everyone, while a working credential stays with its owner. So every candidate
is hashed, and its distinct repositories and owners are counted over the whole corpus. A value held by a single owner counts
as ``live``, one that several hold as ``copied``. Assignments to names such as ``password``, access keys and long
hexadecimal numbers are found by pattern and always reported; other key-like words are only reported if they are live.
All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.matches import blanked, matches
from eddy.session import stored

ASSIGN = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+)([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: A word of letters of both cases and digits that no one would write by hand.
WORD = r"(?<![A-Za-z0-9_+=-])(?=[A-Za-z_+=-]*+[0-9])(?=[a-z0-9_+=-]*+[A-Z])(?=[A-Z0-9_+=-]*+[a-z])[A-Za-z0-9_+=-]{20,}+"
LEAST_DISTINCT_CHARS = 12
KINDS = ("assign", "access", "hex", "word")
#: Owners from which a value counts as copied.
COPIED_OWNERS = 2

_SPANS = "array<struct<start:int,rank:int,end:int,hash:string>>"


def _spans(text: Column, kind: str, pattern: str, likely: Column) -> Column:
    """Spans of one kind; hash is that of the secret value alone."""
    found = matches(text, pattern)
    value = lambda m: m["value"]
    if kind == "assign":
        value = lambda m: F.regexp_extract(m["value"], ASSIGN, 1)
        found = F.filter(found, lambda m: F.length(value(m)) >= 6)
    if kind == "word":
        found = F.filter(found, lambda m: F.size(F.array_distinct(F.split(m["value"], ""))) >= LEAST_DISTINCT_CHARS)
    shape = lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.sha2(value(m), 256).alias("hash"))
    return F.when(likely, F.transform(found, shape)).otherwise(F.array()).cast(_SPANS)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository: Column | str = "repository", owner: Column | str = "owner") -> DataFrame:
    """One row (id, spans) for each row of ``docs``.

    spans is an array<struct<kind, start, end, hash, owners, repositories, state>> ordered by place and kind (see KINDS).
    Places count code points, end exclusive; ``hash`` is the SHA-256 of the secret value. ``state`` is live or copied.
    Key-like words that overlap another span are left out. A null or empty text has no spans. A null owner or repository
    counts as one of its own. Repeated rows have equal spans and do not add to the counts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long = text.rlike("[A-Za-z0-9_+=-]{20}")
    known = F.concat(
        _spans(text, "assign", ASSIGN, text.rlike("[:=]")),
        _spans(text, "access", ACCESS, text.contains("AKIA")),
        _spans(text, "hex", HEX, long),
    )
    name = lambda c: F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("id"), name(repository).alias("repository"), name(owner).alias("owner"), text.alias("text"), known.alias("known")
    )
    words = _spans(blanked(F.col("text"), F.col("known")), "word", WORD, F.col("text").rlike("[A-Za-z0-9_+=-]{20}"))
    found = found.select(F.monotonically_increasing_id().alias("row"), "id", "repository", "owner", F.concat("known", words).alias("spans"))
    found = stored(found, "secret-candidates")

    each = found.select("row", "repository", "owner", F.explode("spans").alias("s"))
    met = each.join(_holders(each), F.col("s.hash") == F.col("held"))
    state = F.when(F.col("owners") < COPIED_OWNERS, "live").otherwise("copied")
    met = met.withColumn("state", state).filter((F.col("s.rank") < KINDS.index("word")) | (F.col("state") == "live"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("s.rank") + 1)
    span = F.struct(F.col("s.start"), F.col("s.rank"), kind.alias("kind"), F.col("s.end"), F.col("s.hash"), "owners", "repositories", "state")
    rows = met.groupBy(F.col("row").alias("of")).agg(F.sort_array(F.collect_list(span)).alias("all"))
    spans = F.transform("all", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "hash", "owners", "repositories", "state")]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,hash:string,owners:bigint,repositories:bigint,state:string>>")
    return found.select("row", "id").join(rows, F.col("row") == F.col("of"), "left").select("id", F.coalesce(spans, none).alias("spans"))


def _holders(each: DataFrame) -> DataFrame:
    """For each hash, how many owners and repositories hold it. Repeats within one are merged before anything is moved."""
    places = each.groupBy(F.col("s.hash").alias("held"), "owner", "repository").agg(F.lit(1).alias("one"))
    return places.groupBy("held", "owner").agg(F.count("one").alias("n")).groupBy("held").agg(F.count("n").alias("owners"), F.sum("n").alias("repositories"))
