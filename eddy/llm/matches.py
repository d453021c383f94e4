"""Places of pattern matches in texts, by built-in Spark functions and in time that grows with the text.

Positions count code points. The work is written as SQL lambdas, as it nests deeply. Arrays are folded in blocks: adding to an
array copies it, so a single fold over many thousand matches would take time with their square.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK, _PIECE = 200, 4096


def _apply(value: Column, use: str) -> Column:
    """The SQL lambda ``use`` of ``value``, which is worked out once however often the lambda names it."""
    return F.call_function("transform", F.array(value), F.expr(use))[0]


def _let(name: str, value: str, use: str) -> str:
    """SQL that works out ``value`` once and uses it by name."""
    return f"transform(array({value}), {name} -> {use})[0]"


def _before_each(numbers: str, merge: str) -> str:
    """SQL for all numbers before each place of an array of ints, merged, and for all of them; 0 where there are none.

    ``merge`` is SQL for merging ``{0}`` and ``{1}``.
    """
    fold = lambda part, start: f"aggregate({part}, array({start}), (done, x) -> concat(done, array({merge.format('element_at(done, -1)', 'x')})))"
    blocks = f"transform(sequence(1, greatest(size(numbers), 1), {_BLOCK}), at -> slice(numbers, at, {_BLOCK}))"
    whole = f"transform(blocks, b -> aggregate(b, 0, (done, x) -> {merge.format('done', 'x')}))"
    inner = f"flatten(transform(blocks, (b, i) -> slice({fold('b', 'firsts[i]')}, 1, size(b))))"
    return _let("numbers", numbers, _let("blocks", blocks, _let("firsts", fold(whole, 0), f"concat({inner}, slice(firsts, -1, 1))")))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as array<struct<start, end, value, gap>>; gap is the text since the match before.

    Patterns must not match empty text. ``text`` must not be null.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # what follows the last match comes last, without a value
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("value"))
    place = "struct(starts[i] + length(x.gap) AS `start`, starts[i + 1] AS `end`, x.value AS value, x.gap AS gap)"
    starts = _before_each("transform(parts, x -> length(x.gap) + coalesce(length(x.value), 0))", "{0} + {1}")
    return _apply(pairs, f"parts -> {_let('starts', starts, f'transform(slice(parts, 1, size(parts) - 1), (x, i) -> {place})')}")


def replaced(text: Column, spans: Column, by: str) -> Column:
    """``text`` with each span replaced by ``by``: SQL in which ``s`` is the span and ``reach`` is how far those before it go.

    ``spans`` are structs with start and end, in order of start; they may overlap.
    """
    # in pieces, as a substring of the whole would be looked for from the text's start each time
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    between = lambda start, end: (
        f"substring(array_join(slice(t.cut, cast({start} div {_PIECE} as int) + 1, cast({end} div {_PIECE} - {start} div {_PIECE} as int) + 1), ''), "
        f"{start} % {_PIECE} + 1, {end} - {start})"
    )
    new = _let("reach", "ends[i]", f"concat(if(s.`start` > reach, {between('reach', 's.`start`')}, ''), {by})")
    rest = _let("reach", "element_at(ends, -1)", between("reach", "t.long"))
    ends = _before_each("transform(t.spans, s -> s.`end`)", "greatest({0}, {1})")
    whole = F.struct(cut.alias("cut"), spans.alias("spans"), F.length(text).alias("long"))
    return _apply(whole, f"t -> {_let('ends', ends, f'concat(array_join(transform(t.spans, (s, i) -> {new}), {chr(39) * 2}), {rest})')}")


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with a NUL for each code point inside ``spans``, which may overlap and have any order."""
    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    fill = "repeat(char(0), greatest(s.`end` - greatest(s.`start`, reach), 0))"
    return F.when(F.size(spans) == 0, text).otherwise(replaced(text, places, fill))
