"""How the filters of a corpus interact: what each removes in every order, and what only it catches.

For each part of the corpus and each filter there is a posting list: the sorted ids of the documents that fail it. Any question
about an order of filters comes down to the size of a union of such lists. Documents are sorted by part and id and cut into
ranges, so that a part with a third of all rows spreads over many tasks. Within a range, unions are merges in which the ids of
the shorter lists leap to their places in the longest. Sizes of all ranges are summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_SALTS = 64


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text that is not null; true where it fails.

    Fewer than 50 words, under 65 % distinct words, over 5 % capital letters, or a sign that prose does without.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]++"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    few = F.struct(F.size(words).alias("all"), F.size(F.array_distinct(words)).alias("distinct"))
    return {
        "short": few["all"] < 50,
        "repetitive": 100 * few["distinct"] < 65 * few["all"],
        "capitals": 100 * capitals.cast("long") > 5 * F.length(text),
        "signs": text.rlike("[#$%&*|]"),
    }


def repeated(rows: DataFrame, id_col: str, digest_col: str, name: str = "repeated") -> DataFrame:
    """``rows`` with whether a row with a smaller id has the same digest.

    Rows of one digest are dealt over many groups by id, so thousands of copies don't meet in one task.
    """
    salted = rows.withColumn(f"{name}_salt", F.pmod(F.xxhash64(id_col), F.lit(_SALTS)))
    groups = salted.groupBy(digest_col, f"{name}_salt").agg(F.min(id_col).alias("least"))
    first = groups.groupBy(digest_col).agg(F.min("least").alias(f"{name}_first"), F.collect_set(f"{name}_salt").alias("salts"))
    first = first.select(digest_col, f"{name}_first", F.explode("salts").alias(f"{name}_salt"))
    met = salted.join(first, [digest_col, f"{name}_salt"])
    return met.withColumn(name, F.col(id_col) > F.col(f"{name}_first")).drop(f"{name}_salt", f"{name}_first")


def filter_interactions(rows: DataFrame, filters: dict[str, str], id_col: str = "doc_id", part_col: str = "part", good_col: str = "good", toxic_col: str = "toxic") -> DataFrame:
    """One row for each part, order of all filters, and step of that order.

    ``filters`` gives a letter and a boolean column, true for failing rows, for each of at most six filters. Counts are:
    kept (after the step), removed (by it), redundant (failing it, but removed earlier), unique_fails (failing no other),
    good_lost and toxic_lost (removed by it and marked so), and shapley (removed by its filter, summed over all orders).

    Null flags are false, and a null part is the empty one. Rows that share an id are one document, which fails what any of
    them fails and lies in the first of their parts. Rows without an id are left out, as lists can't hold them.
    """
    if not 1 <= len(filters) <= 6:
        raise ValueError("1 to 6 filters, as all their orders are listed")
    bits = [*filters.values(), good_col, toxic_col]
    flags = sum((F.coalesce(F.col(c).cast("boolean"), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(bits)), F.lit(0))
    rows = rows.select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(id_col).cast("long").alias("id"), flags.alias("flags"))
    rows = rows.filter("id is not null").groupBy("id").agg(F.min("part").alias("part"), F.bit_or("flags").alias("flags"))
    ranges = rows.select("part", "id", "flags").repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    sizes = ranges.mapInArrow(_range_sizes(len(filters)), "part string, filters int, docs long, fails long, good long, toxic long")
    sizes = sizes.groupBy("part", "filters").agg(*(F.sum(c).alias(c) for c in ("docs", "fails", "good", "toxic")))
    parts = sizes.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("filters", "docs", "fails", "good", "toxic"))).alias("sizes"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)
    return parts.mapInArrow(_orders("".join(filters)), schema)


def union(longest: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sorted union of two sorted lists of distinct ids."""
    if len(longest) < len(other):
        longest, other = other, longest
    return np.insert(longest, *_missing(longest, other))


def _missing(ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``others`` that are not in ``ids``, after their places there."""
    at = np.searchsorted(ids, others)
    new = np.append(ids, others[-1:] + 1)[at] != others if len(others) else np.zeros(0, bool)
    return at[new], others[new]


def _range_sizes(count: int):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, flags = (batch.column(c).to_numpy() for c in ("id", "flags"))
            runs = batch.column("part").dictionary_encode()
            parts = runs.indices.to_numpy()
            out = []
            # rows are sorted, so each part is one range of ids
            for low, high in zip(*_bounds(parts), strict=True):
                lists = [ids[low:high][flags[low:high] >> i & 1 == 1] for i in range(count + 2)]
                for chosen, n in enumerate(_union_sizes(lists[:count], lists[count:])):
                    out.append((runs.dictionary[int(parts[low])].as_py(), chosen, 0 if chosen else high - low, *n))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            types = [pa.string(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "filters", "docs", "fails", "good", "toxic"])

    return sizes


def _bounds(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of runs of equal values."""
    cuts = (np.flatnonzero(np.diff(values)) + 1).tolist()
    return ([0, *cuts], [*cuts, len(values)]) if len(values) else ([], [])


def _union_sizes(failing: Sequence[np.ndarray], marked: Sequence[np.ndarray]) -> list[tuple[int, ...]]:
    """For each set of filters, given by its bits: how many ids fail any of them, and how many of these are in each marked list."""
    unions = [np.zeros(0, np.int64)]
    for ids in failing:
        unions += [union(u, ids) for u in unions]
    return [(len(u), *(len(m) - len(_missing(u, m)[0]) for m in marked)) for u in unions]


@cache
def _steps(letters: str) -> list[tuple[str, int, int, int, int]]:
    """(order, step, its filter, filters before it as bits, and with it) for all orders."""
    out = []
    for order in permutations(range(len(letters))):
        before = 0
        for step, i in enumerate(order, 1):
            out.append(("".join(letters[j] for j in order), step, i, before, before | 1 << i))
            before |= 1 << i
    return out


def _orders(letters: str):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, every = _steps(letters), (1 << len(letters)) - 1
        names, step, which, before, after = (np.array(c) for c in zip(*steps, strict=True))
        for batch in batches:
            for part, sizes in zip(batch.column("part").to_pylist(), batch.column("sizes").to_pylist(), strict=True):
                fails, good, toxic = (np.array([s[c] for s in sizes]) for c in ("fails", "good", "toxic"))
                removed = fails[after] - fails[before]
                counts = {
                    "kept": sizes[0]["docs"] - fails[after],
                    "removed": removed,
                    "redundant": fails[1 << which] - removed,
                    "unique_fails": fails[every] - fails[every ^ (1 << which)],
                    "good_lost": good[after] - good[before],
                    "toxic_lost": toxic[after] - toxic[before],
                    "shapley": np.bincount(which, removed)[which].astype(np.int64),
                }
                yield pa.RecordBatch.from_pydict({"part": [part] * len(step), "filter_order": names, "step": step.astype(np.int32), **counts})

    return listed
