"""Ranked search for words over whole texts, term at a time with a limit on accumulators.

A text's score for a query grows with how often it holds the query's terms and how rare these are, and falls with its length.
Each task scores a portion of the texts from posting lists. It takes a query's terms from the rarest on, and each text met gets
an accumulator. Once the terms that remain could not lift a new text to the k-th best partial score, no more accumulators are
made, and the texts that have one are scored to the end. So results are exact. The best k of all tasks are merged in Spark.

All scores are whole numbers, so they don't depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.chunks import bound_batches, portions
from eddy.session import stored

#: ASCII signs and blanks, which part terms; all other characters are in terms.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Queries whose terms are sent to the tasks together, and postings that a task indexes together.
QUERY_ROWS, INDEX_POSTINGS = 10_000, 2_000_000
#: Thousandths that a term's repetition and, per hundred, a text's relative length count for.
REPEATED, LENGTH_PERCENT = 8, 90


def terms_of(text: Column) -> Column:
    """The terms of a text, with A to Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, BREAKS), "")


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The k texts with the highest scores above 0 for each query: (query_id, rank, id, score); equal scores rank by id.

    A term counts once per query. Texts without terms and queries without matches give no rows, nor do rows without an id.
    Repeated rows of ``docs`` count and rank each; of queries that share an id, one is asked. Extra columns don't matter.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    asked = queries.select(F.col(query_id_col).cast("long").alias("query_id"), F.array_distinct(terms_of(F.col(query_text_col))).alias("terms"))
    asked = stored(asked.filter("query_id is not null").dropDuplicates(["query_id"]), "ranking-queries")
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    found = None
    for block in range(blocks):
        part = _best_in_tasks(docs, asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow(), k)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _best_in_tasks(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    terms = asked.column("terms").combine_chunks()
    words = pc.unique(terms.flatten())
    counted = stored(docs.mapInArrow(_count_terms(words), "id long, n long, terms array<int>, times array<int>"), "ranking-postings")
    size = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    df = np.zeros(len(words), np.int64)
    df[held.column("term").to_numpy()] = held.column("n").to_numpy()
    weights = np.floor(1000 * np.log((2 * size["docs"] + 2) / (2 * df + 1))).astype(np.int64)
    ends = np.cumsum(terms.value_lengths().to_numpy())
    wanted = np.split(pc.index_in(terms.flatten(), words).to_numpy(), ends[:-1]) if len(ends) else []
    # the rarest first
    wanted = [w[np.lexsort((w, df[w]))] for w in wanted]
    search = _search(asked.column("query_id").to_numpy(), wanted, weights, size["docs"], size["terms"], k)
    return counted.mapInArrow(search, "query_id long, id long, score long")


def _count_terms(words: pa.Array):
    """For each text its number of terms, and which of ``words`` it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(batch.column("text")):
                parts = pc.split_pattern_regex(pc.ascii_lower(texts), BREAKS)
                flat, doc = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
                n = np.bincount(doc[pc.not_equal(flat, "").to_numpy(zero_copy_only=False)], minlength=len(texts))
                known = pc.index_in(flat, words.cast(flat.type))
                mine = known.is_valid().to_numpy(zero_copy_only=False)
                pairs, times = np.unique(doc[mine].astype(np.int64) * len(words) + known.drop_null().to_numpy(), return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * max(1, len(words))).astype(np.int32)
                held = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (pairs % max(1, len(words)), times)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(texts)), pa.array(n, pa.int64()), *held], ["id", "n", "terms", "times"])
                at += len(texts)

    return count


@dataclass
class Postings:
    """Texts by term: rows ``row[first[t]:first[t + 1]]`` hold term t, which adds ``part`` times its weight to their scores."""

    ids: np.ndarray
    row: np.ndarray
    part: np.ndarray
    first: np.ndarray

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all texts that may be among the best k, given scores ``known`` from elsewhere."""
        terms = terms[self.first[terms] < self.first[terms + 1]]
        lists = [slice(self.first[t], self.first[t + 1]) for t in terms]
        most = np.array([self.part[at].max() for at in lists], np.int64) * weights[terms]
        remaining = np.append(np.cumsum(most[::-1])[::-1], 0)
        score, met, creating = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), bool), True
        for i, at in enumerate(lists):
            rows, gain = self.row[at], self.part[at] * weights[terms[i]]
            if creating:
                met[rows] = True
            else:
                kept = met[rows]
                rows, gain = rows[kept], gain[kept]
            score[rows] += gain
            if creating:
                partial = np.concatenate([score[met], known])
                creating = len(partial) < k or remaining[i + 1] >= np.partition(partial, -k)[-k]
        rows = np.flatnonzero(met & (score > 0))
        return score[rows], self.ids[rows]


def _search(queries: np.ndarray, wanted: list[np.ndarray], weights: np.ndarray, docs: int, terms: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for part in _portions(batches):
            postings = _index(part, len(weights), docs, terms)
            for q, asked in enumerate(wanted):
                score, ids = (np.concatenate(x) for x in zip(best[q], postings.best(asked, weights, k, best[q][0]), strict=True))
                top = np.lexsort((ids, -score))[:k]
                best[q] = score[top], ids[top]
        for q, (score, ids) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_pydict({"query_id": np.full(len(ids), queries[q]), "id": ids, "score": score})

    return search


def _index(part: pa.Table, words: int, docs: int, terms: int) -> Postings:
    held, times, n = part.column("terms").combine_chunks(), part.column("times").combine_chunks().flatten().to_numpy().astype(np.int64), part.column("n").to_numpy()
    term = held.flatten().to_numpy()
    order = np.argsort(term, kind="stable")
    row = pc.list_parent_indices(held).to_numpy()[order]
    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * docs // max(1, terms)
    times = times[order]
    gain = 1_000_000_000 * times // (1000 * times + REPEATED * length[row])
    return Postings(part.column("id").to_numpy(), row, gain, np.searchsorted(term[order], np.arange(words + 1)))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= INDEX_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
