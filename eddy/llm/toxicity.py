"""Toxicity of texts by class-conditional Kneser-Ney models over the characters of words.

How many texts contain a word is counted over the whole corpus, and per class over a sample of labelled texts. From that,
each class gets a model of the next character after up to four others. Its counts lose a fixed discount; what that frees,
and a fixed weight besides, goes to a backoff distribution that both classes share and that comes from the counts of the
whole corpus, itself smoothed by the number of contexts that a shorter string completes. So expressions that the labels
say little about weigh the same in both classes and cancel out.

A word's toxicity is the difference of its two log-likelihoods. A text's is the mean over its most telling words: insults
are few, and over all words a long text would hide them. A logistic curve turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.chunks import bound_batches, release_unused
from eddy.session import stored

#: Labelled texts that the classes are learned from, drawn by a hash of their ids.
LABELLED_ROWS = 20_000
#: Characters of a string with its context, what class counts lose, the shared distribution's weight, and its discount.
ORDER, DISCOUNT, SHARED, BACKOFF = 5, 2.5, 20.0, 0.75
TELLING_WORDS = 3
_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 500, 30_000
#: Letters up to which words are weighed together.
_SHORT = 40


def words_of(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")


class WordWeights:
    """What the strings of a word weigh together, each being a character with up to four before it; unknown ones weigh nothing."""

    def __init__(self, weights: dict[str, float]) -> None:
        self._weights = weights
        self._strings = pa.array(list(weights), pa.string())
        self._each = np.array([*weights.values(), 0.0])

    def of(self, words: pa.Array) -> np.ndarray:
        parts = [self._of_some(words.slice(at, _WORDS_AT_ONCE)) for at in range(0, len(words), _WORDS_AT_ONCE)]
        return np.concatenate([np.zeros(0), *parts])

    def _of_some(self, words: pa.Array) -> np.ndarray:
        marked = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        letters = pc.utf8_length(words).to_numpy()
        short = np.where(letters <= _SHORT, letters, 0)
        # strings that end at the same place are cut from all words that are long enough
        ends = range(2, short.max() + 3)
        rows = [np.flatnonzero(short + 2 >= end) for end in ends]
        strings = [pc.utf8_slice_codeunits(marked.take(pa.array(r)), max(0, end - ORDER), end) for r, end in zip(rows, ends, strict=True)]
        found = pc.index_in(pa.concat_arrays(strings), value_set=self._strings).fill_null(len(self._strings)).to_numpy()
        sums = np.bincount(np.concatenate(rows), self._each[found], len(words))
        for row in np.flatnonzero(letters > _SHORT):
            sums[row] = self._of_one(marked[int(row)].as_py())
        return sums

    def _of_one(self, marked: str) -> float:
        return sum(self._weights.get(marked[max(0, end - ORDER) : end], 0.0) for end in range(2, len(marked) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood differences of character strings, and the curve from a text's mean difference to a probability."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, text: Column | str) -> Column:
        """The mean log-likelihood difference of a text's most telling words; 0 for a text without words."""
        weights = WordWeights(self.weights)

        @F.arrow_udf("double")
        def differ(texts: pa.Array) -> pa.Array:
            most = []
            for at in range(0, len(texts), _TEXTS_AT_ONCE):
                part = texts.slice(at, _TEXTS_AT_ONCE)
                words = part.flatten().dictionary_encode()
                each = weights.of(words.dictionary)[words.indices.to_numpy()]
                ends = np.cumsum(part.value_lengths().to_numpy())
                most += [np.sort(x)[-TELLING_WORDS:].sum() / TELLING_WORDS for x in np.split(each, ends[:-1])]
            release_unused()
            return pa.array(most, pa.float64())

        return differ(words_of(F.col(text) if isinstance(text, str) else text))

    def score(self, text: Column | str) -> Column:
        """The probability that a text is toxic."""
        return 1 / (1 + F.exp(-(self.difference(text) * self.slope + self.offset)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the texts of ``docs`` and the labels (1 toxic, 0 not) of some.

    Labels that are null or name no text are left out. With more than LABELLED_ROWS labels a sample of that size is used;
    counts over the corpus take in every text. With labels of one class or none, all texts get that class's share.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().dropDuplicates(["id"])
    sample = F.broadcast(stored(known.orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS), "toxicity-labels"))
    grams = _differences(_word_counts(texts, sample)).toArrow()
    model = ToxicityModel(dict(zip(grams.column("gram").to_pylist(), grams.column("weight").to_pylist(), strict=True)))
    bins = texts.join(sample, "id").groupBy(F.round(model.difference("text"), 1).alias("x")).agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    return ToxicityModel(model.weights, *_curve(bins.toArrow()))


def _word_counts(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """For each word, the number of texts with it: all, toxic and ordinary ones."""
    words = texts.join(sample, "id", "left").select("toxic", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    return words.filter("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o"))


def _differences(words: DataFrame) -> DataFrame:
    """(gram, weight): how much likelier a string's last character is in toxic words, given the others, as a logarithm."""
    marked = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    parts = F.transform(F.sequence(F.lit(2), F.length(marked)), lambda i: F.substring(marked, F.greatest(i - ORDER + 1, F.lit(1)), F.least(i, F.lit(ORDER))))
    grams = words.select("n", "t", "o", F.explode(parts).alias("gram")).groupBy("gram").agg(*(F.sum(c).alias(c) for c in "nto"))
    before = lambda c: F.substring(c, F.lit(1), F.length(c) - 1)
    kept = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
    grams = stored(grams.select("*", before("gram").alias("given"), F.expr("substring(gram, 2)").alias("short"), kept("t").alias("kt"), kept("o").alias("ko")), "toxicity-strings")

    given = grams.groupBy("given").agg(
        F.sum("n").alias("all"), F.sum(F.col("t") + F.col("o")).alias("labelled"), F.sum("kt").alias("all_kt"), F.sum("ko").alias("all_ko"), F.count(F.lit(1)).alias("kinds")
    )
    shorter = grams.groupBy("short").agg(F.count(F.lit(1)).alias("contexts"))
    completed = shorter.groupBy(before("short").alias("short_given")).agg(F.sum("contexts").alias("all_contexts"))
    used = grams.filter("kt > 0 or ko > 0").join(given, "given").join(shorter, "short").withColumn("short_given", before("short")).join(completed, "short_given")

    lower = F.col("contexts") / F.col("all_contexts")
    shared = (F.greatest(F.col("n") - BACKOFF, F.lit(0.0)) + BACKOFF * F.col("kinds") * lower) / F.col("all")
    weight = (F.col("labelled") - F.col("all_kt") - F.col("all_ko") + SHARED) / (F.col("labelled") + SHARED)
    within = lambda c: F.when(F.col(f"all_{c}") > 0, F.col(c) / F.col(f"all_{c}")).otherwise(shared)
    chance = lambda c: (1 - weight) * within(c) + weight * shared
    return used.select("gram", F.ln(chance("kt") / chance("ko")).alias("weight"))


def _curve(bins: pa.Table) -> tuple[float, float]:
    """Slope and offset of a logistic curve through shares of toxic texts, with a small penalty on the slope."""
    x, toxic, n = (np.array(bins.column(c), np.float64) for c in ("x", "toxic", "n"))
    if not 0 < toxic.sum() < n.sum():
        share = (toxic.sum() + 0.5) / (n.sum() + 1) if len(n) and n.sum() else 0.0
        return 0.0, float(np.log(share / (1 - share))) if share else -10.0
    inputs, at = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    penalty = np.diag([0.1, 1e-6])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        slope = inputs.T @ (toxic - n * p) - penalty @ at
        step = np.linalg.solve((inputs * (n * p * (1 - p))[:, None]).T @ inputs + penalty, slope)
        at = at + step * min(1, 2 / max(1e-9, np.abs(step).max()))
    return float(at[0]), float(at[1])
