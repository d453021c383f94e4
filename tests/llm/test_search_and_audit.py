"""Secrets, filter interactions and ranked search against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import audit, credentials, hamming, matches, private, ranking, sharding

# made up for the tests: no such keys exist
KEY, COPIED, WORD = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "xK9_mQ2vR7tLp4Zs8Wd1"


def test_matches_in_long_texts(spark):
    text = "é𝄞 " + " ".join(f"a{i}" for i in range(30_000))
    found = spark.createDataFrame([(text,), ("",), ("a1",)], "t string").select(matches.matches(F.col("t"), "a[0-9]+").alias("m")).collect()
    assert [(m.start, m.end, m.value) for m in found[0].m] == [(m.start(), m.end(), m[0]) for m in re.finditer("a[0-9]+", text)]
    assert (found[1].m, [tuple(m) for m in found[2].m]) == ([], [(0, 2, "a1", "")])


@pytest.mark.parametrize("seed", range(3))
def test_replaced_spans_may_overlap(spark, seed):
    rng = random.Random(seed)
    text = "".join(rng.choice("ab é𝄞\n") for _ in range(9000))
    spans = sorted((at, at + rng.randint(1, 60)) for at in rng.sample(range(8900), 150))
    row = spark.createDataFrame([(text, spans)], "t string, s array<struct<start:int,end:int>>")
    hidden = set(itertools.chain(*(range(*s) for s in spans)))
    assert row.select(matches.blanked(F.col("t"), F.col("s"))).first()[0] == "".join("\0" if i in hidden else c for i, c in enumerate(text))


def test_secrets_of_one_owner_are_live(spark, odd_docs):
    rows = [(10, "a", "r1", f"Token = '{WORD}' x {KEY} {COPIED}"), (11, "b", "r2", f"see {COPIED} and {WORD}x{WORD}"), (12, "b", "r3", f"é password:short api_key=12345 {WORD}")]
    rows += [(13, "c", "r4", None), (14, None, None, f"secret: {WORD}"), (15, "d", "r5", f"𝄞 {KEY.lower()} my {WORD[::-1]}"), (15, "d", "r5", f"𝄞 {KEY.lower()} my {WORD[::-1]}")]
    docs = spark.createDataFrame(rows, "doc_id long, owner string, repository string, text string").withColumn("spans", F.lit(1))
    found = [(r.id, [(s.kind, s.start, s.end, s.owners, s.state) for s in r.spans]) for r in credentials.secret_spans(docs).orderBy("id").collect()]
    assert found[0] == (10, [("assign", 0, 29, 3, "copied"), ("access", 33, 53, 1, "live"), ("hex", 54, 86, 2, "copied")])
    assert found[1] == (11, [("hex", 4, 36, 2, "copied"), ("word", 41, 82, 1, "live")])
    # a value that others hold too is only reported where a name introduces it
    assert found[2:4] == [(12, []), (13, [])] and found[4][1][0][:1] == ("assign",)
    assert found[5] == found[6] == (15, [("word", 26, 46, 1, "live")])
    none = credentials.secret_spans(odd_docs, repository="ids", owner="ids")
    assert none.count() == odd_docs.count() and credentials.secret_spans(docs.limit(0)).count() == 0


def _interactions(docs: dict, letters: str) -> dict:
    """Counts of each part, order and step, by going through every order document by document."""
    out = {}
    for order in map("".join, itertools.permutations(letters)):
        for part in {d[0] for d in docs.values()}:
            left = [d for d in docs.values() if d[0] == part]
            for step, letter in enumerate(order, 1):
                mine = [d for d in docs.values() if d[0] == part and letter in d[1]]
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                out[part, order, step] = [len(left), len(gone), len(mine) - len(gone), sum(d[1] == {letter} for d in mine), sum(d[2] for d in gone), sum(d[3] for d in gone)]
    for (part, order, step), counts in out.items():
        counts.append(sum(c[1] for (p, o, s), c in out.items() if p == part and o[s - 1] == order[step - 1]))
    return {k: tuple(v) for k, v in out.items()}


def test_filter_interactions_equal_a_plain_count(spark):
    rng = random.Random(5)
    docs = {i: (rng.choice(["", "x", "x", "x", "é"]), {c for c in "ABCD" if rng.random() < 0.3}, rng.random() < 0.5, rng.random() < 0.2) for i in rng.sample(range(-500, 5000), 400)}
    rows = [(i, part or None, *(c in fails or None for c in "ABCD"), good, toxic, 7) for i, (part, fails, good, toxic) in docs.items()]
    rows += rows[:20] + [(None, "x", *[True] * 6, 7)]
    frame = spark.createDataFrame(rows, "doc_id long, part string, a boolean, b boolean, c boolean, d boolean, good boolean, toxic boolean, flags int").repartition(5)
    found = audit.filter_interactions(frame, dict(zip("ABCD", "abcd", strict=True)))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == _interactions(docs, "ABCD")
    assert audit.filter_interactions(frame.limit(0), {"A": "a"}).count() == 0
    with pytest.raises(ValueError):
        audit.filter_interactions(frame, {})


def test_union_of_sorted_lists():
    rng = np.random.default_rng(1)
    for size in (0, 1, 5, 300):
        a, b = (np.unique(rng.integers(0, 400, n)) for n in (size, 40))
        assert audit.union(a, b).tolist() == sorted({*a.tolist(), *b.tolist()}) == audit.union(b, a).tolist()


def test_text_filters_and_repeats(spark, odd_docs):
    texts = [(1, "Same"), (2, "Same"), (0, "Same"), (3, " ".join(f"w{i}" for i in range(50))), (4, "a " * 60), (5, "A$ 1"), (6, ""), (7, "ÄÖ")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    flags = docs.select("doc_id", F.sha2("text", 256).alias("digest"), *(c.alias(n) for n, c in audit.text_failures(F.col("text")).items()))
    found = {r.doc_id: [c for c in ("short", "repetitive", "capitals", "signs", "repeated") if r[c]] for r in audit.repeated(flags, "doc_id", "digest").collect()}
    assert found == {0: ["short", "capitals"], 1: ["short", "capitals", "repeated"], 2: ["short", "capitals", "repeated"], 3: [], 4: ["repetitive"], 5: ["short", "capitals", "signs"], 6: ["short"], 7: ["short"]}


def _ranked(docs: list, queries: list, k: int) -> list:
    """Scores of all documents for all queries, by the same whole-number formula."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held, out = Counter(t for _, c in counts for t in c), []
    for query, text in queries:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), i))
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return out


@pytest.mark.parametrize("postings", [2_000_000, 300])
def test_ranked_search_equals_scoring_everything(spark, odd_docs, monkeypatch, postings):
    monkeypatch.setattr(ranking, "INDEX_POSTINGS", postings)
    rng = random.Random(9)
    words = [f"W{i}" for i in range(60)] + ["Éa", "ﬁ", "x y", "K"]
    text = lambda n: " ,".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.choice([1, 5, 80]))) for i in range(500)] + [tuple(r)[:2] for r in odd_docs.collect()]
    docs += docs[:30]
    queries = [(i, text(12)) for i in range(20)] + [(50, None), (51, "unheard-of"), (52, "--"), (53, "w1 W1 w1"), (None, "w1")]
    corpus = spark.createDataFrame(docs, "doc_id long, text string").withColumn("terms", F.lit(0)).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, ranking.best_matches(corpus, asked, k=7).collect())) == sorted(_ranked(docs, [q for q in queries if q[0] is not None], 7))
    assert ranking.best_matches(corpus.limit(0), asked).count() == ranking.best_matches(corpus, asked.limit(0)).count() == 0


def test_sign_codes_take_in_whole_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=300)
    rows = [x, -x, np.r_[x[:64], rng.normal(size=236) * 9], x + rng.normal(size=300) * 0.01, np.r_[x[:-1], np.nan]]
    codes = [r.c for r in spark.createDataFrame([(v.tolist(),) for v in rows], "v array<double>").select(hamming.sign_code("v").alias("c")).collect()]
    far = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert far(codes[0], codes[1]) == 64 and far(codes[0], codes[2]) > 10 and far(codes[0], codes[3]) < 4 and codes[4] is None


def test_columns_named_like_helpers_survive(spark):
    rows = [(i, f"mail a{i}@b.org", "kept", i) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, _id int").withColumns({c: F.lit("kept") for c in ("_block", "_spans", "__row", "_within")})
    masked = private.redacted(docs)
    assert masked.columns == docs.columns and {(r.text, r._row, r["__row"]) for r in masked.collect()} == {("mail [email]", "kept", "kept")}
    assert {(r._block, r._within) for r in sharding.sharded(docs, "doc_id", [1, 2]).collect()} == {("kept", "kept")}


def test_identifiers_may_have_any_number_of_groups(spark):
    number = " ".join(["1234"] * 14)
    seeds = [(i, f"call me +49 170 12345{i:02d}") for i in range(5)]
    docs = spark.createDataFrame([*seeds, (90, f"call me {number}.")], "doc_id long, text string")
    found = {r.id: r.spans for r in private.private_spans(docs).collect()}
    assert [s.value for s in found[90] if s.kind == "context"] == [number]
