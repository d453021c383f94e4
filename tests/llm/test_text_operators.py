"""Tokenising, packing, near-duplicates, sharding and personal data against plain Python versions."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eddy.llm import chunks, minhash, packing, private, sentencepieces, sharding


def test_sentencepiece_equals_library(odd_docs, tokenizers_dir):
    model = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = odd_docs.select("text", sentencepieces.encoded("text", model).alias("pieces"))
    for text, pieces, back in found.withColumn("back", sentencepieces.decoded("pieces", model)).collect():
        assert pieces == library.encode(text or "")
        assert back == library.decode(pieces)
    assert odd_docs.limit(0).select(sentencepieces.encoded("text", model)).collect() == []


def test_packing_holds_every_id_once(odd_docs, tokenizers_dir):
    file = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    pieces = packing.packed(odd_docs.coalesce(1), file, end_id=2, window=64).collect()
    want = sorted(tuple(library.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in odd_docs.collect())
    docs, windows = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        windows[p.sequence_id].append((p.offset, p.length))
    got = []
    for found in docs.values():
        for start, ids in sorted(found):
            got.append([]) if start == 0 else None
            got[-1 if start == 0 else max(i for i, g in enumerate(got) if len(g) == start)] += ids
    assert sorted(map(tuple, got)) == want
    fills = []
    for parts in windows.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        fills.append(ends[-1])
    assert sum(f < 64 for f in fills) <= 1 and max(fills) == 64
    assert packing.packed(odd_docs.limit(0), file, end_id=2).count() == 0


def test_words_share_their_ids_with_marked_ones(spark, tokenizers_dir):
    file = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        table, splits_marks = packing._word_table(f.read())
    assert splits_marks
    # made up for the test: letters that change when lower-cased or composed, runs of marks, contractions and control strings
    words = ["Word", "word,", "İstanbul.", "e\u0301te\u0301.", "it's.", "a.'s", 'b."c', "d...", "x1.5,y", "<|endoftext|>.", "a<|endoftext|>,b", "ǅ", "ªº", "한국어.", "\u1100\u1161", "中文", "0;1", "ß!?", "naïve:"]
    texts = [" ".join(words), *words, " ".join(w + "," for w in words), " ".join(reversed(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.packed(docs.coalesce(1), file, end_id=2, window=1 << 20).groupBy("doc_id").agg(
        F.expr("concat_ws('', transform(sort_array(collect_list(struct(start, hex(ids)))), x -> x.col2))").alias("hex")).select("doc_id", F.unhex("hex").alias("ids")).collect()}
    assert found == {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_open_windows_hold_only_their_own_ids():
    packer = packing.SumOfSquares(20)
    for doc in range(50):
        list(packer.add(packing.Piece(doc, 0, 10_003, np.zeros(10_003, np.int32))))
    held = [p.ids if p.ids.base is None else p.ids.base for level in packer.open.values() for pieces in level for p in pieces]
    assert held and max(ids.nbytes for ids in held) <= 20 * 4


def test_a_full_table_keeps_the_chunks_that_come_again(monkeypatch):
    monkeypatch.setattr(chunks, "TABLE_CHARS", 10_000)
    encoded = []

    def encode(words):
        encoded.extend(words)
        return [[len(w), *w.encode()] for w in words]

    table = chunks.ChunkTable(encode)
    for n in range(50):
        words = ["again", *(f"once{n}-{i}" for i in range(40)), "again", ""]
        ids, at = table.ids(pa.array(words), np.array([0, 3, len(words)]))
        assert at.tolist() == [0, sum(len(w) + 1 for w in words[:3]), len(ids)]
        assert ids.tolist() == [x for w in words for x in (len(w), *w.encode())]
    assert encoded.count("again") == 1 and len(table._chunks) < 200
    table.ids(pa.array([f"{i}" for i in range(1000)]), np.array([0, 1000]))  # more than it holds at once


def test_sum_of_squares_takes_the_best_level():
    rng = np.random.default_rng(0)
    packer = packing.SumOfSquares(20)
    for size in rng.integers(1, 20, 300).tolist():
        def after(level, counts=packer.counts, size=size):
            counts = counts.copy()
            counts[level] -= level > 0
            counts[level + size] += level + size < 20
            return int((counts**2).sum())

        possible = [0, *(h for h in range(1, 21 - size) if packer.counts[h])]
        assert after(packer.level_for(size)) == min(map(after, possible))
        list(packer.add(packing.Piece(0, 0, size, np.zeros(size, np.int32))))


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for group in range(12):
        base = rng.choice(words, 60).tolist()
        for _ in range(8):
            text = list(base)
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                text[at] = str(rng.choice(words))
            rows.append((100 + len(rows), " ".join(text)))
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for i, t in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets if i is not None}
    for _ in least:
        for a in least:
            for b in least:
                if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        break
    changed = True
    while changed:
        new = {i: least[least[i]] for i in least}
        changed, least = new != least, new
    found = minhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == (None if r.doc_id is None else least[r.doc_id])
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_pipeline_keeps_one_row_of_each_group_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (3, three), (4, one), (4, "an only text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([one, two, three, "an only text"])
    unique = corpus_pipeline.without_near_duplicates(spark, docs.filter("doc_id = 3 or text = 'an only text'"), "")
    assert unique.count() == 2


def test_shards_keep_rows_when_one_is_added(spark):
    rows = spark.range(9000).withColumn("slot", F.lit("old"))
    found = sharding.sharded(rows, "id", [1, 1, 2]).withColumn("grown", sharding.rendezvous_shard("id", [1, 1, 2, 1])).toPandas()
    assert ((found.grown == found["shard"]) | (found.grown == 3)).all()
    sizes = found.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    assert abs(sizes["size"][2] - 4500) < 300
    odd = spark.createDataFrame([(None,), (None,), (3,), (3,)], "id long")
    assert sharding.sharded(odd, "id", [1, 1]).count() == 4
    assert sharding.sharded(odd.limit(0), "id", [1]).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard("id", [])


def test_private_data_by_pattern_and_by_context(spark, odd_docs):
    # names, numbers and addresses are made up for the test
    seeds = [(i, f"Hi, please call me: +1 (20{i}) 555-010{i} or write.") for i in range(5)]
    more = [(10, "Then call me: 5550-1990 today"), (11, "a 4111 1111 1111 1111 b ann@example.org c 10.0.0.255 d 10.0.0.256"), (12, "in room 55019 we met")]
    docs = spark.createDataFrame(seeds + more, "doc_id long, text string").withColumn("spans", F.lit("old"))
    found = {r.id: [(s.kind, s.value) for s in r.spans] for r in private.private_spans(docs).collect()}
    assert found[1] == [("phone", "+1 (201) 555-0101")]
    assert found[10] == [("context", "5550-1990")]
    assert found[11] == [("email", "ann@example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert found[12] == []
    masked = private.redacted(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[11] == "a [card] b [email] c [ip] d 10.0.0.256" and texts[10] == "Then call me: [context] today" and texts[12] == more[2][1]
    assert sorted(map(str, private.redacted(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
    assert private.private_spans(docs.limit(0)).count() == 0


def test_private_data_after_labels_and_in_groups_of_digits(spark):
    # names, numbers and addresses are made up for the test
    starts = ["Tel: ", "Ann Smith\nTel: ", "Sales; tel: ", "See you there\nTel: "]
    seeds = [(i, f"{starts[i % 4]}+1 (20{i}) 555-010{i}, my number is +1 (30{i}) 555-010{i}.") for i in range(8)]
    texts = {
        "Tel: 0171 234567": ["0171 234567"],
        "Office\nTel: (0171) 234-567, room 12": ["(0171) 234-567"],
        "my number is 01712 34567 or so": ["01712 34567"],
        "my number is 0171.234.567. 12 of us": ["0171.234.567"],
        "my number is 0171 (234) 567 (home)": ["0171 (234) 567"],
        "my number is AB12345 10.0.0.1": ["10.0.0.1", "AB12345"],
        "my number is 5550199 2nd floor": ["5550199"],
        "my number is 12 3": [],
        "a hotel 0171 234567": [],
        "15 tel 0171 234567": [],
    }
    docs = spark.createDataFrame(seeds + [(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.id: [s.value for s in r.spans] for r in private.private_spans(docs).collect()}
    assert {t: found[100 + i] for i, t in enumerate(texts)} == texts
    assert {r.text for r in private.redacted(docs).filter("doc_id in (100, 102)").collect()} == {"Tel: [context]", "my number is [context] or so"}


def test_patterns_take_time_in_proportion(spark):
    text = "a" * 300_000 + " " + "1." * 20_000 + "a@" + "b." * 100_000
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert private.private_spans(rows).count() == 1
