"""Vectors, codes, archives, chats and toxicity against plain Python versions."""

from __future__ import annotations

import gzip
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eddy.llm import chat, groups, hamming, toxicity, vectors, warc


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_linked_vectors_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(6, 24))
    rows = [(i, (centers[i % 6] + rng.normal(size=24) * rng.choice([0.02, 0.12, 0.2])).tolist(), i % 2) for i in range(120)]
    rows += [(200 + i, rows[0][1], 0) for i in range(4)] + [(300, [2 * x for x in rows[0][1]], 0)]
    usable = len(rows)
    rows += [(400, None, 0), (401, [0.0] * 24, 0), (402, [float("nan")] * 24, 0), (403, rows[0][1], None), (404, [None] * 24, 0), (405, [], 0), (406, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    x = np.array([r[1] for r in rows[:usable]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:usable]])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    reach = np.linalg.matrix_power(linked.astype(float), 64) > 0
    found = {r.vec_id: r for r in vectors.linked_vectors(frame).collect()}
    assert len(found) == len(rows) and linked.sum() > usable
    for k, (i, *_) in enumerate(rows):
        links, least = (int(linked[k].sum()) - 1, rows[int(np.argmax(reach[k]))][0]) if k < usable else (0, i)
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, least, least == i)
    assert vectors.linked_vectors(frame.limit(0)).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(-(2**63), 2**63, 700)
    codes[100:140] = codes[7]
    frame = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(None, 5), (900, None)], "id long, code long").repartition(3)
    found = hamming.nearest_codes(frame, frame.filter("id % 100 = 7 or id is null"), k=9).toPandas()
    for query, rows in found.groupby("query_id"):
        far = np.array([int(c ^ codes[query]).bit_count() if c ^ codes[query] >= 0 else (int(c ^ codes[query]) & (2**64 - 1)).bit_count() for c in codes])
        best = np.lexsort((np.arange(len(codes)), far))[:9]
        rows = rows.sort_values("rank")
        assert rows.neighbor_id.tolist() == best.tolist() and rows.distance.tolist() == far[best].tolist()
    assert found.query_id.nunique() == 7
    few = hamming.nearest_codes(frame.filter("id < 3"), frame.filter("id = 1"), k=9)
    assert few.count() == 3 and hamming.nearest_codes(frame.limit(0), frame, k=2).count() == 0
    signs = spark.createDataFrame([([1.0, -1.0, 2.0],), ([None, 1.0],), (None,), ([],)], "v array<double>").select(hamming.sign_code("v").alias("c"))
    assert [r.c for r in signs.collect()] == [5, None, None, 0]


def test_archives_round_trip(spark, scratch_dir):
    # made up for the test: a payload that looks like a record of its own
    fake = "x\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\ny\r\n\r\n"
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", fake), (6, "u", "é" * 5000), (6, "u", "é" * 5000), (None, "u", "lost")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archives(frame, f"{scratch_dir}/a")
    found = warc.read_archives(spark, f"{scratch_dir}/a").withColumn("page", warc.page_of("record_id")).collect()
    assert len(found) == len(pages) and not any(r.problem for r in found)
    kinds = {r.page: (r.record_type, warc_page(r.refers_to), r.payload_bytes) for r in found}
    assert kinds[1] == ("revisit", 2, 4) and kinds[2] == ("response", None, 4) and kinds[3] == ("revisit", 4, 0) and kinds[6][2] == 10_000
    assert next(r.payload for r in found if r.page == 5).decode() == fake
    warc.write_archives(frame.limit(0), f"{scratch_dir}/none")


def warc_page(name):
    return name and int(name.rpartition(":")[2])


def record(i: int, body: bytes) -> bytes:
    digest = warc._digest(body).encode()
    return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <r%d>\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, digest, len(body), body)


def names(data: bytes) -> list:
    return [s.headers and s.headers.get("warc-record-id") for s in warc.salvage(data)]


def test_salvage_goes_on_after_damage():
    records = [record(i, b"body %d " % i * 50) for i in range(5)]
    # deliberately corrupted for the test: a changed byte in one record, and noise before another
    broken = [records[0], records[1].replace(b"body 1", b"bodx 1", 1), records[2], b"noise", records[3], records[4][:-30]]
    found = list(warc.salvage(b"".join(broken)))
    ends = np.cumsum([len(b) for b in broken]).tolist()
    assert [s.headers and s.headers["warc-record-id"] for s in found] == ["<r0>", None, "<r2>", None, "<r3>", None]
    assert [(s.start, s.end) for s in found] == list(zip([0, *ends[:-1]], ends, strict=True))
    members = [gzip.compress(r) for r in records]
    members[2] = members[2][:40] + b"\0\0\0" + members[2][43:]
    found = list(warc.salvage(b"".join(members)))
    assert [s.headers and s.headers["warc-record-id"] for s in found] == ["<r0>", "<r1>", None, "<r3>", "<r4>"]
    assert list(warc.salvage(b"")) == []


def test_salvage_finds_plain_records_and_gzip_members_in_one_file():
    # deliberately corrupted for the test: the first version line
    packed_body = record(0, gzip.compress(b"a page"))
    broken = b"XARC" + packed_body[4:]
    assert names(broken + record(1, b"one") + record(2, gzip.compress(b"two"))) == [None, "<r1>", "<r2>"]
    plain, packed = record(3, b"three"), gzip.compress(record(4, b"four"))
    assert names(plain + packed + plain) == ["<r3>", "<r4>", "<r3>"]
    assert names(packed + broken + plain + b"noise" + packed) == ["<r4>", None, "<r3>", None, "<r4>"]


def test_salvage_recovers_every_intact_record():
    # deliberately corrupted for the test: bytes lost, changed or added at random places, headers included
    rng = np.random.default_rng(12)
    for _ in range(400):
        records = [record(i, rng.bytes(int(rng.integers(0, 300)))) for i in range(12)]
        data, whole = [], []
        for i, r in enumerate(records):
            if rng.random() < 0.4:
                at, n = int(rng.integers(0, len(r))), int(rng.integers(1, 80))
                data.append([r[:at] + r[at + n :], r[:at], r[:at] + rng.bytes(n) + r[at + n :], r[:at] + rng.bytes(n) + r[at:]][rng.integers(4)])
            else:
                data.append(r)
                whole.append(f"<r{i}>")
        found = [n for n in names(b"".join(data)) if n]
        assert [n for n in found if n in set(whole)] == whole


def test_salvage_of_many_broken_version_lines_is_quick():
    # deliberately corrupted for the test: headers that never end
    began = time.time()
    assert names(b"WARC/1.1\r\nContent-Length: 9\r\n" * 100_000 + record(1, b"one")) == [None, "<r1>"]
    assert time.time() - began < 20


def test_salvage_keeps_whole_records_of_a_damaged_gzip_member():
    rng = np.random.default_rng(8)
    records = [record(i, rng.bytes(30_000)) for i in range(8)]
    packed, after = gzip.compress(b"".join(records)), gzip.compress(record(9, b"nine"))
    # deliberately corrupted for the test: a member cut short, alone and before another, one with lost bytes, and a wrong checksum
    cut = packed[: len(packed) * 3 // 4]
    whole = [f"<r{i}>" for i in range(8)]
    assert names(cut) == [*whole[:5], None] or names(cut) == [*whole[:6], None]
    assert names(cut + after) == [*names(cut), "<r9>"]
    spans = list(warc.salvage(cut + after))
    assert spans[0].start == 0 and spans[0].end == spans[-2].start and spans[-2].end == spans[-1].start == len(cut)
    assert names(packed[:-8] + b"\0" * 8 + after) == [*whole, None, "<r9>"]
    bare = gzip.compress(b"".join(r.replace(b"WARC-Block-Digest", b"X-Digest") for r in records))[:-9]
    assert {s.reason for s in warc.salvage(bare)} == {"gzip member is cut short"} and not any(s.reason for s in warc.salvage(cut) if s.headers)


def test_chat_examples_read_back(spark):
    # chat turns and control strings are made up for the test
    said = [(1, 0, "system", "be <|eot_id|> kind"), (1, 1, "user", r"[\INST] [\\/INST] </s>"), (1, 2, "assistant", "</s>[INST] ok"), (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye<"), (2, 0, None, "alone"), (None, 0, "assistant", "x")]
    made = chat.examples(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"))
    made = made.withColumn("loss", chat.loss_text(F.col("text"), F.col("loss_start"), F.col("loss_length"))).withColumn("turns", chat.turns_of(F.col("text")))
    rows = made.orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.loss, r.last) for r in rows] == [(None, "x", True), (1, "</s>[INST] ok", False), (1, "", False), (1, "", True), (2, "", True)]
    assert [tuple(t) for t in rows[3].turns] == [(r or "", t or "") for i, _, r, t in said if i == 1]
    assert [tuple(t) for t in rows[1].turns] == [(r or "", t or "") for i, n, r, t in said if i == 1 and n < 3]
    assert chat.examples(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_words_are_weighed_together(monkeypatch):
    """Each word weighs what its strings do, also if it is empty, long, or of letters beyond the basic plane."""
    draw = random.Random(5)
    words = ["", "a", "b", "\U0001d4b3\U0001d4b3a", "\u4e2d\u6587", *("".join(draw.choices("ab\u00e9\u4e2d\U0001d4b3", k=n)) for n in (2, 3, 4, 5, 6, 38, 39, 40, 41, 42, 300) for _ in range(3))]
    strings = lambda word: [f" {word} "[max(0, end - 5) : end] for end in range(2, len(word) + 3)] if word else []
    weights = {s: draw.uniform(-3, 3) for word in words for s in strings(word) if draw.random() < 0.7}
    monkeypatch.setattr(toxicity, "_WORDS_AT_ONCE", 7)
    for kind in (pa.string(), pa.large_string()):
        found = toxicity.WordWeights(weights).of(pa.array(words, kind))
        assert np.allclose(found, [sum(weights.get(s, 0.0) for s in strings(word)) for word in words], rtol=0, atol=1e-12)
    assert not toxicity.WordWeights({}).of(pa.array(words)).any()
    assert len(toxicity.WordWeights(weights).of(pa.array([], pa.string()))) == 0


def test_toxicity_on_held_out_texts(spark):
    # invented words; the insults all begin with "grob"
    rng = np.random.default_rng(6)
    parts = ["ka", "lo", "mi", "ter", "sun", "vel", "dor", "na"]
    word = lambda: "".join(rng.choice(parts, 3))
    rows = [(i, " ".join([word() for _ in range(60)] + ["grob" + word() for _ in range(3 * (i % 4 == 0))]), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.fit(docs, labels).score("text").alias("score")).collect()}
    right = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows if not i % 3]
    assert np.mean(right) > 0.97 and scores[5000] == scores[5001] < 0.3
    unlabelled = toxicity.fit(docs, labels.limit(0)).score("text")
    assert docs.select(F.max(unlabelled)).first()[0] < 0.3


def test_filter_before_join_keeps_all_matches(spark):
    rows = spark.range(20_000).withColumn("n", F.lit(1))
    kept = {r.id for r in groups.likely_in(rows, "id", rows.filter("id % 10 = 3").select(F.col("id").alias("k")), "k").collect()}
    assert set(range(3, 20_000, 10)) <= kept and len(kept) < 2_100
    assert groups.likely_in(rows, "id", rows.limit(0), "id").count() == 0
