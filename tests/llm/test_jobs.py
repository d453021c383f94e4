"""The values of the jobs over a tables folder equal plain Python over the same tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from eddy.llm import queries

DIGITS = re.compile("[0-9]")
PRIVATE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRETS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: str, match: re.Match) -> bool:
    digits = "".join(DIGITS.findall(match[0]))
    if kind == "ip":
        return all(int(part) <= 255 for part in match[0].split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "assign":
        return len(match[1]) >= 6
    return len(match[0]) >= {"access": 20, "hex": 24}.get(kind, 0)


def _places(text: str, patterns: dict[str, str]) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if _valid(kind, m)]


@pytest.mark.parametrize("job,patterns,by_start", [("private_document_spans", PRIVATE, False), ("document_secrets", SECRETS, True)])
def test_spans(spark, small_dir, texts, job, patterns, by_start):
    got = {r.doc_id: r for r in getattr(queries, job)(spark, small_dir).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        places = _places(text, patterns)
        if by_start:
            places.sort(key=lambda p: p[1])
        assert got[doc_id].base_sha256 == _sha(",".join(f"{k}:{s}:{e}" for k, s, e in places)), doc_id
        assert all(got[doc_id][f"n_{kind}"] == sum(p[0] == kind for p in places) for kind in patterns)


def test_packed_documents(spark, small_dir, texts, tokenizers_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, small_dir).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 2], 0
        for piece in sorted(pieces[doc_id], key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start:at], dtype="<u4").tobytes())
        assert at == len(ids)
    for inside in sequences.values():
        at = 0
        for piece in sorted(inside, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 4096


def test_sentencepiece_round_trip(spark, small_dir, texts, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    got = {r.doc_id: tuple(r)[1:4] for r in queries.sentencepiece_round_trip(spark, small_dir).collect()}
    ids = {doc_id: model.encode(text) for doc_id, text in texts.items()}
    assert got == {d: (len(i), _sha(",".join(map(str, i))), _sha(model.decode(i))) for d, i in ids.items()}


def _groups(members, links) -> dict[int, int]:
    """The smallest member that each one reaches."""
    group = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicate_documents(spark, small_dir, texts):
    sets, holders = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].add(doc_id)
    near = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    links = [(a, b) for a, b in near if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = _groups(texts, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_documents(spark, small_dir).collect()}
    assert got == {d: (len(sets[d]), group[d], group[d] == d) for d in texts}


def test_archived_pages(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html").collect()}
    newest = {payload: page_id for page_id, payload in sorted(pages.items())}
    got = {r.page_id: tuple(r)[1:5] for r in queries.archived_pages(spark, small_dir).collect()}
    assert got.keys() == pages.keys()
    for page_id, payload in pages.items():
        first = newest[payload]
        kind = ("response", None) if first == page_id else ("revisit", first)
        assert got[page_id] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)


def test_sharded_documents(spark, small_dir, texts):
    rows = queries.sharded_documents(spark, small_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in texts.items()}
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_nearest_sign_codes(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").filter("embedding is not null").orderBy("vec_id").collect()
    ids, signs = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows]) > 0
    got = {(r.query_id, r.rank): (r.neighbor_id, r.distance) for r in queries.nearest_sign_codes(spark, small_dir).collect()}
    want = {}
    for query in np.flatnonzero(ids % 100 == 0):
        far = (signs != signs[query]).sum(axis=1)
        want |= {(ids[query], rank + 1): (ids[i], far[i]) for rank, i in enumerate(np.lexsort((ids, far))[:10])}
    assert got == want
