"""Near-duplicate texts by b-bit MinHash, with every link confirmed on the full shingle sets.

1. Each text becomes a set of word shingles (:mod:`eddy.llm.shingles`), a digest of that set, the minima of 128 hash
   functions in 32 bands of four, and a signature that packs the lowest two bits of each minimum into 32 bytes.
   Texts with equal sets are one class from here on, however many copies there are.
2. Classes that agree in a band are candidates. Two unequal minima agree in b low bits by chance with probability
   2^-b, so the share of agreeing signature parts is corrected for that before it is compared with a threshold that lies
   five standard errors below the wanted similarity. What remains links classes into families.
3. Families meet with their whole texts; intersections and unions are counted exactly, and links joined to components.

At the default similarity of 0.8 a pair fails to share a band with probability 5e-8 and falls below the estimate's
threshold with about 3e-7. Large bands and families are compared in blocks (:mod:`eddy.llm.groups`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.chunks import bound_batches, release_unused
from eddy.llm.components import components
from eddy.llm.groups import dealt_by, in_pair_blocks, likely_in, pairs_within, smallest_linked, whole_groups
from eddy.llm.shingles import mixed, shingle_sets
from eddy.session import stored

HASHES, BAND_ROWS, BITS = 128, 4, 2
BLOCK_ROWS = 1000

_SIGNED = "id long, n_shingles long, content binary, signature binary, bands array<long>"


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One row (id_col, n_shingles, component_id, kept) for each row of ``docs``.

    component_id is the smallest id that links lead to, from text to text of at least the given Jaccard similarity;
    kept is true for that row. Texts that are null or have no words link with nothing. An id should name one text;
    repeated rows are kept and fall into one component. Rows without an id get null results, but still count as texts.
    """
    bound_batches(docs.sparkSession)
    signed = stored(_signed(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), shingle_words), "minhash")
    classes = stored(
        signed.filter("content is not null and id is not null")
        .groupBy("content")
        .agg(F.min("id").alias("rep"), F.first("signature").alias("signature"), F.first("bands").alias("bands")),
        "shingle-classes",
    )
    families = components(_candidates(classes, similarity), "a", "b")
    links = _confirmed(families, docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), shingle_words, similarity)
    linked = components(links, "a", "b")
    named = classes.join(linked, F.col("rep") == F.col("node"), "left").select("content", F.coalesce("component", "rep").alias("least"))
    found = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return (
        signed.select("id", "n_shingles", "content")
        .join(named, "content", "left")
        .select(F.col("id").alias(id_col), "n_shingles", found.alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col(id_col))
    )


def _signed(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(3)
        times = rng.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
        plus = rng.integers(0, 2**64, HASHES, dtype=np.uint64)
        place = rng.integers(0, 2**64, (HASHES // BAND_ROWS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            counts, contents, signatures, bands = [], [], [], []
            for codes in shingle_sets(batch.column("text"), shingle_words):
                counts.append(len(codes))
                if not len(codes):
                    contents.append(None), signatures.append(None), bands.append(None)
                    continue
                least = np.full(HASHES, 2**64 - 1, np.uint64)
                for at in range(0, len(codes), 4096):
                    np.minimum(least, (codes[at : at + 4096, None] * times + plus).min(axis=0), out=least)
                least >>= np.uint64(32)
                contents.append(codes.sum().tobytes() + mixed(codes ^ np.uint64(0x5BF03635)).sum().tobytes())
                low = (least & np.uint64(3)).astype(np.uint8).reshape(-1, 4)
                signatures.append((low << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes())
                bands.append(mixed((least.reshape(place.shape) * place).sum(axis=1)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(contents, pa.binary()),
                    pa.array(signatures, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "content", "signature", "bands"],
            )
            release_unused()

    return texts.mapInArrow(sign, _SIGNED)


def estimated_similarity(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed signatures (rows of 64-bit words), corrected for chance agreement of low bits."""
    differ = x ^ y
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / HASHES
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def _candidates(classes: DataFrame, similarity: float) -> DataFrame:
    agree = similarity + (1 - similarity) * 2.0**-BITS
    lowest = similarity - 5 * math.sqrt(agree * (1 - agree) / HASHES) / (1 - 2.0**-BITS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "band"):
            ids = table.column("rep").to_numpy()
            packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(ids), -1)
            root = np.arange(len(ids))
            for i, j in pairs_within(starts, len(ids)):
                near = estimated_similarity(packed[i], packed[j]) >= lowest
                i, j = np.r_[i[near], np.arange(len(ids))], np.r_[j[near], root]
                root = smallest_linked(len(ids), i, j)
            moved = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    bands = classes.select("rep", "signature", F.explode("bands").alias("band"))
    met = in_pair_blocks(bands, "band", "rep", BLOCK_ROWS).drop("own", "other")
    return dealt_by(met, "band").mapInArrow(link, "a long, b long")


def _confirmed(families: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """As few links as join all members of each family whose shingle sets are similar enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "family"):
            for at, to in zip(starts, [*starts[1:], len(table)], strict=True):
                members = table.slice(at, to - at)
                ids = members.column("id").to_numpy()
                root = _linked_sets(list(shingle_sets(members.column("text").combine_chunks(), shingle_words)), similarity)
                moved = np.flatnonzero(root != np.arange(len(ids)))
                if len(moved):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])
        release_unused()

    members = in_pair_blocks(families.select(F.col("node"), F.col("component").alias("family")), "family", "node", BLOCK_ROWS)
    met = likely_in(texts, "id", families, "node").join(members, F.col("id") == F.col("node")).select("family", "id", "text")
    return dealt_by(met, "family").mapInArrow(link, "a long, b long")


def _linked_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the first one that similar pairs lead to. Every pair that could still join two parts is counted."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    codes, flat = np.unique(np.concatenate(sets), return_inverse=True)
    flat = flat.astype(np.int32)
    starts = np.cumsum(sizes) - sizes
    has = np.zeros(len(codes), np.int32)
    root = np.arange(n)
    for k in range(n):
        if (root == root[0]).all():
            break
        mine = flat[starts[k] : starts[k] + sizes[k]]
        has[mine] = 1
        shared = np.add.reduceat(has[flat], starts)
        has[mine] = 0
        # in hundredths, so that a similarity of exactly the threshold counts
        linked = np.flatnonzero(100 * shared >= round(100 * similarity) * (sizes + sizes[k] - shared))
        joined = np.unique(root[linked])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root
