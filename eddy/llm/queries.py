"""Jobs over the tables of a folder: each applies one operator to its whole table and digests its results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import audit, chat, credentials, hamming, minhash, packing, private, ranking, sentencepieces, sharding, toxicity, vectors, warc
from eddy.llm.chunks import bound_batches
from eddy.session import run_dir, stored
from eddy.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 0.8 similar, with the one to keep of each."""
    return minhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4, similarity=0.8)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens: where each piece lies, and a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.packed(read_table(spark, sf_dir, "documents"), tokenizer, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    bound_batches(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = read_table(spark, sf_dir, "documents").select("doc_id", sentencepieces.encoded("text", model).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(sentencepieces.decoded("ids", model), 256).alias("decoded_sha256"),
    )


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with equal labels and a cosine of at least 0.98: links of each and the one to keep of each group."""
    return vectors.linked_vectors(read_table(spark, sf_dir, "embeddings"), cosine=0.98)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What archives of all pages hold for each page, read back from the files."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), path)
    records = warc.read_archives(spark, path).filter(F.col("record_type").isNotNull())
    return records.select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of("refers_to").alias("refers_to")
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document among eight equal ones, its place there, and its shard if a ninth were added."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    placed = sharding.sharded(docs.withColumn("law", F.lit("key")), "doc_id", [1] * 8)
    return placed.withColumn("grown_shard", sharding.rendezvous_shard("doc_id", [1] * 9))


def nearest_sign_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest of all embeddings, by sign code, for each whose id is divisible by 100."""
    codes = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming.sign_code("embedding").alias("code"))
    return hamming.nearest_codes(codes, codes.filter("id % 100 = 0"), k=10)


def read_back_examples(conversations: DataFrame) -> DataFrame:
    """Format conversations as one example per reply, and digest per conversation what the examples hold."""
    made = chat.examples(conversations)
    turns = F.when(F.col("last"), chat.turns_of(F.col("text")))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = made.select(
        "conv_id", "example", F.size(turns).cast("long").alias("n"), F.sha2(said, 256).alias("said"), F.length("text").alias("chars"),
        chat.loss_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("loss"), "last",
    )
    whole = read.groupBy("conv_id").agg(
        F.max(F.when(F.col("last"), F.col("n"))).alias("n_turns"),
        F.max("said").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    return whole.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def private_document_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, the places of all spans and a digest of the fixed patterns' ones."""
    found = private.private_spans(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), *_span_digests(private.KINDS, "context"))


def _span_digests(kinds: tuple[str, ...], learned: str) -> list[Column]:
    """Counts of spans by kind, a digest of the places of all but the learned ones, and all places."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    fixed = F.filter("spans", lambda s: s["kind"] != learned)
    return [*map(count, kinds), F.sha2(places(fixed), 256).alias("base_sha256"), places(F.col("spans")).alias("spans")]


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, with how many are live and how many are copied widely.

    A source is an owner, and its documents of one language are a repository.
    """
    docs = read_table(spark, sf_dir, "documents")
    found = credentials.secret_spans(docs, repository=F.concat_ws("/", "source", "lang"), owner="source")
    state = lambda s: F.size(F.filter("spans", lambda x: x["state"] == s)).cast("long").alias(f"n_{s}")
    return found.select(F.col("id").alias("doc_id"), *_span_digests(credentials.KINDS, "word"), state("live"), state("copied"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each source, in all 120 orders: A short, B repetitive, C capitals, D signs, E repeated texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.col("source").alias("part"), F.sha2(text, 256).alias("digest"), *(c.alias(n) for n, c in audit.text_failures(text).items()))
    marks = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = audit.repeated(stored(docs, "audit-failures"), "doc_id", "digest").join(marks, "doc_id", "left")
    return audit.filter_interactions(rows, dict(zip("ABCDE", ("short", "repetitive", "capitals", "signs", "repeated"), strict=True)))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranking.best_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is toxic; a quarter of the documents lend no labels, to measure accuracy on."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
