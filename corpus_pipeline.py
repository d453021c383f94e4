"""From raw documents to packed training sequences, in stages that each work on all that the one before has kept.

Toxic documents go, then near-duplicates but for one of each group; personal data is masked in what remains, and the
documents are tokenised and packed into windows. Each stage's result is written as Parquet and read again by the next,
so a failed run can go on from the last one written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import minhash, packing, private, toxicity
from eddy.llm.names import free_name
from eddy.session import stored
from eddy.sources.tables import read_table

#: Probability from which a document counts as toxic.
TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones does not take for toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxic")
    return docs.withColumn(score, model.score("text")).filter(F.col(score) < TOXIC).drop(score)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares at least 0.8 of its runs of five words."""
    key, columns = "doc_id", docs.columns
    if not docs.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        # ids that are missing or repeated don't tell rows apart; numbers do, once they are written
        key = free_name(docs, "row")
        docs = stored(docs.withColumn(key, F.monotonically_increasing_id()), "pipeline-rows")
    # written first: Spark then knows how many ids there are, and need not shuffle the texts if they are few
    dropped = stored(minhash.near_duplicates(docs, key).filter(~F.col("kept")).select(key), "pipeline-dropped")
    return docs.join(dropped, key, "left_anti").select(columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their lengths brought up to date."""
    return private.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 4096 tokens, with their ids."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_private_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
