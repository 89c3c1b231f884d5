"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps. All but the last
return the columns of ``documents``. Between stages the rows are written to shared storage,
so a stage starts from files, whatever became of the executors of the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.exact_dedup import without_copies
from ticktape.llm.jaccard_join import similar_groups
from ticktape.llm.packing import pack, token_pieces
from ticktape.llm.secret_scan import redact_secrets
from ticktape.llm.tables import read_corpus, rows_without_ids, stored
from ticktape.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half, by a model fitted on all labels."""
    return without_toxic(docs, read_corpus(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text; a repeated id counts as one document."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies: five-word shingles, similarity of
    at least 0.8. Rows without an id can't be grouped and stay."""
    groups = similar_groups(docs)
    return rows_without_ids(docs, "doc_id", stored(groups.where("component_id != id").select("id"), "near-copies"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their text replaced by a mask."""
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, path), "token-pieces")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of a data folder."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
