"""Exact de-duplication by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.tables import ascii_lower, read_corpus, rows_with_ids, rows_without_ids, stored


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 normalise: Callable[[Column], Column] = ascii_lower,
                 digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group documents with equal normalised text: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are grouped by ``digest`` (128 bits) and, inside a digest, by their bytes, so a
    hash collision never joins different texts. Copies are combined before the shuffle:
    each task sends one row per distinct text, however large a group is. The row with the
    ``smallest`` (or ``largest``) id stays.

    NULL texts count as empty and equal each other. NULL ids are kept only where a group
    has no other id. Rows that repeat an id and its text are returned as often as they
    occur and share one decision.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = (docs.select(F.col(id_col).alias("id"), normalise(F.col(text_col)).alias("body"))
            .withColumn("digest", digest("body")))
    texts = rows.groupBy("digest", "body").agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(texts.groupBy("digest").agg(F.count("*").alias("n_texts"), F.max("keep_id").alias("keep_id"),
                                                F.max("group_size").alias("group_size")), "exact-groups")
    light = rows.select("id", "digest", F.sha2("body", 256).alias("text_sha256"))
    found = light.join(groups.where("n_texts = 1").drop("n_texts"), "digest")
    collided = groups.where("n_texts > 1").select("digest")
    if not collided.isEmpty():
        apart = rows.join(collided, "digest", "left_semi")
        sizes = apart.groupBy("digest", "body").agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
        found = found.unionByName(apart.join(sizes, ["digest", "body"])
                                  .withColumn("text_sha256", F.sha2("body", 256)).drop("body"))
    return found.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   keep: str = "largest") -> DataFrame:
    """``docs`` reduced to one row per distinct text, all columns as they were.

    Of rows that repeat an id with the same text one stays. Rows with a NULL id all
    stay, as nothing tells them apart.
    """
    groups = stored(exact_groups(docs, id_col, text_col, keep).groupBy("id", "text_sha256")
                    .agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "copies")
    ids = groups.groupBy("id").agg(F.max("kept").alias("some"), F.min("kept").alias("every"), F.count("*").alias("texts"), F.max("n").alias("n"))
    apart = ids.where("some AND (texts > 1 OR n > 1)").select("id")  # here the id alone can't tell which rows stay
    once = rows_without_ids(docs, id_col, ids.where("NOT every").select("id").union(apart))
    stay = groups.where("kept").select(F.col("id").alias("_id"), F.col("text_sha256").alias("_sha"))
    told = (rows_with_ids(docs, id_col, apart).withColumn("_text", F.sha2(ascii_lower(F.col(text_col)), 256))
            .join(stay, (F.col(id_col) == F.col("_id")) & (F.col("_text") == F.col("_sha")), "left_semi"))
    return once.unionByName(told.dropDuplicates([id_col, "_text"]).drop("_text"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it: the one with the largest id."""
    return (exact_groups(read_corpus(spark, data_dir, "documents"), keep="largest")
            .withColumnRenamed("id", "doc_id"))
