"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint is the k smallest shingle hashes of a text as hexadecimal text, 16 digits
each, in ascending order. Sketches of parts merge into the sketch of the whole, and two
sketches estimate how much two texts resemble or contain each other and how many
distinct shingles a text has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.neighbours import with_next
from ticktape.llm.shingles import shingle_sets
from ticktape.llm.tables import read_corpus

WIDTH = 5
K = 64


def to_text(sketch: np.ndarray) -> str:
    return sketch.astype(">u8").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated Jaccard similarity of the two shingle sets; exact if both have at most k. Two empty sets: 1."""
    both = merge(a, b, k)
    return float(np.isin(both, np.intersect1d(a, b)).mean()) if len(both) else 1.0


def distinct_shingles(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[-1]) / 2.0 ** 64)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too. An empty ``a``: 1."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k) / distinct_shingles(a, k))


def sketches(texts: pa.Array, width: int = WIDTH, k: int = K) -> list[np.ndarray]:
    return [s[:k] for s in shingle_sets(texts, width)]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = WIDTH, k: int = K) -> DataFrame:
    """``id, fingerprint`` of each row. A NULL text, or one without words, has an empty fingerprint."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(map(to_text, sketches(batch["text"], width, k)), pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], found], ["id", "fingerprint"])

    return rows.mapInArrow(sketch, rows.select("id", F.col("text").alias("fingerprint")).schema)


def merged_fingerprints(parts: DataFrame, key: str, k: int = K) -> DataFrame:
    """One fingerprint per ``key`` from those of its parts: ``key, fingerprint``.

    Each task first merges what it holds of a key, so a frequent key reaches the last step
    as one sketch per task.
    """
    rows = parts.select(F.col(key).alias("key"), "fingerprint")

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for name, text in zip(batch["key"].to_pylist(), batch["fingerprint"].to_pylist()):
                found[name] = merge(found.get(name, np.zeros(0, np.uint64)), from_text(text), k)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), rows_type), pa.array(map(to_text, found.values()), pa.string())],
                                         ["key", "fingerprint"])

    from pyspark.sql.pandas.types import to_arrow_type
    rows_type = to_arrow_type(rows.schema["key"].dataType)
    return rows.mapInArrow(combine, rows.schema).repartition("key").mapInArrow(combine, rows.schema)


def _compare_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, after = batch["text"].to_pylist(), batch["following"].to_pylist()
        edited = []
        for text, follows in zip(texts, after):
            m = len(text) // 4
            edited.append(text[:len(text) - m] + follows[:m])
        own, changed, following = (sketches(x) for x in (batch["text"], pa.array(edited, pa.string()), batch["following"]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": list(map(to_text, own)),
            "edited_fingerprint": list(map(to_text, changed)),
            "near_edited": list(map(resemblance, own, changed)),
            "near_next": list(map(resemblance, own, following)),
        })


def fingerprint_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints react to edits: each document against itself with its last quarter
    replaced by the start of the next document, and against that next document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", ["text"], wrap=True)
    return (pairs.select("doc_id", "text", F.col("next.text").alias("following"))
            .mapInArrow(_compare_edits, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                        "edited_fingerprint string, near_edited double, near_next double"))
