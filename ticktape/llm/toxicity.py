"""Toxicity scores from a linear classifier that is held steady under swapped identity terms.

The words of a text and their beginnings are its features. For labelled texts that name a
group of people, a copy with the group swapped for another is made; a difference between
the scores of text and copy is penalised, so that the mere mention of a group carries little
weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.tables import read_corpus, release_memory

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside the words.
BEGINNINGS = (4, 5, 6, 7)
#: Terms that name groups of people; within a line each may stand for the others.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"), ("africans", "europeans", "asians", "americans"),
    ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
)
SWAP = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
#: Labelled rows that a model is fitted on at most, and features that it keeps.
FIT_ROWS = 8000
N_FEATURES = 4000
#: Weight penalties: on size, and on each score change under swapped terms.
SIZE_PENALTY, SWAP_PENALTY = 1.0, 20.0
#: Distinct words of a text that count for one feature at most.
MOST_OF_A_FEATURE = 9
#: Words whose features a task remembers.
WORDS_KEPT = 200_000


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    return ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) > n)]


def text_features(words: set[str]) -> Counter:
    """How many distinct words of a text have each feature."""
    return Counter(f for w in words for f in word_features(w))


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _fit_weights(n_features: int, rows: list, size_penalty: float, swap_penalty: float) -> tuple[np.ndarray, float]:
    """Minimise logistic loss and penalties by full-batch gradient steps."""
    target = np.array([r.toxic for r in rows], float)
    stack = lambda name: (np.repeat(np.arange(len(rows)), [len(r[name]) for r in rows]),
                          np.array([i for r in rows for i in r[name]], np.int64))
    (row, col), (swap_row, swap_col) = stack("features"), stack("swapped")
    count = np.array([n for r in rows for n in r.counts], float)
    change = np.array([n for r in rows for n in r.changes], float)
    weights, bias = np.zeros(n_features), float(np.log((target.sum() + 1) / (len(rows) - target.sum() + 1)))
    if not 0 < target.sum() < len(rows):
        return weights, bias
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for turn in range(1, 401):
        error = 1 / (1 + np.exp(-np.bincount(row, count * weights[col], len(rows)) - bias)) - target
        moved = np.bincount(swap_row, change * weights[swap_col], len(rows))
        slope = np.append(np.bincount(col, count * error[row], n_features) + size_penalty * weights
                          + swap_penalty * np.bincount(swap_col, change * moved[swap_row], n_features), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        step = 0.05 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
        weights, bias = weights - step[:-1], bias - step[-1]
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows: int = FIT_ROWS, n_features: int = N_FEATURES,
                 size_penalty: float = SIZE_PENALTY, swap_penalty: float = SWAP_PENALTY) -> Model:
    """Fit a model on ``docs`` joined to ``labels`` (1 toxic, 0 not; NULL labels are left out).

    At most ``rows`` labels are used, drawn by a hash of their id. Spark counts the features
    of these texts and keeps the ``n_features`` that differ most between the classes; only
    their counts reach the driver. Without labels of both classes every score is the share
    of toxic labels, 0.5 if there are none.
    """
    drawn = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .orderBy(F.xxhash64("id"), "id", "toxic").limit(rows))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(drawn), "id").select("text", "toxic"))  # at most ``rows`` ids

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                (toxic if label else clean).update(text_features(_words(text)).keys())
        names = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()),
                                          "toxic": pa.array([toxic[f] for f in names], pa.int64()),
                                          "clean": pa.array([clean[f] for f in names], pa.int64())})

    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n1, n0 = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    share = (F.col("toxic") + F.col("clean")) / (n1 + n0)
    gap = F.abs(F.col("toxic") / n1 - F.col("clean") / n0) / F.sqrt(share * (1 - share) + 1e-9)
    known = (texts.mapInArrow(count, "feature string, toxic bigint, clean bigint").groupBy("feature")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") + F.col("clean") >= 5).orderBy(gap.desc(), "feature").limit(n_features))
    number = {r.feature: i for i, r in enumerate(known.select("feature").collect())}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = _words(text)
                own = {f: n for f, n in text_features(words).items() if f in number}
                change = Counter(own)
                if not SWAP.keys().isdisjoint(words):
                    change.subtract({f: n for f, n in text_features({SWAP.get(w, w) for w in words}).items() if f in number})
                    change = {f: n for f, n in change.items() if n}
                else:
                    change = {}
                out.append({"toxic": label, "features": [number[f] for f in own],
                            "counts": [min(n, MOST_OF_A_FEATURE) for n in own.values()],
                            "swapped": [number[f] for f in change], "changes": list(change.values())})
            lists = [(n, pa.list_(pa.int32())) for n in ("features", "counts", "swapped", "changes")]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("toxic", pa.int32()), *lists]))

    measured = texts.mapInArrow(measure, "toxic int, features array<int>, counts array<int>, swapped array<int>, "
                                         "changes array<int>").collect()
    weights, bias = _fit_weights(len(number), measured, size_penalty, swap_penalty)
    return Model({f: float(weights[i]) for f, i in number.items()}, bias)


class _WordFeatures(dict):
    """The numbers of each word's known features, looked up when first asked for."""

    def __init__(self, names: list[str]) -> None:
        self.number = {f: i for i, f in enumerate(names)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = found = tuple(self.number[f] for f in word_features(word) if f in self.number)
        return found


def toxicity_scores(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that the whole text is toxic. NULL counts as empty, which has the base rate.

    As in the fit, a feature counts once for each distinct word that has it, up to a limit.
    """

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, weights = _WordFeatures(list(model.weights)), np.array(list(model.weights.values()), float)

        def total(words: set[str]) -> float:
            found = np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int64)
            return float(np.minimum(np.bincount(found, minlength=len(weights)), MOST_OF_A_FEATURE) @ weights)

        for part in texts:
            if len(known) > WORDS_KEPT:
                known.clear()
            sums = np.array([total(_words(t.as_py())) for t in part], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(sums + model.bias, -500, 500))))
        known.clear()
        release_memory()

    return docs.withColumn(score_col, score(text_col))


def held_out(id_col: str = "doc_id"):
    """A fifth of all ids, which no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted on labels that are not held out."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels").where(~held_out()))
    return (toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``least`` or more. All stay unless there are labels of both classes."""
    model = fit_toxicity(docs, labels, text_col=text_col)
    if not any(model.weights.values()):
        return docs
    scored = toxicity_scores(docs, model, text_col, "_toxicity")
    return scored.where(F.col("_toxicity") < least).drop("_toxicity")
