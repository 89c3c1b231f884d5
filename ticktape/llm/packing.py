"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.llm.packing_plan import plan_sequences
from ticktape.llm.remembered_ids import RememberedIds
from ticktape.llm.tables import read_corpus, release_memory, slices, stored

CAPACITY = 2048
#: New words that are tokenised as one text.
WORDS_IN_A_LINE = 256


class WordTokens(RememberedIds):
    """Token ids of texts for a vocabulary that ignores case and whose tokens hold no blanks.

    The ids of a text are then those of its words, which are remembered in lower case. A full
    stop or comma behind a letter starts a token of its own.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        super().__init__()

    def split(self, text: str) -> list[bytes]:
        # "<|" may begin a special token, whose spelling must stay
        return (text.encode() if "<|" in text else text.encode().lower()).split()

    def parts(self, word: bytes) -> tuple[bytes, ...]:
        stem = word.rstrip(b".,")
        return (stem, word[len(stem):]) if len(stem) < len(word) and stem[-1:].isalpha() else ()

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids_of_letters(self, words: list[str]) -> list[list[int]]:
        """The ids of words of letters alone, tokenised as running text: each ends with its only token that ends a word."""
        lines = self.ids_of([" ".join(words[i:i + WORDS_IN_A_LINE]) for i in range(0, len(words), WORDS_IN_A_LINE)])
        ids = list(chain.from_iterable(lines))
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist() if ids else []
        if len(ends) != len(words):  # some letters are no longer letters alone when normalised
            return self.ids_of(words)
        return [ids[i:j] for i, j in zip([0, *ends], ends)]

    def tokenise(self, words: list[bytes]) -> Iterator[list[int]]:
        texts = [w.decode() for w in words]
        letters = [t.isalpha() for t in texts]
        plain = iter(self.ids_of_letters(list(compress(texts, letters))))
        others = iter(self.ids_of([t for t, alone in zip(texts, letters) if not alone]))
        return (next(plain if alone else others) for alone in letters)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Token counts of each document's pieces: ``id, piece, start, length, ids_crc32``.

    A document is its ids and ``end_id``; only one longer than ``capacity`` is cut. A NULL or
    empty text is ``end_id`` alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        for part in slices(batches):
            owner, found = [], []
            for i, ids in enumerate(tokens.encode(part["text"].to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    owner.append(i)
                    found.append((piece, start, len(own), zlib.crc32(own.tobytes())))
            piece, start, length, crc = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(owner)), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"])
        tokens.forget()
        release_memory()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``id, piece, length`` and any others).

    The plan is made from the number of pieces of each length, at most ``capacity`` numbers.
    Each piece then looks up its place by its rank among those of its length. Ranks are
    counted in hashed groups, so that a length which many pieces share is spread over tasks.
    ``pieces`` should be a stored table, as it is read more than once. Repeated rows are
    packed as often as they occur.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    sizes = keyed.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    size, rank, _, sequence, offset = plan.T
    edges = size * (1 << 44) + rank

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, own: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(edges, length.to_numpy() * (1 << 44) + own.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + own.to_numpy() - rank[at], "offset": offset[at]})

    order = Window.partitionBy("length", "_group").orderBy(*[c for c in pieces.columns if c != "length"])
    return (keyed.withColumn("_rank", F.row_number().over(order) - 1)
            .join(sizes, ["length", "_group"])
            .withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
            .select(*pieces.columns, "_place.*"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(read_corpus(spark, data_dir, "documents"), path), "token-pieces")
    return pack(pieces).withColumnRenamed("id", "doc_id")
