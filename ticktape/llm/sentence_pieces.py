"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer is the composition of three parts, compiled from a model file:

* the normaliser writes blanks as ``▁`` and puts one before the text;
* the pieces are arcs that read their characters and write their id, and characters without
  a piece are read as UTF-8 bytes, one id each;
* a merge check gives a pair of neighbouring arcs the weight 0 if the model's merges leave the
  boundary between them, and infinity if they would merge across it.

For a model of ranked merges only one path has a finite weight, and it is the encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.remembered_ids import RememberedIds
from ticktape.llm.tables import read_corpus, release_memory, slices

BLANK = "▁"
#: Pieces hold a blank only at their start and no line break beside other characters.
WORD = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")

#: About what a remembered pair of pieces takes.
BYTES_OF_A_PAIR = 250


class PieceTransducer(RememberedIds):
    """Encoder and decoder for a model of ranked merges with byte fallback and no further normalisation."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.byte_id = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        usual = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.id_of = {model.id_to_piece(i): i for i in usual}
        self.score = {model.id_to_piece(i): model.get_score(i) for i in usual}
        if any(len(WORD.findall(p)) != 1 for p in self.id_of) or len(self.byte_id) != 256:
            raise ValueError("the model needs byte pieces, and pieces within words")
        self.written = [b"" if model.is_control(i) else model.id_to_piece(i).replace(BLANK, " ").encode() for i in size]
        for byte, i in self.byte_id.items():
            self.written[i] = bytes([byte])
        self.reach: dict[str, int] = {}  # the length of the longest piece that starts with these three characters
        for p in self.id_of:
            if len(p) > 2:
                self.reach[p[:3]] = max(len(p), self.reach.get(p[:3], 0))
        self.joined = {pair for p in self.id_of for pair in zip(p, p[1:])}
        super().__init__()

    def forget(self) -> None:
        super().forget()
        self.weight: dict[tuple[str, str], bool] = {}

    def bytes_kept(self) -> int:
        return super().bytes_kept() + len(self.weight) * BYTES_OF_A_PAIR

    def split(self, text: str) -> list[str]:
        return WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []

    def parts(self, word: str) -> tuple[str, ...]:
        """One last character that no piece holds behind the one before it stands alone."""
        alone = len(word) > 2 and (word[-2], word[-1]) not in self.joined and (word[-3], word[-2]) in self.joined
        return (word[:-1], word[-1]) if alone else ()

    def merged(self, text: str) -> list[str]:
        """The text's characters after all merges: the best piece first, of equals the leftmost."""
        parts, none, score = list(text), float("-inf"), self.score.get
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            i = scores.index(best)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def stays_apart(self, a: str, b: str) -> bool:
        """Whether the arcs for ``a`` and ``b`` may follow each other; worked out once per pair."""
        found = self.weight.get((a, b))
        if found is None:
            found = self.weight[a, b] = self.merged(a + b) == [a, b]
        return found

    def shortest_path(self, word: str) -> list[str]:
        """The path of finite weight, tried with the longest arcs first; dead ends are left for good."""
        path, at, dead, size = [], 0, set(), len(word)
        id_of, weight, reach = self.id_of, self.weight, self.reach.get
        ends = [min(size, reach(word[:3], 2))]
        while at < size:
            end, before = ends[-1], path[-1] if path else None
            while end > at:
                piece = word[at:end]
                if (piece in id_of or end == at + 1) and (not dead or (at, end) not in dead):
                    if before is None:
                        break
                    apart = weight.get((before, piece))
                    if self.stays_apart(before, piece) if apart is None else apart:
                        break
                end -= 1
            if end > at:
                ends[-1] = end - 1
                path.append(piece)
                at = end
                ends.append(min(size, at + reach(word[at:at + 3], 2)))
            elif path:
                ends.pop()
                piece = path.pop()
                dead.add((at - len(piece), at))
                at -= len(piece)
            else:
                raise ValueError(f"no path for {word!r}")
        return path

    def tokenise(self, words: list[str]) -> Iterator[list[int]]:
        for word in words:
            yield [i for p in self.shortest_path(word)
                   for i in ((self.id_of[p],) if p in self.id_of else map(self.byte_id.__getitem__, p.encode()))]

    def decode(self, ids: list[int]) -> str:
        """The text behind ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.written.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_transducer(path: str) -> PieceTransducer:
    return PieceTransducer(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``id, ids`` of each row: the piece ids of the whole text. A NULL or empty text has none.

    With ``decoded`` a column of that name holds the text that the ids decode to.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_transducer(model_path)
        for part in slices(batches):
            found = list(pieces.encode(part["text"].to_pylist()))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
            texts = [pa.array([pieces.decode(x.tolist()) for x in found], pa.string())] if decoded else []
            yield pa.RecordBatch.from_arrays([part["id"], ids, *texts], ["id", "ids", "decoded"][:2 + decoded])
        pieces.forget()
        release_memory()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>" + ", decoded string" * decoded)


def decode_pieces(tokens: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text of their ids. NULL ids give an empty text."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = piece_transducer(model_path)
        return pa.array([pieces.decode(x.as_py() or []) for x in ids], pa.string())

    return tokens.withColumn(text_col, decode(ids_col))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, with length and digest of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (encode_pieces(read_corpus(spark, data_dir, "documents"), path, decoded=True)
            .select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_ids"), "ids",
                    F.length("decoded").cast("long").alias("n_chars"), F.sha2("decoded", 256).alias("text_sha256")))
