"""Secret scans: all rules in one pass over the bytes, exact spans where a rule has struck."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.secret_automaton import Automaton, compile_patterns, texts_with_hits
from ticktape.llm.shingles import text_bytes
from ticktape.llm.tables import read_corpus, slices


class Rule(NamedTuple):
    """A kind of secret: its pattern, the group that holds the secret and its least length.

    ``sign`` is a pattern for bytes that every match contains; the automaton looks for it.
    Signs stay short, as lengths counted side by side multiply the automaton's states.
    """

    kind: str
    pattern: str
    group: int
    least: int
    sign: str


NAMES = "[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]"
ASSIGN = rf"({NAMES})[\"']?\x20*[:=]\x20*[\"']?"
BASE_RULES = (
    Rule("assign", ASSIGN + r"([A-Za-z0-9+/_.=-]+)", 2, 6, ASSIGN + r"[A-Za-z0-9+/_.=-]"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]"),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
#: A private key up to its END line. Where that is missing: its header fields and the lines of base64 that follow.
#: Line breaks may be written as ``\n``.
BREAK = r"(?:\s|\\[nr])"
PRIVATE_KEY = (r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----(?:"
               r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z0-9 ]*PRIVATE KEY-----"
               rf"|(?:{BREAK}+(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*"
               rf"(?:{BREAK}+(?:[A-Za-z0-9+/]{{40,}}=*|[A-Za-z0-9+/]+=*(?=[^\S\n]*(?:\n|\\[nr]|\Z))))*)")
#: Public formats of other credentials: private keys and version control tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY, 0, 1, r"PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40, r"gh[pousr]_[A-Za-z0-9]"),
)
SPANS = "array<struct<kind: string, start: int, end: int>>"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


@lru_cache(maxsize=8)
def automaton_of(rules: tuple[Rule, ...]) -> Automaton:
    return compile_patterns([r.sign for r in rules])


@lru_cache(maxsize=64)
def _matcher(rule: Rule) -> re.Pattern:
    # a run of one byte set has no shorter match inside, so its least length can go into the pattern
    run = re.fullmatch(r"(\[[^]]+\])\+", rule.pattern)
    return re.compile(f"{run[1]}{{{rule.least},}}" if run else rule.pattern)


def spans_in(text: str, rules: tuple[Rule, ...]) -> list[dict]:
    """Leftmost matches that don't overlap within a kind, by start, then kind as listed."""
    found = [(m.start(), i, m.end()) for i, rule in enumerate(rules) for m in _matcher(rule).finditer(text)
             if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in sorted(found)]


def _spans(texts: pa.Array, rules: tuple[Rule, ...]) -> list[list[dict]]:
    hits = texts_with_hits(automaton_of(rules), *text_bytes(texts)).tolist()
    return [spans_in(texts[i].as_py(), tuple(r for k, r in enumerate(rules) if bits >> k & 1)) if bits else []
            for i, bits in enumerate(hits)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id, spans`` of each row: kind, start and end (exclusive) in code points of every secret.

    Whole texts are scanned; NULL and empty texts have no spans. Repeated rows each get
    their own result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(_spans(batch["text"], rules), pa.list_(SPAN))],
                                             ["id", "spans"])

    return rows.mapInArrow(scan, rows.select("id", F.lit(None).cast(SPANS).alias("spans")).schema)


def redact_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                   mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by ``mask``; overlapping spans are one."""

    def blank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, column = batch[text_col].to_pylist(), batch.schema.get_field_index(text_col)
            for i, spans in enumerate(_spans(batch[text_col], rules)):
                if spans:
                    parts, done = [], 0
                    for s in spans:
                        if s["start"] >= done:
                            parts += [texts[i][done:s["start"]], mask]
                        done = max(done, s["end"])
                    texts[i] = "".join([*parts, texts[i][done:]])
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return docs.mapInArrow(blank, docs.schema)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their places, and all spans."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(F.col("id").alias("doc_id"), *(count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
