"""URL filter: host and path rules first, then two character models of accepted and rejected URLs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.shingles import text_bytes
from ticktape.llm.tables import LOWER, UPPER, read_corpus, stored

#: Longest context, in bytes, that a character is predicted from.
ORDER = 5
#: Bits of a character in a key: 256 bytes and the mark before the first one.
BITS = 9
#: URLs are scored in blocks of about this many; each block fetches the counts that it needs once.
BLOCK = 500
#: How many observations the next shorter context counts for.
PRIOR = 2.0


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``rule, verdict`` of the longest rule that fits the host or a parent domain and the path; NULL if none does."""
    found = None
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        said = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, said) if found is None else found.when(fits, said)
    return found


def _keys(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every character with its context, and of the context alone, by context length; and each
    character's URL. Keys hold the characters themselves, so different contexts never share one.
    -1: the URL has no such context there. Digits count alike."""
    data, at = text_bytes(urls)
    data = np.where((data >= 48) & (data <= 57), 48, data).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.arange(len(data)) - at[owner]
    context = np.zeros(len(data), np.int64)
    both, alone = [], []
    for length in range(ORDER + 1):
        if length:
            before = np.zeros(len(data), np.int64)
            before[length:] = data[:-length]
            before[place < length] = 0  # one mark stands before the first character
            context = context | before << BITS * (length - 1)
        usable, kind = place >= length - 1, length << BITS * (ORDER + 1)
        both.append(np.where(usable, context << BITS | data | kind, -1))
        alone.append(np.where(usable, context | kind | 1 << 60, -1))
    return np.array(both), np.array(alone), owner


def url_counts(urls: DataFrame) -> DataFrame:
    """``key, n0, n1``: how often each context, and each character after it, came in rejected and in accepted
    URLs (``url, accepted``). The table has a row for every distinct one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, alone, owner = _keys(batch["url"])
            keys, at = np.unique(np.concatenate([both, alone]), return_inverse=True)
            accepted = np.tile(batch["accepted"].to_numpy()[owner], 2 * (ORDER + 1))
            n = [np.bincount(at.ravel(), accepted == model, len(keys)).astype(np.int64) for model in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x[keys >= 0]) for x in (keys, *n)], ["key", "n0", "n1"])

    return stored(urls.select("url", F.col("accepted").cast("int").alias("accepted"))
                  .mapInArrow(count, "key bigint, n0 bigint, n1 bigint")
                  .groupBy("key").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "url-counts")


def _scores(urls: pa.Array, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio per character, accepted against rejected; 0 for an empty URL."""
    both, alone, owner = _keys(urls)
    order = np.argsort(keys)
    keys, counts = np.append(keys[order], 1 << 62), np.append(counts[:, order], [[0], [0]], 1)

    def look_up(wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, counts[:, at], 0)

    p = np.full((2, len(owner)), 1 / 256)
    for b, a in zip(both, alone):
        p = np.where(b >= 0, (look_up(b) + PRIOR * p) / (look_up(a) + PRIOR), p)
    total = np.bincount(owner, np.log(p[1]) - np.log(p[0]), len(urls)) if len(owner) else np.zeros(len(urls))
    return total / np.maximum(1, np.bincount(owner, minlength=len(urls)))


def with_url_scores(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` (``id, url`` and others) with the ``score`` of each URL by ``url_counts``."""
    blocks = rows.count() // BLOCK + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "url"), F.lit(blocks)))

    def needed(table: pa.Table) -> pa.Table:
        both, alone, _ = _keys(table["url"].combine_chunks())
        keys = np.unique(np.concatenate([both, alone]))
        return pa.table({"block": np.full(len(keys), table["block"][0].as_py()), "key": keys})

    def score(urls: pa.Table, known: pa.Table) -> pa.Table:
        n = np.array([known["n0"].to_numpy(), known["n1"].to_numpy()], float)
        found = _scores(urls["url"].combine_chunks(), known["key"].to_numpy(), n)
        return urls.drop_columns(["block"]).append_column("score", pa.array(found, pa.float64()))

    known = (dealt.select("block", "url").groupBy("block").applyInArrow(needed, "block bigint, key bigint")
             .join(counts, "key").select("block", "key", "n0", "n1"))
    return (dealt.groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(score, rows.withColumn("score", F.lit(None).cast("double")).schema))


def held_out_url():
    """A fifth of all URLs, by hash, which is kept out of the counts."""
    return F.crc32("url") % 5 == 0


def score_threshold(scored: DataFrame) -> float:
    """URLs that score less are rejected: where the error rates of both classes of held-out URLs
    (``score, accepted``) add up to the least. Without URLs of both classes nothing is rejected."""
    bins = (scored.withColumn("score", F.round("score", 2)).groupBy("score")
            .agg(F.sum(F.col("accepted").cast("int")).alias("good"), F.count("*").alias("n")).orderBy("score").collect())
    good, bad = (np.array([x for x in y], float) for y in ([r.good for r in bins], [r.n - r.good for r in bins]))
    if not good.sum() or not bad.sum():
        return float("-inf")
    wrong = np.append(0, np.cumsum(good)) / good.sum() + 1 - np.append(0, np.cumsum(bad)) / bad.sum()
    cut = int(wrong.argmin())
    edges = [r.score for r in bins]
    return float("-inf") if not cut else edges[-1] + 0.01 if cut == len(edges) else (edges[cut - 1] + edges[cut]) / 2


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, score`` of each row.

    A rule decides where one fits. URLs decided by rules are the examples for the models, which
    decide the rest by score. A NULL URL counts as empty.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"))
    host, path = host_and_path(F.col("url"))
    rows = rows.withColumns({"host": host, "path": path}).withColumn("said", rule_for(F.col("host"), F.col("path"), rules))
    accepted = (F.col("said.verdict") == "allow").alias("accepted")
    counts = url_counts(rows.where("said IS NOT NULL").where(~held_out_url()).select("url", accepted))
    scored = stored(with_url_scores(rows, counts), "url-scores")
    threshold = score_threshold(scored.where("said IS NOT NULL").where(held_out_url()).select("score", accepted))
    own = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("id", "host", "path", "said.rule", F.coalesce("said.verdict", own).alias("verdict"), "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_corpus(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")
