"""Phrases, manifest and quality rules against brute force, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from contextlib import contextmanager
from hashlib import sha256
from math import comb
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticktape.llm import collocations, manifest, quality_rules, remembered_ids, toxicity
from ticktape.llm.sentence_pieces import PieceTransducer
from ticktape.llm.tables import stored_in_turn

KIND = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns that operators use as names of their own.
EXTRA = ["id", "tree", "place", "words", "states", "stratum", "n", "_words", "rank", "good"]
ODD = [(1, None, None, None, None), (2, "", "en", "b", 0), (3, "  \n\t", "en", "b", 4), (4, "One", "xx", "é", 3), (5, "one", "xx", "a", 3)]


def _texts(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    words = "Red kites soar over the old mill while the river runs past , . ! \n".split(" ")
    return [(10 + i, " ".join(draw.choices(words, k=draw.randint(0, 120))), draw.choice(["en", "en", "fr", None]),
             draw.choice(["hot", "hot", "hot", "cold", None]), draw.randint(0, 99)) for i in range(n)]


@pytest.fixture(scope="module")
def rows():
    return ODD + _texts(1, 300) + [(999, "the old mill " * 20_000, "en", "hot", 1), (998, "x" * 100_000, "en", "hot", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, KIND).repartition(7).withColumns({name: F.lit(1) for name in EXTRA})


def _leading_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, of in counts.items():
        often = [p for p, a in of.items() if len(p) > 1 and a >= least]
        inner = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and of[p] >= of[p[i:j]]}
        scored = []
        for p in set(often) - inner:
            score, cut = min((1000 * of[p] * total[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -of[p], " ".join(p), of[p[:cut]], of[p[cut:]]))
        out += [(lang, i + 1, p, -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("part", [collocations.PART, 7])
def test_phrases_equal_brute_force(docs, rows, monkeypatch, part):
    """Also where words and tries are broadcast in many parts."""
    if part == 7:
        docs, rows = docs.where("doc_id < 100"), [r for r in rows if r[0] < 100]
    monkeypatch.setattr(collocations, "PART", part)
    least = 10 if part == 7 else 30
    found = collocations.collocations(docs, least=least, top=40)
    assert sorted(tuple(r) for r in found.collect()) == _leading_phrases(rows, least, 40)


def test_phrases_of_tries_placed_by_many_tasks(docs, rows, monkeypatch):
    monkeypatch.setattr(collocations, "PLACED", 7)
    docs, rows = docs.where("doc_id < 100"), [r for r in rows if r[0] < 100]
    assert sorted(tuple(r) for r in collocations.collocations(docs, least=10, top=40).collect()) == _leading_phrases(rows, 10, 40)


def test_only_places_of_longer_phrases_are_kept(spark, monkeypatch):
    """What is stored for each level shrinks with the places where a longer phrase can be."""
    sizes = []

    @contextmanager
    def watched(session, name):
        with stored_in_turn(session, name) as store:
            def noted(df):
                table = store(df)
                sizes.append(sum(os.path.getsize(unquote(urlparse(f).path)) for f in table.inputFiles()))
                return table
            yield noted

    monkeypatch.setattr(collocations, "stored_in_turn", watched)
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(1000)}" for _ in range(500)) + " . old stone mill road" for _ in range(200)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").coalesce(1)
    phrases, _ = collocations.frequent_phrases(docs, least=20)
    assert ["old", "stone", "mill", "road"] in [r.words for r in phrases.where(F.size("words") == 4).collect()]
    assert len(sizes) == 4 and max(sizes[1:]) < sizes[0] / 5


def test_trie_steps_lead_to_their_own_states():
    draw = np.random.default_rng(3)
    steps = np.unique(draw.integers(1, 200, (3000, 2)), axis=0)
    slots = collocations.place_steps(steps[:, 0], steps[:, 1])
    assert len(set(slots.tolist())) == len(steps)
    for parent in np.unique(steps[:, 0]):
        own = steps[:, 0] == parent
        assert len(set((slots[own] - steps[own, 1]).tolist())) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], KIND)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert collocations.collocations(none).isEmpty()
    assert manifest.manifest(none.select(F.col("doc_id").alias("id"), "source", F.lit("").alias("leaf"), F.lit("").alias("seen"))).isEmpty()
    assert quality_rules.judge_quality(none, labels).isEmpty()


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _sides(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        low = at - at % 16
        out.append(("".join(level[low:at]), "".join(level[at + 1:low + 16])))
        at //= 16
    return out


def _leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = row
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


@pytest.mark.parametrize("block_levels", [3, 1])
def test_manifest_equals_a_plain_tree(spark, rows, scratch, monkeypatch, block_levels):
    """Also where a tree reaches over many blocks."""
    monkeypatch.setattr(manifest.manifest, "__defaults__", (block_levels,))
    spark.createDataFrame(rows, KIND).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r) for r in manifest.audited_documents(spark, scratch).collect()}
    of = defaultdict(list)
    for row in sorted(rows):
        of[row[3]].append(row)
    sources = sorted(of, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([_leaf(r, r[1]) for r in of[s]]) for s in sources]
    top = _levels([t[-1][0] for t in trees])
    for j, (source, tree) in enumerate(zip(sources, trees)):
        for i, row in enumerate(of[source]):
            sides = _sides(tree, i) + _sides(top, j)
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
            folded = _leaf(row, row[1].encode().lower().decode()) if changed else tree[0][i]
            for left, right in sides:
                folded = _hash(left + folded + right)
            assert found.pop(row[0]) == (row[0], tree[0][i], tree[-1][0], top[-1][0], _hash("".join(a + b for a, b in sides)),
                                         folded, folded == top[-1][0])
    assert not found


def test_measures_equal_plain_python(docs, rows):
    found = {r.doc_id: r for r in quality_rules.text_measures(docs).collect()}
    for doc_id, text, *_ in rows:
        words, seen, repeated = re.findall(r"[^ \t-\r]+", text or ""), set(), 0
        for line in (text or "").split("\n"):
            if re.search(r"[^ \t-\r]", line):
                repeated += line in seen
                seen.add(line)
        phrases = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if phrases[tuple(words[i:i + 3])] > 1 for k in range(3)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered))


def test_most_losses_is_the_exact_binomial_bound(spark):
    got = spark.range(1, 900, 37).select("id", quality_rules.most_losses(F.col("id"), 0.02, F.lit(0.01)).alias("k")).collect()
    for n, k in got:
        chance = lambda k: sum(comb(n, i) * 0.02 ** i * 0.98 ** (n - i) for i in range(k + 1))
        assert (k < 0 or chance(k) <= 0.01) and chance(k + 1) > 0.01


def test_cutoffs_catch_bad_documents_and_lose_few_good_ones(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    text = lambda bad: " ".join(f"{word()} |" if bad and draw.random() < 0.8 else word() for _ in range(80))
    rows = [(i, text(i % 6 == 0), "en" if i % 9 else None, int(i % 6 > 0)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "quality")
    judged = quality_rules.judge_quality(docs, labels).where("id % 2 = 1").join(docs.withColumnRenamed("doc_id", "id"), "id")
    lost = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert lost.get((1, False), 0) <= 0.05 * 2500 and lost.get((0, True), 0) <= 5
    free = quality_rules.judge_quality(docs, labels.limit(0))  # no labels, no bound: only the fixed rules decide
    assert free.where("kept = base_failed").isEmpty()


def test_cutoffs_come_from_all_labels(spark, monkeypatch):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("some | words").alias("text"), F.lit("en").alias("lang"))
    seen, choose = [], quality_rules.choose_cutoffs

    def watched(measured, *rest):
        seen.append(measured.count())
        return choose(measured, *rest)

    monkeypatch.setattr(quality_rules, "choose_cutoffs", watched)
    quality_rules.judge_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    assert seen == [25_000]


def test_pipeline_keeps_documents_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == docs.count()
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"


def test_remembered_words_stay_within_their_bytes(monkeypatch):
    import os

    monkeypatch.setattr(remembered_ids, "BYTES_KEPT", 200_000)
    pieces = PieceTransducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw, most = random.Random(1), 0
    for _ in range(60):
        list(pieces.encode([" ".join(f"{draw.getrandbits(40):x}" for _ in range(50))]))
        most = max(most, pieces.bytes_kept())
    assert 100_000 < most < 300_000
