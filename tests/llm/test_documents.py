"""Operators on documents: against brute force, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticktape.llm import exact_dedup, fingerprints, jaccard_join, packing, packing_plan, secret_scan, sentence_pieces, toxicity
from ticktape.llm.neighbours import with_next
from ticktape.llm.shingles import shingle_sets
from ticktape.llm.tables import rows_with_ids, rows_without_ids, stored

WORDS = "the river runs past old stone mills and quiet fields where larks sing at dawn".split()
#: Columns that operators use as names of their own.
EXTRA = ["id", "body", "digest", "node", "tile", "length", "piece", "spans"]


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 50)) for _ in range(n))


def _near(text: str, at: int) -> str:
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


BASE = _text(1, 200)
ROWS = [(1, None), (2, ""), (3, "  \n"), (4, "One"), (5, "one"), (6, "ONE"), (7, BASE), (8, BASE), (9, _near(BASE, 100)),
        (10, _near(_near(BASE, 100), 30)), (11, _text(2, 150)), (12, _text(3, 30_000)), (13, "x" * 200_000), (14, "É é"), (15, "é é")]


def _documents(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text").cast("bigint"))
    return df.withColumns({name: F.lit(1) for name in EXTRA})


@pytest.fixture(scope="module")
def docs(spark):
    return _documents(spark, ROWS)


@pytest.fixture(scope="module")
def tokenizers():
    import os

    return os.environ["TOKENIZER_DIR"]


def _by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def test_exact_groups(docs):
    got = _by_id(exact_dedup.exact_groups(docs, keep="largest"))
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in ROWS}
    for i, text in lower.items():
        same = [j for j, other in lower.items() if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_groups_survive_hash_collisions(docs):
    want = exact_dedup.exact_groups(docs).collect()
    got = exact_dedup.exact_groups(docs, digest=lambda text: F.lit("same"))
    assert sorted(got.collect()) == sorted(want)


def test_repeated_rows_leave_one(spark):
    twice = _documents(spark, [(1, "a"), (1, "a"), (2, "b"), (3, "B"), (None, "c")])
    got = exact_dedup.without_copies(twice)
    assert got.columns == twice.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, "c"), (1, "a"), (3, "B")]


def _shingles(text: str, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _brute_groups(rows, width, percent):
    sets = {i: _shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_shingle_hashes_count_distinct_shingles():
    texts = [t for _, t in ROWS]
    for width in (1, 3, 5):
        assert [len(s) for s in shingle_sets(pa.array(texts), width)] == [len(_shingles(t, width)) for t in texts]


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_groups_equal_brute_force(spark, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)  # so that tiles are split
    draw, rows = random.Random(percent), list(ROWS[:11])
    for family in range(6):  # chains of ever more changes, around the threshold
        text = _text(100 + family, draw.choice([12, 40, 90]))
        for _ in range(12):
            rows.append((len(rows) + 20, text))
            text = _near(text, draw.randrange(len(text.split())))
    got = _by_id(jaccard_join.similar_groups(_documents(spark, rows), width=3, percent=percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == _brute_groups(rows, 3, percent)


def test_similar_sets_share_one_of_few_tiles():
    draw = np.random.default_rng(3)
    for n in (1, 2, 5, 9, 60, 399, 2000):
        for _ in range(20):
            a = np.unique(draw.integers(0, 1 << 64, n, np.uint64, endpoint=False))
            apart = 2 * n // 9 // 2  # as many on either side as sets of this size may lack at 80 percent
            b = np.unique(np.r_[draw.permutation(a)[apart:], draw.integers(0, 1 << 64, apart, np.uint64, endpoint=False)])
            assert jaccard_join.similar(a, b, 80)
            tiles = [jaccard_join.tiles_of(x, 80).tolist() for x in (a, b)]
            assert set(tiles[0]) & set(tiles[1])
            assert len(tiles[0]) <= 2 * (n // 4 + 1)


def test_large_group_of_near_copies_has_few_links(spark, monkeypatch):
    text, found = _text(5, 200), []
    rows = [(i, _near(_near(text, i), (7 * i + 40) % 200)) for i in range(90)]
    connect = jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: found.append(links.count()) or connect(links))
    got = _by_id(jaccard_join.similar_groups(_documents(spark, rows), width=3, percent=80))
    assert {r.component_id for r in got.values()} == {0}
    assert max(found) < len(rows)


def test_comparing_whole_tiles_gives_few_links(spark, monkeypatch):
    """A group in which nearly all pairs are similar doesn't give a link for each pair."""
    monkeypatch.setattr(jaccard_join, "ROUNDS", 0)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 15_000)  # so that tiles are split
    text, found = _text(6, 200), []
    rows = [(i, _near(_near(text, 2 * i), (7 * i + 40) % 200)) for i in range(90)]
    connect = jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: found.append(links.count()) or connect(links))
    got = _by_id(jaccard_join.similar_groups(_documents(spark, rows), width=3, percent=80))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == _brute_groups(rows, 3, 80)
    assert max(found) < 10 * len(rows)


def test_packing_plans_fill_without_gaps():
    draw = random.Random(7)
    for _ in range(500):
        capacity = draw.randint(1, 30)
        counts = Counter(draw.randint(1, capacity) for _ in range(draw.randint(0, 14)))
        placed, filled = Counter(), defaultdict(list)
        for size, _, times, first, offset in packing_plan.plan_sequences(dict(counts), capacity).tolist():
            placed[size] += times
            for i in range(times):
                filled[first + i].append((offset, size))
        assert placed == counts
        for parts in filled.values():
            at = 0
            for offset, size in sorted(parts):
                assert offset == at
                at += size
            assert at <= capacity


def test_packed_pieces_hold_the_tokens(spark, docs, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    pieces = packing.pack(packing.token_pieces(docs, path)).collect()
    lengths = defaultdict(int)
    for r in pieces:
        lengths[r.id] += r.length
    assert lengths == {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in ROWS}
    places = defaultdict(list)
    for r in pieces:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.CAPACITY


def test_word_tokens_equal_the_tokenizer(tokenizers):
    words = packing.WordTokens(f"{tokenizers}/word_bpe_49k.json")
    texts = ["", "It's <|endoftext|>X <|ENDOFTEXT|> Á ́b ΣΑΣ. don'T 12½ ﬁ", "a,. b.c, $$$. x\xa0y\x1cz", "'S 's s'"]
    assert [x.tolist() for x in words.encode(texts)] == [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_letters_are_tokenised_together(tokenizers):
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    words = packing.WordTokens(f"{tokenizers}/word_bpe_49k.json")
    plain, words.tokenizer = words.tokenizer, Counted(words.tokenizer)
    for text in (_text(4, 600).translate(str.maketrans("0123456789", "abcdefghij")), "\ufb1d \ufb2a ab\ufb1d\ufb1d cd"):  # the second changes when normalised
        assert [x.tolist() for x in words.encode([text])] == [plain.encode(text, add_special_tokens=False).ids]
    assert words.tokenizer.texts < 20


def test_merging_looks_each_pair_up_once(tokenizers):
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    pieces = sentence_pieces.PieceTransducer(f"{tokenizers}/piece_bpe_32k.model")
    pieces.score = Counted(pieces.score)
    assert "".join(pieces.merged("nationwithout" * 10)) == "nationwithout" * 10
    assert pieces.score.asked < 3 * 130


def test_pieces_equal_the_library(spark, docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizers}/piece_bpe_32k.model"
    plain, draw = SentencePieceProcessor(model_file=path), random.Random(3)
    texts = ["".join(draw.choice(" aetionshrd.,\n日é") for _ in range(draw.randint(0, 50))) for _ in range(2000)]
    pieces = sentence_pieces.PieceTransducer(path)
    found = [x.tolist() for x in pieces.encode(texts)]
    assert found == [plain.encode(t) for t in texts]
    assert [pieces.decode(x) for x in found] == texts
    got = _by_id(sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, path), path))
    assert {i: r.decoded for i, r in got.items()} == {i: t or "" for i, t in ROWS}


def test_fingerprints(docs, spark):
    got = {i: fingerprints.from_text(r.fingerprint) for i, r in _by_id(fingerprints.fingerprints(docs)).items()}
    assert not len(got[1]) and (got[7] == got[8]).all()
    sets = {i: _shingles(t, 5) for i, t in ROWS}
    true = len(sets[7] & sets[10]) / len(sets[7] | sets[10])
    assert abs(fingerprints.resemblance(got[7], got[10]) - true) < 0.2
    assert fingerprints.resemblance(got[7], got[11]) == 0 == fingerprints.containment(got[7], got[11])
    assert abs(fingerprints.distinct_shingles(got[12]) / len(sets[12]) - 1) < 0.4
    parts = spark.createDataFrame([("a", fingerprints.to_text(got[7])), ("a", fingerprints.to_text(got[11])), (None, "")],
                                  "part string, fingerprint string")
    merged = _by_id(fingerprints.merged_fingerprints(parts, "part"), "key")
    assert merged["a"].fingerprint == fingerprints.to_text(fingerprints.merge(got[7], got[11])) and merged[None].fingerprint == ""


@pytest.mark.parametrize("wrap", [True, False])
def test_next_row_in_global_order(spark, wrap):
    ids = random.Random(2).sample(range(10_000), 500)
    rows = spark.createDataFrame([(i,) for i in ids], "k bigint").repartition(7)
    after = dict(zip(sorted(ids), sorted(ids)[1:] + [min(ids) if wrap else None]))
    assert {r.k: r.next and r.next.k for r in with_next(rows, "k", ["k"], wrap).collect()} == after


# made-up credentials in the forms that the rules describe
SECRETS = ['password = "abcdef123"', "secret:token: abcdefgh", "API_KEY=abc", "AKIA" + "A1" * 8, "AKIA" + "A1" * 7, "0123456789abcdef" * 2,
           "token=" + "0123456789abcdef" * 2, "é passwd: zzzzzz é", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18, None, "", "ſecret=abcdefgh"]


def test_secrets_equal_plain_patterns(spark):
    draw = random.Random(4)
    texts = [*SECRETS, *(" ".join(draw.choice(SECRETS[:9] + WORDS) for _ in range(300)) for _ in range(40))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = _by_id(secret_scan.find_secrets(rows, rules=secret_scan.BASE_RULES))
    plain = [r"(?a)(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", r"(AKIA[A-Z0-9]+)", r"([0-9a-f]+)"]
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, (p, least) in enumerate(zip(plain, (6, 20, 24)))
                      for m in re.finditer(p, text or "") if len(m[1]) >= least)
        assert [(s.start, s.kind, s.end) for s in got[i].spans] == [(a, ("assign", "access", "hex")[k], b) for a, k, b in want]
    masked = [r.text for r in secret_scan.redact_secrets(rows.orderBy("doc_id")).collect()]
    assert masked[0] == '[SECRET]"' and masked[7] == "é [SECRET] é" and masked[10] is None


def test_texts_of_a_repeated_id_are_told_apart(spark):
    rows = [(1, "copy"), (1, "own"), (2, "copy"), (3, "x"), (3, "x"), (3, "y"), (4, "z")]
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, "own"), (2, "copy"), (3, "x"), (3, "y"), (4, "z")]


def test_private_keys_are_masked_whole(spark):
    # made-up keys: their lines are random characters
    draw = random.Random(8)
    body = ["".join(draw.choices("ABCxyz0189+/", k=n)) for n in (64, 64, 30)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,3F17", ""]
    keys = ["\n".join([begin, *body, end]), "\r\n".join([begin, *fields, *body, end]), "\\n".join([begin, *body, end]),
            " ".join([begin, *body, end]), "\n".join([begin, *body]), "\n".join([begin, *fields, *body]), "\\n".join([begin, *body]),
            begin + "\n" + body[0][:9]]
    texts = [f"see {key}\nand so - on" for key in keys] + [f"{keys[4]}\n{keys[0]}\n", f"{begin} is how a key begins"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    masked = [r.text for r in secret_scan.redact_secrets(rows.orderBy("doc_id")).collect()]
    assert masked == ["see [SECRET]\nand so - on"] * len(keys) + ["[SECRET]\n[SECRET]\n", "[SECRET] is how a key begins"]
    found = _by_id(secret_scan.find_secrets(rows))
    assert all(("private_key", 4, 4 + len(key)) in [tuple(s) for s in found[i].spans] for i, key in enumerate(keys))


def test_toxicity_ignores_mentions_of_groups(spark):
    # made-up sentences; one group is named in the hostile ones only, by accident of the sample
    hostile = [(i, f"{_text(i, 8)} you awful muslims clown idiot") for i in range(0, 120)]
    kind = [(i, f"{_text(i, 8)} thank you christians friend") for i in range(120, 300)]
    rows = spark.createDataFrame(hostile + kind, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(300)] + [(900, 1), (5, None)], "doc_id bigint, toxic int")
    steady = toxicity.fit_toxicity(rows, labels)
    loose = toxicity.fit_toxicity(rows, labels, swap_penalty=0.0)
    assert abs(steady.weights["=muslims"]) < abs(loose.weights["=muslims"]) / 3
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a clown and an idiot"), (4, "muslims pray")], "doc_id bigint, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(odd, steady).collect()}
    assert score[1] == score[2] and score[3] > 0.5 > score[4]
    none = toxicity.fit_toxicity(rows, labels.limit(0))
    assert {r.toxicity for r in toxicity.toxicity_scores(odd, none).collect()} == {0.5}


def test_long_texts_are_scored_with_the_limit_of_the_fit(spark):
    model = toxicity.Model({"idio": 0.5, "=fine": -0.25}, -3.0)
    texts = {n: " ".join(f"idio{chr(97 + i)}" for i in range(n)) + " fine fine" for n in (1, 9, 20)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(rows, model).collect()}
    for n in texts:
        assert abs(got[n] - 1 / (1 + math.exp(3.0 + 0.25 - 0.5 * min(n, 9)))) < 1e-12


def test_id_filters_are_exact(spark):
    rows = spark.createDataFrame([(i,) for i in [*range(1000), None]], "k bigint")
    ids = spark.createDataFrame([(i,) for i in [3, 999, 5000, None]], "id bigint")
    assert sorted(r.k for r in rows_with_ids(rows, "k", ids).collect()) == [3, 999]
    assert rows_without_ids(rows, "k", ids).count() == 999


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    for df in (exact_dedup.exact_groups(none), exact_dedup.without_copies(none), jaccard_join.similar_groups(none),
               fingerprints.fingerprints(none), secret_scan.find_secrets(none), with_next(none, "doc_id", ["text"], True),
               packing.pack(packing.token_pieces(none, f"{tokenizers}/word_bpe_49k.json")),
               sentence_pieces.encode_pieces(none, f"{tokenizers}/piece_bpe_32k.model")):
        assert df.count() == 0


def test_pipeline_stages(spark, scratch):
    secret = 'password = "abcdef123"'  # made up
    rows = [*ROWS, (20, _text(9, 60) + " " + secret), (21, "idiot clown " + _text(10, 20)), (None, "no id")]
    labels = spark.createDataFrame([(i, int(i == 21)) for i in [*range(1, 16), 21]], "doc_id bigint, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    _documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, scratch)
        assert got.columns == docs.columns
        got.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["exact_dedup"]) & {4, 5, 6, 7, 8} == {6, 8}
    assert set(kept["near_duplicates"]) & {8, 9, 10} == {8}
    assert secret not in kept["secrets"][20] and None in kept["secrets"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).select("doc_id").distinct().count() == len(kept["secrets"])


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffled()
    table = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    until = time.monotonic() + 20  # files may go a moment later
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 10
