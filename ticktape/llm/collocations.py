"""Phrases whose words occur together far more often than by chance.

Phrases are counted level by level, from two words up. A phrase can only be frequent if the
phrases without its last and without its first word are, so each level looks at those alone:

1. Frequent phrases are kept as double-array tries. A state is a phrase, and the arrays lead
   from a state and a word to the state of the phrase with that word behind it.
2. All positions of all texts hold the state of the phrase that starts there. One numpy step
   moves every position on to the next level. Positions where no longer
   phrase can start or end are left out.
3. Where two neighbouring positions both hold a state, the phrase over both is a candidate.
   Tasks count their candidates and deal the counts into buckets, which Spark gathers to be added up.

Tries are built in parts, by many tasks, and broadcast in runs of bounded size, so memory does not grow
with the number of phrases. Texts are read as words twice; from then on only numbers are. Words and
states travel as the bytes of whole numpy arrays, many texts to a row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.llm.neighbours import with_places
from ticktape.llm.tables import read_corpus, release_memory, stored, stored_in_turn

#: A mark that no phrase reaches over.
MARK = re.compile(r"[.,;:!?\n-\r]")
#: For each byte: 0 for a blank, 1 within a word, 2 for a mark; and the byte with A-Z as a-z.
KIND = np.array([0 if chr(b) in " \t" else 2 if MARK.match(chr(b)) else 1 for b in range(256)], np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LEAST_COUNT, MOST_WORDS, TOP = 100, 5, 2000
#: Words, or steps of a trie, that are broadcast at once.
PART = 4_000_000
#: Steps of a trie that one task places.
PLACED = 100_000
#: Slots of a trie for each of its steps.
SPARE = 4
#: Bytes of text that are split at once, and candidates that are counted at once.
TEXT_BYTES, COUNTED = 8 << 20, 2_000_000
#: Words of the corpus for each bucket of candidates.
BUCKET_WORDS = 2_000_000


class TriePart(NamedTuple):
    """Steps from the states ``low`` up to ``low + len(base)``; the state behind slot i is ``first + i``.

    ``check`` holds for each slot the state that leads there, counted from 1 at ``low``.
    """

    low: int
    first: int
    base: np.ndarray
    check: np.ndarray

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The next state for each state and word, 0 where there is none."""
        place = states - self.low
        own = (place >= 0) & (place < len(self.base))
        place[~own] = 0
        slot = self.base[place].astype(np.int64) + words
        own &= (slot >= 0) & (slot < len(self.check))
        slot[~own] = 0
        return np.where(own & (self.check[slot] == place + 1), self.first + slot, 0)


class TrieRun(NamedTuple):
    """Parts of a trie that are broadcast together: the first and last, and the lowest parent, first state and slots."""

    part: int
    last: int
    low: int
    first: int
    slots: int


def place_steps(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A slot for each step (sorted by parent) such that the steps of a parent lie as far apart as their words.

    Families are placed where all their slots are free, the largest first, at drawn places in an array that
    stays mostly empty. Single steps then fill the lowest slots that are left.
    """
    start = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
    sizes = np.diff(np.r_[start, len(parents)])
    slots = np.zeros(len(parents), np.int64)
    draw = np.random.default_rng(0)
    used = np.zeros(SPARE * len(parents) + int(words.max()) + 2, bool)
    for i in np.argsort(-sizes, kind="stable")[:int((sizes > 1).sum())]:
        own = words[start[i]:start[i] + sizes[i]].astype(np.int64)
        own -= own.min()
        at = np.zeros(0, np.int64)
        while not len(at):
            tries = draw.integers(0, len(used) - own.max(), 16)
            at = tries[~used[tries[:, None] + own].any(axis=1)]
            if not len(at):
                used = np.append(used, np.zeros(len(own), bool))  # a family always fits in the end
        used[own + at[0]] = True
        slots[start[i]:start[i] + sizes[i]] = own + at[0]
    single = start[sizes == 1]
    slots[single] = np.flatnonzero(~used)[:len(single)]
    return slots


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task (``lang, text`` and more), ordered by language, in tables of about ``TEXT_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= TEXT_BYTES:
            table, held, size = pa.Table.from_batches(held).sort_by("lang").combine_chunks(), [], 0
            yield table
    if size:
        yield pa.Table.from_batches(held).sort_by("lang").combine_chunks()
    release_memory()


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words and marks of ``texts`` with A-Z as a-z, a mark behind each text; and where each text's begin and end."""
    closed = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b".", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    ends = np.frombuffer(closed.buffers()[1], np.int64)[:len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2], np.uint8)[:ends[-1]]
    kind = KIND[data]
    inside = kind > 0
    first = inside.copy()
    first[1:] &= (kind[1:] == 2) | (kind[:-1] != 1)
    start = np.flatnonzero(first[inside])
    tokens = pa.Array.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(np.append(start, np.count_nonzero(inside))), pa.py_buffer(LOWER[data[inside]])])
    return tokens, np.searchsorted(np.flatnonzero(first), ends)


def _by_language(table: pa.Table) -> Iterator[tuple[str, pa.Array]]:
    """Each language of a table ordered by language, with its words and marks."""
    tokens, ends = split_texts(table["text"].combine_chunks())
    at = 0
    for found in table["lang"].combine_chunks().value_counts().to_pylist():
        yield found["values"], tokens[int(ends[at]):int(ends[at + found["counts"]])]
        at += found["counts"]


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, a`` of ``texts`` (``lang, text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            for lang, tokens in _by_language(table):
                found = tokens.value_counts()
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(found)), found.field("values").cast(pa.binary()).cast(pa.string()),
                                                  found.field("counts")], ["lang", "word", "a"])

    counts = texts.mapInArrow(count, "lang string, word string, a bigint").groupBy("lang", "word").agg(F.sum("a").alias("a"))
    return counts.where(~F.col("word").rlike(f"^{MARK.pattern}$"))


def number_words(texts: DataFrame, words: DataFrame, n_words: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``words, states`` of many texts to a row: the numbers of their frequent ``words`` (``lang, word, state``), else 0.

    Every text ends with 0. The first states are the words themselves, so ``states`` is NULL.
    """
    spark = texts.sparkSession
    rows = texts.withColumn("words", F.lit(None).cast("array<int>"))
    for low in range(1, max(n_words, 1) + 1, PART):
        chosen = words.where(F.col("state").between(low, low + PART - 1)).select("lang", "word", "state").toArrow()  # ``PART`` rows at most
        numbers = {}
        for lang in chosen["lang"].unique().to_pylist():
            own = chosen.filter(pc.equal(chosen["lang"], lang))
            numbers[lang] = (own["word"].combine_chunks().cast(pa.large_binary()), np.append(own["state"].to_numpy(), 0).astype(np.int32))
        known, last = spark.sparkContext.broadcast(numbers), low + PART > n_words

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _gathered(batches):
                found = []
                for lang, tokens in _by_language(table):
                    if lang in known.value:
                        listed, states = known.value[lang]
                        coded = tokens.dictionary_encode()
                        place = pc.index_in(coded.dictionary, value_set=listed).fill_null(len(listed)).to_numpy()
                        found.append(states[place][coded.indices.to_numpy()])
                    else:
                        found.append(np.zeros(len(tokens), np.int32))
                flat = np.concatenate(found)
                if table["words"].null_count < len(table):
                    flat = flat + table["words"].combine_chunks().flatten().to_numpy()
                if last:
                    flat = flat[(flat > 0) | np.r_[True, flat[:-1] > 0]]  # one 0 parts words as well as many
                    yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.nulls(1, pa.binary())], ["words", "states"])
                else:
                    ends = split_texts(table["text"].combine_chunks())[1]
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                    yield from table.set_column(table.schema.get_field_index("words"), "words", lists).to_batches()

        rows = store(rows.mapInArrow(number, "words binary, states binary" if last else "lang string, text string, words array<int>"))
        known.destroy()
    return rows


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]]:
    """For each row its words, states and next states (if any), and where two neighbours both hold a state."""
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], np.int32)
            states = words.astype(np.int64) if row["states"] is None else np.frombuffer(row["states"], np.int64)
            following = np.frombuffer(row["next"], np.int64) if row.get("next") else None
            yield words, states, following, np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
    release_memory()


def _add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs or the sum of its counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    sums = np.diff(np.r_[first, len(keys)]) if counts is None else np.add.reduceat(counts, first) if len(first) else counts
    return keys[first], sums


def _dealt(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values`` cut at ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def count_candidates(rows: DataFrame, n_words: int, buckets: int, least: int) -> DataFrame:
    """``parent, word, a`` of the phrases one word longer than those of ``rows`` that occur ``least`` times or more."""
    span = n_words + 1

    def deal(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = _add_up(np.concatenate(held))
        bucket = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
        ends = np.r_[0, np.cumsum(np.bincount(bucket, minlength=buckets))]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), _dealt(keys[order], ends), _dealt(counts[order].astype(np.int32), ends)],
                                          ["bucket", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for words, states, _, at in _positions(batches):
            held.append(states[at] * span + words[at + 1])
            size += len(at)
            if size >= COUNTED:
                yield deal(held)
                held, size = [], 0
        if size:
            yield deal(held)

    def add(table: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table[c]]) for c, t in (("keys", np.int64), ("counts", np.int32)))
        keys, counts = _add_up(keys, counts.astype(np.int64))
        keys, counts = keys[counts >= least], counts[counts >= least]
        return pa.table({"parent": keys // span, "word": (keys % span).astype(np.int32), "a": counts})

    return (rows.mapInArrow(count, "bucket int, keys binary, counts binary").groupBy("bucket")
            .applyInArrow(add, "parent bigint, word int, a bigint"))


def build_trie(steps: DataFrame, n_states: int) -> tuple[DataFrame, list[TrieRun]]:
    """Give the steps (``parent, word, a``) their ``state``, and list the runs of parts to broadcast."""
    parts = -(-steps.count() // min(PLACED, PART))
    span = -(-(n_states + 1) // parts)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("parent", "ascending"), ("word", "ascending")])
        return table.append_column("slot", pa.array(place_steps(table["parent"].to_numpy(), table["word"].to_numpy())))

    placed = stored(steps.withColumn("part", F.floor(F.col("parent") / span).cast("int")).groupBy("part")
                    .applyInArrow(build, "parent bigint, word int, a bigint, part int, slot bigint"), "trie-slots")
    runs, offsets, first, held = [], [], 1, 0
    for r in placed.groupBy("part").agg(F.max("slot").alias("top"), F.count("*").alias("n")).orderBy("part").collect():  # one row for each part
        held += r.n
        if runs and held <= PART and (r.part + 1) * span - runs[-1].low <= SPARE * PART:
            runs[-1] = runs[-1]._replace(last=r.part, slots=first + r.top + 1 - runs[-1].first)
        else:
            runs.append(TrieRun(r.part, r.part, r.part * span, first, r.top + 1))
            held = r.n
        offsets.append((r.part, first))
        first += r.top + 1
    offsets = F.broadcast(steps.sparkSession.createDataFrame(offsets, "part int, first bigint"))
    return placed.join(offsets, "part").withColumn("state", F.col("slot") + F.col("first")), runs


def advance(rows: DataFrame, trie: DataFrame, runs: list[TrieRun], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Move the state at every position on to phrases of one word more; ``words`` then holds the last word of each."""
    spark = rows.sparkSession
    moved = rows.withColumn("next", F.lit(None).cast("binary"))
    for run in runs:
        steps = trie.where(F.col("part").between(run.part, run.last)).select("parent", "word", "state").toArrow()  # about ``PART`` rows at most
        parent, word, slot = steps["parent"].to_numpy() - run.low, steps["word"].to_numpy(), steps["state"].to_numpy() - run.first
        base, check = np.full(int(parent.max()) + 1, -1 << 31, np.int32), np.zeros(run.slots, np.int32)
        base[parent], check[slot] = slot - word, parent + 1
        part_of, last = spark.sparkContext.broadcast(TriePart(run.low, run.first, base, check)), run == runs[-1]

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words, states, before, at in _positions(batches):
                following = np.zeros(len(states), np.int64) if before is None else before.copy()
                following[at] += part_of.value.step(states[at], words[at + 1])
                if not last:
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (words, states, following)], ["words", "states", "next"])
                    continue
                # a longer phrase needs two neighbours, and one 0 parts them from others
                held = np.r_[False, following > 0, False]
                held = held[1:-1] & (held[2:] | held[:-2])
                keep = held | np.r_[False, held[:-1]]
                if held.any():
                    yield pa.RecordBatch.from_arrays([pa.array([x[keep].tobytes()], pa.binary()) for x in (np.append(words[1:], np.int32(0)), np.where(held, following, 0))],
                                                     ["words", "states"])

        moved = store(moved.mapInArrow(step, "words binary, states binary" + ", next binary" * (not last)))
        part_of.destroy()
    return moved


def frequent_phrases(texts: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame]:
    """``lang, words, a`` of all phrases of ``texts`` (``lang, text``) that occur ``least`` times or more, and
    ``lang, n``: the words of each language."""
    counts = stored(count_words(texts), "word-counts")
    sizes = stored(counts.groupBy("lang").agg(F.sum("a").alias("n")), "language-sizes")
    buckets = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS
    words = stored(with_places(counts.where(F.col("a") >= least).withColumn("tree", F.lit("")), ["lang", "word"])
                   .select("lang", "word", "a", (F.col("place") + 1).alias("state")), "frequent-words")
    n_words = n_states = words.count()
    level = words.select("state", "lang", F.array("word").alias("words"), "a")
    found = [level]
    with stored_in_turn(texts.sparkSession, "phrase-states") as store:
        rows = number_words(texts, words, n_words, store)
        for size in range(2, most_words + 1):
            steps = stored(count_candidates(rows, n_words, buckets, least), "frequent-phrases")
            if steps.isEmpty():
                break
            trie, runs = build_trie(steps, n_states)
            last = words.select(F.col("state").alias("word"), F.col("word").alias("last"))
            level = stored(trie.join(level.select(F.col("state").alias("parent"), "lang", "words"), "parent").join(last, "word")
                           .select("state", "lang", F.concat("words", F.array("last")).alias("words"), "a"), "phrases")
            found.append(level)
            n_states = runs[-1].first + runs[-1].slots
            if size < most_words:
                rows = advance(rows, trie, runs, store)
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases.drop("state"), sizes


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                 most_words: int = MOST_WORDS, top: int = TOP, absorbed: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the count of the phrase, ``l`` and ``r`` those of its two parts where it is cut, ``n`` all words of the
    language. ``score`` is 1000 times the ratio of ``a`` to the count expected by chance, rounded down, at the cut
    where it is lowest (of equal ones the first). A phrase is left out if a longer one that holds it has at least
    ``absorbed`` percent of its count. A-Z count as a-z. A NULL text is empty, a NULL language is ``und``; texts
    without frequent phrases give no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    phrases, sizes = frequent_phrases(texts, least, most_words)
    phrases = stored(phrases.select("lang", F.array_join("words", " ").alias("phrase"), "words", "a"), "counted-phrases")
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    cuts = (phrases.where(F.size("words") > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "cut", F.size("words").alias("size"), F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
                    F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"))
            .join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).join(sizes, "lang"))
    cuts = stored(cuts, "phrase-cuts")
    # a phrase in a longer one is also in one that is longer by a word, which occurs at least as often
    longer = lambda part, count, cut: (cuts.where((F.col("cut") == cut) & (100 * F.col("a") >= absorbed * F.col(count)))
                                       .select("lang", F.col(part).alias("phrase")))
    within = longer("rest", "r", F.lit(1)).union(longer("first", "l", F.col("size") - 1))
    score = F.expr("1000 * cast(a AS decimal(19, 0)) * cast(n AS decimal(14, 0)) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).join(within, ["lang", "phrase"], "left_anti"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of two to five words in each language of the documents."""
    return collocations(read_corpus(spark, data_dir, "documents"))
