"""Quality rules with cutoffs that provably lose few good documents.

Each rule compares one share of a text (symbols, repeated lines, repeated phrases, capitals)
with a cutoff. The cutoffs come from documents labelled good or bad, separately for each
stratum, such as a language:

* A cutoff is admissible if the exact binomial bound on the good documents beyond it shows
  that it rejects at most its part of ``MOST_LOST``. The confidence is corrected for the
  number of cutoffs that are tested, so all limits hold together.
* All labelled documents count. Shares are compared in parts per million, rounded up, so the
  number of cutoffs stays bounded however many documents there are.
* Looser cutoffs than an admissible one are admissible too. Of these the one that catches the
  most bad documents for the good ones it loses is taken.

A stratum with too few labels for any bound takes the cutoffs of all strata together; their
limit holds for the whole, not for that stratum alone.
Everything runs on built-in functions: texts are measured row by row, without a shuffle.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.llm.tables import read_corpus, stored

BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: More than the words of the longest text that a row can hold, and the bits of a positive number above them.
PLACES = 1 << 30
HASH_BITS = (1 << 63) - PLACES
#: Rules that hold for every document: fewest words, and most words in repeated phrases (percent).
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Largest share of a stratum's good documents that all cutoffs together may lose, and the chance that this fails.
MOST_LOST, RISK = 0.05, 0.05
#: Steps from no to all of a text in which shares are compared.
STEPS = 1_000_000
#: Above every share.
NO_CUTOFF = 2 * STEPS
#: Bad documents that a cutoff must catch for each good one that it loses.
WORTH_OF_GOOD = 10
#: The shares that rules look at. A document is rejected if one is above its cutoff.
SHARES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
}
EVERYWHERE = "all strata"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of the whole text (``MEASURES``), which replace columns of the same names.

    Words are separated by blanks, tabs and line breaks. ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in three-word phrases that the text has twice
    or more. A NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blanks = F.lit(" \t\n\x0b\f\r")
    bare = F.btrim(text, blanks)
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, blanks) != "")
    # each step is a projection of its own, so that what it makes is made once for a row
    kept = [c for c in docs.columns if c not in MEASURES]
    split = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("_row"), text.alias("_text"), F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANKS + "+")).alias("_words"),
                        lines.alias("_lines"))
    word = lambda i: F.get("_words", i)
    # a number for each phrase: some bits of a hash of its words, then its place
    places = F.transform("_words", lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2)).bitwiseAND(HASH_BITS).bitwiseOR(i))
    ranked = split.select("*", F.sort_array(places).alias("_places"))
    # where a hash is there twice, its numbers are neighbours and differ in their places only
    near = F.filter("_places", lambda p, i: (p - F.get("_places", i - 1) < PLACES) | (F.get("_places", i + 1) - p < PLACES))
    likely = ranked.select("*", F.transform(near, lambda p: p.bitwiseAND(PLACES - 1).cast("int")).alias("_likely"))
    # the few phrases whose hash is there twice are compared word for word
    phrase = lambda i: F.concat(word(i), F.lit(" "), word(i + 1), F.lit(" "), word(i + 2))
    exact = likely.select("*", F.sort_array(F.filter(F.transform("_likely", lambda i: F.struct(phrase(i).alias("phrase"), i.alias("at"))),
                                                     lambda x: x["phrase"].isNotNull())).alias("_phrases"))
    twice = F.filter(F.zip_with("_phrases", F.slice("_phrases", 2, F.greatest(F.size("_phrases"), F.lit(1))),
                                lambda a, b: F.when(a["phrase"] == b["phrase"], F.array(a["at"], b["at"]))), F.isnotnull)
    starts = F.sort_array(F.array_distinct(F.flatten(twice)))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")), lambda s: s["n"])
    return exact.select(
        *[F.col("_row")[c].alias(c) for c in kept], F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"), F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def _share(rule: str) -> Column:
    """The share in ``STEPS``, rounded up: it is above a whole number of steps exactly if the share itself is."""
    part, whole = SHARES[rule].split(" / ")
    return F.when(F.col(whole) > 0, F.expr(f"({STEPS} * {part} + {whole} - 1) div {whole}")).otherwise(F.lit(0).cast("long"))


def most_losses(n: Column, share: float, risk: Column) -> Column:
    """The most of ``n`` good documents that may lie beyond a cutoff which then, but for ``risk``, loses at
    most ``share`` of all good ones; -1 if ``n`` is too small.

    It is the largest k for which k or fewer of n have a probability of at most ``risk`` when each is
    lost with probability ``share``.
    """
    terms = F.sequence(F.lit(0), F.ceil(n * share).cast("int"))
    start = F.struct((n * log(1 - share)).alias("log"), F.lit(0.0).alias("sum"), F.lit(-1).alias("k"))

    def add(s: Column, i: Column) -> Column:
        total = s["sum"] + F.exp(s["log"])
        odds = F.ln((n - i) * (share / (1 - share)) / (i + 1))
        return F.struct((s["log"] + odds).alias("log"), total.alias("sum"), F.when(total <= risk, i).otherwise(s["k"]).alias("k"))

    return F.aggregate(terms, start, add, lambda s: s["k"])


def choose_cutoffs(measured: DataFrame, most_lost: float = MOST_LOST, risk: float = RISK) -> DataFrame:
    """``stratum, rule, cutoff`` from labelled documents (``stratum, good`` and their measures).

    Rows are those strata and rules whose labels allow a bound; ``cutoff`` is in ``STEPS``, and NULL where no admissible
    cutoff is worth its losses. The stratum ``all strata`` stands for all documents.
    """
    shares = F.create_map(*[x for r in SHARES for x in (F.lit(r), _share(r))])
    rows = (measured.select("good", "stratum", F.explode(shares).alias("rule", "value"))
            .select("good", F.explode(F.array(F.concat(F.lit("="), "stratum"), F.lit(EVERYWHERE))).alias("stratum"), "rule", "value")
            .groupBy("stratum", "rule", "value").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    of_rule = Window.partitionBy("stratum", "rule")
    beyond = of_rule.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    tested = stored(rows.select("stratum", "rule", "value", F.sum("good").over(of_rule).alias("n"),
                                F.coalesce(F.sum("good").over(beyond), F.lit(0)).alias("lost"),
                                F.coalesce(F.sum("bad").over(beyond), F.lit(0)).alias("caught")), "cutoffs-tested")
    bounds = tested.groupBy("stratum", "rule").agg(F.max("n").alias("n"))
    each = F.lit(risk) / F.greatest(F.lit(1), F.count("*").over(Window.partitionBy()))  # at most one row per stratum and rule
    bounds = bounds.withColumn("risk", each).select("stratum", "rule", most_losses(F.col("n"), most_lost / len(SHARES), F.col("risk")).alias("most"))
    gain = F.col("caught") - WORTH_OF_GOOD * F.col("lost")
    good = (F.col("lost") <= F.col("most")) & (gain > 0)
    return (tested.join(bounds.where("most >= 0"), ["stratum", "rule"]).groupBy("stratum", "rule")
            .agg(F.max_by("value", F.when(good, F.struct(gain, "value"))).alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
                  label_col: str = "quality") -> DataFrame:
    """``id``, the measures of the text, ``base_failed`` and ``kept`` of every row.

    ``labels`` give 1 for good and 0 for bad documents; NULL labels and ids are left out. Without labels,
    or with too few for a bound, only the fixed rules decide. A NULL stratum is one of its own. Rows that
    repeat an id are judged each by its own text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"))
    measured = stored(text_measures(rows).drop("text"), "text-measures")
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")))
    cutoffs = stored(choose_cutoffs(measured.join(known, "id")), "cutoffs")
    overall = {r.rule: r.cutoff for r in cutoffs.where(F.col("stratum") == EVERYWHERE).collect()}  # one for each rule
    own = (cutoffs.where(F.col("stratum") != EVERYWHERE).groupBy(F.expr("substring(stratum, 2)").alias("stratum"))
           .agg(F.map_from_entries(F.collect_list(F.struct("rule", F.coalesce("cutoff", F.lit(NO_CUTOFF))))).alias("own")))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    above = F.lit(False)
    for rule in SHARES:
        cutoff = F.coalesce(F.col("own")[rule], F.lit(overall.get(rule)).cast("long"), F.lit(NO_CUTOFF))
        above = above | (_share(rule) > cutoff)
    return (measured.join(F.broadcast(own), "stratum", "left")  # strata with hundreds of labels only
            .select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
                    (~base_failed & ~above).alias("kept"), "n_lines", "n_capitals"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measures and whether the quality rules keep it."""
    return (judge_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
            .withColumnRenamed("id", "doc_id"))
