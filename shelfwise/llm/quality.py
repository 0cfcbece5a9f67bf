"""Quality of texts by weakly supervised rules.

Simple rules vote that a text is good or bad, or abstain.  Nobody labels the
texts: expectation-maximisation over all texts estimates how often each rule
is right, and with that each text's probability of being good.  Everything is
a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
RULES = ["symbols", "word_length", "repeated_lines", "repeated_words", "length", "capitals"]


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in windows of eight words that the
    text has twice or more) and ``n_capitals`` (A-Z).  A null text is empty."""
    keep = [F.col(c) for c in docs.columns if c != text_column]
    text = F.coalesce(F.col(text_column), F.lit(""))
    pieces = docs.select(*keep, text.alias("_t"), F.split(text, _SPACE).alias("_p"))
    hashed = pieces.select(
        *keep, F.filter("_p", lambda w: w != "").alias("_w"),
        (F.length("_t") - F.size("_p") + 1).cast("long").alias("word_chars"),
        F.regexp_count("_t", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_t", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    words = hashed.select(
        *keep, F.size("_w").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_w", lambda w: F.xxhash64(w)).alias("_w"))
    windows = words.withColumn("_h", F.when(
        F.size("_w") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("_w") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_w", i, WINDOW)))))
    ordered = windows.withColumn("_s", F.when(
        F.size(F.array_distinct("_h")) < F.size("_h"),
        F.array_sort(F.transform("_h", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    twice = F.filter("_s", lambda e, k: (F.get("_s", k + 1)["x"] == e["x"])
                     | ((k > 0) & (F.get("_s", F.greatest(k - 1, F.lit(0)))["x"] == e["x"])))
    places = ordered.withColumn("_r", F.array_sort(F.transform(twice, lambda e: e["i"])))
    repeated = F.aggregate(
        F.transform("_r", lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_r", k + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda a, x: a + x)
    return places.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")) \
        .drop("_w", "_h", "_s", "_r")


def votes() -> dict[str, Column]:
    """Each rule's vote on the measures: 1 good, -1 bad, 0 abstains."""
    words = F.greatest("n_words", F.lit(1))

    def vote(value, good, bad):
        return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)
    return dict(zip(RULES, [
        vote(F.col("n_symbols") / words, 0.02, 0.1),
        vote(F.abs(F.col("word_chars") / words - 6), 2.5, 4),
        vote(F.col("n_dup_lines") / words, 0.0, 0.01),
        vote(F.col("n_repeat_words") / words, 0.05, 0.2),
        vote(-F.col("n_words"), -60, -30),
        vote(F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), 0.1, 0.3)]))


def fit_rules(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list]:
    """Share of good texts, and for each rule the probabilities that it votes
    bad, abstains or votes good, for bad and for good texts.

    ``patterns`` are distinct vote patterns with their numbers of texts: at
    most three to the power of the number of rules, for any input."""
    n = len(patterns[0][0]) if patterns else 0
    good, table = 0.8, [((0.6, 0.2, 0.2), (0.05, 0.15, 0.8))] * n
    for _ in range(rounds if patterns else 0):
        # Prior counts keep a rule from turning against what it says.
        sums = [[[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]] for _ in range(n)]
        total, mass = 2.0, 1.6
        for votes_, count in patterns:
            p = _posterior(votes_, good, table)
            total, mass = total + count, mass + p * count
            for s, v in zip(sums, votes_):
                s[0][v + 1] += (1 - p) * count
                s[1][v + 1] += p * count
        before, good = good, mass / total
        table = [tuple(tuple(x / sum(kind) for x in kind) for kind in s) for s in sums]
        if abs(good - before) < 1e-9:
            break
    return good, table


def _posterior(votes_, good, table) -> float:
    odds = math.log(good / (1 - good)) + sum(
        math.log(kinds[1][v + 1] / kinds[0][v + 1]) for kinds, v in zip(table, votes_))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` (with ``text``) with the measures instead of the text, ``p_good``
    and ``good`` (``p_good`` of at least ``least``).  Columns that have the name
    of a measure are replaced.  An empty table gives an empty result."""
    ensure_checkpoint_dir(docs.sparkSession)
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "p_good", "good"]
    measured = text_measures(docs.drop(*own)).checkpoint()
    rules = votes()
    patterns = measured.groupBy(*[v.alias(k) for k, v in rules.items()]).count().collect()
    good, table = fit_rules([(tuple(r[k] for k in rules), r["count"]) for r in patterns])
    odds = F.lit(math.log(good / (1 - good)))
    for vote, (bad_, good_) in zip(rules.values(), table):
        weight = [math.log(g / b) for b, g in zip(bad_, good_)]
        odds = odds + F.when(vote < 0, weight[0]).when(vote > 0, weight[2]).otherwise(weight[1])
    return (measured.withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("good", F.col("p_good") >= least))
