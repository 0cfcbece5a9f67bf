"""Operators on texts against plain Python versions.  All texts are made up."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, near_copies, quality, repeated_lines

SCHEMA = "doc_id long, text string, score string, key string"
SPACES = "[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)] + ["École", "año", "Tag"]
    base = [" ".join(rng.choices(words, k=n)) for n in (60, 90, 150, 40)]
    rows = [(i, base[i % 4]) for i in range(12)]
    for i in range(12, 40):
        edited = base[i % 4].split()
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        rows.append((i, " ".join(edited)))
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one two"), (44, "ONE two"), (45, "one"),
             (46, " ".join(rng.choices(words, k=20_000))), (47, "a b c d e f g h " * 40)]
    return spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA).repartition(3).cache()


def test_near_copies_equal_all_pairs(docs):
    for k, percent in ((4, 85), (5, 80)):
        sets, label = {}, {}
        for r in docs.collect():
            w = re.findall(SPACES, lower(r.text))
            sets[r.doc_id] = {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()
            label[r.doc_id] = r.doc_id
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in near_copies.near_copy_groups(docs, words=k, percent=percent).collect()}
        assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_sets_without_a_similar_one_stay_in_their_task(spark, monkeypatch):
    # Made-up texts: beginnings of one text share all their n-grams, but differ too much in length to link.
    words = ["v%d" % i for i in range(640)]
    rows = [(i, " ".join(words[:20 << i])) for i in range(6)] + [(6, " ".join(["other", *words[1:]]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    moved, kind = [], type(texts)
    plain = kind.dropDuplicates

    def spy(df, subset=None):
        if "grams" in df.columns:
            moved.append(df.count())
        return plain(df, subset)
    monkeypatch.setattr(kind, "dropDuplicates", spy)
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(texts).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}
    assert moved and max(moved) == 2


def test_tables_of_repeated_ngrams_are_as_large_as_their_content(spark):
    # Made-up texts of single words: one is in 100 documents, 100 in two each, 1000 in one.
    words = ["often"] * 100 + ["twice%d" % (i // 2) for i in range(200)] + ["once%d" % i for i in range(1000)]
    texts = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string").repartition(12)
    rarity = near_copies._rarity(texts, 1)
    grams = np.concatenate([np.concatenate(s) for _, s in near_copies._sets(
        [pa.record_batch([pa.array([0] * len(words)), pa.array(words)], ["doc_id", "text"])], 1)])
    levels = rarity.levels(grams)
    assert set(levels[:100]) == {2} and levels[100:300].min() >= 1
    assert (levels[300:] == 0).mean() > 0.8
    assert sum(t.held.nbytes for t in rarity.tables) < 2000


def test_benchmark_windows_equal_a_plain_search(spark, docs):
    def split(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [("b1", " ".join(texts[0].split()[5:25])), ("b2", "One, TWO!"), ("b3", None), ("b4", "not there at all"),
             ("b5", " ".join(texts[3].split()[-12:]))]
    windows = [(i, w[j:j + 10]) for i, t in items if (w := split(t)) for j in range(max(1, len(w) - 9))]
    expected = {}
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for item, window in windows:
            for j in range(len(w) - len(window) + 1):
                if w[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(item)
        expected[i] = (len(w), len(hit), sorted(found))
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == expected


def test_measures_equal_plain_counts(docs):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for r in docs.collect():
        text = r.text or ""
        w = re.findall(SPACES, text)
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        n, covered = Counter(windows), set()
        for i, x in enumerate(windows):
            if n[x] > 1:
                covered |= set(range(i, i + 8))
        g = got[r.doc_id]
        assert (g.n_words, g.word_chars, g.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_repeated_passage_stays_in_the_first_document_only(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"first own words here now.\n{passage}\nend of the first"), (2, f"second\n{passage}\nend of two"),
            (3, "nothing shared at all"), (4, None), (None, "no id")]
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (rows[0][1], 0) and got[3] == (rows[2][1], 0) and got[4] == (None, 0) and got[None] == ("no id", 0)
    assert got[2][1] == 60 and "p30" not in got[2][0] and got[2][0].startswith("second") and "end of two" in got[2][0]


def test_repeated_passage_is_found_in_the_middle_of_a_line(spark):
    for passage in (" ".join(f"p{i}" for i in range(60)),
                    " ".join(f"p{i}" + "." * (i % 13 == 12) for i in range(60))):
        rows = [(1, f"{passage} and the rest of the first")]
        rows += [(i, " ".join(f"own{i}x{j}" for j in range(i)) + f" {passage} then end{i}") for i in range(2, 15)]
        got = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(
            spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got[1].n_removed == 0
        for i in range(2, 15):
            assert got[i].n_removed >= 30 and "p30 " not in got[i].text
            assert got[i].text.startswith(f"own{i}x0 ") and got[i].text.endswith(f"then end{i}")


def test_repeated_passage_of_short_lines_is_removed(spark):
    menu = "\n".join(f"dish{i} with rice" for i in range(20))
    rows = [(1, f"our own menu\n{menu}"), (2, f"another house\n{menu}\nopen daily")]
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("another house\nopen daily", 60)}


def test_empty_tables_give_empty_results(docs):
    none = docs.where(F.lit(False))
    assert near_copies.near_copy_groups(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert repeated_lines.remove_repeated_lines(none).count() == 0
    assert decontaminate.contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
