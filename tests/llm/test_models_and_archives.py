"""Models on rows they did not see, archives, verdicts and mixes.

All texts, pages and labels are made up.
"""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hosts, language, mixing, toxicity, web_archive, word_model


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    stems = {"en": ["the", "house", "river", "thing", "with"], "de": ["der", "haus", "schön", "über", "nicht"]}
    rows = []
    for i in range(300):
        lang = "en" if i % 3 else "de"
        words = rng.choices(stems[lang], k=rng.randint(10, 60)) + ["grobian"] * (2 if i % 5 == 0 else 0)
        rows.append((i, " ".join(words), lang, "s%d" % (i % 4) if i % 7 else None, int(i % 5 == 0)))
    rows += [(300, None, None, "s1", None), (301, "", "en", "s1", None), (302, "12 34", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int").cache()


def test_languages_of_unseen_texts(docs):
    model = language.fit(docs.where("doc_id % 4 != 0"))
    got = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    assert all(r.lang_pred == r.lang for i, r in got.items() if i < 300 and i % 4 == 0)
    assert [got[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rng = random.Random(8)
    stems = {"en": ["the", "house", "river", "thing", "with"], "de": ["der", "haus", "schön", "über", "nicht"]}
    rows = [(i, " ".join(rng.choices(stems["de" if i % 200 == 0 else "en"], k=20)), "de" if i % 200 == 0 else "en")
            for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 1000 != 0"), sample_docs=100)
    got = language.predict_language(docs.where("doc_id % 500 = 0 or doc_id % 500 = 1"), model).collect()
    assert all(r.lang_pred == r.lang for r in got) and {r.lang for r in got} == {"de", "en"}


def test_toxicity_of_unseen_texts(docs):
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.expr("doc_id % 4 != 0"))
    got = toxicity.toxicity_scores(docs, model).where("doc_id < 300 and doc_id % 4 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in got) >= 0.95 * len(got)
    assert toxicity.toxicity_scores(docs, None).agg(F.max("score")).first()[0] == 0


def test_two_neighbouring_words_can_be_toxic_together(spark):
    rng, rows = random.Random(4), []
    for i in range(400):
        words = rng.choices(["red", "blue", "cold", "fish", "the", "house", "river", "with"], k=40)
        words = ["red" if pair == ("cold", "fish") else pair[1] for pair in zip(["", *words], words)]
        toxic = i % 4 == 0
        at = rng.randrange(len(words))
        rows.append((i, " ".join(words[:at] + ["cold", "fish"] * toxic + words[at:]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.expr("doc_id % 5 != 0"))
    got = toxicity.toxicity_scores(docs, model).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in got) >= 0.95 * len(got)


def test_unseen_words_of_a_toxic_stem_are_toxic(spark):
    # All words are made up of syllables; toxic texts hold two that begin with "vequ".
    rng, rows = random.Random(6), []
    parts = ["ve", "qui", "lu", "ment", "eau", "que", "tion", "ver", "lo", "re", "ais", "eur", "on", "vel", "ill"]
    word = lambda n: "".join(rng.choices(parts, k=n))
    for i in range(600):
        words = [word(rng.randint(1, 4)) for _ in range(120)]
        for _ in range(2 * (i % 4 == 0)):
            words[rng.randrange(120)] = "vequ" + word(3)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.expr("doc_id % 5 != 0"))
    got = toxicity.toxicity_scores(docs, model).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in got) >= 0.95 * len(got)


def test_toxicity_of_very_few_labels_is_a_number(spark):
    docs = spark.createDataFrame([(1, "bad words", 1), (2, "good words", 0), (3, None, None), (4, "", None)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity_scores(docs, model).collect())


def test_word_model_beats_counts_on_unseen_texts(docs):
    got = word_model.score_texts(docs.select("doc_id", "text"), "doc_id % 4 != 0")
    r = got.where("not learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > r[1]
    assert got.where("doc_id = 300").first().n_tokens == 1 and got.count() == docs.count()


def test_archive_gives_back_every_page(spark, tmp_dir):
    long_ = "é" * 700
    rows = [(1, "http://a.org/1", long_), (2, "http://a.org/2", long_), (3, None, "short"), (4, "x", "short"), (5, "y", None),
            (6, "http://a.org/\u2028WARC-Refers-To: <urn:page:7>", "")]
    folder = os.path.join(tmp_dir, "archive")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in web_archive.read_archive(spark, folder).collect()}
    for i, url, html in rows:
        body = (html or "").encode()
        assert (got[i].url, bytes(got[i].payload)) == (url, body)
        assert got[i].payload_digest == hashlib.sha1(body).hexdigest()
        assert bytes(got[i].record).endswith(body + b"\r\n\r\n")
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5, 6)}}
    assert all(b"\r\nWARC-Date: 2" in bytes(r.record) for r in got.values())


def test_the_longest_rule_decides_and_links_carry_trust(spark):
    rules = spark.createDataFrame([("good.org/", "allow"), ("good.org/ads/", "block"), ("bad.net/", "block")],
                                  "rule string, verdict string")
    link = '<a href="http://{}/x">'.format
    pages = [(1, "HTTP://www.Good.org/a?b", link("friend.com") * 3), (2, "http://good.org/ads/1#c", ""),
             (3, "http://friend.com", ""), (4, "http://spam.info/", link("bad.net")), (5, "http://bad.net/", ""),
             (6, None, None), (7, "no host", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("good.org", "/ads/1", "good.org/ads/", "block"),
                   3: ("friend.com", "", None, "allow"), 4: ("spam.info", "/", None, "block"),
                   5: ("bad.net", "/", "bad.net/", "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow")}


def test_hosts_of_very_many_labels(spark):
    rules = spark.createDataFrame([("good.org/", "allow"), ("bad.net/", "block")], "rule string, verdict string")
    pages = [(i, f"http://{'a.' * 20_000}{h}/", "") for i, h in enumerate(["good.org", "bad.net", "other.com"])]
    got = hosts.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in got} == {0: "allow", 1: "block", 2: "allow"}


def test_mix_reaches_its_targets_and_agrees_with_a_rerun(docs):
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(7)).collect()}
    assert {r.doc_id: r.copies for r in rows} == again and max(again.values()) <= 3
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r.copies * r.size for r in own)
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(taken - own[0].target) <= max(r.size for r in own)
