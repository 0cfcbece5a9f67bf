"""Rearranged texts, draws and vector matches against plain Python versions.

All texts and vectors are made up.
"""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import fill_middle, queries, resampling, top_matches


def digits(text):
    h = hashlib.sha256(text.encode()).hexdigest()
    return [int(h[i:i + 8], 16) for i in (0, 8, 16, 24)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with odd rows: nulls, empty and long texts, repeats, other columns."""
    place = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(11)
    words = ["alpha", "Beta", "naïve", "日本", "x1", "the", "a" * 40, "é" * 70, "Zu"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) + rng.choice(["", "!", "\n\t", "😀"]) for _ in range(150)]
    texts += [None, "", " ", "a<S>b and more", "<P", "P>", "<", " ".join(rng.choices(words, k=30_000)), texts[0], texts[0]]
    docs = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, rank string, form string").repartition(3).write.parquet(
        f"{place}/documents.parquet")
    spark.createDataFrame([("b1", "the alpha naïve Zu"), ("b2", None), ("b3", "x1 x1 x1, the")],
                          "item_id string, text string").write.parquet(f"{place}/benchmark.parquet")
    vectors = [(i, [round(rng.gauss(0, 0.3), 3) for _ in range(8)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)] + [(350, None), (351, [1.0, None]), (400, [float("nan")] * 8),
                                                               (450, [float("inf")] * 8), (500, []), (550, [0.5, 0.5]), (551, [0.1, 0.0])]
    spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, row int").repartition(
        4).write.parquet(f"{place}/embeddings.parquet")
    return place


def test_middles_move_and_come_back(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = {}
    for i, text in texts.items():
        units, h = re.findall(r"[A-Za-z]+|[^A-Za-z]", text), digits(f"1:{i}")
        n = len(units)
        a, b = sorted(x % (n + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected[i] = (n, "plain", None, None, sha(text), sha(text))
        else:
            spm = h[3] % 100 < 20
            out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
            expected[i] = (n, "spm" if spm else "psm", len(prefix), len(middle), sha(out), sha(text))
    got = {r[0]: tuple(r)[1:] for r in queries.fill_middle_texts(spark, folder).collect()}
    assert got == expected and {e[1] for e in expected.values()} == {"plain", "psm", "spm"}


def test_blocks_exchange_in_place():
    buffer = bytearray(b"..abcde12!!")
    fill_middle.exchange(buffer, 2, 7, 9)
    assert buffer == b"..12abcde!!"
    fill_middle.exchange(buffer, 2, 4, 9)
    assert buffer == b"..abcde12!!"


def test_draw_equals_a_plain_one(spark, folder):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(w), [zlib.crc32(" ".join(w[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]
    docs = {r.doc_id: features(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    s, t = [0] * 10_000, [0] * 10_000
    for counts, found in ((s, docs.values()), (t, [features(x.text) for x in spark.read.parquet(f"{folder}/benchmark.parquet").collect()])):
        for _, buckets in found:
            for b in buckets:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    expected = {}
    for i, (n, buckets) in docs.items():
        weight = sum(gain[b] for b in buckets)
        noise = math.floor(-1000 * math.log(-math.log((digits(f"42:{i}")[0] + 0.5) / 4294967296)))
        expected[i] = [len(buckets), weight, weight + noise, None]
    able = sorted((i for i in docs if docs[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[:5 * len(able) // 100], 1):
        expected[i][3] = rank
    got = {r[0]: list(r)[1:] for r in queries.benchmark_like_documents(spark, folder).collect()}
    assert got == expected and any(e[3] for e in expected.values())


def test_radix_ranks_of_any_long(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PART_ROWS", 64)
    rng = random.Random(2)
    rows = [(rng.choice([-5, 0, 3, 2 ** 62, -2 ** 63]), rng.randint(-10 ** 6, 10 ** 6)) for _ in range(500)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    got = resampling.radix_ranks(df, "a", "b").orderBy("rank").collect()
    assert [(r.a, r.b) for r in got] == sorted(rows) and [r["rank"] for r in got] == list(range(1, 501))
    assert resampling.radix_ranks(df.where("a = 1"), "a").count() == 0
    assert sorted(r["rank"] for r in resampling.radix_ranks(df.selectExpr("7L as a"), "a").collect()) == list(range(1, 501))


def test_matches_equal_brute_force(spark, folder, monkeypatch):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()
             if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                            if i != q and len(v) == len(whole[q]))
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    for block, at_once in ((1 << 19, 1 << 20), (300, 50)):
        monkeypatch.setattr(top_matches, "BLOCK_VALUES", block)
        monkeypatch.setattr(top_matches, "SCORES_AT_ONCE", at_once)
        got = [tuple(r) for r in queries.nearest_vectors(spark, folder).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.restore(fill_middle.rearrange(docs)).count() == 0
    assert resampling.resample(docs, docs).count() == 0
    vectors = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (None, [2.0])], "vec_id long, embedding array<double>")
    assert top_matches.best_matches(vectors.limit(0), F.lit(True)).count() == 0
    got = top_matches.best_matches(vectors, F.expr("vec_id = 1")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id or 0, r.score) for r in got) == [
        (1, 1, 0, 131072), (1, 1, 0, 131072), (1, 2, 1, 65536), (1, 2, 1, 65536)]
    nameless = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], docs.schema)
    drawn = resampling.resample(nameless, nameless, percent=50).collect()
    assert sorted((r.doc_id is None, r["rank"] or 0) for r in drawn) == [(False, 0), (False, 1), (True, 0)]
    assert fill_middle.rearrange(nameless).count() == 3
