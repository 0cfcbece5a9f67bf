"""The word model on made-up texts."""

import random

from pyspark.sql import functions as F

from shelfwise.llm import word_model


def test_word_model_tells_words_of_a_class_apart_by_context(spark):
    # "<first> <second>": the second word follows from the first, and all second words end alike.
    pairs = [(f"k{i}", f"v{i}ing") for i in range(40)]
    rng = random.Random(4)
    rows = [(i, " ".join(w for p in rng.choices(pairs, k=20) for w in p)) for i in range(1200)]
    got = word_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 4 != 0")
    r = got.where("not learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > 0.6 * r[1]
