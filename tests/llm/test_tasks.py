import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import tasks


def _keys(spark, first, n):
    return spark.range(first, first + n).select(F.when(F.col("id") % 50 != 7, F.xxhash64("id")).alias("key"))


@pytest.mark.parametrize("n", [0, 1, 40_000])
def test_filter_holds_every_key_and_grows_with_their_number(spark, n):
    table = tasks.key_filter(_keys(spark, 0, n), "key")
    inside, outside = (np.array([r.key for r in _keys(spark, first, m).where("key is not null").collect()], np.int64)
                       for first, m in ((0, n), (1_000_000, 20_000)))
    assert tasks.may_hold(table, inside).all()
    assert tasks.may_hold(table, outside).mean() < 0.01
    assert 64 * len(table) >= tasks.KEY_BITS * len(inside)


def test_full_filter_still_holds_every_key(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MOST_BITS", 1 << 12)
    table = tasks.key_filter(_keys(spark, 0, 5000), "key")
    keys = np.array([r.key for r in _keys(spark, 0, 5000).where("key is not null").collect()], np.int64)
    assert len(table) == 1 << 6 and tasks.may_hold(table, keys).all()
