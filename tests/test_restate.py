"""Restatement rules: the truth table, laws, and ordered batch application."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import restate
from shelfwise.plans.restatement import run_apply_redeliveries
from shelfwise.tables import FACT_MEASURES, read_table

from .helpers import assert_same

HIST_SCHEMA = ("product_id long, store_id long, time_id long, currency_id long, "
               + ", ".join(f"{m} decimal(20,4)" for m in FACT_MEASURES))
BATCH_SCHEMA = "batch_id long, delivered_at timestamp, " + HIST_SCHEMA


def fact_rows(spark, rows, schema=HIST_SCHEMA, batch=None):
    """rows: (key, value) with value put in sales_units and store_units; key is
    (product, store, week).  Made up for the test."""
    data = []
    for key, v in rows:
        d = Decimal(v) if v is not None else None
        measures = [d if m in ("sales_units", "store_units") else Decimal(0) for m in FACT_MEASURES]
        row = (*key, 1, *measures)
        if batch is not None:
            row = (batch[0], batch[1], *row)
        data.append(row)
    return spark.createDataFrame(data, schema)


# (old values, new values) -> (sales result, stock result); [] = row absent.
TRUTH = [
    (["10"], ["7"], 7, 7),
    (["10"], ["0"], 0, 10),
    (["10"], [None], 0, 10),
    (["10"], [], 10, 10),
    ([], ["7"], 7, 7),
    ([], ["0"], 0, 0),
    (["10"], ["-2"], -2, -2),
    (["10"], ["3", "4"], 7, 7),
    (["10"], ["5", "-5"], 0, 10),
]


@pytest.mark.parametrize("old,new,sales,stock_", TRUTH)
def test_truth_table(spark, old, new, sales, stock_):
    key = (1, 1, 20210124)
    o = fact_rows(spark, [(key, v) for v in old])
    n = fact_rows(spark, [(key, v) for v in new])
    r = restate.restate_fact(o, n).collect()
    assert len(r) == 1
    assert r[0].sales_units == sales and r[0].store_units == stock_


def test_keys_are_compared_as_columns(spark):
    o = fact_rows(spark, [((1, 23, 4), "1")])
    n = fact_rows(spark, [((12, 3, 4), "1")])
    assert restate.restate_fact(o, n).count() == 2


def test_laws_on_the_published_fact(spark, sf0001):
    hist = read_table(spark, sf0001, "fact_history")
    empty = hist.limit(0)
    collapsed = restate.collapse(hist, restate.WAREHOUSE_SPEC)
    cols = collapsed.columns
    assert_same(restate.restate_warehouse(hist, hist).select(*cols).collect(), collapsed.collect())
    assert_same(restate.restate_warehouse(hist, empty).select(*cols).collect(), collapsed.collect())
    assert_same(restate.restate_warehouse(empty, hist).select(*cols).collect(), collapsed.collect())


def test_applying_a_batch_twice_equals_once(spark, sf0001):
    hist = read_table(spark, sf0001, "fact_history")
    batch = read_table(spark, sf0001, "fact_redelivery").where(F.col("batch_id") == 1)
    once = restate.restate_warehouse(hist, batch)
    twice = restate.restate_warehouse(once, batch)
    assert_same(twice.collect(), once.select(*twice.columns).collect())


def test_ordered_application_matches_batch_by_batch_merge(spark, sf0001):
    hist = read_table(spark, sf0001, "fact_history")
    batches = read_table(spark, sf0001, "fact_redelivery")
    order = [r.batch_id for r in batches.groupBy("batch_id").agg(F.max("delivered_at").alias("d"))
             .orderBy("d", "batch_id").collect()]
    current = hist
    for b in order:
        current = restate.restate_warehouse(current, batches.where(F.col("batch_id") == b))
    closed = restate.apply_in_order(hist, batches)
    assert_same(closed.collect(), current.select(*closed.columns).collect())


def test_restartable_application_skips_applied_batches(spark, sf0001, tmp_dir):
    hist = read_table(spark, sf0001, "fact_history")
    batches = read_table(spark, sf0001, "fact_redelivery")
    state = os.path.join(tmp_dir, "state")
    order = [r.batch_id for r in batches.groupBy("batch_id").agg(F.max("delivered_at").alias("d"))
             .orderBy("d", "batch_id").collect()]
    run_apply_redeliveries(spark, hist, batches.where(F.col("batch_id").isin(order[:3])), state)
    # A restart with every batch applies only the pending ones.
    stored = run_apply_redeliveries(spark, hist, batches, state)
    expected = restate.apply_in_order(hist, batches)
    assert_same(stored.select(*expected.columns).collect(), expected.collect())
    log = spark.read.parquet(os.path.join(state, "applied"))
    assert log.count() == batches.select("batch_id").distinct().count()
    # Running again changes nothing.
    again = run_apply_redeliveries(spark, hist, batches, state)
    assert_same(again.select(*expected.columns).collect(), expected.collect())


def test_a_late_arriving_earlier_batch_is_applied_in_delivery_order(spark, sf0001, tmp_dir):
    hist = read_table(spark, sf0001, "fact_history")
    batches = read_table(spark, sf0001, "fact_redelivery")
    state = os.path.join(tmp_dir, "late")
    order = [r.batch_id for r in batches.groupBy("batch_id").agg(F.max("delivered_at").alias("d"))
             .orderBy("d", "batch_id").collect()]
    # The last-delivered batch lands first; the others arrive afterwards.
    run_apply_redeliveries(spark, hist, batches.where(F.col("batch_id") == order[-1]), state)
    stored = run_apply_redeliveries(spark, hist, batches, state)
    expected = restate.apply_in_order(hist, batches)
    assert_same(stored.select(*expected.columns).collect(), expected.collect())


def test_currency_conflict_within_a_side_is_an_error(spark):
    rows = fact_rows(spark, [((1, 1, 20210124), "1"), ((1, 1, 20210124), "2")])
    rows = rows.withColumn("currency_id", F.monotonically_increasing_id())
    with pytest.raises(Exception):
        restate.restate_warehouse(rows, rows.limit(0)).collect()


def test_viewer_attributes_take_the_greatest_tuple(spark):
    schema = ("version string, iso_year int, iso_week int, channel string, client_group string, "
              "barcode string, brand string, product_group string, product_id long, product_name string, "
              "sellout_units decimal(20,4), sellout_amount decimal(20,4), inventory_units decimal(20,4), "
              "inventory_amount decimal(20,4)")
    d = Decimal
    # Made-up reporting rows: two published rows of one key, one revised.
    rows = [("published", 2024, 1, "C", "G", "0075", None, "g", 1, "jugo", d(1), d(1), d(5), d(5)),
            ("published", 2024, 1, "C", "G", "75", "B", "g", 1, "Jugo", d(2), None, d(1), d(1)),
            ("revised", 2024, 2, "C", "G", "75", "B", "g", 1, "JUGO", d(4), d(4), d(0), d(0))]
    v = spark.createDataFrame(rows, schema)
    r = restate.restate_viewer(v.where("version = 'published'"), v.where("version = 'revised'"))
    got = {(x.iso_week, x.barcode, x.brand, x.product_name, x.sellout_units, x.inventory_units)
           for x in r.collect()}
    assert got == {(1, "75", "B", "Jugo", d(3), d(6)), (2, "75", "B", "JUGO", d(4), d(0))}


def test_currency_conflict_within_a_batch_is_an_error(spark, sf0001):
    history, batches = (read_table(spark, sf0001, t) for t in ("fact_history", "fact_redelivery"))
    one = batches.where("currency_id is not null and time_id is not null").limit(1)
    twice = one.unionByName(one.withColumn("currency_id", F.col("currency_id") + 1))
    with pytest.raises(Exception, match="two different values"):
        restate.apply_in_order(history, twice).collect()
