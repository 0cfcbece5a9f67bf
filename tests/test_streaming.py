"""Streams end where the batch jobs do, survive restarts and retract re-sent files."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import stock
from shelfwise.plans import restatement, weekly
from shelfwise.streaming import jobs
from shelfwise.streaming.common import stream_table
from shelfwise.tables import FACT_MEASURES, RAW_SALES_SCHEMA, read_table

from .helpers import assert_same


def test_incremental_weekly_fact_equals_the_batch_load(spark, sf0001):
    got = jobs.stream_weekly_fact(spark, sf0001)
    assert_same(got.collect(), weekly.weekly_fact(spark, sf0001).select(*got.columns).collect())


def test_redelivery_stream_equals_ordered_application(spark, sf0001):
    got = jobs.stream_redelivery_merge(spark, sf0001)
    expected = restatement.apply_redeliveries(spark, sf0001)
    assert got.columns == expected.columns
    assert_same(got.collect(), expected.collect())


def test_a_later_file_retracts_the_earlier_one_and_restarts_do_not_double_count(spark, sf0001, tmp_dir):
    raw = read_table(spark, sf0001, "sellout_extract")
    landing = os.path.join(tmp_dir, "landing")
    state = os.path.join(tmp_dir, "state")
    # Land the extract in two drops: first the earliest file of every period.
    first_files = raw.groupBy("country", "period").agg(F.min("file_name").alias("file_name"))
    first = raw.join(first_files, ["country", "period", "file_name"], "left_semi")
    first.write.mode("append").parquet(landing)
    src = spark.readStream.schema(RAW_SALES_SCHEMA).parquet(landing)
    jobs.run_stream_weekly_sales(spark, src, state)
    raw.join(first, ["country", "period", "file_name"], "left_anti").write.mode("append").parquet(landing)
    jobs.run_stream_weekly_sales(spark, spark.readStream.schema(RAW_SALES_SCHEMA).parquet(landing), state)
    again = jobs.run_stream_weekly_sales(spark, spark.readStream.schema(RAW_SALES_SCHEMA).parquet(landing),
                                         state)
    expected = jobs.stream_weekly_sales(spark, sf0001)
    assert_same(again.collect(), expected.collect())
    assert stream_table(spark, sf0001, "sellout_extract").isStreaming


def test_batches_that_arrive_late_and_in_parts_end_in_the_same_history(spark, sf0001, tmp_dir):
    history, all_rows = (read_table(spark, sf0001, t) for t in ("fact_history", "fact_redelivery"))
    landing, state = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "state")
    last = all_rows.orderBy(F.col("delivered_at").desc()).first().batch_id
    odd_store = F.coalesce(F.col("store_id") % 2 == 1, F.lit(False))
    # The last batch first, then the others in two parts.
    for part in (F.col("batch_id") == last, (F.col("batch_id") != last) & odd_store,
                 (F.col("batch_id") != last) & ~odd_store):
        all_rows.where(part).write.mode("append").parquet(landing)
        got = jobs.run_stream_redelivery_merge(
            spark, history, spark.readStream.schema(all_rows.schema).parquet(landing), state)
    assert_same(got.collect(), restatement.apply_redeliveries(spark, sf0001).select(*got.columns).collect())


def test_a_restarted_redelivery_merge_keeps_the_stored_history(spark, tmp_dir):
    # Made-up rows: one product, store and week, delivered again with other sales.
    measures = ", ".join(f"CAST(0 AS DECIMAL(20,4)) AS {m}" for m in FACT_MEASURES if m != "sales_units")
    key = f"1L AS product_id, 2L AS store_id, 20240107L AS time_id, 3L AS currency_id, {measures}"
    history = spark.sql(f"SELECT {key}, CAST(5 AS DECIMAL(20,4)) AS sales_units")
    again = spark.sql(f"SELECT 1L AS batch_id, TIMESTAMP '2024-02-01' AS delivered_at, {key}, "
                      "CAST(7 AS DECIMAL(20,4)) AS sales_units")
    landing, state = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "state")
    again.write.parquet(landing)
    files = []
    for _ in range(2):
        got = jobs.run_stream_redelivery_merge(
            spark, history, spark.readStream.schema(again.schema).parquet(landing), state)
        assert [r.sales_units for r in got.collect()] == [7]
        files.append(sorted(got.inputFiles()))
    assert files[0] == files[1]


def test_weekly_fact_after_a_stop_and_with_files_in_parts(spark, sf0001, tmp_dir, monkeypatch):
    state = os.path.join(tmp_dir, "state")
    masters = [read_table(spark, sf0001, t) for t in ("store_catalogue", "product_master", "calendar_days")]
    tables = [read_table(spark, sf0001, t) for t in ("sellout_extract", "stock_extract")]
    places = [os.path.join(tmp_dir, t) for t in ("sales", "stock")]

    def run():
        return jobs.run_stream_weekly_fact(
            spark, *[spark.readStream.schema(t.schema).parquet(p) for t, p in zip(tables, places)], *masters, state)

    def stop(*_args, **_more):
        raise RuntimeError("stopped")
    half = F.pmod(F.hash("store_name"), F.lit(2)) == 0
    for t, p in zip(tables, places):
        t.where(half).write.parquet(p)
    with monkeypatch.context() as m:
        m.setattr(jobs.weekly, "aggregate_fact", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    for t, p in zip(tables, places):
        t.where(~half).write.mode("append").parquet(p)
    got = run()
    assert_same(got.collect(), weekly.weekly_fact(spark, sf0001).select(*got.columns).collect())
    rejects = spark.read.parquet(os.path.join(state, "rejects"))
    expected = weekly.weekly_fact_rejects(spark, sf0001)
    assert_same(rejects.select(*expected.columns).collect(), expected.collect())


def test_a_folder_named_by_a_file_uri_is_streamed(spark, sf0001, tmp_dir):
    read_table(spark, sf0001, "stock_extract").write.parquet(os.path.join(tmp_dir, "stock_extract.parquet"))
    profile = jobs.stream_stock_profile(spark, "file:" + tmp_dir)
    assert profile.count() > 0
    sales, lines = weekly.current_sales(spark, sf0001), weekly.current_stock(spark, sf0001)
    kept = stock.snapshot_decisions(sales, None, profile=profile)
    assert_same(kept.collect(), stock.snapshot_decisions(sales, lines).collect())
