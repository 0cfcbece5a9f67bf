"""Registration of missing stores: repeated, stopped and completed runs.

All stores are made up.
"""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import registration, stores
from shelfwise.plans import registration as job
from shelfwise.tables import table_path

from .test_stores import CAT_SCHEMA

CHAINS = "country string, client_group string, sub_chain string, chain_name string, chain_id long, sub_chain_name string"
MASTER = ("catalogue string, store_id long, store_code string, chain_id long, store_name string, address_id long, "
          "address_entity_id long, opened_on date")


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(table_path(root, name))


@pytest.fixture
def root(spark, tmp_dir):
    folder = f"{tmp_dir}/tables"
    write(spark, folder, "store_catalogue", [
        ("GT", "Norte", "12", "SUB", "1", 1), ("GT", "Sur", "No Definido", "SUB", "2", 2),
        ("GT", "SUR ", None, "SUB", "2", 3), ("GT", "Este", "0", "SUB", "1", 4), ("GT", "Oeste", None, "SUB", None, 5),
        ("GT", "Perdida", None, "NOPE", "9", 6), ("SV", "Centro", None, "OTRA", "10", 7),
        ("SV", "Mercado", None, "OTRA", "3", 8)], CAT_SCHEMA)
    write(spark, folder, "chain_catalogue", [("GT", "G1", "SUB", "C", 7, "Sub"), ("SV", "G2", "OTRA", "D", 5, "Otra")], CHAINS)
    write(spark, folder, "store_master", [("CAT", 300, "1", 7, "Norte", 4, 9, None), ("MAS", 20, "8", 7, "x", 1, 1, None)], MASTER)
    return folder


EXPECTED = {1: ("mapped", 12), 2: ("registered", 303), 3: ("registered", 303), 4: ("resolved", 300), 5: ("rejected", None),
            6: ("unknown_chain", None), 7: ("registered", 301), 8: ("registered", 302)}


def final(run):
    return {r.sheet_row: (r.status, r.store_id) for r in run.final.collect()}


def counts(spark, out):
    return {f"{c}_{t}": [r[0] for r in spark.read.parquet(f"{out}/{c}_{t}").select(k).orderBy(k).collect()]
            for c in ("CIG", "CAT", "MAS") for t, k in (("stores", "SucID"), ("addresses", "DirID"))}


IDS = {"CIG_stores": [1, 2, 3], "CAT_stores": [301, 302, 303], "MAS_stores": [21, 22, 23],
       "CIG_addresses": [1, 2, 3], "CAT_addresses": [5, 6, 7], "MAS_addresses": [2, 3, 4]}


def test_a_repeated_run_registers_no_store_twice(spark, root, tmp_dir):
    out = f"{tmp_dir}/out"
    first = job.run_onboarding(spark, root, out)
    assert final(first) == EXPECTED and counts(spark, out) == IDS
    form = spark.read.option("header", True).option("encoding", "ISO-8859-1").csv(f"{out}/forms/*")
    assert sorted(r.SucNombre for r in form.collect()) == ["Otra (10)", "Otra (3)", "Sub (2)"]
    listed = spark.read.option("header", True).csv(f"{out}/for_stewards").collect()
    assert sorted((r.sheet_row, r.status) for r in listed) == [("5", "rejected"), ("6", "unknown_chain")]
    for _ in range(2):
        again = job.run_onboarding(spark, root, out)
        assert final(again) == {i: ("resolved" if s == "registered" else s, n) for i, (s, n) in EXPECTED.items()}
        assert counts(spark, out) == IDS
    # The next load finds every registered store, also from the extended master alone.
    assert again.catalogue.where("store_id_raw is null").count() == 2
    assert again.master.groupBy("catalogue", "address_id").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("stop_at", ["registrations", "CAT_stores", "MAS_addresses"])
def test_a_stopped_run_is_completed_under_the_same_ids(spark, root, tmp_dir, monkeypatch, stop_at):
    out, real = f"{tmp_dir}/out", job._append_missing

    def stops(rows, path, key):
        if path.endswith(stop_at):
            real(rows.limit(1), path, key)  # a part of the rows is written
            raise OSError("stopped")
        real(rows, path, key)
    if stop_at == "registrations":  # rows of a batch without its commit do not count
        job.run_onboarding(spark, root, f"{tmp_dir}/other")
        spark.read.parquet(f"{tmp_dir}/other/registrations").where("catalogue = 'CIG'").write.partitionBy(
            "batch").parquet(f"{out}/registrations")
    else:
        monkeypatch.setattr(job, "_append_missing", stops)
        with pytest.raises(OSError):
            job.run_onboarding(spark, root, out)
        monkeypatch.setattr(job, "_append_missing", real)
    done = job.run_onboarding(spark, root, out)
    assert {i: n for i, (_, n) in final(done).items()} == {i: n for i, (_, n) in EXPECTED.items()}
    assert counts(spark, out) == IDS


def test_a_new_store_goes_on_from_the_last_id(spark, root, tmp_dir):
    out = f"{tmp_dir}/out"
    job.run_onboarding(spark, root, out)
    write(spark, root, "store_catalogue", [("SV", "Plaza", None, "OTRA", "0", 1), ("SV", "Centro", None, "OTRA", "10", 2)], CAT_SCHEMA)
    assert final(job.run_onboarding(spark, root, out)) == {1: ("registered", 304), 2: ("resolved", 301)}
    ids = counts(spark, out)
    assert ids["CAT_stores"] == [301, 302, 303, 304] and ids["MAS_addresses"] == [2, 3, 4, 5]


def test_row_order_does_not_matter(spark, sf0001):
    catalogue, *masters = [spark.read.parquet(table_path(sf0001, t))
                           for t in ("store_catalogue", "chain_catalogue", "store_master")]
    forms = [sorted(registration.stores_to_register(stores.audit_details(catalogue.orderBy(order), *masters)).collect())
             for order in (F.asc("sheet_row"), F.desc("sheet_row"))]
    assert forms[0] == forms[1]
