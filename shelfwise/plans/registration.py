"""The stored job that registers missing stores; safe to stop and to repeat.

New IDs are fixed in a log before any catalogue sees them: a batch counts from
the moment its one-row entry in ``commits`` exists.  The six catalogue tables
are then filled from the log with the rows they lack, so a run that stopped
half-way is completed by the next one under the same IDs, and a repeated run
adds nothing.  Registrations must run one at a time.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registration, stores
from ..session import ensure_checkpoint_dir
from ..sources.paths import read_stored
from ..sources.sinks import write_delimited
from ..tables import read_table


@dataclass
class Onboarding:
    """What a registration run leaves: each catalogue row's final store ID, the
    store master and the vendor catalogue that the weekly load goes on with."""
    final: DataFrame
    master: DataFrame
    catalogue: DataFrame


def _logged(spark: SparkSession, out: str) -> DataFrame | None:
    commits = read_stored(spark, f"{out}/commits", "batch string")
    if commits is None:
        return None
    # One commit for each run that registered stores.
    return spark.read.parquet(f"{out}/registrations").join(F.broadcast(commits.distinct()), "batch", "left_semi")


def _append_missing(rows: DataFrame, path: str, key: str) -> None:
    stored = read_stored(rows.sparkSession, path, rows.schema)
    if stored is not None:
        rows = rows.join(stored.select(key), key, "left_anti").select(*rows.columns)
    if not rows.isEmpty():
        rows.write.mode("append").parquet(path)


def run_onboarding(spark: SparkSession, root: str, out: str) -> Onboarding:
    """Register the stores of the tables under ``root`` that have no ID.

    Under ``out`` the job keeps the log (``registrations``, ``commits``) and
    appends to ``<catalogue>_stores`` and ``<catalogue>_addresses``.  Each run
    that registers stores writes its registration form as a Latin-1 file in a
    folder of its own below ``forms``; ``for_stewards`` lists the catalogue rows
    of unknown chains and those rejected for want of a store code.
    """
    catalogue, chains, master = (read_table(spark, root, t) for t in ("store_catalogue", "chain_catalogue", "store_master"))
    ensure_checkpoint_dir(spark)
    log, batch = _logged(spark, out), uuid.uuid4().hex
    known = master if log is None else registration.extend_master(master, log)
    audit = stores.audit_details(catalogue, chains, known).checkpoint()
    form = registration.stores_to_register(audit).checkpoint()
    if not form.isEmpty():
        write_delimited(form.drop("country"), f"{out}/forms/{batch}")
        (stores.number_registrations(form, known).withColumn("batch", F.lit(batch))
         .write.mode("append").partitionBy("batch").parquet(f"{out}/registrations"))
        spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(f"{out}/commits")
        log = _logged(spark, out)
    if log is None:  # there never was a store to register
        log = stores.number_registrations(form, known).withColumn("batch", F.lit(batch))
    else:
        for name, rows in stores.registration_tables(log).items():
            _append_missing(rows, f"{out}/{name}", "SucID" if name.endswith("stores") else "DirID")
    final = registration.final_store_ids(catalogue, audit, log.where(F.col("batch") == batch)).checkpoint()
    write_delimited(final.where(F.col("status").isin("unknown_chain", "rejected")), f"{out}/for_stewards")
    return Onboarding(final, registration.extend_master(master, log), registration.with_final_ids(catalogue, final))


def onboard_stores(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor catalogue row with its final store ID, after the missing
    stores were registered in tables of a fresh shared folder."""
    out = os.path.join(ensure_checkpoint_dir(spark), "onboarding", uuid.uuid4().hex)
    return run_onboarding(spark, root, out).final
