"""Registration of stores that the master data lacks.

A store is known by its chain and store code.  Several catalogue rows can name
the same one; it is registered once, and all of them get its ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import positive_int
from . import stores
from .joins import bounded_broadcast

# What became of a catalogue row.
STATUSES = ("mapped", "resolved", "registered", "unknown_chain", "rejected")


def stores_to_register(audit: DataFrame) -> DataFrame:
    """The registration form with one row per chain and store code, from an
    audit with its details (``stores.audit_details``).  Of several
    rows the first by country, street and name stands; rows without a store
    code cannot be registered."""
    form = stores.form_of(audit).where(F.col("SucCodCliente").isNotNull())
    keys = ("CadID", "SucCodCliente")
    order = ["country", "DirCalle", "SucNombre"]
    others = [c for c in form.columns if c not in (*keys, *order)]
    return (form.groupBy(*keys).agg(F.min(F.struct(*order, *others)).alias("_row"))
            .select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in form.columns]))


def as_master_rows(numbered: DataFrame) -> DataFrame:
    """Numbered registrations in the columns of the store master."""
    return numbered.select(
        "catalogue", F.col("SucID").alias("store_id"), F.col("SucCodCliente").alias("store_code"),
        F.col("CadID").alias("chain_id"), F.col("SucNombre").alias("store_name"), F.col("DirID").alias("address_id"),
        F.col("DirEntidadID").alias("address_entity_id"), F.col("SucFechaApertura").alias("opened_on"))


def extend_master(master: DataFrame, numbered: DataFrame) -> DataFrame:
    """The store master with all registrations that it does not hold yet."""
    missing = as_master_rows(numbered).join(master.select("catalogue", "address_id"), ["catalogue", "address_id"],
                                            "left_anti")
    return master.unionByName(missing, allowMissingColumns=True)


def final_store_ids(catalogue: DataFrame, audit: DataFrame, numbered: DataFrame) -> DataFrame:
    """Every vendor catalogue row with its ``status`` and final ``store_id``,
    from the audit before the registrations ``numbered``."""
    columns = ["sheet_row", "country", "store_name", "store_code"]
    own = positive_int("store_id_raw")
    mapped = catalogue.where(own.isNotNull()).select(*columns, F.lit("mapped").alias("status"), own.alias("store_id"))
    new = numbered.where(F.col("catalogue") == stores.FACT_CATALOGUE).select(
        F.col("CadID").alias("chain_id"), F.col("SucCodCliente").alias("store_code"), F.col("SucID").alias("_new"))
    status = (F.when(F.col("status") != "unregistered", F.col("status"))
              .when(F.col("_new").isNotNull(), F.lit("registered")).otherwise(F.lit("rejected")))
    others = (audit.join(bounded_broadcast(new), ["chain_id", "store_code"], "left")
              .select(*columns, status.alias("status"),
                      F.when(F.col("status") == "unregistered", F.col("_new")).otherwise(F.col("store_id")).alias("store_id")))
    return mapped.unionByName(others)


def with_final_ids(catalogue: DataFrame, final: DataFrame) -> DataFrame:
    """The vendor catalogue with ``store_id_raw`` set to each row's final ID,
    null where it has none."""
    ids = final.select("sheet_row", F.col("store_id").cast("string").alias("_id"))
    return (catalogue.join(ids, "sheet_row", "left").withColumn("store_id_raw", F.col("_id"))
            .select(*catalogue.columns))
