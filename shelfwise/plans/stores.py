"""Store master-data jobs: audit, registration, ID patching and export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph, quality, stores
from ..sources.sinks import write_delimited
from ..tables import read_table


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "store_catalogue"), read_table(spark, root, "chain_catalogue"),
            read_table(spark, root, "store_master"))


def audit_stores(spark: SparkSession, root: str) -> DataFrame:
    return stores.audit_stores(*_inputs(spark, root))


def onboarding_form(spark: SparkSession, root: str) -> DataFrame:
    return stores.onboarding_form(*_inputs(spark, root))


def new_store_rows(spark: SparkSession, root: str) -> DataFrame:
    cat, chains, master = _inputs(spark, root)
    return stores.new_store_rows(stores.onboarding_form(cat, chains, master), master)


def new_address_rows(spark: SparkSession, root: str) -> DataFrame:
    cat, chains, master = _inputs(spark, root)
    return stores.new_address_rows(stores.onboarding_form(cat, chains, master), master)


def latest_master_ids(spark: SparkSession, root: str) -> DataFrame:
    return stores.latest_master_ids(read_table(spark, root, "store_master"))


def patch_store_ids(spark: SparkSession, root: str) -> DataFrame:
    cat, chains, master = _inputs(spark, root)
    return stores.patch_store_ids(cat, stores.audit_stores(cat, chains, master))


def export_resolved_stores(spark: SparkSession, root: str) -> DataFrame:
    return stores.export_resolved_stores(stores.audit_stores(*_inputs(spark, root)))


def unknown_sub_chains(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_sub_chains(read_table(spark, root, "store_catalogue"),
                                      read_table(spark, root, "chain_catalogue"))


def id_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.id_range(read_table(spark, root, "store_catalogue"),
                            read_table(spark, root, "product_master"))


def store_alias_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graph.store_alias_clusters(read_table(spark, root, "store_catalogue"))


def run_store_audit(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the registration form and the resolved-store export as Latin-1
    files for the data stewards; return their paths."""
    cat, chains, master = _inputs(spark, root)
    paths = {"form": os.path.join(out, "onboarding_form"),
             "resolved": os.path.join(out, "resolved_stores")}
    write_delimited(stores.onboarding_form(cat, chains, master), paths["form"])
    write_delimited(stores.export_resolved_stores(stores.audit_stores(cat, chains, master)),
                    paths["resolved"])
    return paths
