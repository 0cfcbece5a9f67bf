"""The published fact rolled up for the business: by client group and product.

Lookups have one row per key, so no fact row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import business_week, business_year, normalize_barcode, time_id_to_date
from ..tables import MEASURE, measure_sum
from .joins import bounded_broadcast
from .stores import FACT_CATALOGUE

PRODUCT_COLUMNS = ("country", "barcode", "brand", "product_group", "product_name")
# Reporting measure and the fact measure that it sums.
REPORT_MEASURES = {"sellout_units": "sales_units", "sellout_amount": "sales_amount",
                   "inventory_units": "total_units", "inventory_amount": "total_amount"}


def attach_client_group(fact: DataFrame, products: DataFrame, master: DataFrame, chains: DataFrame) -> DataFrame:
    """Fact rows with the ``country`` of their product and the ``client_group``
    of their store's chain there; null where a lookup has none.

    A store listed under several chains counts for the smallest chain ID, a
    chain under several groups for the first by name.
    """
    stores = (master.where(F.col("catalogue") == FACT_CATALOGUE).groupBy("store_id")
              .agg(F.min("chain_id").alias("chain_id")))
    groups = (chains.where(F.col("client_group").isNotNull()).groupBy("country", "chain_id")
              .agg(F.min("client_group").alias("client_group")))
    return (fact.join(bounded_broadcast(products.select("product_id", "country")), "product_id", "left")
            .join(bounded_broadcast(stores), "store_id", "left")
            .join(bounded_broadcast(groups), ["country", "chain_id"], "left"))


def reporting_table(fact: DataFrame, products: DataFrame, master: DataFrame, chains: DataFrame) -> DataFrame:
    """Sell-out and inventory per reporting week (the one after the fact's),
    client group and product."""
    day = time_id_to_date("time_id")
    keys = ["business_year", "business_week", "client_group", "product_id"]
    summed = (attach_client_group(fact, products, master, chains)
              .withColumns({"business_year": business_year(day), "business_week": business_week(day)})
              .groupBy(*keys).agg(*[measure_sum(m).alias(name) for name, m in REPORT_MEASURES.items()]))
    names = products.withColumn("barcode", normalize_barcode("barcode")).select("product_id", *PRODUCT_COLUMNS)
    return summed.join(bounded_broadcast(names), "product_id", "left").select(
        "business_year", "business_week", "country", "client_group", "product_id", *PRODUCT_COLUMNS[1:], *REPORT_MEASURES)


def week_marks(fact: DataFrame, *lookups: DataFrame) -> DataFrame:
    """One row per ``time_id`` with its reporting week and a ``mark`` that differs
    when its rows or any lookup differ, whatever their order.

    The mark sums 64-bit hashes of the rows, so that repeated rows count."""
    total = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    seen = "/".join(str(d.agg(total(*sorted(d.columns))).first()[0]) for d in lookups)
    day = time_id_to_date("time_id")
    return (fact.groupBy("time_id")
            .agg(total("product_id", "store_id", *REPORT_MEASURES.values()).alias("_rows"))
            .select("time_id", business_year(day).alias("business_year"), business_week(day).alias("business_week"),
                    F.concat_ws("/", F.lit(seen), F.col("_rows").cast("string")).alias("mark")))


def sales_share_by_client_group(fact: DataFrame, products: DataFrame, master: DataFrame, chains: DataFrame) -> DataFrame:
    """Each client group's part of its country's weekly sales value; null if the
    country sold nothing that week."""
    sums = (attach_client_group(fact, products, master, chains).groupBy("country", "time_id", "client_group")
            .agg(measure_sum("sales_amount").alias("sales_amount")))
    whole = F.sum("sales_amount").over(Window.partitionBy("country", "time_id")).cast("double")
    return sums.withColumn("share", F.when(whole != 0, F.col("sales_amount").cast("double") / whole))
