"""Table names, declared schemas and the reader for a folder of tables.

Raw extracts keep the vendor's text: every column except the landing time is
a string, and they are read with these declared schemas rather than inferred
ones, so a vendor changing a column's rendering cannot change its type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
MEASURE = T.DecimalType(20, 4)

RAW_SALES_SCHEMA = T.StructType([
    T.StructField("country", S), T.StructField("period", S),
    T.StructField("file_name", S), T.StructField("landed_at", T.TimestampType()),
    T.StructField("week_label", S), T.StructField("chain", S),
    T.StructField("sub_chain", S), T.StructField("chain_code", S),
    T.StructField("store_name", S), T.StructField("barcode", S),
    T.StructField("units", S), T.StructField("amount", S),
])

RAW_STOCK_SCHEMA = T.StructType([
    T.StructField("country", S), T.StructField("period", S),
    T.StructField("file_name", S), T.StructField("landed_at", T.TimestampType()),
    T.StructField("stock_date", S), T.StructField("barcode", S),
    T.StructField("chain_code", S), T.StructField("chain", S),
    T.StructField("sub_chain", S), T.StructField("store_name", S),
    T.StructField("store_units", S), T.StructField("dc_units", S),
    T.StructField("transit_units", S), T.StructField("total_units", S),
])

# Column names of the sales and stock measures as they appear in the extracts.
SALES_MEASURES = ("units", "amount")
STOCK_MEASURES = ("store_units", "dc_units", "transit_units", "total_units")

# The thirteen fact measures: three sales (flows) and ten stock (levels).
FACT_SALES = ("sales_units", "sales_amount", "customer_sales_amount")
FACT_STOCK = ("store_units", "dc_units", "transit_units", "staple_units",
              "total_units", "store_amount", "dc_amount", "transit_amount",
              "staple_amount", "total_amount")
FACT_MEASURES = FACT_SALES + FACT_STOCK
FACT_KEYS = ("product_id", "store_id", "time_id")

DECLARED = {
    "sellout_extract": RAW_SALES_SCHEMA,
    "stock_extract": RAW_STOCK_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``; raw extracts use their declared schema."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def measure_sum(c, zero_if_empty: bool = True):
    """Sum of a decimal measure in the fact's type; nulls are skipped and an
    all-null group gives 0 (or null when ``zero_if_empty`` is false)."""
    from pyspark.sql import functions as F
    s = F.sum(c)
    if zero_if_empty:
        s = F.coalesce(s, F.lit(0))
    return s.cast(MEASURE)
