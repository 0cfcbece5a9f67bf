"""Dimension tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_dimension(spark: SparkSession, url: str, table: str, country: str | None = None,
                   properties: dict | None = None, partition_column: str | None = None,
                   lower_bound: int | None = None, upper_bound: int | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Read a calendar, product or store-master table.

    A country filter is a plain predicate, which the JDBC source pushes into
    the database query.  Large tables can be read in parallel slices of a
    numeric ``partition_column``.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if country is not None:
        df = df.where(F.col("country") == country)
    return df
