"""Stored tables and folders, asked of the file system that Spark uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _found(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    system, place = _found(spark, path)
    return system.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, place = _found(spark, path)
    return system.exists(place) and system.getFileStatus(place).isDirectory()


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A stored Parquet table, or None if nothing was ever written there.  Any
    other fault of the table is an error."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None
