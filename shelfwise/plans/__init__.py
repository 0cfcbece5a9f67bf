"""End-to-end jobs over a folder of tables.

Each job function takes a ``SparkSession`` and the folder holding the tables
(one Parquet table per name) and returns a lazy ``DataFrame``; nothing is
collected.  Functions named ``run_*`` also write their outputs.
"""
