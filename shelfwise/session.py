"""Spark session helpers.

Jobs never create their own session; they take one.  These helpers exist for
command-line use and tests, and for the one setting every iterative job
needs: a reliable checkpoint folder on shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Adaptive execution is on so that joins against small, runtime-measured
    sides become broadcasts and skewed shuffle partitions are split.  The
    session time zone is UTC because landing times are UTC instants and the
    lateness reports take their calendar date.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder and register it with the context.

    The cluster names the folder in ``spark.checkpoint.dir``.  Only when that
    setting is absent (as in local tests) is ``fallback`` used; a folder
    already registered with the context counts as set.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if fallback is None:
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set; pass a shared folder as fallback")
        path = fallback
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local folder only for a local
    session where ``spark.checkpoint.dir`` is unset (tests, laptops)."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder the executors can reach")
    import tempfile
    return checkpoint_dir(spark, tempfile.mkdtemp(prefix="shelfwise-checkpoint-"))


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package=None) -> None:
    """Make a Python package importable on the executors' Python workers.

    Jobs that run Python on executors need this package there.  The package
    folder is zipped once per Spark context into a folder of the driver's
    own; ``addPyFile`` serves it to the executors from there, so no shared
    folder is involved.  Deployments that already ship it (``--py-files``)
    lose nothing.
    """
    import sys
    import tempfile
    import zipfile
    if package is None:
        package = sys.modules[__name__.split(".")[0]]
    folder = os.path.dirname(os.path.abspath(package.__file__))
    name = os.path.basename(folder)
    key = (spark.sparkContext.applicationId, folder)
    if key in _SHIPPED:
        return
    target = os.path.join(tempfile.mkdtemp(prefix=f"{name}-package-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(folder):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, folder)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
