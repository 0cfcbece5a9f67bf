"""Running numpy code on Spark tasks, and sums of vectors over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import ship_package

FAN_IN = 32
PROBES = 4
KEY_BITS, MOST_BITS = 16, 1 << 30


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def sum_vectors(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                dtype=np.float64) -> np.ndarray:
    """The sum over all tasks of the fixed-size vector that ``fn`` makes of a
    task's batches.  Tasks add up vectors in a tree of ``FAN_IN`` branches, so
    the caller receives ``FAN_IN`` vectors at most, for any input.  ``fn`` of
    no batches gives the vector of an empty table."""
    def first(batches):
        yield pa.record_batch([pa.array([fn(batches).astype(dtype).tobytes()], pa.binary())], ["v"])

    def add(batches):
        total = None
        for b in batches:
            for v in b.column(0):
                v = np.frombuffer(v.as_buffer(), dtype)
                total = v.copy() if total is None else total + v
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["v"])

    parts = df.rdd.getNumPartitions()
    sums = map_arrow(df, first, "v binary")
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        sums = sums.repartition(parts).mapInArrow(add, "v binary")
    total = fn(iter(())).astype(dtype)
    for v in sums.toArrow().column(0):
        total = total + np.frombuffer(v.as_buffer(), dtype)
    return total


def key_filter(df: DataFrame, column: str) -> np.ndarray:
    """A Bloom filter over a long column of well-spread hashes.  It has at least
    ``KEY_BITS`` bits a row, up to ``MOST_BITS`` in all: beyond that, more keys make
    it let more others through, but a key it rejects is surely absent.  ``df`` is
    read twice, so it should be a table or a checkpoint."""
    rows = df.where(F.col(column).isNotNull()).count()
    bits = min(1 << max(KEY_BITS * rows, 1 << 16).bit_length(), MOST_BITS)
    key, mask = F.col(column), F.lit(bits - 1)
    step = F.shiftrightunsigned(key, 32).bitwiseOR(F.lit(1))
    slots = F.array(*[(key.bitwiseAND(mask) + step * j).bitwiseAND(mask) for j in range(PROBES)])
    words = (df.where(key.isNotNull()).select(F.explode(slots).alias("s"))
             .groupBy(F.shiftright("s", 6).cast("int").alias("i"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(s & 63 as int))")).alias("w")).toArrow())
    table = np.zeros(bits >> 6, np.int64)
    table[words.column("i").to_numpy()] = words.column("w").to_numpy()
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit ``keys`` a filter made by ``key_filter`` may hold."""
    keys, mask = keys.view(np.uint64), np.uint64((len(table) << 6) - 1)
    step, held = (keys >> np.uint64(32)) | np.uint64(1), np.ones(len(keys), bool)
    for j in range(PROBES):
        slot = (((keys & mask) + step * np.uint64(j)) & mask).view(np.int64)
        held &= (table[slot >> np.int64(6)] >> (slot & np.int64(63))) & np.int64(1) != 0
    return held
