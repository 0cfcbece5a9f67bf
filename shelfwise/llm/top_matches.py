"""The exact best matches of query vectors by inner product.

Fagin's threshold algorithm: every dimension has a list of all candidates sorted
by their value there.  The lists are read from both ends inwards, candidates
are scored when they first turn up, and no candidate deeper than the depth
reached can score more than the sum of the best values left in each list.  A
query stops when that bound cannot beat its kth result.

Candidates and queries are dealt into blocks, and every pair of blocks is a
group of bounded size; no pair of single rows is ever shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, ship_package

# Numbers in a block of vectors, and in a table of scores.
BLOCK_VALUES = 1 << 19
SCORES_AT_ONCE = 1 << 20
_NONE = np.iinfo(np.int64).min
_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _best(scores: np.ndarray, place: np.ndarray, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their places among ``n``
    candidates; of equal scores that with the smaller place."""
    there = scores != _NONE
    if np.abs(scores, where=there, out=np.zeros_like(scores)).max(initial=0) < (1 << 62) // n:
        at = np.argpartition(np.where(there, place - scores * n, -(_NONE + 1)), k - 1)[:, :k]
    else:
        at = np.lexsort((place, np.where(there, -scores, -(_NONE + 1))))[:, :k]
    return np.take_along_axis(scores, at, 1), np.take_along_axis(place, at, 1)


def threshold_search(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and row numbers of the ``k`` best of ``vectors`` for every query,
    not sorted; ties go to the smaller row number.  ``own`` is the row that
    stands for the query itself, or -1.  Missing results score ``_NONE``."""
    n, width = vectors.shape
    limit = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width
    exact = np.float32 if limit < 1 << 24 else np.float64 if limit < 1 << 53 else np.int64
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, 0).astype(exact)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], 0)
    depth = np.minimum(place, n - 1 - place).min(axis=1)  # where a candidate first turns up
    by_depth = np.argsort(depth, kind="stable")
    found = np.empty(n + 1, np.int64)
    found[by_depth], found[n] = np.arange(n), -1
    own, vectors, queries = found[own], vectors.astype(exact), queries.astype(exact)
    best, rows = np.full((len(queries), k), _NONE), np.full((len(queries), k), n)
    live, at = np.arange(len(queries)), 0
    while at < n and len(live):
        to = min(n, at + max(k, SCORES_AT_ONCE // len(live)))
        seen = by_depth[at:to]
        scores = (queries[live] @ vectors[seen].T).astype(np.int64)
        here = np.flatnonzero((own[live] >= at) & (own[live] < to))
        scores[here, own[live[here]] - at] = _NONE
        best[live], rows[live] = _best(np.concatenate([best[live], scores], 1),
                                       np.concatenate([rows[live], np.broadcast_to(seen, scores.shape)], 1), k, n + 1)
        at = to
        if at < n:
            low, high = lists[depth[by_depth[at]]], lists[n - 1 - depth[by_depth[at]]]
            q = queries[live]
            bound = np.maximum(q, 0) @ high + np.minimum(q, 0) @ low
            live = live[bound >= best[live].min(axis=1)]
    return best, rows


def _search(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not candidates.num_rows or not queries.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, ["query_row", "query_id", "vec_id", "score"])
        candidates = candidates.take(pc.sort_indices(candidates, [("vec_id", "ascending"), ("row", "ascending")]))
        own = pc.index_in(queries.column("row"), candidates.column("row")).fill_null(-1).to_numpy()
        scores, rows = threshold_search(_matrix(candidates.column("v")), _matrix(queries.column("v")), own, k)
        query, j = np.nonzero(scores != _NONE)
        return pa.table([queries.column("row").take(pa.array(query)), queries.column("vec_id").take(pa.array(query)),
                         candidates.column("vec_id").take(pa.array(rows[query, j])), pa.array(scores[query, j])],
                        ["query_row", "query_id", "vec_id", "score"])
    return search


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches among all other rows for every row of ``vectors``
    (``vec_id``, ``embedding``) that ``is_query`` selects: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``.

    A component ``x`` counts as ``floor(scale * x)``; the score is the inner
    product.  Ties go to the smaller ``vec_id``, null last.  Vectors take no
    part if they are null or empty, or hold a null, a number that is not
    finite, or one of ``2**28 / scale`` and more, whose products may not fit a
    long.  Vectors are compared with those of the same length.  Each row of a
    repeated id is a candidate and, if selected, a query of its own.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    most = float(1 << 28) / scale
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < most))
    table = (vectors.where(F.coalesce(usable & (F.size("embedding") > 0), F.lit(False)))
             .select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                     F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))
             .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    size = F.size("v").cast("long")
    values, asked = table.agg(F.sum(size), F.sum(F.when(F.col("asks"), size))).first()
    blocks, query_blocks = (-(-(v or 1) // BLOCK_VALUES) for v in (values, asked))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Rows in ``parts`` even blocks, once for each block of the other side."""
        return df.select("row", "vec_id", "v", size.alias("length"), F.pmod(F.xxhash64("row"), F.lit(parts)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    keys = ["length", "block", "query_block"]
    found = (dealt(table, "block", blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(dealt(table.where("asks"), "query_block", query_blocks, "block", blocks).groupBy(*keys))
             .applyInArrow(_search(k), _SCHEMA))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
