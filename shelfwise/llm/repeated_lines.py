"""Removal of passages that documents share, by windows of three lines.

A line ends at a line feed.  A long one is cut further, so that a paragraph
without line feeds is several lines: after each word that ranks lowest among
the ``LEAST_WORDS - 1`` words on either side, where ends of sentences rank below
all other words, and a hash orders the rest.  So the words around a cut decide
on it, and a passage is cut alike wherever in a line it stands, but for a few
words at its ends.  Every three consecutive lines are a window.  A window that an earlier
document has (one with a smaller id), or that occurred earlier in the same
text, is removed; the lines that removed windows cover are merged into spans
and cut out.  The first occurrence stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import ensure_checkpoint_dir
from .tasks import key_filter, map_arrow, may_hold
from .words import SPACES, Words, chunks, mix, shingles, span_hashes, words_of

LINES, LEAST_WORDS = 3, 4
_STOPS = np.isin(np.arange(256), list(b".!?"))


def _lines(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Index of the first word of every line."""
    n = len(words.doc)
    if not n:
        return np.zeros(0, np.int64)
    hard = np.ones(n + 1, bool)
    hard[1:-1] = words.doc[1:] != words.doc[:-1]
    hard[np.searchsorted(words.start, np.flatnonzero(words.data == 10))] = True
    edges = np.flatnonzero(hard)
    # The rank of a word as the last one of its line comes from it and the word before.
    before = np.roll(hashes, 1)
    before[edges[:-1]] = 0
    rank = mix(mix(before) + hashes) >> np.uint64(1)
    rank[~_STOPS[words.data[words.end - 1]]] |= np.uint64(1 << 63)
    low = np.ones(n, bool)
    for j in range(1, LEAST_WORDS):
        low[j:] &= rank[j:] <= rank[:-j]
        low[:-j] &= rank[:-j] <= rank[j:]
    cuts = np.flatnonzero(low) + 1
    line = np.searchsorted(edges, cuts, side="right")
    cuts, line = cuts[line < len(edges)], line[line < len(edges)]
    cuts = cuts[(cuts - edges[line - 1] >= LEAST_WORDS) & (edges[line] - cuts >= LEAST_WORDS)]
    if (np.diff(cuts) < LEAST_WORDS).any():  # equal ranks, where a text repeats a few words
        kept, last = [], -LEAST_WORDS
        for cut in cuts.tolist():
            if cut - last >= LEAST_WORDS:
                kept.append(cut)
                last = cut
        cuts = np.array(kept)
    return np.union1d(edges[:-1], cuts)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each line, and hash and first line of each window."""
    hashes = words.hashes()
    lines = _lines(words, hashes)
    if not len(lines):
        return lines, np.zeros(0, np.uint64), lines
    doc, ends = words.doc[lines], np.append(lines[1:], len(words.doc))
    grams, at = shingles(span_hashes(hashes, lines, ends), doc, LINES)
    last = np.minimum(at + LINES - 1, len(lines) - 1)
    whole = (at + LINES <= len(lines)) & (doc[last] == doc[at])  # a text of fewer lines has no window
    return lines, grams[whole], at[whole]


def _cover(at: np.ndarray, n: int) -> np.ndarray:
    covered = np.zeros(n, bool)
    for j in range(LINES):
        covered[at + j] = True
    return covered


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) with passages cut out of ``text``
    that an earlier document or place has, and with ``n_removed``, the number
    of words cut.

    Null and empty texts stay as they are.  Rows that share an id are one
    document: none of them is cut for the other.  Rows without an id only lose
    what they repeat themselves.  Other columns stay as they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_removed")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def all_windows(batches, wanted=None):
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part.column(1), SPACES)
                lines, window, at = _windows(words)
                if wanted is not None:
                    held = may_hold(wanted, window)
                    window, at = window[held], at[held]
                doc = part.column(0).to_numpy()[words.doc[lines[at]]] if len(at) else np.zeros(0, np.int64)
                yield pa.record_batch([window.view(np.int64), doc], ["window", "doc_id"])

    first = (map_arrow(ids, all_windows, "window long, doc_id long").groupBy("window")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
             .select("window", "first").checkpoint())
    wanted = key_filter(first, "window")
    later = (map_arrow(ids, lambda batches: all_windows(batches, wanted), "window long, doc_id long")
             .join(first, "window").where("doc_id > first")
             .groupBy("doc_id").agg(F.collect_set("window").alias("_windows"))
             .withColumnRenamed("doc_id", "_doc"))
    place = docs.columns.index("text")

    def cut(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part.column(place)
                words = words_of(texts, SPACES)
                lines, window, at = _windows(words)
                known = part.column(part.num_columns - 1)
                owner = np.repeat(np.arange(len(known)), np.diff(known.offsets.to_numpy()) if known.null_count < len(known) else 0)
                listed = known.flatten().to_numpy().view(np.uint64)
                doc = words.doc[lines[at]] if len(at) else at
                key = window ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                gone = np.isin(key, listed ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
                _, one, back = np.unique(key, return_index=True, return_inverse=True)
                again = np.flatnonzero(one[back] != np.arange(len(key)))
                drop = _cover(at[again], len(lines)) & ~_cover(at[one[back[again]]], len(lines))
                drop |= _cover(at[gone], len(lines))
                out, removed = texts, np.zeros(part.num_rows, np.int64)
                if drop.any():
                    out = texts.to_pylist()
                    sizes = np.diff(np.append(lines, len(words.doc)))
                    removed = np.bincount(words.doc[lines[drop]], sizes[drop], part.num_rows).astype(np.int64)
                    for d in np.flatnonzero(removed):
                        a, b = np.searchsorted(words.doc[lines], [d, d + 1])
                        edges = np.append(words.start[lines[a:b]], words.bounds[d + 1])
                        edges[0] = words.bounds[d]
                        raw = out[d].encode()
                        edges -= words.bounds[d]
                        out[d] = b"".join(raw[x:y] for x, y, no in zip(edges[:-1], edges[1:], drop[a:b])
                                          if not no).decode("utf-8", "replace")
                    out = pa.array(out, texts.type)
                columns = [*part.columns[:-1], pa.array(removed)]
                columns[place] = out
                yield pa.record_batch(columns, [*part.schema.names[:-1], "n_removed"])

    both = docs.join(later, docs["doc_id"] == later["_doc"], "left").drop("_doc")
    return map_arrow(both, cut, StructType([*docs.schema.fields, StructField("n_removed", LongType())]))
