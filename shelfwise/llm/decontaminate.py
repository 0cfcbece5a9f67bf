"""Documents that contain passages of a benchmark.

A benchmark item is cut into windows of ``size`` consecutive words (an item
of fewer words is one window).  A window occurs in a document only if each
of its word triples does, so the join needs one triple per window: the one
that is rarest over all documents.  Candidates from that join are verified
word by word, after bounds on the position in the window and on the words the
document has before and after it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tasks import key_filter, map_arrow, may_hold
from .words import LETTERS, chunks, shingles, words_of

GRAM = 3


def _full_grams(words, k):
    """Hashes and first words of all runs of exactly ``k`` words."""
    grams, at = shingles(words.hashes(), words.doc, k)
    whole = at + k <= len(words.doc)
    whole[whole] = words.doc[at[whole] + k - 1] == words.doc[at[whole]]
    return grams[whole], at[whole]


def _strings(words, a, b):
    return [words.data[s:e].tobytes().decode("utf-8", "replace")
            for s, e in zip(words.start[a:b], words.end[a:b])]


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """One row per item window and word triple of it."""
    def cut(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                words, out = words_of(part.column(1), LETTERS), []
                first = words.first
                grams = {k: dict(zip(*(v.tolist() for v in reversed(_full_grams(words, k)))))
                         for k in range(1, GRAM + 1)}
                for i, item in enumerate(part.column(0).to_pylist()):
                    a, b = first[i], first[i + 1]
                    length, k = min(size, b - a), min(GRAM, b - a)
                    for w in range(a, b - length + 1) if length else ():
                        text = _strings(words, w, w + length)
                        out += [(item, text, j, np.uint64(grams[k][w + j]).view(np.int64), k)
                                for j in range(length - k + 1)]
                yield pa.record_batch(
                    [pa.array([r[c] for r in out], t) for c, t in enumerate(
                        (part.schema.field(0).type, pa.list_(pa.string()), pa.int32(), pa.int64(), pa.int32()))],
                    ["item_id", "words", "place", "gram", "k"])
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return map_arrow(benchmark, cut, f"item_id {kind}, words array<string>, place int, gram long, k int")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                  least_words: int = 1) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``): ``doc_id``,
    ``key`` (a hash of id and text), ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (sorted ids of the items found).

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters,
    digits and characters outside ASCII, with A-Z lower-cased.  Null texts have
    no words; items without words are never found, and windows of fewer than
    ``least_words`` words are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    windows = (_windows(benchmark.select("item_id", "text"), size)
               .where(F.size("words") >= least_words).checkpoint())
    lengths = [r.k for r in windows.select("k").distinct().collect()]
    known = key_filter(windows, "gram")

    def count(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part.column(1), LETTERS)
                grams = [_full_grams(words, k)[0] for k in lengths]
                grams = np.concatenate([g[may_hold(known, g)] for g in grams] or [np.zeros(0, np.uint64)])
                gram, n = np.unique(grams, return_counts=True)
                yield pa.record_batch([gram.view(np.int64), n], ["gram", "n"])

    counts = map_arrow(docs, count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rarest = (windows.join(counts, "gram").groupBy("item_id", "words")
              .agg(F.min(F.struct("n", "gram", "place")).alias("m"))
              .select("item_id", "words", "m.gram", "m.place").checkpoint())
    wanted = key_filter(rarest, "gram")

    def search(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part.column(1), LETTERS)
                first, found = words.first, []
                for k in lengths:
                    grams, at = _full_grams(words, k)
                    hit = may_hold(wanted, grams)
                    found += zip(grams[hit].view(np.int64).tolist(), at[hit].tolist())
                n = part.num_rows
                doc = np.concatenate([np.arange(n), words.doc[[p for _, p in found]]]).astype(np.int64)
                spans = [(max(p - size + 1, first[d]), min(p + size, first[d + 1]))
                         for (_, p), d in zip(found, doc[n:])]
                rows = part.take(pa.array(doc))
                yield pa.record_batch([
                    rows.column(0), rows.column(2),
                    pa.array(np.where(np.arange(len(doc)) < n, np.diff(first)[doc], -1), pa.int64()),
                    pa.array([None] * n + [g for g, _ in found], pa.int64()),
                    pa.array([None] * n + [p - first[d] for (_, p), d in zip(found, doc[n:])], pa.int64()),
                    pa.array([None] * n + [p - a for (_, p), (a, _) in zip(found, spans)], pa.int32()),
                    pa.array([None] * n + [" ".join(_strings(words, a, b)) for a, b in spans], pa.string())],
                    ["doc_id", "key", "n_words", "gram", "at", "lead", "around"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    seen = map_arrow(docs, search, f"doc_id {kind}, key long, n_words long, gram long, at long, lead int, "
                     "around string").checkpoint()
    around = F.split("around", " ")
    hits = (seen.where("gram is not null").join(rarest, "gram")
            .where((F.col("lead") >= F.col("place"))
                   & (F.size(around) >= F.col("lead") - F.col("place") + F.size("words")))
            .where(F.slice(around, F.col("lead") - F.col("place") + 1, F.size("words")) == F.col("words"))
            .select("key", "item_id", (F.col("at") - F.col("place")).alias("a"),
                    (F.col("at") - F.col("place") + F.size("words")).alias("b")))
    items = hits.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    before = F.max("b").over(Window.partitionBy("key").orderBy("a", "b")
                             .rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.groupBy("key", "a").agg(F.max("b").alias("b"))
               .withColumn("new", F.greatest(F.lit(0), F.col("b") - F.greatest("a", F.coalesce(before, "a"))))
               .groupBy("key").agg(F.sum("new").alias("n_hit")))
    return (seen.where("gram is null").select("doc_id", "key", "n_words")
            .join(covered.join(items, "key"), "key", "left")
            .select("doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
