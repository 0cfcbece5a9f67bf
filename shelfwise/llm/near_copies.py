"""Similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct word
n-grams reaches a threshold.  The join is exact:

1. N-grams are ordered by rarity, counted over all documents, and only a
   document's rarest ones, its *prefix*, are joined: two sets that are similar
   enough always share a prefix n-gram, in whatever common order.
2. Documents with equal sets are one *class* from the start, so copies never
   meet each other.
3. Among the classes that share a prefix n-gram, all are first compared with
   one centre.  Those connected with it need no comparison with each other;
   the others are compared with every class outside their own component.
   Set sizes (length filter) and the position of the first shared n-gram
   (positional filter) rule pairs out inside the join, the spread of the
   n-grams over hash ranges (suffix filter) before sets are compared.  No
   pair is compared twice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import components
from ..session import ensure_checkpoint_dir
from .tasks import key_filter, map_arrow, may_hold
from .words import SPACES, chunks, mix, shingles, words_of

# An n-gram is sent up to SENT times by one task; it is repeated from 2 on and
# frequent from 32 on.  Each level has a table of GRAM_BITS bits or more for an
# n-gram, up to so many in all.
SENT, PACKED, GRAM_BITS = 4, 1 << 22, 8
LEVELS = ((2, 1 << 27), (32, 1 << 23))
_PIVOTS = (np.arange(1, 16, dtype=np.uint64) << np.uint64(60))


def _sets(batches, k):
    """(slice of a batch, sorted set of n-gram hashes of each of its texts)."""
    for batch in batches:
        for part in chunks(batch, "text"):
            words = words_of(part.column(1), SPACES)
            grams, at = shingles(words.hashes(), words.doc, k)
            ends = np.searchsorted(words.doc[at], np.arange(part.num_rows + 1))
            yield part, [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:])]


class Slices(NamedTuple):
    """A bit table in slices, each as large as its n-grams need."""
    start: np.ndarray     # first bit of each slice
    mask: np.ndarray      # its number of bits, a power of two, less one
    held: np.ndarray      # the bits of all slices, packed


class Rarity(NamedTuple):
    """Which n-grams two documents or more have, and which many have: two bit
    tables, cut into ``1 << cut`` slices by the first bits of a hash.  Errors
    only change the order of n-grams, never a result."""
    cut: int
    tables: list[Slices]

    def levels(self, grams: np.ndarray) -> np.ndarray:
        part, rest = _split(grams, self.cut)
        level = np.zeros(len(grams), np.uint64)
        for table in self.tables:
            start, held = table.start[part], np.ones(len(grams), bool)
            for slot in _slots(rest, table.mask[part]):
                slot += start
                held &= (table.held[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
            level += held
        return level


def _split(grams, cut):
    """The slice of each hash, and 32 further bits."""
    return ((grams >> np.uint64(64 - cut)).astype(np.int64),
            ((grams >> np.uint64(32 - cut)) & np.uint64(0xFFFFFFFF)).astype(np.uint32))


def _slots(rest, mask):
    rest = rest.astype(np.int64)
    return (rest * 0x2545F491 >> 20) & mask, (rest * 0x1B873593 >> 17) & mask


def _prefix(grams, rarity, percent):
    """The rarest n-grams of a set, rarest first; similar sets share one."""
    order = (rarity.levels(grams) << np.uint64(62)) | (grams >> np.uint64(2))
    size = len(grams) - -(-percent * len(grams) // 100) + 1
    return grams[np.argsort(order, kind="stable")[:size]]


def _class(grams):
    """A hash of the whole set; sets with equal hashes are taken as equal."""
    return int((mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                + np.uint64(len(grams))).view(np.int64))


def _rarity(docs: DataFrame, k: int) -> Rarity:
    """Counts the documents of every n-gram.  Tasks send the hashes of each
    slice as one packed array; the number of slices grows with the input."""
    cut = max(3, (docs.rdd.getNumPartitions() - 1).bit_length())

    def pack(batches):
        def packed(held):
            gram, n = np.unique(np.concatenate(held), return_counts=True)
            part, rest = _split(np.repeat(gram, np.minimum(n, SENT)), cut)
            edges = np.searchsorted(part, np.arange((1 << cut) + 1))
            return pa.record_batch([np.arange(1 << cut), pa.array(
                [rest[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())], ["slice", "grams"])
        held, size = [], 0
        for _, sets in _sets(batches, k):
            held += sets
            size += sum(map(len, sets))
            if size > PACKED:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def count(table):
        rest, n = np.unique(np.concatenate([np.frombuffer(v.as_buffer(), np.uint32) for v in table.column("grams")]),
                            return_counts=True)
        out = []
        for least, most in LEVELS:
            grams = rest[n >= least]
            bits = np.zeros(min(1 << max(6, (GRAM_BITS * len(grams)).bit_length()), most >> cut), bool)
            for slot in _slots(grams, len(bits) - 1):
                bits[slot] = True
            out.append(pa.array([np.packbits(bits).tobytes()], pa.binary()))
        return pa.table([table.column("slice").slice(0, 1), *out], ["slice", "twice", "often"])

    found = (map_arrow(docs.select("doc_id", "text"), pack, "slice long, grams binary")
             .groupBy("slice").applyInArrow(count, "slice long, twice binary, often binary").toArrow())
    tables = []
    for name in ("twice", "often"):
        held = [np.zeros(1, np.uint8)] * (1 << cut)
        for part, v in zip(found.column("slice").to_pylist(), found.column(name)):
            held[part] = np.frombuffer(v.as_buffer(), np.uint8)
        size = np.array([8 * len(v) for v in held])
        tables.append(Slices(np.cumsum(size) - size, size - 1, np.concatenate(held)))
    return Rarity(cut, tables)


def _verify(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough.  ``pairs`` is
    read several times.  Only sets that are in a pair leave their task."""
    wanted = key_filter(pairs.select(F.explode(F.array("a", "b")).alias("class")), "class")

    def paired(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted, batch.column(0).to_numpy())))
    sets = map_arrow(known.where("grams is not null").select("class", "grams"), paired,
                     "class long, grams binary").dropDuplicates(["class"])
    both = (pairs.join(sets.select(F.col("class").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("grams").alias("y")), "b")
            .select("a", "b", "x", "y"))

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                least = -(-percent * (len(x) + len(y)) // (100 + percent))
                parts = [np.diff(np.searchsorted(v, _PIVOTS), prepend=0, append=len(v)) for v in (x, y)]
                keep.append(bool(np.minimum(*parts).sum() >= least
                                 and len(np.intersect1d(x, y, assume_unique=True)) >= least))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])
    return map_arrow(both, similar, "a long, b long")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to, its own included.

    Words are parted by ASCII white space and compared with A-Z lower-cased.
    A text of fewer than ``words`` words has its whole sequence as its one
    n-gram; an empty or null text has none and no links.  Repeated rows are
    copies of each other; a row without an id keeps its row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rarity = _rarity(docs, words)

    def tokens(batches):
        seen = set()
        for _, sets in _sets(batches, words):
            new = [(c, s) for s in sets if len(s) and (c := _class(s)) not in seen and not seen.add(c)]
            heads = [_prefix(s, rarity, percent) for _, s in new]
            heads = [h[rarity.levels(h) > 0] for h in heads]
            if new:
                yield pa.record_batch(
                    [np.concatenate(heads).view(np.int64),
                     np.repeat(np.array([c for c, _ in new]), [len(h) for h in heads])], ["token", "class"])

    shared = key_filter(
        map_arrow(docs, tokens, "token long, class long").groupBy("token")
        .agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b").select("token").checkpoint(), "token")

    def rows(batches):
        seen = set()
        for part, sets in _sets(batches, words):
            out = []
            for s in sets:
                name = _class(s)
                row = {"n": len(s), "class": name, "share": None, "token": None, "pos": None, "grams": None}
                if len(s) and name not in seen:
                    seen.add(name)
                    head = _prefix(s, rarity, percent)
                    at = np.flatnonzero(may_hold(shared, head))
                    if len(at):
                        row |= {"share": len(at) / len(head), "token": head[at].view(np.int64),
                                "pos": at.astype(np.int32), "grams": s.tobytes()}
                out.append(row)
            yield pa.record_batch(
                [part.column(0)] + [pa.array([r[c] for r in out], t) for c, t in (
                    ("n", pa.int64()), ("class", pa.int64()), ("share", pa.float64()),
                    ("token", pa.list_(pa.int64())), ("pos", pa.list_(pa.int32())), ("grams", pa.binary()))],
                ["doc_id", "n", "class", "share", "token", "pos", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = map_arrow(docs, rows, f"doc_id {kind}, n long, class long, share double, "
                      "token array<long>, pos array<int>, grams binary").checkpoint()
    links = _links(known, percent)
    names = (components(links, "a", "b").select(F.col("node").alias("class"), "component"))
    grouped = known.select("doc_id", "n", "class").join(names, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "component").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def _links(known: DataFrame, percent: int) -> DataFrame:
    """Links that connect the classes as all links between them would."""
    sets = (known.where("grams is not null").select("class", "n", "share", "token", "pos")
            .dropDuplicates(["class"]).checkpoint())
    heads = sets.select("class", "n", "share", F.explode(F.arrays_zip("token", "pos")).alias("t")).select(
        F.col("t.token").alias("token"), "class", "n", "share", F.col("t.pos").alias("pos"))

    # Most n-grams that two sets may share, seen from their first common one, against
    # the least that a link needs.  A linked pair passes at its first common n-gram.
    small = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    enough = (F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos")) * (100 + percent)
              >= (F.col("x.n") + F.col("y.n")) * percent)
    pair = [F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")]

    centre = heads.groupBy("token").agg(F.max(F.struct("share", "class", "n", "pos")).alias("m")) \
        .select("token", "m.*")
    tried = (heads.alias("x").join(centre.alias("y"), (F.col("x.token") == F.col("y.token"))
                                   & (F.col("x.class") != F.col("y.class")) & small & enough)
             .select(*pair).distinct().checkpoint())
    links = _verify(tried, known, percent).checkpoint()

    joined = components(links, "a", "b").select(F.col("node").alias("class"), "component")
    heads = heads.join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    # The component of an n-gram's centre is connected already: only the others look for partners.
    apart = (heads.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                        F.max(F.struct("share", "class", "component")).alias("m"))
             .where("lo != hi").select("token", F.col("m.component").alias("main")))
    heads = heads.join(apart, "token").checkpoint()
    rest = (heads.where("component != main").alias("x")
            .join(heads.alias("y"), (F.col("x.token") == F.col("y.token")) & small & enough
                  & F.expr("x.component != y.component and (y.component = y.main or x.class < y.class)"))
            .select(*pair).distinct().join(tried, ["a", "b"], "left_anti").checkpoint())
    found = joined.select(F.col("class").alias("a"), F.col("component").alias("b"))
    return found.unionByName(_verify(rest, known, percent))
