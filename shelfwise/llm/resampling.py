"""Documents drawn so that they resemble a target text collection.

Word n-grams fall into hashed buckets.  A bucket's gain is the logarithm of how
much more of the target's features than of the corpus's it holds, and a
document weighs the sum of its features' gains.  Random noise of a Gumbel
distribution turns "the highest scores" into a draw without replacement whose
chances follow those weights.

The scores are ranked by a radix sort from the lowest digit to the highest.
Every pass counts the digits of each part of the table, adds up the counts of
all smaller digits and earlier parts, and so knows each row's new place.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import ensure_checkpoint_dir, ship_package
from .tasks import map_arrow, sum_vectors
from .words import LETTERS, Words, chunks, words_of

# A pass sorts by 12 bits; a part is what one task places at a time.
DIGIT_BITS = 12
PART_ROWS = 1 << 16
_LONG_WORD = 32
_SHIFTS = 64


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """The checksum of one more byte, and ``shift[n, k, b]``: what the byte ``b``
    at place ``k`` of a checksum becomes after ``n`` further zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
    shift = np.empty((_SHIFTS + 1, 4, 256), np.uint32)
    shift[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for n in range(_SHIFTS):
        shift[n + 1] = step[shift[n] & 255] ^ (shift[n] >> 8)
    return step, shift


_STEP, _SHIFT = _crc_tables()


def _followed(crc: np.ndarray, size: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Checksums of texts that are followed by others of ``size`` bytes, whose
    own checksums are ``then``."""
    crc, size = crc.copy(), size.copy()
    while len(far := np.flatnonzero(size > _SHIFTS)):
        crc[far] = _followed(crc[far], np.full(len(far), _SHIFTS), np.uint32(0))
        size[far] -= _SHIFTS
    return (_SHIFT[size, 0, crc & 255] ^ _SHIFT[size, 1, (crc >> 8) & 255]
            ^ _SHIFT[size, 2, (crc >> 16) & 255] ^ _SHIFT[size, 3, crc >> 24] ^ then)


def _word_crcs(words: Words) -> np.ndarray:
    size = words.end - words.start
    crc = np.full(len(size), 0xFFFFFFFF, np.uint32)
    short = np.flatnonzero(size <= _LONG_WORD)
    short = short[np.argsort((-size[short]).astype(np.int8), kind="stable")]  # the longest first
    left, at, sizes = crc[short], words.start[short], size[short]
    for j in range(int(sizes.max(initial=0))):
        n = int(np.searchsorted(-sizes, -j))  # words with a byte j
        left[:n] = _STEP[(left[:n] ^ words.data[at[:n] + j]) & 255] ^ (left[:n] >> 8)
    crc[short] = ~left
    for i in np.flatnonzero(size > _LONG_WORD):
        crc[i] = zlib.crc32(words.data[words.start[i]:words.end[i]])
    return crc


def features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every run of one to three words joined by a space:
    the checksum of its bytes modulo ``buckets``."""
    if not len(words.doc):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size, one = words.end - words.start, _word_crcs(words)
    spaced = _followed(np.full(len(one), zlib.crc32(b" "), np.uint32), size, one)
    crcs, docs, last = [one], [words.doc], one
    for j in (1, 2):
        last = _followed(last[:-1], size[j:] + 1, spaced[j:])
        same = words.doc[j:] == words.doc[:-j]
        crcs.append(last[same])
        docs.append(words.doc[j:][same])
    return np.concatenate(crcs).astype(np.int64) % buckets, np.concatenate(docs)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts each bucket holds."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for part in (p for b in batches for p in chunks(b, "text")):
            total += np.bincount(features(words_of(part.column(0), LETTERS), buckets)[0], minlength=buckets)
        return total
    return sum_vectors(texts.select("text"), count, np.int64)


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share of the target
    against that of the corpus, rounded down."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every text."""
    schema = (StructType().add(docs.schema["doc_id"]).add("n_words", "long").add("n_features", "long")
              .add("weight", "long"))

    def weights(batches):
        for part in (p for b in batches for p in chunks(b, "text")):
            words, n = words_of(part.column(1), LETTERS), part.num_rows
            bucket, doc = features(words, len(gain))
            # Sums of whole numbers below 2**53 are exact in doubles.
            columns = (np.bincount(words.doc, minlength=n), np.bincount(doc, minlength=n),
                       np.bincount(doc, gain[bucket], minlength=n))
            yield pa.record_batch([part.column(0), *[pa.array(c.astype(np.int64)) for c in columns]], names=schema.names)
    return map_arrow(docs.select("doc_id", "text"), weights, schema)


def _scatter(rows: pa.Table, starts: pa.Table) -> pa.Table:
    """New places of one part's rows: after all smaller digits, the same digit
    in earlier parts, and the same digit before them in this part."""
    digit, at = (rows.column(c).to_numpy() for c in ("_digit", "_at"))
    here = np.empty(len(at), np.int64)
    here[at] = np.arange(len(at))
    digit, start = digit[here], np.zeros(1 << DIGIT_BITS, np.int64)
    start[starts.column("_value").to_numpy()] = starts.column("_start").to_numpy()
    counts = np.bincount(digit, minlength=len(start))
    order = np.argsort(digit.astype(np.uint16), kind="stable")  # a counting sort
    place = np.empty(len(at), np.int64)
    place[here[order]] = np.arange(len(at)) + np.repeat(start - (np.cumsum(counts) - counts), counts)
    return rows.drop_columns(["_digit", "_part", "_at"]).append_column("_place", pa.array(place))


def _sort_pass(rows: DataFrame, digit: Column) -> DataFrame:
    rows = rows.withColumn("_digit", digit.cast("int"))
    counts = rows.groupBy("_digit", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per digit: at most 2 ** DIGIT_BITS.
    digits = (counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))
              .select("_digit", before(Window.orderBy("_digit")).alias("_first")))
    starts = (counts.withColumn("_earlier", before(Window.partitionBy("_digit").orderBy("_part")))
              .join(F.broadcast(digits), "_digit")
              .select(F.col("_part").alias("_of"), F.col("_digit").alias("_value"),
                      (F.col("_first") + F.col("_earlier")).alias("_start")))
    schema = StructType([f for f in rows.schema.fields if f.name not in ("_digit", "_part", "_at")]).add("_place", "long")
    placed = rows.groupBy("_part").cogroup(starts.groupBy("_of")).applyInArrow(_scatter, schema)
    return placed.select("*", F.expr(f"_place div {PART_ROWS}").alias("_part"),
                         (F.col("_place") % PART_ROWS).alias("_at")).drop("_place").checkpoint()


def radix_ranks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``rank`` (from 1) in ascending order of the long columns
    ``keys``, the first of which counts most; none may be null.  Rows that are
    equal in all keys get neighbouring ranks.

    Only digits in which the table's values differ take a pass."""
    ensure_checkpoint_dir(rows.sparkSession)
    ship_package(rows.sparkSession)
    rows = rows.checkpoint()
    ends = rows.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    # Partition and position of each row of the written table.
    row = F.monotonically_increasing_id()
    rows = rows.select("*", F.shiftright(row, 33).alias("_part"), row.bitwiseAND(F.lit((1 << 33) - 1)).alias("_at"))
    digits = []
    for key, low, high in reversed(list(zip(keys, ends[::2], ends[1::2]))):
        differ = 0 if low is None else 64 if (low < 0) != (high < 0) else (low ^ high).bit_length()
        value = F.col(key).bitwiseXOR(F.lit(-1 << 63))  # orders negative numbers before others
        digits += [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
                   for shift in range(0, differ, DIGIT_BITS)]
    for digit in digits or [F.lit(0)]:
        rows = _sort_pass(rows, digit)
    return rows.withColumn("rank", F.col("_part") * PART_ROWS + F.col("_at") + 1).drop("_part", "_at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank``, the place of a drawn
    document, else null.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    rounded down: those that resemble the texts of ``target`` most, after the
    noise that seed and id give.  Ties go to the smaller id.  A null text has
    no words and weighs 0, as an empty one.  A row without an id has no score
    and is never drawn.  Ids are whole numbers; rows that repeat one take part
    each.  Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))
    scored = (weigh(docs, gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))
              .withColumn("score", score).checkpoint())
    takes_part = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    n, best = scored.where(takes_part).agg(F.count(F.lit(1)), F.max("score")).first()
    ranked = radix_ranks(scored.where(takes_part).select("*", (F.lit(best or 0) - F.col("score")).alias("_behind"),
                                                         F.col("doc_id").cast("long").alias("_id")), "_behind", "_id")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= percent * n // 100, F.col("rank")))
    rest = scored.where(~takes_part).withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("_behind", "_id").unionByName(rest)
