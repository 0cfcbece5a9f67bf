"""Log-probabilities of texts under a hashed maximum-entropy word model.

The probability of a word is factored: first its class given the words before
it, then the word within its class.  The most frequent words are classes of
their own, all others share classes by their last letters, so that unknown
words have a class as well.  Both factors are a softmax over hashed features
(the word before, the classes of the two words before, and a skip feature: the
word before the last).  In the second one, frequent words of a class have
outputs of their own and rare ones share hashed outputs, within which they
follow their counts.  The weights follow gradients over all training texts,
which tasks compute and Spark adds up: every step takes the next share.

Counts of the ``FREQUENT`` most frequent words travel to the tasks; those of
all others are joined, so the vocabulary has no bound.
"""

from __future__ import annotations

import math
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tasks import map_arrow, sum_vectors
from .words import SPACES, chunks, mix, words_of

CLASSES, OWN, SLOTS = 64, 24, 1 << 14
OUTPUTS, NAMED = 32, 16  # of a class; the first ones are those of its most frequent words
EVENTS = 30.0  # a weight moves slowly until its context was seen about so often
FREQUENT = 1 << 20
PART = 1 << 15  # bytes of text at a time, whose tables fit a processor's cache
SHARE_TEXTS, TASK_TOKENS = 3000, 1 << 18  # least texts of a training step, tokens of a task
_END = np.uint64(0x5E17B3D1A2C4E6F9)


def _shared_output(word: np.ndarray) -> np.ndarray:
    return NAMED + ((word >> np.uint64(40)) % np.uint64(OUTPUTS - NAMED)).astype(np.int64)


class Tokens(NamedTuple):
    word: np.ndarray     # hash of each token
    ending: np.ndarray   # class that its last letters give
    doc: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    """All words of each text, then its end."""
    w = words_of(texts, SPACES)
    n = len(texts)
    last = w.data[w.end - 1].astype(np.uint64)
    second = np.where(w.end - w.start > 1, w.data[np.maximum(w.end - 2, 0)], 0).astype(np.uint64)
    ending = OWN + (mix(last * np.uint64(257) + second) % np.uint64(CLASSES - OWN)).astype(np.int64)
    at = w.first[1:]
    return Tokens(np.insert(w.hashes(), at, _END), np.insert(ending, at, 0), np.insert(w.doc, at, np.arange(n)))


def _odds(start: np.ndarray, weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """What each choice weighs in every token's context, not yet divided by the
    sum of the choices."""
    v = np.take(weights, slots[0], axis=0)
    for s in slots[1:]:
        v += np.take(weights, s, axis=0)
    v += start
    return np.exp(v, out=v)


def _sums(odds: np.ndarray) -> np.ndarray:
    return odds @ np.ones(odds.shape[1], odds.dtype)


def _add_errors(table: np.ndarray, slots: np.ndarray, error: np.ndarray) -> None:
    width = error.shape[1]
    flat, error = table.reshape(-1), error.reshape(-1)
    for s in slots:
        np.add.at(flat, (s[:, None] * width + np.arange(width)).reshape(-1), error)


class WordModel(NamedTuple):
    """A cell is an output of a class: ``class * OUTPUTS + output``."""
    word: np.ndarray     # sorted hashes of the most frequent words
    count: np.ndarray
    own: np.ndarray      # sorted hashes of the words with a cell of their own
    cell: np.ndarray
    size: np.ndarray     # tokens and types of each cell, and one unseen
    starts: tuple[np.ndarray, np.ndarray]   # log-odds of classes, and of each one's outputs, without context
    weights: tuple[np.ndarray, np.ndarray]

    def cells(self, t: Tokens) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, t.word), len(self.own) - 1)
        return np.where(self.own[at] == t.word, self.cell[at], t.ending * OUTPUTS + _shared_output(t.word))

    def contexts(self, t: Tokens, kind: np.ndarray) -> np.ndarray:
        """The three features of every token."""
        def before(v, j, none):
            out = np.full(len(v), none, np.uint64)
            same = t.doc[j:] == t.doc[:-j] if j < len(v) else np.zeros(0, bool)
            out[j:][same] = v[:-j][same]
            return out
        k = kind.astype(np.uint64)
        rows = [before(t.word, 1, 1), before(k, 1, CLASSES) * np.uint64(CLASSES + 1) + before(k, 2, CLASSES),
                before(t.word, 2, 1)]
        return np.stack([mix(r + np.uint64(i << 40)) for i, r in enumerate(rows)])

    def chances(self, t: Tokens, cell: np.ndarray):
        """For the classes, then for the outputs of those classes that have
        several: the tokens, their feature slots, the odds of everything that
        could stand there, and what does."""
        kind, output = np.divmod(cell, OUTPUTS)
        contexts, mask = self.contexts(t, kind), np.uint64(SLOTS - 1)
        slots = (contexts & mask).astype(np.int64)
        yield np.arange(len(kind)), slots, _odds(self.starts[0], self.weights[0], slots), kind
        at = np.flatnonzero(kind >= OWN)
        if len(at):
            kind = kind[at]
            slots = (mix(contexts[:, at] + kind.astype(np.uint64)) & mask).astype(np.int64)
            yield at, slots, _odds(np.take(self.starts[1], kind, axis=0), self.weights[1], slots), output[at]


def _train(texts: DataFrame, model: WordModel, shares: int, tasks: int, steps: int, rate: float = 0.7) -> WordModel:
    """AdaGrad steps, each along the gradient over the next of the ``shares`` of
    ``texts`` (column ``share``)."""
    widths = (CLASSES, OUTPUTS)
    past = [np.full((SLOTS, w), EVENTS ** 2, np.float32) for w in widths]
    for step in range(steps):
        # Tasks need no counts, and weights of half precision do for a gradient.
        sent = model._replace(word=None, count=None, weights=tuple(w.astype(np.float16) for w in model.weights))

        def gradient(batches, sent=sent):
            total = np.zeros(SLOTS * sum(widths), np.float32)
            tables = [v.reshape(SLOTS, -1) for v in np.split(total, [SLOTS * CLASSES])]
            model = sent._replace(weights=tuple(w.astype(np.float32) for w in sent.weights))
            for batch in batches:
                for part in chunks(batch, "text", PART):
                    t = _tokens(part.column(0))
                    for table, (_, slots, error, true) in zip(tables, model.chances(t, model.cells(t))):
                        error /= _sums(error)[:, None]
                        error[np.arange(len(true)), true] -= 1
                        _add_errors(table, slots, error)
            return total
        total = sum_vectors(texts.where(F.col("share") == step % shares).select("text").coalesce(tasks),
                            gradient, np.float32)
        weights = []
        for w, p, g in zip(model.weights, past, np.split(total, [SLOTS * CLASSES])):
            g = g.reshape(SLOTS, -1)
            p += g * g
            # Bounded weights keep every exponential finite.
            weights.append(np.clip(w - rate * g / np.sqrt(p), -20, 20))
        model = model._replace(weights=tuple(weights))
    return model


def score_texts(docs: DataFrame, learn: str = "true", steps: int = 12) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``learned``
    (whether the SQL condition ``learn`` holds), ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (log10
    probability by add-one smoothed counts) and ``score`` (that of the model).

    A null text is an empty one, which has one token, its end.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"),
                       F.coalesce(F.expr(learn), F.lit(False)).alias("learned"))
    training = docs.where("learned").select("text", "key")

    def count(batches):
        for batch in batches:
            for part in chunks(batch, "text", 1 << 22):
                t = _tokens(part.column(0))
                word, one, n = np.unique(t.word, return_index=True, return_counts=True)
                yield pa.record_batch([word.view(np.int64), t.ending[one].astype(np.int32), n], ["word", "ending", "n"])

    counts = (map_arrow(training.select("text"), count, "word long, ending int, n long")
              .groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")).checkpoint())
    level = F.floor(F.log2("n") * 4)
    levels = counts.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("types"), F.sum("n").alias("tokens")).orderBy(F.desc("level")).collect()
    types, tokens = sum(r.types for r in levels), sum(r.tokens for r in levels)
    bound, room = math.inf, FREQUENT
    for r in levels:
        room -= r.types
        if room < 0:
            break
        bound = r.level
    frequent = counts.where(level >= (bound if levels and bound < math.inf else 1 << 20))
    top = frequent.toArrow()
    word = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(word)
    word, n, ending = word[order], top.column("n").to_numpy()[order], top.column("ending").to_numpy()[order]
    alone = np.unique(np.append(word[np.lexsort((word, -n))][:OWN - 1], _END))
    rest = np.flatnonzero(~np.isin(word, alone))
    rest = rest[np.lexsort((word[rest], -n[rest], ending[rest]))]
    rank = np.arange(len(rest)) - np.searchsorted(ending[rest], ending[rest])
    named, rank = rest[rank < NAMED], rank[rank < NAMED]
    own = np.concatenate([alone, word[named]])
    cell = np.concatenate([np.arange(len(alone)) * OUTPUTS, ending[named].astype(np.int64) * OUTPUTS + rank])
    own, cell = own[np.argsort(own)], cell[np.argsort(own)]

    size = np.zeros((CLASSES * OUTPUTS, 2))
    output = F.shiftrightunsigned("word", 40) % (OUTPUTS - NAMED) + NAMED
    for r in counts.groupBy((F.col("ending") * OUTPUTS + output).alias("cell")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).collect():
        size[r.cell] = r.n, r.types
    apart = np.flatnonzero(np.isin(word, own))
    moved = np.stack([n[apart], np.ones(len(apart))], axis=1)
    np.subtract.at(size, ending[apart] * OUTPUTS + _shared_output(word[apart]), moved)
    size[cell[np.searchsorted(own, word[apart])]] = moved
    seen = size[:, 0].reshape(CLASSES, OUTPUTS)
    starts = tuple(np.log((v + 0.5) / (v + 0.5).sum(axis=-1, keepdims=True)).astype(np.float32)
                   for v in (seen.sum(axis=1), seen))
    model = WordModel(word, n.astype(np.float64), own, cell, np.log10(size.sum(axis=1) + 1), starts,
                      tuple(np.zeros((SLOTS, w), np.float32) for w in (CLASSES, OUTPUTS)))
    n_training = int(n[word == _END].sum())  # every text has one end
    if n_training:
        # Each step takes its own share of the texts; few texts are taken again.
        shares = max(k for k in range(1, steps + 1) if steps % k == 0 and (k == 1 or k * SHARE_TEXTS <= n_training))
        place = f"{ensure_checkpoint_dir(docs.sparkSession)}/word_model/{uuid.uuid4().hex}"
        training.select("text", F.pmod("key", F.lit(shares)).cast("int").alias("share")).write.partitionBy(
            "share").parquet(place)
        texts = docs.sparkSession.read.schema("text string, share int").parquet(place)
        model = _train(texts, model, shares, -(-tokens // (shares * TASK_TOKENS)), steps)

    def score(batches):
        for batch in batches:
            for part in chunks(batch, "text", PART):
                n_docs, t = part.num_rows, _tokens(part.column(1))
                cell = model.cells(t)
                chance = np.bincount(t.doc, -model.size[cell], n_docs)
                for which, _, odds, true in model.chances(t, cell):
                    p = odds[np.arange(len(true)), true] / _sums(odds)
                    chance += np.bincount(t.doc[which], np.log10(p), n_docs)
                at = np.minimum(np.searchsorted(model.word, t.word), max(len(model.word) - 1, 0))
                known = model.word[at] == t.word if len(model.word) else np.zeros(len(at), bool)
                logs = np.bincount(t.doc[known], np.log10(model.count[at[known]] + 1), n_docs)
                rare = np.flatnonzero(~known)
                doc = np.concatenate([np.arange(n_docs), t.doc[rare]])
                mask = np.arange(len(doc)) >= n_docs
                fill = lambda v, kind: pa.array(np.append(v, np.zeros(len(rare), v.dtype)), kind, mask=mask)
                rows = part.select(["doc_id", "key", "learned"]).take(pa.array(doc))
                yield pa.record_batch([
                    *rows.columns, fill(np.bincount(t.doc, minlength=n_docs), pa.int64()),
                    fill(np.bincount(t.doc[known], minlength=n_docs), pa.int64()), fill(chance, pa.float64()),
                    fill(logs, pa.float64()),
                    pa.array(np.append(np.zeros(n_docs, np.int64), t.word[rare].view(np.int64)), mask=~mask)],
                    ["doc_id", "key", "learned", "n_tokens", "n_known", "chance", "logs", "word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = map_arrow(docs, score, f"doc_id {kind}, key long, learned boolean, n_tokens long, n_known long, "
                      "chance double, logs double, word long").checkpoint()
    # Rows that are equal in id and text have the same key; the sums over a key
    # are shared out evenly among them.
    rare = (found.where("word is not null").select("key", "word").join(counts, "word")
            .groupBy("key").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    rows = found.where("word is null")
    same = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    rare = rare.join(same, "key").select("key", (F.col("more") / F.col("rows")).cast("long").alias("more"),
                                         (F.col("more_logs") / F.col("rows")).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return rows.join(rare, "key", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(tokens + types + 1)).alias("base_score"),
        (logs + F.col("chance")).alias("score"))
