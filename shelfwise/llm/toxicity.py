"""Toxicity from two class-conditional Kneser-Ney models.

One model is trained on toxic texts and one on ordinary texts.  Words follow
from their letters and, where the sample has a pair of neighbouring words at
least twice, from the word before.  Both models interpolate, with absolute
discounts, down to orders that they share: there, counts of distinct left
neighbours of both classes together smooth rare expressions, so that an
expression counts as toxic only as far as toxic texts use it more.  Beginnings
of words have no left neighbours to tell apart and count by their uses, so that
unseen words of a toxic stem are known by it.

Toxic texts are mostly ordinary language.  Their likelihood therefore mixes both
models word by word, with ``TOXIC_SHARE`` for the toxic one.  A text's score is
what that gains over the ordinary model per word, calibrated on labelled
texts by cross-validation: each is rated by models that did not see it.

The models are fitted on a bounded sample of labelled documents
(``sample_docs`` of each class); scoring covers every word of every text.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .tasks import map_arrow
from .words import LETTERS, chunks, mix, words_of

ORDER, SHARED, DISCOUNT = 5, 2, 0.75
TOXIC_SHARE = 0.01  # a few words in texts of some hundred
# Neutral words added to every text, so that a few rare words do not decide a short one.
STEADY = 20
FOLDS = 4
SLICE = 20_000  # words rated at a time


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words with a blank at both ends, and the word of each."""
    text = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8)
    return text, np.repeat(np.arange(len(words), dtype=np.int32), [len(w) + 2 for w in words])


def _hashes(text: np.ndarray, word: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` letters that end at each place; 0 where a word is shorter."""
    h = np.full(len(text), k, np.uint64)
    for j in range(k):
        h[k - 1:] = mix(h[k - 1:] + text[j:len(text) - k + 1 + j].astype(np.uint64))
    h[:k - 1] = 0
    h[k - 1:][word[k - 1:] != word[:len(word) - k + 1]] = 0
    return h


class _Order(NamedTuple):
    """N-grams of one length: probability of the last letter per class, and as
    a context the weight of the shorter order per class."""
    gram: np.ndarray
    p: np.ndarray
    rest: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key, the length of ``keys`` if it is missing."""
    at = np.searchsorted(keys, wanted)
    at[at < len(keys)] = np.where(keys[at[at < len(keys)]] == wanted[at < len(keys)], at[at < len(keys)], len(keys))
    return at


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring words, from theirs."""
    return mix(left * np.uint64(3) + right)


class ToxicityModel:
    """Made from distinct lower-case words and pairs of neighbouring words (the
    hashes of both) with their counts in toxic and ordinary texts."""

    def __init__(self, words: list[bytes], counts: np.ndarray, left: np.ndarray, right: np.ndarray, pairs: np.ndarray):
        text, word = _grams(words)
        self.orders: list[_Order] = []
        weight = counts.astype(np.float32)[word]
        lower = np.full((len(text), 2), 1 / 256, np.float32)
        for k in range(1, ORDER + 1):
            h = _hashes(text, word, k)
            inner = h != 0
            gram, one, at = np.unique(h[inner], return_index=True, return_inverse=True)
            if k < ORDER:  # distinct left neighbours
                before = mix(h[inner])
                before += np.append(np.uint8(0), text[:-1])[inner]
                _, first, pair = np.unique(before, return_index=True, return_inverse=True)
                del before
                used = np.stack([np.bincount(pair, weight[inner, c]) > 0 for c in (0, 1)], axis=1)
                if k <= SHARED:  # of both classes together
                    used[:] = used.any(axis=1)[:, None]
                n = np.stack([np.bincount(at[first], used[:, c], len(gram)) for c in (0, 1)], axis=1)
                if k > SHARED:  # a word's beginning has one left neighbour at most: its uses count
                    begins = text[np.flatnonzero(inner)[one] - k + 1] == ord(" ")
                    uses = np.stack([np.bincount(at, weight[inner, c], len(gram)) for c in (0, 1)], axis=1)
                    n = np.where(begins[:, None], uses, n)
            else:
                n = np.stack([np.bincount(at, weight[inner, c], len(gram)) for c in (0, 1)], axis=1)
            one = np.flatnonzero(inner)[one]
            context = h[one] * 0 if k == 1 else _hashes(text, word, k - 1)[one - 1]
            _, group = np.unique(context, return_inverse=True)
            total = np.stack([np.bincount(group, n[:, c]) for c in (0, 1)], axis=1)
            types = np.stack([np.bincount(group, n[:, c] > 0) for c in (0, 1)], axis=1)
            rest = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1.0)
            p = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[group] + rest[group] * lower[one]
            if k > 1:
                at = _find(self.orders[-1].gram, context)
                self.orders[-1].rest[at] = rest[group]
            else:
                self.start = rest[0]
            self.orders.append(_Order(gram, p, np.ones((len(gram) + 1, 2))))
            at = _find(gram, h)
            lower[inner] = p[at[inner]]
        self.known, order = np.unique(_word_hashes(words), return_index=True)
        logs = np.concatenate([np.zeros((0, 2)), *(
            self.likelihoods(words[i:i + SLICE]) for i in range(0, len(words), SLICE))])[order]
        self.ratio = logs[:, 0] - logs[:, 1]
        self._learn_pairs(left, right, pairs, np.exp(logs))
        self.slope, self.offset = 1.0, 0.0

    def _learn_pairs(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray, alone: np.ndarray) -> None:
        """Ratios of pairs: with a discount of 1, those seen once fall back to
        the word ``alone``, as does a class that knows no pair of the context."""
        _, group = np.unique(left, return_inverse=True)
        sums = lambda v: np.stack([np.bincount(group, v[:, c]) for c in (0, 1)], axis=1)[group]
        kept = np.maximum(counts - 1, 0)
        rest = ((counts > 0).sum(axis=1), counts.sum(axis=1))
        rest = (np.bincount(group, rest[0]) / np.maximum(np.bincount(group, rest[1]), 1))[group][:, None]
        lower, total = alone[_find(self.known, right)], sums(kept)
        p = (1 - rest) * np.where(total > 0, kept / np.maximum(total, 1), lower) + rest * lower
        self.pair, at = np.unique(_pair(left, right), return_index=True)
        self.pair_ratio = np.log(p[at, 0] / p[at, 1])

    def likelihoods(self, words: list[bytes]) -> np.ndarray:
        """Toxic and ordinary log-likelihood of each word, from its letters."""
        if not words:
            return np.zeros((0, 2))
        text, word = _grams(words)
        p, at = np.full((len(text), 2), 1 / 256), None
        for k, order in enumerate(self.orders, 1):
            h = _hashes(text, word, k)
            if k == 1:
                rest = np.broadcast_to(self.start, p.shape)
            else:
                rest = np.ones_like(p)
                rest[1:] = self.orders[k - 2].rest[at[:-1]]
            at = _find(order.gram, h)
            seen = at < len(order.gram)
            p = np.where(seen[:, None], order.p[np.minimum(at, len(order.gram) - 1)],
                         np.where((h != 0)[:, None], rest * p, p))
        return np.stack([np.bincount(word, np.log(p[:, c]), len(words)) for c in (0, 1)], axis=1)

    def only(self, words: list[bytes], left: np.ndarray, right: np.ndarray) -> ToxicityModel:
        """A small model that knows these words and pairs, but no letters."""
        small = object.__new__(ToxicityModel)
        logs = np.concatenate([np.zeros((0, 2)), *(
            self.likelihoods(words[i:i + SLICE]) for i in range(0, len(words), SLICE))])
        small.known, order = np.unique(_word_hashes(words), return_index=True)
        at = _find(self.pair, np.unique(_pair(left, right)))
        at = at[at < len(self.pair)]
        small.ratio, small.pair, small.pair_ratio = (logs[:, 0] - logs[:, 1])[order], self.pair[at], self.pair_ratio[at]
        return small

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Gain in log-likelihood per word of each text; 0 for a text without words."""
        words = words_of(texts, LETTERS)
        n = len(words.bounds) - 1
        if not len(words.doc):
            return np.zeros(n)
        hashes = words.hashes()
        h, one, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = _find(self.known, h)
        ratio = np.append(self.ratio, 0.0)[at]
        new = np.flatnonzero(at == len(self.known))
        logs = self.likelihoods([words.data[a:b].tobytes() for a, b in zip(words.start[one[new]], words.end[one[new]])])
        ratio[new] = logs[:, 0] - logs[:, 1]
        ratio = ratio[back]
        second = np.flatnonzero(words.doc[1:] == words.doc[:-1]) + 1
        at = _find(self.pair, _pair(hashes[second - 1], hashes[second]))
        known = at < len(self.pair)
        ratio[second[known]] = self.pair_ratio[at[known]]
        gain = np.log(1 - TOXIC_SHARE + TOXIC_SHARE * np.exp(np.minimum(ratio, 50)))
        return np.bincount(words.doc, gain, n) / (np.bincount(words.doc, minlength=n) + STEADY)

    def calibrate(self, x: np.ndarray, toxic: np.ndarray, share: float) -> None:
        """Logistic regression of the labels on the evidence; toxic texts weigh
        their ``share`` among all labelled ones, not that of the sample.  Without
        texts of both classes every score is that share."""
        if toxic.all() or not toxic.any():
            self.slope, self.offset = 0.0, np.log(share / (1 - share))
            return
        scale = x.std() or 1.0
        weight = np.where(toxic, share / max(toxic.sum(), 1), (1 - share) / max((~toxic).sum(), 1))
        features, beta, ridge = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2), 1e-5

        def loss(b):
            v = features @ b
            return (weight * (np.logaddexp(0, v) - toxic * v)).sum() + ridge / 2 * (b @ b)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(features @ beta, -500, 500)))
            slope = features.T @ (weight * (p - toxic)) + ridge * beta
            curve = (features.T * (weight * p * (1 - p))) @ features + ridge * np.eye(2)
            step = np.linalg.solve(curve, slope)
            while loss(beta - step) > loss(beta) and abs(step).max() > 1e-9:
                step /= 2
            beta -= step
        self.slope, self.offset = beta[0] / scale, beta[1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -500, 500)))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return words_of(pa.array([w.decode("utf-8", "replace") for w in words], pa.string()), LETTERS).hashes()


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
        sample_docs: int = 3000) -> ToxicityModel | None:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``toxic``), using rows where ``learn`` holds, and ``sample_docs`` documents
    of each class at most.  None if a class has no labelled word."""
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    if learn is not None:
        labels = labels.where(learn)
    labels = labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    sample = None
    for kind in (True, False):
        part = labels.where(F.col("toxic") == F.lit(kind)).orderBy(order, "doc_id").limit(sample_docs)
        sample = part if sample is None else sample.unionByName(part)
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("text", "toxic", F.pmod(order, F.lit(FOLDS)).cast("int").alias("fold")))

    def count(batches):
        names = ["word", "left", "right", "fold", "toxic", "other"]
        for part in (p for batch in batches for p in chunks(batch, "text")):
            for toxic, fold in ((t, f) for t in (True, False) for f in range(FOLDS)):
                w = words_of(part.filter(pc.and_(pc.equal(part.column(1), toxic),
                                                         pc.equal(part.column(2), fold))).column(0), LETTERS)
                if not len(w.doc):
                    continue
                hashes = w.hashes()
                second = np.flatnonzero(w.doc[1:] == w.doc[:-1]) + 1
                _, one, n = np.unique(hashes, return_index=True, return_counts=True)
                _, two, n_pairs = np.unique(_pair(hashes[second - 1], hashes[second]), return_index=True, return_counts=True)
                words = [w.data[a:b].tobytes() for a, b in zip(w.start[one], w.end[one])] + [None] * len(two)
                pairs = [np.append(np.zeros(len(one), np.int64), hashes[second[two] - j].view(np.int64)) for j in (1, 0)]
                n = np.append(n, n_pairs)
                yield pa.record_batch([pa.array(words, pa.binary()), *pairs, np.full(len(n), fold, np.int32), n * toxic,
                                       n * (not toxic)], names)

    # Counts of each fold side by side; pairs seen once say nothing.
    kinds = ("toxic", "other")
    counts = (map_arrow(texts, count, "word binary, left long, right long, fold int, toxic long, other long")
              .groupBy("word", "left", "right").agg(*[F.array(*[
                  F.coalesce(F.sum(F.when(F.col("fold") == k, F.col(c))), F.lit(0)) for k in range(FOLDS)]).alias(c)
                  for c in kinds], F.sum(F.col("toxic") + F.col("other")).alias("n"))
              .where("word is not null or n > 1"))
    # One task fits all models in turn: on the counts of a bounded sample.
    made = map_arrow(counts.drop("n").coalesce(1), _fit_all, "fold int, made binary").toArrow()
    models = {k.as_py(): pickle.loads(m.as_buffer()) for k, m in zip(made.column("fold"), made.column("made"))}
    del made
    model = models.pop(FOLDS, None)
    if model is None:
        return None

    def measure(batches):
        for part in (p for batch in batches for p in chunks(batch, "text")):
            for fold, rater in models.items():
                own = part.filter(pc.equal(part.column(2), fold))
                yield pa.record_batch([pa.array(rater.evidence(own.column(0))), own.column(1)], ["x", "toxic"])

    seen = map_arrow(texts, measure, "x double, toxic boolean").toArrow()
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    model.calibrate(seen.column("x").to_numpy(), seen.column("toxic").to_numpy().astype(bool), share)
    return model


def _fit_all(batches):
    """The model of all folds, and for each fold what a model of the others says
    of its words; none where a class has no words."""
    table = pa.Table.from_batches(batches)
    is_word = pc.is_valid(table.column("word"))
    words, pairs = (table.filter(f).sort_by([("word", "ascending"), ("left", "ascending"), ("right", "ascending")])
                    for f in (is_word, pc.invert(is_word)))
    del table
    # Rows, folds, classes.
    counts, pair_counts = (np.stack([pc.list_flatten(t.column(c)).to_numpy().reshape(-1, FOLDS) for c in ("toxic", "other")],
                                    axis=2).astype(np.float32) for t in (words, pairs))
    words, left, right = np.array(words.column("word").to_pylist(), object), *(
        pairs.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
    for fold in range(FOLDS + 1):
        others = [k for k in range(FOLDS) if k != fold]
        n, n_pairs = counts[:, others].sum(axis=1), pair_counts[:, others].sum(axis=1)
        some, some_pairs = n.any(axis=1), n_pairs.any(axis=1)
        if not n.sum(axis=0).all():
            continue
        model = ToxicityModel(words[some].tolist(), n[some], left[some_pairs], right[some_pairs], n_pairs[some_pairs])
        if fold < FOLDS:
            own = pair_counts[:, fold].any(axis=1)
            model = model.only(words[counts[:, fold].any(axis=1)].tolist(), left[own], right[own])
        yield pa.record_batch([pa.array([fold], pa.int32()), pa.array([pickle.dumps(model)], pa.binary())], ["fold", "made"])


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score``, 0 to 1.  A null text scores as an empty one;
    without a model every score is 0.  Other columns stay as they are, but
    for a ``score`` that ``docs`` already has, which is replaced."""
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    place = docs.columns.index("text")

    def score(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                yield pa.record_batch([*part.columns, pa.array(model.scores(part.column(place)))],
                                      [*part.schema.names, "score"])
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return map_arrow(docs, score, schema)
