"""Language of texts from their character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
bigrams and trigrams, trained by follow-the-regularised-leader with L1 and L2
penalties and followed by temperature calibration.  Document frequencies cover
every text that may be learned from; the regression is fitted on a sample of
about ``sample_docs`` of them, in which rare languages have a share of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .tasks import map_arrow, sum_vectors
from .words import chunks, mix

BUCKETS = 1 << 15
_LETTERS = np.array([chr(c).isalpha() for c in range(0x3000)])
_FOLD = np.arange(0x3000, dtype=np.uint32)
for _c in range(0x250):
    if len(chr(_c).lower()) == 1:
        _FOLD[_c] = ord(chr(_c).lower())


def _letters(text: str | None) -> np.ndarray | None:
    """Code points in lower case, everything but letters as one blank; None
    for a text without a letter."""
    if not text:
        return None
    c = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    low = np.minimum(c, 0x2FFF)
    letter = _LETTERS[low]
    rare = np.flatnonzero(c > 0x2FFF)
    letter[rare] = [chr(x).isalpha() for x in c[rare]]
    if not letter.any():
        return None
    c = np.where(letter, np.where(c < 0x250, _FOLD[low], c), 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return c[keep]


def _counts(c: np.ndarray) -> np.ndarray:
    """Counts of a text's hashed bigrams and trigrams, a blank at both ends."""
    c = np.concatenate([[32], c, [32]]).astype(np.uint64)
    two = mix(c[:-1] * np.uint64(0x10FFFF) + c[1:])
    three = mix(two[:-1] + c[2:])
    slots = np.concatenate([two, three]) & np.uint64(BUCKETS - 1)
    return np.bincount(slots.astype(np.int64), minlength=BUCKETS)


class LanguageModel:
    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf = languages, idf
        self.weights = np.zeros((BUCKETS, len(languages)))
        self.temperature = 1.0

    def features(self, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = _counts(c)
        at = np.flatnonzero(n)
        x = np.log1p(n[at]) * self.idf[at]
        return at, x / (np.sqrt((x * x).sum()) or 1.0)

    def train(self, rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3, rate: float = 0.5,
              l1: float = 0.01, l2: float = 0.01) -> None:
        """Follow the regularised leader over (slots, values, language) rows."""
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(passes):
            for at, x, y in rows:
                w = -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((1 + np.sqrt(n[at])) / rate + l2)
                p = _softmax(x @ w)
                p[y] -= 1
                g = np.outer(x, p)
                new = n[at] + g * g
                z[at] += g - (np.sqrt(new) - np.sqrt(n[at])) / rate * w
                n[at] = new
        self.weights = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    def calibrate(self, rows) -> None:
        """The temperature with the best likelihood on texts not trained on."""
        logits = [(x @ self.weights[at], y) for at, x, y in rows]
        best = np.inf
        for t in np.geomspace(0.05, 20, 60):
            loss = -sum(np.log(_softmax(v / t)[y] + 1e-12) for v, y in logits)
            if loss < best:
                best, self.temperature = loss, t

    def predict(self, text: str | None) -> tuple[str, float]:
        c = _letters(text)
        if c is None or not self.languages:
            return "und", 0.0
        at, x = self.features(c)
        p = _softmax(x @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(v: np.ndarray) -> np.ndarray:
    e = np.exp(v - v.max())
    return e / e.sum()


def fit(docs: DataFrame, sample_docs: int = 6000) -> LanguageModel:
    """A model from the ``text`` and non-null ``lang`` of ``docs``; ``doc_id``
    only decides which rows are in the sample and which fifth of it sets the
    temperature.  Half of ``sample_docs``, dealt evenly, is the least that the
    languages have in the sample, or all texts of a language with fewer."""
    docs = docs.where(F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("doc_id").alias("order"))

    def frequency(batches):
        total = np.zeros(BUCKETS + 1)
        for batch in batches:
            for text in batch.column(0):
                c = _letters(text.as_py())
                if c is not None:
                    total[:-1] += _counts(c) > 0
                    total[-1] += 1
        return total

    total = sum_vectors(docs.select("text"), frequency)
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    model = LanguageModel(sorted(counts), np.log((1 + total[-1]) / (1 + total[:-1])) + 1)
    least = sample_docs / (2 * max(len(counts), 1))
    share = {x: min(1.0, max(sample_docs / sum(counts.values()), least / n)) for x, n in counts.items()}
    index = {x: i for i, x in enumerate(model.languages)}

    def features(batches):
        for batch in batches:
            rows = [(*model.features(c), index[lang], order)
                    for text, lang, order in zip(*(batch.column(i).to_pylist() for i in range(3)))
                    if (c := _letters(text)) is not None]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.list_(pa.int32()), pa.list_(pa.float32()), pa.int32(), pa.int64()))], ["at", "x", "y", "order"])

    shares = docs.sparkSession.createDataFrame(list(share.items()), "lang string, share double")
    chosen = (docs.join(F.broadcast(shares), "lang").where(F.pmod("order", F.lit(1 << 30)) < F.col("share") * (1 << 30))
              .select("text", "lang", "order").limit(3 * sample_docs))
    found = map_arrow(chosen, features, "at array<int>, x array<float>, y int, order long").toArrow()
    found = found.sort_by([("order", "ascending"), ("y", "ascending")])
    rows = [(at.values.to_numpy(), x.values.to_numpy().astype(float), y.as_py())
            for at, x, y in zip(found.column("at"), found.column("x"), found.column("y"))]
    if rows:
        seen, train, apart = [0] * len(index), [], []
        for r in rows:  # every fifth text of a language, so that the first ones are trained on
            seen[r[2]] += 1
            (train if seen[r[2]] % 5 else apart).append(r)
        model.train(train)
        model.calibrate(apart or rows)
    return model


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that
    language.  A text that is null or has no letter is ``und`` with score 0.
    Columns of these names are replaced, others stay."""
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index("text")

    def predict(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                found = [model.predict(t.as_py()) for t in part.column(place)]
                yield pa.record_batch([*part.columns, pa.array([f[0] for f in found], pa.string()),
                                       pa.array([f[1] for f in found], pa.float64())],
                                      [*part.schema.names, "lang_pred", "score"])
    return map_arrow(docs, predict, StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                                                StructField("score", DoubleType())]))
