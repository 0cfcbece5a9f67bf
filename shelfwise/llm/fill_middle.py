"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix.  Marks are inserted at the cuts
of a byte array, and two neighbouring blocks change places by three reversals:
each block is reversed, then both together.  The same exchange with the block
lengths swapped undoes it, so ``restore`` gives back the exact text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tasks import map_arrow
from .words import bytes_of, chunks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the blocks ``[start:cut]`` and ``[cut:end]`` change places."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def _arrange(text: bytes, low: int, high: int, suffix_first: bool) -> bytes:
    out = bytearray(text)
    for at, mark in ((high, SUFFIX), (low, MIDDLE), (0, PREFIX)):
        out[at:at] = mark
    middle, suffix = low + len(PREFIX), high + len(PREFIX) + len(MIDDLE)
    exchange(out, 0 if suffix_first else middle, suffix, len(out))
    return bytes(out)


def _undo(text: bytes, form: str) -> bytes:
    if form == "plain":
        return text
    out = bytearray(text)
    start, cut = (0, out.index(PREFIX)) if form == "spm" else (out.index(SUFFIX), out.index(MIDDLE))
    exchange(out, start, cut, len(out))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(mark)
        del out[at:at + len(mark)]
    return bytes(out)


def _units(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, their bounds, where each unit starts, and the running
    number of code points.  A unit is a run of letters or another character."""
    data, bounds = bytes_of(batch.column(batch.schema.get_field_index("text")))
    letter, whole = _LETTER[data], (data & 0xC0) != 0x80
    starts = whole.copy()
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[bounds[:-1][bounds[:-1] < len(data)]] = True
    return data, bounds, np.flatnonzero(starts), np.concatenate([[0], np.cumsum(whole)])


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10,
              suffix_first_percent: int = 20) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are left
    out): ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points, null if plain) and ``output``.

    The cuts are drawn evenly from ``0..n`` by a digest of seed and id, so
    reruns agree; a null id draws like an empty one, and repeated ids draw
    alike.  ``plain_percent`` of all texts stay as they are, and so do empty
    ones (null counts as empty) and those that hold a mark.  Of the others,
    ``suffix_first_percent`` start with the suffix (``spm``), the rest with the
    prefix (``psm``).
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    schema = (StructType().add(docs.schema["doc_id"]).add("n", "long").add("form", "string")
              .add("prefix_chars", "long").add("middle_chars", "long").add("output", "string"))

    def arrange(batches):
        for batch in (part for b in batches for part in chunks(b, "text")):
            data, bounds, starts, chars = _units(batch)
            first = np.searchsorted(starts, bounds)
            starts, forms, sizes, out = np.append(starts, len(data)), [], [], []
            for i, digest in enumerate(batch.column(2).to_pylist()):
                a, b = int(bounds[i]), int(bounds[i + 1])
                text, n = data[a:b].tobytes(), int(first[i + 1] - first[i])
                draws = [int(digest[j:j + 8], 16) for j in (0, 8, 16, 24)]
                if not text or draws[2] % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    sizes.append((n, None, None))
                    out.append(text)
                    continue
                low, high = (int(starts[first[i] + k]) for k in sorted(d % (n + 1) for d in draws[:2]))
                forms.append("spm" if draws[3] % 100 < suffix_first_percent else "psm")
                sizes.append((n, int(chars[low] - chars[a]), int(chars[high] - chars[low])))
                out.append(_arrange(text, low - a, high - a, forms[-1] == "spm"))
            n, before, middle = (pa.array(c, pa.int64()) for c in zip(*sizes))
            yield pa.record_batch([batch.column(0), n, pa.array(forms), before, middle,
                                   pa.array(out, pa.binary()).cast(pa.string())], names=schema.names)

    return map_arrow(docs.select("doc_id", "text", draw.alias("draw")), arrange, schema)


def restore(arranged: DataFrame) -> DataFrame:
    """``arranged`` with ``text``, rebuilt from ``output`` and ``form`` alone."""
    if "text" in arranged.columns:
        arranged = arranged.drop("text")
    schema = StructType(list(arranged.schema.fields)).add("text", "string")

    def undo(batches):
        for batch in (part for b in batches for part in chunks(b, "output")):
            output, form = (batch.column(batch.schema.get_field_index(c)) for c in ("output", "form"))
            texts = [_undo(o, f) for o, f in zip(output.cast(pa.binary()).to_pylist(), form.to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=schema.names)

    return map_arrow(arranged, undo, schema)
