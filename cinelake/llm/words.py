"""Words of whole texts as arrays of hashes, for the tasks that work on Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  ``bytes.lower`` and ``bytes.split`` follow exactly that definition on
UTF-8 (only A-Z change case), so no text is decoded twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers of the words' places in a shingle.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def utf8(text: object) -> bytes:
    """A text as UTF-8; null is the empty text."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def slices(texts: pd.Series, chars: int = 1_000_000) -> Iterator[slice]:
    """Cut a batch into runs of rows of about ``chars`` characters, so that memory stays level."""
    return _runs_of(texts.str.len().fillna(0).to_numpy(dtype=np.int64), chars)


def parts(batches: Iterator[pa.RecordBatch], *texts: str, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes in the columns ``texts``.

    They are views of the Arrow batches, so only the texts of one run at a time become Python strings.
    """
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch[name]), 0).to_numpy(zero_copy_only=False).astype(np.int64) for name in texts)
        for run in _runs_of(sizes, size):
            yield batch.slice(run.start, run.stop - run.start)


def with_texts(rows: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
    """The rows with other texts, and with ``n_chars`` brought up to date if they have it."""
    new = {"text": texts, "n_chars": [None if t is None else len(t) for t in texts]}
    return pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else rows[f.name] for f in rows.schema], rows.schema.names)


def _runs_of(sizes: np.ndarray, chars: int) -> Iterator[slice]:
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > chars:
            yield slice(start, i)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield slice(start, len(sizes))


def word_hashes(texts: pd.Series, blank: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each text.

    ``blank`` is a table for ``bytes.translate`` that turns further characters into spaces.
    """
    words = [(utf8(t).lower().translate(blank) if blank else utf8(t).lower()).split() for t in texts]
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.empty(int(counts.sum()), dtype=object)
    at = 0
    for w in words:
        flat[at : at + len(w)] = w
        at += len(w)
    return (pd.util.hash_array(flat, categorize=False) if at else np.empty(0, np.uint64)), counts


def shingle_sets(texts: pd.Series, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has one shingle, the whole sequence; a text without words has
    none.
    """
    hashes, counts = word_hashes(texts)
    with np.errstate(over="ignore"):
        runs = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
        for place in range(width):
            runs += hashes[place : place + len(runs)] * PLACES[place]
        runs = mix(runs)
        ends = np.cumsum(counts)
        out = []
        for end, n in zip(ends, counts):
            if n >= width:
                out.append(np.unique(runs[end - n : end - width + 1]))
            elif n:
                whole = (hashes[end - n : end] * PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)
                out.append(mix(np.array([whole], dtype=np.uint64)))
            else:
                out.append(np.empty(0, dtype=np.uint64))
    return out
