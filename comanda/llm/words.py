"""Words of whole Arrow batches of texts, hashed with array operations.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Texts are UTF-8, so this equals splitting on ``[\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False

#: Texts are worked on in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all 64 bits (one to one)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    step = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(step + np.uint64(seed)) | np.uint64(1)


_SHORT = 64
_BYTE_AT = mix(np.arange(1, _SHORT * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and n+1 offsets of a string array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices of a batch with the bytes and offsets of their texts."""
    data, ends = _utf8(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, batch.num_rows)
        yield batch.slice(row, stop - row), data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the words' n+1 offsets by text."""
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = ends[:-1][ends[:-1] < len(data)]
    first[starts] = inside[starts]
    begins = np.flatnonzero(first)
    return begins, np.searchsorted(begins, ends)


def hash_words(data: np.ndarray, ends: np.ndarray, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, or of its ``first`` bytes, and the words' n+1 offsets by text."""
    begins, bounds = word_spans(data, ends)
    if not len(begins):
        return np.zeros(0, np.uint64), bounds
    inside = _IN_WORD[data]
    starting = np.zeros(len(data), bool)
    starting[begins] = True
    letters = LOWER[data[inside]].astype(np.int64)
    at = np.flatnonzero(starting[inside])
    length = np.diff(at, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(at, length)
    letters += place << 8
    if length.max() <= _SHORT:
        spread = _BYTE_AT[letters]
    else:
        spread = mix((letters + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if first is not None:
        spread = np.where(place < first, spread, np.uint64(0))
    return mix(np.add.reduceat(spread, at)), bounds


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, and n+1 offsets.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    factor = odd_constants(size, 7)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        rolled += words[i : i + len(rolled)] * factor[i]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        else:
            short = (words[a:b] * factor[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short])) if b > a else np.zeros(0, np.uint64))
    sizes = np.array([0] + [len(s) for s in sets])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)


def runs(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in key]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            now = tuple(c[a] for c in columns)
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)
