"""Hashes of the words of many texts at once, straight from Arrow buffers.

A word is a run of bytes other than ASCII white space. The hash of a word is a
polynomial over its bytes taken from running sums, so that a batch of texts costs
a few passes over its bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
#: Bytes of text per step; a longer text makes a step of its own.
STEP_BYTES = 1 << 21
HASH_BYTES = 1 << 18

_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_lower_values = _values.copy()
_lower_values[65:91] = _values[97:123]
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Consecutive rows of a batch: their bytes, and where each text starts and ends in them."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


def text_steps(texts: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[Texts]:
    """Walk over a string column in steps of bounded size. Null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + step_bytes, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row])
        row = to


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in the bytes, and for each text the number of its first word (one more at the end)."""
    inside = ~SPACE[texts.data]
    cut = np.zeros(len(inside) + 1, bool)
    cut[texts.offsets] = True
    begins, ends = inside.copy(), inside
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets)


def _power(name: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        base = BASE if name == 1 else pow(BASE, -1, 1 << 64)
        have = np.full(max(n, 2 * HASH_BYTES), base, np.uint64)
        have[0] = 1
        _powers[name] = have = np.multiply.accumulate(have)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``lower`` reads A to Z as a to z."""
    values = _lower_values if lower else _values
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + HASH_BYTES, "right")))
        size = int(ends[to - 1] - origin)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[origin : origin + size]] * _power(1, size), out=sums[1:])
        out[at:to] = (sums[ends[at:to] - origin] - sums[starts[at:to] - origin]) * _power(-1, size + 1)[starts[at:to] - origin]
        at = to
    return mixed(out)


def word_hashes(texts: Texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the number of its first word (one more at the end)."""
    starts, ends, first = word_spans(texts)
    return span_hashes(texts.data, starts, ends, lower), first


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words, by its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out *= np.uint64(BASE)
        out += hashes[i : i + size]
    return mixed(out)


def within_texts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``n`` words that lies within one text: its first word and the number of its text."""
    runs = np.maximum(np.diff(first) - (n - 1), 0)
    text = np.repeat(np.arange(len(runs)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][text]
    return start, text
