"""Words of whole texts as 64-bit hashes, computed on the byte buffers of Arrow columns.

A word is a maximal run of bytes of a given class.  UTF-8 bytes above 127 only occur in
characters above 127, so a class of bytes that treats them alike is also a class of characters.
Texts are never copied into Python strings: hashing costs a few array operations per megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
NOT_SPACE = ~SPACES
#: ASCII letters and digits, and every character above 127.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_CHUNK = 1 << 18
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
#: A random number for each byte, equal for the two cases of A to Z.
_BYTE_KEYS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers under which every input bit moves about half of the output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_MULTIPLIER, _CHUNK)
_DOWN = _powers(pow(_MULTIPLIER, -1, 1 << 64), _CHUNK)


@dataclass
class Words:
    """The words of several texts.  Those of text ``i`` are ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's offsets in it.  A null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of each text, letters A to Z taken as a to z."""
    data, bounds = text_bytes(texts)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(_hash(data, starts, ends), np.searchsorted(starts, bounds), starts, ends, data)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes, from differences of one running polynomial sum per chunk."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _CHUNK, "right")))
        n = int(ends[j - 1] - at)
        up, down = (_UP, _DOWN) if n <= _CHUNK else (_powers(_MULTIPLIER, n), _DOWN)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[data[at : at + n]] * up[:n], out=total[1:])
        s = starts[i:j] - at
        out[i:j] = (total[ends[i:j] - at] - total[s]) * down[s]
        i = j
    return mix(out)


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive entries."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_MULTIPLIER) + hashes[i : i + count]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, min(end, batch.num_rows) - at)
            at = end
