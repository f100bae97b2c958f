"""SuperMinHash signatures of sets.

Every element of a set visits the registers of the signature in a random order of its own and offers
its visit's number plus a random fraction; a register keeps the least offer.  Because one element never
offers the same number to two registers, the share of equal registers estimates the Jaccard similarity
with less variance than independent hash functions give.  Visits stop as soon as no later one can win,
after one or two for a large set.
"""

from __future__ import annotations

from math import exp, log, sqrt

import numpy as np

from quartet.llm.words import mix

_STEP = 0x9E3779B97F4A7C15


def signature(elements: np.ndarray, registers: int) -> np.ndarray:
    """The signature of a non-empty set of 64-bit hashes: visit number << 32 | fraction, per register."""
    least = np.full(registers, np.iinfo(np.uint64).max, np.uint64)
    order = None
    rows = np.arange(len(elements))
    for visit in range(registers):
        draw = mix(elements + np.uint64(_STEP * (visit + 1) & (1 << 64) - 1))
        offer = (draw >> np.uint64(32)) | np.uint64(visit << 32)
        pick = visit + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(registers - visit) >> np.uint64(32)).astype(np.int64)
        if visit == 0:
            place = pick
        else:
            if order is None:  # after the first visit, each element has swapped register 0 with its pick
                order = np.tile(np.arange(registers, dtype=np.int16), (len(elements), 1))
                order[rows, first] = 0
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, visit]
        if visit == 0:
            first = pick
        np.minimum.at(least, place, offer)
        if int(least.max()) >> 32 <= visit:
            break
    return least


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` registers; equal bands of two sets have equal hashes."""
    bands = least.reshape(-1, rows)
    out = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(rows):
        out = mix(out * np.uint64(_STEP) + bands[:, i])
    return out.view(np.int64)


def deviation(similarity: float, union: int, registers: int) -> float:
    """Standard deviation of the share of equal registers for two sets with ``union`` elements together."""
    n, u = registers, max(2, union)
    scale = (u - 1) * log(n - 1) + u * log(n) + log(u - 1)
    saved = 0.0
    for i in range(1, n):
        saved += exp(u * (log(i) + log(i + 1)) - scale) - 2 * exp(2 * u * log(i) - scale)
        saved += exp(u * (log(i) + log(i - 1)) - scale) if i > 1 else 0.0
    return sqrt(similarity * (1 - similarity) / n * max(0.0, 1 - saved))
