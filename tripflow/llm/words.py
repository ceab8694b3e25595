"""Words of whole batches of texts, with 64-bit hashes, computed array-wise."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(0x5EED).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last one ends. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """Byte ranges and hashes of the words; text i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of a number, modulo 2**64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range, equal for equal content wherever it stands."""
    size = -(-(len(data) + 1) // 5_000_000) * 5_000_000
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, size)[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts] + (ends - starts).astype(np.uint64))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at ASCII white space; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~SPACES[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | border[1:-1]
    finishes[:-1] &= ~inside[1:] | border[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), range_hashes(data, starts, ends))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring values, by the run's start."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    out, done = None, 0
    part, width = mixed(values + np.uint64(1)), 1
    while width <= size:  # runs whose lengths are the binary digits of size
        if size & width:
            moved = part[done:]
            if out is None:
                out = moved
            else:
                n = min(len(out), len(moved))
                out = mixed(out[:n] * np.uint64(BASE) + moved[:n])
            done += width
        if width * 2 <= size:
            part = mixed(part[:-width] * np.uint64(INVERSE) + part[width:])
        width *= 2
    return out[: len(values) - size + 1]


def window_owner(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie inside one text, and the number of that text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts) + first[:-1][owner], owner
