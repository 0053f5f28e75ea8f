"""Word shingles of whole texts as 64-bit hashes, computed on the bytes of Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

#: White space that separates words: the blank and the control characters from tab to carriage return.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
CHUNK_BYTES = 1 << 20


def frugal(run: Callable) -> Callable:
    """Wrap a function over batches so that its worker hands unused memory back after each task; Spark keeps workers for later ones."""
    @wraps(run)
    def wrapped(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return wrapped


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """One random value for each byte; A-Z share those of a-z and white space counts as nothing."""
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[list(WHITE_SPACE)] = 0
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        row = np.full(size, factor, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after the other, and the n + 1 offsets (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about `size` bytes together, so working arrays stay small."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, min(end, rows)
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in reading order, and the number of words in each row."""
    inside = np.ones(len(data) + 1, dtype=bool)
    space = np.zeros(256, dtype=bool)
    space[list(WHITE_SPACE)] = True
    inside[:-1] = ~space[data]
    inside[-1] = False
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    cuts = offsets[1:-1]
    starts = inside & ~before
    ends = before & ~inside
    joined = cuts[(inside & before)[cuts]]  # a row that ends in a word, before one that begins with a word
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    size = max(CHUNK_BYTES * 2, 1 << int(len(data)).bit_length())
    powers, inverses = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * powers[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverses[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its `words`-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        part = offsets[first : last + 1]
        hashes, counts = word_hashes(data[part[0] : part[-1]], part - part[0])
        ends = np.cumsum(counts)
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            rolled = mix(rolled + hashes[k : k + len(rolled)] + np.uint64(k + 1))
        for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
            if count >= words:
                yield np.unique(rolled[end - count : end - words + 1])
            elif count:
                short = np.zeros(1, dtype=np.uint64)
                for k in range(count):
                    short = mix(short + hashes[end - count + k] + np.uint64(k + 1))
                yield mix(short + np.uint64(count))
            else:
                yield np.zeros(0, dtype=np.uint64)
