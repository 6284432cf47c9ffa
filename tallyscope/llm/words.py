"""Splitting texts into words, as bytes, the way all operators here do it."""

from __future__ import annotations

import ctypes
import gc
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
PUNCTUATION_TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xFF51AFD7ED558CCD, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space; none for a null text."""
    return (text or "").encode().split()


def lower_words(text: str | None) -> list[bytes]:
    """`words` with A-Z lower-cased."""
    return (text or "").encode().translate(LOWER).split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of any script without ASCII punctuation."""
    return (text or "").lower().encode().translate(PUNCTUATION_TO_SPACE).split()


def parts(batch: pa.Array | pa.RecordBatch, rows: int = 256, size: int = 4 << 20) -> Iterator[pa.Array | pa.RecordBatch]:
    """A batch in slices of at most `rows` rows and, where these have several, `size` bytes, so that
    few texts at a time become Python strings."""
    for start in range(0, len(batch), rows):
        part = batch.slice(start, rows)
        if len(part) > 1 and part.nbytes > size:
            yield from parts(part, -(-len(part) // 2), size)
        else:
            yield part


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """One number per run of `size` words, equal for equal runs within one process."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total ^ (each[k:k + n] >> np.uint64(29)) ^ each[k:k + n]) * FACTORS[k]
    return total ^ (total >> np.uint64(32))


def give_back_memory() -> None:
    """Return freed memory to the system: workers live on after a task, several to an executor."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)
