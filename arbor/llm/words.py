"""Words of whole texts and their 64-bit hashes, computed in Arrow batches.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``); letters A-Z are lower-cased, others are left alone.
``bytes.lower`` and ``bytes.split`` do exactly that on UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

#: Remembered words per Python worker; about 200 bytes each. Beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000

_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)


class WordHashes(dict):
    """Word to 64-bit hash; each word is hashed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """The hashes of a text's words in order (none for a null text)."""
        words = (text or b"").lower().split()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> _SHIFT)) * _M1
    return x ^ (x >> _SHIFT)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words, in order."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = mixed(total * _M2 + words[k : k + count])
    return total


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct ``n``-word shingles, ascending. A shorter text is one shingle; no words, none."""
    return np.unique(ngrams(words, min(n, len(words)))) if len(words) else words


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes | None]:
    """UTF-8 bytes of a string column, one value at a time."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py()


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(x, np.uint64).view(np.int64)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
