"""Words of whole texts as 64-bit names, for Arrow batches inside tasks.

A word is a longest run of characters other than the space and the ASCII
controls 9-13, which is what ``bytes.split()`` returns on UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 4 << 20


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text; null texts are empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= limit:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def word_names(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """An order-sensitive 64-bit name for each pair ``(a, b)``."""
    b = np.atleast_1d(np.asarray(b, dtype=np.uint64))
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ ((b + np.uint64(0x7F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def sequence_names(words: np.ndarray, length: int) -> np.ndarray:
    """The name of the ``length``-word sequence that starts at each position.

    Names of short sequences are paired into names of longer ones, so a window
    costs a few array operations whatever its length.
    """
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    level, size, result, done = words, 1, None, 0
    while True:
        if length & size:
            part = level[done : done + len(words) - length + 1]
            result = part if result is None else mix(result, part)
            done += size
        if done == length:
            return result
        level, size = mix(level[:-size], level[size:]), size * 2
