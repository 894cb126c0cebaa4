"""Word-shingle sets of many texts at once, as 64-bit hashes.

Works on the bytes of an Arrow column: words are found and hashed for a whole
block of texts in numpy, and only the last step, a document's distinct
shingles, runs per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wharf.llm.byte_windows import LOWER

#: Words of a shingle.
WORDS = 5
#: Bytes of text that are hashed at once.
BLOCK = 1 << 20
_random = np.random.default_rng(5)
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
_PLACES = _random.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _block(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    data = LOWER[data]
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = word[first]  # a text's first word may touch the text before it
    starts = np.flatnonzero(begins)
    if not len(starts):
        yield from (np.empty(0, np.uint64) for _ in bounds[1:])
        return
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    weights = np.cumprod(np.full(int(place.max()) + 1, _STEP, np.uint64))
    words = _mixed(np.add.reduceat(np.where(word, _BYTES[data] * weights[place], np.uint64(0)), starts))
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for j in range(WORDS):
        runs += words[j : j + len(runs)] * _PLACES[j]
    runs = _mixed(runs)
    at = np.searchsorted(starts, bounds)
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - begin >= WORDS:
            yield np.unique(runs[begin : end - WORDS + 1])
        elif end > begin:
            whole = (words[begin:end] * _PLACES[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            yield _mixed(np.array([whole], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``WORDS`` lower-case words, sorted.

    A text of fewer words is one shingle as a whole; NULL and empty texts have
    none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, "right")) - 1)
        yield from _block(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end
