"""Whole texts as fixed-length byte windows, for models that read bytes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: ASCII letters in lower case; all other bytes as they are.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_windows(texts: Sequence[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All lower-cased bytes of ``texts`` in rows of ``length``, and each row's text.

    The last window of a text is filled up with zero bytes; an empty text has
    no window.
    """
    data = [text.encode() for text in texts]
    counts = np.array([-(-len(d) // length) for d in data], np.int64)
    filled = b"".join(d.ljust(n * length, b"\0") for d, n in zip(data, counts.tolist(), strict=True))
    rows = LOWER[np.frombuffer(filled, np.uint8)].reshape(-1, length)
    return rows, np.repeat(np.arange(len(data)), counts)
