"""Words of whole text batches as arrays of 64-bit hashes.

A word is a run of bytes other than the space and the ASCII control spaces
(9 to 13), with A-Z lower-cased; bytes above 127 are kept as they are.  All
work on a batch is done by numpy over the joined bytes, so its cost follows
the length of the text and not the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: One odd 64-bit value per byte value, so that similar bytes hash apart.
_BYTES = (np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93)) | _U(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, 1 << 20), base, _U)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if n <= 1 << 22:
            _powers[base] = kept
    return kept[:n]


def slices(texts: list[str | None], chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about `chars` characters each (a longer text stands alone)."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > chars:
            yield start, i
            start, size = i, 0
        size += n
    if len(texts) > start:
        yield start, len(texts)


def split_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined lower-cased bytes, where each word starts and ends, and the first word of each text.

    The last array has one more entry than there are texts.  A null text has no words.
    """
    parts = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    texts_at = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return data, starts, ends, np.searchsorted(starts, texts_at)


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and the first word of each text (one entry more than texts)."""
    data, starts, ends, first = split_words(texts)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTES[data] * _power(_BASE, len(data)), out=sums[1:])
    words = (sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts]
    return mix(words + (ends - starts).astype(_U)), first
