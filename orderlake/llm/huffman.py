"""Canonical Huffman codes of limited length over token ids, packed and read by numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Tokens between two stored bit offsets; all these stretches are decoded side by side.
STRETCH = 256


class Code(NamedTuple):
    limit: int
    lengths: np.ndarray  # bits of each id, 0 for ids that don't occur
    codes: np.ndarray
    ids: np.ndarray  # for each value of the next `limit` bits, the id that they begin with


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal lengths of at most `limit` bits, by merging packages of the least counts."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(leaves))
        both = both[order]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for leaf in reversed(levels):
        n = int(leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def build(counts: np.ndarray) -> Code:
    """The code of an id space from the count of each id; it depends on the lengths alone."""
    limit = max(12, int(np.ceil(np.log2(max(2, np.count_nonzero(counts))))) + 1)
    return from_lengths(code_lengths(counts, limit), limit)


def from_lengths(lengths: np.ndarray, limit: int) -> Code:
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    width = np.left_shift(1, limit - lengths[used])
    starts = np.cumsum(width) - width
    codes = np.zeros(len(lengths), np.uint64)
    codes[used] = (starts >> (limit - lengths[used])).astype(np.uint64)
    ids = np.zeros(1 << limit, np.uint32)
    ids[: width.sum()] = np.repeat(used, width)
    return Code(limit, lengths.astype(np.uint8), codes, ids)


def pack(ids: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """The bits of all ids, and the bit offset of every STRETCH-th one."""
    sizes = code.lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    at = ends - sizes
    value = code.codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
    word = at >> 5
    words = np.zeros((int(ends[-1]) >> 5) + 2 if len(ids) else 0, np.uint32)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(value >> np.uint64(32), first).astype(np.uint32)
        over = np.add.reduceat(value & np.uint64(0xFFFFFFFF), first).astype(np.uint32)
        words[word[first]] |= sums
        words[word[first] + 1] |= over
    return words.astype(">u4").tobytes(), at[::STRETCH]


def unpack(data: bytes, offsets: np.ndarray, n: int, code: Code) -> np.ndarray:
    """The n ids of a packed block: every stretch starts at its own offset and all advance together."""
    words = np.concatenate([np.frombuffer(data, ">u4").astype(np.uint64), np.zeros(STRETCH * code.limit // 32 + 2, np.uint64)])
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at, out = offsets.astype(np.int64), np.empty((STRETCH, len(offsets)), np.uint32)
    shift, sizes = np.uint64(64 - code.limit), code.lengths
    for k in range(min(STRETCH, n)):
        now = code.ids[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> shift]
        out[k] = now
        at += sizes[now]
    return out.T.ravel()[:n]
