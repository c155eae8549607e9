"""Signature trees: find the similar pairs among some hundreds of token sets.

A leaf holds the bitmap of one set's tokens, and a node the OR of its children's
bitmaps with the range of their sizes. Two nodes are compared by the largest
overlap that any set below one can have with any below the other; if that is too
small, nothing below them is looked at.
"""

from __future__ import annotations

import numpy as np

BITS = 2048
FANOUT = 8
#: Two sets are similar if 100 * intersection >= PERCENT * union.
PERCENT = 85


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Exact test of two sorted arrays of distinct tokens."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def parities(tokens: np.ndarray) -> bytes:
    """The number of tokens, then a bitmap: does an odd number of them fall on this bit?

    It has half a bit to one bit for each token.
    """
    bits = 1 << max(6, len(tokens).bit_length() - 1)
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.uint64(len(tokens)).tobytes() + np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """False only if the sets behind two bitmaps of ``parities`` can't be similar."""
    both, a, b = int(a[0]) + int(b[0]), a[1:], b[1:]
    size = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, size), axis=0) for x in (a, b))
    # Each bit that differs stands for at least one token that only one of them has.
    apart = int(np.bitwise_count(a ^ b).sum())
    return 100 * (both - apart) >= percent * (both + apart)


def signature(tokens: np.ndarray) -> np.ndarray:
    """Bitmap of ``BITS`` bits in which the bits of all tokens are set."""
    bitmap = np.zeros(BITS // 64, np.uint64)
    place = tokens % np.uint64(BITS)
    np.bitwise_or.at(bitmap, (place >> np.uint64(6)).astype(int), np.uint64(1) << (place & np.uint64(63)))
    return bitmap


class SignatureTree:
    """Levels from the leaves up; node k of a level covers nodes 8k to 8k+7 below.

    Built from the ``signature`` and the size of each set. Leaves are in the order of size.
    """

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        sizes, bitmaps = sizes[self.order], bitmaps[self.order]
        # Tokens that share a bit with another of their set: the bitmap hides as many.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1).astype(int)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bitmaps), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmaps, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(hidden, at),
                )
            )

    def may_match(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets below nodes ``a`` can be similar to sets below nodes ``b``."""
        bitmaps, low, high, hidden = self.levels[level]
        shared = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1) + np.minimum(hidden[a], hidden[b])
        most = np.minimum(shared, np.minimum(high[a], high[b]))
        near = 100 * np.minimum(high[a], high[b]) >= percent * np.maximum(low[a], low[b])
        return near & ((100 + percent) * most >= percent * (low[a] + low[b]))


    def candidates(self, label: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets that may be similar and don't have the same ``label`` yet."""
        order, label = self.order, label[self.order]
        top = len(self.levels) - 1
        a = b = np.zeros(1, int)
        for level in range(top, -1, -1):
            if level < top:
                step = np.arange(FANOUT)
                a, b = (
                    (a[:, None, None] * FANOUT + step[None, :, None] + 0 * step[None, None, :]).ravel(),
                    (b[:, None, None] * FANOUT + step[None, None, :] + 0 * step[None, :, None]).ravel(),
                )
                inside = (a <= b) & (b < len(self.levels[level][0]))
                a, b = a[inside], b[inside]
            # Nodes whose sets all hang together already have nothing to add.
            at = np.arange(0, len(order), FANOUT**level)
            low, high = np.minimum.reduceat(label, at), np.maximum.reduceat(label, at)
            open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
            a, b = a[open_], b[open_]
            keep = np.concatenate(
                [self.may_match(level, x, y, percent) for x, y in _parts(a, b)] or [np.zeros(0, bool)]
            )
            a, b = a[keep], b[keep]
        return order[a], order[b]


def link(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the smallest index that a chain of similar sets leads to.

    Pairs that are linked already, over others, are not compared again.
    """
    label = np.arange(len(sets))

    def compare(i: int, j: int) -> None:
        a, b = label[i], label[j]
        if a != b and similar(sets[i], sets[j], percent):
            label[label == max(a, b)] = min(a, b)

    tree = SignatureTree(np.stack([signature(s) for s in sets]), np.array([len(s) for s in sets]))
    # Neighbours in size and copies of the first one link most sets at once.
    for k in range(1, len(sets)):
        compare(0, k)
        compare(tree.order[k - 1], tree.order[k])
    for i, j in zip(*tree.candidates(label, percent)):
        compare(i, j)
    return label


def _parts(a: np.ndarray, b: np.ndarray, size: int = 50_000):
    for k in range(0, len(a), size):
        yield a[k : k + size], b[k : k + size]
