"""Maximal repeats in a text, from its suffix array and the tree of its common-prefix intervals."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """An enhanced suffix array: the starts of a text in lexicographic order, and common prefixes.

    ``ranks[k]`` orders all positions by their next 2**k bytes; each level comes from the one before by
    sorting pairs of ranks. Suffixes are told apart by their first ``2 * 2**levels`` bytes.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, levels: int):
        packed = data.astype(np.uint64)
        self.ranks = [packed]
        for k in range(3):  # up to eight bytes are their own rank
            packed = (packed << np.uint64(8 << k)) | _moved(packed, 1 << k)
            self.ranks.append(packed)
        self.ranks[3] = _ranked(packed)
        for k in range(3, levels):
            self.ranks.append(_ranked(_paired(self.ranks[k], 1 << k)))
        self.starts = starts[np.argsort(_paired(self.ranks[levels], 1 << levels)[starts], kind="stable")]

    def common(self, ends: np.ndarray) -> np.ndarray:
        """How many bytes each suffix shares with the one before it; none reaches beyond its end."""
        a, b = self.starts[:-1], self.starts[1:]
        room = np.minimum(ends[:-1] - a, ends[1:] - b)
        shared = np.zeros(len(a), np.int64)
        for k in (len(self.ranks) - 1, *range(len(self.ranks) - 1, -1, -1)):
            last = len(self.ranks[k]) - 1
            same = (shared < room) & (self.ranks[k][np.minimum(a + shared, last)] == self.ranks[k][np.minimum(b + shared, last)])
            shared += same.astype(np.int64) << k
        return np.concatenate([[0], np.minimum(shared, room)])


def _moved(values: np.ndarray, by: int) -> np.ndarray:
    """The values from ``by`` places further on, 0 beyond the end."""
    moved = np.zeros_like(values)
    moved[:-by] = values[by:]
    return moved


def _paired(ranks: np.ndarray, by: int) -> np.ndarray:
    return (ranks.astype(np.uint64) << np.uint64(32)) | _moved(ranks, by)


def _ranked(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]), dtype=np.uint32)
    return ranks


def maximal_repeats(parts: list[bytes], length: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of equal strings of at least ``length`` bytes that can't be extended on either side.

    Returns (bytes, parts, positions) with all occurrences of each group; repeats never cross from one
    part to the next, and one part can hold several occurrences. Parts are UTF-8, which has no byte 255.
    """
    sizes = np.array([len(p) for p in parts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    # Parts end with a zero and other bytes move up by one, so a part that ends sorts before one that goes on.
    data = np.frombuffer(b"\xff".join([*parts, b""]), np.uint8) + np.uint8(1)
    owner = np.repeat(np.arange(len(parts)), sizes + 1)
    ends = bounds[1:] - 1
    starts = np.flatnonzero(np.arange(len(data)) + length <= ends[owner])
    if len(starts) < 2:  # also without parts
        return []
    # Enough levels for the longest part, so that whole common prefixes are known.
    levels = max(3, int(sizes.max() - 1).bit_length() - 1)
    suffixes = SuffixArray(data, starts, levels)
    order = suffixes.starts
    shared = suffixes.common(ends[owner[order]])
    # The byte to the left; at the start of a part nothing is known to be equal.
    left = np.where(order == bounds[owner[order]], 256 + np.arange(len(order)), data[order - 1])

    # Suffixes that share ``length`` bytes stand together. A run whose left bytes are all equal is part of
    # a longer repeat that begins one byte earlier.
    run = np.cumsum(shared < length) - 1
    heads = np.flatnonzero(shared < length)
    diverse = np.minimum.reduceat(left, heads) != np.maximum.reduceat(left, heads)
    kept = np.flatnonzero(diverse[run])
    return [(size, owner[order[low:high]], order[low:high] - bounds[owner[order[low:high]]])
            for size, low, high in _intervals(kept, shared, left, length)]


def _intervals(kept: np.ndarray, shared: np.ndarray, left: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(common bytes, from, to) of the common-prefix intervals that differ on their left side.

    One scan with a stack builds the tree: an interval opens where the common prefix grows and closes
    where it shrinks; it then tells its parent whether its left bytes differ.
    """
    found: list[tuple[int, int, int]] = []
    stack: list[list[int]] = []  # [common bytes, from, left byte or -1 if they differ]
    following = np.concatenate([shared[1:], [0]])
    following = np.where(following < length, 0, following)
    for i, byte, common in zip(kept.tolist(), left[kept].tolist(), following[kept].tolist()):
        low = i
        while stack and stack[-1][0] > common:
            size, low, others = stack.pop()
            byte = byte if byte == others else -1
            if byte == -1:
                found.append((size, low, i + 1))
        if stack and stack[-1][0] == common:
            stack[-1][2] = byte if byte == stack[-1][2] else -1
        elif common:
            stack.append([common, low, byte])
    return found
