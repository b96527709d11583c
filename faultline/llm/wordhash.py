"""Hashes of words and of word n-grams, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# Texts are handled in blocks of about this many bytes, so memory doesn't follow the size of a batch.
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def separators(chars: bytes) -> np.ndarray:
    """A table that is true for the bytes that separate words."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = separators(b" \t\n\v\f\r")
#: Every ASCII byte but digits and letters.
PUNCTUATION = separators(bytes(b for b in range(128) if not chr(b).isalnum()))


def blocks(texts: Sequence[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 (null: empty) in runs of about ``size`` bytes, each with its first position."""
    first, run, total = 0, [], 0
    for i, text in enumerate(texts):
        run.append(b"" if text is None else text.encode("utf-8", "surrogatepass"))
        total += len(run[-1])
        if total >= size:
            yield first, run
            first, run, total = i + 1, [], 0
    if run:
        yield first, run


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base, and of its inverse, modulo 2**64."""
    bits = max(20, int(n).bit_length())
    return _powers(_BASE, bits)[:n], _powers(_INVERSE, bits)[:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """h, one longer than ``data``, so that (h[j] - h[i]) * inverse[i] depends on data[i:j] alone."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=total[1:])
    return total


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of a block of texts: ``starts`` and ``ends`` in the joined bytes, ``counts`` by text."""

    def __init__(self, texts: list[bytes], table: np.ndarray):
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(table[data], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.counts = np.diff(np.searchsorted(self.starts, bounds))
        self._running, self._inverse = running_hash(data), powers(len(data))[1]

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash for each word, or for its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        return mixed((self._running[ends] - self._running[self.starts]) * self._inverse[self.starts])


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    ends = np.repeat(np.cumsum(counts), counts)
    left = ends - np.arange(len(words))
    total = np.minimum(left, size).astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(left > k, padded[k:k + len(words)], np.uint64(0))
    whole = left == np.repeat(counts, counts)
    return mixed(total[(left >= size) | whole]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
