"""Sets of word shingles as 64-bit hashes, in numpy over the UTF-8 bytes of many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case; a shingle is ``size`` words in a row.
A text with fewer words has one shingle, all its words; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from ledgerlens.llm.perfect_hash import mix

_BASE = np.uint64(0x100000001B3)
_CHUNK_BYTES = 500_000
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[1], np.full(max(n, 1), _BASE, np.uint64)]).astype(np.uint64), dtype=np.uint64)


def _chunk_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    gap = _SPACE[data]
    begins = np.flatnonzero(~gap & np.append(True, gap[:-1]))
    ends = np.flatnonzero(~gap & np.append(gap[1:], True)) + 1
    last = np.searchsorted(begins, text_ends)      # words before the end of each text
    if len(begins):
        sizes = ends - begins
        letters = data[np.flatnonzero(~gap)]
        firsts = np.cumsum(sizes) - sizes
        within = np.arange(len(letters)) - np.repeat(firsts, sizes)
        # Each letter is scrambled with its place, so that no pattern of letters can cancel out in the sum.
        words = mix(np.add.reduceat(mix(mix(_LOWER, 3)[letters] + within.astype(np.uint64) * _BASE, 4), firsts), 5)
        grams = words.copy()
        for k in range(1, size):
            grams[:-k] = mix(grams[:-k], k) + words[k:]
        grams = mix(grams, size)
    first = 0
    for stop in last.tolist():
        n = stop - first
        if n >= size:
            yield np.unique(grams[first: stop - size + 1])
        elif n:
            yield mix(np.array([np.add.reduce(mix(words[first:stop], 13) * _powers(n)[:n])], np.uint64), 17 + n)
        else:
            yield np.zeros(0, dtype=np.uint64)
        first = stop


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (null: empty), in order."""
    some, total = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if some and total + len(data) > _CHUNK_BYTES:
            yield from _chunk_sets(some, size)
            some, total = [], 0
        some.append(data)
        total += len(data)
    if some:
        yield from _chunk_sets(some, size)
