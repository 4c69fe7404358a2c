"""Splitting whole batches of texts into the pieces that a byte-level BPE encodes one by one, in numpy.

The split follows the published pattern of the tokenizer family:
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
Each code point has a class (letter, number, white space, other); a piece starts where the class changes, but for
the space that a piece takes along and the contractions after an apostrophe. So a batch needs a few array passes
instead of one match per piece. Equal pieces are found by a 64-bit hash of their code points and compared sign by sign.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex

from ledgerlens.llm.perfect_hash import mix

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
_BASE = np.uint64(0x100000001B3)
_CHUNK_CHARS = 500_000    # of texts handled at once; a longer text is handled alone, whole


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])    # texts hold no surrogates
    whole = "".join(map(chr, points.tolist()))
    out = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, whole):
            out[points[m.start(): m.end()]] = kind
    return out


@lru_cache(maxsize=1)
def _powers(n: int = 1 << 12) -> np.ndarray:
    return np.cumprod(np.concatenate([[1], np.full(n - 1, _BASE, dtype=np.uint64)]).astype(np.uint64), dtype=np.uint64)


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions at which a piece starts, over the joined code points of several texts."""
    n = len(codes)
    kind = _classes()[codes]
    first = np.zeros(n + 1, dtype=bool)
    first[text_starts] = True
    first[n] = True
    before = np.empty(n, dtype=np.uint8)
    before[1:], before[:1] = kind[:-1], OTHER
    start = first[:n] | (kind != before)
    space = kind == SPACE
    # The last white space before other text: a blank goes with that text, any other sign stands alone.
    last_space = space & ~first[1:]
    last_space[:-1] &= ~space[1:]
    last_space[-1:] = False
    start |= last_space
    taken = np.flatnonzero(last_space & (codes == 32)) + 1
    start[taken] = False
    # Contractions: an apostrophe that starts a piece takes its ending along.
    marks = np.flatnonzero(start & (codes == 39))
    if len(marks):
        room = np.concatenate([codes, np.zeros(2, dtype=codes.dtype)])
        one, two = room[marks + 1], room[marks + 2]
        inside = ~first[marks + 1]
        inside2 = inside & ~first[np.minimum(marks + 2, n)]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside2 & (((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e")))
                          | ((one == ord("l")) & (two == ord("l"))))
        for which, size in ((short, 2), (long & ~short, 3)):
            at = marks[which]
            start[at + 1] = False
            after = at + size
            after = after[after < n]
            start[after] = True
    return np.flatnonzero(start)


def piece_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the code points of each piece."""
    ends = np.append(starts[1:], len(codes))
    sizes = ends - starts
    within = np.arange(len(codes)) - np.repeat(starts, sizes)
    powers = _powers()
    if len(sizes) and sizes.max() > len(powers):
        powers = np.cumprod(np.concatenate([[1], np.full(int(sizes.max()), _BASE, dtype=np.uint64)]).astype(np.uint64),
                            dtype=np.uint64)
    terms = mix(codes, 7) * powers[within]
    return mix(np.add.reduceat(terms, starts), 11) if len(starts) else np.zeros(0, dtype=np.uint64)


def _same_pieces(whole: str, codes: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of each piece, equal pieces having the same; where each number occurs first)."""
    which, distinct = pd.factorize(hashes)
    seen = np.zeros(len(distinct), dtype=np.int64)
    seen[which[::-1]] = np.arange(len(which))[::-1]
    sizes = np.diff(np.append(starts, len(codes)))
    first = seen[which]
    same = (sizes == sizes[first]).all()
    if same:
        shift = np.repeat(starts - starts[first], sizes)
        same = (codes == codes[np.arange(len(codes)) - shift]).all()
    if not same:        # different pieces with one hash: compare the pieces themselves
        ends = np.append(starts[1:], len(codes))
        which, distinct = pd.factorize(np.array([whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())], dtype=object))
        seen = np.zeros(len(distinct), dtype=np.int64)
        seen[which[::-1]] = np.arange(len(which))[::-1]
    return which, seen


def chunks(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """The texts in order (null: empty), in lists of bounded total size; a longer text is alone in its list."""
    some, size = [], 0
    for text in texts:
        text = text or ""
        if some and size + len(text) > _CHUNK_CHARS:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


class PieceEncoder:
    """Encodes texts piece by piece, each different piece once as long as it is remembered.

    ``encode_new(pieces, hashes)`` gives the ids of pieces not seen before. At most ``remember`` pieces are
    kept; then the memory starts afresh, so it stays bounded whatever the texts hold.
    """

    def __init__(self, encode_new: Callable[[list[str], np.ndarray], list[Sequence[int]]], remember: int = 500_000):
        self.encode_new = encode_new
        self.remember = remember
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.begin = np.zeros(1 << 12, dtype=np.int64)
        self.size = np.zeros(1 << 12, dtype=np.int32)
        self.ids = np.zeros(1 << 14, dtype=np.int32)
        self.used = 0

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = self.encode_new(pieces, hashes)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        n, total = len(self.known), int(sizes.sum())
        while n + len(found) > len(self.begin):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
            self.size = np.concatenate([self.size, np.zeros_like(self.size)])
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.begin[n: n + len(found)] = self.used + np.cumsum(sizes) - sizes
        self.size[n: n + len(found)] = sizes
        self.ids[self.used: self.used + total] = np.fromiter((i for ids in found for i in ids), np.int32, total)
        self.used += total
        self.known.update(zip(pieces, range(n, n + len(found))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids of the texts one after another, number of ids of each text)."""
        whole = "".join(texts)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        text_starts = np.cumsum(lengths) - lengths
        if not len(codes):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        starts = piece_starts(codes, text_starts[lengths > 0])
        hashes = piece_hashes(codes, starts)
        which, seen = _same_pieces(whole, codes, starts, hashes)
        ends = np.append(starts[1:], len(codes))
        pieces = [whole[a:b] for a, b in zip(starts[seen].tolist(), ends[seen].tolist())]
        if len(self.known) + len(pieces) > self.remember:
            self._clear()
        at = np.fromiter((self.known.get(piece, -1) for piece in pieces), dtype=np.int64, count=len(pieces))
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.known) + np.arange(len(new))
            self._learn(hashes[seen[new]], [pieces[i] for i in new.tolist()])
        entry = at[which]
        sizes = self.size[entry].astype(np.int64)
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.begin[entry] - before, sizes) + np.arange(int(sizes.sum()))]
        # ids before each text: those of the pieces that start before it
        bounds = np.append(before, int(sizes.sum()))[np.searchsorted(starts, np.append(text_starts, len(codes)))]
        return ids, np.diff(bounds)
