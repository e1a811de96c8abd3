"""Hashes of the words of many texts at once, with numpy.

A word is a run of characters other than space and the control characters 9
to 13, with A-Z in lower case. Working on the UTF-8 bytes of a few hundred
texts together makes this many times faster than a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random number for each byte value, so that sums of them tell words apart.
BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are hashed together, about.
CHUNK_BYTES = 1_000_000


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=8)
def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, _STEP))


class WordTable:
    """The words of several texts: their bytes, where each begins, and where each text's words begin."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        is_word = ~_SPACE[joined]
        edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
        #: Text i has the words from bounds[i] to bounds[i + 1].
        self.bounds = np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])
        self.letters = _LOWER[joined[is_word]]
        self.lengths = ends - starts
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.places = np.arange(len(self.letters)) - np.repeat(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        size = 1 << int(self.places.max() + 1).bit_length()
        return scramble(np.add.reduceat(BYTE_CODES[self.letters] * _powers(size)[self.places], self.starts))

    def prefixes(self, lengths: Sequence[int]) -> Iterator[np.ndarray]:
        """For each of the ascending ``lengths`` a hash of that many first bytes of each word, or of a shorter word."""
        total, powers = np.zeros(len(self.starts), np.uint64), _powers(max(lengths))
        done = 0
        for length in lengths:
            for i in range(done, length):
                letter = self.letters[np.minimum(self.starts + i, len(self.letters) - 1)]
                total = total + np.where(self.lengths > i, BYTE_CODES[letter] * powers[i], np.uint64(0))
            done = length
            yield scramble(total + np.full(1, length, np.uint64))


def chunks(texts: Iterable[bytes | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in runs of about ``most`` bytes, each with the number of its first one; None counts as empty."""
    run: list[bytes] = []
    first = size = 0
    for text in texts:
        run.append(text or b"")
        size += len(run[-1])
        if size >= most:
            yield first, run
            first, run, size = first + len(run), [], 0
    if run:
        yield first, run
