"""Words of a text as bytes, and hashes of words and of word windows.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return: exactly what ``bytes.split`` parts a UTF-8 text at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest

#: The same words as a regular expression, for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C15


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all bits; different ones stay different."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words, by where they start.

    The sum of word hash times a power of an odd number is taken over each
    window as a difference of running sums, then freed of its position with
    the number's inverse, all modulo 2**64.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    powers = np.full(len(hashes), _MULTIPLIER, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    inverses = np.full(len(hashes), pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    inverses[0] = 1
    inverses = np.multiply.accumulate(inverses)
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(hashes * powers)])
    return mixed((sums[width:] - sums[:-width]) * inverses[: len(hashes) - width + 1])


class Recurring(dict):
    """What ``work_out`` says of each word, kept for words that turn up again.

    Most words of a corpus were seen before, so a lookup replaces most of the
    work.  ``make_room`` is called now and then: beyond ``most`` words, those
    not seen for long are forgotten first.
    """

    def __init__(self, most: int = 250_000, longest: int = 40):
        super().__init__()
        self.most, self.longest = most, longest
        self.earlier: dict = {}
        self.again: list = []

    def work_out(self, word):
        raise NotImplementedError

    def __missing__(self, word):
        found = self.earlier.get(word)
        if found is None:
            found = self.work_out(word)
        else:
            self.again.append(word)
        if len(word) <= self.longest:
            self[word] = found
        return found

    def make_room(self) -> None:
        if len(self) <= self.most:
            return
        if len(self.again) > self.most * 3 // 4:
            self.again = []
        recurring = {word: self[word] for word in self.again}
        self.earlier = dict(self)
        self.clear()
        self.update(recurring)
