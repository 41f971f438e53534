"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from shoplake.llm.words import Recurring

PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: A comma or full stop after anything but a letter or digit: it may belong to a longer run of marks.
MARK_AFTER_MARK = re.compile(rb"(?<![a-z0-9])(?<!\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])[.,](?=[ \n])")
ACCENTED = [chr(code) for code in range(0xC0, 0x100)]
SAMPLE = "Is it's  the Él-Niño über,\n\tWORDS. <a@b> 12,5 été. Ça end?!** so_|"


class WordIds(Recurring):
    """Ids of each word as little-endian unsigned 32-bit integers.

    That needs a vocabulary that encodes words between white space one by one;
    for any other, ``encode`` gives each text whole to the library.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = str.maketrans({letter: as_bytes.pre_tokenize_str(letter)[0][0] for letter in ACCENTED})
        self.by_word = self._whole(SAMPLE) == [i for word in SAMPLE.split() for i in self._whole(word)]
        plain = [m for m in map(PLAIN_WORD.fullmatch, SAMPLE.split()) if m]
        self.by_model = self.by_word and all(self._plain(m) == self._whole(m[0]) for m in plain)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, match: re.Match) -> list[int]:
        """Letters and marks after them need none of the library's general splitting."""
        return [token.id for piece in match.groups() if piece
                for token in self.model.tokenize(piece.lower().translate(self.spelling))]

    def work_out(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        match = PLAIN_WORD.fullmatch(text) if self.by_model else None
        if match and (match[2] or not match[1].islower()):
            # The same letters in lower case, and the marks, were likely seen before.
            return self[match[1].lower().encode()] + (self[match[2].encode()] if match[2] else b"")
        return array("I", self._plain(match) if match else self._whole(text)).tobytes()

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return array("I", self._whole(text.decode("utf-8"))).tobytes()
        self.make_room()
        if self.by_model and b"<|" not in text:
            # Same ids, but fewer different words: in lower case, and with the commonest marks on their own.
            text = text.lower()
            if not MARK_AFTER_MARK.search(text):
                for mark in (b", ", b". ", b".\n"):
                    text = text.replace(mark, b" " + mark)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The word ids of a file, kept while a Python worker lives."""
    return WordIds(tokenizer_file)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Encoded texts as an Arrow column of integer lists."""
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))
