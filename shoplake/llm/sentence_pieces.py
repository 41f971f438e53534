"""SentencePiece ids of whole texts, each with the bytes of the text it stands for.

A model file carries a compiled character map.  At every place of a text its
longest matching key is replaced, and every byte of the result remembers where
it came from.  So the ids are those of the ``sentencepiece`` library, and every
piece can be traced back to the bytes of the text as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shoplake.llm.words import Recurring, utf8

SPACE, SHOWN_SPACE = " ", "\N{LOWER ONE EIGHTH BLOCK}"
#: Parts of a normalised text that its pieces lie within: a word with the spaces before it, or a line end.
PART = re.compile(f"{SHOWN_SPACE}*[^{SHOWN_SPACE}\n]+|{SHOWN_SPACE}+|\n")
IDS_AT_ONCE = 1_000_000
ENCODED = "doc_id long, ids array<int>, ends array<int>"


class PartIds(Recurring):
    """Ids of parts of normalised texts, as 32-bit integers."""

    def __init__(self, library: SentencePieceProcessor):
        super().__init__()
        self.library = library

    def work_out(self, part: str) -> bytes:
        return self.library.encode(part, return_type="numpy").tobytes()


class PieceModel:
    """A SentencePiece model that says which bytes of a text each of its ids covers.

    The model must encode unknown characters as bytes, so that every byte of a
    text belongs to an id, and must put a word's space before it, not after.
    """

    def __init__(self, model_file: str):
        model = ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        if not model.trainer_spec.byte_fallback:
            raise ValueError(f"{model_file} has no ids for the bytes of unknown characters")
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{model_file} puts spaces after words")
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.end_id = self.library.eos_id()
        self.rules = model.normalizer_spec
        kinds = ModelProto.SentencePiece
        self.widths = np.array([1 if piece.type == kinds.BYTE else len(piece.piece.encode()) for piece in model.pieces])
        self.character_map = None
        if self.rules.precompiled_charsmap:
            self.character_map = ahocorasick.Automaton()
            replacements = dict(SentencePieceNormalizer(model_proto=model.SerializeToString()).Decompile())
            replacements |= {piece.piece: piece.piece for piece in model.pieces if piece.type == kinds.USER_DEFINED}
            for key, replacement in replacements.items():
                self.character_map.add_word(key, (key, replacement))
            self.character_map.make_automaton()
        # Texts are normalised here, so the library must take them as they come.
        plain = ModelProto.FromString(model.SerializeToString())
        plain.normalizer_spec.Clear()
        for rule in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(plain.normalizer_spec, rule, False)
        self.ids = PartIds(SentencePieceProcessor(model_proto=plain.SerializeToString()))
        self.by_part = all(len(PART.findall(piece.piece)) == 1 for piece in model.pieces
                           if piece.type in (kinds.NORMAL, kinds.USER_DEFINED))

    def _mapped(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text after the character map, and the place in the text of each byte and of the end."""
        if self.character_map is None:
            data = text.encode()
            return data, np.arange(len(data) + 1)
        parts, places, at, byte = [], [], 0, 0
        for end, (key, replacement) in self.character_map.iter_long(text):
            kept = text[at : end + 1 - len(key)].encode()
            new = replacement.encode()
            parts += [kept, new]
            places += [np.arange(byte, byte + len(kept)), np.full(len(new), byte + len(kept))]
            byte += len(kept) + len(key.encode())
            at = end + 1
        kept = text[at:].encode()
        return b"".join([*parts, kept]), np.concatenate([*places, np.arange(byte, byte + len(kept) + 1)])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model reads it, and for each of its bytes, and its end, the byte of ``text`` it came from."""
        data, places = self._mapped(text)
        codes = np.frombuffer(data, np.uint8)
        if self.rules.remove_extra_whitespaces:
            spaces = codes == ord(SPACE)
            keep = ~(spaces & np.concatenate([[True], spaces[:-1]]))[: len(codes)]
            kept = np.flatnonzero(keep)
            if len(kept) and spaces[kept[-1]]:
                kept = kept[:-1]
            end = kept[-1] + 1 if len(kept) else len(codes)
            codes, places = codes[kept], places[np.append(kept, end)]
        if not text or self.rules.remove_extra_whitespaces and not len(codes):
            return "", places[-1:]
        if self.rules.add_dummy_prefix:
            codes, places = np.insert(codes, 0, ord(SPACE)), np.insert(places, 0, places[0])
        normalised = codes.tobytes().decode()
        if not self.rules.escape_whitespaces:
            return normalised, places
        widths = np.where(codes == ord(SPACE), len(SHOWN_SPACE.encode()), 1)
        return normalised.replace(SPACE, SHOWN_SPACE), np.repeat(places, np.append(widths, 1))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and where the bytes that each stands for end in it."""
        normalised, places = self.normalise(text)
        self.ids.make_room()
        parts = PART.findall(normalised) if self.by_part else [normalised]
        ids = np.frombuffer(b"".join(map(self.ids.__getitem__, parts)), np.int32)
        return ids, places[np.cumsum(self.widths[ids])]


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    """The model of a file, kept while a Python worker lives."""
    return PieceModel(model_file)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text and an end id, and where the bytes of each end.

    ``documents`` needs ``doc_id`` and ``text``; other columns are left out and
    every row is encoded by itself, also when ids repeat.  ``ends`` counts UTF-8
    bytes of the text; an id's bytes start where those of the one before end.
    The end id covers what is left, such as white space that the model drops,
    and a null or empty text is the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        doc_ids, ids, ends, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                own, own_ends = model.encode(text.decode())
                doc_ids.append(doc_id)
                ids.append(np.append(own, np.int32(model.end_id)))
                ends.append(np.append(own_ends, len(text)).astype(np.int32))
                size += len(ids[-1])
                if size >= IDS_AT_ONCE:
                    yield rows(doc_ids, ids, ends)
                    doc_ids, ids, ends, size = [], [], [], 0
        if doc_ids:
            yield rows(doc_ids, ids, ends)

    def rows(doc_ids: list[int | None], ids: list[np.ndarray], ends: list[np.ndarray]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = [pa.ListArray.from_arrays(offsets, np.concatenate(column)) for column in (ids, ends)]
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *lists], ["doc_id", "ids", "ends"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def decode_pieces(ids: str | Column, model_file: str) -> Column:
    """The text that a column of id lists stands for; a null list is an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        library = piece_model(model_file).library
        values = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([library.decode(values[start:end]) for start, end in zip([0, *ends], ends)], pa.string())

    return decode(ids)
