import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shoplake.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
FILE = os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = st.text(st.characters(exclude_categories=("Cs",)) | st.sampled_from("aAÀe\u0301\u0300ﬁ½①ｶﾞ▁  \t\n.é漢😀"), max_size=40)


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    """The model as it is, and with a compiled character map and other rules for white space."""
    model = ModelProto()
    with open(FILE, "rb") as file:
        model.ParseFromString(file.read())
    files = [FILE]
    for rule, single_spaces in (("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", False)):
        spec = model.normalizer_spec
        spec.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
        spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = True, single_spaces, True
        files.append(str(tmp_path_factory.mktemp("models") / f"{len(files)}.model"))
        with open(files[-1], "wb") as file:
            file.write(model.SerializeToString())
    return [(PieceModel(file), SentencePieceProcessor(model_file=file)) for file in files]


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
@pytest.mark.parametrize("which", range(4))
def test_ids_and_places_are_those_of_the_library(models, which, text):
    ours, library = models[which]
    expected = library.encode(text, return_type="proto").pieces
    ids, ends = ours.encode(text)
    assert ids.tolist() == [piece.id for piece in expected]
    for piece, end in zip(expected, ends.tolist()):
        if not piece.piece.startswith("<0x"):  # bytes of one character have places of their own here
            assert end == piece.end


def test_bytes_of_an_unknown_character_have_their_own_places(models):
    assert models[0][0].encode("a 漢")[1].tolist() == [1, 2, 3, 4, 5]


def test_documents(spark, table, odd_rows):
    library = SentencePieceProcessor(model_file=FILE)
    rows = encode_pieces(table(odd_rows), FILE).withColumn("decoded", decode_pieces("ids", FILE)).collect()
    key = lambda row: (row[0] is not None, row[0] or 0, row[1])
    expected = sorted(((i, [*library.encode(text or ""), library.eos_id()]) for i, text in odd_rows), key=key)
    assert sorted(((r.doc_id, r.ids) for r in rows), key=key) == expected
    for row in rows:
        assert row.decoded == library.decode(row.ids)
        assert row.ends == sorted(row.ends)
    assert encode_pieces(table([]), FILE).count() == 0
