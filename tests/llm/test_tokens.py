import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplake.llm import packing, token_store
from shoplake.llm.tables import new_folder
from shoplake.llm.tokens import WordIds

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
FILE = os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    return WordIds(FILE)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=("Cs",)) | st.sampled_from("aÀßI'sé ,.\n\t<|>09"), max_size=12)))
def test_word_by_word_equals_whole_text(whole, by_word, parts):
    text = " ".join(parts)
    assert np.frombuffer(by_word.encode(text.encode()), "<u4").tolist() == whole(text)


@pytest.mark.parametrize("text", ["It's Ångström's ÉTÉ. <|endoftext|> x", "İstanbul ΣΑΣ ΣΑΣ. é ́x", "a b c\x1cd"])
def test_unusual_words(whole, by_word, text):
    assert np.frombuffer(by_word.encode(text.encode()), "<u4").tolist() == whole(text)


def test_other_vocabularies_get_whole_texts():
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    ids = WordIds(file)
    assert not ids.by_word
    text = "White  space counts here."
    assert np.frombuffer(ids.encode(text.encode()), "<u4").tolist() == Tokenizer.from_file(file).encode(text).ids


def test_token_store_round_trip(spark, table, odd_rows, whole):
    path = new_folder(spark, "test-store")
    token_store.write_token_store(table(odd_rows), path, FILE, 2)
    stored = token_store.read_token_store(spark, path)
    expected = sorted(((i is not None, i or 0), [*whole(text), 2]) for i, text in odd_rows)
    found = [(r.doc_id, r.ids) for r in stored.collect()]
    assert sorted(((i is not None, i or 0), ids) for i, ids in found) == expected
    places = sorted((r.start, r.n_tokens, r.doc_id, r.ids_crc32) for r in token_store.token_positions(stored).collect())
    at = 0
    for start, n, _, _ in places:
        assert start == at
        at += n
    assert [i for *_, i, _ in places] == [None, None, 1, 2, 3, 4, 4, 5, 6, 7, 7, 8]
    checks = sorted(zlib.crc32(np.array(ids, "<u4").tobytes()) for _, ids in expected)
    assert sorted(crc for *_, crc in places) == checks


def test_empty_token_store(spark, table):
    path = new_folder(spark, "test-store")
    token_store.write_token_store(table([]), path, FILE, 2)
    assert token_store.token_positions(token_store.read_token_store(spark, path)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 5000), max_size=60))
def test_every_token_is_packed_once_and_windows_are_full(lengths):
    sequences = packing.pack(lengths)
    seen = [np.zeros(length, int) for length in lengths]
    for size, pieces in sequences:
        assert sum(length for _, _, length in pieces) <= size
        for document, start, length in pieces:
            assert length > 0
            seen[document][start : start + length] += 1
    assert all((s == 1).all() for s in seen)
    assert sum(sum(n for *_, n in pieces) < size for size, pieces in sequences) <= 1


def test_steps_cost_about_the_same():
    sequences = packing.pack([(i * 37) % 3000 + 1 for i in range(2000)])
    groups = packing.step_groups(sequences, 64)
    cost, count = {}, {}
    for group, (_, pieces) in zip(groups, sequences):
        cost[group] = cost.get(group, 0) + sum(n * n for *_, n in pieces)
        count[group] = count.get(group, 0) + 1
    assert max(count.values()) - min(count.values()) <= 1
    assert max(cost.values()) < 1.2 * min(cost.values())


def test_pack_documents(spark, table, odd_rows, whole):
    rows = packing.pack_documents(table(odd_rows).coalesce(2), FILE, 1).collect()
    by_sequence = {}
    for r in rows:
        assert r.length == len(r.ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r.length for r in rows) == sum(len(whole(text)) + 1 for _, text in odd_rows)
    long = sorted((r.start, r.ids) for r in rows if r.doc_id == 6)
    assert [i for _, ids in long for i in ids] == [*whole(odd_rows[8][1]), 1]
    assert packing.pack_documents(table([]), FILE, 1).count() == 0
