"""What the jobs over a folder of tables report, against plain computations over whole texts."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplake.llm import jobs

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, jobs.VOCABULARY))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_token_store(spark, tables, ids):
    folder, documents = tables
    found = sorted(jobs.token_store_job(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(i for i, _ in documents)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    expected = Counter((i, len(own) + 1, crc32([*own, 2])) for i, text in documents for own in [ids(text)])
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected


def test_packing(spark, tables, ids):
    folder, documents = tables
    texts, whole = {}, Counter()
    for i, text in documents:
        own = [*ids(text), 1]
        texts.setdefault(i, []).append(own)
        whole[i, len(own)] += len(own)
    sequences, covered = {}, Counter()
    for r in jobs.packing_job(spark, folder).collect():
        assert r.ids_crc32 in {crc32(own[r.start : r.start + r.length]) for own in texts[r.doc_id] if len(own) == r.doc_tokens}
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        covered[r.doc_id, r.doc_tokens] += r.length
    assert covered == whole
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        size = sum(length for _, length in pieces)
        assert [offset for offset, _ in pieces] == np.cumsum([0, *[length for _, length in pieces]])[:-1].tolist() and size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
    assert padding < 0.02 * sum(covered.values()) + 2048


def test_sentence_pieces(spark, tables):
    folder, documents = tables
    library = SentencePieceProcessor(model_file=os.path.join(FOLDER, jobs.PIECE_MODEL))
    expected = Counter()
    for i, text in documents:
        own = [*library.encode(text), library.eos_id()]
        expected[i, len(own), sha256(" ".join(map(str, own))), sha256(library.decode(own)), len(text.encode())] += 1
    assert Counter(map(tuple, jobs.sentence_pieces_job(spark, folder).collect())) == expected


def test_repeated_passages(spark, tables):
    folder, documents = tables
    texts = [WORD.findall(text) for _, text in documents]
    windows = Counter(tuple(words[at : at + 35]) for words in texts for at in range(len(words) - 34))
    expected = Counter()
    for (i, _), words in zip(documents, texts):
        gone = set()
        for at in range(len(words) - 34):
            if windows[tuple(words[at : at + 35])] > 1:
                gone.update(range(at, at + 35))
        kept = [word for at, word in enumerate(words) if at not in gone]
        expected[i, len(words), len(gone), sha256(" ".join(kept))] += 1
    assert Counter(map(tuple, jobs.repeats_job(spark, folder).collect())) == expected


def test_personal_data(spark, tables):
    folder, documents = tables

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    digits = lambda item: re.sub("[^0-9]", "", item)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda item: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda item: all(int(part) <= 255 for part in item.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda item: 12 <= len(digits(item)) <= 19 and luhn(digits(item))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda item: 9 <= len(digits(item)) <= 15)}
    expected = Counter()
    for i, text in documents:
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, fits)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if fits(m[0])]
        counts = Counter(rank for _, rank, _ in spans)
        expected[(i, *[counts[rank] for rank in range(4)], sha256(",".join(span for *_, span in sorted(spans))))] += 1
    found = jobs.personal_data_job(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in found) == expected
    assert all(sha256(",".join(s for s in r.spans.split(",") if s.split(":")[0] in kinds)) == r.base_sha256 for r in found)


@pytest.mark.parametrize("job", [jobs.toxicity_job, jobs.language_job])
def test_scores_name_the_held_out_third(spark, tables, job):
    folder, documents = tables
    found = job(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in found) == Counter((i, zlib.crc32(str(i).encode()) % 3 == 1) for i, _ in documents)
    assert all(0 <= r.score <= 1 for r in found)


def test_source_mix(spark, tables):
    folder, documents = tables
    found = jobs.mixing_job(spark, folder).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, len(WORD.findall(text))) for i, text in documents)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert all(r.taken <= 3 * r["size"] for r in own)
