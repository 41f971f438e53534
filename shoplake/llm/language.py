"""Language of each word in a text, and of the text, by a linear-chain conditional random field.

A word is described by its beginnings and endings, the letter groups in it, and
itself if it is a common one.  Learned transitions say how likely the next word
keeps or changes the language, so a doubtful word follows its neighbours while
a clear change of language in the middle of a text is seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.sampling import sample_per_class
from shoplake.llm.words import mixed, utf8, word_hashes

DOCUMENTS_PER_LANGUAGE = 200
BUCKETS = 1 << 18
SEGMENT_WORDS = 64
SLOTS_AT_ONCE = 500_000
UNKNOWN = "und"
WORD_PLACE = re.compile(rb"\S+")
_SPACES = bytes(32 if chr(i) in "!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~0123456789" else i for i in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_SPACES).split()


def word_features(words: list[bytes], lexicon: frozenset[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word as two columns, the number of the word and the bucket.

    Letter groups are three bytes of the word in a frame, beginnings and
    endings are up to five.  Words without a letter have none.
    """
    lettered = np.array([i for i, word in enumerate(words) if word.isalpha() or any(map(str.isalpha, word.decode("utf-8")))], np.int64)
    framed = [b"^%b$" % words[i].lower() for i in lettered.tolist()]
    sizes = np.array([len(word) for word in framed], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.frombuffer(b"".join(framed), np.uint8).astype(np.uint64)

    def grams(at: np.ndarray, length: int, kind: int) -> np.ndarray:
        code = np.full(len(at), kind, np.uint64)
        for i in range(length):
            code = (code << np.uint64(8)) | data[at + i]
        return code

    place = np.arange(len(data)) - np.repeat(starts, sizes)
    inner = np.flatnonzero(place <= np.repeat(sizes, sizes) - 3)
    owners, codes = [np.repeat(np.arange(len(framed)), sizes)[inner]], [grams(inner, 3, 1)]
    for length in (4, 5):
        long = np.flatnonzero(sizes >= length)
        owners += [long, long]
        codes += [grams(starts[long], length, 2), grams(ends[long] - length, length, 3)]
    common = np.array([i for i, at in enumerate(lettered.tolist()) if words[at] in lexicon], np.int64)
    owners.append(common)
    codes.append(word_hashes([words[i] for i in lettered[common].tolist()]))
    return lettered[np.concatenate(owners)], (mixed(np.concatenate(codes)) % np.uint64(BUCKETS)).astype(np.int64)


def summed(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Rows of ``values`` summed by group."""
    return np.stack([np.bincount(groups, column, count) for column in values.T], axis=1)


def segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word goes when every text starts a new row of ``SEGMENT_WORDS`` slots, and each text's first row."""
    rows = -(-lengths // SEGMENT_WORDS)
    first = np.cumsum(rows) - rows
    starts = np.repeat(first * SEGMENT_WORDS - (np.cumsum(lengths) - lengths), lengths)
    return starts + np.arange(lengths.sum()), np.append(first, rows.sum())


def messages(factors: np.ndarray, steps: np.ndarray, rows: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each row of slots hears from the words before it and after it in its text.

    ``rows`` has each text's first row and, at the end, their number; ``used``
    says which slots hold a word.  A row is passed through as one matrix, so a
    text takes as many steps as it has rows.
    """
    before, after = np.ones_like(factors[:, 0]), np.ones_like(factors[:, 0])
    count = np.diff(rows)
    several = np.repeat(count > 1, count)
    through = np.zeros((len(factors), *steps.shape), factors.dtype)
    part = factors[several]
    matrix = np.eye(len(steps), dtype=factors.dtype) * part[:, 0, None]
    for t in range(1, factors.shape[1]):
        longer = (matrix @ steps) * part[:, t, None]
        longer /= longer.max(axis=(1, 2), keepdims=True)
        matrix = np.where(used[several, t, None, None], longer, matrix)
    through[several] = matrix
    for nth in range(1, count.max(initial=0)):
        row = rows[:-1][count > nth] + nth
        heard = np.einsum("rl,rlm->rm", before[row - 1], through[row - 1]) @ steps
        before[row] = heard / heard.sum(axis=1, keepdims=True)
    for nth in range(1, count.max(initial=0)):
        row = rows[1:][count > nth] - nth
        heard = np.einsum("rlm,rm->rl", through[row], after[row]) @ steps.T
        after[row - 1] = heard / heard.sum(axis=1, keepdims=True)
    return before, after


def forward_backward(scores: np.ndarray, transitions: np.ndarray, pairs: np.ndarray | None = None,
                     rows: np.ndarray | None = None, used: np.ndarray | None = None) -> np.ndarray:
    """Chances of each label for each slot of ``(rows, slots, labels)``.

    Every row is a chain of its own, or part of one if ``rows`` and ``used`` say,
    as for ``messages``, how texts are laid out.  ``pairs``, if given, is filled with how often labels
    are expected to follow each other.
    """
    factors = np.exp(scores - scores.max(axis=2, keepdims=True))
    steps = np.exp(transitions)
    forward, backward = np.empty_like(factors), np.ones_like(factors)
    at = factors[:, 0]
    if rows is not None:
        before, backward[:, -1] = messages(factors, steps, rows, used)
        at = at * before
    forward[:, 0] = at / at.sum(axis=1, keepdims=True)
    for t in range(1, factors.shape[1]):
        at = (forward[:, t - 1] @ steps) * factors[:, t]
        forward[:, t] = at / at.sum(axis=1, keepdims=True)
    for t in range(factors.shape[1] - 2, -1, -1):
        at = (backward[:, t + 1] * factors[:, t + 1]) @ steps.T
        backward[:, t] = at / at.sum(axis=1, keepdims=True)
        if used is not None:
            backward[~used[:, t + 1], t] = 1
    chances = forward * backward
    chances /= chances.sum(axis=2, keepdims=True)
    if pairs is not None:
        following = backward[:, 1:] * factors[:, 1:]
        norm = np.einsum("btl,lm,btm->bt", forward[:, :-1], steps, following, optimize=True)
        pairs[:] = np.einsum("btl,btm->lm", forward[:, :-1] / norm[..., None], following, optimize=True) * steps
    return chances


class WordScores(dict):
    """Numbers words as they turn up, and keeps a row of scores for each number."""

    LIMIT = 300_000

    def __init__(self, model: "LanguageModel"):
        super().__init__()
        self.model, self.table = model, np.zeros((0, len(model.languages) + 1), np.float32)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        """A score per language for each word, and 1 if it has a letter."""
        if len(self) > self.LIMIT:
            self.clear()
            self.table = self.table[:0]
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if len(self) > len(self.table):
            new = list(islice(reversed(self), len(self) - len(self.table)))[::-1]
            self.table = np.concatenate([self.table, self.model.word_scores(new)])
        return self.table[numbers]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row per feature bucket, a column per language
    transitions: np.ndarray
    lexicon: frozenset[bytes]

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        owner, bucket = word_features(words, self.lexicon)
        scores = np.zeros((len(words), len(self.languages) + 1), np.float32)
        scores[:, :-1] = summed(self.weights[bucket], owner, len(words))
        scores[owner, -1] = 1
        return scores

    def label(self, texts: list[bytes], known: WordScores) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the chances of each language for each word, and which words have a letter."""
        words = [split_words(text) for text in texts]
        lengths = np.array([len(w) for w in words])
        places, rows = segments(lengths)
        scores = known.of([word for own in words for word in own])
        slots = np.zeros((int(rows[-1]) * SEGMENT_WORDS, len(self.languages)), np.float32)
        slots[places] = scores[:, :-1]
        if not len(slots):
            return [(slots, np.empty(0)) for _ in texts]
        used = np.zeros(len(slots), bool)
        used[places] = True
        chances = forward_backward(slots.reshape(-1, SEGMENT_WORDS, slots.shape[1]), self.transitions, rows=rows,
                                   used=used.reshape(-1, SEGMENT_WORDS))
        chances = chances.reshape(slots.shape)[places]
        ends = np.cumsum(lengths)
        return [(chances[a:b], scores[a:b, -1]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]


def fit_crf(texts: list[bytes], labels: list[str], steps: int = 15, rate: float = 0.3, seed: int = 0) -> LanguageModel:
    """Fit on texts with one language each.

    Stretches of the texts are shuffled and strung together, so that the model
    also learns what a change of language looks like.  The likelihood is
    climbed with one learning rate per weight.
    """
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    runs = []
    for text, label in zip(texts, labels):
        words, at = split_words(text), 0
        while at < len(words):
            length = int(random.integers(5, 2 * SEGMENT_WORDS))
            runs.append((words[at : at + length], languages.index(label)))
            at += length
    runs = [runs[i] for i in random.permutation(len(runs))]
    words = [word for run, _ in runs for word in run]
    truth = np.repeat([label for _, label in runs], [len(run) for run, _ in runs]).astype(np.int64)
    count = len(words) // SEGMENT_WORDS * SEGMENT_WORDS
    if len(languages) < 2 or not count:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages)), np.float32),
                             np.zeros((len(languages),) * 2, np.float32), frozenset())
    words, truth = words[:count], truth[:count]

    number: dict[bytes, int] = {}
    at = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, count)
    often = np.bincount(at)
    lexicon = frozenset(word for word, i in number.items() if often[i] >= 20)
    owner, bucket = word_features(list(number), lexicon)
    buckets, flat = np.unique(bucket, return_inverse=True)

    size = len(languages)
    weights, transitions = np.zeros((len(buckets), size)), np.zeros((size, size))
    seen_w, seen_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    pairs = np.zeros((size, size))
    inside = np.arange(1, count) % SEGMENT_WORDS > 0
    np.add.at(pairs, (truth[:-1][inside], truth[1:][inside]), 1)
    for _ in range(steps):
        scores = summed(weights[flat], owner, len(number))[at].astype(np.float32)
        expected = np.zeros((size, size))
        chances = forward_backward(scores.reshape(-1, SEGMENT_WORDS, size), transitions.astype(np.float32), expected)
        wrong = -chances.reshape(-1, size).astype(np.float64)
        wrong[np.arange(count), truth] += 1
        slope = summed(summed(wrong, at, len(number))[owner], flat, len(buckets)) - 0.1 * weights
        seen_w += slope * slope
        weights += rate * slope / np.sqrt(seen_w)
        slope = pairs - expected - 0.1 * transitions
        seen_t += slope * slope
        transitions += rate * slope / np.sqrt(seen_t)
    table = np.zeros((BUCKETS, size), np.float32)
    table[buckets] = weights
    return LanguageModel(languages, table, transitions.astype(np.float32), lexicon)


def fit_language(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``documents_per_language`` whole texts of each language, which go to the driver.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null in one
    of the last two are ignored.
    """
    sample, _ = sample_per_class(labelled.where("text is not null and lang is not null"), "lang", documents_per_language)
    rows = sample.select("text", "lang").orderBy(F.xxhash64("text")).toArrow()
    return fit_crf(utf8(rows["text"].combine_chunks()) if len(rows) else [], rows["lang"].to_pylist())


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``: the language with the largest share of the words, and the share.

    Words without letters have no say.  A text without letters, and every text
    if the model knows no language, is ``und`` with score 0.
    """
    known = WordScores(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0

        def flush() -> None:
            for chances, letters in model.label(waiting, known) if model.languages else [(None, np.zeros(0))] * len(waiting):
                if letters.any():
                    share = letters @ chances / letters.sum()
                    best = int(share.argmax())
                    found.append((model.languages[best], min(float(share[best]), 1.0)))
                else:
                    found.append((UNKNOWN, 0.0))
            waiting.clear()

        for text in utf8(texts):
            waiting.append(text)
            size += len(text) // 5 + SEGMENT_WORDS
            if size >= SLOTS_AT_ONCE:
                flush()
                size = 0
        if waiting:
            flush()
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    return documents.withColumn("_found", predict("text")).select(
        *[c for c in documents.columns if c not in ("lang_pred", "score")], "_found.lang_pred", "_found.score")


def language_runs(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``runs``: stretches of each text in one language, as ``lang`` and ``text``, in order.

    A run goes on to the next word of another language; words without letters
    stay with the run before them.  The runs of a text add up to it, except for
    marks and white space before its first word.  A text without letters has
    one run in ``und``, an empty one none.
    """
    known = WordScores(model)

    @F.arrow_udf("array<struct<lang:string,text:string>>")
    def label(texts: pa.Array) -> pa.Array:
        found = []
        for text in utf8(texts):
            places = [match.start() for match in WORD_PLACE.finditer(text.translate(_SPACES))]
            langs = [UNKNOWN] * len(places)
            if places and model.languages:
                (chances, letters), = model.label([text], known)
                last = next((model.languages[i] for i in chances[letters > 0].argmax(axis=1)), UNKNOWN)
                for at, (best, has_letter) in enumerate(zip(chances.argmax(axis=1).tolist(), letters.tolist())):
                    langs[at] = last = model.languages[best] if has_letter else last
            starts = [i for i, lang in enumerate(langs) if i == 0 or lang != langs[i - 1]]
            cuts = [places[i] for i in starts] + [len(text)]
            found.append([{"lang": langs[i], "text": text[a:b].decode("utf-8")} for i, a, b in zip(starts, cuts, cuts[1:])])
        return pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("text", pa.string())])))

    return documents.withColumn("runs", label("text"))
