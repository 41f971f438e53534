import random
import re
from collections import Counter

from shoplake.llm.repeats import remove_repeats


def plain(rows, width=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    counts = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - width + 1):
            if counts[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def check(table, rows):
    found = remove_repeats(table(rows)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in found) == plain(rows)


def test_odd_rows(table, odd_rows):
    check(table, odd_rows)
    assert remove_repeats(table([])).count() == 0


def test_planted_passages(table):
    """Passages of 34 to 90 words at any offset, in two or many documents, overlapping, and within one document."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 50, 52, 53, 90)]
    rows = []
    for i in range(120):
        words = [word() for _ in range(rng.randrange(120))]
        for passage in rng.sample(passages, rng.randrange(3)):
            cut = passage[rng.randrange(3) :]
            at = rng.randrange(len(words) + 1)
            words[at:at] = cut
        rows.append((i, "  ".join(words)))
    rows += [(200 + i, " ".join(passages[3])) for i in range(30)]
    rows.append((300, " ".join([word() for _ in range(40)] * 2)))
    rows.append((301, " ".join(["same"] * 100)))
    check(table, rows)
