import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import personal_data, quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures(table, odd_rows):
    rng = random.Random(3)
    rows = odd_rows + [(100 + i, " ".join(rng.choice("abc|#") for _ in range(rng.randrange(60))) + "\nend\nend ")
                       for i in range(60)] + [(200, "a b c d e a b c d e"), (201, "a b c d e"), (202, "a a a a a a a")]
    found = quality.measured(table(rows)).collect()
    assert sorted(tuple(r[m] for m in quality.MEASURES) for r in found) == sorted(plain_measures(t) for _, t in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_hosts(table):
    """A large host that mostly fails loses its good documents; a small one with the same record does not."""
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "short" if i % 10 else good, None, "bad") for i in range(300)]
    rows += [(1000 + i, good, None, f"h{i % 20}") for i in range(400)]
    rows += [(2000, "short", None, "tiny"), (2001, good, None, None), (2002, None, None, None)]
    kept = {r.doc_id: r.kept for r in quality.judge(quality.measured(table(rows))).collect()}
    assert len(kept) == len(rows)
    assert not any(kept[i] for i in range(300))
    assert all(kept[1000 + i] for i in range(400)) and kept[2001] and not kept[2000] and not kept[2002]
    assert quality.judge(quality.measured(table([]))).count() == 0


# The contract of the main kinds, as one pattern each; all data below is made up.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def luhn(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            d = int(d) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    valid = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
             "card": lambda s: 12 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d),
             "phone": lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15}
    found = [(m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid[kind](m[0])]
    return sorted(found, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


PIECES = ["a.b@c.de", "x@y", "@", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 010-9999",
          "+", "12", ".", " ", "-", "é", "token=abc123", "https://u:p4@h.example", "@q.r@s.t", "5.6", "(", "0", "  ", "\n"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_anchors_find_what_the_patterns_find(text):
    assert [s for s in personal_data.find_spans(text) if s[2] in PATTERNS] == plain_spans(text)


def test_other_kinds_and_masking(table, odd_rows):
    text = 'Mail jo@x.example, see ssh://me:pw1@host.example/x, password=hunter22 or token = "0a1b2c3d".'
    kinds = [(text[a:b], kind) for a, b, kind in personal_data.find_spans(text)]
    assert ("jo@x.example", "email") in kinds and ("hunter22", "account") in kinds and ("0a1b2c3d", "account") in kinds
    assert ("ssh://me:pw1@host.example", "url") in kinds
    rows = odd_rows + [(50, text), (51, "9" * 200_000), (52, "a@" * 50_000)]
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(rows)).collect()}
    assert found[50].startswith("Mail <EMAIL>, see <URL>/x, password=<ACCOUNT> or token") and found[5] is None
    assert personal_data.find_personal_data(table(rows)).count() == len(rows)


def test_iban_in_groups():
    """The numbers are examples from bank manuals, not accounts of people."""
    for iban in ("DE89 3704 0044 0532 0130 00", "GB82-WEST-1234-5698-7654-32", "NO93 8601 1117 947", "DE89370400440532013000"):
        for text in (f"IBAN {iban}", f"my iban: {iban} and 12 more", f"IBAN no. {iban}, thanks"):
            spans = [span for span in personal_data.find_spans(text) if span[2] == "account"]
            assert [text[a:b] for a, b, _ in spans] == [iban]
            assert iban[-6:] not in personal_data.mask(text, personal_data.find_spans(text))
    wrong = "IBAN DE88 3704 0044 0532 0130 00"
    assert not [span for span in personal_data.find_spans(wrong) if span[2] == "account"]


def test_words_that_hold_a_cue_announce_nothing():
    """All values are made up."""
    for text in ("tokenization2020", "accountability-2020", "secretary2024", "passwordless2024"):
        assert personal_data.find_spans(text) == []
    for text in ("account 20201234", "account20201234", "token: ab12cd34", "secret_key=ab12cd34", "passport no. X1234567"):
        assert [kind for *_, kind in personal_data.find_spans(text)] == ["account"]
