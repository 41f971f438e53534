"""Small tables the tests build themselves; all texts and personal data in them are made up."""

import os
import random

import pytest

# Executors' Python workers import the library from here.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key string, places string"


@pytest.fixture()
def table(spark):
    """Makes a documents table from ``(doc_id, text)`` or longer rows; the other columns clash with results' names."""

    def make(rows):
        full = [(*row, *[None, "s1"][len(row) - 2:], *[None] * 4)[:8] if len(row) < 4 else (*row, *[None] * (8 - len(row)))
                for row in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, an empty text, white space only, one word, repeated rows, one id for two texts, and a very long text."""
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma,", "délta", "ε", "x1", "über", "the", "of", "日本"]
    long = " ".join(rng.choice(words) + str(rng.randrange(500)) for _ in range(30_000))
    plain = " ".join(rng.choice(words) for _ in range(80))
    return [(None, None), (None, plain), (1, ""), (2, " \t\n\r\x0b\x0c "), (3, "word"), (4, plain), (4, plain),
            (5, None), (6, long), (7, "two words"), (7, plain + " more text"), (8, "line\nline\n\nline\n")]
