"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds the anchors: at-signs, digits, schemes of addresses
and words that announce an identifier.  A small parser for each kind then looks
at the anchor's surroundings, finds where the item starts and ends, and checks
it.  Text without an anchor is never looked at again.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of item, in the order in which items with one start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("iban", "account", "password", "passwd", "secret", "token", "api_key", "apikey", "ssn", "passport")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMERIC = re.compile(r"[0-9 +().-]*")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN_ADDRESS = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/\"'<>]+")
ANNOUNCED = r"(?:[ _-]?(?:no|number|key|id))?\.?[ ]?[:=]?[ ]?[\"']?"
#: The value starts with a digit or after something other than a letter: "tokenization2020" announces nothing.
IDENTIFIER = re.compile(ANNOUNCED + r"(?:(?<![a-z])|(?=[0-9]))([a-z0-9_-]{6,})", re.I | re.A)
IBAN = re.compile(ANNOUNCED + r"([A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30})", re.I | re.A)
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_in(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_ip(item: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in item.split("."))


def is_card(item: str) -> bool:
    return 12 <= len(digits := digits_in(item)) <= 19 and luhn(digits)


def is_phone(item: str) -> bool:
    return 9 <= len(digits_in(item)) <= 15


def iban_end(item: re.Match) -> int:
    """Where the IBAN that a match of ``IBAN`` starts with ends; 0 if its length or check digits are wrong."""
    length = IBAN_LENGTHS.get(item[1][:2].upper(), 0)
    places = [i for i in range(*item.span(1)) if item.string[i] not in " -"][:length]
    if not length or len(places) < length:
        return 0
    number = "".join(item.string[i] for i in places)
    return places[-1] + 1 if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1 else 0


NUMBERS = (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone))


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, strings in (("at", "@"), ("digit", "0123456789"), ("scheme", SCHEMES), ("cue", CUES)):
        for string in strings:
            for form in {string, string.upper(), string.capitalize()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """All items as ``(start, end, kind)`` in code points, by start and then kind.

    Items of one kind never overlap; the leftmost wins, and a candidate that
    fails its check is passed over whole.  Items of different kinds may overlap.
    An account is a value with a digit in it, right after a word that announces it;
    an IBAN may be written in groups.
    """
    spans: list[Span] = []
    email_end = numbers_end = url_end = account_end = 0
    for last, (kind, length) in anchors().iter(text):
        if kind == "digit":
            if last < numbers_end:
                continue
            start = last
            while start > numbers_end and text[start - 1] in "0123456789 +().-":
                start -= 1
            end = numbers_end = NUMERIC.match(text, last).end()
            for name, pattern, valid in NUMBERS:
                spans += [(*item.span(), name) for item in pattern.finditer(text, start, end) if valid(item[0])]
        elif kind == "at":
            start = last
            while start > email_end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (domain := DOMAIN.match(text, last + 1)):
                email_end = domain.end()
                spans.append((start, email_end, "email"))
        elif kind == "scheme":
            start = last + 1 - length
            if start >= url_end and (item := LOGIN_ADDRESS.match(text, last + 1)):
                url_end = item.end()
                spans.append((start, url_end, "url"))
        elif last + 1 - length >= account_end:
            iban = text[last + 1 - length : last + 1].lower() == "iban" and IBAN.match(text, last + 1)
            if iban and (end := iban_end(iban)):
                account_end = end
                spans.append((iban.start(1), end, "account"))
            elif (item := IDENTIFIER.match(text, last + 1)) and digits_in(item[1]):
                account_end = item.end()
                spans.append((*item.span(1), "account"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every item replaced by its kind in angle brackets; overlapping items become one."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


ITEMS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


@F.arrow_udf(ITEMS)
def personal_data(texts: pa.Array) -> pa.Array:
    """The items of each text; a null or empty text has none."""
    return pa.array([[{"kind": kind, "start": start, "end": end} for start, end, kind in find_spans(text or "")]
                     for text in texts.to_pylist()],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(T.StringType())
def masked_text(texts: pa.Array) -> pa.Array:
    return pa.array([text and mask(text, find_spans(text)) for text in texts.to_pylist()], pa.string())


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``items``, the personal data in ``text``: kind, start and end of each."""
    return documents.withColumn("items", personal_data("text"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced by its kind; a null text stays null."""
    return documents.withColumn("text", masked_text("text"))
