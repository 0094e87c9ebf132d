"""Replacing personal data with pseudonyms of the same format.

A keyed Feistel network permutes the values of a format: card numbers turn into card numbers of the
same length, dates into dates in the same notation, addresses into addresses.  Equal values get equal
pseudonyms everywhere, so documents stay linked; only the key leads back.  Candidates are validated
first (a date must exist, a card number must have the right check digit, each part of an IP address must fit a byte, phone and identity numbers must
have a fitting prefix and length).
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.staging import free_name

ROUNDS = 8
#: The most characters that are permuted as one number.
PART = 256
HEX = "0123456789abcdef"
KINDS = ("email", "secret", "ip", "date", "card", "identity", "phone")
_GAP = r"[ \xa0\u202f./-]"
#: The next digit of a number in any grouping.
_DIGIT = rf"(?:(?:{_GAP}?\(|\){_GAP}?|{_GAP})?\d)"
#: Digits after + and the country code; where a country has one length, digits that follow don't count.
_ABROAD = "|".join([*(rf"{code}(?:{_GAP}?\(0\))?{_DIGIT}{{{n}}}" for code, n in ((1, 10), (33, 9), (34, 9), (44, 10))),
                    rf"[1-9]{_DIGIT}{{7,14}}"])
_FOUND = re.compile(
    r"(?P<email>(?<![\w.+%-])(?=[\w.+%-]*[A-Za-z0-9])[\w.+%-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<secret>(?<![A-Za-z0-9])[0-9a-f]{32,}(?![A-Za-z0-9]))"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<date>(?<!\d)(?:\d{4}([-/.])\d{1,2}\5\d{1,2}|\d{1,2}([-/.])\d{1,2}\6\d{4})(?!\d))"
    r"|(?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))"
    r"|(?P<identity>(?<![\w.-])(?!000|666)\d{3}([ -])(?!00)\d\d\9(?!0000)\d{4}(?![\w-]))"
    rf"|(?P<phone>(?<![\w+])\+(?:{_ABROAD})(?!\d)"
    rf"|(?<![\w.+-])0[1-9]({_GAP}?)\d\d(?:\11\d\d){{3}}(?![\w-]|[.,]\d)"
    r"|(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-]))")
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """``value``'s place in a keyed permutation of the numbers below ``size``."""
    if size < 2:
        return value
    left_size = math.isqrt(size - 1) + 1
    tweak = f"{kind}/{size}".encode()
    while True:  # a value beyond the range goes round again, until it is in the range
        left, right = divmod(value, left_size)
        for i in range(ROUNDS):
            mix = int.from_bytes(hashlib.blake2b(b"%d/%d/" % (i, right) + tweak, key=key).digest(), "big")
            left, right = right, (left + mix) % left_size
        value = left * left_size + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str, alphabets: tuple[str, ...]) -> str:
    """Permute the characters that belong to an alphabet, each within its own; others stay in place.

    Long texts are permuted in parts, so that time grows with length alone.
    """
    if len(text) > PART:
        return "".join(permute_text(text[i:i + PART], key, f"{kind}/{i}/", alphabets) for i in range(0, len(text), PART))
    own = [next((a for a in alphabets if c in a), None) for c in text]
    value, size = 0, 1
    for c, a in zip(text, own):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value = permute(value, size, key, kind + "".join(str(alphabets.index(a)) for a in own if a))
    out = []
    for c, a in zip(reversed(text), reversed(own)):
        if a:
            value, i = divmod(value, len(a))
            c = a[i]
        out.append(c)
    return "".join(reversed(out))


def luhn(number: str) -> int:
    """The checksum that is 0 for valid card numbers."""
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10


def _date(text: str, key: bytes) -> str | None:
    a, mark, b, _, c = re.split(r"([-/.])", text)
    year_first = len(a) == 4
    year, x, y = (a, b, c) if year_first else (c, b, a)  # day before month unless that is no date
    for month, day, swapped in ((x, y, False), (y, x, True)):
        try:
            n = date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= n < DAYS:
            return None
        new = date.fromordinal(FIRST_DAY + permute(n, DAYS, key, "date"))
        m, d = f"{new.month:02}", f"{new.day:02}"
        x, y = (d, m) if swapped else (m, d)
        return mark.join((f"{new.year}", x, y) if year_first else (y, x, f"{new.year}"))
    return None


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value of a kind; None if the value isn't valid."""
    if kind == "email":
        name, _, domain = text.partition("@")
        return permute_text(name, key, kind, (digits, ascii_lowercase, ascii_uppercase)) + "@" + domain
    if kind == "secret":
        return permute_text(text, key, kind, (HEX,))
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind).to_bytes(4, "big")))
    if kind == "date":
        return _date(text, key)
    if kind == "card":
        if luhn(re.sub(r"\D", "", text)):
            return None
        last = max(i for i, c in enumerate(text) if c.isdigit())
        new = permute_text(text[:last], key, kind, (digits,))
        plain = re.sub(r"\D", "", new)
        return new + next(c for c in digits if luhn(plain + c) == 0) + text[last + 1:]
    return permute_text(text, key, kind, (digits,))


def hide(text: str | None, key: bytes) -> tuple[str | None, dict[str, int]]:
    """The text with pseudonyms, and how many of each kind."""
    counts: Counter = Counter()

    def replaced(m: re.Match) -> str:
        new = pseudonym(m.lastgroup, m[0], key)
        if new is None:
            return m[0]
        counts[m.lastgroup] += 1
        return new

    return (None if text is None else _FOUND.sub(replaced, text)), counts


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct of text and the number of values replaced of each kind."""

    @arrow_udf("text string, " + ", ".join(f"{k} int" for k in KINDS))
    def run(texts: pa.Array) -> pa.Array:
        out = [hide(t.as_py(), key) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in out], pa.string()), *(pa.array([n[k] for _, n in out], pa.int32()) for k in KINDS)],
            ["text", *KINDS])

    return run(text)


def hide_personal_data(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and columns n_email, n_secret, ... with the values replaced.

    ``key`` has 16 to 64 random bytes; whoever has it can link and undo pseudonyms.  NULL stays NULL.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key needs 16 to 64 bytes")
    name = free_name(docs, "hidden")
    return docs.withColumn(name, pseudonymised(F.col(text), key)).withColumns(
        {text: F.col(f"{name}.text")} | {f"n_{k}": F.col(f"{name}.{k}") for k in KINDS}).drop(name)
