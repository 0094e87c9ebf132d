"""Cleaning documents line by line, and rejecting those that lose too much.

Rules look at single lines: symbols instead of punctuation, menus, shouting, boilerplate phrases and
repeated words.  Lines that fail are taken out; a document whose remaining lines hold too small a part
of its words is rejected.  Before that, a few measures of the whole text can reject it.

Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.staging import free_name

SYMBOLS = "#*$%&|<>"
#: Phrases of notices that sites put on every page.
BOILERPLATE = re.compile(
    r"all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|use of cookies|uses cookies"
    r"|(?:enable|requires?) javascript|licensed under|subscribe to our|sign up for our|click here|powered by", re.I)
_SEPARATOR, _SHOUT = re.compile(r"\s[|»›•·>/]\s"), re.compile(r"[!?]{2,}")
WINDOW = 8
REPORT = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
          "lost_words: long, lost_lines: array<int>>")


def line_fault(line: str) -> str | None:
    """The rule that a line with words breaks, if any."""
    words = line.split()
    n = len(words)
    if sum(map(line.count, SYMBOLS)) > max(3, 0.3 * n) and not _SEPARATOR.search(line):
        return "symbols"
    if len(_SEPARATOR.findall(line)) >= max(2, n / 8):
        return "navigation"
    if len(_SHOUT.findall(line)) >= max(2, n / 5):
        return "shouting"
    if n <= 40 and BOILERPLATE.search(line):
        return "boilerplate"
    if n >= 10 and len(set(words)) < 0.3 * n:
        return "repetition"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of eight that the text has twice or more, each word counted once."""
    if len(words) <= WINDOW:
        return 0
    number: dict[bytes, int] = {}
    keys = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    # Windows of two words get a number for each distinct pair, then windows of four and eight.
    for step in (1, 2, 4):
        keys = np.unique(keys[:-step] * (len(words) + 1) + keys[step:], return_inverse=True)[1]
    again = np.bincount(keys)[keys] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(again)] += again
    edges[WINDOW:WINDOW + len(again)] -= again
    return int((np.cumsum(edges) > 0).sum())


def report(text: str | None) -> dict:
    """The measures of one text, the lines that fail and how many words they hold."""
    text = text or ""
    words = text.encode().split()
    seen: set[str] = set()
    lost, lost_words, repeated = [], 0, 0
    for i, line in enumerate(text.split("\n")):
        n = len(line.encode().split())
        if n:
            repeated += line in seen
            seen.add(line)
            if line_fault(line):
                lost.append(i)
                lost_words += n
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": repeated,
            "n_repeat_words": repeated_words(words), "lost_words": lost_words, "lost_lines": lost}


def line_report(text: Column) -> Column:
    """:func:`report` for a text column; a NULL text has no words."""
    kind = pa.struct([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                "lost_words")] + [("lost_lines", pa.list_(pa.int32()))])

    @arrow_udf(REPORT)
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([report(t.as_py()) for t in texts], kind)

    return run(text)


def clean_lines(docs: DataFrame, max_lost: float = 0.5, min_words: int = 20, max_repeated: float = 0.3,
                text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text and the verdict; columns of the same names are replaced.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeated`` of them in repeated windows.
    kept: not base_failed, and failing lines hold at most ``max_lost`` of the words.
    clean_text: the text without its failing lines (NULL for a NULL text).
    """
    name = free_name(docs, "report")
    found = docs.withColumn(name, line_report(F.col(text)))
    r = F.col(name)
    failed = (r["n_words"] < min_words) | (100 * r["n_repeat_words"] > round(100 * max_repeated) * r["n_words"])
    lines = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(r["lost_lines"], i))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")
    return found.withColumns({m: r[m] for m in measures} | {
        "base_failed": failed, "kept": ~failed & (r["lost_words"] <= max_lost * r["n_words"]),
        "clean_text": F.when(F.size(r["lost_lines"]) == 0, F.col(text)).otherwise(F.array_join(lines, "\n")),
    }).drop(name)
