"""The main text of web pages as the region of a page that scores highest.

A page is read as a sequence of words and tags.  Words score positive and tags negative, by weights
that depend on the element and were learned from labelled pages; one pass over the sequence finds the
contiguous region with the largest sum.  Elements that are no running text by their name or class
(menus, footers, forms, adverts, notices, comments, ...) are left out before that, so that they neither
count nor end up in the middle of an article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.staging import free_name

#: Elements whose content is never read as markup or shown as text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "noembed", "xmp"}
NO_TEXT = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video",
           "datalist", "head"}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "div", "section", "article", "main", "header", "footer", "aside",
          "nav", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "blockquote",
          "pre", "figure", "figcaption", "address", "form", "fieldset", "details", "summary", "hr", "body", "html", "hgroup",
          "center", "dialog", "menu", "legend", "head"}
VOID = {"hr"}
#: Elements that act as white space between words.
SPACES = {"br", "td", "th", "wbr", "img", "option"}
#: Classes, ids and roles that mark an element as no part of the article.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
         "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal", "newsletter", "signup",
         "comment", "comments", "disqus", "respond", "sidebar", "nav", "navbar", "navigation", "menu", "breadcrumb",
         "breadcrumbs", "masthead", "footer", "share", "sharing", "social", "related", "recommended", "pagination",
         "pager", "search", "complementary", "contentinfo", "skip"}
#: Words that a marking name may have besides, as in "comment-list"; others change its meaning, as in "no-sidebar".
PARTS = {"area", "bar", "block", "box", "button", "buttons", "container", "form", "icons", "inner", "item", "items", "link",
         "links", "list", "post", "posts", "section", "site", "slot", "text", "unit", "widget", "widgets", "wrap", "wrapper"}
#: Elements without an end tag end where one of their kind begins in the same list or table.
_CELLS = {"thead", "tbody", "tfoot", "tr"}
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), **{part: (_CELLS, {"table"}) for part in ("thead", "tbody", "tfoot")}}
MAIN = {"article", "main"}
#: Elements that are never hidden because of their class, id or role.
SHOWN = MAIN | {"html", "body"}

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<raw>" + "|".join(sorted(RAW)) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _is_marked(attributes: str) -> bool:
    for groups in _MARKED.findall(attributes):
        for name in "".join(groups).lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if not MARKS.isdisjoint(words) and words <= MARKS | PARTS:
                return True
    return False


def _with_plain_end(page: str) -> str:
    """``page`` with what follows its last ``>`` as text, as no tag can end there; a comment there is left out."""
    end = page.rfind(">") + 1
    return page[:end] + page[end:].partition("<!--")[0].replace("<", "&lt;")


def _ended(open_names: list[str], name: str) -> int:
    """How many of the innermost open elements end where an element ``name`` begins, by the rules of HTML."""
    n = 0
    if open_names and open_names[-1] in ("p", "head"):
        n = 1
    kind, limit = ENDED_BY.get(name, ((), ()))
    for i in range(n, len(open_names) if kind else 0):
        outer = open_names[-1 - i]
        if outer in limit:
            break
        if outer in kind:
            return i + 1
    return n


def read_page(page: str) -> list[tuple[str, str, bool, bool]]:
    """The page as (element, text, ends a block, is in a main element); tags have no text.

    A text belongs to the innermost block element around it, or to ``a`` inside a link.
    """
    page = _with_plain_end(page)
    # The element with the article: main, or the only article of a page without main.
    names = [m.lower() for m in re.findall(r"<(article|main)\b", page, re.I)]
    target = "main" if "main" in names else "article" if len(names) == 1 else ""
    around: set[int] = set()
    while True:
        known = len(around)
        pieces = list(_pieces(page, target, around))
        if len(around) == known:
            return pieces


def _pieces(page: str, target: str, around: set[int]) -> Iterator[tuple[str, str, bool, bool]]:
    """:func:`read_page` with the elements at the places ``around`` shown whatever their class.

    Ends early, with more places in ``around``, when a ``target`` turns up in elements hidden by their class.
    """
    open_blocks: list[tuple[str, bool, int | None]] = []  # name, is hidden, place if hidden by its class
    hidden = main = link = 0
    for m in _PIECE.finditer(page):
        name, text = (m["name"] or "").lower(), m["text"]
        if text:
            if not hidden:
                yield "a" if link else open_blocks[-1][0] if open_blocks else "body", text, False, main > 0
            continue
        if not name:
            continue
        if name == "a":
            link = 0 if m["end"] else 1
        if name in BLOCKS or name in NO_TEXT:
            if not m["end"] and name not in VOID:
                for _ in range(_ended([x for x, _, _ in open_blocks], name)):
                    x, gone, _ = open_blocks.pop()
                    hidden, main = hidden - gone, main - (x in MAIN)
                if name == target and hidden:
                    places = {place for _, _, place in open_blocks if place is not None}
                    if hidden == len(places):
                        around.update(places)
                        return
                by_name = name in NO_TEXT or (name == "header" and not main)
                by_class = not by_name and name not in SHOWN and m.start() not in around and _is_marked(m["rest"])
                gone = by_name or by_class
                open_blocks.append((name, gone, m.start() if by_class else None))
                hidden, main = hidden + gone, main + (name in MAIN)
            elif m["end"] and any(name == x for x, _, _ in open_blocks):
                while open_blocks:
                    x, gone, _ = open_blocks.pop()
                    hidden, main = hidden - gone, main - (x in MAIN)
                    if x == name:
                        break
            if not hidden:
                yield name, "", True, main > 0
        elif not hidden:
            yield name, " " if name in SPACES else "", False, main > 0


def token_counts(page: str | None) -> Counter | None:
    """(element, is word, is in a main element) -> tokens, for pages that mark their article themselves."""
    if not page or len(re.findall(r"<(?:article|main)\b", page, re.I)) != 1:
        return None
    counts: Counter = Counter()
    for element, text, _, main in read_page(page):
        words = len(text.split())
        if words:
            counts[element, True, main] += words
        elif not text.strip() and element not in MAIN:
            counts[element, False, main] += 1
    return counts


class Weights:
    """Learned weights: logarithms of how much more often a token occurs in articles than around them."""

    def __init__(self, counts: dict[tuple[str, bool, bool], int] | None = None):
        counts = counts or {}
        inside, outside = (sum(n for (_, _, main), n in counts.items() if main is side) + 2 for side in (True, False))
        self.words, self.tags = {}, {}
        for element, word in {(e, w) for e, w, _ in counts}:
            # One token more on both sides, so that rare tokens weigh little.
            odds = math.log((counts.get((element, word, True), 0) + 1) / inside) - math.log(
                (counts.get((element, word, False), 0) + 1) / outside)
            if word:
                self.words[element] = min(4.0, max(0.5, odds)) if element != "a" else min(0.5, max(-1.0, odds))
            else:
                self.tags[element] = min(-0.02, max(-2.0, odds))

    def of(self, element: str, words: int) -> float:
        return words * self.words.get(element, 0.1 if element == "a" else 1.0) if words else self.tags.get(element, -0.1)


def main_text(page: str | None, weights: Weights) -> str:
    """The text of the best region: blocks in page order with an empty line between them."""
    blocks: list[list[str]] = [[]]
    total = best = 0.0
    start = first = 0
    last = -1  # the best region is blocks first to last
    for element, text, ends, _ in read_page(page or ""):
        if ends and blocks[-1]:
            blocks.append([])
        if text:
            blocks[-1].append(text)
        if total <= 0:
            total, start = 0.0, len(blocks) - 1
        total += weights.of(element, len(text.split()))
        if total > best:
            best, first, last = total, start, len(blocks) - 1
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks[first:last + 1])
    return "\n\n".join(t for t in texts if t)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()
    known = BLOCKS | SPACES | NO_TEXT | {"a", "b", "i", "em", "strong", "span", "u", "code", "small", "sup", "sub"}
    for batch in batches:
        for page in batch[0]:
            total.update({k: n for k, n in (token_counts(page.as_py()) or {}).items() if k[0] in known})
    keys = list(total)
    yield pa.RecordBatch.from_pydict({
        "element": pa.array([k[0] for k in keys], pa.string()), "word": pa.array([k[1] for k in keys], pa.bool_()),
        "main": pa.array([k[2] for k in keys], pa.bool_()), "n": pa.array(list(total.values()), pa.int64())})


def fit(pages: DataFrame, sample: int = 2000, page: str = "html") -> Weights:
    """Learn from about ``sample`` pages, chosen by a hash, that mark their article with one element for it.

    Without such pages all words weigh 1 and all tags -0.1.
    """
    n = max(1, pages.count())
    chosen = pages.where(F.shiftrightunsigned(F.xxhash64(page), 11) / float(1 << 53) < sample / n).select(page)
    counts = chosen.mapInArrow(_count_tokens, "element string, word boolean, main boolean, n long").groupBy(
        "element", "word", "main").agg(F.sum("n").alias("n"))
    return Weights({(r.element, r.word, r.main): r.n for r in counts.collect()})  # elements of a fixed list


def extracted(page: Column, weights: Weights) -> Column:
    """:func:`main_text` for a column of HTML; an empty string for NULL and for pages without text."""

    @arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), weights) for p in pages], pa.string())

    return run(page)


def extract_text(pages: DataFrame, weights: Weights, page: str = "html") -> DataFrame:
    """``pages`` with the main text and n_chars, its length; columns text and n_chars are replaced."""
    name = free_name(pages, "main")
    return pages.withColumn(name, extracted(F.col(page), weights)).withColumns(
        {"text": F.col(name), "n_chars": F.char_length(name).cast("long")}).drop(name)
