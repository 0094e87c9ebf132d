"""Finding benchmark items in training documents, also when they were edited.

1. *Seeds.*  The pairs of neighbouring words of the test items are looked up in all documents and counted.
2. *Places.*  An alignment that scores enough has a known number of the item's pairs, so it also has some
   of any selection that leaves few enough out.  Each item leaves out its most frequent pairs.  Places
   where enough of the others lie at about the same distance in a document and in the item are compared.
   No alignment with the wanted score is missed, however often it occurs.
3. *Alignment.*  Smith-Waterman on words scores the place: +1 for an equal word, -1 for a
   changed, added or missing one, divided by the item's length.  Verbatim copies score 1.  Short items
   need a higher score than long ones, up to a verbatim copy.

Test items are handled in blocks of bounded size, each against all documents.  Tasks send
back counts and matches; texts are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.staging import free_name

SEED_WORDS = 2
#: Shorter items are never looked for.
LEAST_WORDS = 3
#: A match scores this much at least, or all of a shorter item: sentences often share a few words in a row.
LEAST_SCORE = 7
#: The part of the pairs in every good alignment that a place needs among an item's less frequent pairs.
NEEDED = 0.3
#: Items of a block: their texts and seeds go to every task.
BLOCK_ITEMS = 5_000
MATCHES = "array<struct<item_id: long, score: double, first_word: int, last_word: int>>"
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores."""
    return _WORD.findall((text or "").lower())


class Items:
    """A block of test items, prepared for the search."""

    def __init__(self, items: list[tuple[int, str | None]], least: float):
        self.vocabulary: dict[str, int] = defaultdict(count(1).__next__)
        self.items = []
        for item_id, text in items:
            words = np.array([self.vocabulary[w] for w in words_of(text)], np.int64)
            if len(words) >= LEAST_WORDS:
                self.items.append((item_id, words))
        self.vocabulary = dict(self.vocabulary)
        self.lengths = np.array([len(words) for _, words in self.items], np.int64)
        keys = [self.keys(words) for _, words in self.items]
        self.seeds, seed = np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]), return_inverse=True)
        sizes = np.array([len(k) for k in keys], np.int64)
        self.of_item = np.split(seed, np.cumsum(sizes)[:-1]) if keys else []
        # With `score` points of `length` an alignment has at most length - score edits, and so many pairs or more.
        self.score = np.maximum(np.ceil(least * self.lengths).astype(np.int64), np.minimum(self.lengths, LEAST_SCORE))
        self.edits = self.lengths - self.score
        self.pairs = np.maximum(1, self.score - 1)
        self.select({})
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seeds & np.uint64((1 << 20) - 1)] = True

    @staticmethod
    def keys(words: np.ndarray) -> np.ndarray:
        """One hash for each n-gram of word numbers."""
        n = max(0, len(words) - SEED_WORDS + 1)
        key = np.zeros(n, np.uint64)
        for i in range(SEED_WORDS):
            key = (key ^ words[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key

    def encode(self, text: str | None) -> np.ndarray:
        """The text's words as numbers; 0 stands for words that no item has."""
        get = self.vocabulary.get
        return np.array([get(w, 0) for w in words_of(text)], np.int64)

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a text that have a seed, and the seeds' numbers."""
        keys = self.keys(words)
        at = np.flatnonzero(self.maybe[keys & np.uint64((1 << 20) - 1)])
        if not len(at) or not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        seed = np.minimum(np.searchsorted(self.seeds, keys[at]), len(self.seeds) - 1)
        same = self.seeds[seed] == keys[at]
        return at[same], seed[same]

    def select(self, found: dict[int, int]) -> None:
        """Choose each item's less frequent pairs, given how often each occurs in all documents."""
        frequency = np.array([found.get(i, 0) for i in range(len(self.seeds))], np.int64)
        self.needed = np.ceil(NEEDED * self.pairs).astype(np.int64)
        seed, owner, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, own in enumerate(self.of_item):
            # A good alignment has `pairs` of them: without the rest of those, `needed` are left.
            chosen = np.argsort(frequency[own], kind="stable")[:len(own) - int(self.pairs[i] - self.needed[i])]
            seed.append(own[chosen])
            owner.append(np.full(len(chosen), i))
            place.append(chosen)
        seeds = np.concatenate(seed)
        order = np.argsort(seeds, kind="stable")
        self.owner, self.place = np.concatenate(owner)[order], np.concatenate(place)[order]
        self.first = np.searchsorted(seeds[order], np.arange(len(self.seeds) + 1))

    def places(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items and the parts of a text that hold all their good alignments."""
        at, seed = self.hits(words)
        n = np.diff(self.first)[seed]
        if not n.sum():
            return
        entry = np.repeat(self.first[seed] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        owner, shift = self.owner[entry], np.repeat(at, n) - self.place[entry]
        order = np.lexsort((shift, owner))
        owner, shift = owner[order], shift[order]
        # Edits move the pairs of one alignment apart by their number at most.
        last = np.arange(len(owner)) + self.needed[owner] - 1
        inside = np.flatnonzero(last < len(owner))
        last = last[inside]
        near = (owner[last] == owner[inside]) & (shift[last] - shift[inside] <= self.edits[owner[inside]])
        owner, low, high = owner[inside[near]], shift[inside[near]], shift[last[near]]
        if not len(owner):
            return
        low, high = low - self.edits[owner], high + self.lengths[owner] + self.edits[owner]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (low[1:] > high[:-1])]
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(owner)] - 1
        yield from zip(owner[starts].tolist(), np.maximum(0, low[starts]).tolist(), high[ends].tolist())

    def matches(self, text: str | None) -> list[dict]:
        """The best alignment of every item that scores enough in a text."""
        words = self.encode(text)
        best: dict[int, dict] = {}
        for i, low, high in self.places(words):
            item_id, item = self.items[i]
            score, end = align(item, words[low:high])
            if score >= self.score[i] and score / len(item) > best.get(item_id, {"score": 0})["score"]:
                _, back = align(item[::-1], words[low:low + end][::-1])
                best[item_id] = {"item_id": item_id, "score": score / len(item), "first_word": low + end - back,
                                 "last_word": low + end - 1}
        return list(best.values())


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and the position after its last word in ``words``."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    score, end = 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, 1, -1))
        # Words that only the document has: each costs 1.
        row = np.maximum.accumulate(new + steps) - steps
        if row.max() > score:
            score, end = int(row.max()), int(row.argmax())
    return score, end


def _count_seeds(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch[0]:
                found.update(items.hits(items.encode(text.as_py()))[1].tolist())
        yield pa.RecordBatch.from_pydict({"seed": pa.array(list(found), pa.int32()),
                                          "n": pa.array(list(found.values()), pa.int64())})

    return run


def _matches(text: Column, items: Items) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()),
                               ("last_word", pa.int32())]))

    @arrow_udf(MATCHES)
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([items.matches(t.as_py()) for t in texts], kind)

    return run(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", name: str = "matches") -> DataFrame:
    """``docs`` with an array of the test items found in each text (replacing a column ``name``).

    A match has item_id, score (``least`` to 1) and the first and last word of the document that it
    covers.  An item that occurs several times is listed once, with its best place.  Items with
    fewer than three words are never looked for; NULL and empty texts have no match.
    """
    found = []
    rows = benchmark.where(F.col(item_id).isNotNull()).select(item_id, item_text).toLocalIterator()
    while block := list(islice(rows, BLOCK_ITEMS)):
        items = Items([tuple(r) for r in block], least)
        counts = docs.select(text).mapInArrow(_count_seeds(items), "seed int, n long").groupBy("seed").agg(F.sum("n"))
        items.select(dict(map(tuple, counts.collect())))  # at most the seeds of a block
        found.append(_matches(F.col(text), items))
    if not found:
        return docs.withColumn(name, F.array().cast(MATCHES))
    return docs.withColumn(name, F.concat(*found))


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, doc_id: str = "doc_id") -> DataFrame:
    """One row for every document and test item found in it: doc_id, item_id, score and place."""
    found = benchmark_matches(docs.select(doc_id, "text"), benchmark, least)
    return found.select(doc_id, F.explode("matches").alias("m")).select(doc_id, "m.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents in which no test item was found, with their columns as they are."""
    name = free_name(docs, "matches")
    return benchmark_matches(docs, benchmark, least, name=name).where(F.size(name) == 0).drop(name)
