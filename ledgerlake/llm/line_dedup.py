"""Removing passages of several lines that other documents have as well.

Lines are hashed, and a rolling hash over line hashes gives every shortest passage its key: each line starts
one and ends one, so many lines that they hold enough words.  Keys are counted over the whole corpus.
Neighbouring shortest passages that the same documents share form one stretch, and stretches are cut into
chunks where the rolling hash says so.  Boundaries thus depend on the lines of a passage and on who shares
it, never on its place or on what surrounds it.  The first document keeps a repeated chunk; the others lose
its lines once their bytes have been compared with the kept ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.staging import free_name, stage

#: Rolling hashes are polynomials in this base, modulo a prime that fits a long.
BASE, PRIME = 1_000_003, (1 << 61) - 1
#: A stretch is cut before every shortest passage whose rolling hash is divisible by this.
CUT = 32


def shortest_passages(sizes: list[int], min_words: int, paragraph_words: int = 50) -> Iterator[tuple[int, int]]:
    """The first and last line of the shortest passages, given the number of words in each line.

    A passage has two lines with words or more and ``min_words`` words at least, or is one line that
    holds a whole paragraph: ``paragraph_words`` or more.
    """
    first = words = filled = 0
    for last, size in enumerate(sizes):
        if size >= paragraph_words:
            yield last, last
        words, filled, before = words + size, filled + (size > 0), first
        while filled > 1 and words >= min_words:
            yield first, last
            words, filled, first = words - sizes[first], filled - (sizes[first] > 0), first + 1
        if first and first == before:
            yield first - 1, last


class RollingHash:
    """Hashes of any run of lines, each from two sums over the line hashes before its ends."""

    def __init__(self, lines: list[str]):
        self.sums, self.powers = [0], [1]
        for line in lines:
            self.sums.append((self.sums[-1] * BASE + xxhash.xxh64_intdigest(line.encode())) % PRIME)
            self.powers.append(self.powers[-1] * BASE % PRIME)

    def key(self, first: int, last: int) -> int:
        return (self.sums[last + 1] - self.sums[first] * self.powers[last + 1 - first]) % PRIME


def passages(text: str | None, min_words: int, paragraph_words: int = 50) -> list[tuple[int, int, int]]:
    """First line, last line and key of the shortest passages of a text, in the order of their lines."""
    lines = text.split("\n") if text else []
    found = sorted(set(shortest_passages([len(line.split()) for line in lines], min_words, paragraph_words)))
    rolling = RollingHash(lines) if found else None
    return [(a, b, rolling.key(a, b)) for a, b in found]


def chunks(text: str | None, shared: dict[int, tuple[int, bool]], min_words: int, paragraph_words: int = 50) -> list[dict]:
    """The repeated chunks of a text: lines, key, and the bytes if the text's document is the one that keeps them.

    ``shared`` maps the keys of repeated shortest passages to a fingerprint of the documents that have them
    and to whether this document is the first of those.
    """
    out, owners = [], None
    for first, last, key in passages(text, min_words, paragraph_words):
        before, owners = owners, shared.get(key)
        if owners is None:
            continue
        if owners != before or key % CUT == 0 or first > out[-1]["last"]:
            out.append({"first": first, "last": last, "own": owners[1]})
        else:
            out[-1]["last"] = max(last, out[-1]["last"])
    if out:
        lines = text.split("\n")
        rolling = RollingHash(lines)
        for c in out:
            c["key"] = rolling.key(c["first"], c["last"])
            c["body"] = "\n".join(lines[c["first"]:c["last"] + 1]) if c.pop("own") else None
    return out


def _keys(text: Column, min_words: int, paragraph_words: int) -> Column:
    @arrow_udf("array<long>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({key for _, _, key in passages(t.as_py(), min_words, paragraph_words)}) for t in texts],
                        pa.list_(pa.int64()))

    return run(text)


def _chunks(text: Column, shared: Column, min_words: int, paragraph_words: int) -> Column:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("key", pa.int64()), ("body", pa.string())]))

    @arrow_udf("array<struct<first: int, last: int, key: long, body: string>>")
    def run(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array([chunks(t.as_py(), {k["key"]: (k["readers"], k["own"]) for k in own.as_py()}, min_words, paragraph_words)
                         for t, own in zip(texts, keys)], kind)

    return run(text, shared)


def remove_chunks(text: str | None, found: list[dict] | None) -> tuple[str | None, int]:
    """The text without the chunks whose lines equal the kept ``body`` byte for byte; and the lines removed."""
    if text is None or not found:
        return text, 0
    lines, gone = text.split("\n"), set()
    for c in found:
        if "\n".join(lines[c["first"]:c["last"] + 1]) == c["body"]:
            gone.update(range(c["first"], c["last"] + 1))
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def _without(text: Column, found: Column) -> Column:
    @arrow_udf("text string, removed_lines int")
    def run(texts: pa.Array, own: pa.Array) -> pa.Array:
        rest = [remove_chunks(t.as_py(), c.as_py()) for t, c in zip(texts, own)]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in rest], pa.string()),
                                           pa.array([n for _, n in rest], pa.int32())], ["text", "removed_lines"])

    return run(text, found)


def drop_repeated_passages(docs: DataFrame, min_words: int = 10, paragraph_words: int = 50, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``docs`` with ``text`` lacking passages that an earlier document has, and removed_lines (their lines).

    The document with the smallest id keeps every copy of its own.  A text may become empty.  Rows with a
    NULL id or text stay as they are; rows that share the id of the keeper keep the passage as well.  An
    empty table gives an empty table.
    """
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    found = stage(texts.select("doc", F.explode(_keys(F.col("body"), min_words, paragraph_words)).alias("key")), "passages")
    # Both tables of keys are written before they are joined: Spark splits a join's busy keys only if nothing but
    # the exchange stands between a table and the join.
    shared = stage(found.groupBy("key").agg(
        F.min("doc").alias("keeper"), F.max("doc").alias("other"), F.bit_xor(F.xxhash64("doc")).alias("readers")).where(
        "keeper < other").drop("other"), "shared")
    by_doc = found.join(shared, "key").groupBy("doc").agg(
        F.collect_set(F.struct("key", "readers", (F.col("doc") == F.col("keeper")).alias("own"))).alias("shared"))
    own_chunks = _chunks(F.col("body"), F.col("shared"), min_words, paragraph_words)
    repeated = stage(texts.join(by_doc, "doc").select("doc", F.explode(own_chunks).alias("c")).select("doc", "c.*"), "chunks")
    kept = stage(repeated.where("body IS NOT NULL").groupBy("key").agg(F.min("body").alias("body")), "kept")
    lost = repeated.where("body IS NULL").drop("body").join(kept, "key").groupBy("doc").agg(
        F.collect_list(F.struct("first", "last", "body")).alias("chunks"))
    own, new = free_name(docs, "own"), free_name(docs, "new")
    marked = docs.join(lost.select(F.col("doc").alias(own), F.col("chunks").alias(new)), F.col(doc_id) == F.col(own), "left")
    return marked.withColumn(new, _without(F.col(text), F.col(new))).withColumns(
        {text: F.col(f"{new}.text"), "removed_lines": F.col(f"{new}.removed_lines")}).drop(own, new)
