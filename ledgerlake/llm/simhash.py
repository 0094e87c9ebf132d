"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

*Fingerprint.*  Texts are lower-cased (A-Z), cut into words at ASCII white space
and into shingles of consecutive words; a fingerprint bit is set when more than
half of the shingles' 64-bit hashes have it set.

*Search.*  A fingerprint is embedded as the bit counts of its 32 two-bit
segments.  The Manhattan distance between two such vectors never exceeds the
number of differing bits.  The vector is cut into ``max_distance + 3`` ranges of
segments.  Two vectors at a Manhattan distance of ``max_distance`` or less agree
in at least three ranges, so each choice of three ranges gives a grid whose
cells hold every wanted pair at least once.  Members of a cell are then compared
bit by bit.

*Size.*  Equal fingerprints are reduced to one before the search.  A small cell
reports each link once over all grids; a large one reports only as many links as
join its members into the same groups, so a large group of near copies never
turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.staging import free_name, stage

SEGMENTS = 32
SHARED_RANGES = 3
SMALL_CELL = 16
_LOW_BITS = 0x5555555555555555


def text_fingerprint(text: str | None, words: int) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    shingles = tokens
    if words > 1:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    ones = np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    for i in range(0, n, 1 << 20):
        part = hashes[i:i + (1 << 20)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """The fingerprint of a text column as a (signed) long; texts without a word get 0."""

    @arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        values = np.fromiter((text_fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return run(text)


def segment_counts(value: Column) -> Column:
    """The bit counts (0 to 2) of the 32 two-bit segments, packed in a long."""
    low = F.lit(_LOW_BITS)
    left, right = F.shiftrightunsigned(value, 1).bitwiseAND(low), value.bitwiseAND(low)
    return F.shiftleft(left.bitwiseAND(right), 1).bitwiseOR(left.bitwiseXOR(right))


def grids(max_distance: int) -> tuple[list[int], list[int]]:
    """Bit masks of the ranges of segments, and of every choice of three ranges."""
    n = max_distance + SHARED_RANGES
    if not 0 <= max_distance or n > SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - SHARED_RANGES}")
    cuts = [2 * (i * SEGMENTS // n) for i in range(n + 1)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return ranges, [a | b | c for a, b, c in combinations(ranges, SHARED_RANGES)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _joining_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """For positions in ``prints``: a position and later ones it links to, until its groups hold together."""
    left = np.arange(len(prints))
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            one = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[one]) <= max_distance
            if near.any():
                yield one, left[near]
                front.extend(left[near])
                left = left[~near]


def _link_cells(max_distance: int):
    """Links between the members of each cell; rows come sorted by cell."""
    ranges, choices = grids(max_distance)
    ranges = np.array(ranges, np.uint64)
    first_grid = {sum(1 << i for i in c): k for k, c in enumerate(combinations(range(len(ranges)), SHARED_RANGES))}

    def counts(x: np.ndarray) -> np.ndarray:
        low = np.uint64(_LOW_BITS)
        return x - ((x >> np.uint64(1)) & low)

    def smallest_grid(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of the first grid that puts both in one cell."""
        agree = ((counts(x) ^ counts(y))[:, None] & ranges) == 0
        rank = np.cumsum(agree, axis=1)
        bits = ((agree & (rank <= SHARED_RANGES)) << np.arange(len(ranges))).sum(1)
        return np.array([first_grid[b] for b in bits.tolist()], np.int64)

    def links(grid: np.ndarray, cell: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, (grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])])
        sizes = np.diff(np.r_[starts, len(grid)])
        size = np.repeat(sizes, sizes)
        number = np.repeat(np.arange(len(starts)), sizes)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        members = np.flatnonzero((size > 1) & (size <= SMALL_CELL))
        for step in range(1, SMALL_CELL):
            members = members[members + step < len(grid)]
            members = members[number[members + step] == number[members]]
            if not len(members):
                break
            near = members[np.bitwise_count(prints[members] ^ prints[members + step]) <= max_distance]
            near = near[smallest_grid(prints[near], prints[near + step]) == grid[near]]
            left.append(near)
            right.append(near + step)
        for k in np.flatnonzero(sizes > SMALL_CELL):
            for one, others in _joining_links(prints[starts[k]:starts[k] + sizes[k]], max_distance):
                left.append(np.full(len(others), starts[k] + one))
                right.append(starts[k] + others)
        return np.concatenate(left), np.concatenate(right)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> pa.RecordBatch:
            grid, cell, prints = (table[c].to_numpy() for c in ("grid", "cell", "print"))
            i, j = links(grid, cell, prints.view(np.uint64))
            ids = table["doc"].combine_chunks()
            return pa.record_batch([ids.take(pa.array(i)), ids.take(pa.array(j))], ["a", "b"])

        held: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            grid, cell = table["grid"].to_numpy(), table["cell"].to_numpy()
            # The last cell may go on in the next batch.
            earlier = np.flatnonzero((grid != grid[-1]) | (cell != cell[-1]))
            cut = int(earlier[-1]) + 1 if len(earlier) else 0
            if held and (cut or held[-1]["grid"][-1] != table["grid"][0] or held[-1]["cell"][-1] != table["cell"][0]):
                yield linked(pa.concat_tables([*held, table.slice(0, cut)]))
                held = []
            elif cut:
                yield linked(table.slice(0, cut))
            held.append(table.slice(cut))
        if held:
            yield linked(pa.concat_tables(held))

    return run


def links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """(a, b) ids of distinct fingerprints that differ in ``max_distance`` bits or fewer.

    ``prints`` has one row per fingerprint: print (long) and doc (its id).  Every such
    pair is listed or joined by a chain of listed pairs.
    """
    masks = grids(max_distance)[1]
    counted = prints.select("print", "doc", segment_counts(F.col("print")).alias("counts"))
    cells = counted.select("print", "doc", F.explode(F.array(*[
        F.struct(F.lit(k).alias("grid"), F.col("counts").bitwiseAND(F.lit(_signed(m))).alias("cell"))
        for k, m in enumerate(masks)])).alias("at")).select("at.grid", "at.cell", "print", "doc")
    id_type = prints.schema["doc"].dataType.simpleString()
    return cells.repartition("grid", "cell").sortWithinPartitions("grid", "cell").mapInArrow(
        _link_cells(max_distance), f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    The component is the smallest id among the documents reachable over links of at most
    ``max_distance`` differing bits, the document itself included.  Texts without a word
    (NULL, empty) share fingerprint 0 and so one component.  Rows with a repeated or NULL
    id are kept; a NULL id never names a component that has another id.
    """
    prints = stage(docs.select(F.col(doc_id).alias("doc"), fingerprint(F.col(text), words).alias("print")),
                   "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc").alias("doc"))
    # Fingerprints are linked, not ids: texts that share an id are no copies of each other.
    joined = connected_components(links(distinct.where("doc is not null").select(
        "print", F.col("print").alias("doc")), max_distance), "a", "b")
    grouped = distinct.join(joined, distinct["print"] == joined["node"], "left").select(
        "print", "doc", F.coalesce("component", "print").alias("group"))
    labels = stage(grouped.join(grouped.groupBy("group").agg(F.min("doc").alias("component")), "group").select(
        "print", "component"), "components")
    return prints.join(labels, "print").select(
        F.col("doc").alias(doc_id), F.col("print").alias("fingerprint"), F.col("component").alias("component_id"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4,
                       max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that name their group of near duplicates: one document of each.

    Rows that repeat the kept id with a text of the group all stay; rows without an id stay too.
    """
    groups = near_duplicates(docs, doc_id, text, words, max_distance)
    own, gone = free_name(docs, "own"), free_name(docs, "gone")
    dropped = groups.where(F.col(doc_id) != F.col("component_id")).groupBy(F.col(doc_id).alias(own)).agg(
        F.collect_set("fingerprint").alias(gone))
    # An id may have other texts too, so its rows are told apart by fingerprint.
    again = fingerprint(F.when(F.col(gone).isNotNull(), F.col(text)), words)
    return docs.join(dropped, F.col(doc_id) == F.col(own), "left").where(
        F.col(gone).isNull() | ~F.array_contains(gone, again)).drop(own, gone)
