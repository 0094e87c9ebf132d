"""Stretches of a text that repeat the same words over and over, such as ``buy now buy now buy now buy now``.

A run is a stretch of words in which words ``period`` apart are equal, at least :data:`TIMES` periods
long, that neither neighbour extends.  Comparing every word with those after it would take quadratic
time, so for each scale 1, 2, 4, ... only some positions are looked at:

* Windows of ``scale`` words get a hash.  A position is selected if the smallest hash among the windows
  that start in the next ``scale`` words belongs to the first or the last of them.  That depends on the
  ``2 * scale`` words from there on alone, so equal stretches have equal selections.
* A run whose period is between the scale and twice the scale contains a selected position that comes
  again one period later.  So the distance to the next selected position with the same words is the
  only period to try there, and comparing words outwards from it gives the run.
* Windows inside runs of at most a quarter of the scale are left out of the selection, which would
  be crowded there.  The smaller scales have found those runs already.

Every scale takes time in proportion to the words of texts long enough for it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.tokens import by_bytes

#: The least length of a run in periods and in words.
TIMES, LEAST_WORDS = 4, 6
COMPARED_AT_ONCE = 1 << 18
_LEFT_OUT = np.uint64(2 ** 64 - 1)
_RUNS = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                   ("collapsed", pa.string())])


def _hashes(names: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random number below the largest 64-bit one for each name."""
    x = names.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(1)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the stretches from start to before end."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _selected(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The selected positions, from the names of all windows of ``scale`` words and the runs known so far."""
    hashes = _hashes(names)
    start, end, period = runs
    inside = (TIMES * period <= scale) & (end - start >= scale) & (end - scale < len(names))
    hashes[_covered(start[inside], end[inside] - scale + 1, len(names))] = _LEFT_OUT
    least, width = hashes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    first, last = hashes[:-scale], hashes[scale:]
    least = np.minimum(least[:len(last)], last)
    return np.flatnonzero(((least == first) | (least == last)) & (least != _LEFT_OUT))


def _matching(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, block: int) -> np.ndarray:
    """How many words in a row, from ``at`` in direction ``step``, equal the word one period later."""
    found, offsets = np.zeros(len(at), np.int64), np.arange(block) * step
    rows = max(1, COMPARED_AT_ONCE // block)
    for first in range(0, len(at), rows):
        open_ = np.arange(first, min(first + rows, len(at)))
        while len(open_):
            x = (at[open_] + found[open_] * step)[:, None] + offsets
            differs = words.take(x, mode="clip") != words.take(x + period[open_, None], mode="clip")
            ends = differs.any(axis=1)
            found[open_] += np.where(ends, differs.argmax(axis=1), block)
            open_ = open_[~ends]
    return found


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """All runs of at least :data:`TIMES` periods in texts of numbered words, longest text first.

    Returns start, end and period as rows; places count over all texts, each of which is
    preceded by one place.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    # Numbers that occur once stand between the texts, so nothing matches across them.
    borders = iter(range(-1, -len(texts) - 2, -1))
    words = np.concatenate([part for t in texts for part in ([next(borders)], t)] + [[next(borders)]]).astype(np.int64)
    names, scale, runs = pd.factorize(words)[0], 1, np.zeros((3, 0), np.int64)
    while len(lengths) and lengths[0] >= TIMES * scale:
        lengths = lengths[lengths >= TIMES * scale]
        size = int(lengths.sum()) + len(lengths) + 1
        names = names[:size - scale + 1]
        pairs = pd.factorize(names[:-scale] * np.int64(len(words) + 1) + names[scale:])[0]
        chosen = _selected(names, scale, runs)
        chosen = chosen[np.argsort(pairs[chosen], kind="stable")]
        period, again = np.diff(chosen), np.diff(pairs[chosen]) == 0
        again &= (period >= scale) & (period < 2 * scale)
        at, period = chosen[:-1][again], period[again]
        if len(at):
            order = np.lexsort((at, period))
            at, period = at[order], period[order]
            # Places of one run follow each other closely: compare outwards from the whole stretch once.
            new = np.r_[True, (np.diff(period) != 0) | (np.diff(at) > 2 * scale)]
            first, last, period = at[new], at[np.r_[new[1:], True]] + 2 * scale, period[new]
            start = first - _matching(words, first - 1, period, -1, max(scale, 8))
            end = last + _matching(words, last, period, 1, max(scale, 8)) + period
            found = np.array([start, end, period])[:, end - start >= TIMES * period]
            runs = np.concatenate([runs, np.unique(found, axis=1)], axis=1)
        names, scale = pairs, 2 * scale
    return runs


def _collapse(contents: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs, as rows of start, length and period, and its words without the repeats."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    # bytes.split() knows exactly the ASCII white space: space and the characters 9 to 13.
    words = [c.split() for c in contents]
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    start, end, period = find_runs([np.fromiter(map(numbers.__getitem__, words[i]), np.int64, len(words[i]))
                                    for i in order])
    long_enough = end - start >= LEAST_WORDS
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    places = np.cumsum([1, *(len(words[i]) + 1 for i in order)])
    kept = ~_covered(start + period, end, int(places[-1]))
    by_place = np.lexsort((period, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    cuts = np.searchsorted(start, places)
    results = [None] * len(words)
    for rank, i in enumerate(order):
        own, place = slice(cuts[rank], cuts[rank + 1]), places[rank]
        runs = np.stack([start[own] - place, end[own] - start[own], period[own]], axis=1)
        left = compress(words[i], kept[place:place + len(words[i])].tolist()) if len(runs) else words[i]
        results[i] = runs, b" ".join(left)
    yield from results


def repeated_runs(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, bytes]]:
    """As :func:`_collapse`, for any number of texts; a NULL text has no words."""
    for contents in by_bytes(((text or "").encode() for text in texts)):
        yield from _collapse(contents)


def collapse_runs(text: Column) -> Column:
    """A struct of ``runs`` (array of start, length and period, by start, then period) and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0.  ``collapsed`` has the words, joined by
    one space, without those that any run repeats: the first period of a run stays unless another run
    repeats it.  NULL, empty and blank texts have no runs and an empty ``collapsed``.
    """

    @arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            results = list(repeated_runs(v.as_py() for v in values))
            rows = np.concatenate([np.zeros((0, 3), np.int64), *(r for r, _ in results)])
            ends = pa.array(np.cumsum([0, *(len(r) for r, _ in results)]), pa.int32())
            spans = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(_RUNS[0].type.value_type))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, spans),
                                              pa.array([c for _, c in results], pa.binary()).cast(pa.string())], fields=list(_RUNS))

    return run(text)
