"""Runs of repeated words against comparing all words with each other."""

import random

from pyspark.sql import functions as F

from ledgerlake.llm.periodic_runs import collapse_runs, repeated_runs


def runs_by_comparing(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(pick):
    words, letters = [], "abcde"[:pick.randint(1, 5)]
    for _ in range(pick.randint(0, 8)):
        root = [pick.choice(letters) for _ in range(pick.choice([1, 1, 2, 3, 5, 9, 17]))]
        # Some roots repeat themselves inside.
        root = root[:2] * pick.randint(0, 5) + root
        words += [root[i % len(root)] for i in range(pick.randint(1, 6 * len(root)))]
    return pick.choice([" ", "\n", "\t \x0b"]).join(words)


def test_all_runs_are_found():
    pick = random.Random(7)
    texts = [made_up_text(pick) for _ in range(1500)]
    for text, (runs, collapsed) in zip(texts, repeated_runs(texts), strict=True):
        expected = runs_by_comparing(text.split())
        assert [tuple(r) for r in runs.tolist()] == expected
        assert collapsed.decode() == without_repeats(text.split(), expected)


def test_long_runs():
    one, two = repeated_runs(["a " * 300_000, "a b " * 100_000 + "c"])
    assert one[0].tolist() == [[0, 300_000, 1]] and one[1] == b"a"
    assert two[0].tolist() == [[0, 200_000, 2]] and two[1] == b"a b c"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "go " * 5), (5, "go " * 6), (5, "go " * 6),
                                  (None, "été x été x")], "runs int, text string")
    found = docs.select("runs", collapse_runs(F.col("text")).alias("found"))
    rows = {(r["runs"], tuple(map(tuple, r["found"]["runs"])), r["found"]["collapsed"]) for r in found.collect()}
    assert rows == {(1, (), ""), (2, (), ""), (3, (), ""), (4, (), "go go go go go"), (5, ((0, 6, 1),), "go"),
                    (None, (), "été x été x")}
    assert docs.where("false").select(collapse_runs(F.col("text"))).count() == 0
