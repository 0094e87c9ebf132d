"""Near duplicates against a brute-force search over all pairs."""

import numpy as np
import pytest
import xxhash

from ledgerlake.llm import simhash
from ledgerlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string"


def plain_fingerprint(text, words=4):
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(prints, distance):
    """Smallest position reachable from each one, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                if (prints[i] ^ prints[j]).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_match_their_definition():
    for text in ("", None, "one", "One  two\tTHREE", "a b c d e f g a b c d É é", "x " * 50):
        assert simhash.text_fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_links_join_what_brute_force_joins(spark, distance):
    # Made-up fingerprints: random ones, some with a few bits flipped, and one large tight group.
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    prints = [int(x) for x in base]
    for x in base[:30]:
        for _ in range(3):
            prints.append(int(x) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False)))
    prints += [int(base[0]) ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)]
    prints = sorted(set(prints))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    edges = simhash.links(spark.createDataFrame(rows, "print long, doc long"), distance)
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert [found.get(i, i) for i in range(len(prints))] == groups_of(prints, distance)


def test_copies_empty_texts_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "en"), (3, text.replace("word7 ", "other "), "en"), (9, text.upper(), None), (1, None, "en"),
            (2, "", "en"), (2, "", "en"), (7, " \n", "de"), (8, "something else entirely here", "en"), (None, text, "en")]
    out = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    got = {r["doc_id"]: r["component_id"] for r in out}
    assert got == {5: 3, 3: 3, 9: 3, 1: 1, 2: 1, 7: 1, 8: 8, None: 3}
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 8] and kept.columns == ["doc_id", "text", "lang"]


def test_texts_that_share_an_id_are_judged_alone(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(400)) for w in ("word", "other"))
    rows = spark.createDataFrame([(3, text, "en"), (5, text.replace("word7 ", "new "), "en"), (5, other, "en")], SCHEMA)
    assert {(r["doc_id"], r["text"]) for r in simhash.keep_one_per_group(rows).collect()} == {(3, text), (5, other)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    assert found == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1200)}
