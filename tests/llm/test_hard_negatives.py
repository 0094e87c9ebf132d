"""Hard negatives against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import hard_negatives
from ledgerlake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def by_scoring_all(rows, every):
    usable = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = min(usable.get(key, (label, vector)), (label, vector))
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, (label, v) in usable.items()}
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k) for k, (_, v) in whole.items() if k != anchor)
        for score, positive in [x for x in scored if whole[x[1]][0] == label][:5]:
            fits = [(s, k) for s, k in scored if whole[k][0] != label and -50 * score <= -100 * s <= -95 * score][:3]
            found |= {(anchor, positive, i, k, -score, -s) for i, (s, k) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("dims", [1, 3, 16])
def test_same_rows_as_scoring_every_pair(spark, monkeypatch, dims):
    pick = random.Random(dims)
    # Whole eighths make many equal scores; a few vectors are repeated, and one label has most rows.
    rows = [(i, [pick.randint(-8, 8) / 8 for _ in range(dims)], pick.choice([0, 0, 0, 1, 2]), "x", 1) for i in range(300)]
    rows += [(i + 300, rows[i][1], rows[i + 1][2], "x", 1) for i in range(40)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == by_scoring_all(rows, 10) and len(found) == len(set(found))


def test_blocks_hand_their_floors_on():
    pick = random.Random(1)
    vectors = [[pick.randint(-9, 9) for _ in range(8)] for _ in range(500)]
    ids, labels = hard_negatives.np.arange(500), hard_negatives.np.zeros(500, int)
    data = hard_negatives.np.array(vectors, float)
    blocks = [hard_negatives.Block(ids[i:i + 60], labels[i:i + 60], data[i:i + 60]) for i in range(0, 500, 60)]
    windows = [{"positive_id": 1, "positive_score": 0, "low": -50.0, "high": 40.0},
               {"positive_id": 2, "positive_score": 0, "low": 1e6, "high": 2e6}]
    found = list(hard_negatives._partners(blocks, 0, 0, data[0], windows, True, 4))
    scores = sorted((-int(data[0] @ v), i) for i, v in enumerate(data) if i)
    assert [(p[4], p[3]) for p in found] == [(-s, i) for s, i in scores if -50 <= -s <= 40][:4]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1, None, None), (0, [1.0, 0.5], 1, None, None), (1, [1.0, 0.5], 1, None, None),
            (2, [0.9, 0.3], 2, None, None), (3, [0.7], 2, None, None), (4, [nan, 1.0], 2, None, None), (5, None, 2, None, None),
            (6, [1.0, 1.0], None, None, None), (7, [inf, 1.0], 2, None, None), (8, [None, 1.0], 2, None, None),
            (None, [1.0, 1.0], 2, None, None), (9, [], 2, None, None), (10, [0.0, 0.0], 3, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == by_scoring_all(rows, 10)
    assert mine_hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0
