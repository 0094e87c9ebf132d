"""Differences between table versions against reference SQL and small made-up versions."""

from ledgerlake.operators.difference import differing_rows
from ledgerlake.plans import differences
from tests.compare import assert_matches_sql


def test_mart_difference_matches_sql(spark, medium_dir):
    assert_matches_sql(differences.snapshot_difference(spark, medium_dir), differences.SNAPSHOT_DIFFERENCE_SQL, medium_dir)


def compare(spark, old, new):
    versions = [spark.createDataFrame(rows, "k1 string, k2 int, n int, total int") for rows in (old, new)]
    found = differing_rows(*versions, ["k1", "k2"], ["n", "total"])
    return {(r["k1"], r["k2"], r["change"], r["old"] and tuple(r["old"]), r["new"] and tuple(r["new"])) for r in found.collect()}


def test_added_removed_and_changed(spark):
    old = [("a", 1, 1, 1), (None, 1, 5, 5), ("b", None, 2, None), ("gone", 1, 1, 1), ("same", 1, None, None)]
    new = [("a", 1, 1, 2), (None, 1, 6, 5), ("b", None, None, 2), ("here", 1, None, None), ("same", 1, None, None)]
    found = compare(spark, old, new)
    assert found == {("a", 1, "changed", (1, 1), (1, 2)), (None, 1, "changed", (5, 5), (6, 5)),
                     ("b", None, "changed", (2, None), (None, 2)), ("gone", 1, "removed", (1, 1), None),
                     ("here", 1, "added", None, (None, None))}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert compare(spark, new, old) == {(a, b, swapped[change], n, o) for a, b, change, o, n in found}


def test_equal_and_empty_versions(spark):
    rows = [("a", 1, 1, 1), (None, None, None, None)]
    assert compare(spark, rows, rows[::-1]) == set()
    assert compare(spark, [], []) == set()
    assert len(compare(spark, [], rows)) == 2
