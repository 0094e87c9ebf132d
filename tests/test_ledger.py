"""Finance reports against reference SQL, and pairs of payments against taking all candidates in order."""

import random
from datetime import datetime, timedelta

import pytest

from ledgerlake.operators.pairing import closest_pairs
from ledgerlake.operators.selection import exact_medians
from ledgerlake.plans import ledger, ledger_sql
from tests.compare import assert_matches_sql, duck_rows


def taken_in_order(candidates):
    """The pairs left when each (left, right) is taken unless one of the two is taken already."""
    lefts, rights, pairs = set(), set(), set()
    for left, right in candidates:
        if left not in lefts and right not in rights:
            lefts.add(left)
            rights.add(right)
            pairs.add((left, right))
    return pairs


def test_balances_match_sql(spark, medium_dir):
    assert_matches_sql(ledger.account_balance_history(spark, medium_dir), ledger_sql.ACCOUNT_BALANCE_HISTORY_SQL, medium_dir)


def test_volume_matches_sql(spark, medium_dir):
    assert_matches_sql(ledger.volume_at_all_levels(spark, medium_dir), ledger_sql.VOLUME_AT_ALL_LEVELS_SQL, medium_dir)


def test_medians_match_sql(spark, medium_dir):
    assert_matches_sql(ledger.exact_amount_medians(spark, medium_dir), ledger_sql.EXACT_AMOUNT_MEDIANS_SQL, medium_dir)


def test_medians_of_odd_values(spark):
    """Negative, equal, very large and missing values, one group with most of them."""
    pick = random.Random(8)
    values = [-(1 << 62), -70_000, -1, 0, 1, 5, 5, 32_768, 1 << 40, (1 << 62) - 1, None]
    rows = [(pick.choice(["a", "a", "a", "b", None]), pick.choice(values)) for _ in range(200)] + [("one", 7), ("none", None)]
    got = {r["Value"]: (r["rows"], r["median_sum"])
           for r in exact_medians(spark.createDataFrame(rows, "Value string, v long"), ["Value"], "v").collect()}
    groups = {k: sorted(v for g, v in rows if g == k and v is not None) for k in {"a", "b", None, "one"}}
    assert got == {k: (len(v), v[(len(v) - 1) // 2] + v[len(v) // 2]) for k, v in groups.items()}
    assert exact_medians(spark.createDataFrame([], "k int, v long"), ["k"], "v").collect() == []


def test_payments_pair_as_if_taken_one_by_one(spark, medium_dir):
    _, candidates = duck_rows(ledger_sql.PAYMENT_CANDIDATES_SQL, medium_dir)
    expected = taken_in_order((own, partner) for partner, own in candidates if own is not None)
    rows = ledger.partner_payment_matching(spark, medium_dir).collect()
    assert {(r["own_transaction_id"], r["partner_transaction_id"]) for r in rows if r["own_transaction_id"]} == expected
    assert sorted(r["partner_transaction_id"] for r in rows) == sorted({partner for partner, _ in candidates})


@pytest.mark.parametrize("step", [1, 6 * 3600, 24 * 3600])
def test_busy_amounts_and_equal_distances(spark, step):
    """Most events have one amount, and many are equally far apart or at the same moment."""
    pick = random.Random(step)
    start = datetime(2024, 3, 30)
    events = [(pick.choice([5, 5, 5, 7]), pick.random() < 0.5, i, start + timedelta(seconds=step * pick.randrange(12)))
              for i in range(60)]
    got = closest_pairs(spark.createDataFrame(events, "amount int, is_left boolean, id int, time timestamp_ntz"),
                        ["amount"], 24 * 3600).collect()
    candidates = sorted((abs((a[3] - b[3]).total_seconds()), a[2], b[2]) for a in events for b in events
                        if a[1] and not b[1] and a[0] == b[0] and abs(a[3] - b[3]) <= timedelta(days=1))
    assert {(r["left_id"], r["right_id"]) for r in got} == taken_in_order((a, b) for _, a, b in candidates)


def test_no_events(spark):
    empty = spark.createDataFrame([], "amount int, is_left boolean, id int, time timestamp_ntz")
    assert closest_pairs(empty, ["amount"], 60).count() == 0


def test_subtotals_are_formed_where_their_customers_are(spark, small_dir):
    """Repeated for every subtotal, a customer's rows must not be moved again."""
    plan = ledger.volume_at_all_levels(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(customer_id" in line and "region_level" in line]
