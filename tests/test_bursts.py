"""Bursts of activity against reference SQL, and kept current through late and corrected transactions (made-up rows)."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans import bursts, silver
from ledgerlake.schemas import FACT_TRANSACTION
from ledgerlake.session import new_run_dir
from ledgerlake.sources.snapshots import SnapshotTable
from ledgerlake.streaming.silver_stream import BurstReporter
from tests.compare import assert_matches_sql
from tests.rows import feed, golden

START = datetime(2024, 2, 28, 22, 0)


def fact_rows(spark, moves):
    """A fact of (id, account, minutes after the start or None, valid) with an amount of 1.10 each."""
    rows = [(i, account, None if at is None else START + timedelta(minutes=at), Decimal("1.10"), valid, True, True)
            for i, account, at, valid in moves]
    known = spark.createDataFrame(rows, "transaction_id int, account_id int, transaction_date timestamp_ntz, "
                                        "amount decimal(18,2), is_valid_account boolean, is_valid_amount boolean, "
                                        "is_valid_currency boolean")
    return known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in FACT_TRANSACTION.schema])


def expected_bursts(moves):
    out = set()
    for account in {m[1] for m in moves}:
        run = []
        for at in [*sorted(m[2] for m in moves if m[1] == account and m[2] is not None and m[3]), float("inf")]:
            if run and at - run[-1] > 30:
                if len(run) > 2:
                    out.add((account, START + timedelta(minutes=run[0]), START + timedelta(minutes=run[-1]), len(run),
                             len(run) * Decimal("1.10")))
                run = []
            run.append(at)
    return out


def test_bursts_match_sql(spark, medium_dir):
    fact = silver.silver_tables(spark, medium_dir)["fact_transaction"]
    assert_matches_sql(bursts.activity_bursts(fact), bursts.ACTIVITY_BURSTS_SQL, medium_dir)


def test_half_an_hour_exactly_goes_on(spark):
    moves = [(1, 1, 0, True), (2, 1, 30, True), (3, 1, 60, True), (4, 2, 0, True), (5, 2, 30, True), (6, 2, 60.001, True),
             (7, 3, 5, True), (8, 3, 5, True), (9, 3, 5, True), (10, 3, 6, False), (11, 3, None, True)]
    assert set(map(tuple, bursts.activity_bursts(fact_rows(spark, moves)).collect())) == expected_bursts(moves)
    assert {b[0] for b in expected_bursts(moves)} == {1, 3}
    assert bursts.activity_bursts(fact_rows(spark, moves).limit(0)).collect() == []


def test_changes_reach_runs_on_both_accounts(spark):
    """Merged transactions move between accounts and times, one account holding most of them."""
    pick = random.Random(5)
    before = [(i, pick.choice([1, 1, 1, 2, 3]), pick.randrange(1500), pick.random() < 0.9) for i in range(120)]
    changed = {i: (i, pick.choice([1, 2, 4]), pick.randrange(1500), True) for i in range(100, 140)}
    after = [m for m in before if m[0] not in changed] + list(changed.values())
    old, new = fact_rows(spark, before), fact_rows(spark, after)
    got = bursts.update_bursts(bursts.activity_bursts(old), old, new, fact_rows(spark, list(changed.values())))
    assert set(map(tuple, got.collect())) == expected_bursts(after)


def test_stream_joins_and_breaks_runs_and_takes_each_batch_once(spark):
    accounts = silver.clean_accounts(golden(spark)["accounts"])
    account = accounts.first()["account_id"]
    header = ("transaction_id,transaction_reference,account_id,transaction_date,transaction_type,amount,currency,channel,"
              "merchant_name,created_at\n")

    def batch(*moves):
        return feed(spark, "transactions", header + "".join(
            f"{i},R{i},{account},2024-03-01 {time}:00,Deposit,10.00,NPR,ATM,,2024-03-0{day} 00:00:00\n" for i, time, day in moves))

    root = new_run_dir(spark, "bursts-test")
    report = BurstReporter(spark, root + "/fact", root + "/bursts", accounts)
    table = SnapshotTable(spark, root + "/bursts")

    def found():
        return sorted((r["burst_start"].strftime("%H:%M"), r["burst_end"].strftime("%H:%M"), r["transactions"])
                      for r in table.read().collect())

    report(batch((1, "10:00", 2), (2, "10:20", 2), (3, "11:00", 2), (4, "11:10", 2)), 0)
    assert found() == []
    late = batch((5, "10:45", 2))
    report.merge(late, 1)  # the job stops between the two tables
    report(late, 1)
    report(late, 1)
    assert found() == [("10:00", "11:10", 5)] and table.current_version() == 2
    report(batch((5, "20:00", 3), (6, "11:12", 2)), 2)
    assert found() == [("11:00", "11:12", 3)]
