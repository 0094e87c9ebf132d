"""Streaming handlers apply each micro-batch once, in any replay (made-up feeds)."""

from ledgerlake.plans import silver
from ledgerlake.session import new_run_dir
from ledgerlake.sources.snapshots import SnapshotTable
from ledgerlake.streaming.silver_stream import DailyMartUpdater, FactMerger
from tests.rows import GOLDEN_TRANSACTIONS, golden


def _batches(spark):
    g = golden(spark)
    lines = GOLDEN_TRANSACTIONS.strip().split("\n")
    header, body = lines[0], lines[1:]
    from tests.rows import feed

    first = feed(spark, "transactions", "\n".join([header] + body[:5]) + "\n")
    second = feed(spark, "transactions", "\n".join([header] + body[5:]) + "\n")
    return g, first, second


def test_replayed_batch_applies_once(spark):
    g, first, second = _batches(spark)
    accounts = silver.clean_accounts(g["accounts"])
    root = new_run_dir(spark, "stream-test")
    merger = FactMerger(spark, root, accounts)
    merger(first, 0)
    merger(second, 1)
    merger(second, 1)
    table = SnapshotTable(spark, root)
    assert table.current_version() == 2
    batch_fact = silver.clean_transactions(g["transactions"], accounts)
    cols = [c for c in batch_fact.columns if c != "created_at"]
    assert sorted(map(tuple, table.read().select(cols).collect())) == sorted(
        map(tuple, batch_fact.select(cols).collect()))


def test_daily_mart_stream_equals_batch_mart(spark):
    from ledgerlake.plans.gold import daily_transaction_summary

    g, first, second = _batches(spark)
    accounts = silver.clean_accounts(g["accounts"])
    branches = silver.clean_branches(g["branches"])
    root = new_run_dir(spark, "stream-test")
    updater = DailyMartUpdater(spark, root + "/fact", root + "/mart", accounts, branches)
    updater(first, 0)
    updater(second, 1)
    updater(second, 1)
    mart = SnapshotTable(spark, root + "/mart").read().drop("created_at")
    expected = daily_transaction_summary(silver.clean_transactions(g["transactions"], accounts), accounts, branches)
    assert sorted(map(tuple, mart.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
