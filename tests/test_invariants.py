"""Results do not depend on partition counts, row order or re-running."""

from ledgerlake.plans import gold, silver
from ledgerlake.sources.tables import read_bronze


def _fact_rows(spark, tables_dir):
    accounts = silver.clean_accounts(read_bronze(spark, tables_dir, "accounts_raw"))
    fact = silver.clean_transactions(read_bronze(spark, tables_dir, "transactions_raw").orderBy("amount"), accounts)
    mart = gold.daily_transaction_summary(fact, accounts, silver.clean_branches(
        read_bronze(spark, tables_dir, "branches_raw")))
    return sorted(map(tuple, fact.collect()), key=repr), sorted(map(tuple, mart.collect()), key=repr)


def test_partition_count_and_order_do_not_matter(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _fact_rows(spark, small_dir)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _fact_rows(spark, small_dir)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_silver_keys_unique_and_flags_never_null(spark, medium_dir):
    s = silver.silver_tables(spark, medium_dir)
    for name, key in (("dim_branch", "branch_id"), ("dim_customer", "customer_id"), ("dim_account", "account_id"),
                      ("fact_transaction", "transaction_id")):
        df = s[name]
        assert df.count() == df.select(key).distinct().count()
    fact = s["fact_transaction"]
    for flag in ("is_valid_account", "is_valid_amount", "is_valid_currency"):
        assert fact.where(fact[flag].isNull()).count() == 0
