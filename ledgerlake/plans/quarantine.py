"""Refreshing the warehouse although some delivered rows are bad.

The usual refresh stops at the first value that cannot be stored.  This one sets such rows aside, with
their reasons, and publishes what the others give: an older good version of a record survives when a
newer one is bad.  The rows set aside are kept in one table per feed, as delivered; each run replaces it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import money_in_range
from ledgerlake.operators.dedup import one_per_key
from ledgerlake.operators.quality import length_failures, parse_failures
from ledgerlake.plans import silver
from ledgerlake.plans.warehouse import Warehouse, load_bronze_tables, refresh_gold, refresh_silver
from ledgerlake.schemas import (ACCOUNTS_RAW, BRANCHES_RAW, CUSTOMERS_RAW, DIM_ACCOUNT, DIM_BRANCH, DIM_CUSTOMER,
                                FACT_TRANSACTION, TRANSACTIONS_RAW, TableSpec)
from ledgerlake.session import new_run_dir
from ledgerlake.sources import files
from ledgerlake.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class Feed:
    """How the rows of a delivered feed are cleaned and which values need checking."""

    name: str
    bronze: TableSpec
    silver: TableSpec
    parse: Callable[..., DataFrame]
    raw_pairs: list[tuple[str, str]]
    money: dict[str, str] = field(default_factory=dict)


FEEDS = (
    Feed("branches", BRANCHES_RAW, DIM_BRANCH, silver.parse_branches, silver.BRANCH_RAW_PAIRS),
    Feed("customers", CUSTOMERS_RAW, DIM_CUSTOMER, silver.parse_customers, silver.CUSTOMER_RAW_PAIRS),
    Feed("accounts", ACCOUNTS_RAW, DIM_ACCOUNT, silver.parse_accounts, silver.ACCOUNT_RAW_PAIRS,
         {"_raw_current_balance": "current_balance"}),
    Feed("transactions", TRANSACTIONS_RAW, FACT_TRANSACTION, silver.parse_transactions, silver.TRANSACTION_RAW_PAIRS,
         {"_raw_amount": "amount"}),
)


def judge(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Every keyed row of a feed, cleaned, with ``_row`` (as delivered) and ``_reasons`` (empty for good rows)."""
    cleaned = feed.parse(bronze.withColumn("_row", F.struct(*bronze.columns)), keep=("_row",))
    too_large = [(~money_in_range(raw), f"{column} out of range") for raw, column in feed.money.items()]
    malformed = [(bad & F.coalesce(money_in_range(raw), F.lit(True)) if raw in feed.money else bad, label)
                 for (raw, _), (bad, label) in zip(feed.raw_pairs, parse_failures(feed.raw_pairs))]
    checks = malformed + too_large + length_failures(feed.silver.max_length)
    return cleaned.withColumn("_reasons", F.array_compact(F.array(*[F.when(bad, F.lit(label)) for bad, label in checks])))


def settle_branches(judged: DataFrame) -> DataFrame:
    """Of good rows that share a branch id but differ, keep those equal to the first; the others turn bad."""
    columns = [c for c in DIM_BRANCH.column_names if c in judged.columns]
    good = judged.where(F.size("_reasons") == 0).select(*columns).distinct()
    kept = one_per_key(good, "branch_id", columns[1:]).select(
        F.col("branch_id").alias("_id"), F.struct(*columns).alias("_kept"))
    differs = (F.size("_reasons") == 0) & ~F.struct(*columns).eqNullSafe(F.col("_kept"))
    return judged.join(kept, F.col("branch_id") == F.col("_id"), "left").withColumn(
        "_reasons", F.when(differs, F.array(F.lit("conflicts with another row of its id"))).otherwise(F.col("_reasons"))
    ).drop("_id", "_kept")


def quarantine_table(wh: Warehouse, feed: Feed) -> SnapshotTable:
    """The rows of a feed that the latest refresh set aside: the bronze columns and ``reasons``."""
    return SnapshotTable(wh.spark, files.join(wh.root, "quarantine", feed.bronze.name))


def refresh(wh: Warehouse) -> DataFrame:
    """Set bad bronze rows aside, then replace the silver tables and marts; one row of counts per feed."""
    counts, good = [], {}
    for feed in FEEDS:
        bronze = wh.read(feed.bronze)
        judged = judge(feed, bronze)
        if feed.silver is DIM_BRANCH:
            judged = settle_branches(judged)
        aside = quarantine_table(wh, feed)
        aside.publish(judged.where(F.size("_reasons") > 0).select("_row.*", F.col("_reasons").alias("reasons")))
        good[feed.bronze.name] = judged.where(F.size("_reasons") == 0).select("_row.*")
        delivered, keyless = bronze.agg(F.count("*"), F.count_if(F.col(bronze.columns[0]).isNull())).first()
        counts.append((feed.name, delivered, keyless, aside.read().count()))
    rows = {r["table_name"]: r["row_count"] for r in refresh_silver(wh, good).collect()}
    refresh_gold(wh)
    return wh.spark.createDataFrame(
        [(*c, rows[feed.silver.name]) for c, feed in zip(counts, FEEDS)],
        "feed string, delivered_rows bigint, keyless_rows bigint, quarantined_rows bigint, silver_rows bigint")


def quarantine_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze from the feed tables of ``tables_dir``, then the refresh that sets bad rows aside."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    load_bronze_tables(wh, tables_dir)
    return refresh(wh)
