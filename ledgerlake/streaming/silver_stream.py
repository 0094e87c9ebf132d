"""Keep the silver fact, the daily mart and bursts of activity current as raw transactions stream in.

Each micro-batch is merged into the stored fact by the same rule as the batch
build (per id, the greatest version), so corrections replace older versions,
late rows still count, and the end state equals the batch build.  The daily
mart is updated for the days the batch touches, bursts for its accounts.  ``foreachBatch`` may replay a
batch after a restart; the batch id stored with each published snapshot makes
every batch apply once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans import incremental, silver
from ledgerlake.plans.bursts import activity_bursts, update_bursts
from ledgerlake.plans.gold import daily_transaction_summary
from ledgerlake.schemas import DAILY_TRANSACTION_SUMMARY, FACT_TRANSACTION, TRANSACTIONS_RAW
from ledgerlake.sources.snapshots import SnapshotTable
from ledgerlake.streaming.feed_ingest import feed_stream


def _applied(table: SnapshotTable) -> int:
    return int(table.metadata().get("batch_id", -1)) if table.exists() else -1


def _current_fact(spark: SparkSession, table: SnapshotTable) -> DataFrame:
    if table.exists():
        return table.read()
    return spark.createDataFrame([], FACT_TRANSACTION.schema)


class FactMerger:
    """``foreachBatch`` handler that merges raw transaction batches into a fact snapshot table."""

    def __init__(self, spark: SparkSession, fact_root: str, accounts: DataFrame):
        self.spark = spark
        self.fact = SnapshotTable(spark, fact_root)
        self.accounts = accounts

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame] | None:
        """Merge one batch; (fact before, fact after, winners of touched ids), or None when already applied."""
        if _applied(self.fact) >= batch_id:
            return None
        before = _current_fact(self.spark, self.fact)
        merged, _ = incremental.merge_transactions_with_changes(before, batch.drop("ingestion_timestamp"),
                                                                self.accounts)
        self.fact.publish(merged, {"batch_id": batch_id})
        after = self.fact.read()
        return before, after, self._winners(after, batch)

    def merge_or_resume(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """As ``merge``; for a batch that the fact took before a stop, the same three tables again."""
        merged = self.merge(batch, batch_id)
        if merged is None:
            earlier = self.fact.versions()[:-1]  # numbers of interrupted writes are not among them
            before = (self.fact.read(earlier[-1]) if earlier
                      else self.spark.createDataFrame([], FACT_TRANSACTION.schema))
            after = self.fact.read()
            merged = (before, after, self._winners(after, batch))
        return merged

    @staticmethod
    def _winners(after: DataFrame, batch: DataFrame) -> DataFrame:
        from ledgerlake.functions.parse import to_int

        ids = batch.select(to_int("transaction_id").alias("transaction_id")).where(
            F.col("transaction_id").isNotNull()).distinct()
        return after.join(ids, "transaction_id", "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch, batch_id)


class DailyMartUpdater(FactMerger):
    """``foreachBatch`` handler that merges a batch into the fact and updates the touched days of the mart."""

    def __init__(self, spark: SparkSession, fact_root: str, mart_root: str, accounts: DataFrame,
                 branches: DataFrame):
        super().__init__(spark, fact_root, accounts)
        self.mart = SnapshotTable(spark, mart_root)
        self.branches = branches

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if _applied(self.mart) >= batch_id:
            return
        before, after, winners = self.merge_or_resume(batch, batch_id)
        if self.mart.exists():
            mart = self.mart.read()
        else:
            mart = silver.with_audit(daily_transaction_summary(before, self.accounts, self.branches),
                                     DAILY_TRANSACTION_SUMMARY)
        updated = incremental.update_daily_mart(mart, before, after, winners, self.accounts, self.branches)
        self.mart.publish(updated, {"batch_id": batch_id})


class BurstReporter(FactMerger):
    """``foreachBatch`` handler that merges a batch into the fact and reports the bursts of the accounts it touches.

    Spark's session windows would drop rows behind the watermark and can't take back a corrected row, so
    runs are found in the merged fact.
    """

    def __init__(self, spark: SparkSession, fact_root: str, bursts_root: str, accounts: DataFrame):
        super().__init__(spark, fact_root, accounts)
        self.bursts = SnapshotTable(spark, bursts_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if _applied(self.bursts) >= batch_id:
            return
        before, after, winners = self.merge_or_resume(batch, batch_id)
        stored = self.bursts.read() if self.bursts.exists() else activity_bursts(before)
        self.bursts.publish(update_bursts(stored, before, after, winners), {"batch_id": batch_id})


def start_fact_stream(spark: SparkSession, pattern: str, fact_root: str, accounts: DataFrame,
                      checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge raw transaction files landing at ``pattern`` into the fact snapshot table at ``fact_root``."""
    handler = FactMerger(spark, fact_root, accounts)
    return _start(feed_stream(spark, pattern, TRANSACTIONS_RAW), handler, checkpoint_dir, available_now)


def start_daily_mart_stream(spark: SparkSession, pattern: str, fact_root: str, mart_root: str,
                            accounts: DataFrame, branches: DataFrame, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Maintain the fact and the daily mart from raw transaction files landing at ``pattern``."""
    handler = DailyMartUpdater(spark, fact_root, mart_root, accounts, branches)
    return _start(feed_stream(spark, pattern, TRANSACTIONS_RAW), handler, checkpoint_dir, available_now)


def start_burst_stream(spark: SparkSession, pattern: str, fact_root: str, bursts_root: str, accounts: DataFrame,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Report bursts of activity from raw transaction files landing at ``pattern``."""
    handler = BurstReporter(spark, fact_root, bursts_root, accounts)
    return _start(feed_stream(spark, pattern, TRANSACTIONS_RAW), handler, checkpoint_dir, available_now)


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
