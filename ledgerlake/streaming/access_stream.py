"""Decide access requests as they arrive, against a catalog fixed for the run.

Requests stream from Parquet files.  Of the catalog, each micro-batch looks up
only the rights that its requests need, and appends its decisions to a snapshot
table.  The batch id stored with each version makes every batch count once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.access import Catalog, review_requests
from ledgerlake.session import shared_dir
from ledgerlake.sources.snapshots import SnapshotTable

REQUEST_SCHEMA = "request_id bigint, role_name string, object_id bigint, column_name string, privilege_type string"


class RequestReviewer:
    """``foreachBatch`` handler that appends a decision for every request to a snapshot table."""

    def __init__(self, spark: SparkSession, catalog: Catalog, decisions_root: str):
        shared_dir(spark)
        self.decisions = SnapshotTable(spark, decisions_root)
        self.roles, self.objects = catalog.roles, catalog.objects
        self.grants, self.grantees = catalog.effective_grants().checkpoint(), catalog.grantees().checkpoint()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if int(self.decisions.metadata().get("batch_id", -1)) >= batch_id:
            return
        reviewed = review_requests(batch, self.grants, self.grantees, self.roles, self.objects)
        self.decisions.append(reviewed, {"batch_id": batch_id})


def start_access_review(spark: SparkSession, requests_dir: str, catalog: Catalog, decisions_root: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a decision for every request file landing in ``requests_dir`` to the snapshot table ``decisions_root``."""
    requests = spark.readStream.schema(REQUEST_SCHEMA).parquet(requests_dir)
    writer = requests.writeStream.foreachBatch(RequestReviewer(spark, catalog, decisions_root)).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
