"""Load feed files into bronze as they land in a folder, each file exactly once.

The file source records which files it has read in the checkpoint, and the
Parquet file sink commits each micro-batch's files atomically in its own log,
so a file's rows appear once in bronze whatever the stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.functions.parse import null_if_na
from ledgerlake.schemas import TableSpec
from ledgerlake.sources.csv_feed import CSV_OPTIONS


def text_columns(spec: TableSpec) -> list[str]:
    return [c for c in spec.column_names if c not in ("source_file", "ingestion_timestamp")]


def feed_stream(spark: SparkSession, pattern: str, spec: TableSpec, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A stream of bronze rows from CSV files matching ``pattern``, in the table's column order.

    Files must carry the table's columns in order; a file whose header differs
    fails the stream instead of being bound by position.
    """
    schema = StructType([StructField(c, StringType(), True) for c in text_columns(spec)])
    reader = spark.readStream.options(**CSV_OPTIONS).option("mode", "FAILFAST").option(
        "enforceSchema", "false").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(pattern)
    return raw.select(*[null_if_na(F.col(c)).alias(c) for c in text_columns(spec)],
                      F.col("_metadata.file_name").alias("source_file"),
                      F.localtimestamp().alias("ingestion_timestamp"))


def start_feed_ingest(spark: SparkSession, pattern: str, spec: TableSpec, bronze_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the rows of every new file to the Parquet bronze table at ``bronze_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps watching the folder.
    """
    writer = (feed_stream(spark, pattern, spec, max_files_per_trigger).writeStream.format("parquet")
              .option("path", bronze_dir).option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
