"""Reading the input tables of a data folder.

Input tables are Parquet files named ``<table>.parquet`` in one folder.  The
raw banking feeds are stored exactly as delivered (every field text); their
*bronze form* turns the empty field and the NA tokens into NULL, which is what
the CSV loader does on the way in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import null_if_na
from ledgerlake.schemas import BRANCHES_RAW, CUSTOMERS_RAW, ACCOUNTS_RAW, TRANSACTIONS_RAW, TableSpec

_RAW = {s.name: s for s in (BRANCHES_RAW, CUSTOMERS_RAW, ACCOUNTS_RAW, TRANSACTIONS_RAW)}
_RAW["partner_transactions_raw"] = TRANSACTIONS_RAW  # a second feed of the same form


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def bronze_form(df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Delivered text to bronze: NA tokens and empty fields become NULL.

    ``source_file`` is kept as it is.  With a ``spec``, columns are selected by
    name in the bronze table's order; ``ingestion_timestamp`` is added when the
    input has none.
    """
    cols = []
    names = spec.column_names if spec is not None else df.columns
    present = set(df.columns)
    for name in names:
        if name == "ingestion_timestamp":
            cols.append((F.col(name) if name in present else F.localtimestamp()).alias(name))
        elif name == "source_file":
            cols.append(F.col(name))
        elif name in present:
            cols.append(null_if_na(F.col(name)).alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(cols)


def read_bronze(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw feed table of ``tables_dir`` in bronze form (no ingestion timestamp).

    Rows are dealt out by their key first: cleaning raw text costs far more than moving it, and files
    with few row groups would leave most of it to a few tasks.
    """
    return deal_bronze(read_table(spark, tables_dir, name), name)


def deal_bronze(delivered: DataFrame, name: str) -> DataFrame:
    """Rows of the raw feed table ``name`` as :func:`read_bronze` gives them."""
    spec = _RAW[name]
    df = delivered.repartition(F.col(spec.column_names[0]))
    return df.select([null_if_na(F.col(c)).alias(c) if c != "source_file" else F.col(c) for c in df.columns
                      if c in spec.column_names])
