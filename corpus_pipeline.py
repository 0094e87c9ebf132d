"""From raw documents to token files: language, near duplicates, benchmark leaks, mixture, tokens.

Every stage is a function of the session, the documents that the stage before kept and the folder of
tables; :func:`run` writes each result to the shared checkpoint folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, language, mixing, queries, simhash, token_files
from ledgerlake.llm.staging import free_name, stage
from ledgerlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters go."""
    name = free_name(docs, "found")
    found = docs.withColumn(name, language.predicted(F.col("text"), queries.language_model(docs)))
    return found.where(F.col(f"{name}.lang_pred") != language.UNKNOWN).drop(name)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources are lifted."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mixture, read back: place, length and checksum of each document."""
    return token_files.read_summary(token_files.write_corpus(docs, queries.tokenizer(), queries.END_OF_DOCUMENT))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
