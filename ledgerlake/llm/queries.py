"""Ready-made jobs over the tables ``documents``, ``pages`` and ``benchmark`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (bpe_trie, decontaminate, html_text, language, line_dedup, line_rules, mixing, periodic_runs,
                            pseudonyms, simhash, token_files, tokens)
from ledgerlake.sources.tables import read_table

END_OF_DOCUMENT, CONTEXT_TOKENS = 1, 2048
#: For trying out: equal values stay linked in all runs.  Use a secret key of your own for real data.
SAMPLE_KEY = bytes(range(32))


def tokenizer(folder: str | None = None) -> str | bytes:
    """The word-level BPE tokenizer from ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return tokens.load_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_model(documents: DataFrame) -> language.LanguageModel:
    """A model from the labelled documents, without the fifth that is held out to measure it."""
    return language.fit(documents.where(~_held_out()))


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether its label was held out."""
    documents = read_table(spark, tables_dir, "documents")
    return language.identify(documents.select("doc_id", "text"), language_model(documents)).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def mix_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed so that small sources are lifted, as many bytes as before."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages that earlier documents have."""
    return line_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents"))


def clean_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept after cleaning its lines."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_rules.clean_lines(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words")


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to token files and read them back: place, length and checksum of each."""
    documents = read_table(spark, tables_dir, "documents")
    return token_files.read_summary(token_files.write_corpus(documents, tokenizer(), END_OF_DOCUMENT))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return html_text.extract_text(pages, html_text.fit(pages)).select("page_id", "url", "text", "n_chars")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 2048 tokens."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.token_counts(documents, tokenizer(), CONTEXT_TOKENS).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def hide_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.hide_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), SAMPLE_KEY)


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and place."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Per document the number of runs of repeated words, the longest one, and digests of all runs and of
    the text without the repeats."""
    found = documents.select("doc_id", periodic_runs.collapse_runs(F.col("text")).alias("found")).select(
        "doc_id", "found.runs", "found.collapsed")
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of token ids, and digests of the ids and of the text they decode to."""
    documents, definition = read_table(spark, tables_dir, "documents"), tokenizer()
    encoded = documents.select("doc_id", bpe_trie.encode(F.col("text"), definition).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe_trie.decode(F.col("ids"), definition), 256).alias("decoded_sha256"))
