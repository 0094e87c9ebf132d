"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its characteristic n-grams.  The filters are sliced by
position: one table holds, for each position, a mask with one bit for each language.  Looking up
an n-gram reads the masks at its positions and combines them with AND; the result has a bit for
every language whose filter contains the n-gram, so the cost doesn't grow with the number of
languages.  A text's n-grams are counted per language, the counts are corrected for the false
positives that each filter's filling predicts, and the largest count decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.staging import free_name

UNKNOWN = "und"
GRAM, HASHES = 4, 3
#: Texts longer than this are counted piece by piece.
PIECE = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter and else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a text's lower-case words, each word with one gap before and after.

    Nothing comes for a text without a letter.
    """
    text = text or ""
    for start in range(0, len(text), PIECE):
        piece = text[max(0, start - GRAM + 1):start + PIECE].lower()
        codes = _letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]
        if not codes.any():
            continue
        codes = np.r_[0, codes, 0]
        codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]].astype(np.uint64)
        # Short words leave windows over two words; those count as well.
        codes = np.r_[codes, np.zeros(max(0, GRAM - len(codes)), np.uint64)]
        n = len(codes) - GRAM + 1
        key = np.zeros(n, np.uint64)
        for i in range(GRAM):
            key = (key ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        yield key


@dataclass
class LanguageModel:
    """The languages, the table of masks and each filter's rate of false positives."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, members: dict[str, np.ndarray], bits: int) -> LanguageModel:
        """Filters of ``2 ** bits`` positions from the n-gram hashes of each language."""
        languages = sorted(members)
        inside = np.zeros((1 << bits, len(languages)), bool)
        for k, name in enumerate(languages):
            for position in _positions(members[name], bits):
                inside[position, k] = True
        return cls(languages, np.packbits(inside, axis=1, bitorder="little"), inside.mean(0) ** HASHES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the corrected counts; ``und`` and 0 without a letter."""
        bits, total, hits = len(self.masks).bit_length() - 1, 0, np.zeros(len(self.languages))
        for keys in grams(text):
            found = functools.reduce(np.bitwise_and, (self.masks[p] for p in _positions(keys, bits)))
            hits += np.unpackbits(found, axis=1, count=len(hits), bitorder="little").sum(0, dtype=np.int64)
            total += len(keys)
        if not total or not len(hits):
            return UNKNOWN, 0.0
        real = np.clip((hits - total * self.false_positives) / (1 - self.false_positives), 0, None)
        best = int(real.argmax())
        return self.languages[best], float(real[best] / real.sum()) if real.any() else 0.0


def _positions(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    step = (keys >> np.uint64(32)) | np.uint64(1)
    for i in range(HASHES):
        yield (keys + np.uint64(i) * step) & np.uint64((1 << bits) - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            found.setdefault(language, []).extend(grams(text.as_py()))
        for language, keys in found.items():
            if keys:
                gram, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(gram)), "gram": gram.view(np.int64),
                                                  "n": n.astype(np.int64)})


def fit(labelled: DataFrame, texts_per_language: int = 1000, grams_per_language: int = 50_000, bits: int = 20,
        doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from about ``texts_per_language`` labelled texts of each language, chosen by a hash of id and text.

    A filter holds the ``grams_per_language`` most frequent n-grams of its language, without those that
    another language uses more than twice as often.  Rows without text or label are not used.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(
        subset=["text", "lang"])
    sizes = dict(map(tuple, rows.groupBy("lang").count().collect()))  # one row for each language
    if not sizes:
        return LanguageModel.build({}, bits)
    rates = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, texts_per_language / n)])
    chosen = rows.where(F.shiftrightunsigned(F.xxhash64("id", "text"), 11) / float(1 << 53) < rates[F.col("lang")])
    counts = chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    top = ranked.where(F.col("rank") <= grams_per_language).select("lang", "gram", "n").toPandas()
    top["share"] = top["n"] / top.groupby("lang")["n"].transform("sum")
    top = top[top["share"] * 2 >= top.groupby("gram")["share"].transform("max")]
    return LanguageModel.build({k: g["gram"].to_numpy().view(np.uint64) for k, g in top.groupby("lang")}, bits)


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for a text column."""

    @arrow_udf("lang_pred string, score double")
    def run(texts: pa.Array) -> pa.Array:
        names, scores = zip(*[model.predict(t.as_py()) for t in texts]) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return run(text)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, replacing columns of these names."""
    found = free_name(docs, "found")
    return docs.withColumn(found, predicted(F.col(text), model)).withColumns(
        {"lang_pred": F.col(f"{found}.lang_pred"), "score": F.col(f"{found}.score")}).drop(found)
