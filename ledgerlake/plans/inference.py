"""Proposing a transaction type for Unknown-type transactions from channel, merchant and amount.

A naive Bayes model is learnt from the typed rows of the fact.  Training is a
set of grouped counts (per type, and per feature value and type), so it is an
ordinary distributed aggregation.  Rows are first counted by their features and
type; training, testing and scoring then see each combination once, however
many rows have it.  The features are the channel, the
first word of the merchant name (which names the kind of shop) and the order
of magnitude of the amount.  Which of them to use is chosen by held-out
accuracy, so features that carry no signal are left out and the model falls
back to the most common type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.vocab import TRANSACTION_TYPE, UNKNOWN
from ledgerlake.plans.silver import silver_tables
from ledgerlake.session import shared_dir, stage

FEATURES = ("channel", "merchant_word", "amount_band")
TYPES = tuple(dict.fromkeys(TRANSACTION_TYPE.values()))
SMOOTHING = 1.0
#: One of so many folds is held out to choose the features.
FOLDS = 5


def with_features(fact: DataFrame) -> DataFrame:
    word = F.lower(F.split(F.trim(F.col("merchant_name")), r"\s+").getItem(0))
    band = F.when(F.col("amount").isNull(), F.lit("none")).otherwise(
        F.concat(F.when(F.col("amount") < 0, F.lit("-")).otherwise(F.lit("")),
                 F.floor(F.log10(F.abs(F.col("amount")).cast("double") + F.lit(1.0))).cast("string")))
    return fact.withColumns({
        "channel": F.coalesce(F.col("channel"), F.lit(UNKNOWN)),
        "merchant_word": F.coalesce(word, F.lit("")),
        "amount_band": band,
    })


def count_cases(typed: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Typed rows counted by features, type and ``held`` (whether they are in the held-out fold)."""
    held = F.pmod(F.xxhash64("transaction_id"), F.lit(folds)) == 0
    return with_features(typed).groupBy(*FEATURES, "transaction_type", held.alias("held")).agg(F.count(F.lit(1)).alias("n"))


def train(cases: DataFrame, features: tuple[str, ...] = FEATURES) -> dict[str, DataFrame]:
    """Count tables of the model: ``prior`` (type, n) and one (value, type, n) table per feature."""
    model = {"prior": cases.groupBy("transaction_type").agg(F.sum("n").alias("n"))}
    for f in features:
        model[f] = cases.groupBy(F.col(f).alias("value"), "transaction_type").agg(F.sum("n").alias("n"))
    return model


def predict(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """(features, proposed_type, confidence): the type with the greatest posterior for each case among ``rows``.

    Rows with the same features get the same answer, so it is worked out once for them all.
    """
    prior = model["prior"]
    total = prior.select(F.sum("n")).scalar()
    features = tuple(f for f in FEATURES if f in model)
    candidates = rows.select(*FEATURES).distinct().withColumn(
        "transaction_type", F.explode(F.array(*[F.lit(t) for t in TYPES])))
    scored = candidates.join(prior.withColumnRenamed("n", "_prior"), "transaction_type", "left")
    score: Column = F.log((F.coalesce(F.col("_prior"), F.lit(0)) + F.lit(SMOOTHING))
                          / (total + F.lit(SMOOTHING * len(TYPES))))
    for f in features:
        counts = model[f].select(F.col("value").alias(f), "transaction_type",
                                                    F.col("n").alias(f"_n_{f}"))
        values = F.coalesce(model[f].select(F.count_distinct("value")).scalar(), F.lit(0))
        scored = scored.join(counts, [f, "transaction_type"], "left")
        score = score + F.log((F.coalesce(F.col(f"_n_{f}"), F.lit(0)) + F.lit(SMOOTHING))
                              / (F.coalesce(F.col("_prior"), F.lit(0)) + F.lit(SMOOTHING) * (values + F.lit(1))))
    per_type = scored.select(*FEATURES, "transaction_type", score.alias("_score"))
    best = per_type.groupBy(*FEATURES).agg(
        F.max_by("transaction_type", "_score").alias("proposed_type"),
        F.max("_score").alias("_best"),
        F.collect_list("_score").alias("_all"))
    confidence = F.lit(1.0) / F.aggregate(F.col("_all"), F.lit(0.0),
                                         lambda acc, s: acc + F.exp(s - F.col("_best")))
    return best.select(*FEATURES, "proposed_type", confidence.alias("confidence"))


def _accuracy(cases: DataFrame, features: tuple[str, ...]) -> float:
    test = cases.where("held")
    guessed = test.join(predict(train(cases.where("NOT held"), features), test), list(FEATURES))
    right = F.sum(F.when(F.col("proposed_type") == F.col("transaction_type"), F.col("n")).otherwise(0))
    return guessed.select(right / F.sum("n")).first()[0]


def held_out_accuracy(typed: DataFrame, features: tuple[str, ...] = FEATURES, folds: int = FOLDS) -> float:
    """Share of typed rows in a held-out fold whose type a model trained on the other folds predicts."""
    return _accuracy(count_cases(typed, folds), features)


def _best_features(cases: DataFrame) -> tuple[tuple[str, ...], float]:
    options = [()] + [(f,) for f in FEATURES] + [FEATURES]
    scored = [(_accuracy(cases, option) or 0.0, -len(option), option) for option in options]
    best = max(scored)
    return best[2], best[0]


def choose_features(typed: DataFrame) -> tuple[tuple[str, ...], float]:
    """The feature set (none, each single feature, or all) with the best held-out accuracy."""
    shared_dir(typed.sparkSession)
    return _best_features(count_cases(typed).checkpoint())


def propose_types(fact: DataFrame) -> DataFrame:
    """Proposed types for the Unknown-type transactions, with the model's confidence."""
    # Cleaning the feed costs far more than reading these columns again.
    fact = stage(fact.select("transaction_id", "channel", "merchant_name", "amount", "transaction_type"), "inference")
    cases = count_cases(fact.where(F.col("transaction_type") != F.lit(UNKNOWN))).checkpoint()
    features, _ = _best_features(cases)
    unknown = fact.where(F.col("transaction_type") == F.lit(UNKNOWN)).select(
        "transaction_id", "channel", "merchant_name", "amount")
    described = with_features(unknown.withColumn("_channel", F.col("channel")))
    proposals = predict(train(cases, features), described)
    return described.join(proposals, list(FEATURES)).select(
        "transaction_id", F.col("_channel").alias("channel"), "merchant_name", "amount", "proposed_type", "confidence")


def transaction_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed types for Unknown-type transactions of the fact built from ``tables_dir``."""
    return propose_types(silver_tables(spark, tables_dir)["fact_transaction"])
