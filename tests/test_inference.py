"""Transaction type inference: proposals for every Unknown row, learnt signal, and no worse than the prior."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans import inference
from ledgerlake.plans.silver import silver_tables


def test_proposals_cover_unknown_rows(spark, medium_dir):
    fact = silver_tables(spark, medium_dir)["fact_transaction"].checkpoint()
    out = inference.propose_types(fact)
    unknown = fact.where(F.col("transaction_type") == "Unknown").count()
    assert out.count() == unknown
    assert out.where(~F.col("proposed_type").isin(*inference.TYPES)).count() == 0
    assert out.where((F.col("confidence") <= 0) | (F.col("confidence") > 1.000001)).count() == 0


def test_job_runs_with_default_settings(spark, small_dir):
    assert inference.transaction_type_inference(spark, small_dir).count() > 0


def test_chosen_model_not_worse_than_majority(spark, medium_dir):
    fact = silver_tables(spark, medium_dir)["fact_transaction"].checkpoint()
    typed = fact.where(F.col("transaction_type") != "Unknown")
    _, accuracy = inference.choose_features(typed)
    prior_only = inference.held_out_accuracy(typed, ())
    assert accuracy >= prior_only


def test_learns_a_real_signal(spark):
    # Made-up rows where the channel decides the type and the merchant is noise.
    rows = []
    for i in range(4000):
        channel, kind = [("Atm", "Withdrawal"), ("Mobile App", "Transfer"), ("Pos-Terminal", "Card Payment"),
                         ("Branch Counter", "Deposit")][i % 4]
        rows.append((i, channel, f"shop{i % 37} town", Decimal("10.00") + i % 50, kind))
    typed = spark.createDataFrame(rows, "transaction_id int, channel string, merchant_name string, "
                                        "amount decimal(18,2), transaction_type string")
    features, accuracy = inference.choose_features(typed)
    assert "channel" in features and accuracy > 0.95


def test_rows_with_equal_features_are_scored_once(spark):
    # Made-up rows of two kinds.
    rows = [(i, "Atm" if i % 2 else "Branch", "shop", Decimal("10.00"), "Withdrawal" if i % 2 else "Deposit") for i in range(100)]
    typed = spark.createDataFrame(rows, "transaction_id int, channel string, merchant_name string, "
                                        "amount decimal(18,2), transaction_type string")
    cases = inference.count_cases(typed)
    found = {r["channel"]: r["proposed_type"] for r in inference.predict(inference.train(cases), cases).collect()}
    assert cases.count() <= 4 and found == {"Atm": "Withdrawal", "Branch": "Deposit"}
    assert inference.predict(inference.train(cases), cases).count() == 2
