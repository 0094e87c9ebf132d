"""Approximate statistics stay within their stated error against brute-force exact answers."""

import math

from pyspark.sql import functions as F

from ledgerlake.plans import approx
from ledgerlake.plans.warehouse_sql import SILVER_CTES
from tests.compare import duck_rows


def test_distinct_customers_within_error(spark, medium_dir):
    exact = dict(((r[0], r[1]), r[2]) for r in duck_rows(SILVER_CTES + """
        SELECT a.branch_id, date_trunc('month', t.transaction_date)::DATE, count(DISTINCT a.customer_id)
        FROM t_valid t JOIN a_clean a ON t.account_id = a.account_id GROUP BY 1, 2""", medium_dir)[1])
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_customers_per_branch(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    close = 0
    for k, n in exact.items():
        e = est[k]
        if n <= 100:
            assert e == n, (k, e, n)
        assert abs(e - n) <= 0.15 * n
        close += abs(e - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_quantiles_pick_ranks_within_one_percent(spark, medium_dir):
    _, rows = duck_rows(SILVER_CTES + """
        SELECT transaction_type, currency, list(amount ORDER BY amount) FROM t_valid GROUP BY 1, 2""", medium_dir)
    sorted_amounts = {(r[0], r[1]): r[2] for r in rows}
    out = approx.approx_amount_quantiles(spark, medium_dir).collect()
    assert len(out) == len(sorted_amounts)
    for r in out:
        values = sorted_amounts[(r["transaction_type"], r["currency"])]
        n = len(values)
        assert r["n"] == n
        for p, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            slack = 0 if n <= 1000 else 0.01 * n
            assert any(abs(rank - target) <= slack for rank in ranks), (r, p)


def test_top_merchants_bounds(spark, medium_dir):
    _, rows = duck_rows(SILVER_CTES + """
        SELECT merchant_name, count(*) FROM t_valid WHERE merchant_name <> 'Unknown' GROUP BY 1""", medium_dir)
    exact = dict(rows)
    total = sum(exact.values())
    out = approx.approx_top_merchants(spark, medium_dir).collect()
    assert 0 < len(out) <= 20
    listed = {r["merchant_name"]: r["count_estimate"] for r in out}
    for name, est in listed.items():
        assert exact[name] <= est <= exact[name] + total / 1000
    for name, n in exact.items():
        if n > total / 20:
            assert name in listed
    assert [r["rank_no"] for r in out] == list(range(1, len(out) + 1))


def test_frequent_items_with_few_counters(spark):
    # Made-up skewed stream: one item holds a third of all rows, the rest spread over many items.
    n = 30000
    df = spark.range(n, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") * 7919 % 5000).cast("string"))
        .alias("v"))
    exact = {r["v"]: r["count"] for r in df.groupBy("v").count().collect()}
    est = {r["item"]: r["count_estimate"] for r in approx.frequent_items(df, "v", 20, tracked=100).collect()}
    assert "hot" in est
    for item, e in est.items():
        assert exact[item] <= e <= exact[item] + n * 3.5 / 128
    assert approx.frequent_items(df.where("v IS NULL"), "v", 20).collect() == []
