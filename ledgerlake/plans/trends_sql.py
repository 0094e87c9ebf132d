"""Reference SQL (DuckDB dialect) for the trend reports, used to test them."""

from ledgerlake.plans.warehouse_sql import SILVER_CTES

PROVINCE_DAILY_VOLUME_TREND_SQL = SILVER_CTES + """
, daily AS (
  SELECT b.province, t.transaction_date::DATE AS day, count(*) AS transactions,
         sum(t.amount)::DECIMAL(18,2) AS total_amount
  FROM t_valid t JOIN a_clean a ON t.account_id = a.account_id JOIN b_clean b ON a.branch_id = b.branch_id
  WHERE t.transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT d.province, d.day, d.transactions, d.total_amount,
       (SELECT sum(x.transactions) FROM daily x WHERE x.province IS NOT DISTINCT FROM d.province
          AND x.day BETWEEN d.day - 6 AND d.day) AS moving_transactions,
       (SELECT sum(x.total_amount) FROM daily x WHERE x.province IS NOT DISTINCT FROM d.province
          AND x.day BETWEEN d.day - 6 AND d.day)::DECIMAL(18,2) AS moving_amount
FROM daily d"""

CUSTOMER_VOLUME_DROP_REPORT_SQL = SILVER_CTES + """
, monthly AS (
  SELECT a.customer_id, date_trunc('month', t.transaction_date)::DATE AS month,
         sum(t.amount)::DECIMAL(18,2) AS total_amount
  FROM t_valid t JOIN a_clean a ON t.account_id = a.account_id
  WHERE t.transaction_date IS NOT NULL AND a.customer_id IS NOT NULL GROUP BY 1, 2
), paired AS (
  SELECT m.*, (SELECT max(p.month) FROM monthly p WHERE p.customer_id = m.customer_id AND p.month < m.month)
         AS previous_month
  FROM monthly m
)
SELECT p.customer_id, p.month, p.total_amount, p.previous_month, q.total_amount AS previous_amount,
       p.total_amount::DOUBLE / q.total_amount::DOUBLE AS ratio
FROM paired p JOIN monthly q ON q.customer_id = p.customer_id AND q.month = p.previous_month
WHERE p.total_amount < q.total_amount * 0.5"""

BRANCH_CHANNEL_MIX_SQL = SILVER_CTES + """
, mix AS (
  SELECT a.branch_id, date_trunc('month', t.transaction_date)::DATE AS month, t.channel,
         count(*) AS transactions, sum(t.amount)::DECIMAL(18,2) AS total_amount
  FROM t_valid t JOIN a_clean a ON t.account_id = a.account_id
  WHERE t.transaction_date IS NOT NULL GROUP BY 1, 2, 3
), totals AS (
  SELECT branch_id, month, sum(transactions) AS n, sum(total_amount)::DOUBLE AS amt
  FROM mix GROUP BY 1, 2
)
SELECT m.branch_id, m.month, m.channel, m.transactions, m.total_amount,
       m.transactions::DOUBLE / t.n AS share_of_transactions,
       CASE WHEN t.amt <> 0 THEN m.total_amount::DOUBLE / t.amt END AS share_of_amount
FROM mix m JOIN totals t ON t.branch_id IS NOT DISTINCT FROM m.branch_id AND t.month = m.month"""
