"""Reference SQL (DuckDB dialect) for the finance reports, used to test them."""

from ledgerlake.plans.warehouse_sql import ACCOUNT_CLEAN_CTE, SILVER_CTES, TRANSACTION_CLEAN_CTE

ACCOUNT_BALANCE_HISTORY_SQL = SILVER_CTES + """
, moves AS (
  SELECT account_id, transaction_date::DATE AS day, CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END AS change
  FROM t_valid WHERE transaction_date IS NOT NULL AND transaction_type <> 'Unknown'
), days AS (SELECT account_id, day, count(*) AS transactions, sum(change) AS net_change FROM moves GROUP BY ALL)
SELECT d.account_id, d.day, d.transactions, d.net_change::DECIMAL(28,2) AS net_change,
  (a.current_balance - coalesce((SELECT sum(l.net_change) FROM days l WHERE l.account_id = d.account_id AND l.day > d.day),
                                0))::DECIMAL(28,2) AS closing_balance
FROM days d JOIN a_clean a ON a.account_id = d.account_id"""

_LEVELS = ("", "province", "province, branch_id")
_SETS = ", ".join("(" + ", ".join(c for c in (level, account_type, month) if c) + ")"
                  for level in _LEVELS for account_type in ("", "account_type") for month in ("", "month"))

VOLUME_AT_ALL_LEVELS_SQL = SILVER_CTES + f"""
, located AS (
  SELECT b.province, b.branch_id, a.account_type, date_trunc('month', t.transaction_date)::DATE AS month, t.amount, a.customer_id
  FROM t_valid t JOIN a_clean a ON a.account_id = t.account_id JOIN b_clean b ON b.branch_id = a.branch_id
)
SELECT CASE WHEN grouping(branch_id) = 0 THEN 'branch' WHEN grouping(province) = 0 THEN 'province' ELSE 'total' END AS region_level,
  grouping(account_type) = 0 AS by_account_type, grouping(month) = 0 AS by_month, province, branch_id, account_type, month,
  count(*) AS transactions, sum(amount)::DECIMAL(28,2) AS total_amount, count(DISTINCT customer_id) AS customers
FROM located GROUP BY GROUPING SETS ({_SETS}) HAVING count(*) > 0"""

EXACT_AMOUNT_MEDIANS_SQL = SILVER_CTES + """
, located AS (
  SELECT a.branch_id, date_trunc('month', t.transaction_date)::DATE AS month, t.amount
  FROM t_valid t JOIN a_clean a ON a.account_id = t.account_id WHERE a.branch_id IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY branch_id, month ORDER BY amount) AS place,
    count(*) OVER (PARTITION BY branch_id, month) AS transactions
  FROM located
)
SELECT branch_id, month, transactions, ((min(amount) + max(amount)) * 0.5)::DECIMAL(19,3) AS median_amount
FROM placed WHERE place IN ((transactions + 1) // 2, (transactions + 2) // 2) GROUP BY branch_id, month, transactions"""

_PARTNER_CTE = (TRANSACTION_CLEAN_CTE.replace("transactions_raw", "partner_transactions_raw").replace("t_parsed", "p_parsed")
                .replace("t_latest", "p_latest").replace("t_clean", "p_clean").replace("t_valid", "p_valid"))

#: All possible pairs in the order in which they are taken, for a test that takes them one by one.
PAYMENT_CANDIDATES_SQL = "WITH " + ",".join([ACCOUNT_CLEAN_CTE, TRANSACTION_CLEAN_CTE, _PARTNER_CTE]) + """
SELECT p.transaction_id AS partner_id, t.transaction_id AS own_id
FROM p_valid p LEFT JOIN t_valid t ON t.amount = p.amount AND t.currency = p.currency
  AND abs(epoch_us(t.transaction_date) - epoch_us(p.transaction_date)) <= 72 * 3600 * 1000000::BIGINT
WHERE p.transaction_date IS NOT NULL
ORDER BY abs(epoch_us(t.transaction_date) - epoch_us(p.transaction_date)), own_id, partner_id"""
