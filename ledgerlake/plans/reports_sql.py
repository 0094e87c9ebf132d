"""Reference SQL (DuckDB dialect) for the mart-level reports, used to test them."""

from ledgerlake.plans.warehouse_sql import (
    BRANCH_PERFORMANCE_SUMMARY_SQL,
    CUSTOMER_360_SQL,
    DAILY_TRANSACTION_SUMMARY_SQL,
    SILVER_CTES,
)


def _over(sql: str, name: str) -> str:
    """Wrap a complete query as a CTE named ``name`` (DuckDB allows WITH inside a CTE)."""
    return f"WITH {name} AS ({sql})\n"


ACCOUNT_PORTFOLIO_SUMMARY_SQL = SILVER_CTES + """
SELECT branch_id, account_type, account_status, count(*) AS accounts,
       count(*) FILTER (WHERE is_negative_balance) AS negative_accounts,
       coalesce(sum(current_balance), 0)::DECIMAL(18,2) AS total_balance
FROM a_clean GROUP BY 1, 2, 3"""

ORPHAN_TRANSACTIONS_SQL = SILVER_CTES + """
SELECT account_id, count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(18,2) AS total_amount,
       min(transaction_date) AS first_seen, max(transaction_date) AS last_seen
FROM t_clean WHERE NOT is_valid_account GROUP BY 1"""

ORPHAN_ACCOUNTS_SQL = SILVER_CTES + """
SELECT * FROM (
  SELECT a.account_id, a.customer_id, a.branch_id,
         (a.customer_id IS NULL OR a.customer_id NOT IN (SELECT customer_id FROM c_clean)) AS missing_customer,
         (a.branch_id IS NULL OR a.branch_id NOT IN (SELECT branch_id FROM b_clean)) AS missing_branch,
         a.current_balance
  FROM a_clean a) WHERE missing_customer OR missing_branch"""

NEGATIVE_BALANCE_ACCOUNTS_SQL = SILVER_CTES + """
SELECT a.account_id, a.account_number, a.customer_id, c.full_name, a.branch_id, b.branch_name, a.account_status,
       a.current_balance
FROM a_clean a LEFT JOIN c_clean c ON a.customer_id = c.customer_id LEFT JOIN b_clean b ON a.branch_id = b.branch_id
WHERE a.is_negative_balance"""

INVALID_EMAIL_CUSTOMERS_SQL = _over(CUSTOMER_360_SQL, "mart") + ", " + SILVER_CTES[len("WITH "):] + """
SELECT m.customer_id, m.full_name, c.email, c.phone_number, m.customer_segment, m.total_balance
FROM mart m JOIN c_clean c ON m.customer_id = c.customer_id
WHERE m.customer_segment IN ('High Value', 'Medium Value') AND NOT c.is_valid_email"""

CUSTOMER_SEGMENT_COUNTS_SQL = _over(CUSTOMER_360_SQL, "mart") + """
SELECT city, customer_segment, count(*) AS customers, sum(total_balance)::DECIMAL(18,2) AS total_balance,
       count(*) FILTER (WHERE kyc_status = 'Verified') AS verified_customers
FROM mart GROUP BY 1, 2"""

TOP_CUSTOMERS_BY_VOLUME_SQL = _over(CUSTOMER_360_SQL, "mart") + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_transaction_amount DESC, customer_id ASC)::INTEGER AS rank_no,
         customer_id, full_name, total_transactions, total_transaction_amount, customer_segment
  FROM mart) WHERE rank_no <= 100"""

BRANCH_VOLUME_RANKING_SQL = _over(BRANCH_PERFORMANCE_SUMMARY_SQL, "mart") + ", " + SILVER_CTES[len("WITH "):] + """
SELECT m.branch_id, b.province, m.total_transaction_amount,
       dense_rank() OVER (PARTITION BY b.province ORDER BY m.total_transaction_amount DESC)::INTEGER AS province_rank,
       CASE WHEN sum(m.total_transaction_amount) OVER (PARTITION BY b.province) <> 0
            THEN m.total_transaction_amount::DOUBLE / (sum(m.total_transaction_amount) OVER (PARTITION BY b.province))::DOUBLE
       END AS share
FROM mart m JOIN b_clean b ON m.branch_id = b.branch_id"""

DATA_QUALITY_FLAG_SUMMARY_SQL = SILVER_CTES + """
SELECT 'dim_customer' AS table_name, 'is_valid_email' AS flag_name, count(*) AS total_rows,
       count(*) FILTER (WHERE is_valid_email) AS true_rows, count(*) FILTER (WHERE NOT is_valid_email) AS false_rows
FROM c_clean
UNION ALL
SELECT 'dim_account', 'is_negative_balance', count(*), count(*) FILTER (WHERE is_negative_balance),
       count(*) FILTER (WHERE NOT is_negative_balance) FROM a_clean
UNION ALL
SELECT 'fact_transaction', 'is_valid_account', count(*), count(*) FILTER (WHERE is_valid_account),
       count(*) FILTER (WHERE NOT is_valid_account) FROM t_clean
UNION ALL
SELECT 'fact_transaction', 'is_valid_amount', count(*), count(*) FILTER (WHERE is_valid_amount),
       count(*) FILTER (WHERE NOT is_valid_amount) FROM t_clean
UNION ALL
SELECT 'fact_transaction', 'is_valid_currency', count(*), count(*) FILTER (WHERE is_valid_currency),
       count(*) FILTER (WHERE NOT is_valid_currency) FROM t_clean"""

CURRENCY_VOLUME_SPLIT_SQL = SILVER_CTES + """
SELECT date_trunc('month', transaction_date)::DATE AS month, currency, count(*) AS transactions,
       sum(amount)::DECIMAL(18,2) AS total_amount
FROM t_valid GROUP BY 1, 2"""

MERCHANT_SPEND_SUMMARY_SQL = SILVER_CTES + """
SELECT merchant_name, date_trunc('month', transaction_date)::DATE AS month, count(*) AS payments,
       count(DISTINCT account_id) AS accounts, sum(amount)::DECIMAL(18,2) AS total_amount
FROM t_valid WHERE transaction_type = 'Card Payment' GROUP BY 1, 2"""

ACCOUNT_INACTIVITY_SQL = SILVER_CTES + """
, stats AS (SELECT account_id, count(*) AS n, max(transaction_date) AS last_date FROM t_valid GROUP BY 1),
  as_of AS (SELECT max(transaction_date) AS t FROM t_valid)
SELECT a.account_id, a.account_status, s.last_date AS last_transaction_date, coalesce(s.n, 0) AS valid_transactions
FROM a_clean a LEFT JOIN stats s ON a.account_id = s.account_id
WHERE s.last_date IS NULL OR s.last_date < (SELECT t FROM as_of) - INTERVAL 90 DAY"""

MART_RECONCILIATION_SQL = (
    _over(BRANCH_PERFORMANCE_SUMMARY_SQL, "bm") + ", daily AS (" + DAILY_TRANSACTION_SUMMARY_SQL + "), "
    + SILVER_CTES[len("WITH "):] + """
, d AS (SELECT branch_name, sum(transaction_count) AS n, sum(total_amount) AS amt FROM daily GROUP BY 1),
  u AS (SELECT a.branch_id, count(*) AS n, sum(t.amount) AS amt
        FROM t_valid t JOIN a_clean a ON t.account_id = a.account_id
        WHERE t.transaction_type = 'Unknown' GROUP BY 1)
SELECT bm.branch_id, bm.branch_name, bm.total_transactions::BIGINT AS branch_count,
       bm.total_transaction_amount AS branch_total, coalesce(d.n, 0)::BIGINT AS daily_count,
       coalesce(d.amt, 0)::DECIMAL(18,2) AS daily_total, coalesce(u.n, 0)::BIGINT AS unknown_count,
       coalesce(u.amt, 0)::DECIMAL(18,2) AS unknown_total,
       (bm.total_transaction_amount = coalesce(d.amt, 0) + coalesce(u.amt, 0)
        AND bm.total_transactions = coalesce(d.n, 0) + coalesce(u.n, 0)) AS balanced
FROM bm LEFT JOIN d ON bm.branch_name = d.branch_name LEFT JOIN u ON bm.branch_id = u.branch_id""")

KYC_BACKLOG_AGING_SQL = SILVER_CTES + """
, as_of AS (SELECT max(customer_updated_at)::DATE AS d FROM c_clean),
  pending AS (
  SELECT city, (SELECT d FROM as_of) - customer_updated_at::DATE AS age
  FROM c_clean WHERE kyc_status = 'Pending'
)
SELECT city, count(*) AS pending_customers,
       count(*) FILTER (WHERE age BETWEEN 0 AND 30) AS days_0_30,
       count(*) FILTER (WHERE age BETWEEN 31 AND 90) AS days_31_90,
       count(*) FILTER (WHERE age > 90) AS days_over_90,
       count(*) FILTER (WHERE age IS NULL) AS undated_customers,
       max(age) AS oldest_days, avg(age) AS average_days, (SELECT d FROM as_of) AS as_of_date
FROM pending GROUP BY city"""
