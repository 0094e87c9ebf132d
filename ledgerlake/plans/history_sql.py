"""Reference SQL (DuckDB dialect) for the reports on changes over time, used to test them.

Written from the rules rather than from the jobs: histories are looked up with joins and correlated
subqueries, and the restatement builds the whole fact anew for every month end.
"""

from ledgerlake.plans.warehouse_sql import SILVER_CTES

_VALUES = "customer_code, full_name, gender, date_of_birth, email, phone_number, city, kyc_status, is_valid_email"

_PERIODS = f"""
, one_each AS (
  SELECT * FROM c_parsed QUALIFY row_number() OVER (PARTITION BY customer_id, customer_updated_at
    ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST, date_of_birth NULLS LAST,
      email NULLS LAST, phone_number NULLS LAST, city NULLS LAST, kyc_status NULLS LAST,
      customer_created_at NULLS LAST, is_valid_email NULLS LAST) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_updated_at NULLS LAST) AS no FROM one_each
), firsts AS (
  SELECT n.* FROM numbered n LEFT JOIN numbered p ON p.customer_id = n.customer_id AND p.no = n.no - 1
  WHERE p.no IS NULL OR ({', '.join('n.' + c for c in _VALUES.split(', '))})
    IS DISTINCT FROM ({', '.join('p.' + c for c in _VALUES.split(', '))})
), periods AS (
  SELECT customer_id, {_VALUES}, customer_updated_at AS valid_from,
    (SELECT arg_min(struct_pack(t := g.customer_updated_at), g.no).t FROM firsts g
     WHERE g.customer_id = f.customer_id AND g.no > f.no) AS valid_to,
    NOT EXISTS (SELECT 1 FROM firsts g WHERE g.customer_id = f.customer_id AND g.no > f.no) AS is_current
  FROM firsts f
)"""

CUSTOMER_HISTORY_SQL = SILVER_CTES + _PERIODS + """
SELECT * FROM periods"""

KYC_STATUS_AT_TRANSACTION_SQL = SILVER_CTES + _PERIODS + """
, placed AS (
  SELECT t.transaction_date, t.amount, a.customer_id,
    (SELECT arg_max(p.kyc_status, p.valid_from) FROM periods p
     WHERE p.customer_id = a.customer_id AND p.valid_from <= t.transaction_date) AS status_then
  FROM t_valid t JOIN a_clean a ON a.account_id = t.account_id WHERE t.transaction_date IS NOT NULL
)
SELECT date_trunc('month', transaction_date)::DATE AS month, status_then, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(18,2) AS total_amount
FROM placed GROUP BY ALL"""

MONTHLY_RESTATEMENT_SQL = SILVER_CTES + """
, files AS (
  SELECT DISTINCT source_file, date_trunc('month', try_strptime(nullif(regexp_extract(source_file,
    '^transactions_([0-9]{8})_s[0-9]{3}\\.csv$', 1), ''), '%Y%m%d'))::DATE AS month FROM transactions_raw
), delivered AS (SELECT t.*, f.month FROM t_parsed t LEFT JOIN files f ON f.source_file IS NOT DISTINCT FROM t.source_file),
month_ends AS (SELECT DISTINCT month AS as_of_month FROM files WHERE month IS NOT NULL),
facts AS (
  SELECT m.as_of_month, d.* FROM month_ends m JOIN delivered d ON d.month IS NULL OR d.month <= m.as_of_month
  QUALIFY row_number() OVER (PARTITION BY m.as_of_month, transaction_id ORDER BY transaction_created_at DESC NULLS FIRST,
      transaction_reference NULLS LAST, account_id NULLS LAST, transaction_date NULLS LAST,
      transaction_type NULLS LAST, amount NULLS LAST, currency NULLS LAST, channel NULLS LAST,
      merchant_name NULLS LAST) = 1
)
SELECT as_of_month, date_trunc('month', transaction_date)::DATE AS transaction_month, count(*) AS transactions,
       sum(amount)::DECIMAL(18,2) AS total_amount
FROM facts WHERE amount > 0 AND currency IN ('NPR', 'USD') AND account_id IN (SELECT account_id FROM a_clean)
GROUP BY ALL"""

UNUSUAL_AMOUNT_ALERTS_SQL = SILVER_CTES + """
, history AS (
  SELECT t.transaction_id, count(*) AS n, (sum(h.amount) * 100)::HUGEINT AS cents
  FROM t_valid t JOIN t_valid h ON h.account_id = t.account_id AND h.currency = t.currency
    AND h.transaction_date < t.transaction_date AND h.transaction_date >= t.transaction_date - INTERVAL 2160 HOUR
  GROUP BY t.transaction_id
)
SELECT t.transaction_id, t.account_id, t.transaction_date, t.currency, t.amount, h.n AS history_count,
       (((2 * h.cents + h.n) // (2 * h.n))::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) AS history_average
FROM t_valid t JOIN history h USING (transaction_id)
WHERE h.n >= 5 AND (t.amount * 100)::HUGEINT * h.n >= 10 * h.cents"""
