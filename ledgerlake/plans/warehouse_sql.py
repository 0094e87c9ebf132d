"""Reference SQL (DuckDB dialect) for the silver and gold tables, used to test the jobs.

Each constant is one self-contained query over the raw feed tables, registered
as views under their names.  Load-time audit columns are left out.  Ties are
broken exactly as the Spark jobs break them (remaining cleaned columns,
ascending, NULL last), so results can be compared row for row.
"""

from __future__ import annotations

from ledgerlake.functions.parse import NA_TOKENS

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS + ("",))


def bronze(c: str) -> str:
    """Raw text with NA tokens and the empty field as NULL."""
    return f"(CASE WHEN {c} IN ({_NA_LIST}) THEN NULL ELSE {c} END)"


def trim_(c: str) -> str:
    return f"trim({c}, ' ')"


def as_int(c: str) -> str:
    t = trim_(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)"


def as_money(c: str) -> str:
    t = trim_(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({t} AS DECIMAL(18,2)) END)")


def as_date(c: str) -> str:
    t = trim_(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN try_strptime({t}, '%Y/%m/%d') "
            f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN try_strptime({t}, '%Y%m%d') "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y') END)::DATE")


_TS = ("([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\\.[0-9]{1,6})?)?))?"
       "(?:[+-][0-9]{2}(?::?[0-9]{2})?|Z)?")


def as_timestamp(c: str) -> str:
    t = trim_(c)
    return (f"(CASE WHEN regexp_full_match({t}, '{_TS}') THEN try_cast(regexp_extract({t}, '^{_TS}$', 1) || "
            f"coalesce(' ' || nullif(regexp_extract({t}, '^{_TS}$', 2), ''), '') AS TIMESTAMP) END)")


def title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


def code(c: str) -> str:
    return f"upper({trim_(c)})"


def vocab(c: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE lower({trim_(c)}) {whens} ELSE 'Unknown' END)"


def blank_default(c: str, default: str) -> str:
    return f"coalesce(nullif({c}, ''), '{default}')"


from ledgerlake.functions import vocab as _V

BRANCH_CTE = f"""
b_clean AS (
  SELECT DISTINCT
    {as_int(bronze('branch_id'))} AS branch_id,
    {code(bronze('branch_code'))} AS branch_code,
    {title(trim_(bronze('branch_name')))} AS branch_name,
    {title(trim_(bronze('city')))} AS city,
    {title(trim_(bronze('province')))} AS province
  FROM branches_raw WHERE {bronze('branch_id')} IS NOT NULL
)"""

CUSTOMER_CLEAN_CTE = f"""
c_parsed AS (
  SELECT
    {as_int(bronze('customer_id'))} AS customer_id,
    {code(bronze('customer_code'))} AS customer_code,
    {blank_default(title(trim_(bronze('full_name'))), 'Unknown Customer')} AS full_name,
    {title(trim_(bronze('gender')))} AS gender,
    {as_date(bronze('date_of_birth'))} AS date_of_birth,
    {trim_(bronze('email'))} AS email,
    {trim_(bronze('phone_number'))} AS phone_number,
    {title(trim_(bronze('city')))} AS city,
    {vocab(bronze('kyc_status'), _V.KYC_STATUS)} AS kyc_status,
    {as_timestamp(bronze('created_at'))} AS customer_created_at,
    {as_timestamp(bronze('updated_at'))} AS customer_updated_at,
    coalesce(regexp_full_match({trim_(bronze('email'))}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}', 'i'), false) AS is_valid_email,
    source_file
  FROM customers_raw WHERE {bronze('customer_id')} IS NOT NULL
),
c_clean AS (
  SELECT * EXCLUDE (rn, source_file) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_updated_at DESC NULLS FIRST,
      customer_code ASC NULLS LAST, full_name ASC NULLS LAST, gender ASC NULLS LAST, date_of_birth ASC NULLS LAST,
      email ASC NULLS LAST, phone_number ASC NULLS LAST, city ASC NULLS LAST, kyc_status ASC NULLS LAST,
      customer_created_at ASC NULLS LAST, is_valid_email ASC NULLS LAST) AS rn
    FROM c_parsed) WHERE rn = 1
)"""

ACCOUNT_CLEAN_CTE = f"""
a_parsed AS (
  SELECT
    {as_int(bronze('account_id'))} AS account_id,
    {code(bronze('account_number'))} AS account_number,
    {as_int(bronze('customer_id'))} AS customer_id,
    {as_int(bronze('branch_id'))} AS branch_id,
    {vocab(bronze('account_type'), _V.ACCOUNT_TYPE)} AS account_type,
    {vocab(bronze('account_status'), _V.ACCOUNT_STATUS)} AS account_status,
    {as_date(bronze('opened_date'))} AS opened_date,
    {as_money(bronze('current_balance'))} AS current_balance
  FROM accounts_raw WHERE {bronze('account_id')} IS NOT NULL
),
a_clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, coalesce(current_balance < 0, false) AS is_negative_balance,
      row_number() OVER (PARTITION BY account_id ORDER BY account_number ASC NULLS LAST, customer_id ASC NULLS LAST,
        branch_id ASC NULLS LAST, account_type ASC NULLS LAST, account_status ASC NULLS LAST,
        opened_date ASC NULLS LAST, current_balance ASC NULLS LAST) AS rn
    FROM a_parsed) WHERE rn = 1
)"""

TRANSACTION_CLEAN_CTE = f"""
t_parsed AS (
  SELECT
    {as_int(bronze('transaction_id'))} AS transaction_id,
    {code(bronze('transaction_reference'))} AS transaction_reference,
    {as_int(bronze('account_id'))} AS account_id,
    {as_timestamp(bronze('transaction_date'))} AS transaction_date,
    {vocab(bronze('transaction_type'), _V.TRANSACTION_TYPE)} AS transaction_type,
    {as_money(bronze('amount'))} AS amount,
    {code(bronze('currency'))} AS currency,
    {blank_default(title(trim_(bronze('channel'))), 'Unknown')} AS channel,
    {blank_default(trim_(bronze('merchant_name')), 'Unknown')} AS merchant_name,
    {as_timestamp(bronze('created_at'))} AS transaction_created_at,
    source_file
  FROM transactions_raw WHERE {bronze('transaction_id')} IS NOT NULL
),
t_latest AS (
  SELECT * EXCLUDE (rn, source_file) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_created_at DESC NULLS FIRST,
      transaction_reference ASC NULLS LAST, account_id ASC NULLS LAST, transaction_date ASC NULLS LAST,
      transaction_type ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST, channel ASC NULLS LAST,
      merchant_name ASC NULLS LAST) AS rn
    FROM t_parsed) WHERE rn = 1
),
t_clean AS (
  SELECT t.*,
    (t.account_id IN (SELECT account_id FROM a_clean WHERE account_id IS NOT NULL)) IS TRUE AS is_valid_account,
    coalesce(t.amount > 0, false) AS is_valid_amount,
    coalesce(t.currency IN ('NPR', 'USD'), false) AS is_valid_currency
  FROM t_latest t
),
t_valid AS (
  SELECT * FROM t_clean WHERE is_valid_account AND is_valid_amount AND is_valid_currency
)"""

SILVER_CTES = "WITH " + ",".join([BRANCH_CTE, CUSTOMER_CLEAN_CTE, ACCOUNT_CLEAN_CTE, TRANSACTION_CLEAN_CTE])

DIM_BRANCH_SQL = SILVER_CTES + """
SELECT branch_id, branch_code, branch_name, city, province FROM b_clean"""

DIM_CUSTOMER_SQL = SILVER_CTES + """
SELECT * FROM c_clean"""

DIM_ACCOUNT_SQL = SILVER_CTES + """
SELECT account_id, account_number, customer_id, branch_id, account_type, account_status, opened_date,
       current_balance, is_negative_balance FROM a_clean"""

FACT_TRANSACTION_SQL = SILVER_CTES + """
SELECT transaction_id, transaction_reference, account_id, transaction_date, transaction_type, amount, currency,
       channel, merchant_name, transaction_created_at, is_valid_account, is_valid_amount, is_valid_currency
FROM t_clean"""

# Exact mean rounded half away from zero, in integer cents (DuckDB's decimal division returns DOUBLE).
_AVG = ("(CASE WHEN sum(t.amount) >= 0 THEN ((sum(t.amount) * 100)::HUGEINT * 2 + count(*)) // (2 * count(*)) "
        "ELSE -(((-sum(t.amount) * 100)::HUGEINT * 2 + count(*)) // (2 * count(*))) END)::DECIMAL(20,0) * 0.01")

DAILY_TRANSACTION_SUMMARY_SQL = SILVER_CTES + f"""
SELECT t.transaction_date::DATE AS transaction_date, b.branch_name, a.account_type, t.transaction_type,
       count(*)::INTEGER AS transaction_count, sum(t.amount)::DECIMAL(18,2) AS total_amount,
       ({_AVG})::DECIMAL(18,2) AS average_amount
FROM t_valid t JOIN a_clean a ON t.account_id = a.account_id JOIN b_clean b ON a.branch_id = b.branch_id
WHERE t.transaction_type <> 'Unknown'
GROUP BY 1, 2, 3, 4"""

CUSTOMER_360_SQL = SILVER_CTES + """
, acc AS (
  SELECT customer_id, count(*) AS total_accounts, count(*) FILTER (WHERE account_status = 'Active') AS active_accounts,
         sum(current_balance) AS total_balance
  FROM a_clean GROUP BY customer_id
), txn AS (
  SELECT a.customer_id, count(*) AS n, sum(t.amount) AS amt, max(t.transaction_date) AS last_date
  FROM t_valid t JOIN a_clean a ON t.account_id = a.account_id GROUP BY a.customer_id
)
SELECT c.customer_id, c.customer_code, c.full_name, c.city, c.kyc_status,
       coalesce(acc.total_accounts, 0)::INTEGER AS total_accounts,
       coalesce(acc.active_accounts, 0)::INTEGER AS active_accounts,
       coalesce(acc.total_balance, 0)::DECIMAL(18,2) AS total_balance,
       coalesce(txn.n, 0)::INTEGER AS total_transactions,
       coalesce(txn.amt, 0)::DECIMAL(18,2) AS total_transaction_amount,
       txn.last_date AS last_transaction_date,
       CASE WHEN coalesce(acc.total_balance, 0) >= 300000 THEN 'High Value'
            WHEN coalesce(acc.total_balance, 0) >= 100000 THEN 'Medium Value' ELSE 'Regular' END AS customer_segment
FROM c_clean c LEFT JOIN acc ON c.customer_id = acc.customer_id LEFT JOIN txn ON c.customer_id = txn.customer_id"""

BRANCH_PERFORMANCE_SUMMARY_SQL = SILVER_CTES + """
, acc AS (
  SELECT branch_id, count(DISTINCT customer_id) AS total_customers, count(*) AS total_accounts,
         sum(current_balance) AS total_balance
  FROM a_clean GROUP BY branch_id
), txn AS (
  SELECT a.branch_id, count(*) AS n, sum(t.amount) AS amt
  FROM t_valid t JOIN a_clean a ON t.account_id = a.account_id GROUP BY a.branch_id
)
SELECT b.branch_id, b.branch_name, b.city,
       coalesce(acc.total_customers, 0)::INTEGER AS total_customers,
       coalesce(acc.total_accounts, 0)::INTEGER AS total_accounts,
       coalesce(acc.total_balance, 0)::DECIMAL(18,2) AS total_balance,
       coalesce(txn.n, 0)::INTEGER AS total_transactions,
       coalesce(txn.amt, 0)::DECIMAL(18,2) AS total_transaction_amount
FROM b_clean b LEFT JOIN acc ON b.branch_id = acc.branch_id LEFT JOIN txn ON b.branch_id = txn.branch_id"""
