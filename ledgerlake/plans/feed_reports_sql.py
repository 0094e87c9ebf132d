"""Reference SQL (DuckDB dialect) for the raw-feed reports, used to test them."""

from ledgerlake.plans.warehouse_sql import (
    SILVER_CTES,
    as_date,
    as_int,
    as_money,
    as_timestamp,
    bronze,
)

_FEEDS = [
    ("branches", "branches_raw", "branch_id",
     ["branch_id", "branch_code", "branch_name", "city", "province"]),
    ("customers", "customers_raw", "customer_id",
     ["customer_id", "customer_code", "full_name", "gender", "date_of_birth", "email", "phone_number", "city",
      "kyc_status", "created_at", "updated_at"]),
    ("accounts", "accounts_raw", "account_id",
     ["account_id", "account_number", "customer_id", "branch_id", "account_type", "account_status", "opened_date",
      "current_balance"]),
    ("transactions", "transactions_raw", "transaction_id",
     ["transaction_id", "transaction_reference", "account_id", "transaction_date", "transaction_type", "amount",
      "currency", "channel", "merchant_name", "created_at"]),
]

_DAY = {
    "branches": "NULL::DATE",
    "customers": f"{as_timestamp(bronze('created_at'))}::DATE",
    "accounts": as_date(bronze("opened_date")),
    "transactions": f"{as_timestamp(bronze('created_at'))}::DATE",
}


def _version(cols):
    return "row(" + ", ".join(bronze(c) for c in cols) + ")"


FEED_LINEAGE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, source_file, count(*) AS records,
       count(*) FILTER (WHERE {bronze(key)} IS NULL) AS keyless_records,
       count(DISTINCT {as_int(bronze(key))}) AS distinct_keys,
       min({_DAY[feed]}) AS first_record_day, max({_DAY[feed]}) AS last_record_day
FROM {table} GROUP BY source_file"""
    for feed, table, key, _ in _FEEDS)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, key_id, count(*) AS raw_rows, count(DISTINCT v) AS distinct_versions,
       count(DISTINCT source_file) AS files
FROM (SELECT {as_int(bronze(key))} AS key_id, {_version(cols)} AS v, source_file FROM {table})
WHERE key_id IS NOT NULL GROUP BY key_id HAVING count(*) >= 2"""
    for feed, table, key, cols in _FEEDS)

_CUSTOMER_COLS = _FEEDS[1][3]

CUSTOMER_VERSION_HISTORY_SQL = SILVER_CTES + f"""
, raw AS (
  SELECT {as_int(bronze('customer_id'))} AS customer_id, {_version(_CUSTOMER_COLS)} AS v,
         {bronze('updated_at')} IS NULL AS undated, {as_timestamp(bronze('updated_at'))} AS upd
  FROM customers_raw
), stats AS (
  SELECT customer_id, count(DISTINCT v) AS versions, count(DISTINCT v) FILTER (WHERE undated) AS undated_versions,
         min(upd) AS first_updated_at, max(upd) AS last_updated_at
  FROM raw WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT s.*, c.customer_updated_at IS NULL AS kept_undated, c.kyc_status AS kept_kyc_status
FROM stats s JOIN c_clean c ON s.customer_id = c.customer_id"""

TRANSACTION_DEDUP_LOSERS_SQL = SILVER_CTES + """
, versions AS (
  SELECT DISTINCT * EXCLUDE (source_file), coalesce(amount > 0, false) AND coalesce(currency IN ('NPR', 'USD'), false) AS ok
  FROM t_parsed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_created_at DESC NULLS FIRST,
      transaction_reference ASC NULLS LAST, account_id ASC NULLS LAST, transaction_date ASC NULLS LAST,
      transaction_type ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST, channel ASC NULLS LAST,
      merchant_name ASC NULLS LAST) AS rn
  FROM versions
)
SELECT l.transaction_id, l.transaction_created_at AS loser_created_at, l.amount AS loser_amount,
       k.transaction_created_at AS kept_created_at, k.amount AS kept_amount, (l.ok AND NOT k.ok) AS displaced_valid
FROM ranked l JOIN ranked k ON l.transaction_id = k.transaction_id AND k.rn = 1
WHERE l.rn > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT source_file, date_diff('microsecond', {as_timestamp(bronze('transaction_date'))},
                                     {as_timestamp(bronze('created_at'))}) AS delay
  FROM transactions_raw WHERE {bronze('transaction_id')} IS NOT NULL
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       max(CASE WHEN delay > 86400000000 THEN floor(delay / 86400000000) END)::INTEGER AS max_delay_days
FROM r GROUP BY source_file"""

_PARSERS = {
    "branches": [("branch_id", as_int)],
    "customers": [("customer_id", as_int), ("date_of_birth", as_date), ("created_at", as_timestamp),
                  ("updated_at", as_timestamp)],
    "accounts": [("account_id", as_int), ("customer_id", as_int), ("branch_id", as_int),
                 ("opened_date", as_date), ("current_balance", as_money)],
    "transactions": [("transaction_id", as_int), ("account_id", as_int), ("transaction_date", as_timestamp),
                     ("amount", as_money), ("created_at", as_timestamp)],
}

MALFORMED_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, source_file, {bronze(key)} AS raw_id, '{col}' AS column_name,
       {bronze(col)} AS raw_value
FROM {table} WHERE {bronze(key)} IS NOT NULL AND {bronze(col)} IS NOT NULL AND {parser(bronze(col))} IS NULL"""
    for feed, table, key, _ in _FEEDS for col, parser in _PARSERS[feed])
