"""Fixed vocabularies and thresholds of the banking warehouse.

Keys are trimmed lower-case raw values; values are the published labels.
"""

# KYC status spellings and their labels.
KYC_STATUS = {"verified": "Verified", "pending": "Pending", "rejected": "Rejected"}

# Account types: both "saving" and "savings" mean a savings account.
ACCOUNT_TYPE = {"saving": "Savings", "savings": "Savings", "current": "Current", "fixed deposit": "Fixed Deposit"}

# Account statuses.
ACCOUNT_STATUS = {"active": "Active", "inactive": "Inactive", "closed": "Closed", "dormant": "Dormant"}

# Transaction types.
TRANSACTION_TYPE = {
    "deposit": "Deposit",
    "withdrawal": "Withdrawal",
    "transfer": "Transfer",
    "card payment": "Card Payment",
    "fee": "Fee",
}

# Currencies a valid transaction may carry (summed together unconverted).
VALID_CURRENCIES = ("NPR", "USD")

UNKNOWN = "Unknown"
UNKNOWN_CUSTOMER = "Unknown Customer"

# Customer value segments: first matching inclusive lower bound on total balance.
SEGMENTS = (("High Value", 300000), ("Medium Value", 100000))
DEFAULT_SEGMENT = "Regular"
