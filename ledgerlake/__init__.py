"""ledgerlake: a retail-banking warehouse and access-audit toolkit on Apache Spark.

Raw branch, customer, account and transaction feeds land as text (bronze), are
cleaned and deduplicated into typed dimensions and a fact with data-quality
flags (silver), and roll up into daily, customer and branch marts (gold).  A
second part audits database access metadata (roles, memberships, objects and a
grant log) and offers bulk edits over small operational tables.

Every job is a DataFrame transformation; reading and writing sit at the edges.
"""

__version__ = "0.1.0"
