"""Privilege vocabularies of the access catalog, as Spark array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Privileges that ALL stands for, per object kind.
KIND_PRIVILEGES = {
    "table": ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER"),
    "view": ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER"),
    "sequence": ("USAGE", "SELECT", "UPDATE"),
    "function": ("EXECUTE",),
    "procedure": ("EXECUTE",),
    "schema": ("USAGE", "CREATE"),
    "database": ("CONNECT", "CREATE", "TEMPORARY"),
}

# Privileges that ALL stands for on a column.
COLUMN_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "REFERENCES")

# Object kinds a schema-wide (ALL ... IN SCHEMA) entry covers.
SCHEMA_WIDE_KINDS = {
    "TABLES": ("table", "view"),
    "SEQUENCES": ("sequence",),
    "FUNCTIONS": ("function",),
    "PROCEDURES": ("procedure",),
}

# Rights every role holds through PUBLIC on a new object unless revoked.
BUILTIN_PUBLIC = {
    "database": ("CONNECT", "TEMPORARY"),
    "function": ("EXECUTE",),
    "procedure": ("EXECUTE",),
}

# Access-list letters, in the order they are written.
ACL_LETTERS = (
    ("INSERT", "a"), ("SELECT", "r"), ("UPDATE", "w"), ("DELETE", "d"), ("TRUNCATE", "D"),
    ("REFERENCES", "x"), ("TRIGGER", "t"), ("EXECUTE", "X"), ("USAGE", "U"), ("CREATE", "C"),
    ("CONNECT", "c"), ("TEMPORARY", "T"),
)


def _array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _lookup(key: Column, table: dict) -> Column:
    expr = None
    for k, values in table.items():
        expr = F.when(key == F.lit(k), _array(values)) if expr is None else expr.when(key == F.lit(k), _array(values))
    return expr.otherwise(F.array().cast("array<string>"))


def kind_privileges(kind: Column) -> Column:
    """The privileges ALL stands for on an object of ``kind`` (empty for unknown kinds)."""
    return _lookup(kind, KIND_PRIVILEGES)


def schema_wide_kinds(all_of_kind: Column) -> Column:
    """Object kinds covered by a schema-wide entry."""
    return _lookup(all_of_kind, SCHEMA_WIDE_KINDS)


def builtin_public(kind: Column) -> Column:
    """Rights PUBLIC holds on a new object of ``kind`` by default."""
    return _lookup(kind, BUILTIN_PUBLIC)


def expand_privilege(privilege: Column, kind: Column, column_name: Column) -> Column:
    """The privileges an entry names: ALL expands by the target's kind, or to column privileges."""
    all_of = F.when(column_name.isNotNull(), _array(COLUMN_PRIVILEGES)).otherwise(kind_privileges(kind))
    return F.when(privilege == F.lit("ALL"), all_of).otherwise(F.array(privilege))


def acl_rank(privilege: Column) -> Column:
    """Position of a privilege in access-list order, and its letter."""
    expr = None
    for i, (name, letter) in enumerate(ACL_LETTERS):
        value = F.struct(F.lit(i).alias("pos"), F.lit(letter).alias("letter"))
        expr = F.when(privilege == F.lit(name), value) if expr is None else expr.when(privilege == F.lit(name), value)
    return expr
