"""Reports for auditors of grants: when each was in force, which are missing and which are used.

Requests are first counted by what they ask for, so a role that asks for the same thing a million times
is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.privileges import COLUMN_PRIVILEGES, kind_privileges
from ledgerlake.plans.access import GRANT, RIGHT, TUPLE, Catalog, Grants, check_links, default_events, single_events
from ledgerlake.session import shared_dir

ASKED = ["role_name", "object_id", "column_name", "privilege_type"]


def _in_periods(events: DataFrame, *place: str) -> DataFrame:
    """The grants among ``events`` on a ``place``, in order of _at, with their _period's number and their _end."""
    granted = F.col("action") == F.lit(GRANT)
    after = Window.partitionBy("grantee", *place, "privilege_type").orderBy("_at").rangeBetween(
        1, Window.unboundedFollowing)
    table_revoke = F.when(~granted & F.col("column_name").isNull(), F.col("_at"))
    own = Window.partitionBy("grantee", *place, "column_name", "privilege_type").orderBy("_at")
    ended = events.withColumn("_end", F.min(table_revoke).over(after)).withColumn(
        "_end", F.least("_end", F.lead(F.when(~granted, F.col("_at"))).over(own)))
    # A grant begins a period unless the event before it is a grant that still holds.
    holds = F.lag(granted & (F.col("_end").isNull())).over(own) | (F.lag(F.when(granted, F.col("_end"))).over(own) > F.col("_at"))
    return ended.withColumn("_begins", granted & ~F.coalesce(holds, F.lit(False))).withColumn(
        "_period", F.count_if("_begins").over(own)).where(granted)


def periods_in_force(log_events: DataFrame, default_grants: DataFrame) -> DataFrame:
    """One row per unbroken period in which a privilege was in force; to_seq is NULL while it lasts.

    A default grant comes before a log entry with the same number.  Revoking a privilege on a whole table
    also ends the periods of its columns.
    """
    # Twice the number, plus one for log entries, puts both kinds of event in one order.
    events = log_events.withColumn("_at", F.col("seq") * 2 + 1).unionByName(default_grants.withColumn("_at", F.col("seq") * 2))
    return _in_periods(events, "object_id").groupBy(*TUPLE, "_period").agg(
        F.min("seq").alias("from_seq"), F.min("_end").alias("_end")).select(
        *TUPLE, "from_seq", F.shiftright("_end", 1).alias("to_seq"))


def grant_periods(log: DataFrame, default_grants: DataFrame, objects: DataFrame) -> DataFrame:
    """:func:`periods_in_force` for all objects, with those of schema-wide entries worked out once for each schema."""
    grants = Grants(log, objects, default_grants)
    touched = grants.touched()
    alone = periods_in_force(single_events(log, objects).unionByName(grants.covering(touched, grants.wide)), default_grants)
    place = ["schema_id", "kind"]
    period = Window.partitionBy("grantee", *place, "column_name", "privilege_type", "_period")
    standing = _in_periods(grants.wide.withColumn("_at", F.col("seq") * 2 + 1), *place).withColumns({
        "_end": F.min("_end").over(period), "_earlier": F.lag("seq").over(period.orderBy("seq"))})
    # An object's period begins with the first grant after its creation.
    alike = grants.spread(standing, touched).where("_earlier IS NULL OR created_seq >= _earlier")
    return alone.unionByName(alike.select(*TUPLE, F.col("seq").alias("from_seq"), F.shiftright("_end", 1).alias("to_seq")))


def count_asked(requests: DataFrame) -> DataFrame:
    """The different things asked for, with the number of requests for each."""
    return requests.groupBy(*ASKED).agg(F.count(F.lit(1)).alias("n"))


def _need(wanted: Column, object_id: str, column_name: Column, privilege: Column) -> Column:
    return F.when(wanted, F.struct(F.col(object_id).alias("object_id"), column_name.alias("column_name"),
                                   privilege.alias("privilege_type")))


def missing_grants(checked: DataFrame, objects: DataFrame) -> DataFrame:
    """The grants that denied requests lack, with how many need each and how many need nothing else.

    ``checked`` has counted requests with the links of their chains.  Requests that no grant can help are
    left out: those for a privilege that the object's kind lacks, or below a missing schema or database.
    """
    places = objects.select(F.col("object_id").alias("_database"), F.lit(True).alias("_exists")).distinct()
    denied = checked.where(F.col("denied_at").isin("connect", "usage", "privilege")
                           & F.array_contains(kind_privileges(F.col("kind")), F.col("privilege_type")))
    none = F.lit(None).cast("string")
    by_column = F.col("kind").isin("table", "view") & F.col("privilege_type").isin(*COLUMN_PRIVILEGES)
    # A request for CONNECT on a database or USAGE on a schema may name one grant twice.
    needs = F.array_distinct(F.array_compact(F.array(
        _need(~F.col("_connect"), "_database", none, F.lit("CONNECT")),
        _need(~F.col("_usage"), "_schema", none, F.lit("USAGE")),
        _need(~F.col("_privilege"), "object_id", F.when(by_column, F.col("column_name")), F.col("privilege_type")))))
    listed = denied.join(places, "_database", "left_semi").select("role_name", "n", needs.alias("needs"))
    return listed.select("role_name", "n", F.size("needs").alias("_size"), F.explode("needs").alias("need")).groupBy(
        "role_name", "need.object_id", "need.column_name", "need.privilege_type").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.col("_size") == 1, F.col("n")).otherwise(0)).alias("sufficient"))


def grant_usage(checked: DataFrame, grants: Grants, objects: DataFrame, grantees: DataFrame) -> DataFrame:
    """Every grant in force with the allowed requests it served and the roles that made them.

    What superusers do, and owners on what they own, needs no grant.
    """
    allowed = checked.where(F.col("denied_at").isNull() & ~F.coalesce("is_superuser", F.lit(False)))
    column = F.col("column_name")
    rights = F.array_compact(F.array(
        _need(F.col("_database").isNotNull(), "_database", F.lit(None).cast("string"), F.lit("CONNECT")),
        _need(F.col("_schema").isNotNull(), "_schema", F.lit(None).cast("string"), F.lit("USAGE")),
        _need(F.lit(True), "object_id", column, F.col("privilege_type"))))
    asked = F.struct("object_id", "column_name", "privilege_type").alias("asked")
    needed = allowed.select("role_id", "role_name", "n", asked, F.explode(rights).alias("need")).select(
        "role_id", "role_name", "n", "asked", F.col("need.object_id").alias("object_id"),
        F.col("need.column_name").alias("_column"), F.col("need.privilege_type").alias("privilege_type"))
    owned = objects.select("object_id", F.col("owner_id").alias("role_id"))
    needed = needed.join(owned, ["object_id", "role_id"], "left_anti")

    usable = needed.join(grantees, "role_id")
    # Rights that nobody used, nearly all of them, are listed without being compared with the requests.
    rights = usable.select(*RIGHT).unionByName(grants.touched()).distinct().checkpoint()
    looked_up = grants.on(rights).select(*TUPLE).checkpoint()
    served = usable.join(looked_up, RIGHT).where(column.isNull() | (column == F.col("_column")))
    # One grant may give a request two of its rights; it counts once.
    used = served.groupBy(*TUPLE, "role_name", "asked").agg(F.max("n").alias("n")).groupBy(*TUPLE, "role_name").agg(
        F.sum("n").alias("n")).groupBy(*TUPLE).agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("roles"))
    none = {name: F.lit(0).cast("bigint") for name in ("requests", "roles")}
    counted = looked_up.withColumns(none).unionByName(used).groupBy(*TUPLE).agg(
        F.max("requests").alias("requests"), F.max("roles").alias("roles"))
    return counted.unionByName(grants.besides(rights).select(*TUPLE).withColumns(none))


# ---------------------------------------------------------------- jobs over a data folder

def privilege_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each privilege was in force."""
    c = Catalog(spark, tables_dir)
    return grant_periods(c.log, default_events(c.rules, c.objects, c.roles), c.objects)


def access_remediation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grants that would let denied requests through."""
    c = Catalog(spark, tables_dir)
    return missing_grants(c.check(count_asked(c.requests())), c.objects)


def grant_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many allowed requests each grant in force has served."""
    c = Catalog(spark, tables_dir)
    shared_dir(spark)
    grantees = c.grantees().checkpoint()
    checked = check_links(count_asked(c.requests()), c.effective_grants(), grantees, c.roles, c.objects).checkpoint()
    return grant_usage(checked, c.issued_grants(), c.objects, grantees)
