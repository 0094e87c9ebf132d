"""Proposals for tidying roles: memberships to remove, bundles to form, and what to hand over before a role goes."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.privileges import expand_privilege
from ledgerlake.plans.access import GRANT, PUBLIC, Catalog

#: A bundle has to be held by this share of the roles that hold anything, and by so many at least.
BUNDLE_SHARE, BUNDLE_ROLES = 0.03, 3
BUNDLE_SIZE = 2


def implied_memberships(edges: DataFrame, roles: DataFrame, closure: DataFrame) -> DataFrame:
    """Memberships whose group the member also reaches through another of its groups, with the same effect.

    A member that inherits needs a chain along which rights flow.  Roles that reach themselves are faulty;
    their memberships are never listed, so all listed ones can go at once.
    """
    links = edges.select("member_id", "group_id").distinct()
    back = closure.select(F.col("member_id").alias("group_id"), F.col("group_id").alias("member_id"))
    circular = links.where("member_id = group_id").unionByName(links.join(back, ["member_id", "group_id"], "left_semi"))
    faulty = circular.select(F.explode(F.array("member_id", "group_id")).alias("role_id")).distinct()
    sound = links
    for end in ("member_id", "group_id"):
        sound = sound.join(faulty.withColumnRenamed("role_id", end), end, "left_anti")
    through = links.withColumnRenamed("group_id", "_via").join(closure.select(
        F.col("member_id").alias("_via"), "group_id", "inherited"), "_via")
    inheriting = roles.where("inherits").select(F.col("role_id").alias("member_id"), F.lit(True).alias("_inherits"))
    return sound.join(through, ["member_id", "group_id"]).join(inheriting, "member_id", "left").where(
        "inherited OR _inherits IS NULL").select("member_id", "group_id").distinct()


def ties_of_roles(grants: DataFrame, rules: DataFrame, objects: DataFrame, roles: DataFrame) -> DataFrame:
    """(role_id, role_name, object_id, tie, items): what each role owns, holds, has granted or is named for by default."""
    in_force = rules.select("seq", "action", "creator_id", "schema_id", "grantee", F.explode(expand_privilege(
        F.col("privilege_type"), F.lit("table"), F.lit(None).cast("string"))).alias("privilege_type")).groupBy(
        "creator_id", "schema_id", "grantee", "privilege_type").agg(F.max_by("action", "seq").alias("action")).where(
        F.col("action") == GRANT)

    def tie(name: str, rows: DataFrame, role: str, place: str) -> DataFrame:
        by = "role_id" if role.endswith("_id") else "role_name"
        counted = rows.groupBy(F.col(role).alias(by), F.col(place).alias("object_id")).agg(F.count(F.lit(1)).alias("items"))
        return roles.select("role_id", "role_name").join(counted, by).select(
            "role_id", "role_name", "object_id", F.lit(name).alias("tie"), "items")

    return (tie("owner", objects, "owner_id", "object_id")
            .unionByName(tie("grantee", grants, "grantee", "object_id"))
            .unionByName(tie("grantor", grants, "grantor", "object_id"))
            .unionByName(tie("default_grantee", in_force, "grantee", "schema_id"))
            .unionByName(tie("default_creator", in_force, "creator_id", "schema_id")))


def common_bundles(grants: DataFrame, roles: DataFrame, share: float = BUNDLE_SHARE, least_size: int = BUNDLE_SIZE
                   ) -> DataFrame:
    """Sets of privileges that many roles hold together and that can't grow without losing one of these roles.

    Many are ``share`` of the roles that hold anything, at least :data:`BUNDLE_ROLES`.  The lower the share, the
    more combinations there are to try; their number can grow exponentially.

    Returns the roles, the privileges (``privilege object_id[.column]``) and ``saved_grants``: the grants
    that a group role with these privileges would replace, less its own grants and memberships.

    Privileges held by exactly the same roles always go together.  They are one item of the search, which
    would otherwise list every subset of them.
    """
    held = grants.join(roles.select(F.col("role_name").alias("grantee")), "grantee", "left_semi").select(
        "grantee", F.concat_ws(" ", "privilege_type", F.concat_ws(".", "object_id", "column_name")).alias("privilege"))
    least_roles = max(BUNDLE_ROLES, math.ceil(share * held.select("grantee").distinct().count()))
    units = held.groupBy("privilege").agg(F.array_sort(F.collect_set("grantee")).alias("holders")).where(
        F.size("holders") >= least_roles).groupBy("holders").agg(F.array_sort(F.collect_list("privilege")).alias("privileges"))
    units = units.withColumn("unit", F.sha2(F.array_join("holders", "\n"), 256)).checkpoint()
    baskets = units.select("unit", F.explode("holders").alias("role")).groupBy("role").agg(F.collect_list("unit").alias("items"))
    baskets = baskets.checkpoint()
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, least_roles / max(1, baskets.count()))).fit(baskets).freqItemsets
    sets = found.where(F.col("freq") >= least_roles).select(F.monotonically_increasing_id().alias("set"), "items").checkpoint()
    members = sets.select("set", F.size("items").alias("n"), F.explode("items").alias("unit")).join(units, "unit")
    # The roles of a set are those that hold all its units.
    holders = members.select("set", "n", F.explode("holders").alias("role")).groupBy("set", "n", "role").count().where(
        "count = n").groupBy("set").agg(F.array_sort(F.collect_list("role")).alias("roles"))
    privileges = members.select("set", F.explode("privileges").alias("p")).groupBy("set").agg(
        F.array_sort(F.collect_list("p")).alias("privileges"))
    # Of the sets that the same roles hold, the largest contains all others.
    largest = holders.join(privileges, "set").groupBy("roles").agg(F.max_by("privileges", F.size("privileges")).alias("privileges"))
    n_roles, size = F.size("roles"), F.size("privileges")
    return largest.where(size >= least_size).select(
        "roles", "privileges", n_roles.cast("long").alias("n_roles"), size.cast("long").alias("n_privileges"),
        (n_roles * size - n_roles - size).cast("long").alias("saved_grants"))


# ---------------------------------------------------------------- jobs over a data folder

def redundant_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships that others already imply, with the names of both roles."""
    c = Catalog(spark, tables_dir)
    found = implied_memberships(c.edges, c.roles, c.closure())
    for end in ("member", "group"):
        found = found.join(c.roles.select(F.col("role_id").alias(f"{end}_id"), F.col("role_name").alias(f"{end}_name")),
                           f"{end}_id", "left")
    return found.select("member_id", "member_name", "group_id", "group_name")


def role_offboarding_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that ties each role to the catalog and stands in the way of dropping it."""
    c = Catalog(spark, tables_dir)
    return ties_of_roles(c.issued_grants().all(), c.rules, c.objects, c.roles)


def role_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group roles worth creating, as privileges that several roles hold together."""
    c = Catalog(spark, tables_dir)
    return common_bundles(c.issued_grants().all().where(F.col("grantee") != PUBLIC), c.roles)
