"""Access audit over an exported catalog: roles, memberships, objects and a grant log.

The database enforces grants at query time; here their outcome is computed as
reports over all roles and objects at once.  Inputs:

* ``db_roles`` (role_id, role_name, can_login, is_superuser, inherits, ...)
* ``role_edges`` (member_id, group_id): direct membership
* ``db_objects`` (object_id, kind, parent_id, name, owner_id, created_seq)
* ``grant_log`` (seq, action, grantor, grantee, object_id, all_of_kind, column_name, privilege_type)
* ``default_rules`` (seq, action, creator_id, schema_id, grantee, privilege_type)
* ``access_requests`` (request_id, role_name, object_id, column_name, privilege_type)

``seq`` and ``created_seq`` share one increasing order of catalog events.
A grant log entry applies to objects that exist when it is made; the state of
each (grantee, object, column, privilege) tuple is set by its latest entry.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.privileges import (
    acl_rank,
    builtin_public,
    expand_privilege,
    kind_privileges,
    schema_wide_kinds,
)
from ledgerlake.operators.closure import transitive_closure
from ledgerlake.sources.tables import read_table

PUBLIC = "PUBLIC"
GRANT = "GRANT"
TUPLE = ["grantee", "object_id", "column_name", "privilege_type"]
RIGHT = ["grantee", "object_id", "privilege_type"]
EVENT = ["seq", "action", "grantor"] + TUPLE

# The lab's two application tables and where their columns come from.
LAB_TABLES = {500: "employees", 501: "shop_orders"}


# ---------------------------------------------------------------- grant log compaction

def _by_privilege(entries: DataFrame) -> DataFrame:
    """One row per privilege that an entry names for its ``kind`` of object."""
    named = expand_privilege(F.col("privilege_type"), F.col("kind"), F.col("column_name"))
    return entries.withColumn("privilege_type", F.explode(named))


def _deciding(entries: DataFrame) -> DataFrame:
    """The schema-wide entries that can still decide: per right the latest one and the latest REVOKE.

    A later entry covers every object that an earlier one covers.
    """
    entry = F.struct("seq", "action", "grantor")
    last = entries.groupBy("grantee", "schema_id", "kind", "column_name", "privilege_type").agg(
        F.max(entry).alias("last"), F.max(F.when(F.col("action") != F.lit(GRANT), entry)).alias("revoked"))
    kept = F.array_compact(F.array_distinct(F.array("last", "revoked")))
    return last.withColumn("entry", F.explode(kept)).select("entry.*", *last.columns[:5])


def schema_wide(log: DataFrame) -> DataFrame:
    """The schema-wide entries, one row for each kind of object and privilege that they cover."""
    wide = log.where(F.col("all_of_kind").isNotNull()).select(
        *EVENT, F.explode(schema_wide_kinds(F.col("all_of_kind"))).alias("kind"))
    return _by_privilege(wide).withColumnRenamed("object_id", "schema_id")


def single_events(log: DataFrame, objects: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """One event per (entry, privilege) for the entries that name their object, as :func:`expand_log` gives them."""
    kinds = objects.select("object_id", "kind")
    targeted = log.where(F.col("all_of_kind").isNull()).join(kinds, "object_id").select(*EVENT, "kind")
    events = _by_privilege(targeted).select(*EVENT)
    return events.unionByName(log.join(kinds, "object_id", "left_anti").select(*EVENT)) if keep_unknown else events


def expand_log(log: DataFrame, objects: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """One event per (entry, target object, privilege).

    A plain entry targets its object; an ``all_of_kind`` entry targets the
    objects of those kinds in the schema that exist before the entry.  ALL
    expands by the target's kind.  Entries on unknown objects expand to nothing,
    or with ``keep_unknown`` (schema-wide ones too) to themselves with ALL kept as ALL.
    """
    members = objects.select(F.col("parent_id").alias("schema_id"), "kind", "object_id", "created_seq")
    on_objects = schema_wide(log).join(members, ["schema_id", "kind"]).where(F.col("created_seq") < F.col("seq"))
    return single_events(log, objects, keep_unknown).unionByName(on_objects.select(*EVENT))


def _last_grants(events: DataFrame, *place: str) -> DataFrame:
    """The grants still in force after ``events`` on a ``place``, with the number and grantor of the latest GRANT."""
    granted = F.col("action") == F.lit(GRANT)
    latest = events.groupBy("grantee", *place, "column_name", "privilege_type").agg(
        F.max("seq").alias("seq"), F.max_by("action", "seq").alias("action"), F.max_by("grantor", "seq").alias("grantor"),
        F.max(F.when(~granted & F.col("column_name").isNull(), F.col("seq"))).alias("_revoked_at"))
    # Revoking a privilege on the whole also takes it from the columns.
    right = Window.partitionBy("grantee", *place, "privilege_type")
    checked = latest.withColumn("_revoked_at", F.max("_revoked_at").over(right)).where(granted)
    return checked.where(F.col("column_name").isNull() | F.col("_revoked_at").isNull()
                         | (F.col("seq") > F.col("_revoked_at"))).drop("action", "_revoked_at")


def compact(events: DataFrame) -> DataFrame:
    """Tuples in force after applying ``events`` in seq order.

    A tuple is in force when its latest event is a GRANT and, for a column
    tuple, no table-level REVOKE of that privilege on the table came later.
    The grantor is that of the latest GRANT.
    """
    return _last_grants(events, "object_id").select(*TUPLE, "grantor")


class Grants:
    """The grants in force after a log and other events on single objects, looked up or listed.

    A schema-wide entry treats all objects of its schema alike, so what such entries leave in force is worked
    out once for the schema.  Only rights that another event touches are worked out object by object.

    ``defaults`` gives the grants made by default rules: all, or those of the rights it is called with.  There may be
    far more of them than anyone looks up, as a rule grants something on each later table.
    """

    #: Into so many parts the objects of a schema's kind are dealt, by grantee, when all grants are listed.
    PARTS = 16

    def __init__(self, log: DataFrame, objects: DataFrame, *others: DataFrame, keep_unknown: bool = False,
                 defaults: Callable[..., DataFrame] | None = None):
        self.objects = objects
        self.defaults = defaults
        self.single = reduce(DataFrame.unionByName, others, single_events(log, objects, keep_unknown))
        self.wide = schema_wide(log)

    def checkpoint(self) -> Grants:
        """These grants with their events worked out and kept, for repeated look-ups."""
        self.single, self.wide = self.single.checkpoint(), self.wide.checkpoint()
        return self

    def touched(self) -> DataFrame:
        """The rights (grantee, object_id, privilege_type) with events of their own."""
        rights = self.single.select(*RIGHT)
        return (rights.unionByName(self.defaults().select(*RIGHT)) if self.defaults else rights).distinct()

    def _members(self) -> DataFrame:
        return self.objects.select("object_id", F.col("parent_id").alias("schema_id"), "kind", "created_seq")

    def covering(self, rights: DataFrame, entries: DataFrame) -> DataFrame:
        """The events that schema-wide ``entries`` are for the given distinct ``rights``."""
        return rights.join(self._members(), "object_id").join(
            entries, ["grantee", "schema_id", "kind", "privilege_type"]).where("created_seq < seq").select(*EVENT)

    def on(self, rights: DataFrame) -> DataFrame:
        """The grants in force for the given distinct ``rights``."""
        events = self.single.join(rights, RIGHT, "left_semi").select(*EVENT).unionByName(
            self.covering(rights, _deciding(self.wide)))
        return compact(events.unionByName(self.defaults(rights)) if self.defaults else events)

    def spread(self, standing: DataFrame, rights: DataFrame) -> DataFrame:
        """``standing`` rows on a schema's kind repeated for its objects older than ``seq``, without the given ``rights``."""
        alike = ["grantee", "schema_id", "kind", "privilege_type"]
        apart = rights.join(self._members(), "object_id").groupBy(*alike).agg(F.collect_set("object_id").alias("_apart"))
        # Few rows become many here: without a fixed number of partitions they would be gathered in a few tasks.
        place = ["schema_id", "kind", "_part"]
        n = int(self.objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dealt = standing.join(apart, alike, "left").withColumn(
            "_part", F.pmod(F.hash("grantee"), F.lit(self.PARTS))).repartition(n, *place)
        members = self._members().withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(self.PARTS - 1)))).repartition(n, *place)
        return dealt.join(members, place).where((F.col("created_seq") < F.col("seq")) & ~F.coalesce(
            F.array_contains("_apart", F.col("object_id")), F.lit(False)))

    def besides(self, rights: DataFrame) -> DataFrame:
        """The grants in force for all but the given ``rights``, which have to include those touched."""
        return self.spread(_last_grants(self.wide, "schema_id", "kind"), rights).select(*TUPLE, "grantor")

    def all(self) -> DataFrame:
        """Every grant in force."""
        touched = self.touched()
        return self.on(touched).unionByName(self.besides(touched))


def default_rule_grants(rules: DataFrame, objects: DataFrame, rights: DataFrame | None = None) -> DataFrame:
    """Grants tables and views receive at creation from their creator's default rules in force then.

    Of these, only those of the given distinct ``rights`` (grantee, object_id, privilege_type), if there are any given.
    """
    expanded = rules.select(
        "seq", "action", "creator_id", "schema_id", "grantee",
        F.explode(expand_privilege(F.col("privilege_type"), F.lit("table"), F.lit(None).cast("string")))
        .alias("privilege_type"))
    tables = objects.where(F.col("kind").isin("table", "view")).select(
        "object_id", F.col("owner_id").alias("creator_id"), F.col("parent_id").alias("schema_id"), "created_seq")
    alike = ["creator_id", "schema_id"]
    if rights is not None:
        tables, alike = tables.join(rights, "object_id"), [*alike, "grantee", "privilege_type"]
    candidates = tables.join(expanded, alike).where(F.col("seq") < F.col("created_seq"))
    latest = candidates.groupBy("object_id", "grantee", "privilege_type").agg(
        F.max_by("action", "seq").alias("action"), F.first("created_seq").alias("granted_seq"))
    return latest.where(F.col("action") == F.lit(GRANT)).select(
        "object_id", "grantee", "privilege_type", "granted_seq")


def default_events(rules: DataFrame, objects: DataFrame, roles: DataFrame, rights: DataFrame | None = None) -> DataFrame:
    grants = default_rule_grants(rules, objects, rights)
    owners = objects.select("object_id", "owner_id").join(
        roles.select(F.col("role_id").alias("owner_id"), F.col("role_name").alias("grantor")), "owner_id", "left")
    return grants.join(owners, "object_id", "left").select(
        F.col("granted_seq").alias("seq"), F.lit(GRANT).alias("action"), "grantor", "grantee", "object_id",
        F.lit(None).cast("string").alias("column_name"), "privilege_type")


def _builtin_events(objects: DataFrame) -> DataFrame:
    return objects.select(
        F.col("created_seq").alias("seq"), F.lit(GRANT).alias("action"), F.lit(None).cast("string").alias("grantor"),
        F.lit(PUBLIC).alias("grantee"), "object_id", F.lit(None).cast("string").alias("column_name"),
        F.explode(builtin_public(F.col("kind"))).alias("privilege_type"))


def effective_grants(log: DataFrame, rules: DataFrame, objects: DataFrame, roles: DataFrame) -> Grants:
    """The log together with default-rule grants and the built-in PUBLIC rights."""
    return Grants(log, objects, _builtin_events(objects), defaults=partial(default_events, rules, objects, roles))


# ---------------------------------------------------------------- roles

def flowing_memberships(edges: DataFrame, roles: DataFrame) -> DataFrame:
    """Every (member, group) linked by a chain along which rights flow."""
    inheriting = edges.join(roles.where(F.col("inherits")).select(F.col("role_id").alias("member_id")),
                            "member_id", "left_semi")
    return transitive_closure(inheriting, "member_id", "group_id").select("member_id", "group_id")


def membership_closure(edges: DataFrame, roles: DataFrame) -> DataFrame:
    """Every (member, group) linked by a chain, with the shortest chain and whether rights flow.

    Rights flow along a chain when every role on it except the final group
    inherits; that is reachability over the edges whose member inherits.
    """
    reach = transitive_closure(edges, "member_id", "group_id")
    flowing = flowing_memberships(edges, roles).withColumn("inherited", F.lit(True))
    return reach.join(flowing, ["member_id", "group_id"], "left").select(
        "member_id", "group_id", F.col("depth").cast("int"),
        F.coalesce(F.col("inherited"), F.lit(False)).alias("inherited"))


def own_rights(grants: DataFrame, roles: DataFrame, closure: DataFrame, objects: DataFrame) -> DataFrame:
    """Rights that roles hold otherwise than through PUBLIC, one row per origin.

    ``direct``: granted to the role's name; ``group``: granted to a group the
    role inherits from; ``owner``: every privilege of the kind on owned objects;
    ``superuser``: one row with privilege ALL.
    """
    names = roles.select("role_id", F.col("role_name").alias("grantee"))
    named = grants.join(names, "grantee")
    cols = ["role_id", "object_id", "column_name", "privilege_type"]
    direct = named.select(*cols, F.lit("direct").alias("origin"))
    flows = closure.where(F.col("inherited")).select(F.col("member_id").alias("role_id"),
                                                     F.col("group_id").alias("_group"))
    via_group = named.select(F.col("role_id").alias("_group"), "object_id", "column_name", "privilege_type").join(
        flows, "_group").select(*cols, F.lit("group").alias("origin"))
    owner = objects.join(roles.select(F.col("role_id").alias("owner_id")), "owner_id").select(
        F.col("owner_id").alias("role_id"), "object_id", F.lit(None).cast("string").alias("column_name"),
        F.explode(kind_privileges(F.col("kind"))).alias("privilege_type"), F.lit("owner").alias("origin"))
    superuser = roles.where(F.col("is_superuser")).select(
        "role_id", F.lit(None).cast("bigint").alias("object_id"), F.lit(None).cast("string").alias("column_name"),
        F.lit("ALL").alias("privilege_type"), F.lit("superuser").alias("origin"))
    return direct.unionByName(via_group).unionByName(owner).unionByName(superuser).distinct()


def public_rights(grants: DataFrame) -> DataFrame:
    """(object_id, column_name, privilege_type) granted to PUBLIC, and so to every role."""
    return grants.where(F.col("grantee") == F.lit(PUBLIC)).select("object_id", "column_name", "privilege_type").distinct()


def effective_rights(grants: DataFrame, roles: DataFrame, closure: DataFrame, objects: DataFrame) -> DataFrame:
    """Rights of every role on every object, one row per origin: those of :func:`own_rights`, and ``public``.

    This repeats each PUBLIC right for every role.  Jobs that look rights up use :func:`held_rights` instead.
    """
    # PUBLIC is a group every role belongs to.
    members = roles.select("role_id", F.lit(PUBLIC).alias("grantee")).distinct()
    public = members.join(public_rights(grants).withColumn("grantee", F.lit(PUBLIC)), "grantee").select(
        "role_id", "object_id", "column_name", "privilege_type", F.lit("public").alias("origin"))
    return own_rights(grants, roles, closure, objects).unionByName(public)


def locate(requests: DataFrame, roles: DataFrame, objects: DataFrame) -> DataFrame:
    """``requests`` with the role and object they name, and the object's schema and database."""
    obj = objects.select("object_id", "kind", "parent_id", F.col("owner_id").alias("_owner"))
    parents = objects.select(F.col("object_id").alias("parent_id"), F.col("parent_id").alias("_grandparent"))
    located = obj.join(parents, "parent_id", "left").select(
        "object_id", "kind", "_owner",
        F.when(F.col("kind") == F.lit("database"), F.col("object_id"))
        .when(F.col("kind") == F.lit("schema"), F.col("parent_id"))
        .otherwise(F.col("_grandparent")).alias("_database"),
        F.when(~F.col("kind").isin("database", "schema"), F.col("parent_id")).alias("_schema"))
    who = roles.select(F.col("role_name"), F.col("role_id"), F.col("is_superuser"))
    return requests.join(who, "role_name", "left").join(located, "object_id", "left")


def grantees_of(roles: DataFrame, edges: DataFrame) -> DataFrame:
    """(role_id, grantee): the names whose grants a role can use: its own, its groups' and PUBLIC."""
    names = roles.select("role_id", F.col("role_name").alias("grantee"))
    groups = flowing_memberships(edges, roles).select(F.col("member_id").alias("_member"), F.col("group_id").alias("role_id"))
    return names.unionByName(names.select("role_id", F.lit(PUBLIC).alias("grantee"))).unionByName(
        groups.join(names, "role_id").select(F.col("_member").alias("role_id"), "grantee")).distinct()


def held_rights(located: DataFrame, grants: Grants, grantees: DataFrame, objects: DataFrame) -> DataFrame:
    """(role_id, object_id, column_name, privilege_type): of the rights that ``located`` requests need, those held.

    Only these are looked up: all rights of all roles would be far more than anyone asks for.
    """
    def right(place: str, privilege: Column) -> Column:
        return F.struct(F.col(place).alias("object_id"), privilege.alias("privilege_type"))

    needed = located.where(F.col("role_id").isNotNull() & ~F.col("is_superuser")).select("role_id", F.explode(F.array(
        right("_database", F.lit("CONNECT")), right("_schema", F.lit("USAGE")), right("object_id", F.col("privilege_type"))
    )).alias("right")).select("role_id", "right.*").where(F.col("object_id").isNotNull()).distinct()
    usable = needed.join(grantees, "role_id")
    granted = usable.join(grants.on(usable.select(*RIGHT).distinct()), RIGHT)
    owned = needed.join(objects.select("object_id", F.col("owner_id").alias("role_id"), "kind"), ["object_id", "role_id"]).where(
        F.array_contains(kind_privileges(F.col("kind")), F.col("privilege_type"))).withColumn(
        "column_name", F.lit(None).cast("string"))
    cols = ["role_id", "object_id", "column_name", "privilege_type"]
    return granted.select(*cols).unionByName(owned.select(*cols)).distinct()


def check_links(requests: DataFrame, grants: Grants, grantees: DataFrame, roles: DataFrame, objects: DataFrame) -> DataFrame:
    """Located ``requests`` with each link of their chain (_connect, _usage, _privilege) and denied_at.

    denied_at is the first missing link: role, object, connect, usage or privilege; NULL if none is.
    """
    checked = locate(requests, roles, objects)
    held = held_rights(checked, grants, grantees, objects)
    whole = held.where(F.col("column_name").isNull()).drop("column_name")
    for privilege, place, link in (("CONNECT", "_database", "connect"), ("USAGE", "_schema", "usage")):
        found = whole.where(F.col("privilege_type") == F.lit(privilege)).select(
            "role_id", F.col("object_id").alias(place), F.lit(True).alias(f"_has_{link}"))
        checked = checked.join(found, ["role_id", place], "left")
    on_object = whole.withColumn("_has_object", F.lit(True))
    on_column = held.where(F.col("column_name").isNotNull()).withColumn("_has_column", F.lit(True))
    checked = checked.join(on_object, ["role_id", "object_id", "privilege_type"], "left").join(
        on_column, ["role_id", "object_id", "column_name", "privilege_type"], "left")
    passes = F.coalesce(F.col("is_superuser"), F.lit(False))
    owner = F.coalesce(F.col("_owner") == F.col("role_id"), F.lit(False))

    linked = checked.withColumns({
        "_connect": passes | F.coalesce("_has_connect", F.lit(False)),
        "_usage": passes | F.col("_schema").isNull() | F.coalesce("_has_usage", F.lit(False)),
        "_privilege": passes | owner | F.coalesce("_has_object", "_has_column", F.lit(False))})
    denied = (F.when(F.col("role_id").isNull(), F.lit("role")).when(F.col("kind").isNull(), F.lit("object"))
              .when(~F.col("_connect"), F.lit("connect")).when(~F.col("_usage"), F.lit("usage"))
              .when(~F.col("_privilege"), F.lit("privilege")))
    return linked.withColumn("denied_at", denied).select(
        *requests.columns, "role_id", "is_superuser", "kind", "_owner", "_database", "_schema",
        "_connect", "_usage", "_privilege", "denied_at")


def review_requests(requests: DataFrame, grants: Grants, grantees: DataFrame, roles: DataFrame, objects: DataFrame
                    ) -> DataFrame:
    """Allow each request or name the first missing link: role, object, connect, usage, privilege."""
    return check_links(requests, grants, grantees, roles, objects).select(
        "request_id", F.col("denied_at").isNull().alias("allowed"), "denied_at")


# ---------------------------------------------------------------- jobs over a data folder

class Catalog:
    """The catalog tables of a data folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.roles = read_table(spark, tables_dir, "db_roles")
        self.edges = read_table(spark, tables_dir, "role_edges")
        self.objects = read_table(spark, tables_dir, "db_objects")
        self.log = read_table(spark, tables_dir, "grant_log")
        self.rules = read_table(spark, tables_dir, "default_rules")

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "access_requests")

    def current_grants(self) -> DataFrame:
        return Grants(self.log, self.objects).all()

    def issued_grants(self) -> Grants:
        """Grants from the log and default rules, without the built-in rights of PUBLIC."""
        return Grants(self.log, self.objects, defaults=partial(default_events, self.rules, self.objects, self.roles))

    def effective_grants(self) -> Grants:
        return effective_grants(self.log, self.rules, self.objects, self.roles)

    def grants_in_force(self) -> DataFrame:
        return self.effective_grants().all()

    def closure(self) -> DataFrame:
        return membership_closure(self.edges, self.roles)

    def grantees(self) -> DataFrame:
        return grantees_of(self.roles, self.edges)

    def rights(self) -> DataFrame:
        return effective_rights(self.grants_in_force(), self.roles, self.closure(), self.objects)

    def check(self, requests: DataFrame) -> DataFrame:
        """Every link of the requests' chains, as :func:`check_links` gives them."""
        return check_links(requests, self.effective_grants(), self.grantees(), self.roles, self.objects)

    def review(self, requests: DataFrame | None = None) -> DataFrame:
        return review_requests(self.requests() if requests is None else requests, self.effective_grants(), self.grantees(),
                               self.roles, self.objects)


def role_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every role with its flags, login roles first, then by name."""
    roles = read_table(spark, tables_dir, "db_roles")
    return roles.select("role_id", "role_name", "can_login", "is_superuser", "inherits", "can_create_role",
                        "can_create_db").orderBy(F.desc("can_login"), F.asc("role_name"))


def schema_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner role of every schema (schemas whose owner is missing are left out)."""
    c = Catalog(spark, tables_dir)
    schemas = c.objects.where(F.col("kind") == F.lit("schema"))
    return schemas.join(c.roles, schemas.owner_id == c.roles.role_id).select(
        F.col("object_id").alias("schema_id"), F.col("name").alias("schema_name"),
        F.col("role_name").alias("owner_name"))


def role_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct memberships by member and group name (edges to missing roles left out)."""
    c = Catalog(spark, tables_dir)
    m = c.roles.select(F.col("role_id").alias("member_id"), F.col("role_name").alias("member_name"))
    g = c.roles.select(F.col("role_id").alias("group_id"), F.col("role_name").alias("group_name"))
    return c.edges.join(m, "member_id").join(g, "group_id").select("member_id", "member_name", "group_id",
                                                                   "group_name")


def current_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grant log compacted to the privileges in force."""
    return Catalog(spark, tables_dir).current_grants()


def default_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants tables received at creation from their creator's default rules."""
    c = Catalog(spark, tables_dir)
    return default_rule_grants(c.rules, c.objects)


def role_membership_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group each role belongs to through chains of memberships."""
    return Catalog(spark, tables_dir).closure()


def effective_privileges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rights of every role, one row per origin."""
    return Catalog(spark, tables_dir).rights()


def access_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each access request allowed, or the first missing link."""
    return Catalog(spark, tables_dir).review()


def table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(object_id, column_name) of the lab's application tables, from the tables' own schemas."""
    rows = [(oid, name) for oid, table in LAB_TABLES.items()
            for name in read_table(spark, tables_dir, table).columns]
    return spark.createDataFrame(rows, "object_id bigint, column_name string")


def readable_columns(rights: DataFrame, roles: DataFrame, columns: DataFrame) -> DataFrame:
    """(role_id, object_id, column_name) a role may SELECT: a table-level SELECT covers every column."""
    whole = rights.where((F.col("privilege_type") == F.lit("SELECT")) & F.col("column_name").isNull()
                         & F.col("object_id").isNotNull()).select("role_id", "object_id")
    # A superuser reads every column of every table.
    supers = (rights.where(F.col("origin") == F.lit("superuser")).select("role_id").distinct()
              .withColumn("object_id", F.explode(F.array(*[F.lit(o).cast("bigint") for o in LAB_TABLES]))))
    table_level = whole.unionByName(supers).join(columns, "object_id").select("role_id", "object_id", "column_name")
    column_level = rights.where((F.col("privilege_type") == F.lit("SELECT")) & F.col("column_name").isNotNull()
                               ).select("role_id", "object_id", "column_name").join(
        columns, ["object_id", "column_name"], "left_semi")
    return table_level.unionByName(column_level).distinct()


def permitted_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every role, the columns of the lab's employees and orders tables it may read."""
    c = Catalog(spark, tables_dir)
    # Only rights on the two tables can matter, so only those of PUBLIC are repeated for every role.
    lab = F.col("object_id").isin(*LAB_TABLES)
    rights = effective_rights(c.grants_in_force().where(lab), c.roles, c.closure(), c.objects.where(lab))
    return readable_columns(rights, c.roles, table_columns(spark, tables_dir))


def extract_permitted(df: DataFrame, role_id: int, object_id: int, permitted: DataFrame) -> DataFrame:
    """The columns of table ``df`` (catalog object ``object_id``) that ``role_id`` may read, in table order."""
    allowed = {r[0] for r in permitted.where((F.col("role_id") == role_id) & (F.col("object_id") == object_id))
               .select("column_name").collect()}
    return df.select([c for c in df.columns if c in allowed])


def table_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct table-level privileges in force on the lab's employees and orders tables."""
    grants = Catalog(spark, tables_dir).current_grants()
    return grants.where(F.col("object_id").isin(*LAB_TABLES) & F.col("column_name").isNull()).select(
        "object_id", "grantee", "privilege_type").distinct()


def acl_items(grants: DataFrame) -> DataFrame:
    """Whole-object grants summarised as access-list items ``grantee=letters/grantor``."""
    ranked = grants.where(F.col("column_name").isNull()).withColumn("_r", acl_rank(F.col("privilege_type")))
    grouped = ranked.where(F.col("_r").isNotNull()).groupBy("object_id", "grantee", "grantor").agg(
        F.array_sort(F.collect_set("_r")).alias("_rs"))
    letters = F.array_join(F.transform(F.col("_rs"), lambda r: r["letter"]), "")
    who = F.when(F.col("grantee") == F.lit(PUBLIC), F.lit("")).otherwise(F.col("grantee"))
    return grouped.select("object_id", "grantee", "grantor", letters.alias("letters")).withColumn(
        "acl_item", F.concat(who, F.lit("="), F.col("letters"), F.lit("/"), F.col("grantor")))


def acl_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Privileges in force on each object as compact access-list items."""
    return acl_items(Catalog(spark, tables_dir).current_grants())


def public_exposure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects on which PUBLIC, and so every role, holds a privilege."""
    c = Catalog(spark, tables_dir)
    public = c.grants_in_force().where(F.col("grantee") == F.lit(PUBLIC))
    # Built-in rights are whole-object rights; a right counts as explicit when
    # any log entry granted that exact tuple to PUBLIC (column compared NULL-safely).
    explicit = expand_log(c.log, c.objects).where(
        (F.col("grantee") == F.lit(PUBLIC)) & (F.col("action") == F.lit(GRANT))).select(
        F.col("object_id").alias("_eo"), F.col("column_name").alias("_ec"), F.col("privilege_type").alias("_ep"),
    ).distinct()
    builtins = _builtin_events(c.objects).select("object_id", "privilege_type").withColumn("_builtin", F.lit(True))
    keys = ["object_id", "column_name", "privilege_type"]
    objs = c.objects.select("object_id", "kind", "name", "parent_id")
    schema_names = c.objects.where(F.col("kind") == F.lit("schema")).select(
        F.col("object_id").alias("parent_id"), F.col("name").alias("_parent_name"))
    held = public.select(*keys).distinct()
    is_explicit = ((held.object_id == explicit._eo) & held.column_name.eqNullSafe(explicit._ec)
                   & (held.privilege_type == explicit._ep))
    joined = (held.join(explicit, is_explicit, "left")
              .join(builtins, ["object_id", "privilege_type"], "left")
              .withColumn("_builtin", F.col("column_name").isNull() & F.col("_builtin").isNotNull())
              .withColumn("_explicit", F.when(F.col("_eo").isNotNull(), F.lit(True)))
              .join(objs, "object_id", "left").join(schema_names, "parent_id", "left"))
    return joined.select(
        "object_id", "kind", "name",
        F.when(~F.col("kind").isin("database", "schema"), F.col("_parent_name")).alias("schema_name"),
        "column_name", "privilege_type",
        (F.col("_builtin") & F.col("_explicit").isNull()).alias("builtin"))


def dangling_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants in force that name roles or objects that no longer exist."""
    c = Catalog(spark, tables_dir)
    names = c.roles.select(F.col("role_name").alias("grantee"), F.lit(True).alias("_role"))
    objs = c.objects.select("object_id", F.lit(True).alias("_object"))
    missing_role = (F.col("grantee") != F.lit(PUBLIC)) & F.col("_role").isNull()
    # Whether a grant dangles depends on the role and object that its entries name; most entries can be left out.
    stray = c.log.join(names.distinct(), "grantee", "left").join(objs, "object_id", "left").where(
        missing_role | F.col("_object").isNull()).select(*c.log.columns)
    grants = Grants(stray, c.objects, keep_unknown=True).all()
    flagged = grants.join(names, "grantee", "left").join(objs, "object_id", "left").select(
        *TUPLE,
        missing_role.alias("missing_role"),
        F.col("_object").isNull().alias("missing_object"))
    return flagged.where(F.col("missing_role") | F.col("missing_object"))


def denial_summary(review: DataFrame, requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Requests and distinct roles per schema, requested privilege and outcome."""
    obj = objects.select("object_id", F.when(F.col("kind") == F.lit("schema"), F.col("object_id"))
                         .when(F.col("kind") != F.lit("database"), F.col("parent_id")).alias("schema_id"))
    return (review.join(requests.select("request_id", "object_id", "role_name", "privilege_type"), "request_id")
            .join(obj, "object_id", "left")
            .groupBy("schema_id", "privilege_type", "denied_at")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("role_name").alias("roles")))


def access_denial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where access chains most often break: requests by schema, privilege and outcome."""
    c = Catalog(spark, tables_dir)
    return denial_summary(c.review(), c.requests(), c.objects)
