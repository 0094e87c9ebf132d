"""Table edits, lookups and snapshot publishing on small made-up tables."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlake.operators.edits import EditError, assign_keys
from ledgerlake.plans import lab
from ledgerlake.plans import lab_sql as S
from ledgerlake.session import new_run_dir
from ledgerlake.sources.snapshots import SnapshotTable
from tests.compare import assert_matches_sql

EMPLOYEES = "emp_id bigint, name string, salary decimal(10,2), dept string, email string"


def seed(spark):
    rows = [(1, "Alice", Decimal("75000.00"), "HR", None), (2, "Bob", Decimal("60000.00"), "Engineering", None),
            (3, "Carol", Decimal("90000.00"), "Engineering", None)]
    store = lab.LabStore(spark, new_run_dir(spark, "labtest"))
    store.load("employees", spark.createDataFrame(rows, EMPLOYEES))
    return store


def test_lookup_second_seed_employee(spark):
    store = seed(spark)
    probes = spark.createDataFrame([("Bob",), ("bob",), ("Nobody",)], "probe_name string")
    out = {r["probe_name"]: (r["matches"], r["salary"]) for r in
           lab.salary_by_name(store.table("employees").read(), probes).collect()}
    assert out == {"Bob": (1, Decimal("60000.00")), "bob": (0, None), "Nobody": (0, None)}


def test_lookup_repeated_name_gives_one_row(spark):
    rows = spark.createDataFrame([(1, "Ann", Decimal("1.00"), None, None), (2, "Ann", Decimal("2.00"), None, None)],
                                 EMPLOYEES)
    out = lab.salary_by_name(rows, spark.createDataFrame([("Ann",)], "probe_name string")).collect()
    assert [(r["matches"], r["salary"]) for r in out] == [(2, Decimal("1.00"))]


def test_insert_then_raise(spark):
    store = seed(spark)
    batch = spark.createDataFrame([("Dave", Decimal("80000.00"), "Sales")], "name string, salary decimal(10,2), "
                                                                             "dept string")
    inserted = lab.insert_batch(store, "employees", batch, required=("name",))
    dave = inserted.where(F.col("name") == "Dave").collect()[0]
    assert dave["emp_id"] == 4 and dave["email"] is None
    raised = store.edit("employees", lambda rows, _: lab.raise_salaries(rows, 10))
    assert raised.where(F.col("name") == "Dave").collect()[0]["salary"] == Decimal("88000.00")


def test_insert_update_delete_and_keys_not_reused(spark):
    store = seed(spark)
    batch = spark.createDataFrame([("Eve", Decimal("38000.00"))], "name string, salary decimal(10,2)")
    store.edit("employees", lambda rows, _: rows.unionByName(
        batch.withColumn("emp_id", F.lit(5).cast("bigint")).withColumn("dept", F.lit(None).cast("string"))
        .withColumn("email", F.lit(None).cast("string"))))
    from ledgerlake.operators.edits import delete_where, update_where
    updated = store.edit("employees", lambda rows, _: update_where(
        rows, F.col("emp_id") == 5, {"salary": F.lit(Decimal("90000.00"))}))
    assert updated.where("emp_id = 5").collect()[0]["salary"] == Decimal("90000.00")
    deleted = store.edit("employees", lambda rows, _: delete_where(rows, F.col("emp_id") == 5))
    assert deleted.where("emp_id = 5").count() == 0
    again = lab.insert_batch(store, "employees", spark.createDataFrame([("Finn",)], "name string"))
    assert again.where(F.col("name") == "Finn").collect()[0]["emp_id"] == 6
    store.edit("employees", lambda rows, _: delete_where(rows, F.col("emp_id") == 6))
    last = lab.insert_batch(store, "employees", spark.createDataFrame([("Gus",)], "name string"))
    assert last.where(F.col("name") == "Gus").collect()[0]["emp_id"] == 7


def test_batch_from_a_shuffle_keeps_every_row(spark):
    store = seed(spark)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        batch = spark.range(20_000).groupBy((F.col("id") % 15_000).alias("k")).count().select(
            F.col("k").cast("string").alias("name"))
        out = lab.insert_batch(store, "employees", batch)
        assert out.count() == 15_003 and out.select("emp_id").distinct().count() == 15_003
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_failed_edit_keeps_previous_snapshot(spark):
    store = seed(spark)
    before = store.table("employees").current_version()
    with pytest.raises(PySparkException):
        store.edit("employees", lambda rows, _: lab.raise_salaries(rows, 100000))
    assert store.table("employees").current_version() == before
    assert sorted(r["salary"] for r in store.table("employees").read().collect())[0] == Decimal("60000.00")


def test_batch_with_null_name_or_unknown_column_is_rejected(spark):
    store = seed(spark)
    with pytest.raises(PySparkException):
        lab.insert_batch(store, "employees", spark.createDataFrame([(None,)], "name string"), required=("name",))
    with pytest.raises(EditError):
        lab.insert_batch(store, "employees", spark.createDataFrame([("x", 1)], "name string, bonus int"))
    assert store.table("employees").current_version() == 1


def test_update_sees_old_values(spark):
    store = seed(spark)
    out = {r["emp_id"]: (r["dept"], r["salary"]) for r in
           store.edit("employees", lambda rows, _: lab.employee_update(rows)).collect()}
    assert out[2] == ("Platform", Decimal("60500.00")) and out[1] == ("HR", Decimal("75000.00"))


def test_assigned_keys_are_dense_and_distinct(spark):
    batch = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x")
    keys = sorted(r["k"] for r in assign_keys(batch, "k", 41).collect())
    assert keys == list(range(42, 1042))


def test_snapshot_versions(spark):
    t = SnapshotTable(spark, new_run_dir(spark, "snap"))
    assert not t.exists()
    t.publish(spark.range(3))
    t.publish(spark.range(5))
    assert t.current_version() == 2 and t.read().count() == 5 and t.read(1).count() == 3


@pytest.mark.parametrize("job,sql", [
    (lab.employee_update_where, S.EMPLOYEE_UPDATE_WHERE_SQL),
    (lab.order_status_update, S.ORDER_STATUS_UPDATE_SQL),
    (lab.order_delete_where, S.ORDER_DELETE_WHERE_SQL),
    (lab.salary_raise, S.SALARY_RAISE_SQL),
], ids=["employee_update_where", "order_status_update", "order_delete_where", "salary_raise"])
def test_edit_jobs_match_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


def test_truncate_and_drop(spark):
    t = SnapshotTable(spark, new_run_dir(spark, "snap"))
    t.publish(spark.range(3))
    t.truncate(spark.range(1).schema)
    assert t.read().count() == 0 and t.read().columns == ["id"]
    assert t.metadata()["published_by"]
    t.drop()
    assert not t.exists()
    t.publish(spark.range(2))
    assert t.read().count() == 2
