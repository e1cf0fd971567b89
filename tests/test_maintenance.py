"""Retention, storage footprint and relocation of stored tables."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from wharf import catalog
from wharf.operators.maintenance import (
    BudgetExceeded,
    relocate_table,
    relocate_tables,
    retain_since,
    retention_impact,
    storage_footprint,
    vacuum_to,
)

AS_OF = datetime(2024, 6, 8, 0, 0)
TIMES = [
    None,
    AS_OF,
    AS_OF + timedelta(hours=5),
    AS_OF - timedelta(days=1),
    AS_OF - timedelta(days=1, microseconds=1),
    AS_OF - timedelta(days=3),
    datetime(1970, 1, 1),
    AS_OF - timedelta(hours=23, minutes=59, seconds=59, microseconds=999999),
]
ROWS = [(i, t, "gw" if i % 3 == 0 else f"h{i % 2}") for i, t in enumerate(TIMES * 3)]


def brute_keep(ts, as_of=AS_OF, max_age=timedelta(days=1)):
    return ts is None or ts >= as_of - max_age


@pytest.mark.parametrize("ts_type", ["timestamp_ntz", "timestamp"])
def test_retain_since_matches_brute_force(spark, ts_type):
    df = spark.createDataFrame(ROWS, f"id int, ts {ts_type}, host string")
    got = sorted(r["id"] for r in retain_since(df, "ts", AS_OF).collect())
    assert got == sorted(i for i, t, _ in ROWS if brute_keep(t))


def test_retain_since_other_age(spark):
    df = spark.createDataFrame(ROWS, "id int, ts timestamp_ntz, host string")
    age = timedelta(hours=36)
    got = sorted(r["id"] for r in retain_since(df, "ts", AS_OF, age).collect())
    assert got == sorted(i for i, t, _ in ROWS if brute_keep(t, max_age=age))


def test_retention_filter_reaches_the_scan(spark, workdir):
    path = os.path.join(workdir, "log")
    spark.createDataFrame(ROWS, "id int, ts timestamp_ntz, host string").write.parquet(path)
    plan = retain_since(spark.read.parquet(path), "ts", AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(ts),GreaterThanOrEqual(ts," in plan or "PushedFilters: [Or(GreaterThanOrEqual(ts," in plan


def test_retention_impact_per_host(spark):
    df = spark.createDataFrame(ROWS, "id int, ts timestamp_ntz, host string")
    got = {r["host"]: (r["kept_rows"], r["dropped_rows"]) for r in retention_impact(df, "host", "ts", AS_OF).collect()}
    want = {}
    for _, t, h in ROWS:
        k, d = want.get(h, (0, 0))
        want[h] = (k + brute_keep(t), d + (not brute_keep(t)))
    assert got == want


def test_vacuum_writes_elsewhere_and_refuses_its_source(spark, workdir):
    src = os.path.join(workdir, "log")
    spark.createDataFrame(ROWS, "id int, ts timestamp_ntz, host string").write.parquet(src)
    df = spark.read.parquet(src)
    kept = vacuum_to(df, "ts", AS_OF, os.path.join(workdir, "kept"))
    assert kept.count() == sum(brute_keep(t) for _, t, _ in ROWS)
    assert spark.read.parquet(src).count() == len(ROWS)
    with pytest.raises(ValueError):
        vacuum_to(df, "ts", AS_OF, src)


def _tree_sizes(root):
    files, total = 0, 0
    for d, dirs, names in os.walk(root):
        rel = os.path.relpath(d, root)
        if rel != "." and any(p.startswith((".", "_")) for p in rel.split(os.sep)):
            continue
        for n in names:
            if not n.startswith((".", "_")):
                files += 1
                total += os.path.getsize(os.path.join(d, n))
    return files, total


def test_storage_footprint_matches_file_sizes(spark, workdir):
    a = os.path.join(workdir, "a")
    spark.range(1000).repartition(3).write.parquet(a)
    b = os.path.join(workdir, "b")
    spark.range(50).selectExpr("id", "id % 2 AS p").write.partitionBy("p").parquet(b)
    os.makedirs(os.path.join(b, "_temporary", "0"))
    with open(os.path.join(b, "_temporary", "0", "part-x.parquet"), "wb") as f:
        f.write(b"0" * 100)
    got = {r["table_name"]: (r["file_count"], r["total_bytes"]) for r in storage_footprint(spark, {"a": a, "b": b}).collect()}
    assert got == {"a": _tree_sizes(a), "b": _tree_sizes(b)}
    total = sum(v[1] for v in got.values())
    storage_footprint(spark, {"a": a, "b": b}, budget_bytes=total)
    with pytest.raises(BudgetExceeded):
        storage_footprint(spark, {"a": a, "b": b}, budget_bytes=total - 1)


def _external(spark, name, path, df, partition_by=()):
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    catalog.create_external_table(spark, name, path, df.schema if not partition_by else None, partition_by)


def test_relocate_plain_table_keeps_name_rows_and_old_files(spark, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS mtest")
    spark.sql("DROP TABLE IF EXISTS mtest.plain")
    old = os.path.join(workdir, "old")
    df = spark.createDataFrame(ROWS, "id int, ts timestamp_ntz, host string")
    _external(spark, "mtest.plain", old, df)
    new = os.path.join(workdir, "new")
    moved = relocate_table(spark, "mtest.plain", new)
    assert moved["action"] == "moved" and moved["row_count"] == len(ROWS)
    assert catalog.table_info(spark, "mtest.plain").location == "file:" + new
    assert spark.table("mtest.plain").exceptAll(df).count() == 0 and df.exceptAll(spark.table("mtest.plain")).count() == 0
    assert os.path.isdir(old) and any(f.startswith("part-") for f in os.listdir(old))
    assert relocate_table(spark, "mtest.plain", new)["action"] == "skipped"


def test_relocate_partitioned_table_sees_every_partition_in_column_order(spark, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS mtest")
    spark.sql("DROP TABLE IF EXISTS mtest.parts")
    df = spark.createDataFrame(ROWS, "id int, ts timestamp_ntz, host string")
    _external(spark, "mtest.parts", os.path.join(workdir, "old"), df, ["host"])
    before = spark.table("mtest.parts")
    cols = before.columns
    relocate_table(spark, "mtest.parts", os.path.join(workdir, "new"))
    after = spark.table("mtest.parts")
    assert after.columns == cols
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    assert sorted(r[0] for r in spark.sql("SHOW PARTITIONS mtest.parts").collect()) == ["host=gw", "host=h0", "host=h1"]


def test_relocate_refuses_managed_tables_and_overlapping_targets(spark, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS mtest")
    spark.sql("DROP TABLE IF EXISTS mtest.managed")
    spark.range(3).write.saveAsTable("mtest.managed")
    with pytest.raises(ValueError):
        relocate_table(spark, "mtest.managed", os.path.join(workdir, "x"))
    spark.sql("DROP TABLE mtest.managed")
    spark.sql("DROP TABLE IF EXISTS mtest.inner")
    old = os.path.join(workdir, "old2")
    _external(spark, "mtest.inner", old, spark.range(3))
    with pytest.raises(ValueError):
        relocate_table(spark, "mtest.inner", os.path.join(old, "sub"))


def test_relocate_tables_rerun_is_a_no_op(spark, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS mtest")
    for t in ("r1", "r2"):
        spark.sql(f"DROP TABLE IF EXISTS mtest.{t}")
        _external(spark, f"mtest.{t}", os.path.join(workdir, t), spark.range(7))
    root = os.path.join(workdir, "newroot")
    first = sorted(tuple(r) for r in relocate_tables(spark, ["mtest.r1", "mtest.r2"], root).collect())
    assert first == [("mtest.r1", "moved", 7), ("mtest.r2", "moved", 7)]
    again = sorted(tuple(r) for r in relocate_tables(spark, ["mtest.r1", "mtest.r2"], root).collect())
    assert again == [("mtest.r1", "skipped", 7), ("mtest.r2", "skipped", 7)]
