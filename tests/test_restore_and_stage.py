"""Restoring snapshots as tables and staging sources as snapshots: state and refusals."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest

from wharf import catalog
from wharf.operators.restore import restore_database
from wharf.operators.stage import stage_snapshot
from wharf.sources.snapshot import list_datasets, read_dataset

ORDERS_SCHEMA = (
    "order_id bigint, note string, amount decimal(19,4), placed timestamp_ntz, "
    "tags array<string>, attrs map<string,int>"
)
ORDERS = [
    (1, "plain", Decimal("1.5000"), datetime(2024, 1, 1, 0, 0, 0, 123456), ["a"], {"k": 1}),
    (2, None, None, None, None, None),
    (2, None, None, None, None, None),
    (3, "  padded  ", Decimal("-0.0001"), datetime(2024, 12, 31, 23, 59, 59), [], {}),
    (4, "ünïcode, \"quoted\"\nline", Decimal("999999999999999.9999"), datetime(2022, 1, 1), ["x", None], {"z": None}),
]


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _map_free(df):
    return df.drop("attrs")


@pytest.fixture()
def snapshot(spark, workdir):
    """A snapshot folder: one directory dataset, one single-file dataset, and bookkeeping entries."""
    snap = os.path.join(workdir, "snapshot")
    spark.createDataFrame(ORDERS, ORDERS_SCHEMA).write.parquet(os.path.join(snap, "orders"))
    spark.createDataFrame([(1, "north"), (2, "south")], "id int, name string").coalesce(1).write.parquet(
        os.path.join(workdir, "single")
    )
    part = [f for f in os.listdir(os.path.join(workdir, "single")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(workdir, "single", part), os.path.join(snap, "Regions.parquet"))
    os.makedirs(os.path.join(snap, "_interrupted", "old"))
    return snap


def test_snapshot_lists_datasets_in_lower_case_and_skips_bookkeeping(spark, snapshot):
    assert sorted(list_datasets(spark, snapshot)) == ["orders", "regions"]


def test_a_folder_may_carry_the_ending_of_its_files(spark, workdir):
    orders = spark.createDataFrame(ORDERS, ORDERS_SCHEMA)
    orders.repartition(2).write.parquet(os.path.join(workdir, "Orders.parquet"))
    assert list(list_datasets(spark, workdir)) == ["orders"]
    assert sorted(read_dataset(spark, workdir, "orders").collect()) == sorted(orders.collect())


def test_restore_lands_in_a_fresh_load_folder_and_round_trips(spark, snapshot, workdir):
    root = os.path.join(workdir, "root")
    report = restore_database(spark, snapshot, root, namespace="default")
    rows = {r["dataset"]: r for r in report.collect()}
    assert rows["orders"]["row_count"] == 5 and rows["regions"]["row_count"] == 2
    for r in rows.values():
        assert r["location"].startswith("file:" + root)
    load_dirs = [d for d in os.listdir(root) if d[0] not in "_."]  # others are bookkeeping
    assert len(load_dirs) == 1
    assert sorted(os.listdir(os.path.join(root, load_dirs[0]))) == ["orders", "regions"]
    restored = spark.table("default.orders")
    source = spark.read.parquet(os.path.join(snapshot, "orders"))
    assert restored.schema == source.schema
    assert same_rows(_map_free(restored), _map_free(source))
    assert catalog.table_info(spark, "default.orders").table_type == "EXTERNAL"
    spark.sql("DROP TABLE default.orders")
    spark.sql("DROP TABLE default.regions")


def test_restore_refuses_existing_tables_without_replace(spark, snapshot, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS rtest")
    restore_database(spark, snapshot, os.path.join(workdir, "r1"), tables={"orders": "rtest.orders"}).collect()
    with pytest.raises(FileExistsError):
        restore_database(spark, snapshot, os.path.join(workdir, "r2"), tables={"orders": "RTEST.Orders"})
    assert not os.path.exists(os.path.join(workdir, "r2")), "nothing is written before the refusal"


def test_replace_gives_new_schema_and_unregisters_leftovers_of_the_same_root(spark, snapshot, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS rtest")
    stale = os.path.join(workdir, "stale")
    spark.createDataFrame([("x",)], "only string").write.parquet(os.path.join(stale, "orders"))
    spark.createDataFrame([(1,)], "k int").write.parquet(os.path.join(stale, "leftover"))
    root = os.path.join(workdir, "root")
    restore_database(
        spark, stale, root, tables={"orders": "rtest.orders2", "leftover": "rtest.leftover"}, replace=True
    ).collect()
    old_files = catalog.table_info(spark, "rtest.orders2").location
    restore_database(spark, snapshot, root, tables={"orders": "rtest.orders2"}, replace=True).collect()
    assert spark.table("rtest.orders2").columns == [f.split()[0] for f in ORDERS_SCHEMA.split(", ")]
    assert spark.table("rtest.orders2").count() == 5
    assert not spark.catalog.tableExists("rtest.leftover")
    assert os.path.isdir(old_files.replace("file:", "")), "replaced data stays on storage"


def test_move_writes_where_the_caller_says(spark, snapshot, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS rtest")
    target = os.path.join(workdir, "elsewhere", "orders data")
    report = restore_database(
        spark, snapshot, os.path.join(workdir, "root"), tables={"orders": "rtest.moved"}, move={"orders": target}
    ).collect()
    assert report[0]["location"] == "file:" + target
    assert os.path.exists(os.path.join(target, "_SUCCESS"))
    assert spark.table("rtest.moved").count() == 5


def test_restore_refuses_a_destination_inside_the_snapshot(spark, snapshot, workdir):
    with pytest.raises(ValueError):
        restore_database(
            spark, snapshot, os.path.join(workdir, "root"), tables={"orders": "rtest.bad"},
            move={"orders": os.path.join(snapshot, "orders", "copy")},
        )


def test_restore_refuses_to_replace_a_managed_table(spark, snapshot, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS rtest")
    spark.sql("DROP TABLE IF EXISTS rtest.managed")
    spark.createDataFrame([(1,)], "k int").write.saveAsTable("rtest.managed")
    with pytest.raises(ValueError):
        restore_database(
            spark, snapshot, os.path.join(workdir, "root"), tables={"orders": "rtest.managed"}, replace=True
        )
    assert spark.table("rtest.managed").count() == 1
    spark.sql("DROP TABLE rtest.managed")


def test_restore_of_unknown_dataset_raises(spark, snapshot, workdir):
    with pytest.raises(KeyError):
        restore_database(spark, snapshot, os.path.join(workdir, "root"), tables={"nope": "rtest.nope"})


def test_stage_writes_committed_datasets_and_skips_them_next_time(spark, workdir):
    sources = {
        "orders": spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
        "empty": spark.createDataFrame([], "k int"),
    }
    snap = os.path.join(workdir, "snap")
    first = {r["table_name"]: r["action"] for r in stage_snapshot(sources, snap).collect()}
    assert first == {"orders": "staged", "empty": "staged"}
    assert os.path.exists(os.path.join(snap, "orders", "_SUCCESS"))
    assert spark.read.parquet(os.path.join(snap, "empty")).count() == 0
    again = {r["table_name"]: r["action"] for r in stage_snapshot(sources, snap).collect()}
    assert again == {"orders": "skipped", "empty": "skipped"}
    staged = spark.read.parquet(os.path.join(snap, "orders"))
    assert same_rows(_map_free(staged), _map_free(sources["orders"]))


def test_stage_rewrites_an_interrupted_dataset_and_sets_the_old_one_aside(spark, workdir):
    sources = {"orders": spark.createDataFrame(ORDERS, ORDERS_SCHEMA)}
    snap = os.path.join(workdir, "snap")
    stage_snapshot(sources, snap).collect()
    os.remove(os.path.join(snap, "orders", "_SUCCESS"))
    parts = sorted(f for f in os.listdir(os.path.join(snap, "orders")) if f.startswith("part-"))
    os.remove(os.path.join(snap, "orders", parts[0]))
    actions = stage_snapshot(sources, snap).collect()
    assert [tuple(r) for r in actions] == [("orders", "staged")]
    assert spark.read.parquet(os.path.join(snap, "orders")).count() == 5
    aside = os.listdir(os.path.join(snap, "_interrupted"))
    assert len(aside) == 1 and aside[0].startswith("orders-")
    assert sorted(list_datasets(spark, snap)) == ["orders"]


def test_stage_refresh_sets_the_committed_copy_aside(spark, workdir):
    snap = os.path.join(workdir, "snap")
    stage_snapshot({"t": spark.range(3)}, snap).collect()
    actions = stage_snapshot({"t": spark.range(5)}, snap, refresh=True).collect()
    assert [tuple(r) for r in actions] == [("t", "staged")]
    assert spark.read.parquet(os.path.join(snap, "t")).count() == 5
    assert len(os.listdir(os.path.join(snap, "_replaced"))) == 1


def test_stage_refuses_to_write_over_its_own_source(spark, workdir):
    snap = os.path.join(workdir, "snap")
    stage_snapshot({"t": spark.range(3)}, snap).collect()
    src = spark.read.parquet(os.path.join(snap, "t"))
    with pytest.raises(ValueError):
        stage_snapshot({"t": src}, snap, refresh=True)
    assert spark.read.parquet(os.path.join(snap, "t")).count() == 3


def test_rerun_into_the_same_destination_keeps_the_finished_copy(spark, snapshot, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS rtest")
    target = os.path.join(workdir, "fixed", "orders")
    args = dict(tables={"orders": "rtest.again"}, move={"orders": target}, replace=True)
    restore_database(spark, snapshot, os.path.join(workdir, "root"), **args).collect()
    files = sorted(os.listdir(target))
    stamps = {f: os.path.getmtime(os.path.join(target, f)) for f in files}
    restore_database(spark, snapshot, os.path.join(workdir, "root"), **args).collect()
    assert sorted(os.listdir(target)) == files
    assert {f: os.path.getmtime(os.path.join(target, f)) for f in files} == stamps
    assert spark.table("rtest.again").count() == 5


def test_destination_holding_other_data_is_refused(spark, snapshot, workdir):
    target = os.path.join(workdir, "taken")
    spark.range(2).write.parquet(target)
    with pytest.raises(FileExistsError):
        restore_database(
            spark, snapshot, os.path.join(workdir, "root"), tables={"orders": "rtest.taken"},
            move={"orders": target}, replace=True,
        )
    assert spark.read.parquet(target).count() == 2
