"""Stopped, repeated and outdated copies: what restores and relocations take over and what they refuse."""

from __future__ import annotations

import os

import pytest

from wharf import catalog
from wharf.operators.maintenance import relocate_table, relocate_tables, storage_footprint
from wharf.operators.query import StatementError, run_sql
from wharf.operators.restore import restore_database, restore_incremental
from wharf.operators.verify import content_checksum
from wharf.plans.query_jobs import order_preview
from wharf.plans.restore_jobs import ensure_restored, setup_sample_warehouse
from wharf.sources.snapshot import UnfinishedDataset


@pytest.fixture()
def ns(spark):
    name = f"again_{os.urandom(4).hex()}"
    spark.sql(f"CREATE NAMESPACE {name}")
    return name


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def stop_half_way(folder):
    """Leave a folder as a write that was stopped: no marker, one part file gone."""
    os.remove(os.path.join(folder, "_SUCCESS"))
    os.remove(sorted(files(folder))[0])


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_a_column_that_later_files_add_survives(spark, workdir, ns):
    data = f"{workdir}/snap/t"
    spark.createDataFrame([(1,)], "id int").write.parquet(data)
    spark.createDataFrame([(2, "new")], "id int, note string").write.mode("append").parquet(data)
    restore_database(spark, f"{workdir}/snap", f"{workdir}/root", namespace=ns)
    assert sorted(map(tuple, spark.table(f"{ns}.t").collect())) == [(1, None), (2, "new")]


def test_an_unfinished_dataset_is_refused(spark, workdir, ns):
    spark.range(100).repartition(4).write.parquet(f"{workdir}/snap/t")
    stop_half_way(f"{workdir}/snap/t")
    with pytest.raises(UnfinishedDataset):
        restore_database(spark, f"{workdir}/snap", f"{workdir}/root", namespace=ns)
    assert not spark.catalog.tableExists(f"{ns}.t")


def test_a_dataset_name_may_hold_dots(spark, workdir, ns):
    spark.range(3).write.parquet(f"{workdir}/snap/v1.2")
    report = restore_database(spark, f"{workdir}/snap", f"{workdir}/root", namespace=ns).collect()
    assert report[0].row_count == 3 and spark.table(f"{ns}.v1_2").count() == 3


def test_incremental_restore_keeps_current_tables_and_finishes_the_others(spark, workdir, ns):
    snap, root = f"{workdir}/snap", f"{workdir}/root"
    for name in ("whole", "stopped", "changed", "missing"):
        spark.range(10).repartition(3).write.parquet(f"{snap}/{name}")
    tables = {name: f"{ns}.{name}" for name in ("whole", "stopped", "changed")}
    restore_incremental(spark, snap, root, tables)
    stop_half_way(f"{root}/stopped")
    spark.range(5, 9).write.mode("overwrite").parquet(f"{snap}/changed")
    before = files(f"{root}/whole")
    tables["missing"] = f"{ns}.missing"
    got = {r.table_name.split(".")[1]: (r.action, r.row_count) for r in restore_incremental(spark, snap, root, tables).collect()}
    assert got == {"whole": ("kept", 10), "stopped": ("restored", 10), "changed": ("restored", 4), "missing": ("restored", 10)}
    assert files(f"{root}/whole") == before
    assert ids(spark.table(f"{ns}.changed")) == [5, 6, 7, 8] and ids(spark.table(f"{ns}.stopped")) == list(range(10))
    every = files(root)
    assert {r.action for r in restore_incremental(spark, snap, root, tables).collect()} == {"kept"}
    assert files(root) == every


def test_setup_runs_again_with_changed_sources_and_keeps_old_files(spark, workdir):
    root = f"{workdir}/root"
    for run, count in (("a", 5), ("b", 8)):
        spark.range(count).write.parquet(f"{workdir}/source-{run}/order_headers")
        setup_sample_warehouse(spark, f"{workdir}/source-{run}", f"{workdir}/staging-{run}", root, ["order_headers"])
        assert spark.table("sales.order_headers").count() == count
    assert sum(spark.read.parquet(f"{root}/_replaced/{d}").count() for d in os.listdir(f"{root}/_replaced")) == 5
    stop_half_way(f"{root}/order_headers")
    setup_sample_warehouse(spark, f"{workdir}/source-b", f"{workdir}/staging-b", root, ["order_headers"])
    assert ids(spark.table("sales.order_headers")) == list(range(8))


def test_restored_tables_are_kept_unless_the_snapshot_changed(spark, workdir):
    def restored_orders():
        ensure_restored(spark, workdir, ["order_headers"])
        return order_preview(spark)

    spark.range(9).write.parquet(f"{workdir}/order_headers")
    restored_orders().collect()
    first = catalog.table_info(spark, "sales.order_headers").location
    restored_orders().collect()
    assert catalog.table_info(spark, "sales.order_headers").location == first
    spark.range(2).write.mode("overwrite").parquet(f"{workdir}/order_headers")
    assert restored_orders().count() == 2


def registered(spark, name, folder, rows, **parts):
    rows.write.parquet(folder, **parts)
    catalog.create_external_table(spark, name, folder, partition_columns=tuple(parts.get("partitionBy", ())))


def test_relocation_refuses_other_data_and_replaces_outdated_copies(spark, workdir, ns):
    name, old, new = f"{ns}.t", f"{workdir}/old", f"{workdir}/new"
    registered(spark, name, old, spark.range(100, 103))
    spark.range(3).write.parquet(new)
    with pytest.raises(FileExistsError):
        relocate_table(spark, name, new)
    assert ids(spark.table(name)) == [100, 101, 102]
    # A finished copy of an earlier state with as many rows, then a partial one.
    target = f"{workdir}/target"
    relocate_table(spark, name, target)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{old}'")
    spark.range(200, 203).write.mode("overwrite").parquet(old)
    spark.catalog.refreshTable(name)
    assert relocate_table(spark, name, target)["action"] == "moved"
    assert ids(spark.table(name)) == [200, 201, 202]
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{old}'")
    stop_half_way(target)
    assert relocate_table(spark, name, target)["row_count"] == 3
    assert ids(spark.table(name)) == [200, 201, 202] and ids(spark.read.parquet(old)) == [200, 201, 202]


def test_relocating_several_tables(spark, workdir, ns):
    other = f"{ns}_b"
    spark.sql(f"CREATE NAMESPACE {other}")
    registered(spark, f"{ns}.t", f"{workdir}/a/t", spark.range(3))
    registered(spark, f"{other}.t", f"{workdir}/b/t", spark.range(10, 14))
    root = f"{workdir}/root"
    with pytest.raises(ValueError, match="share"):
        relocate_tables(spark, [f"{ns}.t", f"{other}.t"], root)
    registered(spark, f"{ns}.inside", f"{root}/deep/inside", spark.range(2))
    got = {r.table_name: r.action for r in relocate_tables(spark, [f"{ns}.t", f"{ns}.inside"], root).collect()}
    assert got == {f"{ns}.t": "moved", f"{ns}.inside": "skipped"}
    assert catalog.table_info(spark, f"{ns}.inside").location.endswith("/deep/inside")


def test_a_partitioned_table_keeps_its_properties(spark, workdir, ns):
    name = f"{ns}.p"
    registered(spark, name, f"{workdir}/p", spark.range(6).selectExpr("id", "id % 2 as half"), partitionBy=["half"])
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('owner.team' = 'sales')")
    relocate_table(spark, name, f"{workdir}/moved")
    assert {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}["owner.team"] == "sales"
    assert spark.table(name).where("half = 1").count() == 3
    assert all("/moved/" in f for f in spark.table(name).inputFiles())


def test_a_script_stops_at_an_error_in_the_rows(spark, workdir, ns):
    bad = "SELECT raise_error('no') FROM range(3)"
    with pytest.raises(StatementError) as error:
        run_sql(spark, [bad, f"CREATE TABLE {ns}.after (id int) USING parquet"])
    assert error.value.position == 1 and not spark.catalog.tableExists(f"{ns}.after")
    with pytest.raises(StatementError) as error:
        run_sql(spark, ["SELECT 1", bad])
    assert error.value.position == 2


def test_checksums_see_nulls_inside_arrays(spark):
    sums = {content_checksum(spark.sql(f"SELECT {v} AS v")).first().checksum for v in ("array()", "array(cast(null as int))", "cast(null as array<int>)", "array(1)")}
    assert len(sums) == 4


def test_a_large_store_is_reported_without_a_budget(spark, workdir):
    os.makedirs(f"{workdir}/big")
    with open(f"{workdir}/big/file", "wb") as f:
        f.truncate(6 << 30)  # takes no space on disk
    assert storage_footprint(spark, {"big": f"{workdir}/big"}).first().total_bytes == 6 << 30
