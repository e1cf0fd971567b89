"""Differential snapshots against the tables they must give back."""

from __future__ import annotations

import os

import pytest

from tests.test_resumption import files
from wharf.operators.differential import OtherSnapshot, restore_differences, save_differences


def test_gained_lost_and_repeated_rows_come_back(spark, workdir):
    snap, diff = f"{workdir}/snap", f"{workdir}/diff"
    schema = "id int, note string"
    spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "x "), (4, "same")], schema).write.parquet(f"{snap}/t")
    spark.range(3).write.parquet(f"{snap}/still")
    now = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "x"), (4, "same")], schema)
    before = files(snap)
    save_differences(spark, snap, {"t": now, "still": spark.range(3)}, diff)
    got = {r.table_name: tuple(r)[1:] for r in restore_differences(spark, snap, diff, f"{workdir}/root").collect()}
    # Lost: one (1, a) and (3, "x "). Gained: one (2, null) and (3, "x").
    assert got == {"t": (5, 2, 2, 5), "still": (3, 0, 0, 3)}
    assert sorted(map(str, spark.read.parquet(f"{workdir}/root/t").collect())) == sorted(map(str, now.collect()))
    assert files(snap) == before


def test_differences_need_their_own_unchanged_snapshot(spark, workdir):
    for name in ("one", "two"):
        spark.range(4).write.parquet(f"{workdir}/{name}/t")
    save_differences(spark, f"{workdir}/one", {"t": spark.range(5)}, f"{workdir}/diff")
    with pytest.raises(OtherSnapshot):
        restore_differences(spark, f"{workdir}/two", f"{workdir}/diff", f"{workdir}/root")
    spark.range(4).write.mode("overwrite").parquet(f"{workdir}/one/t")
    with pytest.raises(OtherSnapshot):
        restore_differences(spark, f"{workdir}/one", f"{workdir}/diff", f"{workdir}/root")
    assert not os.path.exists(f"{workdir}/root")


def test_stopped_and_mismatched_differences_are_refused(spark, workdir):
    spark.range(4).write.parquet(f"{workdir}/snap/t")
    with pytest.raises(ValueError, match="columns"):
        save_differences(spark, f"{workdir}/snap", {"t": spark.range(4).selectExpr("cast(id as int) id")}, f"{workdir}/diff")
    with pytest.raises(FileNotFoundError):
        restore_differences(spark, f"{workdir}/snap", f"{workdir}/diff", f"{workdir}/root")
