"""What may be deleted after repeated restores, and what must stay."""

from __future__ import annotations

import os

from wharf import catalog
from wharf.operators.expiry import expire_superseded
from wharf.operators.restore import restore_database


def test_only_replaced_and_verified_folders_of_this_process_go(spark, workdir):
    ns = f"expiry_{os.urandom(4).hex()}"
    spark.sql(f"CREATE NAMESPACE {ns}")
    names = ("good", "damaged", "back")
    for name in names:
        spark.range(5).write.parquet(f"{workdir}/snap/{name}")
    tables = {n: f"{ns}.{n}" for n in names}
    loads = [
        {r.dataset: r.location for r in restore_database(spark, f"{workdir}/snap", f"{workdir}/root", tables=tables, replace=True).collect()}
        for _ in range(2)
    ]
    spark.range(4).write.mode("overwrite").parquet(loads[1]["damaged"])
    spark.catalog.refreshTable(f"{ns}.damaged")
    spark.sql(f"ALTER TABLE {ns}.back SET LOCATION {catalog.sql_string(loads[0]['back'])}")
    foreign = f"{workdir}/foreign"
    # Made by Spark directly, as another process would.
    spark.range(2).write.parquet(foreign)
    copies = {t: [load[n] for load in loads] for n, t in tables.items()}
    copies[f"{ns}.good"].append(foreign)
    sources = {t: spark.range(5) for t in tables.values()}
    got = {(r.table_name.split(".")[1], r.location): (r.row_count, r.action) for r in expire_superseded(spark, copies, sources).collect()}
    assert {(n, i): got[n, place] for i, load in enumerate(loads) for n, place in load.items()} == {
        ("good", 0): (5, "deleted"),
        ("good", 1): (5, "current"),
        ("damaged", 0): (5, "held"),
        ("damaged", 1): (4, "current"),
        ("back", 0): (5, "current"),
        ("back", 1): (5, "deleted"),
    }
    assert [action for (_, place), (_, action) in got.items() if place.endswith("/foreign")] == ["held"]
    assert os.path.exists(foreign)
    assert all(spark.table(t).count() == (4 if t.endswith("damaged") else 5) for t in tables.values())
    again = expire_superseded(spark, copies, sources).collect()
    assert len(again) == 5 and "deleted" not in {r.action for r in again}


def test_tables_of_other_namespaces_keep_their_files(spark, workdir):
    ns = f"expiry_{os.urandom(4).hex()}"
    for name in (ns, f"{ns}_other"):
        spark.sql(f"CREATE NAMESPACE {name}")
    spark.range(5).write.parquet(f"{workdir}/snap/t")
    first, second = (
        restore_database(spark, f"{workdir}/snap", f"{workdir}/root", tables={"t": f"{ns}.t"}, replace=True).first().location for _ in range(2)
    )
    catalog.create_external_table(spark, f"{ns}_other.pinned", first)
    report = expire_superseded(spark, {f"{ns}.t": [first, second]}, {f"{ns}.t": spark.range(5)})
    assert {r.action for r in report.collect()} == {"current"}
    assert spark.table(f"{ns}_other.pinned").count() == 5
