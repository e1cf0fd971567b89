"""Estimates, layouts and templates, and what queries may and may not change."""

from __future__ import annotations

import os
import random
import time
import uuid

import pytest
from pyspark.sql import functions as F

from tests.multiset import duckdb_rows, sql_difference
from wharf import catalog
from wharf.operators.layout import write_clustered
from wharf.operators.templates import with_templates
from wharf.plans import buyers, query_jobs, relocation, restore_jobs, sales_marts


def test_buyers_stay_within_their_error(spark, data_root):
    path = f"{data_root}/sf0.1"
    want = {r[:2]: r[2:] for r in duckdb_rows(buyers.BUYERS_SQL, path)[1]}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in buyers.buyers_by_month(spark, path).collect()}
    assert got.keys() == want.keys()
    for key, (orders, number) in want.items():
        assert got[key][0] == orders and abs(got[key][1] - number) <= max(1, 0.05 * number)


def test_summaries_count_any_set_of_months(spark):
    orders = spark.range(60_000).select(F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(id % 300)").alias("order_date"), (F.col("id") % 5).cast("int").alias("territory_id"), (F.col("id") % 9973).alias("customer_id"))
    summaries = buyers.summarise_buyers(orders, spark.createDataFrame([(1,), (2,)], "territory_id int"))
    chosen = F.month("order_month").isin(2, 3, 7) & (F.col("territory_id") != 2)
    (row,) = buyers.count_buyers(summaries.where(chosen)).collect()
    exact = orders.where(F.month("order_date").isin(2, 3, 7) & (F.col("territory_id") != 2))
    assert row.order_count == exact.count()
    assert row.buyers == pytest.approx(exact.select("customer_id").distinct().count(), rel=0.05)


def test_clustered_copy_lets_filters_skip_files(spark, workdir):
    # One customer has a fifth of the rows.
    rows = spark.range(20_000).select("id", F.expr("if(id % 5 = 0, 7, id * 7919 % 3001)").alias("a"), F.expr("id * 104729 % 997").alias("b"))
    rows = rows.withColumn("a", F.when(F.col("id") % 100 != 1, F.col("a"))).union(rows.limit(50))
    copy = write_clustered(rows, f"{workdir}/copy", "a", "b", "id")
    assert copy.exceptAll(rows).count() == 0 and copy.count() == rows.count()
    ranges = copy.groupBy(F.input_file_name()).agg(F.min("a"), F.max("a"), F.min("b"), F.max("b")).collect()
    assert len(ranges) >= 16
    for at, name in ((1, "a"), (3, "b")):
        values = [r[0] for r in rows.select(name).distinct().collect() if r[0] is not None]
        covered = sum(r[at] is not None and r[at] <= v <= r[at + 1] for v in values for r in ranges)
        assert covered / len(values) < 0.3 * len(ranges)
    assert write_clustered(rows.limit(0), f"{workdir}/none", "a", "b").count() == 0


def test_templates_mark_what_changes(spark):
    texts = [f"  session {i}\topened\r\nfor user{i % 2} " for i in range(20)] + ["started"] * 5 + ["odd one"] * 4 + [None, "", " \n"]
    got = with_templates(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, id int"), "text")
    assert {(r["template"], r["count"]) for r in got.groupBy("template").count().collect()} == {
        ("session <*> opened for user0", 10), ("session <*> opened for user1", 10), ("started", 5), ("<*> <*>", 4), ("", 3),
    }


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_customer_scores_do_not_depend_on_time_zones(spark, data_root, monkeypatch, zone):
    path = f"{data_root}/sf0.001"
    with monkeypatch.context() as moved:
        moved.setenv("TZ", zone)
        time.tzset()
        found = sql_difference(sales_marts.customer_rfm(spark, path), sales_marts.CUSTOMER_RFM_SQL, path)
    time.tzset()
    assert found is None


def test_queries_leave_moved_tables_where_they_are(spark, data_root, workdir):
    path = f"{data_root}/sf0.001"
    restore_jobs.ensure_restored(spark, path)
    first = {r.table_name: r.action for r in relocation.relocate_warehouse(spark, f"{workdir}/new").collect()}
    assert set(first.values()) == {"moved"}
    query_jobs.order_preview(spark).collect()
    # A moved table is still a current copy of its dataset, so it is not restored again.
    restore_jobs.ensure_restored(spark, path)
    again = {r.table_name: r.action for r in relocation.relocate_warehouse(spark, f"{workdir}/new").collect()}
    assert set(again.values()) == {"skipped"} and again.keys() == first.keys()
    assert os.path.join(workdir, "new") in catalog.table_info(spark, "sales.order_headers").location
