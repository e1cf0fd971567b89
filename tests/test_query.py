"""Scans, counts, limits and SQL text over small tables built here."""

from __future__ import annotations

import pytest

from wharf.operators.query import StatementError, TableNotFound, count_rows, run_sql, scan, top_n

SCHEMA = "id bigint, name string, amount double"
ROWS = [(1, "a", 1.0), (2, None, None), (2, None, None), (None, None, None), (3, " c ", -0.0)]


@pytest.fixture()
def small_table(spark, workdir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS qtest")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{workdir}/t")
    spark.sql("DROP TABLE IF EXISTS qtest.mixed_case")
    spark.sql(f"CREATE TABLE qtest.Mixed_Case USING parquet LOCATION '{workdir}/t'")
    yield "qtest.mixed_case"
    spark.sql("DROP TABLE IF EXISTS qtest.mixed_case")


def test_scan_names_ignore_case_and_keep_column_order(spark, small_table):
    df = scan(spark, "QTEST.MIXED_CASE")
    assert df.columns == ["id", "name", "amount"]
    assert df.count() == len(ROWS)
    assert scan(spark, "qtest.Mixed_Case", ["amount", "id"]).columns == ["amount", "id"]


def test_scan_of_missing_table_raises(spark):
    with pytest.raises(TableNotFound):
        scan(spark, "qtest.no_such_table")


def test_count_counts_copies_and_all_null_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = count_rows(df, "n")
    assert out.schema.simpleString() == "struct<n:bigint>"
    assert out.collect()[0]["n"] == 5


def test_count_of_empty_table_is_zero(spark):
    assert count_rows(spark.createDataFrame([], SCHEMA)).collect()[0][0] == 0


def test_top_n_without_order_gives_at_most_n_rows_of_the_table(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = top_n(df, 3).collect()
    assert len(got) == 3
    all_rows = df.collect()
    for r in got:
        assert r in all_rows
    assert top_n(df, 10).count() == 5
    assert top_n(df, 0).count() == 0
    with pytest.raises(ValueError):
        top_n(df, -1)


def test_top_n_ordered_matches_sorted_rows(spark):
    df = spark.createDataFrame([(i % 7, f"r{i}", float(i)) for i in range(50)], SCHEMA)
    got = [tuple(r) for r in top_n(df, 4, order_by=["id", "amount"]).collect()]
    want = sorted(((i % 7, f"r{i}", float(i)) for i in range(50)), key=lambda r: (r[0], r[2]))[:4]
    assert got == want


def test_run_sql_binds_named_parameters(spark, small_table):
    out = run_sql(spark, "SELECT COUNT(*) AS n FROM IDENTIFIER(:t) WHERE id = :k", {"t": small_table, "k": 2})
    assert out.collect()[0]["n"] == 2


def test_run_sql_parameter_is_a_value_not_text(spark, small_table):
    text = "x' OR '1'='1"
    out = run_sql(spark, "SELECT COUNT(*) AS n FROM IDENTIFIER(:t) WHERE name = :v", {"t": small_table, "v": text})
    assert out.collect()[0]["n"] == 0


def test_script_runs_in_order_and_returns_last_result(spark, small_table):
    out = run_sql(
        spark,
        [
            f"CREATE OR REPLACE TEMPORARY VIEW v1 AS SELECT * FROM {small_table} WHERE id IS NOT NULL",
            "CREATE OR REPLACE TEMPORARY VIEW v2 AS SELECT DISTINCT * FROM v1",
            "SELECT COUNT(*) AS n FROM v2",
        ],
    )
    assert out.collect()[0]["n"] == 3


def test_script_stops_at_first_error(spark):
    spark.sql("DROP VIEW IF EXISTS after_error")
    with pytest.raises(StatementError) as info:
        run_sql(
            spark,
            [
                "SELECT 1",
                "SELECT * FROM qtest.definitely_missing",
                "CREATE TEMPORARY VIEW after_error AS SELECT 1 AS x",
            ],
        )
    assert info.value.position == 2
    assert not spark.catalog.tableExists("after_error")


def test_limit_plans_as_collect_limit(spark):
    """An unordered preview must not sort or shuffle the table."""
    df = spark.range(1000).toDF("id")
    plan = top_n(df, 5)._jdf.queryExecution().executedPlan().toString()
    assert "CollectLimit" in plan
    assert "Sort" not in plan
    ordered = top_n(df, 5, order_by=["id"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in ordered
