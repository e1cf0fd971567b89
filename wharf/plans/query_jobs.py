"""Query jobs over the restored order tables: scans, counts, previews and SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.query import count_rows, run_sql, scan, top_n
from wharf.sinks.delimited import export_text
from wharf.session import scratch_dir
from wharf.sources.snapshot import read_dataset

ORDERS = "sales.order_headers"


def order_keys(spark: SparkSession) -> DataFrame:
    """The key column of the order table, looked up by a name in mixed case."""
    return scan(spark, "Sales.Order_Headers", ["order_id"])


def all_order_columns(spark: SparkSession) -> DataFrame:
    """``SELECT *`` of the restored order table."""
    return scan(spark, ORDERS)


def journal_row_count(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """``COUNT(*)`` of the host journal; copies and null timestamps count."""
    return count_rows(read_dataset(spark, snapshot_dir, "journal_entries"))


def any_order_lines(spark: SparkSession, snapshot_dir: str, n: int = 20) -> DataFrame:
    """At most ``n`` order lines, in no stated order."""
    return top_n(read_dataset(spark, snapshot_dir, "order_lines"), n)


def first_orders_by_key(spark: SparkSession, snapshot_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` order header rows by ``order_id, revision, extract_id``."""
    df = read_dataset(spark, snapshot_dir, "order_headers")
    return top_n(df, n, order_by=["order_id", "revision", "extract_id"])


SHIPPED_COUNT_SQL = "SELECT COUNT(*) AS order_count FROM IDENTIFIER(:t) WHERE status = :s"
"""Parameterised count of one status; the table name and the status are bound, not pasted."""


def shipped_order_count(spark: SparkSession) -> DataFrame:
    """Run the parameterised count with the order table and status 5 (shipped)."""
    return run_sql(spark, SHIPPED_COUNT_SQL, {"t": ORDERS, "s": 5})


TERRITORY_GROUP_SCRIPT = (
    "CREATE OR REPLACE TEMPORARY VIEW t AS SELECT DISTINCT * FROM territories",
    "SELECT group_name, COUNT(*) AS n FROM t GROUP BY group_name",
)
"""A two-statement script: a de-duplicated view of territories, then territories per group."""


def territory_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the territory script against the snapshot's territories, in order."""
    read_dataset(spark, snapshot_dir, "territories").createOrReplaceTempView("territories")
    return run_sql(spark, list(TERRITORY_GROUP_SCRIPT))


def order_preview(spark: SparkSession, n: int = 5) -> DataFrame:
    """Any five rows of the restored order table with all columns."""
    return top_n(scan(spark, ORDERS), n)


def exported_order_count(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Write the order count as bare text and read the non-empty lines back as ``value``."""
    path = path or scratch_dir(spark, "order-count")
    export_text(spark.sql(f"SELECT COUNT(*) FROM {ORDERS}"), path)
    return spark.read.text(path).where(F.col("value") != "")


ORDER_KEYS_SQL = "SELECT order_id FROM order_headers"
"""The key column of every order header row."""

ALL_ORDER_COLUMNS_SQL = "SELECT * FROM order_headers"
"""Every order header row with every column."""

JOURNAL_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM journal_entries"
"""All journal rows."""

FIRST_ORDERS_BY_KEY_SQL = "SELECT * FROM order_headers ORDER BY order_id, revision, extract_id LIMIT 5"
"""The five first order header rows by key, revision and extract."""

SHIPPED_ORDER_COUNT_SQL = "SELECT COUNT(*) AS order_count FROM order_headers WHERE status = 5"
"""Order header rows with status 5."""

TERRITORIES_PER_GROUP_SQL = (
    "SELECT group_name, COUNT(*) AS n FROM (SELECT DISTINCT * FROM territories) GROUP BY group_name"
)
"""Distinct territories per group."""

ORDER_COUNT_SQL = "SELECT COUNT(*) AS order_count FROM order_headers"
"""All order header rows."""

ORDER_COUNT_TEXT_SQL = "SELECT CAST(COUNT(*) AS VARCHAR) AS value FROM order_headers"
"""The order count as decimal digits."""
