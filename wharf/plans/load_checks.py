"""Checks of a load: counts, row-for-row contents, checksums, schemas, repeated rows, orphans,
and order lines against their order headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf import SALES_DATASETS, catalog
from wharf.operators.verify import (
    duplicate_rows,
    orphan_rows,
    row_counts,
    schema_check,
    verify_checksums,
    verify_contents,
)
from wharf.plans.orders import current_orders
from wharf.plans.restore_jobs import ensure_restored, sales_table
from wharf.sources.snapshot import read_snapshot


def count_snapshot_tables(
    spark: SparkSession, snapshot_dir: str, datasets: Sequence[str] | None = SALES_DATASETS
) -> DataFrame:
    """``table_name, row_count`` of the datasets of a snapshot (all of them when None)."""
    return row_counts(spark, read_snapshot(spark, snapshot_dir, datasets))


def restored_pairs(spark: SparkSession, snapshot_dir: str, datasets: Sequence[str]):
    ensure_restored(spark, snapshot_dir, datasets)
    snap = read_snapshot(spark, snapshot_dir, datasets)
    return {d: (snap[d], spark.table(catalog.quote(sales_table(d)))) for d in datasets}


def restored_contents_check(
    spark: SparkSession, snapshot_dir: str, datasets: Sequence[str] = SALES_DATASETS
) -> DataFrame:
    """Restore what is not current, then compare every table with its dataset as a multiset of rows."""
    return verify_contents(restored_pairs(spark, snapshot_dir, datasets))


def restored_schema_check(
    spark: SparkSession, snapshot_dir: str, datasets: Sequence[str] = SALES_DATASETS
) -> DataFrame:
    """Restore what is not current, then compare each table's columns with its dataset's."""
    return schema_check(spark, restored_pairs(spark, snapshot_dir, datasets))


def restored_checksum_check(
    spark: SparkSession, snapshot_dir: str, datasets: Sequence[str] = SALES_DATASETS
) -> DataFrame:
    """Restore what is not current, then compare row counts and content checksums of every table with its dataset.

    Each side is read once and no row is shuffled, so this is the first check to
    run on tables too large for a row-for-row comparison.
    """
    return verify_checksums(restored_pairs(spark, snapshot_dir, datasets))


def orphan_order_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per order_id that has lines but no order header: ``order_id, orphan_lines``."""
    snap = read_snapshot(spark, snapshot_dir, ["order_lines", "order_headers"])
    orphans = orphan_rows(snap["order_lines"], snap["order_headers"], "order_id")
    return orphans.groupBy("order_id").agg(F.count(F.lit(1)).alias("orphan_lines"))


EXACT = "decimal(30,8)"
"""Narrow enough for a difference to keep all eight decimals."""


def line_amount() -> F.Column:
    """``quantity * unit_price * (1 - unit_discount)`` of an order line, exact to 8 decimals.

    Discounts are fractions, so ``1 - unit_discount`` fits ``decimal(5,4)``; with that
    width the product keeps every digit (``decimal(36,8)``) instead of being rounded
    to fit 38 digits, and an order's sum stays exact.
    """
    keep = (F.lit(1) - F.col("unit_discount")).cast("decimal(5,4)")
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * keep


def order_line_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per current order: its lines and their amount against the header's subtotal.

    ``order_id, line_count, line_total, subtotal, difference`` where ``difference`` is
    ``subtotal - line_total``; an order without lines has 0 lines and a 0 total. Lines
    are counted as loaded, so a line loaded twice shows as a difference. Lines whose
    order has no header are left to the orphan check.

    Lines are summed per order before the join (a partial sum in every task, then one
    shuffle by order_id); the current state of the headers is computed in partitions of
    order_id as well, so the join adds no exchange of its own.
    """
    snap = read_snapshot(spark, snapshot_dir, ["order_lines", "order_headers"])
    per_order = snap["order_lines"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(line_amount()).alias("line_total")
    )
    header_columns = snap["order_headers"].select("order_id", "revision", "extract_id", "subtotal")
    headers = current_orders(header_columns)
    joined = headers.join(per_order, "order_id", "left")
    line_total = F.coalesce("line_total", F.lit(0).cast("decimal(38,8)"))
    return joined.select(
        "order_id",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        line_total.alias("line_total"),
        "subtotal",
        (F.col("subtotal").cast(EXACT) - line_total.cast(EXACT)).alias("difference"),
    )


def repeated_row_report(
    spark: SparkSession, snapshot_dir: str, datasets: Sequence[str] = SALES_DATASETS
) -> DataFrame:
    """Rows, distinct rows and repeated rows per dataset."""
    return duplicate_rows(read_snapshot(spark, snapshot_dir, datasets))


def _per_table(template: str, datasets: Sequence[str] = SALES_DATASETS) -> str:
    return "\nUNION ALL\n".join(template.format(d=d) for d in datasets)


SNAPSHOT_TABLE_COUNTS_SQL = _per_table("SELECT '{d}' AS table_name, COUNT(*) AS row_count FROM {d}")
"""Rows of each warehouse dataset."""

FAITHFUL_CONTENTS_SQL = _per_table(
    "SELECT '{d}' AS table_name, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows"
)
"""What a faithful restore gives: no row missing or extra in any table."""

REPEATED_ROWS_SQL = _per_table(
    "SELECT '{d}' AS table_name, n AS row_count, k AS distinct_rows, n - k AS repeated_rows "
    "FROM (SELECT (SELECT COUNT(*) FROM {d}) AS n, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {d})) AS k)"
)
"""Rows, distinct rows and their difference per dataset."""

ORPHAN_ORDER_LINES_SQL = """
SELECT l.order_id, COUNT(*) AS orphan_lines
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
GROUP BY l.order_id
"""
"""Lines per order id that no order header carries."""

ORDER_LINE_TOTALS_SQL = """
WITH cur AS (
  SELECT order_id, subtotal FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1),
per_order AS (
  SELECT order_id, COUNT(*) AS line_count,
         SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price * CAST(1 - unit_discount AS DECIMAL(5,4)))
           AS line_total
  FROM order_lines GROUP BY order_id)
SELECT c.order_id, COALESCE(p.line_count, 0) AS line_count,
       COALESCE(p.line_total, 0) AS line_total, c.subtotal,
       c.subtotal - COALESCE(p.line_total, 0) AS difference
FROM cur c LEFT JOIN per_order p ON c.order_id = p.order_id
"""
"""Lines, line amount and its difference from the subtotal per current order."""
