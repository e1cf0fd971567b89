"""Relocation jobs: move restored tables to new storage and keep their names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wharf import SALES_DATASETS, paths
from wharf.operators.maintenance import relocate_table, relocate_tables
from wharf.operators.query import scan
from wharf.plans.restore_jobs import sales_table
from wharf.session import scratch_dir


def relocate_order_lines(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Move ``sales.order_lines`` to a new location and read it from there."""
    target = location or paths.join(scratch_dir(spark, "relocated"), "order_lines")
    relocate_table(spark, sales_table("order_lines"), target)
    return scan(spark, sales_table("order_lines"))


def relocate_orders(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Move ``sales.order_headers``, which may be partitioned, to a new location and read it from there."""
    target = location or paths.join(scratch_dir(spark, "relocated"), "order_headers")
    relocate_table(spark, sales_table("order_headers"), target)
    return scan(spark, sales_table("order_headers"))


def relocate_warehouse(spark: SparkSession, new_root: str | None = None, datasets: Sequence[str] = SALES_DATASETS) -> DataFrame:
    """Move the tables of all datasets below ``new_root``; those already there are skipped."""
    new_root = new_root or scratch_dir(spark, "relocated-warehouse")
    return relocate_tables(spark, [sales_table(d) for d in datasets], new_root)


RELOCATED_ORDER_LINES_SQL = "SELECT * FROM order_lines"
"""Every order line, as the relocated table must read it."""

RELOCATED_ORDERS_SQL = "SELECT * FROM order_headers"
"""Every order header row in dataset column order."""

RELOCATED_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'sales.{d}' AS table_name, 'moved' AS action, COUNT(*) AS row_count FROM {d}" for d in SALES_DATASETS
)
"""A first relocation moves every table and keeps its count."""
