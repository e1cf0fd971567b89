"""Restore jobs: whole snapshots, moved and selected datasets, checked restores.

The restored tables are the five datasets of the sample sales warehouse. Every
job restores into a fresh load folder of its own, so reruns never collide; jobs
that name ``sales.<dataset>`` replace that table, and older files stay on storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf import SALES_DATASETS, catalog, paths
from wharf.operators.query import count_rows, scan
from wharf.operators.restore import is_restored, restore_database
from wharf.operators.stage import stage_snapshot
from wharf.operators.verify import require_ok, verify_load
from wharf.session import scratch_dir
from wharf.sources.snapshot import list_datasets, read_snapshot

SALES = "sales"


def sales_table(dataset: str) -> str:
    return f"{SALES}.{dataset}"


def restore_into_sales(
    spark: SparkSession,
    snapshot_dir: str,
    datasets: Sequence[str] = SALES_DATASETS,
    root: str | None = None,
    move: Mapping[str, str] | None = None,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Restore datasets as ``sales.<dataset>``, replacing tables of those names."""
    return restore_database(
        spark,
        snapshot_dir,
        root or scratch_dir(spark, "sales-restore"),
        tables={d: sales_table(d) for d in datasets},
        move=move,
        replace=True,
        partition_by=partition_by,
    )


def ensure_restored(
    spark: SparkSession,
    snapshot_dir: str,
    datasets: Sequence[str] = SALES_DATASETS,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Restore those of ``sales.<dataset>`` that are not yet current copies of their datasets."""
    stored, parts = list_datasets(spark, snapshot_dir), partition_by or {}
    stale = [d for d in datasets if not is_restored(spark, sales_table(d), stored[d], parts.get(d, ()))]
    if stale:
        restore_into_sales(spark, snapshot_dir, stale, partition_by={d: parts[d] for d in stale if d in parts})


def restore_whole_snapshot(
    spark: SparkSession,
    snapshot_dir: str,
    root: str | None = None,
    namespace: str | None = None,
    datasets: Sequence[str] = SALES_DATASETS,
) -> DataFrame:
    """Restore the warehouse datasets as tables of one namespace under a fresh load folder.

    Returns ``table_name, location, row_count`` per dataset. The namespace is the current one
    by default. If it already has one of the tables, nothing is written.
    """
    ns = namespace or spark.catalog.currentDatabase()
    report = restore_database(
        spark,
        snapshot_dir,
        root or scratch_dir(spark, "restore"),
        tables={d: d for d in datasets},
        namespace=ns,
    )
    return report.select(F.col("dataset").alias("table_name"), "location", "row_count")


def restore_orders_to(spark: SparkSession, snapshot_dir: str, location: str | None = None) -> DataFrame:
    """Restore ``order_headers`` to a caller-chosen path and read ``sales.order_headers`` back."""
    target = location or paths.join(scratch_dir(spark, "moved"), "order_headers")
    restore_into_sales(spark, snapshot_dir, ["order_headers"], move={"order_headers": target})
    return scan(spark, sales_table("order_headers"))


SELECTED_TABLES = {"order_headers": "sales.order_header_store", "territories": "ref.territory"}
"""Dataset-to-table mapping of the selective restore: headers to the sales store, territories to a namespace for lookup data."""


def restore_selected(
    spark: SparkSession, snapshot_dir: str, tables: Mapping[str, str] = SELECTED_TABLES
) -> DataFrame:
    """Restore only the mapped datasets under their qualified names; ``table_name, row_count``."""
    report = restore_database(
        spark, snapshot_dir, scratch_dir(spark, "selected"), tables=tables, replace=True
    )
    return report.select("table_name", "row_count")


def restore_and_verify(
    spark: SparkSession, snapshot_dir: str, datasets: Sequence[str] = SALES_DATASETS
) -> DataFrame:
    """Restore every dataset, reconcile counts against the snapshot, raise on any difference.

    The report is five rows, so it is collected once, checked, and returned as is.
    """
    restore_into_sales(spark, snapshot_dir, datasets)
    expected = read_snapshot(spark, snapshot_dir, datasets)
    actual = {
        d: spark.table(catalog.quote(sales_table(d)))
        for d in datasets
        if spark.catalog.tableExists(sales_table(d))
    }
    report = verify_load(expected, actual, spark)
    rows = report.collect()
    result = spark.createDataFrame(rows, report.schema)
    require_ok(result)
    return result


def setup_sample_warehouse(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str | None = None,
    root: str | None = None,
    datasets: Sequence[str] = SALES_DATASETS,
) -> DataFrame:
    """The lab setup end to end: stage, restore under ``sales``, smoke-check, report.

    Each source dataset is staged into ``staging_dir`` unless it is already
    committed there, then restored as ``sales.<dataset>`` at ``<root>/<dataset>``,
    replacing a table of that name. The job fails when the order header table is
    missing or empty. Returns ``table_name, staged, row_count``.
    """
    staging_dir = staging_dir or scratch_dir(spark, "staging")
    root = root or scratch_dir(spark, "warehouse")
    sources = read_snapshot(spark, source_dir, datasets)
    staged = {r["table_name"]: r["action"] for r in stage_snapshot(sources, staging_dir).collect()}
    report = restore_database(
        spark,
        staging_dir,
        root,
        tables={d: sales_table(d) for d in datasets},
        move={d: paths.join(root, d) for d in datasets},
        replace=True,
    )
    rows = report.select("table_name", "row_count").collect()
    orders = sales_table("order_headers")
    counts = {r["table_name"]: r["row_count"] for r in rows}
    if not counts.get(orders):
        raise RuntimeError(f"smoke check failed: {orders} is missing or has no rows")
    return spark.createDataFrame(
        [(sales_table(d), staged[d], counts[sales_table(d)]) for d in datasets],
        "table_name string, staged string, row_count bigint",
    )


def order_count(spark: SparkSession, table: str = "sales.order_headers") -> DataFrame:
    """The setup's smoke query: ``COUNT(*)`` of the order table; raises if it is missing."""
    return count_rows(scan(spark, table), "order_count")


def _count_union(template: str, datasets: Sequence[str] = SALES_DATASETS) -> str:
    return "\nUNION ALL\n".join(template.format(d=d) for d in datasets)


RESTORED_ORDERS_SQL = "SELECT * FROM order_headers"
"""Every order header row: what the moved restore must read back."""

SELECTED_TABLE_COUNTS_SQL = """
SELECT 'sales.order_header_store' AS table_name, COUNT(*) AS row_count FROM order_headers
UNION ALL
SELECT 'ref.territory', COUNT(*) FROM territories
"""
"""Row counts of the two tables of the selective restore."""

RESTORE_CHECK_SQL = _count_union(
    "SELECT '{d}' AS table_name, COUNT(*) AS expected_rows, COUNT(*) AS actual_rows, 'ok' AS status FROM {d}"
)
"""The reconciliation a faithful restore gives: equal counts, all ok."""

SETUP_REPORT_SQL = _count_union(
    "SELECT 'sales.{d}' AS table_name, 'staged' AS staged, COUNT(*) AS row_count FROM {d}"
)
"""The setup report on an empty staging folder: everything staged, counts of the sources."""
