"""Export jobs: tables to headerless delimited text, read back with their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.session import scratch_dir
from wharf.sinks.delimited import export_delimited
from wharf.sources.delimited import read_delimited
from wharf.sources.snapshot import read_dataset


def export_and_read_back(
    spark: SparkSession, snapshot_dir: str, dataset: str, sep: str = ",", path: str | None = None
) -> DataFrame:
    """Export one dataset right-trimmed and headerless, then parse it with the dataset's schema."""
    df = read_dataset(spark, snapshot_dir, dataset)
    path = path or scratch_dir(spark, f"export-{dataset}")
    export_delimited(df, path, sep=sep)
    return read_delimited(spark, path, df.schema, sep=sep)


def export_order_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return export_and_read_back(spark, snapshot_dir, "order_lines", ",")


def export_order_headers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return export_and_read_back(spark, snapshot_dir, "order_headers", ",")


def export_journal(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return export_and_read_back(spark, snapshot_dir, "journal_entries", "\t")


EXPORTED_ORDER_LINES_SQL = """
SELECT line_id, order_id, line_no, product_id, quantity, unit_price, unit_discount,
       rtrim(tracking_number, ' ') AS tracking_number, modified_at
FROM order_lines
"""
"""Order lines as they read back: strings without trailing spaces."""

EXPORTED_ORDER_HEADERS_SQL = """
SELECT order_id, revision, rtrim(order_number, ' ') AS order_number, order_date, due_date, ship_date,
       status, online_order, rtrim(purchase_order, ' ') AS purchase_order,
       rtrim(account_number, ' ') AS account_number, customer_id, salesperson_id, territory_id,
       ship_method_id, subtotal, tax_amt, freight, total_due, rtrim(comment, ' ') AS comment,
       modified_at, extract_id, extracted_at
FROM order_headers
"""
"""Order headers as they read back: strings without trailing spaces."""

EXPORTED_JOURNAL_SQL = """
SELECT entry_id, ts, received_at, rtrim(host, ' ') AS host, rtrim(boot_id, ' ') AS boot_id,
       rtrim(unit, ' ') AS unit, priority, pid, rtrim(message, ' ') AS message
FROM journal_entries
"""
"""Journal rows as they read back: strings without trailing spaces."""
