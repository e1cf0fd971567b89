"""Every warehouse job that has its result stated in SQL gives the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables; a writing job is checked by
what it reads back.
"""

from __future__ import annotations

import os

import pytest

from tests.multiset import sql_difference
from wharf import SALES_DATASETS
from wharf.plans import (
    exports,
    journal,
    load_checks,
    orders,
    query_jobs,
    relocation,
    restore_jobs,
    sales_cube,
    sales_marts,
    sales_reports,
    staging,
    storage_reports,
)
from wharf.streaming import log_ingest, rolling_retention, silent_hosts



def restored(job, *datasets):
    """A job on restored tables, after their restore."""

    def run(spark, snapshot_dir):
        restore_jobs.ensure_restored(spark, snapshot_dir, datasets)
        return job(spark)

    run.__name__ = job.__name__
    return run


JOBS = [
    (orders.order_history, orders.ORDER_HISTORY_SQL),
    (orders.order_lines_as_of, orders.ORDER_LINES_AS_OF_SQL),
    (orders.open_orders_over_time, orders.OPEN_ORDERS_SQL),
    (orders.clustered_orders, orders.CLUSTERED_ORDERS_SQL),
    (sales_cube.refresh_sales_cube, sales_cube.SALES_CUBE_SQL),
    (journal.journal_message_templates, journal.MESSAGE_TEMPLATES_SQL),
    (silent_hosts.silent_hosts, silent_hosts.SILENT_HOSTS_SQL),
    (sales_marts.build_sales_star, sales_marts.SALES_FACTS_SQL),
    (sales_marts.customer_rfm, sales_marts.CUSTOMER_RFM_SQL),
    (sales_marts.customer_cohorts, sales_marts.CUSTOMER_COHORTS_SQL),
    (sales_marts.products_bought_together, sales_marts.PRODUCTS_TOGETHER_SQL),
    (orders.merge_later_extracts, orders.MERGED_ORDERS_SQL),
    (restore_jobs.restore_orders_to, restore_jobs.RESTORED_ORDERS_SQL),
    (restore_jobs.restore_selected, restore_jobs.SELECTED_TABLE_COUNTS_SQL),
    (restore_jobs.restore_and_verify, restore_jobs.RESTORE_CHECK_SQL),
    (restore_jobs.setup_sample_warehouse, restore_jobs.SETUP_REPORT_SQL),
    (restored(query_jobs.order_keys, "order_headers"), query_jobs.ORDER_KEYS_SQL),
    (restored(query_jobs.all_order_columns, "order_headers"), query_jobs.ALL_ORDER_COLUMNS_SQL),
    (query_jobs.journal_row_count, query_jobs.JOURNAL_ROW_COUNT_SQL),
    (query_jobs.first_orders_by_key, query_jobs.FIRST_ORDERS_BY_KEY_SQL),
    (restored(query_jobs.shipped_order_count, "order_headers"), query_jobs.SHIPPED_ORDER_COUNT_SQL),
    (query_jobs.territory_groups, query_jobs.TERRITORIES_PER_GROUP_SQL),
    (restored(restore_jobs.order_count, "order_headers"), query_jobs.ORDER_COUNT_SQL),
    (restored(query_jobs.exported_order_count, "order_headers"), query_jobs.ORDER_COUNT_TEXT_SQL),
    (orders.current_order_headers, orders.CURRENT_ORDER_HEADERS_SQL),
    (orders.late_extract_report, orders.LATE_EXTRACTS_SQL),
    (sales_reports.territory_sales_rollup, sales_reports.TERRITORY_ROLLUP_SQL),
    (load_checks.restored_contents_check, load_checks.FAITHFUL_CONTENTS_SQL),
    (load_checks.count_snapshot_tables, load_checks.SNAPSHOT_TABLE_COUNTS_SQL),
    (load_checks.orphan_order_lines, load_checks.ORPHAN_ORDER_LINES_SQL),
    (load_checks.order_line_totals, load_checks.ORDER_LINE_TOTALS_SQL),
    (load_checks.repeated_row_report, load_checks.REPEATED_ROWS_SQL),
    (staging.stage_warehouse, staging.STAGED_ON_EMPTY_SQL),
    (exports.export_order_lines, exports.EXPORTED_ORDER_LINES_SQL),
    (exports.export_order_headers, exports.EXPORTED_ORDER_HEADERS_SQL),
    (exports.export_journal, exports.EXPORTED_JOURNAL_SQL),
    (restored(relocation.relocate_order_lines, "order_lines"), relocation.RELOCATED_ORDER_LINES_SQL),
    (restored(relocation.relocate_orders, "order_headers"), relocation.RELOCATED_ORDERS_SQL),
    (restored(relocation.relocate_warehouse, *SALES_DATASETS), relocation.RELOCATED_WAREHOUSE_SQL),
    (journal.recent_journal, journal.RECENT_JOURNAL_SQL),
    (journal.journal_retention_impact, journal.RETENTION_IMPACT_SQL),
    (journal.vacuum_journal, journal.VACUUMED_JOURNAL_SQL),
    (log_ingest.ingest_journal, log_ingest.INGESTED_JOURNAL_SQL),
    (rolling_retention.recent_journal_stream, rolling_retention.RECENT_JOURNAL_STREAM_SQL),
    (storage_reports.size_report, storage_reports.SIZE_REPORT_SQL),
    (storage_reports.completeness, storage_reports.COMPLETENESS_SQL),
    (storage_reports.current_inventory, storage_reports.CURRENT_INVENTORY_SQL),
    (storage_reports.copy_check, storage_reports.COPY_CHECK_SQL),
    (storage_reports.cleanup_candidates, storage_reports.CLEANUP_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, job, sql):
    sf_dir = os.path.join(data_root, "sf0.01")
    assert sql_difference(job(spark, sf_dir), sql, sf_dir) is None


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    """The small copy of the tables full of nulls, repeated rows and repeated keys."""
    odd_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-rows copy of the tables beside TEST_DATA_DIR")
    assert sql_difference(job(spark, odd_dir), sql, odd_dir) is None
