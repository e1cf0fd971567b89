"""Storage reports: the file inventory's current state, copies, completeness and sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wharf import SALES_DATASETS
from wharf.operators import inventory
from wharf.operators.maintenance import storage_footprint
from wharf.sources.snapshot import list_datasets, read_dataset

def _inventory(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_dataset(spark, snapshot_dir, "snapshot_files")


def current_inventory(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return inventory.current_files(_inventory(spark, snapshot_dir))


def copy_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return inventory.copy_differences(_inventory(spark, snapshot_dir))


def cleanup_candidates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return inventory.cleanup_candidates(_inventory(spark, snapshot_dir))


def size_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return inventory.size_report(_inventory(spark, snapshot_dir))


def completeness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return inventory.snapshot_completeness(_inventory(spark, snapshot_dir))


def snapshot_footprint(
    spark: SparkSession,
    snapshot_dir: str,
    datasets: Sequence[str] = SALES_DATASETS,
    budget_bytes: int | None = None,
) -> DataFrame:
    """Files and bytes of each stored dataset; fails if they exceed a given byte budget."""
    locations = list_datasets(spark, snapshot_dir)
    return storage_footprint(spark, {d: locations[d] for d in datasets}, budget_bytes)


_CURRENT_FILES = """
SELECT DISTINCT volume, rel_path, size_bytes, modified_at, listed_at
FROM (SELECT *, max(listed_at) OVER (PARTITION BY volume, rel_path) AS latest FROM snapshot_files)
WHERE listed_at = latest
"""

CURRENT_INVENTORY_SQL = _CURRENT_FILES
"""Each file's row of its latest listing."""

_PAIRED_FILES = f"""
WITH cur AS ({_CURRENT_FILES}),
src AS (SELECT rel_path, size_bytes FROM cur WHERE volume = '/srv/warehouse'),
cp AS (SELECT rel_path, size_bytes FROM cur WHERE volume = '/data/warehouse'),
paired AS (
  SELECT split_part(coalesce(s.rel_path, c.rel_path), '/', 1) AS snapshot,
         coalesce(s.rel_path, c.rel_path) AS rel_path,
         s.size_bytes AS source_bytes, c.size_bytes AS copy_bytes
  FROM src s FULL JOIN cp c ON s.rel_path = c.rel_path)
"""

COPY_CHECK_SQL = _PAIRED_FILES + """
SELECT snapshot, rel_path, source_bytes, copy_bytes,
       CASE WHEN copy_bytes IS NULL THEN 'missing' WHEN source_bytes IS NULL THEN 'extra' ELSE 'size' END AS status
FROM paired
WHERE snapshot IN (SELECT snapshot FROM paired WHERE copy_bytes IS NOT NULL)
  AND (source_bytes IS NULL OR copy_bytes IS NULL OR source_bytes <> copy_bytes)
"""
"""Files of copied snapshots that are missing, extra or of another size on the copy."""

CLEANUP_CANDIDATES_SQL = _PAIRED_FILES + """
SELECT snapshot, COUNT(source_bytes) AS file_count, SUM(source_bytes) AS total_bytes
FROM paired
GROUP BY snapshot
HAVING COUNT(source_bytes) > 0 AND COUNT(copy_bytes) > 0
   AND bool_and(source_bytes IS NOT NULL AND copy_bytes IS NOT NULL AND source_bytes = copy_bytes)
"""
"""Source snapshots whose copy has every file at the same size."""

SIZE_REPORT_SQL = f"""
WITH cur AS ({_CURRENT_FILES}),
s AS (SELECT volume, split_part(rel_path, '/', 1) AS snapshot, COUNT(*) AS file_count,
             SUM(size_bytes) AS total_bytes
      FROM cur GROUP BY ALL),
u AS (SELECT *, CASE WHEN total_bytes >= 1125899906842624 THEN 5 WHEN total_bytes >= 1099511627776 THEN 4
                     WHEN total_bytes >= 1073741824 THEN 3 WHEN total_bytes >= 1048576 THEN 2
                     WHEN total_bytes >= 1024 THEN 1 ELSE 0 END AS k FROM s),
r AS (SELECT *, (total_bytes * 10 + CAST(pow(1024, k) AS BIGINT) - 1) // CAST(pow(1024, k) AS BIGINT) AS tenths,
             (total_bytes + CAST(pow(1024, k) AS BIGINT) - 1) // CAST(pow(1024, k) AS BIGINT) AS whole FROM u)
SELECT volume, snapshot, file_count, total_bytes,
       CASE WHEN k = 0 THEN CAST(total_bytes AS VARCHAR)
            WHEN tenths < 100 THEN CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || substr('KMGTP', k, 1)
            WHEN whole < 1024 THEN CAST(whole AS VARCHAR) || substr('KMGTP', k, 1)
            ELSE '1.0' || substr('KMGTP', k + 1, 1) END AS size_text
FROM r
"""
"""Files, bytes and a disk-usage size text per volume and snapshot."""

COMPLETENESS_SQL = f"""
WITH cur AS ({_CURRENT_FILES}),
f AS (SELECT *, string_split(rel_path, '/') AS parts, len(string_split(rel_path, '/')) AS depth,
             split_part(rel_path, '/', -1) AS name FROM cur)
SELECT volume, parts[1] AS snapshot, parts[2] AS dataset,
       bool_or(depth = 3 AND name = '_SUCCESS') AS committed,
       COUNT(*) FILTER (WHERE depth = 3 AND name LIKE '%.parquet' AND NOT starts_with(name, '.')
                        AND NOT starts_with(name, '_')) AS data_files,
       COALESCE(SUM(size_bytes) FILTER (WHERE depth = 3 AND name LIKE '%.parquet' AND NOT starts_with(name, '.')
                        AND NOT starts_with(name, '_')), 0) AS data_bytes,
       COUNT(*) FILTER (WHERE depth > 3 AND list_contains(parts[3:depth - 1], '_temporary')) AS temp_files
FROM f
WHERE depth >= 2
GROUP BY ALL
"""
"""Commit marker, data files and bytes, and temporary files per volume, snapshot and dataset."""
