"""Staging jobs: copy the warehouse datasets into a resumable snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wharf import SALES_DATASETS
from wharf.operators.stage import stage_snapshot
from wharf.session import scratch_dir
from wharf.sources.snapshot import read_snapshot


def stage_warehouse(
    spark: SparkSession,
    source_dir: str,
    snapshot_dir: str | None = None,
    datasets: Sequence[str] = SALES_DATASETS,
    refresh: bool = False,
) -> DataFrame:
    """Stage the warehouse datasets into ``snapshot_dir``; ``table_name, action``."""
    snapshot_dir = snapshot_dir or scratch_dir(spark, "snapshot")
    return stage_snapshot(read_snapshot(spark, source_dir, datasets), snapshot_dir, refresh)


STAGED_ON_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS table_name, 'staged' AS action FROM (SELECT COUNT(*) FROM {d})" for d in SALES_DATASETS
)
"""Staging into an empty folder writes every dataset."""
