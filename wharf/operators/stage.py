"""Staging: copy source tables into a snapshot directory, resumably.

Each dataset is written as ``<snapshot_dir>/<name>/`` by one Spark job whose commit
leaves a ``_SUCCESS`` marker. A dataset with the marker is complete and is skipped;
one without it (an interrupted write) is set aside under
``<snapshot_dir>/_interrupted/`` and written again. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf import paths
from wharf.operators.copies import is_committed, write_in_place_of

MAX_PARALLEL_WRITES = 4


def stage_snapshot(
    sources: Mapping[str, DataFrame],
    snapshot_dir: str,
    refresh: bool = False,
) -> DataFrame:
    """Stage each source as a committed dataset; return ``table_name, action``.

    ``action`` is ``staged`` when the dataset was written by this call and
    ``skipped`` when it was already committed. With ``refresh`` every dataset is
    written again; the earlier copy is set aside, not deleted, once the new one is whole.
    """
    if not sources:
        raise ValueError("no sources")
    spark = next(iter(sources.values())).sparkSession
    plan = []
    for name, df in sources.items():
        dest = paths.join(snapshot_dir, name)
        paths.check_not_read(df, dest)
        if is_committed(spark, dest) and not refresh:
            plan.append((name, dest, df, "skipped"))
        else:
            plan.append((name, dest, df, "staged"))
    todo = [(dest, df) for _, dest, df, action in plan if action == "staged"]
    with ThreadPoolExecutor(max_workers=min(MAX_PARALLEL_WRITES, max(1, len(todo)))) as pool:
        for fut in [pool.submit(write_in_place_of, df, dest) for dest, df in todo]:
            fut.result()
    rows = [(name, action) for name, _, _, action in plan]
    return spark.createDataFrame(rows, "table_name string, action string")


def staged_row_counts(spark: SparkSession, snapshot_dir: str, names) -> DataFrame:
    """``table_name, row_count`` of staged datasets, counted in one Spark job."""
    parts = [
        spark.read.parquet(paths.join(snapshot_dir, n)).agg(
            F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
