"""Differential snapshots: only what changed since a full snapshot, and restores from both.

Rows are compared as multisets over all columns, so a repeated row counts as often as it is
there and nulls equal nulls. Each dataset has its added and its removed rows as Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf import paths
from wharf.operators.copies import source_state, write_dataset
from wharf.sources.snapshot import list_datasets, open_dataset

MADE_AGAINST = "_MADE_AGAINST.json"
"""Beside the differences: the state of every dataset of the full snapshot they add to."""
SIDES = ("added", "removed")


class OtherSnapshot(ValueError):
    pass


def save_differences(spark: SparkSession, snapshot_dir: str, tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write what the tables gained and lost since the snapshot to a new folder.

    A table needs the columns of its dataset, in any order. The snapshot is only read.
    """
    stored = list_datasets(spark, snapshot_dir)
    state = {}
    for name, now in sorted(tables.items()):
        state[name] = source_state(spark, stored[name])
        base = open_dataset(spark, stored[name])
        if sorted(now.dtypes) != sorted(base.dtypes):
            raise ValueError(f"the columns of {name} changed; make a full snapshot")
        now = now.select([F.col(f"`{c}`") for c in base.columns])
        for side, rows in zip(SIDES, (now.exceptAll(base), base.exceptAll(now))):
            write_dataset(rows, paths.join(folder, name, side))
    # Written last, so differences of a stopped run are never restored.
    paths.write_json(spark, paths.join(folder, MADE_AGAINST), state)


def restore_differences(spark: SparkSession, snapshot_dir: str, folder: str, root: str) -> DataFrame:
    """Write every table as it was when its differences were saved to ``<root>/<name>``.

    Returns ``table_name, base_rows, added_rows, removed_rows, restored_rows``. The root is in
    turn a snapshot to restore tables from. Raises :class:`OtherSnapshot` before anything is
    written if the differences were made against another snapshot, or this one has changed.
    """
    state = paths.read_json(spark, paths.join(folder, MADE_AGAINST))
    if state is None:
        raise FileNotFoundError(f"no finished differences in {folder}")
    stored = list_datasets(spark, snapshot_dir)
    for name, made_against in state.items():
        if name not in stored or source_state(spark, stored[name]) != made_against:
            raise OtherSnapshot(f"the differences of {name} were not made against {snapshot_dir} as it now stands")
    reports = []
    for name in state:
        base = open_dataset(spark, stored[name])
        added, removed = (spark.read.schema(base.schema).parquet(paths.join(folder, name, side)) for side in SIDES)
        kept = base if removed.isEmpty() else base.exceptAll(removed)
        target = paths.join(root, name)
        write_dataset(kept.unionByName(added), target)
        counted = {"base_rows": base, "added_rows": added, "removed_rows": removed, "restored_rows": spark.read.schema(base.schema).parquet(target)}
        reports.append(spark.range(1).select(F.lit(name).alias("table_name"), *[F.lit(df.count()).cast("bigint").alias(c) for c, df in counted.items()]))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
