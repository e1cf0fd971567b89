"""Restore a snapshot directory as catalog tables.

Every dataset is copied by a Spark job into a fresh load directory
``<root>/<load_id>/<dataset>`` (or to the path a ``move`` mapping gives), and only
after all copies succeeded is each copy registered as an external Parquet table.
A multi-table restore therefore never leaves a half-registered database when a
copy fails. Replaced tables keep their old files on storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf import catalog, paths
from wharf.operators.copies import copy_stored, is_current_copy
from wharf.operators.stage import MAX_PARALLEL_WRITES
from wharf.session import new_load_id
from wharf.sources.snapshot import list_datasets, open_dataset

RESTORED_TABLES = "_TABLES.json"
"""Names of the tables that restores under a root registered, kept in that root."""


def _copy(spark: SparkSession, source: str, destination: str, partition_by: Sequence[str], replace: bool) -> bool:
    return copy_stored(open_dataset(spark, source), source, destination, partition_by, replace)


def is_restored(spark: SparkSession, table: str, source: str, partition_by: Sequence[str] = ()) -> bool:
    """Whether a table is registered and reads a finished copy of the dataset as it now stands."""
    if not spark.catalog.tableExists(table):
        return False
    info = catalog.table_info(spark, table)
    return info.table_type == "EXTERNAL" and is_current_copy(spark, info.location, source, partition_by)


def restore_database(
    spark: SparkSession,
    snapshot_dir: str,
    root: str,
    tables: Mapping[str, str] | None = None,
    move: Mapping[str, str] | None = None,
    replace: bool = False,
    namespace: str | None = None,
    partition_by: Mapping[str, Sequence[str]] | None = None,
    unregister_others: bool = True,
) -> DataFrame:
    """Restore a snapshot; return ``dataset, table_name, location, row_count``.

    ``tables`` maps dataset name to (qualified) table name; by default every
    dataset becomes a table of ``namespace`` (the current namespace if None).
    ``move`` maps dataset name to the directory its data is written to.
    Without ``replace`` any existing target is an error raised before anything
    is written. With it, targets are re-registered at the new data and (unless
    ``unregister_others`` is off) tables that an earlier restore left under the same ``root``
    are unregistered. A path in ``move`` that holds an earlier copy is given the new one
    once that is whole; a current copy is kept, and a stopped one is written again.
    ``partition_by`` maps dataset name to the columns its restored copy is
    partitioned by (Spark lists partition columns last in such a table). Row
    counts are those of the registered tables, counted lazily in one Spark job.
    """
    datasets = list_datasets(spark, snapshot_dir)
    ns = namespace or spark.catalog.currentDatabase()
    if tables is None:
        mapping = {d: catalog.normalize_name(catalog.table_name_for(d), ns) for d in datasets}
    else:
        mapping = {d.lower(): catalog.normalize_name(t, ns) for d, t in tables.items()}
        absent = sorted(set(mapping) - set(datasets))
        if absent:
            raise KeyError(f"datasets not in snapshot {snapshot_dir}: {absent}")
    if len(set(mapping.values())) != len(mapping):
        raise ValueError("two datasets map to the same table name; name their tables in tables")
    move = {k.lower(): v for k, v in (move or {}).items()}
    partition_by = {k.lower(): tuple(v) for k, v in (partition_by or {}).items()}
    unknown = sorted(set(move) - set(mapping))
    if unknown:
        raise KeyError(f"move names datasets that are not restored: {unknown}")

    load_dir = paths.join(root, new_load_id())
    destinations = {d: move.get(d, paths.join(load_dir, d)) for d in mapping}
    placed = {d: paths.qualify(spark, dest) for d, dest in destinations.items()}
    snapshot = paths.qualify(spark, snapshot_dir)
    clash = next((c for d in placed.values() if (c := paths.first_overlap([d, snapshot]))), None) or paths.first_overlap([*placed.values()])
    if clash:
        raise ValueError(f"destination {clash[1]} overlaps {clash[0]}")

    existing = [t for t in mapping.values() if spark.catalog.tableExists(t)]
    if existing and not replace:
        raise FileExistsError(f"tables already exist: {sorted(existing)}")
    for t in existing:
        info = catalog.table_info(spark, t)
        if info.table_type != "EXTERNAL":
            raise ValueError(f"{t} is a managed table; replacing it would delete its files")

    todo = [(datasets[d], destinations[d], partition_by.get(d, ())) for d in mapping]
    with ThreadPoolExecutor(max_workers=min(MAX_PARALLEL_WRITES, len(todo) or 1)) as pool:
        for fut in [pool.submit(_copy, spark, s, dst, parts, replace) for s, dst, parts in todo]:
            fut.result()

    registry = paths.join(root, RESTORED_TABLES)
    earlier = set(paths.read_json(spark, registry) or ())
    targets = set(mapping.values())
    if replace and unregister_others:
        for t in sorted(earlier - targets):
            if spark.catalog.tableExists(t) and paths.is_under(spark, catalog.table_info(spark, t).location, root):
                catalog.drop_external_table(spark, t)
        earlier = set()
    paths.write_json(spark, registry, sorted(earlier | targets))
    for d, t in mapping.items():
        catalog.ensure_namespace(spark, t)
        if spark.catalog.tableExists(t):
            catalog.drop_external_table(spark, t)
        catalog.create_external_table(spark, t, destinations[d], partition_columns=partition_by.get(d, ()))

        spark.catalog.refreshTable(t)

    return restored_report(spark, {d: (t, placed[d]) for d, t in mapping.items()})


def restore_incremental(spark: SparkSession, snapshot_dir: str, root: str, tables: Mapping[str, str]) -> DataFrame:
    """Bring tables at ``<root>/<dataset>`` up to date; ``table_name, action, row_count``.

    A table that was fully restored from its dataset as it now stands is ``kept`` and its
    files stay untouched. Tables that are missing, unfinished or made from an earlier state
    of their dataset are ``restored`` at the same path.
    """
    datasets = list_datasets(spark, snapshot_dir)
    names = {d.lower(): catalog.normalize_name(t) for d, t in tables.items()}
    stale = {d: t for d, t in names.items() if not is_restored(spark, t, datasets[d])}
    if stale:
        restore_database(
            spark, snapshot_dir, root, tables=stale, move={d: paths.join(root, d) for d in stale}, replace=True, unregister_others=False
        )
    counts = {r["dataset"]: r["row_count"] for r in restored_report(spark, {d: (t, "") for d, t in names.items()}).collect()}
    rows = [(t, "restored" if d in stale else "kept", counts[d]) for d, t in sorted(names.items())]
    return spark.createDataFrame(rows, "table_name string, action string, row_count bigint")


def restored_report(spark: SparkSession, restored: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``dataset, table_name, location, row_count``; counts read no columns."""
    parts = [
        spark.table(catalog.quote(t)).agg(
            F.lit(d).alias("dataset"),
            F.lit(t).alias("table_name"),
            F.lit(loc).alias("location"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for d, (t, loc) in sorted(restored.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
