"""Copies of stored data at chosen places, safe to stop and to run again.

A copy carries a small note of what it was made from: the source's place, its numbers of files
and bytes and its times. A copy counts as current only if it is finished and its note fits the
source as it now stands, so neither partial nor outdated copies nor other data are ever taken
for it. Replaced data is moved aside, never deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wharf import paths
from wharf.session import new_load_id

SUCCESS = "_SUCCESS"
NOTE = "_COPIED.json"


def is_committed(spark: SparkSession, folder: str) -> bool:
    return paths.exists(spark, paths.join(folder, SUCCESS))


def source_state(spark: SparkSession, path: str) -> dict:
    """What changes whenever stored data is written anew, without a list of its files."""
    entry = paths.status(spark, path)
    if entry is None:
        raise FileNotFoundError(path)
    marker = paths.status(spark, paths.join(path, SUCCESS)) if entry.is_dir else None
    files, size = paths.usage(spark, path)
    return {
        "path": paths.qualify(spark, path),
        "files": files,
        "bytes": size,
        "modified_ms": entry.modified_ms,
        "committed_ms": marker and marker.modified_ms,
    }


def is_current_copy(spark: SparkSession, folder: str, source: str, partition_by: Sequence[str] = ()) -> bool:
    """Whether a folder holds a finished copy of the source in its present state.

    A copy of such a copy counts too, as a table has after it was moved.
    """
    note = paths.read_json(spark, paths.join(folder, NOTE))
    if note is None or note["partition_by"] != list(partition_by) or not is_committed(spark, folder):
        return False
    if note["source"] == source_state(spark, source):
        return True
    between = note["source"]["path"]
    return paths.exists(spark, between) and note["source"] == source_state(spark, between) and is_current_copy(spark, between, source, partition_by)


def set_aside(spark: SparkSession, folder: str, root: str, why: str) -> str:
    """Move an existing folder below ``root/_<why>/`` and return its new path."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    target = paths.join(root, f"_{why}", f"{name}-{new_load_id()}")
    paths.rename(spark, folder, target)
    return target


def write_dataset(df: DataFrame, folder: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def write_in_place_of(df: DataFrame, folder: str, partition_by: Sequence[str] = (), note: dict | None = None) -> None:
    """Write a dataset at a folder; what is there stays readable until the new data is whole."""
    spark = df.sparkSession
    parent = folder.rstrip("/").rsplit("/", 1)[0]
    if paths.exists(spark, folder) and not is_committed(spark, folder):
        set_aside(spark, folder, parent, "interrupted")
    taken = paths.exists(spark, folder)
    target = paths.join(parent, "_writing", f"{folder.rstrip('/').rsplit('/', 1)[-1]}-{new_load_id()}") if taken else folder
    if note is not None:
        paths.write_json(spark, paths.join(target, NOTE), note)
    write_dataset(df, target, partition_by, "append" if note is not None else "errorifexists")
    if taken:
        set_aside(spark, folder, parent, "replaced")
        paths.rename(spark, target, folder)
    paths.made_here(spark, folder)


def copy_stored(df: DataFrame, source: str, folder: str, partition_by: Sequence[str] = (), replace: bool = True) -> bool:
    """Copy data stored at ``source``, given as ``df``, unless the folder holds a current copy.

    An unfinished write is set aside and begun again. An outdated copy is replaced if
    ``replace`` is set. Other finished data is refused. Returns whether data was written.
    """
    spark = df.sparkSession
    if is_current_copy(spark, folder, source, partition_by):
        return False
    if is_committed(spark, folder) and not (replace and paths.exists(spark, paths.join(folder, NOTE))):
        raise FileExistsError(f"{folder} already holds other data; choose a new path")
    write_in_place_of(df, folder, partition_by, {"source": source_state(spark, source), "partition_by": list(partition_by)})
    return True
