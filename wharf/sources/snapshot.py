"""Snapshot directories: one Parquet dataset per table.

A dataset is a directory ``<name>/`` of Parquet files (as written by
:func:`wharf.operators.stage.stage_snapshot`), or a single file or a directory ``<name>.parquet``.
Names are taken in lower case. Entries whose names start with ``_`` or ``.`` are
bookkeeping and never datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf import paths


#: Bytes of input of one micro-batch of a dataset read as a stream.
MAX_BATCH = 8 << 30


def list_datasets(spark: SparkSession, snapshot_dir: str) -> dict[str, str]:
    """Map each dataset name (lower case) to its path, in name order."""
    if not paths.is_dir(spark, snapshot_dir):
        raise FileNotFoundError(f"snapshot directory not found: {snapshot_dir}")
    found: dict[str, str] = {}
    for entry in paths.list_dir(spark, snapshot_dir):
        if entry.name.startswith(("_", ".")):
            continue
        if entry.name.lower().endswith(".parquet"):
            name = entry.name[: -len(".parquet")]
        elif entry.is_dir:
            name = entry.name
        else:
            continue
        key = name.lower()
        if key in found:
            raise ValueError(f"two datasets named {key!r} in {snapshot_dir}")
        found[key] = entry.path
    return found


class UnfinishedDataset(ValueError):
    pass


def open_dataset(spark: SparkSession, path: str) -> DataFrame:
    """All rows and columns of one dataset; columns that only some files have are null elsewhere.

    A folder whose write did not finish is refused: one with temporary files, or one without
    the ``_SUCCESS`` marker. Folders named ``<name>.parquet`` come whole from other tools,
    which may leave no marker.
    """
    if paths.is_dir(spark, path):
        marked = path.rstrip("/").lower().endswith(".parquet") or paths.exists(spark, paths.join(path, "_SUCCESS"))
        if not marked or paths.exists(spark, paths.join(path, "_temporary")):
            raise UnfinishedDataset(f"the write of dataset {path} did not finish")
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_dataset(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    datasets = list_datasets(spark, snapshot_dir)
    key = name.lower()
    if key not in datasets:
        raise KeyError(f"dataset {name!r} is not in {snapshot_dir}")
    return open_dataset(spark, datasets[key])


def read_snapshot(
    spark: SparkSession, snapshot_dir: str, names=None
) -> dict[str, DataFrame]:
    """Every dataset of a snapshot (or the named ones) as DataFrames."""
    datasets = list_datasets(spark, snapshot_dir)
    if names is None:
        names = list(datasets)
    missing = [n for n in names if n.lower() not in datasets]
    if missing:
        raise KeyError(f"datasets not in {snapshot_dir}: {missing}")
    return {n.lower(): open_dataset(spark, datasets[n.lower()]) for n in names}


def read_dataset_stream(
    spark: SparkSession, snapshot_dir: str, name: str, max_batch: int = MAX_BATCH
) -> DataFrame:
    """A dataset as a file stream: files already there, then files that arrive later.

    A dataset directory is watched as a whole. A single-file dataset
    ``<name>.parquet`` is read from the snapshot folder through a file-name filter,
    so the other datasets beside it are not picked up. A micro-batch takes files until it
    holds ``max_batch`` bytes, so progress is saved in steps.
    """
    datasets = list_datasets(spark, snapshot_dir)
    key = name.lower()
    if key not in datasets:
        raise KeyError(f"dataset {name!r} is not in {snapshot_dir}")
    location = datasets[key]
    schema = open_dataset(spark, location).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_batch))
    if paths.is_dir(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", location.rsplit("/", 1)[-1]).parquet(snapshot_dir)
