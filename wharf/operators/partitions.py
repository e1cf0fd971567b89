"""Replacing partitions of stored tables in steps that can be stopped and repeated.

Tables below one root belong together. A step first writes the new rows of all partitions it
changes to a folder of its own, and then a note that they are complete. Only then are the
partitions replaced, by Spark's dynamic partition overwrite. If that stops half-way, the next
step (or `finish_step`) replaces them again from the same folder. So a change of several tables
either happens in all of them or in none, and it happens once.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wharf import paths
from wharf.session import new_load_id

STEPS, NOTE, DONE = "_steps", "STEP.json", "DONE"


def _last_step(spark: SparkSession, root: str) -> tuple[str, dict] | None:
    """Folder and note of the newest complete step."""
    for entry in reversed(paths.list_dir(spark, paths.join(root, STEPS))):
        try:
            note = paths.read_json(spark, paths.join(entry.path, NOTE))
        except json.JSONDecodeError:  # the writer stopped within the note
            note = None
        if note is not None:
            return entry.path, note
    return None


def finish_step(spark: SparkSession, root: str) -> dict | None:
    """Replace what a stopped step left to replace; returns the facts of the last step, or None before the first."""
    last = _last_step(spark, root)
    if last is None:
        return None
    folder, note = last
    if not paths.exists(spark, paths.join(folder, DONE)):
        for name, by in note["changed"].items():
            rows = spark.read.schema(StructType.fromJson(note["schemas"][name])).parquet(paths.join(folder, name))
            # Rows of one partition come together, but a large partition is written by several tasks.
            writer = rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(by).parquet(paths.join(root, name))
        paths.write_text(spark, paths.join(folder, DONE), "")
        for name in note["changed"]:
            paths.delete_made_here(spark, paths.join(folder, name))
    return note["facts"]


def replace_partitions(spark: SparkSession, root: str, tables: Mapping[str, tuple[DataFrame, str]], **facts) -> None:
    """Replace those partitions of each table that its new rows lie in.

    tables: for each table its new rows, which may be read from the table itself, and the
    partition column. facts: values to keep with the tables, as JSON.
    """
    finish_step(spark, root)
    last = _last_step(spark, root)
    folder = paths.join(root, STEPS, new_load_id())
    for name, (rows, _) in tables.items():
        rows.write.parquet(paths.join(folder, name))
    schemas = (last[1]["schemas"] if last else {}) | {name: rows.schema.jsonValue() for name, (rows, _) in tables.items()}
    paths.write_json(spark, paths.join(folder, NOTE), {"changed": {n: by for n, (_, by) in tables.items()}, "schemas": schemas, "facts": facts})
    paths.made_here(spark, folder)
    finish_step(spark, root)
    if last:
        paths.delete_made_here(spark, last[0])


def read_partitions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a table as the last finished step left them."""
    last = _last_step(spark, root)
    if last is None or name not in last[1]["schemas"]:
        raise FileNotFoundError(f"no table {name} under {root}")
    schema, path = StructType.fromJson(last[1]["schemas"][name]), paths.join(root, name)
    if not paths.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)
