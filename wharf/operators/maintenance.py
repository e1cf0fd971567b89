"""Maintaining stored tables: relocation, age-based retention and size checks.

Nothing here deletes data. Relocation copies and repoints, leaving the old files;
retention writes the kept rows to a new location; size checks only read file
metadata.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf import catalog, paths
from wharf.functions.columns import retention_cutoff
from wharf.operators.copies import copy_stored, write_dataset
from wharf.operators.stage import MAX_PARALLEL_WRITES

ONE_DAY = timedelta(days=1)


class CopyCheckFailed(AssertionError):
    pass


def _count(df: DataFrame, side: str) -> DataFrame:
    return df.agg(F.lit(side).alias("side"), F.count(F.lit(1)).alias("n"))


def _register_at(spark: SparkSession, info: catalog.TableInfo, schema: StructType, target: str) -> None:
    """Point a partitioned table's name at a new place, with all its partitions and properties.

    The new table is complete under another name before the names change places, and the old
    one comes back if that fails.
    """
    base = catalog.split_name(info.name)
    new, old = (".".join(catalog.one_part(p) for p in [*base[:-1], f"{base[-1]}_{side}_{uuid.uuid4().hex[:8]}"]) for side in ("new", "old"))
    kept = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {catalog.quote(info.name)}").collect()}
    catalog.create_external_table(spark, new, target, schema, info.partition_columns, kept)
    spark.sql(f"ALTER TABLE {catalog.quote(info.name)} RENAME TO {catalog.quote(old)}")
    try:
        spark.sql(f"ALTER TABLE {catalog.quote(new)} RENAME TO {catalog.quote(info.name)}")
    except Exception:
        spark.sql(f"ALTER TABLE {catalog.quote(old)} RENAME TO {catalog.quote(info.name)}")
        raise
    catalog.drop_external_table(spark, old)


def relocate_table(spark: SparkSession, name: str, location: str) -> dict:
    """Move an external table's data to ``location`` and repoint the name.

    Does nothing when the table already reads ``location``. Otherwise the data is
    copied by a Spark job (partitioned tables keep their partition columns), the
    copy's row count is checked against the table's, and only then is the name
    pointed at the copy. A finished copy from an earlier, stopped run is used if the table
    has not changed since; partial and outdated copies are set aside, and other data at the
    location is refused. Table properties stay. The old files are kept. Managed tables, and
    locations equal to, inside or above the current one, are refused. Returns
    ``table_name, action, row_count, location``.
    """
    info = catalog.table_info(spark, name)
    if info.table_type != "EXTERNAL":
        raise ValueError(f"{info.name} is a {info.table_type or 'non-external'} table; only external tables are relocated")
    current = paths.qualify(spark, info.location)
    target = paths.qualify(spark, location)
    table = spark.table(catalog.quote(info.name))
    if current == target:
        return {"table_name": info.name, "action": "skipped", "row_count": table.count(), "location": target}
    if paths.first_overlap([current, target]):
        raise ValueError(f"new location {target} overlaps the current location {current}")

    copy_stored(table, current, target, info.partition_columns)
    copy = spark.read.schema(table.schema).parquet(target)
    counts = {r["side"]: r["n"] for r in _count(table, "before").unionByName(_count(copy, "after")).collect()}
    if counts["before"] != counts["after"]:
        raise CopyCheckFailed(
            f"{info.name}: copy at {target} has {counts['after']} rows, table has {counts['before']}; name not moved"
        )
    if info.partition_columns:
        _register_at(spark, info, table.schema, target)
    else:
        spark.sql(f"ALTER TABLE {catalog.quote(info.name)} SET LOCATION {catalog.sql_string(target)}")
    spark.catalog.refreshTable(info.name)
    return {"table_name": info.name, "action": "moved", "row_count": counts["before"], "location": target}


def relocate_tables(spark: SparkSession, names, new_root: str) -> DataFrame:
    """Relocate each table to ``<new_root>/<table>``; ``table_name, action, row_count``.

    Tables anywhere under the new root are skipped, so a rerun is a no-op. Tables are copied
    side by side. Two tables with the same last name are refused. A failed check leaves
    that table at its old place and raises after the others were handled.
    """
    infos = [catalog.table_info(spark, name) for name in names]
    root = paths.qualify(spark, new_root)
    there = {i.name for i in infos if paths.is_under(spark, i.location, new_root)}
    todo = {i.name: paths.join(new_root, catalog.split_name(i.name)[-1]) for i in infos if i.name not in there}
    for i in infos:
        if i.name in todo and paths.first_overlap([paths.qualify(spark, i.location), root]):
            raise ValueError(f"new root {new_root} overlaps the location of {i.name}")
    taken = [*todo.values(), *(i.location for i in infos if i.name in there)]
    if clash := paths.first_overlap([paths.qualify(spark, p) for p in taken]):
        raise ValueError(f"two tables would share {clash[0]}")
    results = {n: ("skipped", spark.table(catalog.quote(n)).count()) for n in there}
    failures = []
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_WRITES) as pool:
        for n, moved in [(n, pool.submit(relocate_table, spark, n, dest)) for n, dest in todo.items()]:
            try:
                results[n] = (moved.result()["action"], moved.result()["row_count"])
            except CopyCheckFailed as exc:
                failures.append(str(exc))
    if failures:
        raise CopyCheckFailed("; ".join(failures))
    return spark.createDataFrame([(i.name, *results[i.name]) for i in infos], "table_name string, action string, row_count bigint")


def keep_condition(df: DataFrame, ts_col: str, as_of: datetime, max_age: timedelta) -> F.Column:
    """Rows with ``ts >= as_of - max_age`` (later than as_of included) or a null ts."""
    ts = F.col(f"`{ts_col}`")
    return (ts >= retention_cutoff(df, ts_col, as_of, max_age)) | ts.isNull()


def retain_since(df: DataFrame, ts_col: str, as_of: datetime, max_age: timedelta = ONE_DAY) -> DataFrame:
    """Keep rows no older than ``max_age`` as of ``as_of``, and rows of unknown age.

    The cutoff is a literal of the column's own type, so the filter reaches the
    Parquet scan and the result never depends on the clock or time zone.
    """
    return df.where(keep_condition(df, ts_col, as_of, max_age))


def retention_impact(
    df: DataFrame, group_col: str, ts_col: str, as_of: datetime, max_age: timedelta = ONE_DAY
) -> DataFrame:
    """Per group value: ``kept_rows`` and ``dropped_rows`` under a retention rule."""
    keep = keep_condition(df, ts_col, as_of, max_age)
    return df.groupBy(group_col).agg(
        F.count(F.when(keep, True)).alias("kept_rows"),
        F.count(F.when(~keep, True)).alias("dropped_rows"),
    )


def vacuum_to(
    df: DataFrame, ts_col: str, as_of: datetime, destination: str, max_age: timedelta = ONE_DAY
) -> DataFrame:
    """Write the retained rows to a new location and return them as read from it.

    The source is never written; a destination overlapping any source file is
    refused.
    """
    spark = df.sparkSession
    paths.check_not_read(df, destination)
    write_dataset(retain_since(df, ts_col, as_of, max_age), destination)
    return spark.read.schema(df.schema).parquet(destination)


class BudgetExceeded(RuntimeError):
    pass


@contextmanager
def _few_tasks(spark: SparkSession) -> Iterator[None]:
    """Plan file listings by their number of files, as no content is read."""
    own = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1p")
        spark.conf.set("spark.sql.files.openCostInBytes", "1g")
        yield
    finally:
        for k, v in own.items():
            spark.conf.set(k, v)


def storage_footprint(
    spark: SparkSession, locations: Mapping[str, str], budget_bytes: int | None = None
) -> DataFrame:
    """``table_name, file_count, total_bytes`` per stored location.

    Files at or below each location count, except those whose name, or the name
    of a directory between them and the location, starts with ``.`` or ``_``.
    Sizes come from a distributed file listing (``binaryFile`` with the content
    column pruned, so no file is opened). Raises :class:`BudgetExceeded` when the
    total is above ``budget_bytes``; a total equal to the budget passes.
    """
    parts = []
    for name, loc in sorted(locations.items()):
        root = paths.qualify(spark, loc)
        listed = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(loc)
            .select("path", "length")
        )
        rel = F.when(F.col("path") == F.lit(root), F.element_at(F.split(F.col("path"), "/"), -1)).otherwise(
            F.expr(f"substring(path, {len(root) + 2})")
        )
        hidden = F.exists(F.split(rel, "/"), lambda seg: seg.startswith(".") | seg.startswith("_"))
        parts.append(
            listed.where(~hidden).agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("file_count"),
                F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    with _few_tasks(spark):
        rows = out.collect()
    total = sum(r["total_bytes"] for r in rows)
    if budget_bytes is not None and total > budget_bytes:
        raise BudgetExceeded(f"stored size {total} bytes exceeds the budget of {budget_bytes} bytes")
    return spark.createDataFrame(rows, "table_name string, file_count bigint, total_bytes bigint")
