"""Deleting table data that later restores have replaced.

Only folders that this process wrote are ever deleted, only after the table that replaced them
was compared with its source row for row, and never one that a registered table reads.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wharf import catalog, paths
from wharf.operators.verify import verify_contents


def locations_in_use(spark: SparkSession) -> list[str]:
    """Where all registered tables are stored, with one catalog call for each namespace."""
    found = []
    for namespace in spark.sql("SHOW NAMESPACES").collect():
        for row in spark.sql(f"SHOW TABLE EXTENDED IN {namespace[0]} LIKE '*'").collect():
            found += re.findall(r"^Location: (.+)$", row["information"], re.MULTILINE)
    return [paths.qualify(spark, location) for location in found]


def expire_superseded(spark: SparkSession, copies: Mapping[str, Iterable[str]], sources: Mapping[str, DataFrame]) -> DataFrame:
    """Delete superseded copies of tables; ``table_name, location, row_count, action``.

    ``copies`` maps table names to the folders that restores wrote for them, ``sources`` to the
    rows the tables should have. A folder is ``current`` if a registered table of any namespace reads it.
    Another one is ``deleted`` if its table equals its source. It is ``held`` if the table
    differs, is not registered, or the folder comes from another process. Folders that are
    gone have no row. ``row_count`` is the number of rows before.
    """
    copies = {catalog.normalize_name(t): [paths.qualify(spark, f) for f in folders] for t, folders in copies.items()}
    sources = {catalog.normalize_name(t): df for t, df in sources.items()}
    used = locations_in_use(spark)
    stored = [(t, f) for t, folders in copies.items() for f in folders if paths.exists(spark, f)]
    current = {f for _, f in stored if any(paths.first_overlap([f, u]) for u in used)}
    superseded = {t for t, f in stored if f not in current}
    pairs = {t: (sources[t], spark.table(catalog.quote(t))) for t in superseded if t in sources and spark.catalog.tableExists(t)}
    faithful = {r["table_name"] for r in verify_contents(pairs).collect() if not r["missing_rows"] and not r["extra_rows"]} if pairs else set()
    rows = []
    for table, folder in stored:
        count = spark.read.parquet(folder).count()
        if folder in current:
            action = "current"
        else:
            action = "deleted" if table in faithful and paths.delete_made_here(spark, folder) else "held"
        rows.append((table, folder, count, action))
    return spark.createDataFrame(rows, "table_name string, location string, row_count bigint, action string")
