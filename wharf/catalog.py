"""Catalog helpers: quoted names, table facts and external-table registration.

Only external tables are created, and only external tables are ever dropped, so
unregistering a table never deletes its files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


_PART = re.compile(r"\s*(?:`((?:[^`]|``)+)`|([^`.]+?))\s*(?:\.|$)")


def split_name(name: str) -> list[str]:
    """The lower-case parts of a name; a part in backticks may hold dots."""
    parts, at = [], 0
    while at < len(name) or not parts:
        match = _PART.match(name, at)
        if match is None or (match.end() == len(name) and name[-1] == "."):
            raise ValueError(f"bad table name: {name!r}")
        parts.append((match[1] or match[2]).replace("``", "`").lower())
        at = match.end()
    return parts


def one_part(name: str) -> str:
    """A name to use as a single part, whatever it holds."""
    return name if re.fullmatch(r"\w+", name) else f"`{name.replace('`', '``')}`"


def table_name_for(dataset: str) -> str:
    """The dataset's name with an underscore for every character that table names may not hold."""
    return re.sub(r"\W", "_", dataset, flags=re.ASCII)


def normalize_name(name: str, namespace: str | None = None) -> str:
    """Lower-case ``namespace.table``; an unqualified name takes ``namespace``."""
    parts = split_name(name)
    if len(parts) == 1 and namespace:
        parts = split_name(namespace) + parts
    return ".".join(one_part(p) for p in parts)


def quote(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in split_name(name))


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableInfo:
    name: str
    table_type: str
    location: str | None
    provider: str | None
    partition_columns: tuple[str, ...]


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(normalize_name(name))


def table_info(spark: SparkSession, name: str) -> TableInfo:
    """Type, location, provider and partition columns of a catalog table."""
    qname = normalize_name(name)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(qname)}").collect()
    detail = {}
    in_detail = False
    for r in rows:
        if r.col_name.startswith("# Detailed Table Information"):
            in_detail = True
            continue
        if in_detail and r.col_name:
            detail[r.col_name] = r.data_type
    parts = tuple(c.name for c in spark.catalog.listColumns(qname) if c.isPartition)
    return TableInfo(
        name=qname,
        table_type=(detail.get("Type") or "").upper(),
        location=detail.get("Location"),
        provider=detail.get("Provider"),
        partition_columns=parts,
    )


def ensure_namespace(spark: SparkSession, name: str) -> None:
    parts = split_name(name)
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(one_part(p) for p in parts[:-1])}")


def ddl(spark: SparkSession, schema: StructType) -> str:
    """Column list of a CREATE TABLE statement, quoted by Spark itself."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.spark.sql.types.DataType.fromJson(schema.json()).toDDL()


def create_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | None = None,
    partition_columns: tuple[str, ...] = (),
    properties: dict[str, str] | None = None,
) -> None:
    """Register a Parquet table over existing files; partitions are discovered at once."""
    if schema is None and partition_columns:
        schema = spark.read.parquet(location).schema
    cols = f"({ddl(spark, schema)}) " if schema is not None else ""
    parts = (
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_columns)}) "
        if partition_columns
        else ""
    )
    facts = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in (properties or {}).items())
    spark.sql(
        f"CREATE TABLE {quote(name)} {cols}USING parquet {parts}LOCATION {sql_string(location)}"
        + (f" TBLPROPERTIES ({facts})" if facts else "")
    )
    if partition_columns:
        spark.catalog.recoverPartitions(normalize_name(name))


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Unregister a table; refuses managed tables, whose drop would delete files."""
    info = table_info(spark, name)
    if info.table_type != "EXTERNAL":
        raise ValueError(f"{info.name} is a {info.table_type or 'non-external'} table; refusing to drop it")
    spark.sql(f"DROP TABLE {quote(info.name)}")
