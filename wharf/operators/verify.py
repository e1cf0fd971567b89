"""Checking a load: row counts, contents, schemas and repeated rows.

Counts read no columns. Content checks group the union of both sides by every
column, so each distinct row is shuffled once with a pair of counts; partial
aggregation before the shuffle collapses repeated rows inside each task, which
also keeps a very frequent row from landing on one task many times.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from wharf.functions.columns import comparable


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lower_keys(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    out: dict[str, DataFrame] = {}
    for name, df in tables.items():
        key = name.lower()
        if key in out:
            raise ValueError(f"table name {name!r} given twice (names ignore case)")
        out[key] = df
    return out


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame], alias: str = "row_count") -> DataFrame:
    """``table_name, <alias>`` for every named DataFrame, computed in one job."""
    tables = _lower_keys(tables)
    if not tables:
        return spark.createDataFrame([], f"table_name string, {alias} bigint")
    return _union_all(
        [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias(alias)) for name, df in sorted(tables.items())]
    )


def verify_load(
    expected: Mapping[str, DataFrame],
    actual: Mapping[str, DataFrame],
    spark: SparkSession | None = None,
) -> DataFrame:
    """Reconcile row counts by name: ``ok``, ``mismatch``, ``missing``, ``unexpected``.

    Returns ``table_name, expected_rows, actual_rows, status``; a side that lacks a
    name has a null count. Names compare case-insensitively. Contents are not read.
    """
    spark = spark or next(iter({**expected, **actual}.values())).sparkSession
    e = row_counts(spark, expected, "expected_rows")
    a = row_counts(spark, actual, "actual_rows")
    joined = e.join(a, "table_name", "full")
    status = (
        F.when(F.col("actual_rows").isNull(), "missing")
        .when(F.col("expected_rows").isNull(), "unexpected")
        .when(F.col("expected_rows") == F.col("actual_rows"), "ok")
        .otherwise("mismatch")
    )
    return joined.select("table_name", "expected_rows", "actual_rows", status.alias("status"))


def require_ok(report: DataFrame) -> list:
    """Collect a (small) verification report and raise unless every status is ok."""
    rows = report.collect()
    bad = [r for r in rows if r["status"] != "ok"]
    if bad:
        facts = (f"{r['table_name']}: {r['status']}, expected {r['expected_rows']} rows, found {r['actual_rows']}" for r in rows)
        raise AssertionError("load check failed: " + "; ".join(facts))
    return rows


def schema_difference(left: DataFrame, right: DataFrame) -> list[str]:
    """Differences in column names (case-insensitive), order and types."""
    lf = [(f.name.lower(), f.dataType.simpleString()) for f in left.schema.fields]
    rf = [(f.name.lower(), f.dataType.simpleString()) for f in right.schema.fields]
    if lf == rf:
        return []
    return [f"{a} != {b}" for a, b in zip(lf, rf) if a != b] + (
        [f"column count {len(lf)} != {len(rf)}"] if len(lf) != len(rf) else []
    )


def _private_name(taken: set[str], base: str) -> str:
    """A column name that no column of the compared tables uses."""
    name = f"_wharf_{base}"
    while name.lower() in taken:
        name = "_" + name
    return name


def content_difference(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """``table_name, missing_rows, extra_rows`` of one pair, compared as multisets."""
    diff = schema_difference(expected, actual)
    if diff:
        raise ValueError(f"{name}: columns differ: {'; '.join(diff)}")
    cols = [f"`{c}`" for c in expected.columns]
    taken = {c.lower() for c in expected.columns}
    exp_n, act_n = (_private_name(taken, base) for base in ("expected_n", "actual_n"))
    e = comparable(expected).select(*cols, F.lit(1).alias(exp_n), F.lit(0).alias(act_n))
    a = comparable(actual.toDF(*expected.columns)).select(*cols, F.lit(0).alias(exp_n), F.lit(1).alias(act_n))
    per_row = e.unionByName(a).groupBy(*cols).agg(F.sum(exp_n).alias(exp_n), F.sum(act_n).alias(act_n))
    k, j = per_row[exp_n], per_row[act_n]
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum(F.greatest(k - j, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(j - k, F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def verify_contents(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Row-for-row comparison of (expected, actual) pairs; raises on column differences."""
    return _union_all([content_difference(n.lower(), e, a) for n, (e, a) in sorted(pairs.items())])


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, distinct_rows, repeated_rows`` per table.

    Two rows are the same when every column is equal, null equal to null and
    strings compared exactly. One grouping over all columns gives both counts.
    """
    parts = []
    for name, df in sorted(_lower_keys(tables).items()):
        cols = [f"`{c}`" for c in df.columns]
        n = _private_name({c.lower() for c in df.columns}, "copies")
        grouped = comparable(df).groupBy(*cols).agg(F.count(F.lit(1)).alias(n))
        parts.append(
            grouped.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum(grouped[n]), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
        )
    return _union_all(parts)


SCHEMA_CHECK_COLUMNS = (
    "table_name string, column_name string, position int, snapshot_type string, "
    "restored_type string, status string"
)


def schema_check(spark: SparkSession, pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare columns of (snapshot, restored) pairs by name, position and type.

    One row per (table, column) on either side; names compare case-insensitively.
    Only schemas are read, so the report is built from metadata.
    """
    rows = []
    for table, (snap, restored) in sorted(pairs.items()):
        s = {f.name.lower(): (i, f.dataType.simpleString()) for i, f in enumerate(snap.schema.fields, 1)}
        r = {f.name.lower(): (i, f.dataType.simpleString()) for i, f in enumerate(restored.schema.fields, 1)}
        for col in list(s) + [c for c in r if c not in s]:
            sp, st = s.get(col, (None, None))
            rp, rt = r.get(col, (None, None))
            if sp is None:
                status = "extra"
            elif rp is None:
                status = "missing"
            elif sp == rp and st == rt:
                status = "same"
            else:
                status = "changed"
            rows.append((table.lower(), col, sp if sp is not None else rp, st, rt, status))
    return spark.createDataFrame(rows, SCHEMA_CHECK_COLUMNS)


def _null_mask(cols: list) -> list:
    """Which columns are null, as one bigint bit mask per 63 columns."""
    masks = []
    for start in range(0, len(cols), 63):
        m = F.lit(0).cast("long")
        for i, c in enumerate(cols[start : start + 63]):
            m = m + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0))
        masks.append(m)
    return masks


def _hashable(df: DataFrame) -> list:
    """The columns of a table; nested ones as text, since hashes skip the nulls inside them."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    nested = (ArrayType, MapType, StructType)
    cols = [(F.col(f"`{f.name}`"), isinstance(f.dataType, nested)) for f in df.schema.fields]
    return [F.when(c.isNotNull(), F.to_json(F.struct(c.alias("v")), options)) if deep else c for c, deep in cols]


def _row_hash(cols: list) -> F.Column:
    """A 64-bit hash of a whole row; the null mask keeps a null in one column apart from one in another."""
    return F.xxhash64(*_null_mask(cols), *cols)


CHUNK_BITS = 16
"""Row hashes are summed in 16-bit chunks: a long sum of them cannot overflow below 2**47 rows."""


def content_checksum(df: DataFrame, alias: str = "checksum") -> DataFrame:
    """``row_count`` and an order-independent checksum of every row, in one pass.

    The checksum is the exact sum of a 64-bit hash of every row, kept as four
    sums of 16-bit chunks in plain ``bigint`` so the aggregation stays
    fixed-width and never overflows. Equal multisets of rows give equal checksums
    whatever the order or partitioning. Each side is read once and only one row
    per task is shuffled. Different checksums prove the contents differ; a
    difference goes unnoticed only when the hash sums of the differing rows
    happen to coincide (about one chance in 2**64).
    """
    rows = comparable(df)
    hashed = rows.select(_row_hash(_hashable(rows)).alias("h"))
    mask = F.lit((1 << CHUNK_BITS) - 1)
    sums = [
        F.coalesce(F.sum(F.shiftrightunsigned(hashed["h"], shift).bitwiseAND(mask)), F.lit(0))
        for shift in range(0, 64, CHUNK_BITS)
    ]
    return hashed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.concat_ws(":", *[x.cast("string") for x in sums]).alias(alias),
    )


def verify_checksums(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per (snapshot, restored) pair: row counts, checksums and ``ok`` or ``mismatch``.

    A cheap first check for tables too large for a row-for-row comparison: no row
    is shuffled. Raises when the column names or types differ.
    """
    parts = []
    for name, (expected, actual) in sorted(pairs.items()):
        diff = schema_difference(expected, actual)
        if diff:
            raise ValueError(f"{name}: columns differ: {'; '.join(diff)}")
        sides = content_checksum(expected).select(F.lit("snapshot").alias("side"), "*").unionByName(
            content_checksum(actual.toDF(*expected.columns)).select(F.lit("restored").alias("side"), "*")
        )
        parts.append(
            sides.agg(
                F.lit(name.lower()).alias("table_name"),
                *[
                    F.max(F.when(F.col("side") == side, F.col(col))).alias(f"{side}_{label}")
                    for side in ("snapshot", "restored")
                    for col, label in (("row_count", "rows"), ("checksum", "checksum"))
                ],
            )
        )
    out = _union_all(parts)
    same = (F.col("snapshot_rows") == F.col("restored_rows")) & (
        F.col("snapshot_checksum") == F.col("restored_checksum")
    )
    return out.select(
        "table_name",
        "snapshot_rows",
        "restored_rows",
        "snapshot_checksum",
        "restored_checksum",
        F.when(same, "ok").otherwise("mismatch").alias("status"),
    )


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` no ``parent`` row has (a null key is never matched).

    The parent's keys are de-duplicated with a partial aggregate before the
    shuffle, and that shuffle's partitioning on ``key`` also serves the anti join,
    so each side is exchanged once; adaptive execution broadcasts the key set
    instead only when its measured size is small.
    """
    keys = parent.select(F.col(f"`{key}`")).distinct()
    return child.join(keys, child[f"`{key}`"] == keys[f"`{key}`"], "left_anti")
