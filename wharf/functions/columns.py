"""Column-level helpers: trimming, comparable rows, path segments, sizes, cutoffs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def rtrim_strings(df: DataFrame) -> DataFrame:
    """Strip trailing U+0020 spaces from every top-level string column."""
    return df.select(
        *[
            F.rtrim(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def _has_map(dt: DataType) -> bool:
    if isinstance(dt, MapType):
        return True
    if isinstance(dt, ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False


def comparable(df: DataFrame) -> DataFrame:
    """Make every column groupable: top-level maps become sorted entry arrays.

    Spark cannot group or compare map values; two maps are equal when their sorted
    entries are. Columns holding maps deeper inside arrays or structs are turned
    into their JSON text, which is deterministic for equal values.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, MapType) and not _has_map(f.dataType.valueType):
            c = F.array_sort(F.map_entries(c))
        elif _has_map(f.dataType):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def path_segment(path: Column, index: int) -> Column:
    """The index-th (0-based) ``/``-separated segment of a relative path, or null."""
    return F.get(F.split(path, "/", -1), F.lit(index))


def file_name(path: Column) -> Column:
    """The last ``/``-separated segment of a path."""
    return F.element_at(F.split(path, "/", -1), -1)


_UNITS = "KMGTP"


def human_size(size: Column) -> Column:
    """Disk-usage style size text, as ``du -h`` prints it.

    Below 1024 bytes the plain integer. Otherwise the largest binary unit (K, M, G,
    T, P) whose value is at least 1: one decimal rounded up when below 10, else an
    integer rounded up; a value rounding up to 1024 moves to the next unit. Integer
    arithmetic in decimal(38,0) keeps the rounding exact.
    """
    b = size.cast("decimal(38,0)")
    unit_exprs = []
    for k in range(len(_UNITS), 0, -1):
        unit_exprs.append((b >= F.lit(1024**k).cast("decimal(38,0)"), k))
    k_expr = F.lit(0)
    for cond, k in reversed(unit_exprs):
        k_expr = F.when(cond, F.lit(k)).otherwise(k_expr)

    def ceil_div(a: Column, d: Column) -> Column:
        # exact: (a + d - 1) is divided only after removing its remainder
        n = a + d - F.lit(1)
        return ((n - n % d) / d).cast("decimal(38,0)")

    def text_for(k: int) -> Column:
        div = F.lit(1024**k).cast("decimal(38,0)")
        tenths = ceil_div(b * F.lit(10), div)
        whole = ceil_div(b, div)
        letter = _UNITS[k - 1]
        nxt = (
            F.lit(f"1.0{_UNITS[k]}") if k < len(_UNITS) else F.concat(whole.cast("string"), F.lit(letter))
        )
        return (
            F.when(tenths < 100, F.concat((F.floor(tenths / 10)).cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit(letter)))
            .when(whole < 1024, F.concat(whole.cast("string"), F.lit(letter)))
            .otherwise(nxt)
        )

    out = F.when(k_expr == 0, b.cast("string"))
    for k in range(1, len(_UNITS) + 1):
        out = out.when(k_expr == k, text_for(k))
    return out


def timestamp_literal(value: datetime, data_type: DataType) -> Column:
    """A timestamp literal in the column's own type, independent of the clock.

    For ``timestamp_ntz`` the wall-clock value is used as is; for ``timestamp``
    (with local time zone) it is read in the session time zone.
    """
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(data_type, TimestampNTZType):
        return F.lit(text).cast("timestamp_ntz")
    if isinstance(data_type, TimestampType):
        return F.lit(text).cast("timestamp")
    raise TypeError(f"not a timestamp type: {data_type.simpleString()}")


def value_literal(value: object, data_type: DataType) -> Column:
    """A value read from a column as a literal of the column's type, whatever time zone Python runs in."""
    return timestamp_literal(value, data_type) if isinstance(value, datetime) else F.lit(value)


def retention_cutoff(df: DataFrame, ts_col: str, as_of: datetime, max_age: timedelta) -> Column:
    """``as_of - max_age`` as a literal of ``ts_col``'s type."""
    return timestamp_literal(as_of - max_age, df.schema[ts_col].dataType)
