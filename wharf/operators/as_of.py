"""As-of joins: rows with the state that something had at the rows' time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, at: str, states: DataFrame, since: str, key: str, version: str, first_by: str | None = None, name: str = "state") -> DataFrame:
    """Each row with the state of its key in force at its time, as a struct column.

    A key stands at its highest ``version`` whose ``since`` is not later than the row's ``at``.
    The struct has the other columns of ``states``, the version included, and is null if the key
    had no state yet, or the row has no key or time. If a version occurs repeatedly, the one with
    the smallest ``first_by`` holds.

    Both histories are merged by key and time in one shuffle, and the highest version so far is
    carried forward. So the cost does not depend on how many states a key has, and no pairs of
    rows and states are made. Rows without a key are spread over all tasks.
    """
    kept = [c for c in states.columns if c not in (key, since, first_by)]
    state = F.struct(F.col(version).alias("_version"), F.struct(*kept).alias("_values"))
    told = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_time"), state.alias("_state"),
        (F.col(first_by) if first_by else F.lit(0)).cast("long").alias("_first"),
    )
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_time"), F.struct("*").alias("_row"))
    both = told.unionByName(asked, allowMissingColumns=True).withColumn("_apart", F.when(F.col("_key").isNull(), F.xxhash64("_time", "_row")))
    both = both.repartition("_key", "_apart")
    if first_by:
        again = Window.partitionBy("_key", "_apart", "_state._version").orderBy(F.col("_first").asc_nulls_last())
        both = both.withColumn("_nth", F.row_number().over(again)).where("_row is not null or _nth = 1")
    so_far = Window.partitionBy("_key", "_apart").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = both.withColumn("_held", F.max("_state").over(so_far)).where("_row is not null")
    return held.select("_row.*", F.when(F.col("_time").isNotNull(), F.col("_held._values")).alias(name))
