"""Running totals over a whole table, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.session import stored


def running_totals(df: DataFrame, order_by: str, columns: Sequence[str]) -> DataFrame:
    """The rows with each of the columns replaced by its sum over all rows up to that one.

    ``order_by`` should have no value twice. The rows are spread by ranges of it, each range is
    added up on its own, and the totals of the ranges before it, one row for each range, are
    added afterwards.
    """
    ranges = stored(df.repartitionByRange(order_by).withColumn("_range", F.spark_partition_id()), "running-totals")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
    sums = sums.select(F.col("_range").alias("_of"), *[F.sum(f"_sum_{c}").over(before).alias(f"_before_{c}") for c in columns])
    within = Window.partitionBy("_range").orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = ranges.select("*", *[F.sum(c).over(within).alias(f"_own_{c}") for c in columns])
    joined = own.join(sums, F.col("_range") == F.col("_of"))
    total = {c: F.col(f"_own_{c}") + F.coalesce(F.col(f"_before_{c}"), F.lit(0)) for c in columns}
    return joined.select(*[total[c].alias(c) if c in total else F.col(c) for c in df.columns])
