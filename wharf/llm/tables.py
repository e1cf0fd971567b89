"""Intermediate results written to the shared work folder, so that no lost executor costs them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.session import scratch_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, computed once, written as Parquet and read from there."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(rows: DataFrame, group: str, keys: Sequence[str]) -> DataFrame:
    """Rows with their place (from 0) in their group, the group's size, and a number of their own (at).

    The rows are sorted over all tasks, nulls first, so a group of any size is spread. What one
    task holds of a group becomes one row of `spans`, from which the places before it are added up.
    """
    ordered = rows.repartitionByRange(group, *keys).sortWithinPartitions(group, *keys).withColumn("at", F.monotonically_increasing_id())
    ordered = written(ordered.withColumn("part", F.expr("shiftright(at, 33)")), "ordered")
    spans = ordered.groupBy("part", group).agg(F.min("at").alias("lowest"), F.count("*").alias("here"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = written(
        spans.select(
            F.col("part").alias("of_part"), F.col(group).alias("of_group"), "lowest",
            F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"), F.sum("here").over(Window.partitionBy(group)).alias("size"),
        ),
        "spans",
    )
    same = (F.col("part") == F.col("of_part")) & F.col(group).eqNullSafe(F.col("of_group"))
    places = (F.col("at") - F.col("lowest") + F.col("before")).alias("place")
    return ordered.join(spans, same).select(*rows.columns, places, "size", "at")
