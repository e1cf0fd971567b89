"""Numbers of different buyers for any set of months and territories, from small stored summaries.

A summary holds the orders of one month and territory: their number, and a sketch of their
customers (HyperLogLog). Sketches can be merged, and a customer who is in several of them counts
once. So reports read a few kilobytes for each month and territory instead of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.orders import current_orders
from wharf.plans.sales_marts import UNKNOWN_TERRITORY
from wharf.session import scratch_dir
from wharf.sources.snapshot import read_dataset

SKETCH_BITS = 14
"""Logarithm of a sketch's registers. 2**14 of them are off by 0.8 % as a standard error, and by 5 % practically never."""


def summarise_buyers(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """``order_month, territory_id, order_count, customers``: one summary for each month and territory.

    orders has one row for each order. A territory that is null or unknown is -1.
    """
    known = territories.select(F.col("territory_id").alias("known_id")).distinct()
    placed = orders.join(known, F.col("territory_id") == F.col("known_id"), "left")
    cell = F.trunc("order_date", "month").alias("order_month"), F.coalesce("known_id", F.lit(UNKNOWN_TERRITORY)).alias("territory_id")
    return placed.groupBy(*cell).agg(F.count("*").alias("order_count"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def count_buyers(summaries: DataFrame, *group_by: str) -> DataFrame:
    """Orders and different buyers of all given summaries together, for each value of the columns."""
    return summaries.groupBy(*group_by).agg(
        F.sum("order_count").alias("order_count"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("buyers")
    )


def buyers_by_month(spark: SparkSession, snapshot_dir: str, path: str | None = None) -> DataFrame:
    """Orders and buyers per month and territory, per month, per territory and over all; null stands for all.

    The summaries are written to ``path``, and every number comes from them alone.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers").select("order_id", "revision", "extract_id", "order_date", "customer_id", "territory_id")
    path = path or scratch_dir(spark, "buyer-summaries")
    summarise_buyers(current_orders(headers), read_dataset(spark, snapshot_dir, "territories")).write.parquet(path)
    summaries = spark.read.parquet(path)
    levels = [count_buyers(summaries, *columns) for columns in (["order_month", "territory_id"], ["order_month"], ["territory_id"])]
    everything = count_buyers(summaries).where("order_count is not null")
    out = levels[0]
    for level in [*levels[1:], everything]:
        out = out.unionByName(level, allowMissingColumns=True)
    return out.select("order_month", "territory_id", "order_count", "buyers")


BUYERS_SQL = """
WITH cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1),
facts AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, customer_id,
         CASE WHEN territory_id IN (SELECT territory_id FROM territories) THEN territory_id ELSE -1 END AS territory_id FROM cur)
SELECT order_month, territory_id, COUNT(*) AS order_count, COUNT(DISTINCT customer_id) AS buyers
FROM facts GROUP BY CUBE (order_month, territory_id)
"""
"""The exact numbers, which the estimated buyers come close to."""
