"""Sales totals by month, territory and channel that new extracts bring up to date.

Beside the totals, the current revision of every order is stored. A new extract is compared with
it: an order whose revision is replaced takes its old amounts out of their total and puts the new
ones into theirs. So a refresh costs in proportion to the extract, not to all orders. Both
tables change in one repeatable step, which keeps a stopped refresh from counting twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.columns import timestamp_literal
from wharf.operators.current_state import BUCKET, bucket_of, in_buckets
from wharf.operators.partitions import finish_step, read_partitions, replace_partitions
from wharf.plans.orders import ORDERS_PER_BUCKET
from wharf.plans.sales_marts import UNKNOWN_TERRITORY
from wharf.session import scratch_dir, stored
from wharf.sources.snapshot import read_dataset

CELL = ("order_month", "territory_id", "online_order")
MONEY = ("subtotal", "total_due")

FIRST_REFRESH = datetime(2024, 7, 1)
"""Extracts from this time on refresh the totals; earlier ones build them."""


def _sums(rows: DataFrame) -> DataFrame:
    money = [F.sum(c).cast("decimal(38,4)").alias(c) for c in MONEY]
    return rows.groupBy(*CELL).agg(F.sum("order_count").cast("bigint").alias("order_count"), *money)


def refresh_totals(spark: SparkSession, cube_dir: str, headers: DataFrame) -> None:
    """Bring the totals up to date with further rows of order headers.

    An order counts by its highest revision, and of equal ones by that of the lowest extract,
    whatever order the rows arrive in. Rows that were already counted change nothing.
    """
    values = F.struct(F.trunc("order_date", "month").alias("order_month"), "territory_id", "online_order", *MONEY)
    rank = F.struct("revision", (-F.coalesce(F.col("extract_id"), F.lit(2**63 - 1))).alias("earlier"), values.alias("cell"))
    fresh = headers.select("order_id", rank.alias("now"))
    orders = fresh.withColumn("before", F.lit(None).cast(fresh.schema["now"].dataType))
    known = finish_step(spark, cube_dir) is not None
    if known:
        old = in_buckets(read_partitions(spark, cube_dir, "orders"), fresh, "order_id", ORDERS_PER_BUCKET)
        orders = orders.unionByName(old.select("order_id", "now", F.col("now").alias("before")))
    orders = stored(orders.groupBy("order_id").agg(F.max("now").alias("now"), F.max("before").alias("before")), "refreshed-orders")
    if orders.isEmpty():
        return

    def counted(side: str, sign: int) -> DataFrame:
        cells = orders.where(f"{side} is not null and not (now <=> before)").select(f"{side}.cell.*")
        return cells.select(*CELL, F.lit(sign).alias("order_count"), *[(F.col(c) * sign).cast("decimal(38,4)").alias(c) for c in MONEY])

    changes = stored(_sums(counted("now", 1).union(counted("before", -1))), "total-changes")
    totals = changes
    if known:
        months = [r[0] for r in changes.select("order_month").distinct().collect()]
        touched = F.col("order_month").isin([m for m in months if m is not None])
        old = read_partitions(spark, cube_dir, "totals")
        totals = _sums(old.where(touched | F.col("order_month").isNull() if None in months else touched).select(changes.columns).union(changes))
    # Cells that lost all their orders stay with a count of 0, so that their month is replaced.
    state = orders.select("order_id", "now").withColumn(BUCKET, bucket_of("order_id", ORDERS_PER_BUCKET))
    replace_partitions(spark, cube_dir, {"orders": (state, BUCKET), "totals": (totals, "order_month")})


def read_cube(spark: SparkSession, cube_dir: str, territories: DataFrame) -> DataFrame:
    """Totals at all eight levels of month, territory and channel; null stands for all values.

    Orders whose territory is null or not in ``territories`` count for territory -1.
    """
    finish_step(spark, cube_dir)
    known = territories.select(F.col("territory_id").alias("known_id")).distinct()
    cells = read_partitions(spark, cube_dir, "totals").where("order_count > 0").join(known, F.col("territory_id") == F.col("known_id"), "left")
    cells = cells.withColumn("territory_id", F.coalesce("known_id", F.lit(UNKNOWN_TERRITORY)))
    sums = [F.sum(c).cast("decimal(38,4)").alias(c) for c in MONEY]
    # The grouping id keeps a value that is null apart from a level over all values.
    levels = cells.cube(*CELL).agg(F.grouping_id().alias("level"), F.sum("order_count").alias("order_count"), *sums)
    return levels.select(*CELL, "order_count", *MONEY)


def refresh_sales_cube(spark: SparkSession, snapshot_dir: str, cube_dir: str | None = None) -> DataFrame:
    """Build the totals from the first extracts, refresh them with those of each later quarter, and read them.

    With the ``cube_dir`` of an earlier run, only rows that it did not have change anything.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers")
    cube_dir = cube_dir or scratch_dir(spark, "sales-cube")
    later = F.col("extracted_at") >= timestamp_literal(FIRST_REFRESH, headers.schema["extracted_at"].dataType)
    refresh_totals(spark, cube_dir, headers.where(~later | F.col("extracted_at").isNull()))
    quarter = F.trunc("extracted_at", "quarter")
    for row in headers.where(later).select(quarter.alias("start")).distinct().orderBy("start").collect():
        refresh_totals(spark, cube_dir, headers.where(later & (quarter == F.lit(row["start"]))))
    return read_cube(spark, cube_dir, read_dataset(spark, snapshot_dir, "territories"))


SALES_CUBE_SQL = """
WITH cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1),
facts AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CASE WHEN territory_id IN (SELECT territory_id FROM territories) THEN territory_id ELSE -1 END AS territory_id,
         online_order, subtotal, total_due FROM cur)
SELECT order_month, territory_id, online_order, COUNT(*) AS order_count,
       CAST(SUM(subtotal) AS DECIMAL(38,4)) AS subtotal, CAST(SUM(total_due) AS DECIMAL(38,4)) AS total_due
FROM facts GROUP BY CUBE (order_month, territory_id, online_order)
"""
"""Totals over the current row of every order at once."""
