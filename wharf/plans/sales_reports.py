"""Sales reports over the restored warehouse: order totals rolled up by territory and month.

The report reads the current state of each order (its highest revision), so repeated
extracts and superseded revisions count once. Territories are a small dimension;
the join leaves the choice of a broadcast to adaptive execution, which measures the
dimension's size at run time. The rollup is one aggregation over grouping sets with
a partial aggregate in every task, so a territory holding most orders is reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.orders import current_orders
from wharf.sources.snapshot import read_dataset

LEVELS = {0: "month", 1: "territory", 3: "group", 7: "total"}
"""Rollup level by grouping id over (group_name, territory_id, month)."""


def territory_rollup(current: DataFrame, territories: DataFrame) -> DataFrame:
    """Orders and money per territory group, territory and month, with subtotals.

    ``level`` says which columns a row is grouped by: ``month`` (group, territory and
    month), ``territory``, ``group`` or ``total``. Orders whose territory is null or
    unknown to the territory table keep their ``territory_id`` with a null
    ``group_name``; ``level`` keeps them apart from subtotal rows.
    """
    dims = territories.select("territory_id", "group_name").dropDuplicates(["territory_id"])
    facts = current.select(
        "territory_id",
        F.trunc("order_date", "month").alias("month"),
        "subtotal",
        "total_due",
    ).join(dims, "territory_id", "left")
    rolled = facts.rollup("group_name", "territory_id", "month").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("subtotal").alias("subtotal"),
        F.sum("total_due").alias("total_due"),
    )
    level = F.create_map(*[x for k, v in LEVELS.items() for x in (F.lit(k), F.lit(v))])[F.col("_level")]
    return rolled.select(
        level.alias("level"), "group_name", "territory_id", "month", "order_count", "subtotal", "total_due"
    )


def territory_sales_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The rollup over the current state of every order.

    Only the columns the rollup needs go into the current-state step, so the scan of
    the order headers reads six of their columns rather than all of them.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers").select(
        "order_id", "revision", "extract_id", "territory_id", "order_date", "subtotal", "total_due"
    )
    current = current_orders(headers)
    return territory_rollup(current, read_dataset(spark, snapshot_dir, "territories"))


TERRITORY_ROLLUP_SQL = """
WITH cur AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1),
dims AS (SELECT territory_id, any_value(group_name) AS group_name FROM territories GROUP BY territory_id),
facts AS (
  SELECT d.group_name, c.territory_id, CAST(date_trunc('month', c.order_date) AS DATE) AS month,
         c.subtotal, c.total_due
  FROM cur c LEFT JOIN dims d ON c.territory_id = d.territory_id)
SELECT CASE grouping(group_name, territory_id, month)
         WHEN 0 THEN 'month' WHEN 1 THEN 'territory' WHEN 3 THEN 'group' ELSE 'total' END AS level,
       group_name, territory_id, month, COUNT(*) AS order_count,
       SUM(subtotal) AS subtotal, SUM(total_due) AS total_due
FROM facts
GROUP BY ROLLUP (group_name, territory_id, month)
"""
"""Current orders rolled up by territory group, territory and month."""
