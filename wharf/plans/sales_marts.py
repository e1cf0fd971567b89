"""Data marts on the restored sales tables: a star schema, customer scores and joint purchases."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf import paths
from wharf.functions.columns import value_literal
from wharf.plans.load_checks import line_amount
from wharf.plans.orders import current_orders
from wharf.session import scratch_dir
from wharf.sources.snapshot import read_dataset

UNKNOWN_TERRITORY = -1


def build_sales_star(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Write a star schema of order lines below ``root`` and return its fact table.

    ``facts`` has one row per line whose order is known, with the order's current date,
    customer, status and territory (-1 if unknown) and the exact line amount. ``customers``,
    ``products``, ``territories`` and ``dates`` hold every value the facts refer to, each once.
    Lines without an order go to ``rejects``.
    """
    root = root or scratch_dir(spark, "sales-star")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(paths.join(root, name))
        return spark.read.schema(df.schema).parquet(paths.join(root, name))

    lines, territories = (read_dataset(spark, snapshot_dir, t) for t in ("order_lines", "territories"))
    headers = read_dataset(spark, snapshot_dir, "order_headers")
    current = current_orders(headers.select("order_id", "revision", "extract_id", "order_date", "customer_id", "status", "territory_id"))
    known = territories.select(F.col("territory_id").alias("known_id")).distinct()
    current = current.join(known, F.col("territory_id") == F.col("known_id"), "left").select(
        F.col("order_id").alias("of_order"),
        F.to_date("order_date").alias("order_date"),
        "customer_id",
        F.coalesce("known_id", F.lit(UNKNOWN_TERRITORY)).alias("territory_id"),
        "status",
    )
    placed = stored(lines.join(current, F.col("order_id") == F.col("of_order"), "left"), "lines")
    facts = stored(
        placed.where("of_order is not null").select(
            "line_id", "order_id", "order_date", "customer_id", "product_id", "territory_id", "status", "quantity",
            line_amount().cast("decimal(38,8)").alias("amount"),
        ),
        "facts",
    )
    stored(placed.where("of_order is null").select(lines.columns), "rejects")
    stored(facts.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")), "customers")
    stored(facts.select("product_id").distinct(), "products")
    unknown = spark.createDataFrame([(UNKNOWN_TERRITORY, "Unknown")], "territory_id int, name string")
    stored(territories.dropDuplicates(["territory_id"]).unionByName(unknown, allowMissingColumns=True), "territories")
    days = facts.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).where("a is not null")
    days = days.select(F.explode(F.sequence("a", "b")).alias("order_date"))
    stored(days.select("order_date", F.year("order_date").alias("year"), F.month("order_date").alias("month"), F.dayofweek("order_date").alias("day_of_week")), "dates")
    return facts


SALES_FACTS_SQL = """
WITH cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1)
SELECT l.line_id, l.order_id, CAST(c.order_date AS DATE) AS order_date, c.customer_id, l.product_id,
       CASE WHEN c.territory_id IN (SELECT territory_id FROM territories) THEN c.territory_id ELSE -1 END AS territory_id,
       c.status, l.quantity,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * CAST(1 - unit_discount AS DECIMAL(5,4)) AS DECIMAL(38,8)) AS amount
FROM order_lines l JOIN cur c USING (order_id)
"""
"""Every line of a known order with the order's current values."""


def values_at(df: DataFrame, column: str, places: list[int]) -> list:
    """The exact values at some places (from 1) of a column in ascending order.

    Approximate percentiles bracket each place. The values below a bracket are only counted,
    and those inside it, a small share of all, are counted by value.
    """
    count, slack = df.count(), 0.001
    shares = [min(1.0, max(0.0, p / count + d)) for p in places for d in (-slack, slack)]
    ends = df.agg(F.percentile_approx(column, shares, 10_000)).first()[0]
    value, found = F.col(column), []
    for place, low, high in zip(places, ends[::2], ends[1::2]):
        low, high = (value_literal(v, df.schema[column].dataType) for v in (low, high))
        below = df.where(value < low).count()
        for r in df.where(value.between(low, high)).groupBy(column).count().orderBy(column).toLocalIterator():
            below += r["count"]
            if below >= place:
                found.append(r[column])
                break
    return found


def customer_rfm(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score customers from 1 to 5 by how recently, how often and for how much they ordered.

    A score counts the fifths of customers that stay strictly below the customer, so equal
    values score alike. Each order counts once, as it now stands.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers").select("order_id", "revision", "extract_id", "customer_id", "order_date", "total_due")
    customers = current_orders(headers).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("*").alias("order_count"), F.sum("total_due").cast("decimal(38,4)").alias("total_spent")
    )
    path = scratch_dir(spark, "customers")
    customers.write.parquet(path)
    customers = spark.read.schema(customers.schema).parquet(path)
    count = customers.count()
    scores = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "total_spent"}
    if count:
        places = [math.ceil(count * fifth / 5) for fifth in range(1, 5)]
        limits = {score: values_at(customers, column, places) for score, column in scores.items()}
    else:
        limits = {score: [] for score in scores}
    return customers.select(
        "*", *[sum([(F.col(c) > value_literal(v, customers.schema[c].dataType)).cast("int") for v in limits[score]], F.lit(1)).alias(score) for score, c in scores.items()]
    )


CUSTOMER_RFM_SQL = """
WITH cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1),
c AS (SELECT customer_id, max(order_date) AS last_order_date, COUNT(*) AS order_count,
             CAST(SUM(total_due) AS DECIMAL(38,4)) AS total_spent FROM cur GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // COUNT(*) OVER () AS INT) AS monetary_score
FROM c
"""
"""Scores from the number of customers with a strictly lower value."""


def customer_cohorts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Customers by the month of their first order: how many ordered again in each later month, and for how much.

    Orders are added up per customer and month first, so a customer with very many orders is a
    few rows before their first month is looked for.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers").select("order_id", "revision", "extract_id", "customer_id", "order_date", "total_due")
    monthly = current_orders(headers).groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("total_due").alias("total_due"))
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = joined.groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"), F.sum("total_due").cast("decimal(38,4)").alias("total_due"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.select("cohort_month", later.alias("months_after"), size.alias("cohort_size"), "active_customers", "total_due")


CUSTOMER_COHORTS_SQL = """
WITH cur AS (
  SELECT customer_id, total_due, CAST(date_trunc('month', order_date) AS DATE) AS month FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cur),
s AS (SELECT cohort_month, COUNT(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_after, cohort_size,
       COUNT(DISTINCT customer_id) AS active_customers, CAST(SUM(total_due) AS DECIMAL(38,4)) AS total_due
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
"""Different customers per cohort and month."""


def products_bought_together(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Pairs of products that share an order, with their lift: how much more often than by chance.

    Lines without a quantity do not count. The pairs of an order are made from its set of
    products, inside the task that holds the order, and added up there first.
    """
    bought = read_dataset(spark, snapshot_dir, "order_lines").where("quantity > 0").select("order_id", "product_id").distinct()
    orders = bought.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    number = orders.select(F.count("*")).scalar()
    first = orders.select(F.posexplode("products").alias("at", "product_a"), "products")
    pairs = first.select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
    single = bought.groupBy("product_id").count()
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        counted = counted.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("count").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * number / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
s AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, c.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN s a ON a.product_id = product_a JOIN s c ON c.product_id = product_b
"""
"""Joint and single orders of every pair of products."""
