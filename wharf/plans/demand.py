"""Expected demand for products, for purchasing and stock planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.orders import current_orders
from wharf.sources.snapshot import read_dataset

FIRST_MONTH = date(2024, 7, 1)
MONTHS = 6

FADING = 0.93
"""How much a month counts, compared with the month after it."""


def forecast_product_demand(spark: SparkSession, snapshot_dir: str, first_month: date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Units of each product expected in each of some months, beside those really ordered.

    The forecast is the product's average month before ``first_month``, in which recent months
    count more. Single products sell too few units for a season of their own, so all months
    get the same forecast. Products without a line before ``first_month`` are left out.
    Returns ``product_id, month, forecast, actual``.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers").select("order_id", "revision", "extract_id", "order_date")
    placed = current_orders(headers).select("order_id", F.trunc("order_date", "month").alias("month"))
    lines = read_dataset(spark, snapshot_dir, "order_lines").select("order_id", "product_id", "quantity")
    sold = lines.join(placed, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))
    start = F.lit(first_month)
    before = F.months_between(start, "month").cast("int")
    # One row for each product; its months are few, and sorted so that their sum never depends on the order of rows.
    history = sold.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct(before.alias("before"), "units"))).alias("sold"))
    past = F.filter("sold", lambda m: m["before"] > 0)
    oldest = placed.where(F.col("month") < start).select(F.max(before)).scalar()
    weights = (1 - F.pow(F.lit(FADING), oldest)) / (1 - FADING)
    level = F.aggregate(past, F.lit(0.0), lambda total, m: total + m["units"] * F.pow(F.lit(FADING), m["before"] - 1)) / weights
    ahead = history.where(F.size(past) > 0).select("product_id", "sold", level.alias("forecast"), F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"))
    actual = F.aggregate(F.filter("sold", lambda m: m["before"] == -F.col("ahead")), F.lit(0).cast("bigint"), lambda total, m: total + m["units"])
    return ahead.select("product_id", F.add_months(start, F.col("ahead")).alias("month"), "forecast", actual.alias("actual"))
