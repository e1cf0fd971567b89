"""Demand forecasts: true sales beside them, better than last year's month, blind to the future."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from wharf.plans.demand import FADING, forecast_product_demand


def months(first, last):
    return [date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_last_year(spark, data_root, size):
    headers, lines = (spark.read.parquet(f"{data_root}/{size}/{t}.parquet").collect() for t in ("order_headers", "order_lines"))
    current = {}
    for r in sorted((r for r in headers if r.order_id is not None), key=lambda r: (r.revision or 0, -(r.extract_id or 0))):
        current[r.order_id] = r.order_date
    sold = defaultdict(int)
    for r in lines:
        if current.get(r.order_id):
            sold[r.product_id, current[r.order_id].date().replace(day=1)] += r.quantity or 0
    start = min(d for d in current.values() if d).date()
    past = months(start, date(2024, 6, 1))
    products = {p for p, m in sold if m < date(2024, 7, 1)}
    got = {(r.product_id, r.month): (r.forecast, r.actual) for r in forecast_product_demand(spark, f"{data_root}/{size}").collect()}
    assert set(got) == {(p, m) for p in products for m in months(date(2024, 7, 1), date(2024, 12, 1))}
    errors = naive = 0
    for (product, month), (forecast, actual) in got.items():
        weights = [FADING ** (len(past) - 1 - i) for i in range(len(past))]
        assert forecast == pytest.approx(sum(w * sold.get((product, m), 0) for w, m in zip(weights, past)) / sum(weights))
        assert actual == sold.get((product, month), 0)
        errors += (forecast - actual) ** 2
        naive += (sold.get((product, month.replace(year=2023)), 0) - actual) ** 2
    assert errors <= 0.8 * naive


def test_later_orders_change_no_forecast(spark, data_root, workdir):
    for table in ("order_headers", "order_lines"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        if table == "order_headers":
            late = rows.groupBy("order_id").agg(F.max("order_date").alias("latest")).where("latest >= '2024-07-01'")
            rows = rows.join(late, "order_id", "left_anti").select(rows.columns)
        rows.write.parquet(f"{workdir}/{table}")
    before = {(r.product_id, r.month): r.forecast for r in forecast_product_demand(spark, workdir).collect()}
    after = {(r.product_id, r.month): r.forecast for r in forecast_product_demand(spark, f"{data_root}/sf0.001").collect()}
    assert before == after
