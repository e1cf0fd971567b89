"""Territory rollup against a brute-force Python version on small rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from wharf.plans.sales_reports import territory_rollup

CURRENT = [
    (1, datetime(2024, 1, 3), Decimal("10.0000"), Decimal("11.5000")),
    (1, datetime(2024, 1, 20), Decimal("5.5000"), Decimal("6.0000")),
    (2, datetime(2024, 2, 1), Decimal("1.0000"), Decimal("1.1000")),
    (3, datetime(2024, 1, 31), Decimal("0.0000"), Decimal("0.0000")),
    (None, datetime(2024, 1, 5), Decimal("7.0000"), Decimal("8.0000")),
    (99, datetime(2024, 3, 1), Decimal("2.0000"), Decimal("2.2000")),
]
TERRITORIES = [(1, "North America"), (2, "North America"), (3, "Europe"), (4, "Pacific")]


def brute():
    group_of = dict(TERRITORIES)
    out = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for t, d, sub, tot in CURRENT:
        g, m = group_of.get(t), date(d.year, d.month, 1)
        for key in (("month", g, t, m), ("territory", g, t, None), ("group", g, None, None), ("total", None, None, None)):
            acc = out[key]
            acc[0] += 1
            acc[1] += sub
            acc[2] += tot
    return {k: tuple(v) for k, v in out.items()}


def test_rollup_matches_brute_force(spark):
    current = spark.createDataFrame(
        CURRENT, "territory_id int, order_date timestamp_ntz, subtotal decimal(19,4), total_due decimal(19,4)"
    )
    territories = spark.createDataFrame(TERRITORIES + [(3, "Europe")], "territory_id int, group_name string")
    got = {
        (r["level"], r["group_name"], r["territory_id"], r["month"]): (r["order_count"], r["subtotal"], r["total_due"])
        for r in territory_rollup(current, territories).collect()
    }
    assert got == brute()
