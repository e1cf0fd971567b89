"""As-of joins, running totals and refreshed totals against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal as D
from itertools import accumulate

import pytest

from tests.multiset import duckdb_rows, rows_of
from wharf.operators.as_of import as_of_join
from wharf.operators.running_totals import running_totals
from wharf.plans.sales_cube import SALES_CUBE_SQL, read_cube, refresh_totals

START = datetime(2024, 1, 1)


def test_as_of_join_finds_the_state_of_each_time(spark):
    rnd = random.Random(3)
    states = [(rnd.choice([0, 1, 2, 3, None]), rnd.randint(1, 6), START + timedelta(hours=rnd.randint(0, 40)), rnd.randint(1, 9), f"v{i}") for i in range(120)]
    rows = [(i, rnd.choice([0, 0, 0, 1, 2, 5, None]), None if i % 29 == 0 else START + timedelta(hours=rnd.randint(-5, 45))) for i in range(300)]
    first = {}
    for k, version, since, batch, value in states:
        if k is not None and (batch, since, value) < first.get((k, version), (99,)):
            first[k, version] = (batch, since, value)
    # Deliveries of equal rank may differ; only one of them counts, so the test keeps one.
    states = [(k, v, since, batch, value) for (k, v), (batch, since, value) in first.items()] + [(k, v, START, 50, "late copy") for k, v in first]
    states.append((None, 1, START, 1, "no key"))
    want = {}
    for i, k, at in rows:
        known = [(v, value) for (key, v), (_, since, value) in first.items() if key == k and at is not None and since <= at]
        want[i] = max(known, default=None)
    got = as_of_join(
        spark.createDataFrame(rows, "id int, k int, at timestamp_ntz"), "at",
        spark.createDataFrame(states, "k int, version int, since timestamp_ntz, batch int, value string"), "since", "k", "version", first_by="batch",
    )
    assert {r.id: r.state and tuple(r.state) for r in got.collect()} == want


def test_running_totals_over_many_ranges(spark):
    values = [(i * 37 % 1000, i % 7 - 3) for i in range(1000)]
    got = running_totals(spark.createDataFrame(values, "at int, n bigint").repartition(9), "at", ["n"])
    ordered = sorted(values)
    assert sorted(tuple(r) for r in got.collect()) == list(zip([a for a, _ in ordered], accumulate(n for _, n in ordered)))
    assert running_totals(spark.createDataFrame([], "at int, n bigint"), "at", ["n"]).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_totals_do_not_depend_on_batches_their_order_or_repeats(spark, data_root, workdir, seed):
    path = f"{data_root}/odd"
    headers = spark.read.parquet(f"{path}/order_headers.parquet")
    batches = list(headers.randomSplit([1.0] * 3, seed))
    random.Random(seed).shuffle(batches)
    for batch in [*batches, batches[0]]:
        refresh_totals(spark, workdir, batch)
    got = rows_of(read_cube(spark, workdir, spark.read.parquet(f"{path}/territories.parquet")))
    assert sorted(map(repr, got)) == sorted(map(repr, duckdb_rows(SALES_CUBE_SQL, path)[1]))


def test_orders_that_move_leave_nothing_behind(spark, workdir):
    schema = "order_id bigint, revision int, extract_id bigint, order_date timestamp_ntz, territory_id int, online_order boolean, subtotal decimal(19,4), total_due decimal(19,4)"
    territories = spark.createDataFrame([(1,), (2,)], "territory_id int")

    def refresh(*rows):
        refresh_totals(spark, workdir, spark.createDataFrame(rows, schema))
        return {tuple(r)[:4] for r in read_cube(spark, workdir, territories).collect()}

    jan, feb = datetime(2024, 1, 5), datetime(2024, 2, 5)
    refresh((1, 1, 1, jan, 1, True, D(5), D(6)), (2, 1, 1, jan, 1, True, D(5), D(6)))
    both = refresh((1, 2, 2, feb, 2, False, D(7), D(8)), (2, 2, 2, feb, 9, False, D(7), D(8)))
    assert {r for r in both if None not in r} == {(feb.date().replace(day=1), 2, False, 1), (feb.date().replace(day=1), -1, False, 1)}
    assert all(r[0] is None or r[0].month == 2 for r in both)
