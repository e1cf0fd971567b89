"""Masked restores: nobody recognisable, joins and totals as before, and a secret that stays one."""

from __future__ import annotations

from pyspark.sql import functions as F

from wharf.functions.masking import masked_number
from wharf.plans.masked_restore import MASKED_NUMBERS, MASKED_TEXTS, mask_orders, restore_masked

SECRET = "made up for this test"
MASKED = (*MASKED_NUMBERS, *MASKED_TEXTS)


def test_restored_tables_differ_only_in_masked_columns(spark, data_root, workdir):
    path = f"{data_root}/sf0.001"
    got = restore_masked(spark, path, SECRET, root=workdir)
    source = spark.read.parquet(f"{path}/order_headers.parquet")
    assert got.schema.simpleString() == source.schema.simpleString()
    same = [c for c in source.columns if c not in (*MASKED, "comment")]
    assert got.select(same).exceptAll(source.select(same)).isEmpty() and got.count() == source.count()
    assert got.where("comment is not null").isEmpty()
    lines = spark.read.parquet(f"{path}/order_lines.parquet").drop("tracking_number")
    restored = spark.table("lab.order_lines")
    assert restored.where("tracking_number is not null").isEmpty()
    assert restored.drop("tracking_number").exceptAll(lines).isEmpty() and restored.count() == lines.count()
    assert spark.table("lab.territories").exceptAll(spark.read.parquet(f"{path}/territories.parquet")).isEmpty()


def test_pseudonyms_stand_for_one_value_each(spark, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.001/order_headers.parquet")
    extra = source.limit(2).withColumn("account_number", F.lit("aw ")).union(source.limit(2).withColumn("account_number", F.lit("AW")))
    source = source.union(extra).withColumns({f"real_{c}": F.col(c) for c in MASKED}).cache()
    masked = mask_orders(source, SECRET)
    again, other = mask_orders(source.limit(50), SECRET), mask_orders(source, SECRET + ".")
    for c in MASKED:
        pairs = masked.select(f"real_{c}", c).distinct().collect()
        assert len(pairs) == len({r[0] for r in pairs}) == len({r[1] for r in pairs})
        assert all((r[0] is None) == (r[1] is None) for r in pairs) and not any(r[0] is not None and r[0] == r[1] for r in pairs)
        assert {tuple(r) for r in again.select(f"real_{c}", c).collect()} <= {tuple(r) for r in pairs}
        assert not {r[1] for r in pairs if r[1] is not None} & {r[0] for r in other.select(c).distinct().collect()}


def test_numbers_of_any_size_stay_different(spark):
    edges = [0, 1, -1, 2**32 - 1, 2**32, -(2**32), 2**63 - 1, -(2**63)]
    numbers = spark.range(20_000).union(spark.createDataFrame([(n,) for n in edges], "id bigint")).distinct()
    masked = numbers.select(masked_number(F.col("id"), F.lit("key")).alias("id"))
    assert masked.where("id is null").isEmpty() and masked.distinct().count() == numbers.count()


def test_plans_do_not_show_the_key(spark, data_root):
    import hashlib

    masked = mask_orders(spark.read.parquet(f"{data_root}/sf0.001/order_headers.parquet"), SECRET)
    masked.collect()
    shown = masked._jdf.queryExecution().toString()
    assert "sha2" in shown and SECRET not in shown and hashlib.sha256(SECRET.encode()).hexdigest() not in shown
