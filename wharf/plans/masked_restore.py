"""The order tables for a class or a test team, with nobody in them recognisable."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf import catalog, paths
from wharf.functions.masking import masked_number, masked_text
from wharf.session import new_load_id, scratch_dir
from wharf.sources.snapshot import read_dataset

MASKED_NUMBERS = ("customer_id", "salesperson_id")
MASKED_TEXTS = ("account_number", "purchase_order")


def mask_orders(headers: DataFrame, secret: str) -> DataFrame:
    """Order headers with pseudonyms for customers and salespeople, and without comments.

    Within a column, equal values get equal pseudonyms and different values different ones.
    The same secret always gives the same pseudonyms.
    """
    # A query plan ends up in logs. It shows the values of literals, but not those of a subquery.
    spark, key = headers.sparkSession, hashlib.sha256(secret.encode()).hexdigest()
    keys = spark.createDataFrame([(key,)], "key string")

    def key_of(column: str):
        return F.sha2(F.concat(keys.select("key").scalar(), F.lit(column)), 256)

    masks = {c: masked_number(F.col(c), key_of(c)) for c in MASKED_NUMBERS} | {c: masked_text(F.col(c), key_of(c)) for c in MASKED_TEXTS}
    return headers.withColumns(masks | {"comment": F.lit(None).cast("string")})


def restore_masked(spark: SparkSession, snapshot_dir: str, secret: str, root: str | None = None, namespace: str = "lab") -> DataFrame:
    """Restore order headers, order lines and territories with masked people; returns the headers.

    Originals of masked values are never written: the tables are masked on their way from the
    snapshot. Tables of these names are replaced once all three are written.
    """
    folder = paths.join(root or scratch_dir(spark, "masked"), new_load_id())
    lines = read_dataset(spark, snapshot_dir, "order_lines")
    tables = {
        "order_headers": mask_orders(read_dataset(spark, snapshot_dir, "order_headers"), secret),
        "order_lines": lines.withColumn("tracking_number", F.lit(None).cast("string")),
        "territories": read_dataset(spark, snapshot_dir, "territories"),
    }
    for name, rows in tables.items():
        rows.write.parquet(paths.join(folder, name))
    for name in tables:
        table = catalog.normalize_name(name, namespace)
        catalog.ensure_namespace(spark, table)
        if spark.catalog.tableExists(table):
            catalog.drop_external_table(spark, table)
        catalog.create_external_table(spark, table, paths.join(folder, name))
        spark.catalog.refreshTable(table)
    return spark.table(catalog.quote(catalog.normalize_name("order_headers", namespace)))
