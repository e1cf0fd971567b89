"""Order header jobs: the current state of every order from revisioned extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf import paths
from wharf.functions.columns import timestamp_literal
from wharf.operators.as_of import as_of_join
from wharf.operators.current_state import init_current_table, latest_version, merge_batches, superseded_on_arrival
from wharf.operators.layout import write_clustered
from wharf.operators.running_totals import running_totals
from wharf.session import scratch_dir
from wharf.sources.snapshot import list_datasets, read_dataset

EXTRACT_COLUMNS = ("extract_id", "extracted_at")
"""Columns that only say which extract carried a revision; they differ between copies."""


def current_orders(df: DataFrame) -> DataFrame:
    """One row per order: its highest revision, without the extract columns.

    Should two extracts carry the same revision with different values, the earlier
    extract wins, as it does when extracts are merged one after another.
    """
    return latest_version(df, "order_id", "revision", drop=EXTRACT_COLUMNS, first_by="extract_id")


def current_order_headers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return current_orders(read_dataset(spark, snapshot_dir, "order_headers"))


CURRENT_ORDER_HEADERS_SQL = """
SELECT * EXCLUDE (extract_id, extracted_at)
FROM order_headers
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1
"""
"""Each order's highest revision, without the extract columns."""


def late_extract_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per extract: its rows and those that arrived after a newer revision of their order.

    ``extract_id, extracted_at, row_count, late_rows``. A row is late when an
    earlier extract already carried a higher revision of the same order; such rows
    never change the current state, and their share shows how far the source's
    extracts lag behind its changes.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers")
    late = superseded_on_arrival(headers, "order_id", "revision", "extract_id")
    return headers.select("extract_id", "extracted_at", late.alias("late")).groupBy("extract_id").agg(
        F.max("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("late"), True)).alias("late_rows"),
    )


LATE_EXTRACTS_SQL = """
WITH marked AS (
  SELECT extract_id, extracted_at, revision,
         max(revision) OVER (PARTITION BY order_id ORDER BY extract_id
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM order_headers)
SELECT extract_id, max(extracted_at) AS extracted_at, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE seen > revision) AS late_rows
FROM marked
GROUP BY extract_id
"""
"""Rows per extract, and those an earlier extract had already superseded."""


FIRST_MERGED = datetime(2024, 7, 1)
"""Extracts from this time on are merged one after the other."""
ORDERS_PER_BUCKET = 100_000
"""Order ids of one bucket of the current-state table, the unit that a merge rewrites."""


def merge_later_extracts(spark: SparkSession, snapshot_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep the current state of every order in a table: the first extracts at once, later ones by merging.

    Extracts are merged in ascending order, up to 50 in one commit, which gives the same table
    as one by one. With the same ``table_dir``, a run that was stopped goes on where it was.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers")
    later = F.col("extracted_at") >= timestamp_literal(FIRST_MERGED, headers.schema["extracted_at"].dataType)
    table_dir = table_dir or scratch_dir(spark, "orders-current")
    init_current_table(
        spark, table_dir, headers.where(~later), "order_id", "revision", EXTRACT_COLUMNS, "extract_id", bucket_width=ORDERS_PER_BUCKET
    )
    return merge_batches(
        spark, table_dir, headers.where(later), "order_id", "revision", "extract_id", drop=EXTRACT_COLUMNS, batches_per_commit=50
    )


MERGED_ORDERS_SQL = """
SELECT * EXCLUDE (extract_id, extracted_at)
FROM order_headers
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, extract_id) = 1
"""
"""The highest revision of every order, from the earliest extract that has it."""


def revisions_in_force(headers: DataFrame) -> DataFrame:
    """Every revision that was ever in force, with ``valid_from`` (its change) and ``valid_to``.

    A revision holds until a higher revision of its order is changed; one that a higher
    revision had already replaced was never in force and is left out. Repeated deliveries
    count once, the earliest extract first.
    """
    headers = headers.repartition("order_id")
    first = F.row_number().over(Window.partitionBy("order_id", "revision").orderBy("extract_id"))
    higher = Window.partitionBy("order_id").orderBy(F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    revisions = headers.withColumn("_first", first).where("_first = 1").withColumn("valid_to", F.min("modified_at").over(higher))
    kept = [c for c in headers.columns if c not in (*EXTRACT_COLUMNS, "modified_at")]
    return revisions.where("valid_to is null or valid_to > modified_at").select(*kept, F.col("modified_at").alias("valid_from"), "valid_to")


def order_history(spark: SparkSession, snapshot_dir: str, path: str | None = None) -> DataFrame:
    """Every order as it stood at any time, one row per revision with the time it was in force.

    The history is written to ``path`` and read from there.
    """
    history = revisions_in_force(read_dataset(spark, snapshot_dir, "order_headers"))
    path = path or scratch_dir(spark, "order-history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


ORDER_HISTORY_SQL = """
WITH revisions AS (
  SELECT * EXCLUDE (extract_id, extracted_at) FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id, revision ORDER BY extract_id) = 1)
SELECT r.* EXCLUDE (modified_at), r.modified_at AS valid_from,
       (SELECT min(h.modified_at) FROM revisions h WHERE h.order_id = r.order_id AND h.revision > r.revision) AS valid_to
FROM revisions r
WHERE valid_to IS NULL OR valid_to > valid_from
"""
"""Each revision with the earliest change of a higher one."""


OPEN_STATUSES = (1, 2, 3)
"""In process, approved and backordered."""


def order_lines_as_of(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each order line with the state its order had when the line last changed.

    Reports that join lines to today's orders mix old lines with newer customers, territories
    and statuses. Here, the four values of the order are null if it had no revision yet.
    """
    lines = read_dataset(spark, snapshot_dir, "order_lines").select("line_id", "order_id", "product_id", "quantity", F.col("modified_at").alias("changed_at"))
    headers = read_dataset(spark, snapshot_dir, "order_headers")
    states = headers.select("order_id", "revision", "status", "customer_id", "territory_id", "modified_at", "extract_id")
    joined = as_of_join(lines, "changed_at", states, "modified_at", "order_id", "revision", first_by="extract_id")
    return joined.select(*lines.columns, *[F.col(f"state.{c}") for c in ("revision", "status", "customer_id", "territory_id")])


ORDER_LINES_AS_OF_SQL = """
WITH revisions AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id, revision ORDER BY extract_id) = 1),
lines AS (SELECT *, row_number() OVER () AS n FROM order_lines),
matched AS (
  SELECT l.n, max(r.revision) AS revision FROM lines l
  JOIN revisions r ON r.order_id = l.order_id AND r.modified_at <= l.modified_at GROUP BY l.n)
SELECT l.line_id, l.order_id, l.product_id, l.quantity, l.modified_at AS changed_at,
       r.revision, r.status, r.customer_id, r.territory_id
FROM lines l LEFT JOIN matched m ON m.n = l.n LEFT JOIN revisions r ON r.order_id = l.order_id AND r.revision = m.revision
"""
"""Each line with the highest revision changed by then."""


def open_orders_over_time(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """How many orders were open, and for how much money, from each time on at which that changed.

    Every stretch in which an order was open adds one order at its beginning and takes it away
    at its end. Changes of one time are added up first, and those that cancel out are left out.
    """
    headers = read_dataset(spark, snapshot_dir, "order_headers").select("order_id", "revision", "extract_id", "status", "total_due", "modified_at")
    opened = revisions_in_force(headers).where(F.col("status").isin(*OPEN_STATUSES))
    value = F.coalesce("total_due", F.lit(0)).cast("decimal(38,4)")
    changes = opened.select(F.inline(F.array(
        F.struct(F.col("valid_from").alias("changed_at"), F.lit(1).cast("bigint").alias("open_orders"), value.alias("open_value")),
        F.struct(F.col("valid_to").alias("changed_at"), F.lit(-1).cast("bigint").alias("open_orders"), (-value).alias("open_value")),
    ))).where("changed_at is not null")
    totals = changes.groupBy("changed_at").agg(F.sum("open_orders").alias("open_orders"), F.sum("open_value").cast("decimal(38,4)").alias("open_value"))
    running = running_totals(totals.where("open_orders <> 0 or open_value <> 0"), "changed_at", ["open_orders", "open_value"])
    return running.select("changed_at", "open_orders", F.col("open_value").cast("decimal(38,4)").alias("open_value"))


OPEN_ORDERS_SQL = """
WITH revisions AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id, revision ORDER BY extract_id) = 1),
times AS (SELECT order_id, revision, status, total_due, modified_at AS a,
                 min(modified_at) OVER (PARTITION BY order_id ORDER BY revision DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
          FROM revisions),
opened AS (SELECT * FROM times WHERE status IN (1, 2, 3) AND (b IS NULL OR b > a)),
changes AS (SELECT a AS t, 1 AS n, coalesce(total_due, 0) AS v FROM opened
            UNION ALL SELECT b, -1, -coalesce(total_due, 0) FROM opened WHERE b IS NOT NULL),
sums AS (SELECT t, sum(n) AS n, sum(v) AS v FROM changes GROUP BY t HAVING sum(n) <> 0 OR sum(v) <> 0)
SELECT t AS changed_at, CAST(sum(n) OVER (ORDER BY t) AS BIGINT) AS open_orders, CAST(sum(v) OVER (ORDER BY t) AS DECIMAL(38,4)) AS open_value
FROM sums
"""
"""Running sums of orders that open and close."""


def clustered_orders(spark: SparkSession, snapshot_dir: str, path: str | None = None) -> DataFrame:
    """A copy of all order headers in which a filter on the customer or the order date skips most files."""
    headers = read_dataset(spark, snapshot_dir, "order_headers")
    size = paths.usage(spark, list_datasets(spark, snapshot_dir)["order_headers"])[1]
    path = path or scratch_dir(spark, "orders-clustered")
    return write_clustered(headers, path, "customer_id", "order_date", "order_id", source_bytes=size)


CLUSTERED_ORDERS_SQL = "SELECT * FROM order_headers"
"""Every order header row."""
