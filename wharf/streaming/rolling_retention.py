"""A table that holds only the most recent span of a log stream.

The table is partitioned by event time into slots that are used in turn, like the hours of a
clock: one slot more than the retained span has hours (or days), and one for records without a
time. Each micro-batch is merged by one Spark job. Its records newer than the cutoff (the newest
event time seen so far minus the maximum age) are de-duplicated by key against the slots they
fall in, and only those slots are replaced. What a slot still held from its last turn lies
before the cutoff by then and goes, so the table stays bounded by the retention span. Older
records in slots that are not due yet are filtered when the table is read.

Records that share a key are copies, with the same event time, so they always meet in one slot.
Records without an event time have no known age and are kept. A record's age comes from its event
time, not its arrival, and the cutoff only moves forward, so a copy of a record that was
already cut is cut again. Merging a micro-batch twice changes nothing, so a restart neither
loses nor duplicates records.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf import paths
from wharf.functions.columns import timestamp_literal
from wharf.operators.partitions import finish_step, read_partitions, replace_partitions
from wharf.session import scratch_dir
from wharf.sources.snapshot import MAX_BATCH, read_dataset_stream

SLOT = "_slot"
"""Partition column of the table."""
NO_TIME = -1
"""Slot of the records without an event time."""
SLOT_UNITS = {"hour": timedelta(hours=1), "day": timedelta(days=1)}
"""Spans of event time that one slot may hold."""
SPARE_SLOTS = 3
"""Slots beyond the retained span: its two ends, and an hour that a clock change repeats."""


def _cutoff_filter(df: DataFrame, ts_col: str, cutoff: datetime | None) -> DataFrame:
    if cutoff is None:
        return df
    return df.where(F.col(f"`{ts_col}`").isNull() | (F.col(f"`{ts_col}`") >= timestamp_literal(cutoff, df.schema[ts_col].dataType)))


def _cutoff(newest: str | None, max_age: timedelta) -> datetime | None:
    return None if newest is None else datetime.fromisoformat(newest) - max_age


def read_retained(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The records of the table within its retention span."""
    facts = finish_step(spark, table_dir)
    if facts is None:
        if schema is None:
            raise FileNotFoundError(f"no table under {table_dir}")
        return spark.createDataFrame([], schema)
    cutoff = _cutoff(facts["newest"], timedelta(seconds=facts["max_age_s"]))
    return _cutoff_filter(read_partitions(spark, table_dir, "rows"), facts["ts_col"], cutoff).drop(SLOT)


def _slot(ts_col: str, unit: str, max_age: timedelta) -> F.Column:
    ts = F.col(f"`{ts_col}`")
    number = F.datediff(ts, F.lit("1970-01-01"))
    if unit == "hour":
        number = number * 24 + F.hour(ts)
    return F.coalesce(F.pmod(number, F.lit(math.ceil(max_age / SLOT_UNITS[unit]) + SPARE_SLOTS)), F.lit(NO_TIME))


def merge_recent(batch: DataFrame, key: str, ts_col: str, max_age: timedelta, table_dir: str, unit: str = "hour") -> None:
    """Merge records into the table; those before the cutoff, and keys it already has, change nothing."""
    spark = batch.sparkSession
    facts = finish_step(spark, table_dir)
    seen = [batch.agg(F.max(ts_col).cast("string")).first()[0], facts and facts["newest"]]
    newest = max(filter(None, seen), key=datetime.fromisoformat, default=None)
    cutoff = _cutoff(newest, max_age)
    fresh = _cutoff_filter(batch, ts_col, cutoff).withColumn(SLOT, _slot(ts_col, unit, max_age))
    touched = [r[0] for r in fresh.select(SLOT).distinct().collect()]
    if not touched:
        return
    rows = fresh.dropDuplicates([key])
    if facts is not None:
        base = _cutoff_filter(read_partitions(spark, table_dir, "rows").where(F.col(SLOT).isin(touched)), ts_col, cutoff)
        rows = base.unionByName(rows.join(base.select(key), key, "left_anti"))
    replace_partitions(spark, table_dir, {"rows": (rows, SLOT)}, newest=newest, ts_col=ts_col, max_age_s=max_age.total_seconds())


def maintain_recent(
    stream: DataFrame,
    key: str,
    ts_col: str,
    max_age: timedelta,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    slot_unit: str = "hour",
) -> StreamingQuery:
    """Start keeping ``table_dir`` at the records within ``max_age`` of the newest event time.

    ``slot_unit`` (``hour`` or ``day``) is the span of event time rewritten as
    one piece; pick one much shorter than ``max_age``, and keep both for the life of the table.
    """
    if slot_unit not in SLOT_UNITS:
        raise ValueError(f"slot_unit must be one of {sorted(SLOT_UNITS)}")
    return (
        stream.writeStream.foreachBatch(lambda df, _: merge_recent(df, key, ts_col, max_age, table_dir, slot_unit))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def recent_journal_stream(
    spark: SparkSession,
    snapshot_dir: str,
    work_dir: str | None = None,
    max_age: timedelta = timedelta(days=1),
    max_batch: int = MAX_BATCH,
) -> DataFrame:
    """Keep the last day of the host journal, relative to its newest event, from a stream."""
    work_dir = work_dir or scratch_dir(spark, "journal-recent")
    table_dir = paths.join(work_dir, "table")
    stream = read_dataset_stream(spark, snapshot_dir, "journal_entries", max_batch)
    maintain_recent(stream, "entry_id", "ts", max_age, table_dir, paths.join(work_dir, "checkpoint")).awaitTermination()
    return read_retained(spark, table_dir, stream.schema)


RECENT_JOURNAL_STREAM_SQL = """
SELECT DISTINCT * FROM journal_entries
WHERE ts IS NULL OR ts >= (SELECT MAX(ts) FROM journal_entries) - INTERVAL 24 HOUR
"""
"""Distinct journal records of the day before the newest event, and those without a time."""
