"""Current state of revisioned records, and resumable merging of later extracts.

The current state of a key is its row with the highest version. Rows that share
key and version should agree on every kept column; when they do not, the row of
the earliest batch wins, which is also what merging batches one by one gives (a
later batch never replaces an equal version). It is computed as
``max(struct(version, -batch, columns...))`` per key: one shuffle on the key, before which
every task reduces its own rows to one per key. Rows are sorted by key in each task, as
Spark aggregates structs by sorting.

A current-state table is a Parquet table partitioned by key range (buckets of
``bucket_width`` consecutive keys), and a merge replaces only the buckets its batches
touch. Keys that grow over time (order numbers) make a day's batches touch a few recent
buckets, so a merge costs in proportion to the batch, not to the table. Without
``bucket_width`` the table is one bucket and every merge rewrites it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.operators.partitions import finish_step, read_partitions, replace_partitions

BUCKET = "_bucket"
"""Partition column of a stored table: the key range of a row, null for rows without a key."""
_ROWS = "rows"

_FIRST = 2**63 - 1
"""Rank of rows of an unknown batch: every known one wins a tie."""


def latest_version(
    df: DataFrame,
    key: str,
    version: str,
    drop: Sequence[str] = (),
    first_by: str | None = None,
) -> DataFrame:
    """One row per ``key``: its highest ``version``; ``drop`` columns are left out.

    Among rows of equal version the one with the smallest ``first_by`` wins (a
    null ``first_by`` loses). Without ``first_by``, or with a ``_tie`` column
    already ranking them (greater wins), that column decides.
    """
    keep = [c for c in df.columns if c not in set(drop) and c != "_tie"]
    rest = [c for c in keep if c not in (key, version)]
    if first_by is not None:
        tie = F.coalesce(-F.col(f"`{first_by}`").cast("long"), F.lit(-_FIRST))
    elif "_tie" in df.columns:
        tie = F.col("_tie")
    else:
        tie = F.lit(0)
    best = F.max(
        F.struct(F.col(version).alias("_v"), tie.alias("_t"), *[F.col(f"`{c}`") for c in rest])
    ).alias("_best")
    cols = {key: F.col(key), version: F.col("_best._v")}
    cols.update({c: F.col(f"_best.`{c}`") for c in rest})
    return df.groupBy(key).agg(best).select(*[cols[c].alias(c) for c in keep])


def superseded_on_arrival(df: DataFrame, key: str, version: str, batch_column: str) -> F.Column:
    """True for a row whose key already had a higher version in an earlier batch.

    Such a row arrived late: a newer revision had been delivered before it. The
    window is one key's rows ordered by batch, so it shuffles by key and no group
    grows beyond the revisions of one key. Rows of the same batch never count
    against each other.
    """
    earlier = (
        Window.partitionBy(F.col(f"`{key}`"))
        .orderBy(F.col(f"`{batch_column}`"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = F.max(F.col(f"`{version}`")).over(earlier)
    return F.coalesce(seen > F.col(f"`{version}`"), F.lit(False))


#: Column of a stored row that names the batch it came from.
_BATCH = "_from_batch"


def _rows(stored: DataFrame) -> DataFrame:
    return stored.drop(_BATCH, BUCKET)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table."""
    finish_step(spark, table_dir)
    return _rows(read_partitions(spark, table_dir, _ROWS))


def bucket_of(key: str, width: int | None) -> F.Column:
    """The number of the key range that a row belongs to."""
    return F.lit(0).cast("long") if width is None else F.floor(F.col(f"`{key}`") / F.lit(width)).cast("long")


def in_buckets(stored: DataFrame, touching: DataFrame, key: str, width: int | None) -> DataFrame:
    """Stored rows of those buckets that other rows fall in; no other bucket is read."""
    if width is None:
        return stored
    touched = {r[0] for r in touching.select(bucket_of(key, width)).distinct().collect()}
    chosen = F.col(BUCKET).isin(sorted(b for b in touched if b is not None))
    return stored.where(chosen | F.col(BUCKET).isNull() if None in touched else chosen)


def _stored(rows: DataFrame, drop: Sequence[str], batch_column: str | None) -> DataFrame:
    """Rows as they are stored: without dropped columns, with their batch."""
    batch = F.col(f"`{batch_column}`").cast("long") if batch_column else F.lit(None).cast("long")
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c not in set(drop)], batch.alias(_BATCH))


def _state(stored: DataFrame, key: str, version: str, width: int | None) -> DataFrame:
    """The winning row of every key with its bucket."""
    tie = F.coalesce(-F.col(_BATCH), F.lit(-_FIRST))
    best = latest_version(stored.withColumn("_tie", tie), key, version)
    return best.withColumn(BUCKET, bucket_of(key, width))


def init_current_table(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    key: str,
    version: str,
    drop: Sequence[str] = (),
    first_by: str | None = None,
    bucket_width: int | None = None,
) -> bool:
    """Write the initial current-state table; returns False and does nothing if one exists.

    ``first_by``, the batch column, breaks ties of equal version: the smallest value wins.
    ``bucket_width`` (for a numeric key) sets the key range of one bucket, the
    unit a later merge rewrites; a fixed width makes the number of buckets grow with the
    table.
    """
    if finish_step(spark, table_dir) is not None:
        return False
    state = _state(_stored(rows, drop, first_by), key, version, bucket_width)
    replace_partitions(spark, table_dir, {_ROWS: (state, BUCKET)}, merged_batches=[], bucket_width=bucket_width)
    return True


def merge_batches(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    key: str,
    version: str,
    batch_column: str,
    drop: Sequence[str] = (),
    batches_per_commit: int | None = None,
) -> DataFrame:
    """Upsert batches of ``updates`` into the current-state table at ``table_dir``.

    A batch is the set of rows with one ``batch_column`` value (rows without one are a batch
    of their own); batches are merged in ascending order. A merged row replaces its key's row
    only when its version is higher, or equal and from an earlier batch; new keys are
    inserted; nothing is deleted. The table remembers which batches it holds, so a batch that
    was already merged is skipped (re-running it changes nothing) and a run that stops resumes
    at the first unmerged batch.

    A commit reads and rewrites only the buckets that its batches touch; the
    distinct bucket numbers of the pending rows are the only values collected.
    ``batches_per_commit`` bounds the work of one commit; by default all pending
    batches are merged in one job. Returns the merged table.
    """
    facts = finish_step(spark, table_dir)
    if facts is None:
        raise FileNotFoundError(f"initialise {table_dir} with init_current_table first")
    width, merged = facts["bucket_width"], facts["merged_batches"]
    batch_ids = [r[0] for r in updates.select(batch_column).distinct().orderBy(batch_column).collect()]
    done = set(merged)
    pending = [b for b in batch_ids if b not in done]
    step = batches_per_commit or max(1, len(pending))
    batch = F.col(f"`{batch_column}`")
    for i in range(0, len(pending), step):
        chunk = pending[i : i + step]
        chosen = batch.isin([b for b in chunk if b is not None])
        rows = _stored(updates.where(chosen | batch.isNull() if None in chunk else chosen), drop, batch_column)
        base = in_buckets(read_partitions(spark, table_dir, _ROWS), rows, key, width).select(*rows.columns)
        merged = merged + chunk
        state = _state(base.unionByName(rows), key, version, width)
        replace_partitions(spark, table_dir, {_ROWS: (state, BUCKET)}, merged_batches=merged, bucket_width=width)
    return read_current(spark, table_dir)
