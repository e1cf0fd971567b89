"""Ingest a log stream into an append-only table, each record once.

Re-delivered copies of a record share its key. Spark's streaming deduplication
keeps every key seen in the state store, partitioned by key over the shuffle
partitions, so a copy is dropped however late it arrives; with the RocksDB state
store provider that state lives on local disk with checkpointed changelogs
rather than in executor memory. The Parquet file sink commits each micro-batch in
its metadata log together with the query checkpoint, so a restart after a stop
(or a lost executor) resumes from the last committed batch without loss or
duplicates, and readers of the table see committed files only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wharf import paths
from wharf.session import scratch_dir
from wharf.sources.snapshot import MAX_BATCH, read_dataset_stream


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Have a stream started inside keep its state in RocksDB, unless the session chose a provider.

    Every key ever seen stays in the de-duplication state, so it must not live in
    executor memory. A stream takes the settings of the moment it starts and keeps them in
    its checkpoint; the session's own setting is put back afterwards.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, MEMORY_STATE_PROVIDER)
    if current != MEMORY_STATE_PROVIDER:
        yield
        return
    spark.conf.set(STATE_PROVIDER_KEY, DISK_STATE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER_KEY, current)


def ingest_unique(
    stream: DataFrame,
    key: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending the first row of every ``key`` to the Parquet table at ``table_dir``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; by default the query
    processes what is available and stops. Start it again with the same
    directories to resume.
    """
    writer = (
        stream.dropDuplicates([key])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    with disk_state(stream.sparkSession):
        return writer.start(table_dir)


def ingest_journal(
    spark: SparkSession,
    snapshot_dir: str,
    work_dir: str | None = None,
    max_batch: int = MAX_BATCH,
) -> DataFrame:
    """Ingest the host journal as a stream, one row per ``entry_id``, and read the table.

    Runs until the input available now is processed; calling it again with the
    same ``work_dir`` resumes from the checkpoint.
    """
    work_dir = work_dir or scratch_dir(spark, "journal-ingest")
    table_dir = paths.join(work_dir, "table")
    stream = read_dataset_stream(spark, snapshot_dir, "journal_entries", max_batch)
    ingest_unique(stream, "entry_id", table_dir, paths.join(work_dir, "checkpoint")).awaitTermination()
    return spark.read.schema(stream.schema).parquet(table_dir)


INGESTED_JOURNAL_SQL = "SELECT DISTINCT * FROM journal_entries"
"""Every journal record once (copies share every column)."""
