"""Stretches of time in which a host logged nothing, watched in a log stream.

Records of a host that follow each other in less than the shortest silence form a session, and a
silence is what lies between two sessions, or after the last one. Spark keeps the sessions as the
state of the stream: a few for each host, however many records it logs. A late record extends,
joins or adds a session, which shortens, removes or splits a silence that was already reported.
After every micro-batch the table of sessions is written anew, so the report is always there to
read, with silences that still last.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf import paths
from wharf.functions.columns import timestamp_literal
from wharf.operators.partitions import finish_step, read_partitions, replace_partitions
from wharf.session import scratch_dir
from wharf.sources.snapshot import MAX_BATCH, read_dataset_stream
from wharf.streaming.log_ingest import disk_state

ONE_HOUR = timedelta(hours=1)


def watch_sessions(stream: DataFrame, host_col: str, ts_col: str, table_dir: str, checkpoint_dir: str, shortest: timedelta = ONE_HOUR, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the sessions of every host: ``host, first_ts, last_ts``.

    ``shortest`` is the least length of a silence. Records without a time are ignored, and
    repeated ones change nothing. Start it again with the same folders to resume.
    """
    ts = F.col(f"`{ts_col}`")
    # Records exactly that far apart are a silence apart, so a session stays open a microsecond less.
    gap = f"{int(shortest / timedelta(microseconds=1)) - 1} microseconds"
    session = F.session_window(ts, gap)
    sessions = stream.where(ts.isNotNull()).groupBy(F.col(f"`{host_col}`").alias("host"), session).agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))

    def write(batch: DataFrame, _: int) -> None:
        sessions = batch.select("host", "first_ts", "last_ts", F.lit(0).alias("part"))
        replace_partitions(batch.sparkSession, table_dir, {"sessions": (sessions, "part")})

    writer = sessions.writeStream.foreachBatch(write).outputMode("complete").option("checkpointLocation", checkpoint_dir)
    with disk_state(stream.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sessions after the last micro-batch."""
    finish_step(spark, table_dir)
    return read_partitions(spark, table_dir, "sessions").drop("part")


def silences(sessions: DataFrame, shortest: timedelta = ONE_HOUR) -> DataFrame:
    """``host, silent_from, silent_until``: silences between sessions, and those that last until the newest record.

    ``silent_until`` is null while a silence lasts.
    """
    newest = sessions.agg(F.max("last_ts").cast("string")).first()[0]
    if newest is None:
        return sessions.select("host", F.col("last_ts").alias("silent_from"), F.col("first_ts").alias("silent_until"))
    newest = timestamp_literal(datetime.fromisoformat(newest), sessions.schema["last_ts"].dataType)
    after = F.lead("first_ts").over(Window.partitionBy("host").orderBy("first_ts"))
    ends = sessions.select("host", F.col("last_ts").alias("silent_from"), after.alias("silent_until"))
    long = F.coalesce("silent_until", newest) >= F.col("silent_from") + F.make_dt_interval(secs=F.lit(shortest.total_seconds()))
    return ends.where(long)


def silent_hosts(spark: SparkSession, snapshot_dir: str, work_dir: str | None = None, max_batch: int = MAX_BATCH) -> DataFrame:
    """Report every host of the journal that logged nothing for an hour or longer."""
    work_dir = work_dir or scratch_dir(spark, "silent-hosts")
    table_dir = paths.join(work_dir, "sessions")
    stream = read_dataset_stream(spark, snapshot_dir, "journal_entries", max_batch)
    watch_sessions(stream, "host", "ts", table_dir, paths.join(work_dir, "checkpoint")).awaitTermination()
    return silences(read_sessions(spark, table_dir))


SILENT_HOSTS_SQL = """
WITH r AS (SELECT DISTINCT host, ts FROM journal_entries WHERE ts IS NOT NULL),
n AS (SELECT host, ts, lead(ts) OVER (PARTITION BY host ORDER BY ts) AS next FROM r)
SELECT host, ts AS silent_from, next AS silent_until FROM n
WHERE coalesce(next, (SELECT max(ts) FROM r)) >= ts + INTERVAL 1 HOUR
"""
"""Neighbouring records of a host an hour or more apart."""
