"""Host journal jobs: age-based retention, its impact per host, a vacuum to a new table, and message templates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.maintenance import ONE_DAY, retain_since, retention_impact, vacuum_to
from wharf.operators.templates import with_templates
from wharf.session import scratch_dir
from wharf.sources.snapshot import read_dataset

RETENTION_AS_OF = datetime(2024, 6, 8)
RETENTION_MAX_AGE = timedelta(hours=36)
VACUUM_AS_OF = datetime(2024, 6, 14, 12)


def _journal(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_dataset(spark, snapshot_dir, "journal_entries")


def recent_journal(
    spark: SparkSession, snapshot_dir: str, as_of: datetime = RETENTION_AS_OF, max_age: timedelta = RETENTION_MAX_AGE
) -> DataFrame:
    """Journal rows no older than ``max_age`` as of ``as_of``, plus rows of unknown age."""
    return retain_since(_journal(spark, snapshot_dir), "ts", as_of, max_age)


def journal_retention_impact(
    spark: SparkSession, snapshot_dir: str, as_of: datetime = VACUUM_AS_OF, max_age: timedelta = ONE_DAY
) -> DataFrame:
    """Per host, the rows a one-day retention would keep and drop."""
    return retention_impact(_journal(spark, snapshot_dir), "host", "ts", as_of, max_age)


def vacuum_journal(
    spark: SparkSession, snapshot_dir: str, as_of: datetime = VACUUM_AS_OF, destination: str | None = None
) -> DataFrame:
    """Write the last day of the journal as a new log table and read it back."""
    destination = destination or scratch_dir(spark, "journal-vacuum")
    return vacuum_to(_journal(spark, snapshot_dir), "ts", as_of, destination, ONE_DAY)


RECENT_JOURNAL_SQL = (
    "SELECT * FROM journal_entries WHERE ts >= TIMESTAMP '2024-06-06 12:00:00' OR ts IS NULL"
)
"""Journal rows of the 36 hours before 2024-06-08 00:00, later ones, and those without a time."""

RETENTION_IMPACT_SQL = """
SELECT host,
       COUNT(*) FILTER (WHERE ts >= TIMESTAMP '2024-06-13 12:00:00' OR ts IS NULL) AS kept_rows,
       COUNT(*) FILTER (WHERE ts < TIMESTAMP '2024-06-13 12:00:00') AS dropped_rows
FROM journal_entries
GROUP BY host
"""
"""Rows per host that a one-day retention as of 2024-06-14 12:00 keeps and drops."""

VACUUMED_JOURNAL_SQL = (
    "SELECT * FROM journal_entries WHERE ts >= TIMESTAMP '2024-06-13 12:00:00' OR ts IS NULL"
)
"""The last day as of 2024-06-14 12:00, plus rows without a time."""


def journal_message_templates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """What the journal consists of: messages grouped by the text they share; ``template, entry_count, first_ts, last_ts``."""
    entries = read_dataset(spark, snapshot_dir, "journal_entries").select("entry_id", "ts", "message").dropDuplicates(["entry_id"])
    return with_templates(entries, "message").groupBy("template").agg(
        F.count("*").alias("entry_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


MESSAGE_TEMPLATES_SQL = r"""
WITH e AS (SELECT entry_id, any_value(ts) AS ts, any_value(message) AS message FROM journal_entries GROUP BY entry_id),
t AS (SELECT entry_id, ts, [x FOR x IN regexp_split_to_array(coalesce(message, ''), '[ \t\r\n]+') IF x <> ''] AS tokens FROM e),
w AS (SELECT entry_id, len(tokens) AS n, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM t),
s AS (SELECT len(tokens) AS n, COUNT(*) AS texts FROM t GROUP BY 1),
c AS (SELECT w.n, place, token FROM w JOIN s USING (n) GROUP BY w.n, place, token, texts HAVING COUNT(*) >= 5 AND COUNT(*) * 100 >= texts),
m AS (SELECT entry_id, string_agg(CASE WHEN c.token IS NULL THEN '<*>' ELSE w.token END, ' ' ORDER BY w.place) AS template
      FROM w LEFT JOIN c USING (n, place, token) GROUP BY entry_id)
SELECT coalesce(template, '') AS template, COUNT(*) AS entry_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM t LEFT JOIN m USING (entry_id) GROUP BY 1
"""
"""Tokens that are rare at their place among messages of equal length, marked one by one."""
