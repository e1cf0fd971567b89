"""Stream ingestion without copies, and a rolling one-day table, across restarts."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wharf.streaming.log_ingest import ingest_unique
from wharf.streaming.rolling_retention import maintain_recent, merge_recent, read_retained

SCHEMA = "entry_id bigint, ts timestamp_ntz, msg string"
T0 = datetime(2024, 6, 1)


def batch(ids, hours):
    return [(i, None if h is None else T0 + timedelta(hours=h), f"m{i}") for i, h in zip(ids, hours)]


def drop_file(spark, rows, folder, name, schema=SCHEMA):
    tmp = folder + "-tmp-" + name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_ingest_drops_copies_across_restarts(spark, workdir):
    inbox, table, ckpt = (os.path.join(workdir, d) for d in ("inbox", "table", "ckpt"))
    first = batch([1, 2, 2, 3], [0, 1, 1, None])
    drop_file(spark, first, inbox, "a")
    stream = spark.readStream.schema(SCHEMA).parquet(inbox)
    ingest_unique(stream, "entry_id", table, ckpt).awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(table).collect()) == [1, 2, 3]
    # re-delivered copies of 1 and 3 arrive later, with a new record
    drop_file(spark, batch([3, 4, 1], [None, 50, 0]), inbox, "b")
    ingest_unique(spark.readStream.schema(SCHEMA).parquet(inbox), "entry_id", table, ckpt).awaitTermination()
    got = spark.read.schema(SCHEMA).parquet(table)
    assert sorted(r[0] for r in got.collect()) == [1, 2, 3, 4]
    # a rerun with nothing new changes nothing
    ingest_unique(spark.readStream.schema(SCHEMA).parquet(inbox), "entry_id", table, ckpt).awaitTermination()
    assert spark.read.schema(SCHEMA).parquet(table).count() == 4


def test_rolling_table_keeps_one_day_of_the_newest_event(spark, workdir):
    inbox, table, ckpt = (os.path.join(workdir, d) for d in ("inbox", "table", "ckpt"))
    drop_file(spark, batch([1, 2, 3, 3], [0, 10, None, None]), inbox, "a")
    maintain_recent(spark.readStream.schema(SCHEMA).parquet(inbox), "entry_id", "ts", timedelta(days=1), table, ckpt).awaitTermination()
    assert sorted(r[0] for r in read_retained(spark, table).collect()) == [1, 2, 3]
    # newest event moves to hour 30: entry 1 (hour 0) leaves, 2 (hour 10) stays; a copy of 1 stays out
    drop_file(spark, batch([4, 1, 5], [30, 0, 2]), inbox, "b")
    maintain_recent(spark.readStream.schema(SCHEMA).parquet(inbox), "entry_id", "ts", timedelta(days=1), table, ckpt).awaitTermination()
    got = read_retained(spark, table)
    assert sorted(r[0] for r in got.collect()) == [2, 3, 4]
    assert got.where(F.col("entry_id") == 3).count() == 1


def slots(table):
    """Files of every slot."""
    return {d: sorted(f for f in os.listdir(f"{table}/rows/{d}") if f.endswith(".parquet")) for d in os.listdir(f"{table}/rows") if d.startswith("_slot=")}


def test_rolling_table_rewrites_only_the_hours_it_touches(spark, workdir):
    inbox, table, ckpt = (os.path.join(workdir, d) for d in ("inbox", "table", "ckpt"))
    drop_file(spark, batch(range(1, 11), [0, 1, 2, 3, 4, 5, 6, 7, 8, None]), inbox, "a")

    def run():
        maintain_recent(
            spark.readStream.schema(SCHEMA).parquet(inbox), "entry_id", "ts", timedelta(hours=5), table, ckpt
        ).awaitTermination()

    run()
    first = slots(table)
    # newest is hour 8, so the cutoff is hour 3
    assert sorted(r[0] for r in read_retained(spark, table).collect()) == [4, 5, 6, 7, 8, 9, 10]
    drop_file(spark, batch([11, 5, 12], [8.5, 4, 2]), inbox, "b")
    run()
    second = slots(table)
    # the new record's hour and the hour of the re-delivered copy; hour 2 is past the cutoff
    assert len([s for s in second if second[s] != first.get(s)]) == 2
    # the newest event is now hour 8.5, so the cutoff is 3.5 and entry 4 (hour 3) leaves
    assert sorted(r[0] for r in read_retained(spark, table).collect()) == [5, 6, 7, 8, 9, 10, 11]


def test_rolling_table_stays_bounded_and_merges_repeats_once(spark, workdir):
    table = os.path.join(workdir, "table")
    for start in range(0, 60, 4):
        for _ in range(2):
            rows = spark.createDataFrame(batch(range(start, start + 4), range(start, start + 4)), SCHEMA)
            merge_recent(rows, "entry_id", "ts", timedelta(hours=5), table)
    assert sorted(r[0] for r in read_retained(spark, table).collect()) == list(range(54, 60))
    assert len(slots(table)) <= 8
    assert spark.read.parquet(f"{table}/rows").count() <= 12


def test_a_new_checkpoint_loses_no_records(spark, workdir):
    inbox, table = os.path.join(workdir, "inbox"), os.path.join(workdir, "table")
    for name, ids in (("a", [1, 2]), ("b", [3]), ("c", [4])):
        drop_file(spark, batch(ids, [1] * len(ids)), inbox, name)
        stream = spark.readStream.schema(SCHEMA).parquet(inbox)
        maintain_recent(stream, "entry_id", "ts", timedelta(days=1), table, os.path.join(workdir, f"ckpt-{name}")).awaitTermination()
    assert sorted(r[0] for r in read_retained(spark, table).collect()) == [1, 2, 3, 4]


def test_ingest_leaves_the_session_state_store_alone(spark, workdir):
    from wharf.streaming.log_ingest import MEMORY_STATE_PROVIDER, STATE_PROVIDER_KEY

    inbox = os.path.join(workdir, "inbox")
    drop_file(spark, batch([1], [0]), inbox, "a")
    ingest_unique(spark.readStream.schema(SCHEMA).parquet(inbox), "entry_id", os.path.join(workdir, "t"), os.path.join(workdir, "c")).awaitTermination()
    assert spark.conf.get(STATE_PROVIDER_KEY, MEMORY_STATE_PROVIDER) == MEMORY_STATE_PROVIDER


def test_small_batches_give_the_same_table(spark, data_root):
    from tests.multiset import sql_difference
    from wharf.streaming.rolling_retention import RECENT_JOURNAL_STREAM_SQL, recent_journal_stream

    path = f"{data_root}/sf0.001"
    assert sql_difference(recent_journal_stream(spark, path, max_batch=1), RECENT_JOURNAL_STREAM_SQL, path) is None


def test_silences_are_corrected_by_late_records(spark, workdir):
    from wharf.streaming.silent_hosts import read_sessions, silences, watch_sessions

    inbox, table, ckpt = (os.path.join(workdir, d) for d in ("inbox", "table", "ckpt"))
    start = datetime(2024, 6, 1)

    def after(name, *records):
        """Silences, in minutes from the start, after further records of (host, minute)."""
        rows = [(h, None if m is None else start + timedelta(minutes=m)) for h, m in records]
        drop_file(spark, rows, inbox, name, "host string, ts timestamp_ntz")
        watch_sessions(spark.readStream.schema("host string, ts timestamp_ntz").parquet(inbox), "host", "ts", table, ckpt).awaitTermination()
        minutes = [(r.host, *[t and (t - start) / timedelta(minutes=1) for t in r[1:]]) for r in silences(read_sessions(spark, table)).collect()]
        return sorted(minutes, key=str)

    assert after("a", ("x", 1), ("x", 61), ("x", 120.5), ("y", 5), ("y", None)) == [("x", 1, 61), ("y", 5, None)]
    # A late record splits a silence, another one ends it, and a repeated one changes nothing.
    assert after("b", ("x", 30), ("y", 90), ("y", 90), ("x", 61)) == [("y", 5, 90)]
    assert after("c", ("y", 240)) == [("x", 120.5, None), ("y", 5, 90), ("y", 90, 240)]
