"""Current state of revisioned rows, and merging later batches idempotently and resumably."""

from __future__ import annotations

import os
import random

import pytest

from wharf.operators.current_state import (
    superseded_on_arrival,
    init_current_table,
    latest_version,
    merge_batches,
    read_current,
)
from wharf.operators.partitions import NOTE, STEPS, finish_step

SCHEMA = "k bigint, rev int, val string, batch bigint"


def merged_batches(spark, table):
    return finish_step(spark, table)["merged_batches"]


def buckets(table):
    """Files of every bucket."""
    return {d: sorted(f for f in os.listdir(f"{table}/rows/{d}") if f.endswith(".parquet")) for d in os.listdir(f"{table}/rows") if d.startswith("_bucket=")}


def make_rows(seed=7, keys=40, batches=12):
    rnd = random.Random(seed)
    rows = []
    for b in range(1, batches + 1):
        for _ in range(rnd.randint(5, 30)):
            k = rnd.randint(1, keys)
            r = rnd.randint(1, 6)
            rows.append((k, r, f"v{k}-{r}", b))
    # a hot key with many revisions, copies, and a late low revision
    rows += [(0, r, f"v0-{r}", 1 + r % batches) for r in range(1, 200)] * 2
    rows.append((0, 1, "v0-1", batches))
    # equal revision with different values in two batches: the earlier batch wins
    rows += [(999, 3, "first", 2), (999, 3, "second", 5)]
    return rows


def brute(rows):
    best = {}
    for k, r, v, b in rows:
        cur = best.get(k)
        if cur is None or (r, -b) > (cur[0], -cur[2]):
            best[k] = (r, v, b)
    return {k: (r, v) for k, (r, v, _) in best.items()}


def as_map(df):
    return {r["k"]: (r["rev"], r["val"]) for r in df.collect()}


def test_latest_version_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = latest_version(df, "k", "rev", drop=["batch"], first_by="batch")
    assert out.columns == ["k", "rev", "val"]
    assert as_map(out) == brute(rows)
    assert as_map(out)[999] == (3, "first")


@pytest.mark.parametrize("width", [None, 1, 7, 1000])
def test_merge_equals_state_over_all_rows_and_is_idempotent(spark, workdir, width):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    table = os.path.join(workdir, "state")
    init_current_table(spark, table, df.where("batch <= 3"), "k", "rev", ["batch"], "batch", bucket_width=width)
    later = df.where("batch > 3")
    merged = merge_batches(spark, table, later, "k", "rev", "batch", drop=["batch"], batches_per_commit=4)
    assert as_map(merged) == brute(rows)
    files = buckets(table)
    again = merge_batches(spark, table, later, "k", "rev", "batch", drop=["batch"])
    assert as_map(again) == brute(rows)
    assert buckets(table) == files, "re-running merged batches writes nothing"


@pytest.mark.parametrize("width", [None, 10])
def test_merge_resumes_after_a_stop(spark, workdir, width):
    rows = make_rows(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    table = os.path.join(workdir, "state")
    init_current_table(spark, table, df.where("batch <= 2"), "k", "rev", ["batch"], "batch", bucket_width=width)
    # a first run that only saw batches up to 6 (as if it stopped there)
    merge_batches(spark, table, df.where("batch > 2 AND batch <= 6"), "k", "rev", "batch", drop=["batch"], batches_per_commit=2)
    assert merged_batches(spark, table) == [3, 4, 5, 6]
    out = merge_batches(spark, table, df.where("batch > 2"), "k", "rev", "batch", drop=["batch"])
    assert merged_batches(spark, table) == list(range(3, 13))
    assert as_map(out) == brute(rows)
    assert as_map(read_current(spark, table)) == brute(rows)


def test_init_is_a_no_op_when_a_table_exists(spark, workdir):
    table = os.path.join(workdir, "state")
    df = spark.createDataFrame([(1, 1, "a", 1)], SCHEMA)
    assert init_current_table(spark, table, df, "k", "rev", ["batch"])
    assert not init_current_table(spark, table, df.where("false"), "k", "rev", ["batch"])
    assert as_map(read_current(spark, table)) == {1: (1, "a")}


def test_merge_rewrites_only_touched_buckets(spark, workdir):
    initial = [(k, 1, f"v{k}-1", 1) for k in range(100)]
    table = os.path.join(workdir, "state")
    init_current_table(spark, table, spark.createDataFrame(initial, SCHEMA), "k", "rev", ["batch"], "batch", bucket_width=10)
    before = buckets(table)
    assert set(before) == {f"_bucket={b}" for b in range(10)}
    update = [(95, 2, "v95-2", 2), (97, 1, "late copy", 3), (123, 1, "new", 3)]
    out = merge_batches(spark, table, spark.createDataFrame(update, SCHEMA), "k", "rev", "batch", drop=["batch"])
    after = buckets(table)
    assert {b for b in after if after[b] != before.get(b)} == {"_bucket=9", "_bucket=12"}
    assert as_map(out) == brute(initial + update)


def test_null_keys_keep_their_row(spark, workdir):
    rows = [(None, 1, "a", 1), (None, 2, "b", 1), (5, 1, "c", 1)]
    table = os.path.join(workdir, "state")
    init_current_table(spark, table, spark.createDataFrame(rows, SCHEMA), "k", "rev", ["batch"], "batch", bucket_width=4)
    later = [(5, 2, "d", 2), (None, 1, "old", 2)]
    out = merge_batches(spark, table, spark.createDataFrame(later, SCHEMA), "k", "rev", "batch", drop=["batch"])
    assert sorted((r["k"] or -1, r["rev"], r["val"]) for r in out.collect()) == [(-1, 2, "b"), (5, 2, "d")]


def test_empty_initial_table(spark, workdir):
    table = os.path.join(workdir, "state")
    init_current_table(spark, table, spark.createDataFrame([], SCHEMA), "k", "rev", ["batch"], bucket_width=3)
    assert read_current(spark, table).count() == 0
    out = merge_batches(spark, table, spark.createDataFrame([(1, 1, "a", 1)], SCHEMA), "k", "rev", "batch", drop=["batch"])
    assert as_map(out) == {1: (1, "a")}


def test_superseded_on_arrival_matches_brute_force(spark):
    rows = make_rows(seed=3) + [(77, 5, "x", 4), (77, 2, "y", 4), (77, 3, "z", 6), (77, 9, "w", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        tuple(r) for r in df.select("k", "rev", "batch", superseded_on_arrival(df, "k", "rev", "batch").alias("late")).collect()
    )
    want = sorted(
        (k, r, b, any(k2 == k and b2 < b and r2 > r for k2, r2, _, b2 in rows)) for k, r, _, b in rows
    )
    assert got == want


def test_rows_without_a_batch_id_are_merged_once(spark, workdir):
    table = os.path.join(workdir, "state")
    init_current_table(spark, table, spark.createDataFrame([(1, 1, "a", 1)], SCHEMA), "k", "rev", ["batch"], "batch")
    later = spark.createDataFrame([(1, 2, "b", None), (2, 1, "c", None), (3, 1, "d", 5)], SCHEMA)
    for _ in range(2):
        out = merge_batches(spark, table, later, "k", "rev", "batch", drop=["batch"])
        assert as_map(out) == {1: (2, "b"), 2: (1, "c"), 3: (1, "d")}
    assert merged_batches(spark, table) == [None, 5]


def test_an_equal_version_of_an_earlier_batch_wins_even_if_merged_later(spark, workdir):
    table = os.path.join(workdir, "state")
    init_current_table(spark, table, spark.createDataFrame([(1, 3, "late", 9)], SCHEMA), "k", "rev", ["batch"], "batch")
    out = merge_batches(spark, table, spark.createDataFrame([(1, 3, "early", 4)], SCHEMA), "k", "rev", "batch", drop=["batch"])
    assert as_map(out) == {1: (3, "early")}


@pytest.mark.parametrize("stopped", ["before the note", "within the note", "before replacing", "while replacing"])
def test_a_stop_within_a_step_loses_nothing(spark, workdir, monkeypatch, stopped):
    from wharf.operators import partitions

    table = os.path.join(workdir, "state")
    rows = [(k, 1, "a", 1) for k in range(30)]
    init_current_table(spark, table, spark.createDataFrame(rows, SCHEMA), "k", "rev", ["batch"], "batch", bucket_width=10)
    later = spark.createDataFrame([(5, 2, "b", 2), (15, 2, "b", 2)], SCHEMA)

    def merge():
        return merge_batches(spark, table, later, "k", "rev", "batch", drop=["batch"])

    write_json, write_text = partitions.paths.write_json, partitions.paths.write_text
    with monkeypatch.context() as broken:
        if stopped == "while replacing":
            # The partitions are replaced, but one is lost again before that is noted.
            def stop(spark, path, text):
                moved = os.path.join(table, "rows", "_bucket=0")
                os.rename(moved, os.path.join(workdir, "lost"))
                raise InterruptedError

            broken.setattr(partitions.paths, "write_text", lambda s, p, t: stop(s, p, t) if p.endswith("DONE") else write_text(s, p, t))
        else:
            def stop(spark, path, payload):
                if stopped == "within the note":
                    write_text(spark, path, '{"changed"')
                elif stopped == "before replacing":
                    write_json(spark, path, payload)
                raise InterruptedError

            broken.setattr(partitions.paths, "write_json", stop)
        with pytest.raises(InterruptedError):
            merge()
    want = {k: (1, "a") for k in range(30)} | {5: (2, "b"), 15: (2, "b")}
    if stopped in ("before replacing", "while replacing"):
        assert as_map(read_current(spark, table)) == want
    assert as_map(merge()) == want


def test_steps_do_not_pile_up(spark, workdir):
    table = os.path.join(workdir, "state")
    init_current_table(spark, table, spark.createDataFrame([(k, 1, "a", 1) for k in range(30)], SCHEMA), "k", "rev", ["batch"], "batch", bucket_width=10)
    for b in range(2, 6):
        merge_batches(spark, table, spark.createDataFrame([(5, b, f"b{b}", b)], SCHEMA), "k", "rev", "batch", drop=["batch"])
    assert as_map(read_current(spark, table))[5] == (5, "b5")
    (step,) = os.listdir(os.path.join(table, STEPS))
    assert {f for f in os.listdir(os.path.join(table, STEPS, step)) if not f.startswith(".")} == {NOTE, "DONE"}
