"""Load checks: count reconciliation, row-for-row contents, repeated rows and schemas."""

from __future__ import annotations

from collections import Counter

import pytest

from wharf.operators.verify import (
    content_checksum,
    duplicate_rows,
    orphan_rows,
    verify_checksums,
    require_ok,
    schema_check,
    verify_contents,
    verify_load,
)

SCHEMA = "k int, s string, m map<string,int>, a array<int>"
ROWS = [
    (1, "x", {"a": 1, "b": 2}, [1]),
    (1, "x", {"b": 2, "a": 1}, [1]),
    (None, None, None, None),
    (None, None, None, None),
    (2, "", {}, []),
    (2, " ", {}, []),
    (3, "Y", None, [None]),
]


def test_verify_load_reports_each_status(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    expected = {"same": df, "short": df, "Gone": df}
    actual = {"SAME": df, "short": df.limit(3), "new": df}
    got = {r["table_name"]: tuple(r)[1:] for r in verify_load(expected, actual).collect()}
    assert got == {
        "same": (7, 7, "ok"),
        "short": (7, 3, "mismatch"),
        "gone": (7, None, "missing"),
        "new": (None, 7, "unexpected"),
    }
    with pytest.raises(AssertionError):
        require_ok(verify_load(expected, actual))


def test_verify_load_counts_empty_tables(spark):
    e = spark.createDataFrame([], "k int")
    assert [tuple(r) for r in verify_load({"t": e}, {"t": e}).collect()] == [("t", 0, 0, "ok")]


def test_contents_compare_as_multisets_with_nulls_and_maps(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    changed = spark.createDataFrame(ROWS[:3] + ROWS[4:6] + [(3, "y", None, [None])], SCHEMA)
    got = {r["table_name"]: (r["missing_rows"], r["extra_rows"]) for r in verify_contents(
        {"same": (df, df), "changed": (df, changed)}
    ).collect()}
    # changed lost one all-null copy and ("Y" -> "y"): missing 2, extra 1
    assert got == {"same": (0, 0), "changed": (2, 1)}


def test_contents_refuse_different_columns(spark):
    a = spark.createDataFrame([(1,)], "k int")
    b = spark.createDataFrame([(1,)], "k bigint")
    with pytest.raises(ValueError):
        verify_contents({"t": (a, b)}).collect()


def test_duplicate_rows_matches_a_brute_force_count(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    plain = [(r[0], r[1], tuple(sorted(r[2].items())) if r[2] is not None else None, tuple(r[3]) if r[3] is not None else None) for r in ROWS]
    distinct = len(Counter(plain))
    got = duplicate_rows({"T": df, "empty": spark.createDataFrame([], SCHEMA)}).collect()
    assert {r["table_name"]: tuple(r)[1:] for r in got} == {
        "t": (7, distinct, 7 - distinct),
        "empty": (0, 0, 0),
    }


def test_schema_check_names_positions_and_types(spark):
    snap = spark.createDataFrame([], "a int, b string, c double")
    restored = spark.createDataFrame([], "A int, c float, b string, d int")
    got = {(r["column_name"]): (r["position"], r["snapshot_type"], r["restored_type"], r["status"])
           for r in schema_check(spark, {"t": (snap, restored)}).collect()}
    assert got == {
        "a": (1, "int", "int", "same"),
        "b": (2, "string", "string", "changed"),
        "c": (3, "double", "float", "changed"),
        "d": (4, None, "int", "extra"),
    }


CHECK_SCHEMA = "k int, s string, t string, m map<string,int>"
CHECK_ROWS = [
    (1, "a", None, {"x": 1, "y": 2}),
    (1, "a", None, {"x": 1, "y": 2}),
    (2, None, "a", None),
    (None, None, None, None),
    (3, "", " ", {}),
]


def _checksum(spark, rows):
    return content_checksum(spark.createDataFrame(rows, CHECK_SCHEMA)).collect()[0]


def test_checksum_ignores_order_and_partitioning(spark):
    df = spark.createDataFrame(CHECK_ROWS, CHECK_SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(CHECK_ROWS)), CHECK_SCHEMA).repartition(3)
    reordered_map = spark.createDataFrame([(1, "a", None, {"y": 2, "x": 1})] + CHECK_ROWS[1:], CHECK_SCHEMA)
    base = content_checksum(df).collect()[0]
    assert base["row_count"] == 5
    assert content_checksum(shuffled).collect()[0] == base
    assert content_checksum(reordered_map).collect()[0] == base


@pytest.mark.parametrize(
    "changed",
    [
        CHECK_ROWS[:-1],
        CHECK_ROWS + [CHECK_ROWS[0]],
        CHECK_ROWS[1:] + [CHECK_ROWS[2]],
        [(1, None, "a", {"x": 1, "y": 2})] + CHECK_ROWS[1:],
        CHECK_ROWS[:2] + [(2, "a", None, None)] + CHECK_ROWS[3:],
        CHECK_ROWS[:4] + [(3, "", "", {})],
        CHECK_ROWS[:4] + [(3, " ", " ", {})],
        CHECK_ROWS[:4] + [(3, "", " ", {"": 0})],
    ],
    ids=["row lost", "row added", "copy swapped", "null moved", "null moved 2", "space lost", "space added", "map entry"],
)
def test_checksum_sees_every_single_change(spark, changed):
    assert _checksum(spark, changed)[1] != _checksum(spark, CHECK_ROWS)[1] or (
        _checksum(spark, changed)[0] != _checksum(spark, CHECK_ROWS)[0]
    )


def test_verify_checksums_reports_ok_and_mismatch(spark):
    df = spark.createDataFrame(CHECK_ROWS, CHECK_SCHEMA)
    swapped = spark.createDataFrame(CHECK_ROWS[1:] + [CHECK_ROWS[2]], CHECK_SCHEMA)
    got = {r["table_name"]: r for r in verify_checksums({"Same": (df, df.repartition(2)), "swapped": (df, swapped)}).collect()}
    assert got["same"]["status"] == "ok" and got["same"]["snapshot_rows"] == 5
    assert got["same"]["snapshot_checksum"] == got["same"]["restored_checksum"]
    assert got["swapped"]["status"] == "mismatch"
    assert (got["swapped"]["snapshot_rows"], got["swapped"]["restored_rows"]) == (5, 5)
    empty = spark.createDataFrame([], CHECK_SCHEMA)
    assert verify_checksums({"e": (empty, empty)}).collect()[0]["status"] == "ok"
    with pytest.raises(ValueError):
        verify_checksums({"t": (df, df.drop("m"))})


def test_orphan_rows_matches_brute_force(spark):
    lines = [(1, 10), (2, 10), (3, 11), (4, None), (5, 12), (6, 12)]
    heads = [(10, 1), (10, 2), (12, 1), (None, 1), (13, 1)]
    child = spark.createDataFrame(lines, "line_id int, order_id int")
    parent = spark.createDataFrame(heads, "order_id int, revision int")
    got = sorted(r["line_id"] for r in orphan_rows(child, parent, "order_id").collect())
    keys = {h[0] for h in heads if h[0] is not None}
    assert got == sorted(l for l, o in lines if o is None or o not in keys)
