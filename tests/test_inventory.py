"""Storage reports from file listings, each checked against a brute-force Python version."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wharf.functions.columns import human_size
from wharf.operators.inventory import (
    cleanup_candidates,
    copy_differences,
    current_files,
    size_report,
    snapshot_completeness,
)

SRC, CP = "/srv/warehouse", "/data/warehouse"
N1, N2 = datetime(2024, 6, 1, 3), datetime(2024, 6, 2, 3)
M = datetime(2024, 5, 31)
SCHEMA = "volume string, rel_path string, size_bytes bigint, modified_at timestamp_ntz, listed_at timestamp_ntz"
LISTING = [
    # s1: complete on both volumes, listed twice, one row a copy
    (SRC, "s1/orders/part-0.parquet", 100, M, N1),
    (SRC, "s1/orders/part-0.parquet", 100, M, N2),
    (SRC, "s1/orders/part-0.parquet", 100, M, N2),
    (SRC, "s1/orders/_SUCCESS", 0, M, N2),
    (SRC, "s1/orders/.part-0.parquet.crc", 12, M, N2),
    (CP, "s1/orders/part-0.parquet", 100, M, N2),
    (CP, "s1/orders/_SUCCESS", 0, M, N2),
    (CP, "s1/orders/.part-0.parquet.crc", 12, M, N2),
    # s2: copy short by one file and one file smaller; an earlier listing reports a larger size
    (SRC, "s2/lines/part-0.parquet", 2048, M, N2),
    (SRC, "s2/lines/part-1.parquet", 1536, M, N2),
    (SRC, "s2/lines/_SUCCESS", 0, M, N2),
    (CP, "s2/lines/part-0.parquet", 4000, M, N1),
    (CP, "s2/lines/part-0.parquet", 1000, M, N2),
    (CP, "s2/lines/_SUCCESS", 0, M, N2),
    (CP, "s2/lines/.rsync-leftover", 5, M, N2),
    # s3: interrupted write on the source only, dataset name with a space and non-ASCII
    (SRC, "s3/jöurnal entries/_temporary/0/task/part-9.parquet", 77, M, N2),
    (SRC, "s3/jöurnal entries/part-0.parquet", 10241, M, N2),
    # a file directly in a snapshot folder
    (SRC, "s4/README", 3, M, N2),
]


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame(LISTING, SCHEMA)


def brute_current():
    latest = {}
    for v, p, s, m, l in LISTING:
        if (v, p) not in latest or l > latest[(v, p)][3]:
            latest[(v, p)] = (s, m, l, l)
    return {k: v[0] for k, v in latest.items()}


def test_current_files_keep_the_latest_listing(listing):
    got = {(r["volume"], r["rel_path"]): r["size_bytes"] for r in current_files(listing).collect()}
    assert got == brute_current()


def test_completeness(listing):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in snapshot_completeness(listing).collect()}
    assert got == {
        (SRC, "s1", "orders"): (True, 1, 100, 0),
        (CP, "s1", "orders"): (True, 1, 100, 0),
        (SRC, "s2", "lines"): (True, 2, 3584, 0),
        (CP, "s2", "lines"): (True, 1, 1000, 0),
        (SRC, "s3", "jöurnal entries"): (False, 1, 10241, 1),
        (SRC, "s4", "README"): (False, 0, 0, 0),
    }


def test_copy_differences(listing):
    got = sorted(tuple(r) for r in copy_differences(listing).collect())
    assert got == sorted([
        ("s2", "s2/lines/part-0.parquet", 2048, 1000, "size"),
        ("s2", "s2/lines/part-1.parquet", 1536, None, "missing"),
        ("s2", "s2/lines/.rsync-leftover", None, 5, "extra"),
    ])


def test_cleanup_candidates_only_identical_copies(listing):
    assert [tuple(r) for r in cleanup_candidates(listing).collect()] == [("s1", 3, 112)]


def brute_du(n: int) -> str:
    if n < 1024:
        return str(n)
    k = 1
    while k < 5 and n >= 1024 ** (k + 1):
        k += 1
    units = "KMGTP"
    div = 1024 ** k
    tenths = -(-n * 10 // div)
    if tenths < 100:
        return f"{tenths // 10}.{tenths % 10}{units[k - 1]}"
    whole = -(-n // div)
    if whole < 1024:
        return f"{whole}{units[k - 1]}"
    return f"1.0{units[k]}" if k < 5 else f"{whole}{units[k - 1]}"


EDGES = [0, 1, 1023, 1024, 1025, 1536, 10239, 10240, 10241, 1024 * 1023, 1024 * 1024 - 1, 1024**2,
         1024**3 - 1, 1024**3, 5 * 1024**4 + 1, 1024**5, 1024**5 * 3000, 2**63 - 1]


def test_size_text_edges(spark):
    df = spark.createDataFrame([(n,) for n in EDGES], "n bigint")
    got = [r[0] for r in df.select(human_size(df.n)).collect()]
    assert got == [brute_du(n) for n in EDGES]
    assert brute_du(1536) == "1.5K" and brute_du(10241) == "11K" and brute_du(1024 * 1024 - 1) == "1.0M"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=1, max_size=40))
def test_size_text_any_value(spark, values):
    df = spark.createDataFrame([(n,) for n in values], "n bigint")
    got = [r[0] for r in df.select(human_size(df.n)).collect()]
    assert got == [brute_du(n) for n in values]


def test_size_report(listing):
    totals = defaultdict(lambda: [0, 0])
    for (v, p), s in brute_current().items():
        t = totals[(v, p.split("/")[0])]
        t[0] += 1
        t[1] += s
    got = {(r["volume"], r["snapshot"]): (r["file_count"], r["total_bytes"], r["size_text"]) for r in size_report(listing).collect()}
    assert got == {k: (c, b, brute_du(b)) for k, (c, b) in totals.items()}
