"""Delimited export reads back losslessly apart from trailing spaces."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wharf.functions.columns import rtrim_strings
from wharf.sinks.delimited import export_delimited, export_text
from wharf.sources.delimited import read_delimited

SCHEMA = "id bigint, txt string, amount decimal(19,4), ts timestamp_ntz, flag boolean, n int"
# Free text as found in comments and log messages; all made up for the test.
TEXTS = [
    "plain",
    "comma, inside",
    'say "hi"',
    "tab\tinside",
    "line one\nline two\r\nline three",
    "  leading spaces kept",
    "trailing spaces cut   ",
    "NULL",
    "\\N literal",
    "",
    None,
    "ünïcødé ✓ 日本",
    "x" * 5000,
    "\"",
    ",",
    "trailing tab\t",
    "\\N",
    "\\",
    "back\\slash \\\\N",
    "\r",
    "nul\x00",
]
ROWS = [
    (i, t, Decimal("12345.6789") if i % 2 else None, datetime(2024, 6, 1, 12, 0, 0, i * 7919 % 1000000) if i % 3 else None,
     bool(i % 2) if i % 5 else None, None if i % 4 == 0 else -i)
    for i, t in enumerate(TEXTS)
]


@pytest.mark.parametrize("sep", [",", "\t", "|"])
def test_export_reads_back_with_the_schema(spark, workdir, sep):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = os.path.join(workdir, "out")
    export_delimited(df, out, sep=sep)
    back = read_delimited(spark, out, df.schema, sep=sep)
    want = rtrim_strings(df)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_export_trims_trailing_spaces_only(spark, workdir):
    df = spark.createDataFrame([("  a b  ",), ("tab\t ",)], "s string")
    out = os.path.join(workdir, "out")
    export_delimited(df, out)
    assert sorted(r[0] for r in read_delimited(spark, out, df.schema).collect()) == ["  a b", "tab\t"]


def test_export_without_trim_keeps_values(spark, workdir):
    df = spark.createDataFrame([("  a b  ",)], "s string")
    out = os.path.join(workdir, "out")
    export_delimited(df, out, trim=False)
    assert read_delimited(spark, out, df.schema).collect()[0][0] == "  a b  "


def test_export_writes_nested_columns_as_json(spark, workdir):
    df = spark.createDataFrame([(1, [1, 2], {"k": "v"})], "id int, a array<int>, m map<string,string>")
    out = os.path.join(workdir, "out")
    export_delimited(df, out, sep="\t")
    lines = [l for f in sorted(os.listdir(out)) if f.startswith("part-") for l in open(os.path.join(out, f))]
    assert lines == ['1\t[1,2]\t"{""k"":""v""}"\n']


def test_export_refuses_an_existing_path(spark, workdir):
    df = spark.range(1)
    export_delimited(df, os.path.join(workdir, "o"))
    with pytest.raises(Exception):
        export_delimited(df, os.path.join(workdir, "o"))


def test_export_text_is_bare(spark, workdir):
    out = os.path.join(workdir, "count")
    export_text(spark.range(10).groupBy().count(), out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "10\n"


TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=30))
def test_any_text_reads_back(spark, tmp_path_factory, values):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    for sep in (",", "\t"):
        out = str(tmp_path_factory.mktemp("export") / "o")
        export_delimited(df, out, sep=sep)
        back = sorted(tuple(r) for r in read_delimited(spark, out, df.schema, sep=sep).collect())
        want = sorted((i, None if a is None else a.rstrip(" "), None if b is None else b.rstrip(" ")) for i, a, b in rows)
        assert back == want


def test_other_readers_get_backslashes_as_they_were(spark, workdir):
    from wharf.sinks.delimited import delimited_options
    from wharf.sources.delimited import read_delimited

    out = os.path.join(workdir, "slashes")
    texts = ["a\\b", "\\", "C:\\N", "\\Nx", "\\N\n", "\\N", "\\\\N", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    export_delimited(df, out, trim=False)
    plain = spark.read.schema(df.schema).options(**delimited_options()).option("multiLine", "true").csv(out)
    assert [r.t for r in plain.orderBy("id").collect()][:5] == texts[:5]
    assert [r.t for r in read_delimited(spark, out, df.schema).orderBy("id").collect()] == texts


def test_small_differences_of_order_totals_show(spark, workdir):
    from wharf.plans.load_checks import order_line_totals

    spark.sql("SELECT 1L order_id, 1 revision, 1L extract_id, cast(10 as decimal(19,4)) subtotal").write.parquet(f"{workdir}/order_headers")
    line = "SELECT 1L order_id, 1 quantity, cast({} as decimal(19,4)) unit_price, cast({} as decimal(19,4)) unit_discount"
    spark.sql(line.format("9.9999", "0") + " UNION ALL " + line.format("0.0001", "0.0001")).write.parquet(f"{workdir}/order_lines")
    assert order_line_totals(spark, workdir).first().difference == Decimal("0.00000001")
