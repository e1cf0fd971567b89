"""Querying restored tables: scan, projection, count, limit and SQL text.

Spark plans these directly: a count reads no columns (partial count per task,
one final count), an unordered limit becomes ``CollectLimit`` and an ordered one
``TakeOrderedAndProject`` (a per-task top-n, then a merge of n rows per task).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.catalog import normalize_name, quote


class TableNotFound(LookupError):
    pass


def require_table(spark: SparkSession, name: str) -> str:
    """The normalized name of an existing table; raises :class:`TableNotFound`."""
    qname = normalize_name(name)
    if not spark.catalog.tableExists(qname):
        raise TableNotFound(f"table {name} does not exist")
    return qname


def scan(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table by its (case-insensitive) schema-qualified name."""
    df = spark.table(quote(require_table(spark, name)))
    if columns is None:
        return df.select("*")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One bigint row: every row counts, copies and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def top_n(
    df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None
) -> DataFrame:
    """At most n rows; without ``order_by`` any n rows are a correct answer."""
    if n < 0:
        raise ValueError("n must be >= 0")
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


class StatementError(RuntimeError):
    def __init__(self, position: int, statement: str, cause: Exception):
        super().__init__(f"statement {position} failed: {cause}\n{statement}")
        self.position = position
        self.statement = statement
        self.__cause__ = cause


def run_sql(
    spark: SparkSession,
    statements: str | Sequence[str],
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run one statement or a list in order; return the last result.

    Named parameters are bound as values (``:name``), never pasted into the text.
    Each statement receives only the parameters it names. Every statement of a list is run to
    its end before the next one starts, the last one included, so that an error in its rows
    is found too. The first failing statement stops the run with a :class:`StatementError`
    naming its 1-based position; later statements do not run.
    """
    single = isinstance(statements, str)
    items = [statements] if single else list(statements)
    if not items:
        raise ValueError("no statements")
    result = None
    for i, text in enumerate(items, start=1):
        used = {k: v for k, v in (args or {}).items() if f":{k}" in text}
        try:
            result = spark.sql(text, args=used or None)
            if not single:
                result.write.format("noop").mode("overwrite").save()
        except Exception as exc:
            if single:
                raise
            raise StatementError(i, text, exc) from exc
    return result
