"""Writing tables so that filters on either of two columns can skip most files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf import paths

FEWEST_FILES = 64
FILE_BYTES = 256 << 20


def _strip(value: Column, edges: list) -> Column:
    """How many of the edges, in ascending order, are not above a value, found by halving; a null is before all."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value >= F.lit(edges[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(edges))


def write_clustered(df: DataFrame, path: str, first: str, second: str, *ties: str, source_bytes: int = 0) -> DataFrame:
    """Write a copy of the rows laid out in a grid over two columns, and read it back.

    The first column, a number, is cut into strips of about equally many rows, and each strip into
    files by ranges of the second one. With n files, a value of either column lies in about
    the square root of n of them. Their number follows from ``source_bytes``.

    Values that fill many rows are spread over several files by ``ties``, further columns to
    sort by. Rows, also repeated ones, and columns stay as they are.
    """
    paths.check_not_read(df, path)
    files = max(FEWEST_FILES, math.ceil(source_bytes / FILE_BYTES))
    strips = math.isqrt(files)
    cuts = df.agg(F.percentile_approx(first, [i / strips for i in range(1, strips)], 100 * strips)).first()[0]
    by_range = df.withColumn("_strip", _strip(F.col(first), sorted(set(cuts or ())))).repartitionByRange(files, "_strip", second, *ties)
    by_range.drop("_strip").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
