"""Read back delimited text written by :mod:`wharf.sinks.delimited`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wharf.sinks.delimited import delimited_options


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = False
) -> DataFrame:
    """Parse exported files with an explicit schema; malformed lines raise.

    ``multiLine`` lets quoted values span line breaks. Texts of backslashes followed by N
    lose the backslash that kept them apart from null.
    """
    raw = (
        spark.read.schema(schema)
        .options(**delimited_options(sep, header))
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.regexp_replace(F.col(f"`{f.name}`"), r"\A\\(\\+N)\z", "$1").alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in raw.schema.fields
        ]
    )
