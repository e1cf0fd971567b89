"""Export to headerless delimited text that reads back losslessly.

Spark's CSV defaults lose data: they strip leading spaces, write timestamps to the
millisecond and escape quotes with a backslash that the reader does not undo in
every case. The options below keep every value: null is written as ``\\N``, empty
strings as ``""``, quotes are doubled, fields holding the separator, quotes or
line breaks are quoted, and timestamps keep microseconds. A text that is literally
``\\N`` would read as null. It gets one more backslash, as does such a text with more
backslashes, and :func:`wharf.sources.delimited.read_delimited` takes it off again. Every
other text is written as it is, for any reader of the same options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from wharf.functions.columns import rtrim_strings

NULL_TEXT = "\\N"
LIKE_NULL = r"\A(\\+N)\z"
"""Texts that are backslashes followed by N."""


def delimited_options(sep: str = ",", header: bool = False) -> dict[str, str]:
    return {
        "sep": sep,
        "header": str(header).lower(),
        "nullValue": NULL_TEXT,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "dateFormat": "yyyy-MM-dd",
        "encoding": "UTF-8",
        "lineSep": "\n",
    }


def export_delimited(
    df: DataFrame, path: str, sep: str = ",", header: bool = False, trim: bool = True
) -> None:
    """Write ``df`` as delimited text files under ``path`` (which must not exist).

    With ``trim`` string values lose trailing U+0020 spaces only; leading spaces,
    tabs and inner spaces stay. Nested columns
    are written as JSON text. Each task
    writes its own part file, so the export scales with the cluster.
    """
    if trim:
        df = rtrim_strings(df)
    nested = (ArrayType, MapType, StructType)
    df = df.select(
        *[
            F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, nested) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
    df = df.select(
        *[
            F.regexp_replace(F.col(f"`{f.name}`"), LIKE_NULL, r"\\$1").alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
    df.write.mode("errorifexists").options(**delimited_options(sep, header)).csv(path)


def export_text(df: DataFrame, path: str) -> None:
    """Write a one-column result as bare lines: no header, quoting or padding."""
    if len(df.columns) != 1:
        raise ValueError("export_text takes one column")
    df.select(F.col(f"`{df.columns[0]}`").cast("string")).write.mode("errorifexists").text(path)
