"""Grouping texts by what they share, with the parts that change marked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import stored

FEWEST = 5
"""Texts that have a constant token at its place, at least."""
SMALLEST_SHARE = 0.01
"""Their share of all texts with as many tokens, at least."""
CHANGING = "<*>"


def with_templates(df: DataFrame, text_col: str, fewest: int = FEWEST, share: float = SMALLEST_SHARE) -> DataFrame:
    """The rows with their text's template, a string, in place of the text.

    Tokens are separated by spaces, tabs and line breaks. Texts with equally many tokens are
    compared place by place: a token that enough of them have there is constant, and the others
    become ``<*>``. A text without tokens, or a null, has an empty template.

    At most 1 / share tokens are constant at a place, so what is known about the texts of one
    length stays small. It is joined to them, instead of joining every token on its own.
    """
    tokens = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[ \t\r\n]+"), "")
    rest = [c for c in df.columns if c != text_col]
    split = stored(df.select(*rest, tokens.alias("_tokens")).withColumn("_length", F.size("_tokens")), "tokens")
    lengths = split.groupBy(F.col("_length").alias("_of")).agg(F.count("*").alias("_texts"))
    places = split.select("_length", F.posexplode("_tokens").alias("_place", "_token")).groupBy("_length", "_place", "_token").count()
    often = places.where(F.col("count") >= fewest).join(lengths, F.col("_length") == F.col("_of")).where(F.col("count") >= F.col("_texts") * share)
    by_place = often.groupBy("_length", "_place").agg(F.collect_set("_token").alias("_constant"))
    constants = by_place.groupBy(F.col("_length").alias("_of")).agg(F.map_from_entries(F.collect_list(F.struct("_place", "_constant"))).alias("_constants"))
    joined = split.join(stored(constants, "constant-tokens"), F.col("_length") == F.col("_of"), "left")
    marked = F.transform("_tokens", lambda t, i: F.when(F.array_contains(F.col("_constants")[i], t), t).otherwise(F.lit(CHANGING)))
    return joined.select(*rest, F.array_join(marked, " ").alias("template"))
