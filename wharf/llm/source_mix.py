"""Mixing documents so that every source contributes the share of words that its weight asks for.

Words are added up per source. A source's target, divided by its size, is its repetition rate:
each document is taken as often as the whole part of the rate says, and once more with the
fraction as probability. A hash of the document's id draws that, so a rerun takes the same ones.

Sources without enough text stop at a number of repetitions, and what they leave is shared by
the others. The words that one unit of weight gets are found by adding up the sources anew
whenever that stops more of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.tables import placed, written

SHARE = 1.5
"""Words of the mix for each word of the corpus."""
MOST = 2
"""Repetitions at which a source stops."""
WEIGHTS = (3, 1, 2)
"""Weights of the sources in their order, over and over."""


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line breaks; 0 for a null."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.when(text.isNull(), 0).otherwise(F.size(words)).cast("bigint")


def words_per_weight(sources: DataFrame, total: float, most: float = MOST) -> float:
    """Words that a unit of weight gets if no source exceeds `most` times its size.

    sources: size and weight. If all sources stop before the total is reached, the result is infinite.
    """
    got = 0.0
    while True:
        stops = F.col("weight") * F.lit(got) >= F.col("size") * F.lit(float(most))
        held, weight = sources.agg(F.sum(F.when(stops, F.col("size"))), F.sum(F.when(~stops, F.col("weight")))).first()
        if not weight:
            return float("inf")
        more = (total - most * (held or 0)) / weight
        if more <= got:
            return got
        got = more


def source_rates(docs: DataFrame, weights: DataFrame, share: float = SHARE, most: float = MOST, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Source, source_size, target and rate of every source of the documents.

    weights: source and weight, one row for each source; null stands for documents without a
    source. A source without a positive weight gets nothing.
    """
    sizes = docs.select(F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col).cast("string")).alias("size")).groupBy("source").agg(F.sum("size").alias("size"))
    weights = weights.select(F.col("source").alias("of"), F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    sources = written(sizes.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "source-sizes")
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    unit = words_per_weight(sources.where("weight > 0 and size > 0"), total, most)
    target = F.when(F.col("weight") > 0, F.least(F.col("size") * F.lit(float(most)), F.col("weight") * F.lit(unit))).otherwise(0.0)
    rates = sources.select("source", F.col("size").alias("source_size"), target.alias("target"))
    return rates.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def copies_to_take(rate: Column, key: Column, seed: int = 0) -> Column:
    """The whole part of the rate, and one more if the key's hash, as a number from 0 to 1, is below the rest."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("bigint")


def _with_copies(docs: DataFrame, weights: DataFrame, seed: int, id_col: str, source_col: str, **options) -> DataFrame:
    rates = written(source_rates(docs, weights, source_col=source_col, **options), "source-rates").withColumnRenamed("source", "of")
    own = docs.select(F.struct("*").alias("doc"))
    joined = own.join(rates, F.col(f"doc.{source_col}").cast("string").eqNullSafe(F.col("of")))
    return joined.withColumn("copies", copies_to_take(F.col("rate"), F.col(f"doc.{id_col}").cast("string"), seed))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as it is taken.

    See source_rates for weights and options. Null and empty texts count no words, but are taken at
    their source's rate. Rows of one id, or without an id, are all taken equally often within
    their source. An empty table gives an empty mix.
    """
    taken = _with_copies(docs, weights, seed, id_col, source_col, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.expr("sequence(1, copies)"))).select("doc.*")


def cyclic_weights(docs: DataFrame, weights: Sequence[float] = WEIGHTS, source_col: str = "source") -> DataFrame:
    """Source and weight: the given weights in turn, for the sources in the order of their characters, null last."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    sources = placed(sources.withColumn("all", F.lit(0)).withColumn("unknown", F.isnull("source")), "all", ["unknown", "source"])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(turn, (F.col("place") % len(weights)).cast("int")).alias("weight"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of half as many words again takes, repetitions included."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = _with_copies(docs, cyclic_weights(docs), 0, "doc_id", "source").withColumn("size", word_count(F.col("doc.text")))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
