"""From raw documents to training samples in five stages.

Toxic documents go, one of each group of near duplicates stays, documents with benchmark
passages go, live secrets are masked, and what is left is cut into sampled pieces. Each stage
takes what the one before it kept. The first four return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.decontaminate import drop_contaminated
from wharf.llm.jaccard_join import drop_near_duplicates
from wharf.llm.piece_sampling import model_path, sample_pieces
from wharf.llm.secret_scan import mask_secrets
from wharf.llm.tables import written
from wharf.llm.toxicity import drop_toxic, train_sentence_model


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted to the labels does not call toxic."""
    return drop_toxic(docs, train_sentence_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most runs of five words."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret that few sources share."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def sample_segmentations(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Different sampled segmentations of every document into vocabulary pieces."""
    return sample_pieces(docs, model_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secrets", mask_live_secrets),
    ("pieces", sample_segmentations),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in data_dir, each written before the next one starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
