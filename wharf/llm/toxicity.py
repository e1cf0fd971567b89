"""Toxicity of documents by multiple-instance learning.

Labels say which documents are toxic, not where. Each sentence gets a probability from its
words, a document's is that of at least one toxic sentence (noisy-or), and the word weights
are fitted so that the documents' probabilities match their labels. The fitted sentence
scores then show which sentences offend.

A word counts by itself and by its first bytes, so that inflected forms share what is learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import PUNCTUATION, Words, chunks

#: At most so many labelled documents of each class are fitted.
TRAINING_DOCS_PER_CLASS = 4000

_BUCKETS = 1 << 18
_PREFIXES = [None, 4, 5]
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
_SCORES = "doc_id bigint, score double, offending array<struct<sentence:string, score:double>>"


@dataclass
class SentenceModel:
    """Weight of each hashed word feature, and of a sentence without any."""

    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence with a word, and the hashed features of every word."""
    ended = np.cumsum(_SENTENCE_END[words.data])[words.starts]
    new = np.ones(len(ended), bool)
    new[1:] = (ended[1:] != ended[:-1]) | (words.row[1:] != words.row[:-1])
    hashes = words.prefix_hashes(_PREFIXES, fold=True)
    return np.flatnonzero(new), np.stack([(h % np.uint64(_BUCKETS)).astype(np.int32) for h in hashes], axis=1)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in chunks(batch["text"]):
            words = Words(text, PUNCTUATION)
            first, features = _sentences(words)
            sizes = np.diff(np.append(first, len(words.starts))) * len(_PREFIXES)
            of_row = np.searchsorted(first, words.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["toxic"].slice(at, len(text)),
                    pa.ListArray.from_arrays(pa.array(of_row.astype(np.int32)), pa.array(sizes.astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array((words.first * len(_PREFIXES)).astype(np.int32)), pa.array(features.ravel())),
                ],
                ["toxic", "sizes", "features"],
            )


def fit_noisy_or(
    features: np.ndarray, sizes: np.ndarray, sentences: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 60
) -> SentenceModel:
    """Fit sentence weights to document labels.

    features: hashed features of all sentences in turn; sizes: features of each sentence;
    sentences: number of sentences of each document; toxic: its label; weight: documents it
    stands for.
    """
    keep = sentences > 0
    toxic, weight, sentences = toxic[keep], weight[keep] / weight[keep].sum(), sentences[keep]
    starts, docs = np.append(0, np.cumsum(sizes)[:-1]), np.append(0, np.cumsum(sentences)[:-1])
    model, mean, square = np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1)
    model[-1] = -7.0
    for step in range(1, steps + 1):
        z = np.add.reduceat(model[features], starts) + model[-1]
        clean = np.add.reduceat(np.logaddexp(0, z), docs)  # minus the log of the chance of no toxic sentence
        by_doc = weight * np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-6, 500)), 1.0)
        by_sentence = np.repeat(by_doc, sentences) / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.append(np.bincount(features, np.repeat(by_sentence, sizes), _BUCKETS), by_sentence.sum())
        gradient[:-1] += 0.3 / len(toxic)  # what few documents have explains little
        mean, square = 0.8 * mean + 0.2 * gradient, 0.98 * square + 0.02 * gradient**2
        model -= 0.3 * (mean / (1 - 0.8**step)) / (np.sqrt(square / (1 - 0.98**step)) + 1e-5)
        model[:-1] = np.maximum(model[:-1], 0)  # no word excuses another
    return SentenceModel(model[:-1].astype(np.float32), float(model[-1]))


def train_sentence_model(
    docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS_PER_CLASS, id_col: str = "doc_id", text_col: str = "text"
) -> SentenceModel:
    """Fit a sentence model on up to `most` labelled documents of each class.

    labels: doc_id and toxic (0 or 1); rows with a null are left out. The documents fitted
    are those with the smallest hash of their id, weighted to the classes' shares. Without
    both classes, no document is ever called toxic.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).where("labelled is not null and toxic in (0, 1)")
    count = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(count) < 2:
        return SentenceModel(np.zeros(_BUCKETS, np.float32), -50.0)
    order = (F.xxhash64("labelled"), "labelled")
    chosen = known.where("toxic = 1").orderBy(*order).limit(most).union(known.where("toxic = 0").orderBy(*order).limit(most))
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("toxic", "text")
        .mapInArrow(_examples, "toxic int, sizes array<int>, features array<int>")
        .toArrow()
    )
    toxic = rows["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return SentenceModel(np.zeros(_BUCKETS, np.float32), -50.0)
    flat = {c: np.concatenate([x.flatten().to_numpy() for x in rows[c].chunks]) for c in ("sizes", "features")}
    sentences = pa.compute.list_value_length(rows["sizes"]).to_numpy()
    weight = np.where(toxic, count[1] / toxic.sum(), count[0] / (~toxic).sum())
    return fit_noisy_or(flat["features"], flat["sizes"], sentences, toxic, weight)


def _score(batches: Iterator[pa.RecordBatch], model: SentenceModel, offends: float | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in chunks(batch["text"]):
            words = Words(text, PUNCTUATION)
            if len(words.starts):
                first, features = _sentences(words)
                z = np.add.reduceat(model.weights[features].sum(axis=1, dtype=np.float64), first) + model.bias
            else:
                first, z = np.zeros(0, np.int64), np.zeros(0)
            total = np.append(0, np.cumsum(np.logaddexp(0, z)))
            of_row = np.searchsorted(first, words.first)
            score = -np.expm1(-(total[of_row[1:]] - total[of_row[:-1]]))
            found: list[list[dict]] = [[] for _ in range(len(text))]
            if offends is not None:
                last = np.append(first[1:], len(words.starts)) - 1
                for i in np.flatnonzero(1 / (1 + np.exp(-np.clip(z, -50, 50))) >= offends):
                    sentence = words.data[words.starts[first[i]] : words.ends[last[i]]].tobytes().decode("utf-8", "replace")
                    found[words.row[first[i]]].append({"sentence": sentence, "score": float(1 / (1 + np.exp(-z[i])))})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(text)), pa.array(np.clip(score, 0, 1)), pa.array(found, _OFFENDING)],
                ["doc_id", "score", "offending"],
            )


_OFFENDING = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))


def score_toxicity(
    docs: DataFrame, model: SentenceModel, offends: float | None = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Toxicity of every document and the sentences behind it.

    Returns doc_id, score (0 to 1) and offending, the sentences that score `offends` or more,
    in text order (none if `offends` is None). Sentences end at full stops, question and
    exclamation marks and line breaks. Null, empty and wordless texts score 0. Repeated rows
    are scored one by one; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(lambda batches: _score(batches, model, offends), _SCORES)


def _keep_clean(batches: Iterator[pa.RecordBatch], model: SentenceModel, text_col: str, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            text = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), batch[text_col]], ["doc_id", "text"])
            score = np.concatenate([scored["score"].to_numpy() for scored in _score(iter([text]), model, None)])
            yield batch.filter(pa.array(score < least))


def drop_toxic(docs: DataFrame, model: SentenceModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows and columns of docs whose text scores below `least`; the text must be a string."""
    return docs.mapInArrow(lambda batches: _keep_clean(batches, model, text_col, least), docs.schema)


def in_held_out_fold(doc_id: str) -> Column:
    """Every fifth document by the checksum of its id, kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its toxic sentences, by a model that never saw the held-out fold's labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_sentence_model(docs, labels.where(~in_held_out_fold("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", in_held_out_fold("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
