"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with one set of n-grams form a class, of which one member is compared. Classes
that share a band of MinHash values meet in a bucket. There, values are compared a few at a
time, and a pair is dropped once the chance that it reaches the threshold, given the
matches so far, falls below a tolerance. What is left joins classes into clusters, in which
every pair is verified by its n-grams.

Pairs are counted where they are compared and never become rows, so a group of many near
copies costs one row for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.components import connected_components
from wharf.llm.substring_dedup import by_key
from wharf.llm.tables import written
from wharf.llm.words import Words, chunks, mix

WORDS = 5
THRESHOLD = 0.8

#: Chance of reaching the threshold below which a pair is dropped.
TOLERANCE = 1e-4

_BANDS, _ROWS = 32, 4
_STEP = 32  # values compared between two decisions
_BLOCK = 3000  # classes compared with each other at once

_PARAMETERS = np.random.default_rng(7).integers(0, 1 << 32, (2, _BANDS * _ROWS), dtype=np.uint32)


def ngram_sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts in turn, sorted in each, and where each text's begin.

    A text of fewer words, but not none, has one n-gram of all its words.
    """
    words = Words(text)
    hashes, count = words.hashes(), np.diff(words.first)
    whole = words.whole(n)
    grams, row = words.runs(hashes, n)[whole], words.row[: len(whole)][whole]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        own = [words.runs(hashes[words.first[i] : words.first[i + 1]], count[i])[0] for i in short]
        grams, row = np.append(grams, np.array(own, np.uint64)), np.append(row, short)
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[new], row[new]
    return grams, np.searchsorted(row, np.arange(len(text) + 1))


def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Digest of the n-gram set, low bytes of the MinHash values and band hashes of each text."""
    for batch in batches:
        for at, text in chunks(batch["text"]):
            grams, first = ngram_sets(text, n)
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            values, starts = (grams >> np.uint64(32)).astype(np.uint32), first[full]
            least = np.empty((len(full), _BANDS * _ROWS), np.uint32)
            for k, (a, b) in enumerate(_PARAMETERS.T):
                least[:, k] = np.minimum.reduceat((values ^ b) * (a | np.uint32(1)), starts)
            bands = np.zeros((len(full), _BANDS), np.uint64) + np.arange(_BANDS, dtype=np.uint64)
            for k in range(_ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + least[:, k::_ROWS])
            digests = [hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest() for a, b in zip(starts, first[full + 1])]
            # The top byte of a minimum is nearly always 0, the lowest is evenly spread.
            low = np.ascontiguousarray(least.astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(at, len(text)).take(pa.array(full)),
                    pa.array(digests, pa.binary()),
                    pa.array([x.tobytes() for x in low], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * _BANDS), pa.array(bands.ravel().view(np.int64))),
                ],
                ["doc_id", "ngrams", "minhash", "bands"],
            )


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Matches among the values compared so far without which a pair is dropped.

    With every similarity equally likely at first, the chance that it reaches the threshold
    after m matches in n is that of at most m successes in n + 1 trials at the threshold.
    """
    p = threshold + (1 - threshold) / 256  # different minima agree in their lowest byte by chance
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * p**m * (1 - p) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def _alike(one: np.ndarray, others: np.ndarray, needed: list[int]) -> np.ndarray:
    """Indices of the signatures that may reach the threshold with one."""
    left, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for step, least in enumerate(needed):
        part = slice(step * _STEP, (step + 1) * _STEP)
        matches = matches + (others[left, part] == one[part]).sum(axis=1)
        keep = matches >= least
        left, matches = left[keep], matches[keep]
    return left


def _candidates(batches: Iterator[pa.RecordBatch], threshold: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    """Edges that connect, in every bucket, all classes that may be similar.

    A class already connected needs no second proof, so each one is compared only with those
    that are not yet, and a bucket of near copies takes a single sweep.
    """
    needed = [fewest_matches(n, threshold, tolerance) for n in range(_STEP, _BANDS * _ROWS + 1, _STEP)]
    for table in by_key(batches, "bucket"):
        buckets, nodes = table["bucket"].to_numpy(), table["node"].to_numpy()
        signatures = np.frombuffer(b"".join(table["minhash"].to_pylist()), np.uint8).reshape(len(nodes), -1)
        edges = np.append(np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])), len(buckets))
        found: set[tuple[int, int]] = set()
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            left = np.arange(a, b)
            while len(left) > 1:
                reached, left = [left[0]], left[1:]
                while reached and len(left):
                    one = reached.pop()
                    near = _alike(signatures[one], signatures[left], needed)
                    found.update((int(nodes[one]), int(x)) for x in nodes[left[near]])
                    reached.extend(left[near].tolist())
                    left = np.delete(left, near)
        if found:
            pairs = np.array(list(found), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in chunks(batch["text"]):
            grams, first = ngram_sets(text, n)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(grams.view(np.int64)))
            own = batch.slice(at, len(text))
            yield pa.RecordBatch.from_arrays([own["root"], own["node"], own["copies"], own["blocks"], sets], ["root", "node", "copies", "blocks", "grams"])


def _overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """Number of common values of every two sets."""
    row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, column, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(grams), len(grams)), np.float32), max(64, (4 << 20) // len(grams))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(grams), width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common


def _verify(table: pa.Table, threshold: float) -> pa.Table:
    """Links of every class in a block of a cluster, and the smallest class it leads to there."""
    nodes, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
    sets = [np.asarray(g.values.to_numpy()) for chunk in table["grams"].chunks for g in chunk]
    sizes = np.array([len(g) for g in sets], np.float32)
    common = _overlaps(sets)
    linked = common >= np.float32(threshold - 1e-6) * (sizes[:, None] + sizes[None, :] - common)
    linked &= nodes[:, None] != nodes[None, :]
    if table["one"][0] != table["two"][0]:  # pairs inside a block are counted where it stands alone
        linked &= block[:, None] != block[None, :]
    low, before = nodes.copy(), None
    while before is None or (low != before).any():
        before = low
        low = np.minimum(low, np.array([before[x].min() if x.any() else y for x, y in zip(linked, before)]))
    return pa.table({"node": nodes, "low": low, "links": (linked @ copies).astype(np.int64)})


def similarity_classes(
    docs: DataFrame,
    n: int = WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Class and number of near duplicates of every document.

    Two documents are linked if the Jaccard similarity of their sets of n-word runs is at
    least `threshold`; words are separated by white space. Returns one row for each input row:
    doc_id, class_id (the smallest id among all documents reached over links) and n_links
    (other documents it is linked to, copies included).

    Null and wordless texts, and rows without an id, have no links and are their own class.
    An id must stand for one text; repeated rows count as copies.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = texts.where("doc_id is not null").mapInArrow(
        lambda b: _signatures(b, n), "doc_id bigint, ngrams binary, minhash binary, bands array<bigint>"
    )
    signed = written(signed, "ngram-signatures")
    classes = written(
        signed.groupBy("ngrams").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("minhash").alias("minhash"), F.first("bands").alias("bands")),
        "ngram-classes",
    )
    slots = classes.select("node", F.explode("bands").alias("bucket"))
    crowded = slots.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket")
    meeting = slots.join(crowded, "bucket").join(classes.select("node", "minhash"), "node")
    edges = (
        meeting.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda b: _candidates(b, threshold, tolerance), "a bigint, b bigint")
    )
    clusters = written(connected_components(edges), "ngram-clusters")
    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    members = clusters.join(blocks, "root").join(classes.select("node", "copies"), "node")
    sets = (
        texts.join(members, F.col("doc_id") == F.col("node"))
        .select("root", "node", "copies", "blocks", "text")
        .mapInArrow(lambda b: _sets(b, n), "root bigint, node bigint, copies bigint, blocks int, grams array<bigint>")
        .dropDuplicates(["node"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", "node", "copies", "block", "grams", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    linked = sets.groupBy("root", "one", "two").applyInArrow(lambda t: _verify(t, threshold), "node bigint, low bigint, links bigint")
    linked = written(linked, "ngram-links")
    roots = connected_components(linked.select(F.col("node").alias("a"), F.col("low").alias("b")))
    found = linked.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node", "left")
    by_class = classes.select("ngrams", "node", "copies").join(found, "node", "left")
    by_doc = by_class.select("ngrams", F.coalesce("root", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = texts.select("doc_id").join(signed.select("doc_id").distinct(), "doc_id", "left_anti")
    return (
        signed.select("doc_id", "ngrams").join(by_doc, "ngrams").select("doc_id", "class_id", "n_links")
        .union(alone.select("doc_id", F.col("doc_id"), F.lit(0).cast("bigint")))
    )


def drop_near_duplicates(docs: DataFrame, **parameters) -> DataFrame:
    """The rows and columns of docs, of each class of near duplicates only the smallest id.

    Rows without an id stay, and rows that repeat an id stay or go together. parameters: see
    similarity_classes; ids must be in column doc_id.
    """
    copies = similarity_classes(docs, **parameters).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return similarity_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
