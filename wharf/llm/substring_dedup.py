"""Removal of long word sequences that an earlier document already has.

Every run of `window` words is compared with every other one in the corpus. Consecutive
windows that share a minimiser, the smallest hash among their short word runs, travel as
one packed string to the minimiser's bucket. Equal windows have equal minimisers, so they
meet in one bucket, where sorting the windows puts equal ones side by side. Only strings
whose minimiser more than one document has can hold a repeat, so only those travel.

Packed strings that repeat within a batch are sent once with the list of their documents,
so that a text copied many times does not fill one bucket. Windows of minimisers that very
many documents have are dealt out by their own digests and counted before they travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.tables import written
from wharf.llm.words import Words, chunks

WINDOW = 50
MINIMISER_WORDS = 8

#: Occurrences from which a minimiser's windows are spread over all tasks.
FREQUENT = 2000

_MOST_FREQUENT = 10_000  # no more minimisers than this can be frequent
_SPREAD = 16  # tasks that share the places of one frequent window

_PACKED = "minimiser bigint, words string, docs array<bigint>, starts array<int>"
_PIECES = "doc_id bigint, piece array<int>"
_RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    k = 1
    while 2 * k <= width:
        x = np.minimum(x[:-k], x[k:])
        k *= 2
    return np.minimum(x[: len(x) - (width - k)], x[width - k :]) if width > k else x


def _one_space(words: Words, first: int, last: int) -> bytes:
    """Words first to last - 1, joined by one space."""
    if first >= last:
        return b""
    a, b = words.starts[first], words.ends[last - 1]
    if (words.starts[first + 1 : last] - words.ends[first : last - 1] == 1).all():
        return words.data[a:b].tobytes().translate(_AS_SPACE)
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[first:last], words.ends[first:last]))


#: Between two words one byte apart stands a single separator.
_AS_SPACE = bytes(0x20 if 0x09 <= c <= 0x0D else c for c in range(256))


def _super_kmers(words: Words, window: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-last word of each run of windows with one minimiser, and the minimiser."""
    lowest = _sliding_min(words.runs(words.hashes(), short), window - short + 1)
    inside = words.whole(window)
    lowest = lowest[: len(inside)]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (lowest[1:] != lowest[:-1]) | (words.row[1 : len(inside)] != words.row[: len(inside) - 1])
    first = np.flatnonzero(new)
    # The last window of a run ends with the text or before the next run's.
    reach = np.append(first[1:], len(inside))[: len(first)]
    last = np.minimum(reach, words.first[words.row[first] + 1] - window + 1) + window - 1
    return first, last, lowest[first].view(np.int64)


def _minimisers(batches: Iterator[pa.RecordBatch], window: int, short: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in chunks(batch["text"]):
            words = Words(text)
            if len(words.starts) >= window:
                first, _, key = _super_kmers(words, window, short)
                docs = batch["doc_id"].slice(at, len(text)).take(pa.array(words.row[first]))
                yield pa.RecordBatch.from_arrays([pa.array(key), docs], ["minimiser", "doc_id"])


def _pack(batches: Iterator[pa.RecordBatch], window: int, short: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch["shared"].is_valid())
        for at, text in chunks(batch["text"]):
            words = Words(text)
            if len(words.starts) < window:
                continue
            first, last, lowest = _super_kmers(words, window, short)
            shared = np.isin(lowest, batch["shared"].slice(at, len(text)).flatten().to_numpy())
            first, last, lowest = first[shared], last[shared], lowest[shared]
            if not len(first):
                continue
            packed = pa.array([_one_space(words, a, b) for a, b in zip(first, last)], pa.binary()).dictionary_encode()
            code = packed.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            parts = pa.array(np.append(np.searchsorted(code[order], np.arange(len(packed.dictionary))), len(order)), pa.int32())
            docs = batch["doc_id"].slice(at, len(text)).to_numpy(zero_copy_only=False)[words.row[first]][order]
            key = np.zeros(len(packed.dictionary), np.int64)
            key[code] = lowest
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key),
                    packed.dictionary.cast(pa.string()),
                    pa.ListArray.from_arrays(parts, pa.array(docs.astype(np.int64))),
                    pa.ListArray.from_arrays(parts, pa.array((first - words.first[words.row[first]])[order].astype(np.int32))),
                ],
                ["minimiser", "words", "docs", "starts"],
            )


def _windows(batches: Iterator[pa.RecordBatch], window: int, short: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Digest and place of every window whose minimiser is frequent."""
    for batch in batches:
        for at, text in chunks(batch["text"]):
            words = Words(text)
            if len(words.starts) < window:
                continue
            first, last, lowest = _super_kmers(words, window, short)
            chosen = np.isin(lowest, frequent)
            places = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(first[chosen], last[chosen])] or [first[:0]])
            digests = [hashlib.blake2b(_one_space(words, a, a + window), digest_size=16).digest() for a in places]
            docs = batch["doc_id"].slice(at, len(text)).take(pa.array(words.row[places]))
            starts = (places - words.first[words.row[places]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), docs, pa.array(starts)], ["digest", "doc_id", "start"])


def _frequent_repeats(texts: DataFrame, window: int, short: int, frequent: np.ndarray) -> DataFrame:
    """Windows with frequent minimisers that a smaller document also has, as word ranges."""
    found = written(texts.mapInArrow(lambda b: _windows(b, window, short, frequent), "digest binary, doc_id bigint, start int"), "frequent-windows")
    lowest = found.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    lowest = lowest.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    later = found.withColumn("spread", F.pmod("doc_id", F.lit(_SPREAD)).cast("int")).join(lowest, ["digest", "spread"]).where("doc_id > low")
    return later.select("doc_id", F.array("start", F.col("start") + window).alias("piece"))


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole runs of equal keys, from batches sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        ready = held
        if batch is None:
            held = []
        elif not batch.num_rows:
            continue
        else:
            keys = batch[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut == 0 and held and held[-1][key][-1].as_py() == keys[-1]:
                held.append(batch)
                continue
            ready, held = [*held, batch.slice(0, cut)], [batch.slice(cut)]
        if ready:
            yield pa.Table.from_batches(ready)


def _smallest_doc(strings: list[str], docs: list[int], window: int) -> list[np.ndarray]:
    """For each window of each string, the smallest document that has the same window."""
    found, rows, places = [], [], []
    for row, string in enumerate(strings):
        words = string.split(" ")
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.append(0, ends[:-1])
        n = len(words) - window + 1
        found += [string[a:b] for a, b in zip(starts[:n].tolist(), (ends[window - 1 :] - 1).tolist())]
        rows += [row] * n
        places += range(n)
    least = [np.empty(len(s.split(" ")) - window + 1, np.int64) for s in strings]
    order = sorted(range(len(found)), key=found.__getitem__)
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and found[order[j]] == found[order[i]]:
            j += 1
        low = min(docs[rows[k]] for k in order[i:j])
        for k in order[i:j]:
            least[rows[k]][places[k]] = low
        i = j
    return least


def _find_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word ranges of documents covered by windows that a smaller document also has."""
    for table in by_key(batches, "minimiser"):
        keys = table["minimiser"].to_numpy()
        edges = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
        owners = np.append(0, np.cumsum(pa.compute.list_value_length(table["docs"]).to_numpy()))
        out: list[tuple[int, list[int]]] = []
        for a, b in zip(edges[:-1], edges[1:]):
            if owners[b] - owners[a] < 2:
                continue
            part = table.slice(a, b - a)
            strings: dict[str, tuple[list[int], list[int]]] = {}
            for string, docs, starts in zip(*(part[c].to_pylist() for c in ("words", "docs", "starts"))):
                held = strings.setdefault(string, ([], []))
                held[0].extend(docs)
                held[1].extend(starts)
            if len({d for docs, _ in strings.values() for d in docs}) < 2:
                continue
            if len(strings) == 1:
                least = [np.array([min(docs)]) for docs, _ in strings.values()]
            else:
                least = _smallest_doc(list(strings), [min(docs) for docs, _ in strings.values()], window)
            for (string, (docs, starts)), low in zip(strings.items(), least):
                most, n = low.max(), string.count(" ") + 1
                for doc, start in zip(docs, starts):
                    if doc > most:
                        out.append((doc, [start, start + n]))
                    elif len(low) > 1 and (hit := low < doc).any():
                        edge = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
                        out += [(doc, [start + int(x), start + int(y) - 1 + window]) for x, y in zip(edge[::2], edge[1::2])]
            if len(out) > 50_000:
                yield _rows(out, _PIECE_TYPE)
                out = []
        if out:
            yield _rows(out, _PIECE_TYPE)


_PIECE_TYPE = pa.schema([("doc_id", pa.int64()), ("piece", pa.list_(pa.int32()))])


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _remove(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in chunks(batch["text"]):
            words = Words(text)
            pieces = batch["pieces"].slice(at, len(text)).to_pylist()
            total, removed, digests, kept = np.diff(words.first), [], [], []
            for row, ranges in enumerate(pieces):
                a, b = words.first[row], words.first[row + 1]
                if ranges:
                    stay = np.ones(b - a + 1, bool)
                    for x, y in ranges:
                        stay[x:y] = False
                    index = np.flatnonzero(stay[:-1]) + a
                    left = b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[index], words.ends[index]))
                    removed.append(int(b - a - len(index)))
                else:
                    left = _one_space(words, a, b)
                    removed.append(0)
                digests.append(hashlib.sha256(left).hexdigest())
                kept.append(left if with_text else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(at, len(text)),
                    pa.array(total.astype(np.int64)),
                    pa.array(removed, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
            )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    minimiser_words: int = MINIMISER_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_text: bool = True,
    frequent: int = FREQUENT,
) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller id.

    Words are separated by spaces, tabs and line breaks. Windows are judged on the given
    texts, not on what is left of them. Returns doc_id, n_words, n_removed, kept_sha256 and
    kept, the words left joined by one space (null unless `with_text`).

    A null or empty text has no words. Rows with one id count as one document, so they do
    not remove each other's words. A row without an id keeps all its words and removes none.
    Texts shorter than the window are kept. Other columns are ignored.
    """
    if not 0 < minimiser_words <= window:
        raise ValueError("minimiser_words must be between 1 and window")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = texts.where("doc_id is not null")
    owned = known.mapInArrow(lambda b: _minimisers(b, window, minimiser_words), "minimiser bigint, doc_id bigint")
    shared = owned.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("times"))
    shared = written(shared.where("low < high").select("minimiser", "times"), "shared-minimisers")
    often = max(frequent, (shared.agg(F.sum("times")).first()[0] or 0) // _MOST_FREQUENT)
    spread = np.array([r["minimiser"] for r in shared.where(F.col("times") > often).collect()], np.int64)
    by_doc = (
        owned.join(shared.where(F.col("times") <= often).select("minimiser"), "minimiser")
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.collect_set("minimiser").alias("shared"))
    )
    same_doc = F.col("doc_id") == F.col("of_doc")
    # Both joins take the texts in the same way, so Spark shuffles them once for the two.
    packed = (
        texts.join(by_doc, same_doc, "left")
        .select("doc_id", "text", "shared")
        .mapInArrow(lambda b: _pack(b, window, minimiser_words), _PACKED)
    )
    pieces = (
        packed.repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(lambda b: _find_repeats(b, window), _PIECES)
    )
    if len(spread):
        pieces = pieces.union(_frequent_repeats(known, window, minimiser_words, spread))
    pieces = pieces.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("piece").alias("pieces"))
    both = texts.join(pieces, same_doc, "left").select("doc_id", "text", "pieces")
    return both.mapInArrow(lambda b: _remove(b, with_text), _RESULT)


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages of 50 words or more leave of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs, with_text=False).drop("kept")
