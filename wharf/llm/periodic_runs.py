"""Stretches of text in which the same few words follow each other again and again.

A run has period q if words q apart are identical, and it ends where a neighbouring word
breaks that. A run of at least `repeats` periods holds, for its period, a point of a regular
grid and the word one period on, so comparing grid points finds every run: n/q points for
period q, a harmonic sum over all periods. How far the agreement reaches to the right and to
the left is the longest common extension (LCE) of two places.

An LCE first compares a few words, until both places stand on a difference cover, a small set
of residues in which every distance occurs. From there on it looks at whole blocks: only the
suffixes on the cover are sorted, and the minimum of the common blocks of neighbours between
two suffixes, read from a sparse table, says how many they share. The words of the first
different block are compared one by one again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.words import Words, chunks, mix

SHORTEST = 6
"""Words that a run has at least."""
REPEATS = 4
"""Periods that a run has at least."""

BLOCK = 21
#: Residues modulo BLOCK between which every distance modulo BLOCK occurs.
COVER = np.array([0, 1, 4, 14, 16])

#: For each distance the residue of the cover from which another one is that far.
_FROM = np.array([next(x for x in COVER if (x + d) % BLOCK in COVER) for d in range(BLOCK)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Number of equal words from the places a and b on, up to `most` (at most BLOCK)."""
    same = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    for k in range(BLOCK):
        left = left[most[left] > k]
        left = left[words[a[left] + k] == words[b[left] + k]]
        if not len(left):
            break
        same[left] += 1
    return same


def _ranks(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes at the given places by their first 1, 2, 4, ... blocks, until all differ.

    Places one block apart follow each other in `at`. The order of blocks is that of their hashes.
    """
    padded = np.concatenate((words, np.zeros(BLOCK, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    for k in range(BLOCK):
        total = total * _BASE + padded[at + k]
    ranks, step = [np.unique(mix(total), return_inverse=True)[1]], 1
    while ranks[-1].max() + 1 < len(at):
        later = ranks[-1][np.minimum(np.arange(len(at)) + step, len(at) - 1)]
        ranks.append(np.unique(ranks[-1] * len(at) + later, return_inverse=True)[1])
        step *= 2
    return ranks


def _equal_blocks(words: np.ndarray, text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal whole blocks from the places a and b on, which all lie on the cover."""
    wanted = np.zeros(text[-1] + 1, bool)
    wanted[text[a]] = True
    at = np.concatenate([np.arange(r, len(words), BLOCK) for r in COVER])
    # The value after a text ends its suffixes, so it takes part as well.
    at = at[wanted[text[at]] | wanted[text[at - 1]]]
    slot = np.zeros(len(words), np.int64)
    slot[at] = np.arange(len(at))
    *ranks, final = _ranks(words, at)
    order = np.empty(len(at), np.int64)
    order[final] = np.arange(len(at))
    x, y = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(x), np.int64)
    for level in reversed(range(len(ranks))):
        more = (ranks[level][x] == ranks[level][y]).astype(np.int64) << level
        shared, x, y = shared + more, x + more, y + more
    first, second = final[slot[a]], final[slot[b]]
    low, high = np.minimum(first, second), np.maximum(first, second)
    level = np.frexp(high - low)[1] - 1
    out = np.zeros(len(a), np.int64)
    # The levels of the sparse table are made one after the other; each answers its own pairs.
    for k in range(int(level.max()) + 1):
        if k:
            shared = np.minimum(shared[: -(1 << (k - 1))], shared[1 << (k - 1) :])
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(shared[low[here]], shared[high[here] - (1 << k)])
    return out


def common_extension(words: np.ndarray, text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words from the places a and b (a < b) of one text on.

    words: hashes of the words of several texts, each between two values that occur nowhere
    else. text: number of the text of each word, ascending.
    """
    shift = (_FROM[(b - a) % BLOCK] - a) % BLOCK
    same = _equal_words(words, a, b, shift)
    on = np.flatnonzero(same == shift)
    if len(on):
        # Most pairs end within a block, and need no order of suffixes.
        block = np.full(len(on), BLOCK)
        same[on] += _equal_words(words, a[on] + shift[on], b[on] + shift[on], block)
        on = on[same[on] == shift[on] + BLOCK]
    if len(on):
        same[on] = shift[on] + BLOCK * _equal_blocks(words, text, a[on] + shift[on], b[on] + shift[on])
        same[on] += _equal_words(words, a[on] + same[on], b[on] + same[on], np.full(len(on), BLOCK))
    return same


def find_runs(words: np.ndarray, text: np.ndarray, longest: int, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """Start, end (exclusive) and smallest period of every run, a row for each, in that order.

    words, text: see common_extension. longest: number of words of the longest text.
    """
    places, periods = [], []
    for q in range(1, longest // repeats + 1):
        step = max(shortest, repeats * q) - q
        hit = np.flatnonzero(words[:-q:step] == words[q::step])
        if len(hit):
            places.append(hit * step)
            periods.append(np.full(len(hit), q))
    if not places:
        return np.zeros((0, 3), np.int64)
    at, q = np.concatenate(places), np.concatenate(periods)
    end = at + q + common_extension(words, text, at, at + q)
    last = len(words) - 1
    start = at - common_extension(words[::-1], text[-1] - text[::-1], last - (at + q - 1), last - (at - 1))
    found = np.stack((start, end, q), 1)[end - start >= np.maximum(shortest, repeats * q)]
    found = found[np.lexsort(found.T[::-1])]
    # A run is also found by multiples of its period.
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    return found[first]


def _join(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    index = np.flatnonzero(kept)
    row = words.row[index]
    follows = np.zeros(len(index), bool)
    follows[:-1] = row[1:] == row[:-1]
    edge = np.zeros(len(words.data) + 2, np.int8)
    edge[words.starts[index]] = 1
    # Where words touch only at the border of two texts, one starts at the byte at which another ends.
    edge[words.ends[index] + follows] -= 1
    copied = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
    body = words.data.copy()
    body[words.ends[index[follows]]] = 0x20
    widths = np.bincount(row, words.ends[index] - words.starts[index] + follows, len(words.first) - 1)
    offsets = np.concatenate(([0], np.cumsum(widths))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(widths), [None, pa.py_buffer(offsets), pa.py_buffer(body[copied])])


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _runs_of_texts(batches: Iterator[pa.RecordBatch], shortest: int, repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, column in chunks(batch["text"]):
            words = Words(column)
            count = np.diff(words.first)
            # A value of its own stands before every text and after the last one.
            place = np.arange(len(words.row)) + words.row + 1
            spaced = mix(np.arange(len(words.row) + len(count) + 1, dtype=np.uint64) + np.uint64(1))
            spaced[place] = words.hashes()
            text = np.repeat(np.arange(len(count)), count + 1)
            runs = find_runs(spaced, np.append(text, len(count) - 1), int(count.max(initial=0)), shortest, repeats)
            start, end, period = runs.T
            edge = np.zeros(len(spaced) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.subtract.at(edge, end, 1)
            owner = text[start]
            local = start - (words.first[owner] + owner + 1)
            items = pa.StructArray.from_arrays([pa.array(local), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(count) + 1)), pa.int32()), items)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(column)), pa.array(count.astype(np.int64)), lists.cast(_RUNS), _join(words, np.cumsum(edge)[place] == 0)],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and what is left if each keeps only its first period.

    Words are separated by spaces, tabs and line breaks. A run has at least `shortest` words and
    `repeats` (2 or more) periods. Returns doc_id, n_words, runs (start, length and period in
    words, by start, then period) and collapsed: the words that no run contains after its first
    period, joined by one space.

    Rows are judged one by one, so repeated rows give equal results. Null, empty and short texts
    have no runs, and collapsed is empty if there are no words. Other columns are ignored.
    """
    if repeats < 2 or shortest < 1:
        raise ValueError("a run has at least two periods and one word")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(
        lambda b: _runs_of_texts(b, shortest, repeats),
        "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )


def longest_runs(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one of the smaller period.
    exponent_milli is the number of periods in thousandths. Without runs the four values of
    the longest one are null.
    """
    found = periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
