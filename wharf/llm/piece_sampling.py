"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

A text has many segmentations. The k drawn for it are all different, each drawn in proportion
to its probability among those left. They are the k largest after adding Gumbel noise to every
log probability, found without listing them: the search keeps regions of segmentations that
share a beginning, knows how much probability each holds, and so can draw the largest value in
a region before looking inside. It opens the region with the largest value again and again.

The noise depends only on the seed, the row's key and the place in the text, so results do not
change with the number of partitions.

Pieces never span certain pairs of characters. Texts are cut there, and each distinct stretch
of a batch is analysed once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import chunks, mix

SAMPLES = 2
MODEL = "piece_bpe_32k.model"

_PER_CODE = 5.0  # about minus the log probability of a code point; keeps weights near 1
_UNLIKELY = 1e-12  # regions below this are opened only for texts that have too few others
_SPACE = 0x2581  # stands for a space in pieces
_GOLD = np.uint64(0x9E3779B97F4A7C15)
_RESULT = "doc_id bigint, sample int, pieces array<int>, log_prob double, log_inclusion double"


@dataclass
class Vocabulary:
    """Pieces as a tree of code points.

    first: the node that each code point leads to from the root, else 0. known: by hash,
    whether a branch exists. branches: sorted parent node << 21 | code point; children: the node each leads to. piece
    and log_prob: what ends at a node, else -1. byte_pieces: piece of each byte. joined: by
    hash, whether two code points stand side by side in a piece. other: log probability of a
    code point that only bytes can write.
    """

    first: np.ndarray
    known: np.ndarray
    branches: np.ndarray
    children: np.ndarray
    piece: np.ndarray
    log_prob: np.ndarray
    byte_pieces: np.ndarray
    joined: np.ndarray
    other: float
    longest: int


def _slot(branch: np.ndarray) -> np.ndarray:
    return (branch.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.uint32) * np.uint32(0x9E3779B1) ^ b.astype(np.uint32) * np.uint32(0x85EBCA6B)) >> np.uint32(12)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model with byte fallback, identity normalisation and a leading space.

    Unigram models have log probabilities. Merge models only rank their pieces, by whole
    numbers, and the probability is taken as falling with the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    byte_pieces = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_pieces)):
        raise ValueError(f"{model_file} has no pieces for bytes")
    score = np.array([model.get_score(i) for i in ids])
    if (score == np.round(score)).all():
        score = -np.log(3 + np.argsort(np.argsort(-score, kind="stable")))
        score -= np.log(np.exp(score).sum())
    nodes, piece, log_prob, joined = {}, [-1], [-np.inf], np.zeros(1 << 20, bool)
    for i, value in zip(ids, score):
        codes, node = [ord(c) for c in model.id_to_piece(i)], 0
        for code in codes:
            key = node << 21 | code
            if key not in nodes:
                nodes[key] = len(piece)
                piece.append(-1)
                log_prob.append(-np.inf)
            node = nodes[key]
        piece[node], log_prob[node] = i, value
        joined[_pair(np.array(codes[:-1], np.uint32), np.array(codes[1:], np.uint32))] = True
    branches = np.array(sorted(nodes))
    roots = branches[branches < 1 << 21]
    first = np.zeros(int(roots.max()) + 2, np.int64)
    first[roots] = [nodes[k] for k in roots.tolist()]
    known = np.zeros(1 << 20, bool)
    known[_slot(branches)] = True
    return Vocabulary(
        first, known, branches, np.array([nodes[k] for k in branches.tolist()]), np.array(piece, np.int32), np.array(log_prob), np.array(byte_pieces, np.int32),
        joined, float(score.min() - 10), max(len(model.id_to_piece(i)) for i in ids),
    )


def _order(numbers: np.ndarray) -> np.ndarray:
    """A stable order of numbers from 0 on; small ones are sorted by their digits, which is quicker."""
    return np.argsort(numbers.astype(np.uint16) if len(numbers) and numbers.max() < 1 << 16 else numbers, kind="stable")


class Lattice:
    """All segmentations of some stretches of code points.

    A node is a place before a code point; its edge k is the piece of the next k + 1 code
    points. odds: probability of each of a node's edges in a random segmentation; chance: the
    same added up.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary):
        """ends: for each code point, where its stretch ends."""
        n = len(codes)
        node = vocabulary.first[np.minimum(codes, len(vocabulary.first) - 1)]
        active = np.flatnonzero(node)
        node, found = node[active], []
        while len(active):
            found.append((active, node))
            inside = active + len(found) < ends[active]
            active, node = active[inside], node[inside]
            key = node << 21 | codes[active + len(found)]
            likely = vocabulary.known[_slot(key)]
            active, key = active[likely], key[likely]
            at = np.minimum(np.searchsorted(vocabulary.branches, key), len(vocabulary.branches) - 1)
            hit = vocabulary.branches[at] == key
            active, node = active[hit], vocabulary.children[at[hit]]
        self.width = max(1, len(found))
        weight = np.zeros((n, self.width))
        self.piece = np.full((n, self.width), -1, np.int32)
        for k, (active, node) in enumerate(found):
            self.piece[active, k], weight[active, k] = vocabulary.piece[node], np.exp(vocabulary.log_prob[node] + _PER_CODE * (k + 1))
        weight[self.piece[:, 0] < 0, 0] = np.exp(vocabulary.other + _PER_CODE)
        # Weights of all ways to the end, from the ends of the stretches to their starts, all stretches at a time.
        left = ends - np.arange(n)
        order = _order(left)
        edges = np.append(np.searchsorted(left[order], np.arange(1, (left.max() if n else 0) + 1)), n)
        total = np.zeros(n + 1 + self.width)
        self.chance = np.ones((n, self.width))
        for distance, (a, b) in enumerate(zip(edges[:-1], edges[1:]), 1):
            at = order[a:b]
            width = min(distance, self.width)
            after = total[at[:, None] + np.arange(1, width + 1)]
            if distance <= width:
                after[:, distance - 1] = 1  # the stretch ends here, whatever stands behind it
            so_far = np.cumsum(weight[at, :width] * after, axis=1)
            total[at] = so_far[:, -1]
            self.chance[at, :width] = so_far / so_far[:, -1:]
            weight[at, :width] *= after / so_far[:, -1:]
            weight[at, width:] = 0
            if distance % 32 == 0 and distance > self.width:  # only ratios count, so keep them in range
                total[at[:, None] + np.arange(self.width)] /= total[at][:, None]
        self.odds = weight

    def others(self, node: np.ndarray, edge: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Probability of all edges of each node but one, which has the given share."""
        rest = 1 - share
        close = np.flatnonzero(rest < 1e-6)  # too little is left of the digits here
        odds = self.odds[node[close]]
        odds[np.arange(len(close)), edge[close]] = 0
        rest[close] = odds.sum(axis=1)
        return rest


def _seeded(x: np.ndarray, *parts: np.ndarray | int) -> np.ndarray:
    """64-bit values that depend on x and all parts."""
    for part in parts:
        x = mix((x + np.asarray(part).astype(np.uint64)) * _GOLD + np.uint64(1))
    return x


def _uniform(x: np.ndarray, *parts: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on x and all parts."""
    return ((_seeded(x, *parts) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _largest_below(bound: np.ndarray, log_mass: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Largest noisy value in regions of given log probability, knowing that it is below a bound."""
    with np.errstate(over="ignore", divide="ignore"):
        return np.where(np.isfinite(log_mass), log_mass - np.log(np.exp(log_mass - bound) - np.log(uniform)), -np.inf)


def _stretches(codes: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Starts of the stretches that no piece leaves; first: where texts start."""
    new = np.ones(len(codes), bool)
    new[1:] = ~vocabulary.joined[_pair(codes[:-1], codes[1:])]
    new[first[first < len(codes)]] = True
    return np.flatnonzero(new)


def _distinct(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of one stretch of each kind, and the kind of every stretch."""
    sizes = np.diff(np.append(starts, len(codes)))
    place = (np.arange(len(codes)) - np.repeat(starts, sizes)).astype(np.uint64)
    values = (codes.astype(np.uint64) + np.uint64(1)) * _GOLD
    values = (values ^ values >> np.uint64(29)) * (place * np.uint64(2) + np.uint64(1))
    values ^= values >> np.uint64(32)
    sums = [np.add.reduceat(values, starts), np.add.reduceat(values * values, starts)]
    _, one, kind = np.unique(sums[0], return_index=True, return_inverse=True)
    if (sums[1][one][kind] != sums[1]).any():  # two kinds share a hash
        return np.arange(len(starts)), np.arange(len(starts))
    return one, kind


@dataclass
class _Paths:
    """One segmentation of each text: edges in text order, and the regions that branch off them."""

    node: np.ndarray
    edge: np.ndarray
    unit: np.ndarray  # stretch of each edge
    text: np.ndarray
    before: np.ndarray  # log probability of the text's edges before this one
    used: np.ndarray  # edges of this place already taken, as bits
    value: np.ndarray  # largest noisy value of the region that leaves the path here
    log: np.ndarray  # log probability of this edge


def _walk(lattice: Lattice, node: np.ndarray, end: np.ndarray, unit: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw edges from a node to the end of each stretch: nodes, edges and stretches in order."""
    steps, at, count = [], np.arange(len(node)), np.zeros(len(node), np.int64)
    node = node.copy()
    while len(at):
        here = node[at]
        u = _uniform(seeds[at], end[at] - here)
        edge = np.minimum((lattice.chance[here] >= u[:, None]).argmax(axis=1), end[at] - here - 1)
        steps.append((at, here, edge))
        count[at] += 1
        here = here + edge + 1
        node[at] = here
        at = at[here < end[at]]
    first = np.cumsum(count) - count
    nodes, edges = np.empty(int(count.sum()), np.int64), np.empty(int(count.sum()), np.int64)
    for i, (at, here, edge) in enumerate(steps):
        nodes[first[at] + i], edges[first[at] + i] = here, edge
    return nodes, edges, np.repeat(unit, count)


def sample_texts(
    text: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, k: int, seed: int = 0, unlikely: float = _UNLIKELY
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Up to k different segmentations of every text, likelier ones first as a rule.

    Returns for each round: the texts that have a sample, the number of pieces of each, all
    pieces in turn, the log probability and the log chance to be among the k. Regions less
    probable than `unlikely` stay closed at first. Texts that then have fewer than k samples
    are drawn again with all regions open.
    """
    texts = [" " + t if t else "" for t in text.to_pylist()]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    first = np.cumsum([0, *map(len, texts)])
    plain, codes = codes, np.where(codes == 0x20, _SPACE, np.where(codes == _SPACE, 0, codes))
    starts = _stretches(codes, first[:-1], vocabulary) if len(codes) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(codes)))
    one, kind = _distinct(codes, starts) if len(starts) else (starts, starts)
    # The distinct stretches one after the other.
    lengths = sizes[one]
    ends = np.cumsum(lengths)
    pick = np.repeat(starts[one] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))
    lattice = Lattice(codes[pick], np.repeat(ends, lengths), vocabulary)
    begin, end = (ends - lengths)[kind], ends[kind]
    text_of = np.searchsorted(first, starts, side="right") - 1
    inner = starts - first[text_of]  # place of a stretch in its text, so that noise does not depend on the batch
    key = keys.astype(np.int64).view(np.uint64)

    def finish(nodes, edges, units, bound, branch, drawn) -> _Paths:
        """Add up a path and draw the values of the regions behind its branching place."""
        of = text_of[units]
        count = np.bincount(of, minlength=len(texts))
        at = np.append(0, np.cumsum(count))[:-1]
        share = lattice.odds[nodes, edges]
        log = np.log(share)
        total = np.append(0, np.cumsum(log))
        before = total[:-1] - total[at][of]
        value = np.full(len(nodes), -np.inf)
        open_ = np.flatnonzero(before > (np.log(unlikely) if unlikely else -np.inf))
        open_ = open_[open_ - at[of[open_]] > branch[of[open_]]]
        rest = lattice.others(nodes[open_], edges[open_], share[open_])
        open_, rest = open_[rest > unlikely], rest[rest > unlikely]
        mass = before[open_] + np.log(rest)
        place = (inner[units[open_]] + nodes[open_] - begin[units[open_]]).astype(np.uint64)
        value[open_] = _largest_below(bound[of[open_]], mass, _uniform(_seeded(key, seed, drawn, 1)[of[open_]], place))
        return _Paths(nodes, edges, units, of, before, 1 << edges, value, log)

    filled = np.flatnonzero(np.diff(first) > 0)
    bound = -np.log(-np.log(_uniform(key, seed, 2)))
    nodes, edges, units = _walk(lattice, begin, end, np.arange(len(starts)), _seeded(_seeded(key, seed, 0, 5)[text_of], inner))
    paths = [finish(nodes, edges, units, bound, np.full(len(texts), -1), 0)]
    chosen = [filled]
    for drawn in range(1, k + 1):
        # The largest region of every text, over all paths so far.
        best, path, place = np.full(len(texts), -np.inf), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i, p in enumerate(paths):
            if len(p.text):
                at = np.flatnonzero(np.append(True, p.text[1:] != p.text[:-1]))
                high = np.maximum.reduceat(p.value, at)
                top = np.flatnonzero(p.value == np.repeat(high, np.diff(np.append(at, len(p.text)))))
                top = top[np.append(True, p.text[top[1:]] != p.text[top[:-1]])]
                better = top[p.value[top] > best[p.text[top]]]
                best[p.text[better]], path[p.text[better]], place[p.text[better]] = p.value[better], i, better
        live = np.flatnonzero(np.isfinite(best))
        if drawn == k or not len(live):
            break
        heads, turns = [], []
        for i, p in enumerate(paths):
            own = live[path[live] == i]
            if not len(own):
                continue
            turn = np.full(len(texts), -1)
            turn[own] = place[own]
            heads.append(np.flatnonzero(np.arange(len(p.text)) < turn[p.text]))
            heads[-1] = (p.node[heads[-1]], p.edge[heads[-1]], p.unit[heads[-1]])
            # Another edge where the new path leaves the old one.
            at = place[own]
            odds = np.where(p.used[at, None] >> np.arange(lattice.width) & 1, 0, lattice.odds[p.node[at]])
            whole = np.cumsum(odds, axis=1)
            u = _uniform(key[own], seed, drawn, 3) * whole[:, -1]
            edge = (whole <= u[:, None]).sum(axis=1)
            p.used[at] |= 1 << edge
            odds[np.arange(len(at)), edge] = 0
            left = odds.sum(axis=1)
            with np.errstate(divide="ignore"):
                mass = p.before[at] + np.log(np.where(left > unlikely, left, 0))
            p.value[at] = _largest_below(best[own], mass, _uniform(key[own], seed, drawn, 4))
            turns.append((p.node[at], edge, p.unit[at]))
        heads, turns = ([np.concatenate(x) for x in zip(*y)] for y in (heads, turns))
        # From there on everything is drawn anew: the rest of the stretch and the stretches after it.
        fork = np.full(len(texts), len(starts))
        fork[text_of[turns[2]]] = turns[2]
        later = np.flatnonzero(np.arange(len(starts)) > fork[text_of])
        rest_node, rest_unit = np.append(turns[0] + turns[1] + 1, begin[later]), np.append(turns[2], later)
        open_ = rest_node < end[rest_unit]
        rest_node, rest_unit = rest_node[open_], rest_unit[open_]
        tail = _walk(lattice, rest_node, end[rest_unit], rest_unit, _seeded(_seeded(key, seed, drawn, 5)[text_of[rest_unit]], inner[rest_unit]))
        nodes, edges, units = (np.concatenate(x) for x in zip(heads, turns, tail))
        order = _order(text_of[units])  # a text's beginning, turn and rest already follow each other
        nodes, edges, units = nodes[order], edges[order], units[order]
        count = np.bincount(text_of[heads[2]], minlength=len(texts)) if len(heads[2]) else np.zeros(len(texts), np.int64)
        paths.append(finish(nodes, edges, units, best, count, drawn))
        chosen.append(live)

    few = (np.bincount(np.concatenate(chosen), minlength=len(texts)) < k) & (np.diff(first) > 0) & (unlikely > 0)
    out = []
    for live, p in zip(chosen, paths):
        if few.any():
            live, kept = live[~few[live]], ~few[p.text]
            p = _Paths(*(column[kept] for column in vars(p).values()))
        log = np.bincount(p.text, p.log, len(texts))[live]
        with np.errstate(divide="ignore", over="ignore"):
            inclusion = np.log(-np.expm1(-np.exp(log - best[live])))
        pieces = lattice.piece[p.node, p.edge]
        count = np.ones(len(pieces), np.int64)
        lost = np.flatnonzero(pieces < 0)
        written_as = [chr(c).encode("utf-8") for c in plain[starts[p.unit[lost]] + p.node[lost] - begin[p.unit[lost]]].tolist()]
        count[lost] = [len(b) for b in written_as]
        ids = np.repeat(pieces, count)
        ids[ids < 0] = vocabulary.byte_pieces[np.frombuffer(b"".join(written_as), np.uint8)]
        out.append((live, np.bincount(p.text, count, len(texts)).astype(np.int64)[live], ids, log, inclusion))
    if few.any():
        again = np.flatnonzero(few)
        for i, (live, *rest) in enumerate(sample_texts(text.take(pa.array(again)), keys[again], vocabulary, k, seed, 0.0)):
            more = (again[live], *rest)
            out[i:i + 1] = [tuple(map(np.concatenate, zip(out[i], more))) if i < len(out) else more]
    return out


def _sample(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, k: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in chunks(batch["text"]):
            own = batch["doc_id"].slice(at, len(text))
            keys = pc.fill_null(own, -1).to_numpy()
            empty = np.flatnonzero(pc.fill_null(pc.binary_length(text), 0).to_numpy() == 0)
            none = (empty, np.zeros(len(empty), np.int64), np.zeros(0, np.int32), np.zeros(len(empty)), np.zeros(len(empty)))
            for sample, (rows, sizes, pieces, log, inclusion) in [(0, none), *enumerate(sample_texts(text, keys, vocabulary, k, seed))]:
                if len(rows):
                    edges = np.append(0, np.cumsum(sizes)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [own.take(pa.array(rows)), pa.array(np.full(len(rows), sample, np.int32)), pa.ListArray.from_arrays(pa.array(edges), pa.array(pieces)), pa.array(log), pa.array(inclusion)],
                        ["doc_id", "sample", "pieces", "log_prob", "log_inclusion"],
                    )


def sample_pieces(docs: DataFrame, model_file: str, k: int = SAMPLES, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to k different segmentations of every text, drawn without replacement.

    Returns doc_id, sample (from 0), pieces (ids of the model), log_prob (of the segmentation
    among all of the text) and log_inclusion (log chance that it is among the k, given the
    noise of the others). A text with at most k segmentations gets all of them. A null or empty
    text gets one sample without pieces. Rows with equal ids and texts get equal samples.
    """
    vocabulary = load_vocabulary(model_file)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(lambda b: _sample(b, vocabulary, k, seed), _RESULT)


def decode_pieces(samples: DataFrame, model_file: str) -> DataFrame:
    """The text that each row's pieces stand for, in column text beside doc_id and sample."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i).replace(chr(_SPACE), " ").encode() for i in range(model.get_piece_size())]
    for i in range(len(names)):
        if model.is_byte(i):
            names[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join([names[i] for i in row])[1:].decode("utf-8", "replace") for row in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["sample"], pa.array(texts, pa.string())], ["doc_id", "sample", "text"])

    return samples.select("doc_id", "sample", "pieces").mapInArrow(decode, "doc_id bigint, sample int, text string")


def model_path(folder: str | None = None) -> str:
    """The model file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def segment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sample_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path())
