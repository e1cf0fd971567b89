import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wharf.llm.piece_sampling import decode_pieces, load_vocabulary, model_path, sample_pieces, sample_texts


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(model_path())


def all_segmentations(text, vocabulary):
    """Every way to write a text in pieces, with its share of the probability."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path())
    names = {model.id_to_piece(i): i for i in range(model.get_piece_size())}
    score = dict(zip(vocabulary.piece.tolist(), vocabulary.log_prob.tolist()))
    text, ways = "▁" + text.replace(" ", "▁"), {}

    def extend(at, ids, log):
        if at == len(text):
            ways[tuple(ids)] = log
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in names:
                extend(end, [*ids, names[text[at:end]]], log + score[names[text[at:end]]])
        if text[at : at + 1] and text[at] not in names:
            extend(at + 1, [*ids, *(names[f"<0x{b:02X}>"] for b in text[at].encode())], log + vocabulary.other)

    extend(0, [], 0.0)
    whole = sum(map(math.exp, ways.values()))
    return {ids: math.exp(log) / whole for ids, log in ways.items()}


def samples(texts, keys, vocabulary, k, seed=0):
    out = [[] for _ in texts]
    for rows, sizes, pieces, log, inclusion in sample_texts(pa.array(texts), np.array(keys), vocabulary, k, seed):
        ends = np.cumsum(sizes)
        for row, end, size, a, b in zip(rows, ends, sizes, log, inclusion):
            out[row].append((tuple(pieces[end - size : end].tolist()), a, b))
    return out


@pytest.mark.parametrize("text", ["the", "in on", "\x01é er"])
def test_draws_without_replacement_in_proportion(vocabulary, text):
    ways = all_segmentations(text, vocabulary)
    runs = samples([text] * 20_000, range(20_000), vocabulary, 2)
    for ids, share in sorted(ways.items(), key=lambda w: -w[1])[:4]:
        assert abs(Counter(r[0][0] for r in runs)[ids] / 20_000 - share) < 0.02
        # The second is drawn from what the first one leaves.
        second = sum(p * share / (1 - p) for other, p in ways.items() if other != ids)
        assert abs(Counter(r[1][0] for r in runs)[ids] / 20_000 - second) < 0.02
    for run in runs[:500]:
        assert len({ids for ids, _, _ in run}) == 2
        assert all(log == pytest.approx(math.log(ways[ids]), abs=1e-4) and inclusion <= 0 for ids, log, inclusion in run)


@pytest.mark.parametrize("text", ["the", "government", "\x01é er"])
def test_short_texts_give_all_their_segmentations(vocabulary, text):
    ways = all_segmentations(text, vocabulary)
    long, short, *_ = samples(["er on " * 50, text, ""], [4, 5, 6], vocabulary, len(ways) + 5)
    assert len(short) == len(ways) and len(long) == len(ways) + 5
    assert all(log == pytest.approx(math.log(ways[ids]), abs=1e-6) and inclusion == 0 for ids, log, inclusion in short)
    fewer = samples([text], [5], vocabulary, len(ways) - 1)[0]
    assert len({ids for ids, _, _ in fewer}) == len(ways) - 1


def test_inclusion_scores_estimate_totals(vocabulary):
    """Sums over samples, weighted by inclusion, are right on average for all segmentations."""
    runs = samples(["er on"] * 20_000, range(20_000), vocabulary, 3, seed=4)
    weights = [math.exp(log - inclusion) for run in runs for _, log, inclusion in run]
    assert sum(weights) / 20_000 == pytest.approx(1, abs=0.03)


def test_round_trip_of_odd_texts(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "  a  ", "\n\t\r\x00", "▁", "日本語 🙂", "x" * 50_000, "ab c" * 20_000, "".join(chr(rng.randrange(1, 0x3000)) for _ in range(3000))]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "the end", 0), (3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, sample int").repartition(3)
    drawn = sample_pieces(docs, model_path(), k=3).cache()
    decoded = decode_pieces(drawn, model_path()).collect()
    assert {(r.doc_id, r.text) for r in decoded} == {(i, t or "") for i, t, _ in rows}
    again = {(r.doc_id, r.sample, tuple(r.pieces)) for r in sample_pieces(docs.repartition(1), model_path(), k=3).collect()}
    assert {(r.doc_id, r.sample, tuple(r.pieces)) for r in drawn.collect()} == again
    assert sample_pieces(docs.limit(0), model_path()).count() == 0


def test_sample_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    drawn = sample_pieces(docs, model_path())
    assert all(texts[r.doc_id] == r.text for r in decode_pieces(drawn, model_path()).collect())
    assert drawn.select("doc_id", "pieces").distinct().count() == drawn.count() >= 2 * len(texts) - 5
