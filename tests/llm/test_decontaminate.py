import hashlib
import random
import re
from collections import Counter

import pytest

from wharf.llm.decontaminate import benchmark_overlap, contamination, drop_contaminated, near_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(docs, items, window):
    phrases = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            phrases.setdefault(tuple(words[i : i + window]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if own := phrases.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(11)
    vocabulary = ["the", "The", "of", "É", "é", "x1", "rare", "and", "ß"]

    def text(n):
        return rng.choice([" ", "-", "\n", "' "]).join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, text(rng.randrange(1, 9))) for i in range(30)] + [(90, None), (91, ""), (92, "?!"), (93, "the"), (93, "unseen word"), (94, "the the the")]
    docs = [(d, text(rng.randrange(0, 60))) for d in range(80)] + [(200, None), (201, ""), (202, "The"), (203, "the " * 5000)]
    frame = spark.createDataFrame([(d, t, "clash") for d, t in docs], "doc_id bigint, text string, term string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in contamination(frame, benchmark, 4).collect()}
    assert got == brute_force(docs, items, 4)
    assert contamination(frame, benchmark.limit(0), 4).where("contaminated").count() == 0
    assert contamination(frame.limit(0), benchmark, 4).count() == 0


def test_repeated_rows_keep_their_matches(spark):
    docs = [(1, "z alpha beta gamma z")] * 3 + [(2, "beta alpha gamma")] * 2 + [(3, "alpha beta gamma"), (4, "alpha z z"), (4, "z beta gamma")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    benchmark = spark.createDataFrame([(7, "Alpha beta gamma")], "item_id bigint, text string")
    got = sorted((r.doc_id, r.n_hit, r.contaminated) for r in contamination(frame, benchmark).collect())
    assert got == [(1, 3, True)] * 3 + [(2, 0, False)] * 2 + [(3, 3, True)] + [(4, 0, False)] * 2
    assert sorted(r.doc_id for r in drop_contaminated(frame, benchmark).collect()) == [2, 2, 4, 4]


def near_by_brute_force(docs, items, window, within):
    texts = [(doc, words_of(text)) for doc, text in docs]
    counts, out = Counter(w for _, words in texts for w in words), set()
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            phrase = words[i : i + window]
            if all(counts[w] for w in phrase):
                first, *others = sorted(set(phrase), key=lambda w: (counts[w], phrase.index(w), w))[:3]
                for doc, own in texts:
                    for at in (j for j, w in enumerate(own) if w == first):
                        if all(w in own[max(0, at - within) : at + within + 1] for w in others):
                            out.add((doc, str(item), at))
    return out


@pytest.mark.parametrize("within", [1, 4, 21])
def test_near_matches_equal_brute_force(spark, within):
    rng = random.Random(within)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(300)]
    docs = [(d, " ".join(rng.choices(vocabulary, k=rng.randrange(120)))) for d in range(60)] + [(90, None), (91, ""), (92, "w1")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 9)))) for i in range(25)] + [(50, None), (51, "w1 w1"), (52, "unseen w1")]
    frame = spark.createDataFrame(docs + docs[:9], "doc_id bigint, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = near_by_brute_force(docs + docs[:9], items, 5, within)
    assert {tuple(r) for r in near_matches(frame, benchmark, within, 5).collect()} == want and want


def test_near_matches_ignore_order(spark):
    docs = spark.createDataFrame([(1, "z z gamma beta z alpha"), (2, "alpha" + " z" * 30 + " beta gamma"), (3, "alpha beta"), (None, "alpha beta gamma")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, "Alpha beta gamma")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in near_matches(docs, benchmark).collect()} == {(1, "7")}


def test_sample_tables(spark, data_root):
    path = f"{data_root}/sf0.001"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = brute_force(docs, items, 10)
    assert {r.doc_id: tuple(r)[1:6] for r in benchmark_overlap(spark, path).collect()} == want
    assert any(v[1] for v in want.values())
