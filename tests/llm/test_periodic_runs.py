import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wharf.llm.periodic_runs import BLOCK, COVER, longest_runs, periodic_runs

SPACES = re.compile("[\x20\x09-\x0d]+")


def split(text):
    return [w for w in SPACES.split(text or "") if w]


def plain_runs(words, shortest=6, repeats=4):
    """Every maximal stretch of each period, found by walking over the text once for each."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(shortest, repeats * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def plain_rest(words, runs):
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts, **limits):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs, **limits).collect()}
    want = {}
    for i, t in enumerate(texts):
        words = split(t)
        runs = plain_runs(words, **limits)
        want[i] = (len(words), runs, plain_rest(words, runs))
    assert got == want


def test_cover_has_every_distance():
    assert {(y - x) % BLOCK for x in COVER for y in COVER} == set(range(BLOCK))


def test_odd_texts(spark):
    check(spark, [
        None, "", " \t\n", "a", "a a a a a", "a a a a a a", "\x0ba a a a a a a\r\na a",
        "so a b a b a b a b a b it", "é ü " * 300 + "é end", "x " * 5000 + "y " * 5000, "a b c " * 40 + "d " + "a b c " * 40,
        ("p q r s t u v w " * 9 + "z ") * 7, " ".join(str(i % 997) for i in range(9000)), "a" * 100_000,
    ])


def test_texts_of_few_words(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("ab"), rng.integers(0, 120))) for _ in range(300)]
    for _ in range(100):
        loop = list(rng.choice(list("abcd"), rng.integers(1, 60)))
        texts.append(" ".join(list(rng.choice(list("abcd"), 30)) + loop * int(rng.integers(1, 12)) + loop[: rng.integers(0, len(loop) + 1)]))
    check(spark, texts)
    check(spark, texts, shortest=2, repeats=2)


def test_texts_that_end_at_any_place_of_a_block(spark):
    texts = [f"{'v ' * i}{'a b ' * n}" if n % 3 else f"{'a b ' * n}c" for n in range(20, 90) for i in range(3)]
    check(spark, [t for text in texts for t in (text, "no loop")])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "a b b", "c " * 7]), max_size=40).map(" ".join), min_size=1, max_size=20))
def test_any_texts(spark, texts):
    check(spark, texts)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 9), (1, "a " * 9), (None, "a " * 9)], "doc_id bigint, text string")
    rows = periodic_runs(docs).collect()
    assert len(rows) == 3 and {r.collapsed for r in rows} == {"a"}
    assert periodic_runs(docs.limit(0)).count() == 0


def test_longest_run_and_digests(spark):
    texts = ["a a a a a a b c b c b c b c d", "x y " * 4 + "z " * 8, "none here", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: tuple(r)[1:] for r in longest_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = split(text)
        runs = plain_runs(words)
        listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert got[i] == (
            len(runs), *(best or (None,) * 3), best and best[1] * 1000 // best[2],
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(plain_rest(words, runs).encode()).hexdigest(),
        )
