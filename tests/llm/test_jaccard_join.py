import random

import wharf.llm.jaccard_join as jaccard_join
from wharf.llm.components import connected_components
from wharf.llm.jaccard_join import fewest_matches, near_duplicates, similarity_classes


def brute_force(rows, n=5, threshold=0.8):
    sets = {}
    for doc, text in rows:
        words = (text or "").split()
        sets[doc] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    links = {d: {e for e in sets if e != d and sets[d] and len(sets[d] & sets[e]) >= threshold * len(sets[d] | sets[e])} for d in sets}
    out = {}
    for doc in sorted(sets):
        if doc in out:
            continue
        seen, todo = {doc}, [doc]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.update({d: doc for d in seen})
    return {d: (out[d], len(links[d])) for d in sets}


def made_up_copies():
    rng, rows = random.Random(9), [(1, None), (2, ""), (3, "one two"), (4, "one  two\n"), (5, "two one"), (6, "a " * 30_000)]
    for base in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(4, 200))]
        for _ in range(rng.randrange(1, 25)):
            for _ in range(rng.randrange(0, 4)):
                words = list(words) if rng.random() < 0.5 else words
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows) + 10, " ".join(words)))
    return rows


def check(spark, rows):
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id bigint, text string, node int").repartition(3)
    assert {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(docs).collect()} == brute_force(rows)


def test_equals_brute_force(spark):
    check(spark, made_up_copies())


def test_clusters_split_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK", 4)
    check(spark, made_up_copies())


def test_odd_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (None, None)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in similarity_classes(docs).collect())
    assert got == [(0, 0, 0), (0, 0, 0), (1, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert similarity_classes(docs.limit(0)).count() == 0


def test_sample_tables(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    want = brute_force(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(spark, path).collect()} == want
    assert any(links for _, links in want.values())


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(100, 200)] + [(7, 7), (5, 9), (9, 5), (None, 3)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 100 for i in range(100, 201)} | {5: 5, 9: 5}


def test_more_matches_are_needed_as_more_values_are_compared():
    needed = [fewest_matches(n, 0.8, 1e-4) for n in (32, 64, 128)]
    assert needed == sorted(needed) and 0 < needed[0] < 32 * 0.8 and needed[-1] < 128 * 0.8
