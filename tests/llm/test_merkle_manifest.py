import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from wharf.llm.merkle_manifest import build_manifest, check_copies, leaf_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(nodes, fan):
    """The root over (digest, leaves below it) nodes; every leaf's proof is extended on the way."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), fan):
            run = nodes[i : i + fan]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    leaf["proof"].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            above.append((h(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0]


def plain_manifest(rows, fan=3):
    """(doc_id, leaf, subroot, root, proof) of (doc_id, source, lang, n_chars, text) rows."""
    leaves = [{"row": r, "leaf": plain_leaf(*r), "proof": []} for r in rows]

    def source(leaf):
        return (leaf["row"][1] is not None, (leaf["row"][1] or "").encode())

    leaves.sort(key=lambda x: (source(x), x["row"][0] is not None, x["row"][0] or 0, x["leaf"]))
    trees = []
    for _, own in groupby(leaves, source):
        own = list(own)
        trees.append(grow([(x["leaf"], [x]) for x in own], fan))
        for x in own:
            x["subroot"] = trees[-1][0]
    root = grow(trees, fan)[0] if trees else None
    return sorted((str(x["row"][0]), x["leaf"], x["subroot"], root, x["proof"]) for x in leaves)


SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, proof int"


def manifest(docs, **options):
    return sorted(
        (str(r.doc_id), r.leaf, r.subroot, r.root, [(s.before.hex(), s.after.hex()) for s in r.proof]) for r in build_manifest(docs, **options).collect()
    )


@pytest.mark.parametrize("fan", [3, 2, 5])
def test_equals_plain_tree(spark, fan):
    rows = [(i * 7 % 101, f"s{min(i % 9, 3)}", "en", i, f"text é {i}\n") for i in range(101)]
    rows += [(1000, None, None, None, None), (1001, "", "", 0, ""), (1002, "é", "en", 5, "x" * 70_000), (1003, "z", "en", 5, "x")]
    # Repeated rows, and one id with two texts.
    rows += [(5, "s1", "en", 1, "again")] * 3 + [(5, "s1", "en", 1, "other"), (None, "s1", None, 1, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    assert manifest(docs, fan=fan) == plain_manifest(rows, fan)


@pytest.mark.parametrize("n", [0, 1, 2, 4])
def test_few_rows(spark, n):
    rows = [(i, "s", "en", 1, "t") for i in range(n)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    assert manifest(docs) == plain_manifest(rows)
    apart = [(i, f"s{i}", "en", 1, "t") for i in range(n)]
    assert manifest(spark.createDataFrame([(*r, 1) for r in apart], SCHEMA)) == plain_manifest(apart)


def test_changed_copies_are_found(spark):
    rows = [(i, f"s{i % 4}", "en", 1, f"t{i}" if i % 5 else None) for i in range(40)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    copy = leaf_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = {r.doc_id: r for r in check_copies(docs.withColumn("copy", copy), "copy").collect()}
    changed = {i for i in range(40) if i % 3 == 0 and i % 5}
    assert {i for i, r in got.items() if not r.verified} == changed
    for i, leaf, subroot, root, proof in plain_manifest(rows):
        r = got[int(i)]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, h(*[a + b for a, b in proof]))
        assert (r.folded_root == root) == r.verified
