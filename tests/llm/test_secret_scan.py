"""All credentials here are made up for the tests."""

import hashlib
import re

from wharf.llm.secret_scan import find_secrets, mask_secrets, scan_documents

HEX = "0123456789abcdef01234567"
RANDOM = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1eF3h"
TEXTS = [
    None,
    "",
    f'é token = "{HEX}" end',
    "PASSWORD:abcde Password:abcdef api_key='x=y/z+' apikey==123456 ſecret=abcdef",
    "AKIA" + "Z" * 15 + " AKIA" + "0" * 16 + " AKIAAKIA" + "Q" * 12,
    f"secret: token: {HEX}f {HEX[:-1]}",
    f"see {RANDOM} there",
    "deadbeef " * 20_000 + HEX,
]


def plain_scan(text):
    """The three named kinds, each searched by its loose pattern and then sifted."""
    kinds = [
        (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    found = sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(kinds) for m in re.finditer(p, text or "", re.ASCII) if good(m))
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in found]


def test_equals_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, source string, owners int")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert {i: [s for s in found if s[0] != "random"] for i, found in got.items()} == {i: plain_scan(t) for i, t in enumerate(TEXTS)}
    assert got[6] == [("random", 4, 4 + len(RANDOM))]
    assert find_secrets(docs.limit(0)).count() == 0


def test_shared_secrets_are_examples(spark):
    rows = [(i, f"token={HEX} {RANDOM}", f"owner{i % 3}") for i in range(6)] + [(9, "password=only-here", "owner1"), (9, "password=only-here", "owner1"), (None, f"token={HEX}", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert [(s.kind, s.owners, s.repos, s.live) for s in found[0]] == [("assign", 4, 7, False), ("hex", 4, 7, False)]
    assert [(s.kind, s.owners, s.repos, s.live) for s in found[9]] == [("assign", 1, 1, True)]
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in masked.collect()}
    assert texts == {(i, rows[i][1]) for i in range(6)} | {(9, "password=[secret]"), (None, "token=[secret]")}


def test_sample_tables(spark, data_root):
    path = f"{data_root}/sf0.01"
    want = {}
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        spans = plain_scan(r.text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        want[r.doc_id] = (*(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")), digest)
    assert {r.doc_id: tuple(r)[1:5] for r in scan_documents(spark, path).collect()} == want
