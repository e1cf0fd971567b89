"""Documents, insults and credentials here are made up for the tests."""

import random

import pytest

import corpus_pipeline
from wharf.llm.piece_sampling import decode_pieces, model_path


@pytest.fixture()
def corpus(spark, workdir):
    rng = random.Random(6)

    def words(n):
        return " ".join(rng.choice("abcdefghijklmnop") * rng.randrange(1, 6) for _ in range(n))

    item = words(15)
    rows, labels = [], []
    for doc in range(300):
        toxic = doc % 10 == 3
        rows.append((doc, words(60) + (". you blorguhead" if toxic else ""), "en", f"src{doc % 7}", 0))
        labels.append((doc, 1, int(toxic)))
    rows += [(300, rows[0][1] + " end", "en", "src1", 0), (301, rows[0][1], "en", "src1", 0), (302, words(9) + " " + item, "en", "src1", 0)]
    rows += [(303, words(20) + " password: hunter2-very-own", "en", "src1", 0), (304, None, None, None, None), (305, "", "en", "src2", 0), (None, words(8), "en", "src2", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def test_every_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept, columns = {r.doc_id: r.text for r in docs.collect()}, docs.columns
    gone = [{d for d in range(300) if d % 10 == 3}, {300, 301}, {302}, set()]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, gone):
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns
        left = {r.doc_id: r.text for r in docs.collect()}
        assert set(kept) - set(left) == expected
        kept = left
    assert kept[303].endswith(" password: [secret]")
    pieces = corpus_pipeline.run(spark, corpus)
    assert {(r.doc_id, r.text) for r in decode_pieces(pieces, model_path()).collect()} == {(d, t or "") for d, t in kept.items()}


def test_empty_tables(spark, corpus, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
