import random

from pyspark.sql import functions as F

from wharf.llm.toxicity import score_documents, score_toxicity, train_sentence_model


def made_up_documents(n=400):
    """Invented sentences; toxic ones hold one of two made-up insults in some inflection."""
    rng = random.Random(5)
    rows = []
    for doc in range(n):
        sentences = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randrange(3, 9))) for _ in range(rng.randrange(1, 12))]
        toxic = doc % 3 == 0
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] += " " + rng.choice(["Blorgu", "snarfl"]) + rng.choice(["", "s", "ing", "ü"])
        rows.append((doc, ". ".join(sentences) + ".", int(toxic)))
    return rows


def test_learns_from_document_labels_and_finds_the_sentence(spark):
    rows = spark.createDataFrame(made_up_documents(), "doc_id bigint, text string, toxic int").cache()
    model = train_sentence_model(rows.select("doc_id", "text"), rows.where("doc_id < 250").select("doc_id", "toxic"))
    scored = score_toxicity(rows, model).join(rows, "doc_id").where("doc_id >= 250").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)
    for r in scored:
        for found in r.offending:
            assert any(stem in found.sentence.lower() for stem in ("blorgu", "snarfl"))
            assert found.sentence in r.text
        assert bool(r.offending) == (r.score >= 0.5)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, score string, toxic int"
    docs = spark.createDataFrame([(1, None, "x", 1), (2, "", "x", 0), (None, "...!?", "x", None), (4, "a " * 50_000, "x", 0), (4, "a " * 50_000, "x", 0)], schema)
    model = train_sentence_model(docs, docs)
    assert [r.score for r in score_toxicity(docs, model).orderBy(F.col("doc_id").asc_nulls_first()).collect()][:3] == [0, 0, 0]
    assert score_toxicity(docs, train_sentence_model(docs, docs.limit(0))).where("score >= 0.5").count() == 0
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.1"
    scored = score_documents(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").where("held_out")
    row = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")), F.avg(F.when(F.col("toxic") == 1, F.col("predicted")))).first()
    assert row[0] > 0.97 and row[1] > 0.8
