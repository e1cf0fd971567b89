import random

import pytest
from pyspark.sql import functions as F

from tests.multiset import sql_difference
from wharf.llm.url_filter import JUDGED_PAGES_SQL, KeyCascade, judge_pages, judge_urls


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_comparing_every_rule(spark, data_root, size):
    assert sql_difference(judge_pages(spark, f"{data_root}/{size}"), JUDGED_PAGES_SQL, f"{data_root}/{size}") is None


def test_cascade_is_exact_over_the_corpus(spark):
    rng = random.Random(2)
    corpus = [str(rng.randrange(10**9)) for _ in range(5000)]
    listed = set(corpus[:300]) | {"elsewhere"}
    keys = spark.createDataFrame([(k,) for k in [*corpus, *corpus[:50], None]], "key string")
    cascade = KeyCascade(spark.createDataFrame([(k,) for k in listed], "key string"), keys)
    assert len(cascade.filters) > 1
    for r in keys.select("key", cascade.holds(F.col("key")).alias("held")).collect():
        assert r.held == (None if r.key is None else r.key in listed)


def test_odd_urls_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/x?y#z", "x://example.org", "x://notexample.org/es/", "a://b://example.org/es/", "x://É.org/\n?", "x://" + "a." * 3000 + "org/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/", "allow"), (None, "/", "block")]
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("example.org/es/", "block"),
        (None, "allow"), ("org/", "allow"), (None, "allow"), ("org/", "allow"), ("org/", "allow"),
    ]
    assert [(r.host, r.path) for r in got[:6]] == [("", "")] * 4 + [("a.example.org", "/es/x"), ("example.org", "")]
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, none).where("verdict != 'allow'").count() == 0
