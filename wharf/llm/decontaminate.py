"""Benchmark passages in training documents, found through a positional inverted index.

Every run of `window` words of a benchmark item is a phrase. The index stores where training
documents have the phrases' two rarest terms. Shifted by the terms' places in the phrase,
two postings of one phrase in one document point at the same start only if both terms stand
where the phrase wants them. Those few places are then compared word for word.

The same index finds passages that were reworded: their rarest terms stand close together, in
any order.

The corpus decides which terms are rare, so common words are never stored or joined.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.tables import written

WINDOW = 10

#: Words between the terms of a reworded passage, at most.
WITHIN = 20

#: Terms of up to this many distinct phrases are sent to every executor; more are joined by shuffle.
BROADCAST_TERMS = 500_000

_APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_APART_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_words(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), _APART), "")


def _phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """item_id, phrase and its terms, for every window of every item."""
    words = benchmark.select("item_id", lower_words("text").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    terms = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("terms"))
    return terms.select("item_id", F.array_join("terms", " ").alias("phrase"), "terms").distinct()


def _sized(terms: DataFrame) -> DataFrame:
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def rarest_terms(docs: DataFrame, phrases: DataFrame, most: int = 2) -> DataFrame:
    """The rarest terms of each phrase by their number in the corpus, with their places.

    Phrases with a term that no document has are left out. Returns phrase_id, term, place,
    rank (from 0) and of, the number of terms kept for the phrase.
    """
    single = phrases.select("phrase", "terms").distinct()
    places = single.select(
        F.xxhash64("phrase").alias("phrase_id"),
        F.size(F.array_distinct("terms")).alias("distinct_terms"),
        F.explode(F.transform(F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), (F.array_position("terms", t) - 1).cast("int").alias("place")))).alias("at"),
    ).select("phrase_id", "distinct_terms", "at.*")
    known = written(places.select("term").distinct(), "benchmark-terms")
    seen = docs.select(F.explode(lower_words("text")).alias("term")).join(_sized(known), "term").groupBy("term").count()
    ranked = (
        places.join(seen, "term")
        .groupBy("phrase_id", "distinct_terms")
        .agg(F.array_sort(F.collect_list(F.struct("count", "place", "term"))).alias("terms"))
        .where("size(terms) >= distinct_terms")
        .select("phrase_id", F.slice("terms", 1, most).alias("terms"))
    )
    return written(
        ranked.select("phrase_id", F.size("terms").alias("of"), F.posexplode("terms").alias("rank", "at")).select("phrase_id", "at.term", "at.place", "rank", "of"),
        "benchmark-rarest",
    )


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the given terms: term, doc_id and position, stored as a table."""
    words = docs.where("doc_id is not null").select("doc_id", F.posexplode(lower_words("text")).alias("position", "term"))
    return written(words.join(_sized(terms.select("term").distinct()), "term"), "postings")


def _split_docs(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")),
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")),
    )


def _indexed(docs: DataFrame, benchmark: DataFrame, window: int, most: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The documents, the benchmark's phrases, the `most` rarest terms of each, and the postings of those."""
    docs, benchmark = _split_docs(docs, benchmark)
    phrases = written(_phrases(benchmark, window), "benchmark-phrases")
    rarest = rarest_terms(docs, phrases, most)
    return docs, phrases, rarest, build_index(docs, rarest)


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place where a document has `window` consecutive words of a benchmark item.

    docs: doc_id, text; benchmark: item_id, text. An item with fewer words, but not none, is
    one phrase. Returns doc_id, start (word number from 0), length and item_ids. Texts that
    are null or wordless match nothing, and documents without an id are left out. Documents
    that share an id count as one.
    """
    return _exact(*_indexed(docs, benchmark, window, 2))


def _exact(docs: DataFrame, phrases: DataFrame, rarest: DataFrame, postings: DataFrame) -> DataFrame:
    candidates = (
        postings.join(rarest.where("rank < 2"), "term")
        .groupBy("phrase_id", "doc_id", (F.col("position") - F.col("place")).alias("start"), F.least("of", F.lit(2)).alias("of"))
        # One bit for each term: a repeated row adds postings, but no terms.
        .agg(F.bit_or(F.expr("shiftleft(1, rank)")).alias("found"))
        .where("found = shiftleft(1, of) - 1 and start >= 0")
    )
    by_phrase = phrases.groupBy("phrase").agg(F.first("terms").alias("terms"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    by_phrase = by_phrase.select(F.xxhash64("phrase").alias("phrase_id"), "terms", "item_ids")
    by_doc = (
        candidates.select("phrase_id", F.col("doc_id").alias("of_doc"), "start")
        .join(by_phrase.select("phrase_id", "terms"), "phrase_id")
        .groupBy("of_doc")
        .agg(F.collect_list(F.struct("start", "phrase_id", "terms")).alias("places"))
    )
    words = docs.join(by_doc, F.col("doc_id") == F.col("of_doc")).select("doc_id", "places", lower_words("text").alias("words"))
    same = F.filter("places", lambda p: F.slice("words", p["start"] + 1, F.size(p["terms"])) == p["terms"])
    found = words.select("doc_id", F.explode(same).alias("at")).select("doc_id", "at.start", F.size("at.terms").alias("length"), "at.phrase_id")
    return found.join(by_phrase.select("phrase_id", "item_ids"), "phrase_id").select("doc_id", "start", "length", "item_ids").distinct()


def near_matches(docs: DataFrame, benchmark: DataFrame, within: int = WITHIN, window: int = WINDOW) -> DataFrame:
    """Documents that have a phrase's three rarest terms in any order close to each other.

    Returns doc_id, item_id, and position, the rarest term's word number, where the other two
    stand at most `within` (up to 21) words away. Phrases of fewer distinct terms need only
    those. Nulls, wordless texts and repeated ids count as for `phrase_matches`.
    """
    _, phrases, rarest, postings = _indexed(docs, benchmark, window, 3)
    return _near(phrases, rarest, postings, within)


def _near(phrases: DataFrame, rarest: DataFrame, postings: DataFrame, within: int) -> DataFrame:
    """doc_id, item_id and position of the rarest term, where the phrase's other rare terms are near."""
    if not 0 < within <= 21:
        raise ValueError("within must be between 1 and 21")
    # Most phrases that overlap have the same rarest terms, which are looked for once.
    terms = rarest.groupBy("phrase_id").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("terms"))
    terms = written(terms.select("phrase_id", F.xxhash64("terms").alias("terms_id"), F.size("terms").alias("of"), "terms"), "near-terms")
    wanted = terms.dropDuplicates(["terms_id"]).select("terms_id", "of", F.inline("terms"))

    def strips(position: str) -> Column:
        own = F.floor(F.col(position) / within)
        return F.array(own - 1, own, own + 1)

    # The second term counts in its strip of `within` words, the rarest also in the two beside its own. So a strip
    # and its neighbours fit in the bits of one number for each term: bit i is word (strip - 1) * within + i.
    own = F.when((F.col("rank") == 0) & (F.col("of") > 1), strips("position")).otherwise(F.slice(strips("position"), 2, 1))
    bit = F.expr(f"shiftleft(1L, cast(position - (strip - 1) * {within} as int))")
    masks = [F.coalesce(F.bit_or(F.when(F.col("rank") == rank, bit)), F.lit(0).cast("bigint")).alias(f"term{rank}") for rank in (0, 1)]
    pairs = postings.join(wanted.where("rank < 2"), "term").withColumn("strip", F.explode(own)).groupBy("terms_id", "doc_id", "strip", "of").agg(*masks)
    low = f"greatest(i - {within}, 0)"
    second = f"(shiftrightunsigned(term1, {low}) & (shiftleft(1L, i + {within + 1} - {low}) - 1)) != 0"
    found = F.expr(f"filter(sequence(0, {3 * within - 1}), i -> getbit(term0, i) = 1 and (of = 1 or {second}))")
    pairs = pairs.where("term0 != 0 and (of = 1 or term1 != 0)").select("terms_id", "doc_id", "of", "strip", F.explode(found).alias("bit"))
    pairs = written(pairs.select("terms_id", "doc_id", "of", ((F.col("strip") - 1) * within + F.col("bit")).alias("position")).distinct(), "near-pairs")
    # Only what is left looks for the third term, in the same strips.
    third = wanted.where("rank = 2").select("terms_id", "term")
    open_ = pairs.join(third, "terms_id").withColumn("strip", F.explode(strips("position")))
    at = postings.select(F.col("doc_id").alias("in_doc"), F.col("term").alias("third"), F.col("position").alias("at"), F.floor(F.col("position") / within).alias("in_strip"))
    close = (F.col("doc_id") == F.col("in_doc")) & (F.col("term") == F.col("third")) & (F.col("strip") == F.col("in_strip")) & (F.abs(F.col("at") - F.col("position")) <= within)
    columns = ("terms_id", "doc_id", "position")
    whole = open_.join(at, close, "left_semi").select(*columns).union(pairs.where("of < 3").select(*columns)).distinct()
    items = phrases.select(F.xxhash64("phrase").alias("phrase_id"), "item_id").join(terms, "phrase_id").select("terms_id", "item_id").distinct()
    return whole.join(items, "terms_id").select("doc_id", "item_id", "position").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns, for every row of docs, doc_id, n_words, n_hit (words inside a match), n_items,
    items_sha256 (of the matched item ids, sorted and joined by commas), contaminated, and
    n_near, the items of which a phrase's rarest terms stand close together in any order.
    """
    texts, phrases, rarest, postings = _indexed(docs, benchmark, window, 3)
    found = written(_exact(texts, phrases, rarest, postings), "benchmark-matches")
    near = _near(phrases, rarest, postings, WITHIN).groupBy("doc_id").agg(F.count_distinct("item_id").alias("n_near"))
    hit = found.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = found.select("doc_id", F.explode("item_ids").alias("item")).groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    words = F.size(F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), _APART_ANY_CASE), ""))
    return (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), words.cast("bigint").alias("n_words"))
        .join(hit.join(items, "doc_id").join(near, "doc_id", "full"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows and columns of docs without the documents that hold a benchmark phrase.

    Rows without an id, and those whose text is null or wordless, stay. Of rows that share an
    id, all go if one holds a phrase.
    """
    found = written(phrase_matches(docs, benchmark, window).select("doc_id").distinct(), "benchmark-documents")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark, by runs of ten words."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
