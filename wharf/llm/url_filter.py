"""URL rules looked up in a cascade of Bloom filters.

A rule names a host and the start of a path. The keys a URL can match are its host's
suffixes joined to starts of its path, of the lengths that rules have. The first filter
holds the listed keys. A second one holds those keys of the corpus that the first takes for
listed by mistake, a third the listed keys that the second takes for mistakes, and so on
until none is left. Over the corpus's keys the answer is then exact, though each URL only
tests bits and is joined with nothing.

The filters take about 1.44 * log2(corpus keys / listed keys) bits for each listed key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.tables import written

_ACTIONS = ("allow", "block")

#: Share of mistakes of every filter after the first.
_LATER_MISTAKES = 1 / 16

#: Host, start of the path, and what to do with pages below them.
LANGUAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both empty if it is null or has no ://."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s).*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class _Filter:
    words: DataFrame  # one row: the bits as an array of longs
    bits: int
    seeds: range

    def may_hold(self, key: Column) -> Column:
        """Whether all bits of a key are set."""
        words, held = self.words.scalar(), F.lit(True)
        for bit in _bits_of(key, self):
            held = held & (F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
        return held


def _bits_of(key: Column, of: _Filter) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), key), F.lit(of.bits)) for seed in of.seeds]


def _encode(keys: DataFrame, count: int, mistakes: float, seed: int) -> _Filter:
    """A Bloom filter of `count` keys with about the given share of mistakes."""
    hashes = max(1, round(math.log2(1 / mistakes)))
    bits = 64 * math.ceil(max(64, 1.45 * count * hashes) / 64)
    made = _Filter(keys, bits, range(seed, seed + hashes))
    spark = keys.sparkSession
    empty = spark.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bit"))
    set_bits = keys.select(F.explode(F.array(*_bits_of(F.col("key"), made))).alias("at")).select(
        F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bit")
    )
    words = set_bits.union(empty).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    made.words = written(words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words")), "url-filter")
    return made


class KeyCascade:
    """Exact membership of the keys of one corpus in a list."""

    def __init__(self, listed: DataFrame, corpus: DataFrame):
        """listed and corpus: key strings in column `key`; nulls and repeats do not matter."""
        both = listed.select("key", F.lit(True).alias("listed")).union(corpus.select("key", F.lit(False)))
        both = written(both.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")
        inside, outside = both.where("listed").select("key"), both.where("not listed").select("key")
        count, others = inside.count(), outside.count()
        self.filters: list[_Filter] = []
        mistakes = min(0.5, max(count, 1) / max(others, 1))
        seed = 0
        while count:
            made = _encode(inside, count, mistakes, seed)
            self.filters.append(made)
            seed += len(made.seeds)
            inside, outside = written(outside.where(made.may_hold(F.col("key"))), "url-mistakes"), inside
            count, mistakes = inside.count(), _LATER_MISTAKES

    def holds(self, key: Column) -> Column:
        """Whether a key of the corpus is listed; null for a null key."""
        held = F.lit(False)
        for made in reversed(self.filters):
            held = made.may_hold(key) & ~held
        return F.when(key.isNotNull(), held)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Say of every URL which rule it falls under and whether to keep it.

    rules: host, path and verdict (allow or block). A rule covers its host with all
    subdomains where the path starts with the rule's. The longest rule wins, and block wins
    between two equal ones; URLs without a rule are allowed. Rules with a null are left out.

    Returns the id, host, path, rule (host and path of the rule, else null) and verdict, one
    row for each input row. A null URL has an empty host and path.
    """
    rules = rules.select("host", "path", "verdict").where(F.col("verdict").isin(*_ACTIONS) & F.concat("host", "path").isNotNull())
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    host, path = host_and_path(F.col(url_col).cast("string"))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    if not shapes:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))

    def keys(action: str) -> list[Column]:
        """An action and a key, as listed, for every shape that a rule has."""
        return [
            F.when(F.length("path") >= s.length, F.concat(F.lit(f"{action} "), F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.length)))
            for s in sorted(shapes)
        ]

    every = [key for action in _ACTIONS for key in keys(action)]
    cascade = KeyCascade(rules.select(F.concat("verdict", F.lit(" "), "host", "path").alias("key")), parts.select(F.explode(F.array(*every)).alias("key")))
    ranked = [F.when(cascade.holds(key), F.struct(F.length(key).alias("length"), key.alias("key"))) for key in every]
    best = F.array_max(F.array(*ranked))["key"]
    return parts.withColumn("best", best).select(
        "page_id", "host", "path", F.expr("substring(best, 7)").alias("rule"), F.coalesce(F.substring("best", 1, 5), F.lit("allow")).alias("verdict")
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language rules applied to every page's URL."""
    rules = spark.createDataFrame(LANGUAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


#: The same by comparing every URL with every rule.
JUDGED_PAGES_SQL = r"""
with parts as (
  select page_id,
         translate(coalesce(regexp_extract(substr(url, instr(url, '://') + 3), '^[^/?#]*'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
         coalesce(regexp_extract(substr(url, instr(url, '://') + 3), '^[^/?#]*([^?#]*)', 1), '') as path
  from (select page_id, case when instr(url, '://') > 0 then url end as url from pages)
), rules(host, path, verdict) as (
  values ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), matched as (
  select p.page_id, p.host, p.path, r.host || r.path as rule, r.verdict,
         row_number() over (partition by p.page_id order by length(r.host || r.path) desc nulls last) as place
  from parts p left join rules r
    on (p.host = r.host or ends_with(p.host, '.' || r.host)) and starts_with(p.path, r.path)
)
select page_id, host, path, rule, coalesce(verdict, 'allow') as verdict from matched where place = 1
"""
