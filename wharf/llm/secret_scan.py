"""Secrets in documents, told apart by how many owners share them.

A credential copied from a manual turns up at many owners, a real one at the one who leaked
it. Candidates are found by pattern, hashed, and counted over the whole corpus by distinct
repositories and owners. Random-looking strings without a telling name are only taken for
secrets if hardly anyone else has them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.tables import written
from wharf.llm.words import chunks

#: A secret that more owners than this have is an example.
MOST_OWNERS = 2

#: Kinds in the order in which spans that start together are listed, with their patterns.
#: The first group, if any, is the secret itself.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "random": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}"),
}
_SHORTEST_ASSIGNED = 6

#: What a text must hold for the slower patterns to be tried.
_HINTS = {
    "assign": r"(?i)password|passwd|secret|token|api_?key",
    "access": "AKIA[A-Z0-9]{16}",
    "hex": "[0-9a-f]{24}",
    "random": "[A-Za-z0-9+/_-]{32}",
}

_SECRET = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32()), ("hash", pa.binary())])
_SECRET_SQL = "array<struct<start:int, rank:int, end:int, value_start:int, hash:binary>>"


def _looks_random(value: str) -> bool:
    """Mixes upper and lower case letters with several digits and repeats few characters."""
    return value.upper() != value != value.lower() and sum(c.isdigit() for c in value) >= 3 and len(set(value)) >= 16


def _scan(text: str, kinds: list[str]) -> list[tuple[int, int, int, int, bytes]]:
    """start, rank of the kind, end, start of the secret itself, and its hash."""
    found = []
    for rank, kind in enumerate(PATTERNS):
        if kind not in kinds:
            continue
        for match in PATTERNS[kind].finditer(text):
            value = match[match.lastindex or 0]
            if kind == "assign" and len(value) < _SHORTEST_ASSIGNED:
                continue
            start, end = match.span()
            if kind == "random" and (not _looks_random(value) or any(a < end and start < b for a, _, b, _, _ in found)):
                continue
            found.append((start, rank, end, match.start(match.lastindex or 0), hashlib.blake2b(value.encode(), digest_size=16).digest()))
    return sorted(found)


def _scan_column(text: pa.Array) -> list[list[tuple[int, int, int, int, bytes]]]:
    hints = {k: pc.fill_null(pc.match_substring_regex(text, p), False).to_numpy(zero_copy_only=False) for k, p in _HINTS.items()}
    found: list[list] = [[] for _ in range(len(text))]
    for i in sum(hints.values()).nonzero()[0].tolist():
        found[i] = _scan(text[i].as_py(), [k for k, hit in hints.items() if hit[i]])
    return found


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in chunks(batch["text"]):
            rows = [[dict(zip(("start", "rank", "end", "value_start", "hash"), s)) for s in found] for found in _scan_column(text)]
            own = batch.slice(at, len(text))
            yield pa.RecordBatch.from_arrays([own["doc_id"], own["owner"], own["repo"], pa.array(rows, pa.list_(_SECRET))], ["doc_id", "owner", "repo", "found"])


def secret_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repo_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Candidates of every row, and for each candidate's hash its number of owners and repositories.

    A document is its own repository unless `repo_col` names one. Rows without an owner share
    one unknown owner.
    """
    found = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repo_col or id_col).cast("string"), F.lit("")).alias("repo"),
    ).mapInArrow(_candidates, f"doc_id bigint, owner string, repo string, found {_SECRET_SQL}")
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    shares = (
        found.select("owner", "repo", F.explode("found.hash").alias("hash"))
        .distinct()
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("repos"))
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.sum("repos").alias("repos"))
    )
    # Stored, so that Spark can split the join of a secret that very many documents have.
    return found, written(shares, "secret-owners")


def find_secrets(docs: DataFrame, most_owners: int = MOST_OWNERS, **columns: str) -> DataFrame:
    """Secrets of every document in text order.

    Returns doc_id and secrets, an array of kind, start, end (code points, end exclusive),
    owners, repos and live. A secret is live if at most `most_owners` owners have it, and an
    example otherwise. Kinds are assign (a named value), access (access key ids), hex (long
    hex strings) and random (other random-looking strings, only if live). Null and empty
    texts have none; repeated rows are reported one by one. columns: see secret_owners.
    """
    found, shares = secret_owners(docs, **columns)
    kinds = F.array(*[F.lit(k) for k in PATTERNS])
    random = list(PATTERNS).index("random")
    judged = (
        found.select("row", F.explode("found").alias("s"))
        .join(shares.withColumnRenamed("hash", "of_hash"), F.col("s.hash") == F.col("of_hash"))
        .where((F.col("s.rank") != random) | (F.col("owners") <= most_owners))
        .select("row", F.struct("s.start", "s.rank", F.get(kinds, F.col("s.rank")).alias("kind"), "s.end", "owners", "repos", (F.col("owners") <= most_owners).alias("live")).alias("secret"))
        .groupBy(F.col("row").alias("of_row"))
        .agg(F.array_sort(F.collect_list("secret")).alias("secrets"))
    )
    secrets = F.transform("secrets", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "owners", "repos", "live")]))
    return found.select("doc_id", "row").join(judged, F.col("row") == F.col("of_row"), "left").select("doc_id", F.coalesce(secrets, F.array()).alias("secrets"))


def _mask(batches: Iterator[pa.RecordBatch], text_col: str, mask: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in chunks(batch[text_col]):
            own = batch.slice(at, len(text))
            spare, masked = own["__examples"].to_pylist(), {}
            for i, found in enumerate(_scan_column(text)):
                old, parts, done = None, [], 0
                for _, _, end, start, digest in sorted(found, key=lambda s: s[3]):
                    if digest in (spare[i] or ()) or end <= done:
                        continue
                    old = old or text[i].as_py()
                    parts += [old[done:start], mask] if start >= done else []
                    done = end
                if old:
                    masked[i] = "".join(parts) + old[done:]
            if masked:
                values = text.to_pylist()
                for i, new in masked.items():
                    values[i] = new
                text = pa.array(values, text.type)
            own = own.set_column(own.schema.get_field_index(text_col), text_col, text)
            yield own.drop_columns(["__examples"])


def mask_secrets(docs: DataFrame, most_owners: int = MOST_OWNERS, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """The same rows and columns with every live secret in the text replaced by a mask.

    Examples that more than `most_owners` owners share stay. In rows without an id all
    candidates are masked.
    """
    found, shares = secret_owners(docs, id_col=id_col, text_col=text_col, **columns)
    examples = (
        found.select("doc_id", F.explode("found.hash").alias("hash"))
        .join(shares.where(F.col("owners") > most_owners).select("hash"), "hash")
        .groupBy(F.col("doc_id").alias("__of"))
        .agg(F.collect_set("hash").alias("__examples"))
    )
    joined = docs.join(examples, F.col(id_col).cast("bigint") == F.col("__of"), "left").drop("__of")
    return joined.mapInArrow(lambda b: _mask(b, text_col, mask), docs.schema)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets of every document, with a digest of the named kinds."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def count(keep) -> Column:
        return F.size(F.filter("secrets", keep)).cast("bigint")

    def places(secrets) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        count(lambda s: s["kind"] == "assign").alias("n_assign"),
        count(lambda s: s["kind"] == "access").alias("n_access"),
        count(lambda s: s["kind"] == "hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_examples"),
    )
