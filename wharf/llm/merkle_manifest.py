"""A manifest of digests that proves, row by row, that a copy of a dataset is unchanged.

Every row is a leaf of a hash tree. The rows of one source form a tree of their own, and the
roots of these trees, in the order of their sources, are the leaves of the tree above them. A
row's proof is what its neighbours on the way to the root contribute: with it, anybody who
trusts the root can check the row without seeing another one.

The trees grow level by level, with a few children in each group. Proofs grow by pointer
jumping: each node knows its path to some ancestor, and joining the nodes with themselves
attaches the ancestor's path to it. That doubles the distance, so the number of joins grows
with the logarithm of the trees' height. Only ancestors that are that far above some node take
part, so the joined side shrinks as more nodes share an ancestor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import placed, written

FAN = 3
"""Consecutive nodes that have one parent."""
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Node numbers per leaf; a parent has its first child's number plus one.
_LEVELS = 64
_NOTHING = "cast('' as binary)"


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as text after its length in bytes, a null as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(_hex(step["before"]), digest, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)


def _grow(nodes: DataFrame, tree: str, fan: int) -> tuple[list[DataFrame], DataFrame]:
    """Families of all levels, a row for each parent with its children, and the root of each tree.

    nodes: tree, place, size (nodes in that level of the tree), node, height and digest.
    """
    nodes = nodes.select(tree, "place", "size", "node", "height", "digest")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    families, roots = [], nodes.where("size = 1")
    while largest > 1:
        child = F.struct((F.col("place") % fan).alias("k"), "node", "height", "digest")
        groups = nodes.where("size > 1").groupBy(tree, F.expr(f"place div {fan}").alias("place"), F.expr(f"(size + {fan - 1}) div {fan}").alias("size"))
        family = groups.agg(F.array_sort(F.collect_list(child)).alias("children"))
        families.append(written(family, "manifest-level"))
        nodes = families[-1].select(
            tree, "place", "size",
            (F.col("children")[0]["node"] + 1).alias("node"),
            (F.array_max("children.height") + 1).alias("height"),
            F.unhex(F.sha2(F.array_join(F.transform("children.digest", _hex), ""), 256)).alias("digest"),
        )
        roots = roots.union(nodes.where("size = 1"))
        largest = -(-largest // fan)
    return families, roots


def _steps(family: DataFrame) -> DataFrame:
    """For each child its parent and its siblings' digests, before and after it."""

    def joined(digests: Column) -> Column:
        return F.aggregate(digests, F.expr(_NOTHING), lambda done, digest: F.concat(done, digest))

    parent = (F.col("children")[0]["node"] + 1).alias("up")
    each = family.select(parent, F.col("children.digest").alias("digests"), F.posexplode("children").alias("k", "child"))
    before, after = F.slice("digests", F.lit(1), F.col("k")), F.slice("digests", F.col("k") + 2, F.size("digests"))
    return each.select("child.node", "child.height", "up", F.array(F.struct(joined(before).alias("before"), joined(after).alias("after"))).alias("path"))


def _jump(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    """Each node with the path of its ancestor attached; nodes that reached the root stay as they are."""
    targets = targets.select(F.col("node").alias("at"), F.col("up").alias("next"), F.col("path").alias("more"))
    # Nodes without an ancestor left get keys of their own, which nothing matches.
    key = F.coalesce("up", -1 - F.col("node"))
    rest = [c for c in nodes.columns if c not in ("up", "path")]
    path = F.concat("path", F.coalesce("more", F.expr("slice(path, 1, 0)"))).alias("path")
    return nodes.join(targets, key == F.col("at"), "left").select(*rest, F.col("next").alias("up"), path)


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, source_col: str = "source", order_col: str = "doc_id", keep: Sequence[str] = (), fan: int = FAN) -> DataFrame:
    """The digest of every row, the roots above it, and its proof.

    Returns order_col, the columns named in keep, leaf, subroot (of the row's source), root (all
    three as lower-case hex) and proof, an array of before and after: for each level from the leaf
    up the digests of the siblings on both sides. See leaf_digest, fold_proof and proof_digest.

    fields are the values that a leaf covers. The rows of a source are in the order of
    order_col, nulls first, and of their digests if that is equal; sources are in the order of
    their bytes, null first. Rows without a source have a tree of their own. Repeated rows are
    separate leaves. A table of one row has that leaf as its root and an empty proof; an empty
    table has no rows. Columns that are not named are ignored.
    """
    leaves = docs.select(
        F.col(source_col).cast("string").alias("_tree"),
        F.struct(F.col(order_col).alias("order"), *[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)]).alias("row"),
        F.unhex(leaf_digest(*fields)).alias("digest"),
    )
    leaves = leaves.withColumn("order", F.col("row.order")).withColumn("height", F.lit(0))
    leaves = placed(leaves, "_tree", ["order", "digest"]).withColumn("node", F.col("at") * _LEVELS)
    leaves = written(leaves, "manifest-places")
    families, subroots = _grow(leaves, "_tree", fan)
    subroots = written(subroots.select("_tree", "node", "height", "digest"), "manifest-subroots")

    upper, top = _grow(placed(subroots.withColumn("all", F.lit(0)), "all", ["_tree"]), "all", fan)
    root = top.select("node", "height", "digest").first()
    if root is None:
        root = (None, 0, None)

    steps = None
    for family in families + upper:
        steps = _steps(family) if steps is None else steps.union(_steps(family))
    named = leaves.select("row", "_tree", "node", F.col("digest").alias("leaf"))
    if steps is None:
        proven = named.withColumn("path", F.expr(f"slice(array(struct({_NOTHING} as before, {_NOTHING} as after)), 1, 0)"))
    else:
        # The root has no path, so pointers to it end there.
        jumps = written(steps.withColumn("up", F.expr(f"nullif(up, {root[0]}L)")), "manifest-paths")
        first = jumps.where("height = 0").select(F.col("node").alias("of"), "up", "path")
        proven = named.join(first, F.col("node") == F.col("of")).drop("of")
        distance = 1
        while distance < root[1]:
            jumps = jumps.where(F.col("height") >= distance)
            proven = _jump(proven, jumps)
            distance *= 2
            if distance < root[1]:
                jumps = written(_jump(jumps.where(F.col("height") >= distance), jumps), "manifest-paths")
    owners = subroots.select(F.col("_tree").alias("of_tree"), _hex(F.col("digest")).alias("subroot"))
    return proven.join(owners, F.col("_tree").eqNullSafe(F.col("of_tree"))).select(
        F.col("row.order").alias(order_col), *[F.col(f"row.kept{i}").alias(c) for i, c in enumerate(keep)],
        _hex(F.col("leaf")).alias("leaf"), "subroot", F.lit(root[2] and root[2].hex()).alias("root"), F.col("path").alias("proof"),
    )


def check_copies(docs: DataFrame, copy_digest: str) -> DataFrame:
    """Prove for each document whether the copy whose digest is in a column is the original.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (what the copy and the
    original's siblings lead to) and verified.
    """
    folded = fold_proof(F.col(copy_digest), F.col("proof"))
    return build_manifest(docs, keep=[copy_digest]).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
