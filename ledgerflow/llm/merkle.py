"""A Merkle manifest of a dataset: one root digest, and for every row the proof that ties it to the root.

Rows are the leaves of one tree for each source, in the order of their ids. A node covers an interval of leaf
ranks and hashes up to ``ARITY`` nodes of the level below. The sources' roots are the leaves of a last tree.
A node's ancestors are found level by level, by joins on the interval that contains it. Its siblings cover
what its parent's interval has beside its own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.ranks import rank_rows
from ledgerflow.llm.text import stage

#: Nodes that one node of the next level covers.
ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """The root digest, and ``proofs``: the leaves' columns with ``subroot`` and ``path``, the siblings on the way to the root."""

    root: str | None
    proofs: DataFrame


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, so that no two rows read the same.

    ``changed`` gives other values for some fields.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked), 256)


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """Stored levels of nodes above ``leaves`` (``tree``, ``rank``, ``size``, ``digest``), lowest first.

    A node covers the ranks from ``lo`` to before ``hi`` and lists its children. A tree ends with its first lone node.
    """
    nodes, levels, width = leaves.select("tree", "size", F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "digest"), [], 1
    while True:
        runs = nodes.where(F.col("size") > width).groupBy("tree", "size", F.floor(F.col("lo") / (width * ARITY)).alias("run"))
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
        nodes = stage(
            runs.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), children.alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)),
            "nodes",
        )
        if nodes.isEmpty():
            return levels
        levels.append(nodes)
        width *= ARITY


def attach_ancestors(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` and ``path``: a pair of joined sibling digests, left and right, for each level up to the root.

    ``tops`` holds each tree's ``size``, ``subroot`` and the ``path`` that leads on from there.
    """
    above = None
    for level in range(len(levels), -1, -1):
        width = ARITY**level
        #: Trees that end at this level; their only node goes on with the path from the tree's root.
        ended = tops.where(F.ceil(F.col("size") / width) == 1)
        ended = ended.where(F.col("size") > width // ARITY) if level else ended
        parents = ended.select("tree", F.lit(0).cast("long").alias("run"), F.lit(None).cast("array<struct<lo: bigint, hi: bigint, digest: string>>").alias("children"), "subroot", "path")
        if above is not None:
            parents = parents.union(above.select("tree", "run", "children", "subroot", "path"))
        nodes = levels[level - 1] if level else leaves.withColumns({"lo": F.col("rank"), "hi": F.col("rank") + 1})
        inside = parents.select(F.col("tree").alias("_tree"), F.col("run").alias("_run"), F.col("children").alias("_beside"), "subroot", "path")
        contained = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("lo") / (width * ARITY)) == F.col("_run"))
        left = F.array_join(F.filter("_beside", lambda node: node["hi"] <= F.col("lo"))["digest"], "")
        right = F.array_join(F.filter("_beside", lambda node: node["lo"] >= F.col("hi"))["digest"], "")
        step = F.when(F.col("_beside").isNull(), F.array().cast(_STEPS)).otherwise(F.array(F.struct(left.alias("left"), right.alias("right"))))
        above = nodes.join(inside, contained).withColumn("path", F.concat(step, "path")).drop("_tree", "_run", "_beside")
    return above.drop("lo", "hi")


def build_manifest(leaves: DataFrame) -> Manifest:
    """Root and proofs of ``leaves``: ``doc_id``, ``source``, ``digest`` and any other columns, which are kept.

    Within a source, leaves are ordered by ``doc_id`` (NULL first), then by digest. A NULL source is a source of its
    own, before all others. Repeated rows are leaves of their own. An empty table has no root and no proofs.
    """
    #: A mark before each name tells a missing source from an empty one, and sorts it first.
    keyed = stage(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))), "leaves")
    ranked = stage(rank_rows(keyed, "tree", ["doc_id", "digest"]), "leaves")
    levels = build_levels(ranked)

    tops = ranked.where("size = 1").select("tree", "size", "digest")
    for nodes in levels:
        tops = tops.union(nodes.where("lo = 0 AND hi = size").select("tree", "size", "digest"))
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("size").alias("leaves"), "digest")
    sources = stage(rank_rows(subroots, "tree", ["source"]), "subroots")
    upper = build_levels(sources)
    last = (upper[-1] if upper else sources).select("digest").first()
    if last is None:
        return Manifest(None, ranked.withColumns({"subroot": F.lit(None).cast("string"), "path": F.lit(None).cast(_STEPS)}))
    end = sources.groupBy("tree").agg(F.count("*").alias("size")).withColumns({"subroot": F.lit(last["digest"]), "path": F.array().cast(_STEPS)})
    reached = attach_ancestors(sources, upper, end)
    tops = stage(reached.select(F.col("source").alias("tree"), F.col("leaves").alias("size"), F.col("digest").alias("subroot"), "path"), "subroots")
    return Manifest(last["digest"], attach_ancestors(ranked, levels, tops).drop("tree", "rank", "size"))


def fold(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(path: str | Column = "path") -> Column:
    """SHA-256 of all siblings on the way to the root, left to right at each level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
