"""Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Rows are hashed to leaves.  The leaves of a group are hashed in runs of 16, the runs in
runs of 16, and so on up to the group's own root; the groups' roots are joined
in the same way.  A row's proof is what stands beside it at each level.

Proofs are put together by pointer jumping.  Each node knows the node above it and the
digests beside it.  A self-join gives it the node two levels up and the
digests on the way there, the next one four levels up, until all nodes have
reached the root.  Leaves stay with their run meanwhile, so the joins move a
sixteenth of the rows, and the full proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.operators.ordering import positions
from labelspark.sources.stages import StageWriter

RUN = 16


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values in order, each as its UTF-8 byte count, a colon and the value, or ``-`` if NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def proof_digest(proof: str) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level to the root's and from left to right."""
    return F.expr(f"sha2(array_join(transform({proof}, beside -> concat(beside.before, beside.after)), ''), 256)")


def folded(leaf: str, proof: str) -> Column:
    """The root digest that a leaf and a proof lead to."""
    return F.expr(f"aggregate({proof}, {leaf}, (own, beside) -> sha2(concat(beside.before, own, beside.after), 256))")


def _beside(digests: str) -> Column:
    """What stands before and after position ``at`` among the digests of a run."""
    return F.expr(f"""named_struct('before', array_join(slice({digests}, 1, at), ''),
                                   'after', array_join(slice({digests}, at + 2, {RUN}), ''))""")


def _runs(nodes: DataFrame, members: Sequence[str], level: str) -> DataFrame:
    """Runs of nodes that follow each other in a tree: ``tree, place, members, alone, node, digest``.

    A run is a node of the next level, except one whose only member is all
    that is left of its tree (``alone``); that one goes by its member's digest.
    """
    runs = nodes.groupBy("tree", F.expr(f"place div {RUN}").alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("place", *members))).alias("members"))
    return runs.select("tree", F.col("run").alias("place"), "members", F.expr("run = 0 and size(members) = 1").alias("alone"),
                       F.concat_ws(":", F.lit(level), "run", "tree").alias("node"),
                       F.expr("if(run = 0 and size(members) = 1, members[0].digest, sha2(array_join(members.digest, ''), 256))")
                       .alias("digest"))


def _climb(nodes: DataFrame, stages: StageWriter, name: str) -> tuple[DataFrame, DataFrame, int]:
    """From ``tree, place, node, digest, subroot`` up to one node for each tree.

    Returns the way up from each node (``node, up, path, subroot``), the last node of
    each tree, and the number of levels in between.
    """
    links, tops, level = [], [], 0
    while True:
        runs = stages.write(_runs(nodes, ["node", "digest", "subroot"], f"{name}-{level}"), f"{name}-{level}")
        tops.append(runs.where("alone").select("tree", F.inline("members")))
        links.append(runs.where("not alone").select(F.col("node").alias("up"), "members", F.posexplode("members").alias("at", "own"))
                     .select("own.node", "up", F.array(_beside("members.digest")).alias("path"), "own.subroot"))
        nodes = runs.where("not alone").select("tree", "place", "node", "digest", F.lit(None).cast("string").alias("subroot"))
        if nodes.isEmpty():
            return reduce(DataFrame.union, links), reduce(DataFrame.union, tops), level
        level += 1


def _jump(links: DataFrame, levels: int, stages: StageWriter) -> DataFrame:
    """``node, path, subroot, root`` of all nodes, from ``node, up, path, subroot, root`` with ``up`` NULL at the root."""
    links, reach = stages.write(links, "reach-1"), 1
    while reach <= levels:
        reach *= 2
        onward = links.toDF("up", "further", "rest", "upper_subroot", "upper_root")
        links = stages.write(
            links.where("up is null").union(
                links.where("up is not null").join(onward, "up")
                .select("node", "further", F.concat("path", "rest"), F.coalesce("subroot", "upper_subroot"),
                        F.coalesce("root", "upper_root"))), f"reach-{reach}")
    return links.drop("up")


def merkle_manifest(docs: DataFrame, stages: StageWriter, fields: Sequence[str], doc_id: str = "doc_id",
                    group: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs`` with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    The leaf covers ``fields``.  Groups are ordered by ``group`` (NULL first, then by
    UTF-8 bytes), rows within a group by ``doc_id`` (NULL first) and then by leaf.  A group's only
    leaf is its subroot; the only subroot is the root.  ``proof`` lists, level by level from the leaf
    to the root, the digests ``before`` and ``after`` the row's own, joined as hex text; a
    run of one has none on either side.  ``doc_id`` and the columns in ``keep`` are returned as
    well.  Repeated rows have a leaf each.  An empty table has no rows and no root.
    """
    # NULL comes first: every other key begins with a dot.
    tree = F.coalesce(F.concat(F.lit("."), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = stages.write(docs.select(tree, F.col(doc_id).alias("id"), leaf_digest([F.col(f) for f in fields]).alias("digest"),
                                      F.struct(doc_id, *keep).alias("row")), "leaves")
    runs = stages.write(_runs(positions(leaves, ["id", "digest"], ["tree"], name="place", stages=stages), ["digest", "row"], "leaves"),
                        "runs")
    links, tops, height = _climb(runs.select("tree", "place", "node", "digest", F.lit(None).cast("string").alias("subroot")),
                                 stages, "group")
    tops = tops.select(F.col("tree").alias("key"), F.lit("").alias("tree"), "node", "digest", F.col("digest").alias("subroot"))
    more, root, rest = _climb(positions(tops, ["key"], name="place", stages=stages), stages, "root")
    paths = _jump(links.union(more).withColumn("root", F.lit(None).cast("string")).union(
        root.select("node", F.lit(None).cast("string"), F.array().cast(links.schema["path"].dataType), "subroot", "digest")),
        height + rest, stages)
    return (runs.drop("digest").join(paths, "node").select("*", F.posexplode("members").alias("at", "own"))
            .select("own.row.*", F.col("own.digest").alias("leaf"), "subroot", "root",
                    F.when(F.col("alone"), F.col("path"))
                    .otherwise(F.concat(F.array(_beside("members.digest")), "path")).alias("proof")))
