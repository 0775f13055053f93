"""Approximate nearest neighbours by a forest of random-projection trees.

Trees are fitted on a bounded sample: each node splits its sample at the median of
its projection on the difference of two random members.  Every vector is then
filed under its leaf in every tree.  A query searches all trees through one shared
priority queue of branches, nearest border first, until the leaves opened hold a
given share of the vectors.  The vectors in those leaves are reranked by their
exact distance.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelspark.llm.frames import fresh
from labelspark.llm.vector_dedup import usable
from labelspark.sources.stages import StageWriter

# Vectors that trees are fitted on, at most, and how few of them a leaf may hold.
SAMPLE = 20_000
LEAF_SAMPLE = 100
TREES = 8
# Share of all vectors, summed over trees, in the leaves that a query opens.
OPENED = 1.0
# Vectors of one leaf that a task compares with the leaf's queries.
BLOCK = 20_000


class Tree(NamedTuple):
    """Nodes in arrays; a child below 0 is leaf ``-child - 1``."""
    normals: np.ndarray
    borders: np.ndarray
    children: np.ndarray


def grow(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """One tree over the rows of ``sample``."""
    normals, borders, children, leaves = [], [], [], 0
    work = [(np.arange(len(sample)), None)]
    while work:
        rows, parent = work.pop()
        node = None
        if len(rows) >= 2 * LEAF_SAMPLE:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            length = np.linalg.norm(a - b)
            if length > 0:
                side = sample[rows] @ ((a - b) / length)
                border = np.median(side)
                if 0 < (side > border).sum() < len(rows):
                    node = len(normals)
                    normals.append((a - b) / length)
                    borders.append(border)
                    children.append([0, 0])
                    work += [(rows[side <= border], (node, 0)), (rows[side > border], (node, 1))]
        if node is None:
            leaves += 1
            node = -leaves
        if parent:
            children[parent[0]][parent[1]] = node
    width = sample.shape[1] if sample.ndim == 2 else 0
    return Tree(np.reshape(normals, (-1, width)), np.array(borders), np.array(children, int).reshape(-1, 2))


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    at = np.zeros(len(vectors), int) if len(tree.borders) else np.full(len(vectors), -1)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.normals[node]) > tree.borders[node]
        at[inner] = tree.children[node, right.astype(int)]
    return -at - 1


def search(trees: list[Tree], counts: dict, query: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Leaves ``(tree, leaf)`` to open for ``query``, nearest first, until they hold ``wanted`` vectors."""
    sides = [tree.normals @ query - tree.borders for tree in trees]
    queue = [(0.0, number, 0 if len(tree.borders) else -1) for number, tree in enumerate(trees)]
    opened, held = [], 0
    while queue and held < wanted:
        far, number, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[number][node]
            near, other = trees[number].children[node][::1 if side <= 0 else -1]
            heapq.heappush(queue, (max(far, abs(side)), number, other))
            node = near
        if count := counts.get((number, -node - 1), 0):
            opened.append((number, -node - 1))
            held += count
    return opened


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query, ties to the smaller id, without the query's own row."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query": [], "key": [], "vec_id": [], "score": []})
    q, x = (np.stack(list(side["vector"])).astype(np.float64) for side in (queries, rows))
    keys, ids, own = rows["key"].to_numpy(), rows["vec_id"].to_numpy(), queries["key"].to_numpy()
    length, found = (x * x).sum(1), []
    for at in range(0, len(q), 256):
        near = length - 2 * q[at:at + 256] @ x.T
        for row, rough in zip(range(at, len(q)), near):
            rough[keys == own[row]] = np.inf
            # Rounding may swap close rows, so all rows that could be among the k are measured exactly.
            border = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
            some = np.flatnonzero((rough <= border + 1e-9 * (length.max() + (q[row] ** 2).sum())) & (rough < np.inf))
            exact = np.sqrt(((x[some] - q[row]) ** 2).sum(1))
            best = np.lexsort((keys[some], ids[some], exact))[:k]
            found.append(pd.DataFrame({"query": own[row], "key": keys[some[best]], "vec_id": ids[some[best]],
                                       "score": exact[best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: str, stages: StageWriter, vec_id: str = "vec_id",
                       vector: str = "embedding", k: int = 10, opened: float = OPENED) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` that meets the SQL condition ``queries``.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (Euclidean distance), nearest first, ties to
    the smaller id.  All other rows are candidates, also those with equal ids or vectors; fewer
    than ``k`` rows come back only where there are fewer.  Vectors that are NULL, empty or zero or hold NULL or
    non-finite numbers take no part, nor do rows with a NULL id or vectors of another width than
    most.  ``opened`` is the share of all vectors in the leaves that a query opens, summed over
    the trees; a larger one finds more and costs more.
    """
    asked, = fresh(vectors, "asked")
    rows = (vectors.withColumn(asked, F.expr(f"coalesce({queries}, false)"))
            .where(usable(vector) & F.col(vec_id).isNotNull())
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.col(asked).alias("asked")))
    rows = stages.write(rows.withColumn("key", F.monotonically_increasing_id()), "vectors")
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (width.width if width else 0))
    sample = rows.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = np.stack(list(sample)).astype(np.float64) if len(sample) else np.zeros((0, 1))
    rng = np.random.default_rng(0)
    trees = [grow(sample, rng) for _ in range(TREES)]

    def file(batches):
        for batch in batches:
            if len(batch):
                x = np.stack(list(batch["vector"])).astype(np.float64)
                for number, tree in enumerate(trees):
                    yield batch.assign(tree=number, leaf=leaves_of(tree, x))

    def open_leaves(batches):
        for batch in batches:
            for row in batch.itertuples():
                leaves = search(trees, counts, np.asarray(row.vector, np.float64), wanted)
                parts = [(tree, leaf, part) for tree, leaf in leaves for part in range(counts[tree, leaf] // BLOCK + 1)]
                yield pd.DataFrame(parts, columns=["tree", "leaf", "part"]).assign(
                    key=row.key, vector=[row.vector] * len(parts))

    kind = dict(rows.dtypes)["vector"]
    filed = stages.write(rows.select("key", "vec_id", "vector").mapInPandas(
        file, f"key long, vec_id long, vector {kind}, tree int, leaf int"), "leaves")
    # One short row per leaf, of which there are at most TREES * SAMPLE / LEAF_SAMPLE.
    sizes = filed.groupBy("tree", "leaf").count().collect()
    counts = {(r["tree"], r["leaf"]): r["count"] for r in sizes}
    wanted = max(opened * sum(counts.values()) / TREES, TREES * (k + 1))
    parts = F.broadcast(rows.sparkSession.createDataFrame(
        [(t, leaf, n // BLOCK + 1) for (t, leaf), n in counts.items()], "tree int, leaf int, parts int"))
    filed = filed.join(parts, ["tree", "leaf"]).withColumn("part", F.expr("cast(pmod(hash(key), parts) as int)"))
    questions = rows.where("asked").select("key", "vector").mapInPandas(
        open_leaves, f"tree int, leaf int, part int, key long, vector {kind}")
    near = (questions.groupBy("tree", "leaf", "part").cogroup(filed.drop("parts").groupBy("tree", "leaf", "part"))
            .applyInPandas(lambda q, x: _nearest(q, x, k), "query long, key long, vec_id long, score double"))
    best = near.distinct().withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy("score", "vec_id", "key"))).where(F.col("rank") <= k)
    ids = rows.where("asked").select(F.col("key").alias("query"), F.col("vec_id").alias("query_id"))
    return best.join(ids, "query").select("query_id", "rank", "vec_id", "score")
