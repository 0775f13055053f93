"""Near-duplicate vectors by a subspace pigeonhole join.

Vectors are scaled to length 1 and turned by one random rotation, which spreads
their distance evenly, and then cut into blocks of few dimensions.  If two
vectors are close, at least one block has no more than its equal share of the
squared distance.  So each block joins the vectors that are within that share
of each other there: a range join, dealt out by intervals of the block's first
dimension.  The pairs found in any block are then checked on the whole vectors.

A pair is counted in the first block that finds it, so counts add up without
collecting pairs, and tasks hand on links as a forest.  Equal vectors are joined
beforehand and count as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.llm.components import connected_components
from labelspark.llm.simhash import Groups
from labelspark.sources.stages import StageWriter

BLOCK_WIDTH = 16
# Vectors that one task compares with each other at most, about.
TILE = 50_000
# Distances held at once.
AT_ONCE = 1 << 22
SLACK = 1e-5


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not NULL or empty, only finite numbers, not all zero."""
    return F.expr(f"coalesce(size({vector}) > 0 AND forall({vector}, x -> coalesce(NOT isnan(x) AND abs(x) < "
                  f"double('infinity'), false)) AND exists({vector}, x -> x <> 0), false)")


def _unit(vectors) -> np.ndarray:
    rows = np.stack(list(vectors)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def _near_pairs(left: np.ndarray, right: np.ndarray, budget: float):
    """Positions of rows of ``left`` and ``right`` within ``budget`` squared distance."""
    a = np.concatenate([-2 * left, np.ones((len(left), 1)), (left ** 2).sum(1)[:, None]], axis=1).astype(np.float32)
    b = np.concatenate([right, (right ** 2).sum(1)[:, None], np.ones((len(right), 1))], axis=1).astype(np.float32).T
    step = max(1, AT_ONCE // max(1, len(right)))
    for at in range(0, len(left), step):
        found = np.flatnonzero(a[at:at + step] @ b <= np.float32(budget + SLACK))
        yield at + found // len(right), found % len(right)


def link_vectors(vectors: DataFrame, rows: int, min_cosine: float) -> DataFrame:
    """Links among distinct ``vectors`` (``key long, vector, copies long``), ``rows`` in all, of equal width.

    Returns ``key, links, root``: how many others a task found for a key, copies
    counted, and the key that stands for its group in that task.  Sums of
    ``links`` are whole; ``root`` connects what is linked.
    """
    distance = 2 - 2 * min_cosine
    tiles = rows // TILE + 1

    def deal(batches):
        for batch in batches:
            if not len(batch):
                continue
            turned = _unit(batch["vector"])
            width = turned.shape[1]
            turned = turned @ _rotation(width)
            blocks = -(-width // BLOCK_WIDTH)
            reach = np.sqrt(distance / blocks) + SLACK
            tile = batch["key"].to_numpy() % tiles
            for block in range(blocks):
                cell = np.floor(turned[:, block * BLOCK_WIDTH] / reach).astype(np.int64)
                for other in range(tiles):
                    for guest in (0, 1):
                        yield batch.assign(width=width, block=block, cell=cell + guest, guest=guest,
                                           low=np.minimum(tile, other), high=np.maximum(tile, other), tile=tile)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        unit = _unit(group["vector"])
        width, block = unit.shape[1], int(group["block"].iloc[0])
        turned = unit @ _rotation(width)
        starts = np.arange(0, width, BLOCK_WIDTH)
        budget = distance / len(starts)
        own = turned[:, starts[block]:starts[block] + BLOCK_WIDTH]
        key, copies = group["key"].to_numpy(), group["copies"].to_numpy()
        guest, tile = group["guest"].to_numpy() == 1, group["tile"].to_numpy()
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        links, forest = np.zeros(len(group), np.int64), Groups(len(group))
        # Rows at home meet each other once and every guest from the cell before.
        sides = ([(~guest, ~guest), (guest, ~guest)] if low == high else
                 [(~guest & (tile == low), ~guest & (tile == high)), (guest & (tile == low), ~guest & (tile == high)),
                  (guest & (tile == high), ~guest & (tile == low))])
        for one, two in sides:
            one, two = np.flatnonzero(one), np.flatnonzero(two)
            if not len(one) or not len(two):
                continue
            same = np.array_equal(one, two)
            for i, j in _near_pairs(own[one], own[two], budget):
                i, j = one[i], two[j]
                if same:
                    i, j = i[i < j], j[i < j]
                for part in range(0, len(i), 1 << 16):
                    a, b = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
                    shares = np.add.reduceat((turned[a] - turned[b]) ** 2, starts, axis=1) <= budget + SLACK / 2
                    good = (shares.argmax(axis=1) == block) & shares[:, block] & (
                        np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine)
                    a, b = a[good], b[good]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    forest.join(a, b)
        some = links > 0
        return pd.DataFrame({"key": key[some], "links": links[some], "root": key[forest.root[some]]})

    dealt = vectors.mapInPandas(deal, "key long, vector array<double>, copies long, width int, block int, cell long, "
                                      "guest int, low long, high long, tile long")
    return dealt.groupBy("width", "block", "cell", "low", "high").applyInPandas(join, "key long, links long, root long")


def near_duplicates(vectors: DataFrame, stages: StageWriter, vec_id: str = "vec_id", vector: str = "embedding",
                    min_cosine: float = 0.9) -> DataFrame:
    """Links of every row of ``vectors`` whose cosine is ``min_cosine`` or more.

    Returns one row per row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach, itself included) and
    ``kept`` (whether that is its own id).  Vectors that are NULL, empty or zero, or that hold NULL
    or non-finite numbers, link with nothing, as do vectors of different widths.  Rows
    that repeat an id count as vectors of their own.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    good = rows.where(usable("vector"))
    # Numbered once written, so that every later read sees the same keys.
    written = stages.write(good.groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
                           "distinct-vectors")
    distinct = stages.write(written.withColumn("key", F.monotonically_increasing_id()), "numbered-vectors")
    found = stages.write(link_vectors(distinct.select("key", "vector", "copies"), distinct.count(), min_cosine), "links")
    components = connected_components(found.select("key", "root"), stages, "vector-components")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = (distinct.join(links, "key", "left").join(components, distinct.key == components.node, "left")
             .select("vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "key").alias("component")))
    first = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(first, "component").select("vector", "n_links", "component_id")
    linked = good.join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable("vector")).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                 F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
