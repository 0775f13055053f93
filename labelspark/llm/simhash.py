"""Near-duplicate documents by SimHash and a self-join of binary tries.

A document's fingerprint has a bit for each of the 64 bits of its shingles'
hashes, set where more than half of the hashes have it.  Two fingerprints link
when they differ in at most ``max_bits`` bits.

The join looks for links among distinct fingerprints.  Cut into ``max_bits +
1`` blocks, two linked fingerprints share at least one whole block, so each
block deals the fingerprints out to tasks by its value.  A task reads its
fingerprints as a binary trie and descends it with pairs of nodes: each level
adds the differing bits, and a pair that exceeds the budget ends there with
all below it.  Pairs of subtrees that are already joined are skipped, so a
large group of near copies costs no more than its links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.components import connected_components
from labelspark.llm.frames import fresh
from labelspark.llm.hashing import xxh64_slices
from labelspark.sources.stages import StageWriter

BITS = 64
SEED = 42
FOUR_BITS = np.uint64(0x0001000100010001)
# Bytes of text whose shingles are hashed together.
CHUNK_BYTES = 1 << 20
# Node pairs held at once while descending the trie.
FRONTIER = 1 << 20


def _fingerprints(normal: list[bytes], shingle_words: int) -> np.ndarray:
    """Fingerprints of non-empty texts whose words are joined by single spaces."""
    buffer = b" ".join(normal)
    ends = np.append(np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32), len(buffer))
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = np.searchsorted(ends, np.cumsum([len(t) + 1 for t in normal]) - 1)
    first = np.concatenate([[0], last[:-1] + 1])
    width = np.minimum(shingle_words, last - first + 1)
    shingles = last - first + 2 - width
    offsets = np.cumsum(shingles) - shingles
    word = np.arange(shingles.sum()) + np.repeat(first - offsets, shingles)
    a, b = starts[word], ends[word + np.repeat(width - 1, shingles)]
    hashes = xxh64_slices(buffer, a, b - a, SEED)
    # Sum four bit positions at a time, 16 bits for each, over runs short enough not to overflow.
    runs = np.unique(np.concatenate([offsets, np.arange(0, len(hashes), 65_535)]))
    sums = np.stack([np.add.reduceat((hashes >> np.uint64(i)) & FOUR_BITS, runs) for i in range(16)], axis=1)
    counts = np.stack([(sums >> np.uint64(16 * lane)) & np.uint64(65_535) for lane in range(4)], axis=1)
    counts = np.add.reduceat(counts.reshape(-1, BITS), np.searchsorted(runs, offsets), axis=0)
    return np.packbits(2 * counts > shingles[:, None].astype(np.uint64), axis=1, bitorder="little").view("<i8")[:, 0]


def fingerprints(texts, shingle_words: int) -> np.ndarray:
    """SimHash of each whole text as a signed 64-bit integer; 0 without words."""
    result = np.zeros(len(texts), np.int64)
    held, rows, size = [], [], 0
    for row, text in enumerate(texts):
        normal = b" ".join(text.encode().lower().split()) if text else b""
        if normal:
            held.append(normal)
            rows.append(row)
            size += len(normal)
        if size > CHUNK_BYTES:
            result[rows] = _fingerprints(held, shingle_words)
            held, rows, size = [], [], 0
    if held:
        result[rows] = _fingerprints(held, shingle_words)
    return result


def with_fingerprint(docs: DataFrame, text: str, name: str, shingle_words: int) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` added as ``name``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist(), shingle_words))

    # Filters on the fingerprint would otherwise have it computed a second time.
    return docs.withColumn(name, simhash.asNondeterministic()(F.col(text)))


class Groups:
    """Disjoint sets over positions, joined many links at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (nearer := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = nearer


def trie_links(keys: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """For each of the sorted, distinct ``keys``, the position of its group.

    Keys join when they agree in the first ``depth`` bits and differ in at most
    ``max_bits`` bits in all; a group holds what such links connect.
    """
    groups = Groups(len(keys))
    if not len(keys):
        return groups.root
    heads = keys >> np.uint64(BITS - depth) if depth else np.zeros(len(keys), np.uint64)
    cuts = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1], [True]]))
    lo, hi = cuts[:-1], cuts[1:]
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    # A frontier of node pairs: key ranges [lo, hi) of both nodes and their differing bits so far.
    stack = [(BITS - depth - 1, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        bit, pairs = stack.pop()
        changes = np.concatenate([[0], np.cumsum(groups.root[1:] != groups.root[:-1])])
        a, a_end, b, b_end, _ = pairs
        joined = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
                  & (groups.root[a] == groups.root[b]))
        pairs = pairs[:, ~joined]
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        if not pairs.shape[1]:
            continue
        a, a_end, b, b_end, differ = pairs
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        own = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]), np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~own]], axis=1)
        sizes = below[1] - below[0], below[3] - below[2]
        below = below[:, (sizes[0] > 0) & (sizes[1] > 0) & (below[4] <= max_bits)
                      & ~((below[0] == below[2]) & (sizes[0] == 1))]
        leaves = (below[1] - below[0] == 1) & (below[3] - below[2] == 1)
        x, y = below[0, leaves], below[2, leaves]
        near = np.bitwise_count(keys[x] ^ keys[y]) <= max_bits
        groups.join(x[near], y[near])
        if (~leaves).any():
            stack.append((bit - 1, below[:, ~leaves]))
    return groups.root


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column of distinct longs.  The result (``a, b``) holds a
    spanning forest for each shared block rather than every pair.
    """
    name, = prints.columns
    blocks = max_bits + 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    width = min(b - a for a, b in zip(cuts, cuts[1:]))
    turned = [F.struct(F.lit(at).alias("turn"),
                       (F.shiftleft(name, at).bitwiseOR(F.shiftrightunsigned(name, BITS - at)) if at
                        else F.col(name)).alias("key")) for at in cuts[:-1]]
    dealt = (prints.select(F.explode(F.array(*turned)).alias("t")).select("t.*")
             .repartition("turn", F.shiftrightunsigned("key", BITS - width)))

    def links(batches):
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        for turn, own in rows.groupby("turn"):
            keys = np.sort(own["key"].to_numpy(np.int64).view(np.uint64))
            root = trie_links(keys, width, max_bits)
            linked = np.flatnonzero(root != np.arange(len(keys)))
            at, back = np.uint64(turn), np.uint64((BITS - turn) % BITS)
            original = (keys >> at) | (keys << back) if turn else keys
            yield pd.DataFrame({"a": original[linked].view(np.int64), "b": original[root[linked]].view(np.int64)})

    return dealt.mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, stages: StageWriter, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate group of every row of ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (long),
    ``component_id``, the smallest id that links can reach, itself included, and
    ``component``, a key of the group that also tells groups without ids apart.
    Texts are lower-cased in A-Z and cut into words at ASCII white space; a text
    with fewer words than a shingle is one shingle.  NULL and empty texts have
    fingerprint 0 and link like any other.  Repeated rows each keep their row; a
    NULL id takes part, but is a ``component_id`` only where no row of the group
    has an id.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stages.write(with_fingerprint(rows, "text", "fingerprint", shingle_words).drop("text"), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(prints.select("fingerprint"), max_bits)
    components = connected_components(links, stages, "fingerprint-components")
    known = prints.join(components, prints.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(known.join(first, "component").select("fingerprint", "component_id", "component"),
                     "fingerprint").select("doc_id", "fingerprint", "component_id", "component")


def keep_one(docs: DataFrame, stages: StageWriter, doc_id: str = "doc_id", text: str = "text",
             shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the group's smallest id stays.  Where several rows of a
    group have that id, one of them stays.
    """
    own, kept_id, kept_print = fresh(docs, "own_fingerprint", "kept_id", "kept_fingerprint")
    groups = near_duplicates(docs, stages, doc_id, text, shingle_words, max_bits)
    kept = (groups.where("doc_id <=> component_id").groupBy("component")
            .agg(F.min("doc_id").alias(kept_id), F.min("fingerprint").alias(kept_print)).drop("component"))
    marked = with_fingerprint(docs, text, own, shingle_words)
    return (marked.join(kept, marked[doc_id].eqNullSafe(kept[kept_id]) & (marked[own] == kept[kept_print]), "left_semi")
            .dropDuplicates([doc_id, own]).drop(own))
