"""Drop lines that many documents repeat, keeping each in one document.

The distinct lines of the corpus are indexed in shards.  A shard is a minimal
perfect hash of its line hashes, which gives each line a slot in three flat
arrays: a short fingerprint that tells strangers, the number of documents that
hold the line, and the largest document id among them.  Documents send the
hashes of their lines to the shards, where they are looked up in the arrays;
lines are never joined with lines.  A shard that is asked often (one line may
stand in a third of all documents) is copied to as many tasks as its questions
need.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.frames import fresh
from labelspark.sources.stages import StageWriter

# Distinct lines in one shard, and lookups that one task makes in it.
LINES_PER_SHARD = 250_000
LOOKUPS_PER_TASK = 1_000_000
# Stands for a NULL document id, below all others.
NO_ID = -(1 << 63)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit hashes.

    Every level hashes the keys left into a bit table and settles those that
    meet no other; the rest go on to the next level.  A key's slot is the number
    of settled bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.before, settled = [], [], 0
        while len(keys):
            bits = 64 * (len(keys) // 32 + 1)
            at = self._place(keys, len(self.levels), bits)
            alone = np.bincount(at, minlength=bits) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            self.levels.append(words)
            self.before.append(settled + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            settled = int(self.before[-1][-1])
            keys = keys[~alone[at]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(bits)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key that was not indexed, any slot or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            at = self._place(keys[left], level, 64 * len(words))
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (before[at >> 6] + below)[here]
            left = left[~here]
        return found


def _lines(text: str | None, min_chars: int) -> tuple[list[str], list[int | None]]:
    """A text's lines and their 96-bit hashes, None for lines that are too short to count."""
    import xxhash

    text = text or ""
    hashes = []
    for line in text.encode().lower().split(b"\n"):
        key = line.strip()
        long = len(key) >= min_chars and len(key.decode()) >= min_chars
        hashes.append(xxhash.xxh3_128_intdigest(key) >> 32 if long else None)
    return text.split("\n"), hashes


def _halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    return (np.array([h >> 32 for h in hashes], np.uint64).view(np.int64),
            np.array([h & 0xFFFFFFFF for h in hashes], np.int64))


def line_hashes(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """``holder, line, mark``: each document's distinct lines as a hash and a short fingerprint."""
    def hashed(batches):
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = batch.iloc[part:part + 1000]
                found = [{h for h in _lines(t, min_chars)[1] if h is not None} for t in rows["text"]]
                line, mark = _halves([h for own in found for h in own])
                yield pd.DataFrame({"holder": np.repeat(rows["holder"].to_numpy(), [len(f) for f in found]),
                                    "line": line, "mark": mark})

    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("holder"),
                       F.col(text).alias("text")).mapInPandas(hashed, "holder long, line long, mark long")


def line_index(lines: DataFrame, stages: StageWriter) -> DataFrame:
    """One row per shard: ``shard, tasks`` and the pickled ``index`` of its lines."""
    distinct = stages.write(lines.groupBy("line", "mark").agg(
        F.count_distinct("holder").alias("holders"), F.max("holder").alias("last")), "distinct-lines")
    shards = distinct.count() // LINES_PER_SHARD + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("line")  # two marks of one hash would need 2**64 lines to be likely
        keys = rows["line"].to_numpy(np.int64).view(np.uint64)
        slots = PerfectHash(keys)
        order = np.argsort(slots.slots(keys))
        arrays = [rows[c].to_numpy()[order].astype(kind) for c, kind in
                  (("mark", np.uint32), ("holders", np.int64), ("last", np.int64))]
        tasks = int(rows["holders"].sum()) // LOOKUPS_PER_TASK + 1
        return pd.DataFrame({"shard": rows["shard"].iloc[:1].to_numpy(), "tasks": [tasks],
                             "index": [pickle.dumps((slots, *arrays))]})

    dealt = distinct.withColumn("shard", F.expr(f"pmod(line, {shards})"))
    return stages.write(dealt.groupBy("shard").applyInPandas(build, "shard long, tasks long, index binary"),
                        "line-index")


def repeated_lines(lines: DataFrame, index: DataFrame, min_docs: int) -> DataFrame:
    """``holder, lines``: the hashes of the lines that each document has to give up."""
    shards = index.count()
    # One short row per shard, which is one per LINES_PER_SHARD distinct lines.
    sizes = F.broadcast(index.select("shard", "tasks"))
    asked = (lines.withColumn("shard", F.expr(f"pmod(line, {max(shards, 1)})")).join(sizes, "shard")
             .select("shard", F.expr("pmod(hash(holder), tasks)").cast("long").alias("task"), "holder", "line", "mark",
                     F.lit(None).cast("binary").alias("index")))
    copies = index.select("shard", F.explode(F.expr("sequence(0L, tasks - 1)")).alias("task"),
                          *(F.lit(0).cast("long").alias(c) for c in ("holder", "line", "mark")), "index")
    dealt = (copies.union(asked).repartition("shard", "task")
             .sortWithinPartitions("shard", "task", F.col("index").isNull()))

    def look_up(batches):
        slots = marks = holders = last = None
        for batch in batches:
            starts = np.flatnonzero(batch["index"].notna().to_numpy()).tolist()
            cuts = sorted({0, *starts, len(batch)})
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.iloc[start:end]
                if start in starts:
                    slots, marks, holders, last = pickle.loads(rows["index"].iloc[0])
                    rows = rows.iloc[1:]
                if not len(rows):
                    continue
                line, mark, holder = (rows[c].to_numpy(np.int64) for c in ("line", "mark", "holder"))
                slot = slots.slots(line.view(np.uint64))
                drop = (slot >= 0) & (marks[slot] == mark) & (holders[slot] >= min_docs) & (last[slot] != holder)
                yield pd.DataFrame({"holder": holder[drop], "line": line[drop]})

    return dealt.mapInPandas(look_up, "holder long, line long").groupBy("holder").agg(
        F.collect_list("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, stages: StageWriter, doc_id: str = "doc_id", text: str = "text",
                        min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines compare without ASCII white space at both ends and without regard to
    the case of A-Z; those under ``min_chars`` characters always stay.  A repeated
    line stays in the document with the largest id that holds it, as often as it
    stands there.  All columns are kept, ``text`` holds the lines that stay, and
    ``n_lines`` (before) and ``n_dropped`` are added (renamed with a leading
    underscore where ``docs`` has such columns).  NULL and empty texts are one
    empty line.  Rows with one id count as one document; rows with a NULL id do
    too, and count as the smallest.
    """
    lines = stages.write(line_hashes(docs, doc_id, text, min_chars), "lines")
    given_up = repeated_lines(lines, line_index(lines, stages), min_docs)
    holder, drops, kept, n_lines, n_dropped = fresh(docs, "holder", "lines", "kept", "n_lines", "n_dropped")
    given_up = given_up.toDF(holder, drops)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for content, gone in zip(texts, drops):
            if gone is None:
                rows.append((content or "", (content or "").count("\n") + 1, 0))
                continue
            gone = set(gone.tolist())
            own, hashes = _lines(content, min_chars)
            signed = (None if h is None else (h >> 32) - ((h >> 95) << 64) for h in hashes)
            stay = [line for line, h in zip(own, signed) if h is None or h not in gone]
            rows.append(("\n".join(stay), len(own), len(own) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(given_up, F.coalesce(docs[doc_id].cast("long"), F.lit(NO_ID)) == given_up[holder], "left")
    result = joined.withColumn(kept, keep(F.col(text), F.col(drops)))
    return result.select(*(F.col(f"{kept}.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns),
                         F.col(f"{kept}.n_lines").alias(n_lines), F.col(f"{kept}.n_dropped").alias(n_dropped))
