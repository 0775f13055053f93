"""Find passages that documents repeat from one another, also with small changes.

Seeds are word sequences chosen by their hashes, so that any two documents that share
enough words in a row share a seed.  All places of a seed are compared by the words that
follow there: each is tied to one that stands for it, and those that stand for others are compared
with every place.  For a pair of documents, the
shared seeds are chained in the order in which they stand in both, with a cost for
gaps, by dynamic programming over a Fenwick tree.  The words along a chain are then aligned;
where they agree well over enough words, the passage is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.hashing import xxh64_slices
from labelspark.sources.stages import StageWriter

SEED_WORDS = 5
# One seed is chosen among this many neighbours: runs of SEED_WORDS + WINDOW - 1 equal words share one. A power of two.
WINDOW = 16
# Besides, this share of all runs are seeds wherever they stand, so that changes near by do not matter.
SAMPLED = 0.25
# About so many seeds start at a word.
DENSITY = SAMPLED
# Places of a seed are compared by two sketches, each of so many word pairs that follow: with the seed, 40 words.
PAIRS = 17
AFTER = 2 * PAIRS + SEED_WORDS
# A group of places is compared in so many steps together with all others, then on its own, in parts of so many pairs.
STEPS = 8
CELLS = 1 << 17
# Seeds are dealt to so many buckets by their hashes, and those with more than one in SHARES of all to several.
BUCKETS = 2048
SHARES = 1000
# Words are stored and fetched in blocks.
BLOCK = 256
# Cost of a word between seeds, as a share of a seed's gain per word.
GAP = 0.1
# Words around a chain that alignment may extend into, and the furthest shift that it looks for after a change.
MARGIN = 128
SHIFT = 12
# How far it is to skip so many words in either document after a change; even skips come before uneven ones.
SKIP = np.add.outer(range(SHIFT + 1), range(SHIFT + 1)) + 0.01 * np.abs(np.subtract.outer(range(SHIFT + 1), range(SHIFT + 1)))
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _slide(values: np.ndarray, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each value and the ``WINDOW - 1`` after it, up to the end."""
    values, step = values.copy(), 1
    while step < WINDOW:
        values[:-step] = pick(values[:-step], values[step:])
        step *= 2
    return values


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes, under 2 ** 63, of the ``SEED_WORDS`` words from each place on; ``NONE`` where fewer are left."""
    runs, count = np.full(len(words), NONE), len(words) - SEED_WORDS + 1
    if count > 0:
        mixed = np.zeros(count, np.uint64)
        for i in range(SEED_WORDS):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count] + np.uint64(1)
        runs[:count] = _mix(mixed)
    return runs


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) >> np.uint64(1)


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts in a row: 16-bit word hashes, hashes of the runs that start there, ``marks``, first words.

    ``marks`` tells which runs are seeds.
    """
    buffer = b" ".join(texts)
    ends = np.append(np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32), len(buffer))
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = (xxh64_slices(buffer, starts, ends - starts, 0) >> np.uint64(40)).astype("<u2")
    first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    runs = _runs(words)
    # No run crosses the end of its text.
    runs[np.arange(len(words)) > np.repeat(first[1:], np.diff(first)) - SEED_WORDS] = NONE
    least = _slide(runs, np.minimum)
    chosen = _slide(least[::-1], np.maximum)[::-1] if len(least) else least
    chosen = (runs != NONE) & (runs == chosen)
    return words, runs, chosen | (runs < np.uint64(SAMPLED * 2 ** 63)), first


def word_blocks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each document's words in blocks: ``key, doc_id, block, words`` (16-bit hashes), ``after`` and ``marks``.

    ``after`` has the words that follow the block, as many as its last seed is compared by, and ``marks`` a bit for
    each word: whether a seed starts there.  ``common`` has seeds that are frequent in the text around, ``times`` how often.
    """
    def cut(batches):
        for batch in batches:
            texts = [b" ".join((t or "").lower().encode().split()) for t in batch["text"]]
            sizes = np.cumsum([len(t) for t in texts]) >> 20
            for part in np.unique(sizes):
                own = [i for i in np.flatnonzero(sizes == part).tolist() if texts[i]]
                if not own:
                    continue
                words, runs, marks, first = _hashed([texts[i] for i in own])
                seeds, times = np.unique(runs[marks], return_counts=True)
                often = times * SHARES > max(times.sum(), 20 * SHARES)
                common, rows = (seeds[often].astype(np.int64), times[often]), []
                for i, a, b in zip(own, first, first[1:]):
                    for block, at in enumerate(range(a, b, BLOCK)):
                        end = min(at + BLOCK, b)
                        rows.append((batch["key"].iat[i], batch["doc_id"].iat[i], block, words[at:end].tobytes(),
                                     words[end:min(end + AFTER, b)].tobytes(), np.packbits(marks[at:end]).tobytes(), *common))
                        common = None, None
                yield pd.DataFrame(rows, columns=["key", "doc_id", "block", "words", "after", "marks", "common", "times"])

    return (docs.where(F.col(doc_id).isNotNull())
            .select(F.monotonically_increasing_id().alias("key"), F.col(doc_id).cast("long").alias("doc_id"),
                    F.col(text).alias("text"))
            .mapInPandas(cut, "key long, doc_id long, block int, words binary, after binary, marks binary, "
                              "common array<long>, times array<long>"))


def _sketches(words: np.ndarray) -> np.ndarray:
    """For each place, a bit set for each of the ``PAIRS`` word pairs from there on; zeros end a text."""
    bits = np.zeros(len(words) + AFTER, np.uint64)
    pairs = _mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    bits[:len(pairs)] = np.where(words[1:] > 0, np.uint64(1) << (pairs & np.uint64(63)), np.uint64(0))
    for step in (1, 2, 4, 8, PAIRS - 16):
        bits[:-step] |= bits[step:]
    return bits


def _seeds(batch: pd.DataFrame) -> dict[str, np.ndarray]:
    """All seeds of a batch of blocks: ``seed, doc_id, key, place``, and sketches of the words that follow, ``near, far``."""
    texts = [w + a + bytes(2 * AFTER) for w, a in zip(batch["words"], batch["after"])]
    words = np.frombuffer(b"".join(texts), "<u2").astype(np.uint64)
    first = np.cumsum([0, *map(len, texts)]) // 2
    marks = np.zeros((len(batch), BLOCK // 8), np.uint8)
    for i, m in enumerate(batch["marks"]):
        marks[i, :len(m)] = np.frombuffer(m, np.uint8)
    row, within = np.nonzero(np.unpackbits(marks, axis=1))
    at, sketches = first[row] + within, _sketches(words)
    return {"seed": _runs(words)[at], "doc_id": batch["doc_id"].to_numpy()[row], "key": batch["key"].to_numpy()[row],
            "place": (batch["block"].to_numpy()[row] * BLOCK + within).astype(np.int32),
            "near": sketches[at + SEED_WORDS], "far": sketches[at + SEED_WORDS + PAIRS]}


def _holders(seeds: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Seeds in order, those with equal hash together, first holder first.

    Returns their positions and, for each in that order, where its group and its document's part of the group start.
    """
    by = [seeds[c] for c in ("place", "key", "doc_id", "seed")]
    order = np.lexsort(by)
    differs = [np.append(True, v[order][1:] != v[order][:-1])[:len(order)] for v in by[1:]]
    starts = lambda new: np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return order, starts(differs[2]), starts(np.any(differs, axis=0))


def _agree(sketches: list[np.ndarray], a: np.ndarray, b: np.ndarray, fifths: int) -> np.ndarray:
    """Whether so many fifths of the bits agree at places ``a`` and ``b``."""
    size = np.maximum(*(sum(np.bitwise_count(s[i]) for s in sketches) for i in (a, b)))
    return 5 * sum(np.bitwise_count(s[a] & s[b]) for s in sketches) >= fifths * size


def _alike(near: np.ndarray, far: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_leads`` by all words that follow, changed or equal, and by the nearer ones, which must agree better."""
    found = _leads([near, far], group, 3), _leads([near], group, 4), _leads([near, far], group, 5)
    return tuple(map(np.concatenate, zip(*found)))


def _leads(sketches: list[np.ndarray], group: np.ndarray, fifths: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare places of equal ``group``, which stand together, by the words that follow.

    The first place that is like none before it stands for those like it, and is compared with all of its
    group.  Returns the places that stand for others, and ``place, lead`` of each that is like one of them.
    """
    rows, left = np.arange(len(group)), np.ones(len(group), bool)
    leads, found = [rows[:0]], [np.zeros((2, 0), np.int64)]
    for _ in range(STEPS):
        if not len(rows):
            break
        first = np.flatnonzero(np.append(True, group[rows][1:] != group[rows][:-1]))
        sizes = np.diff(np.append(first, len(rows)))
        waiting = rows[left[rows]]
        lead = waiting[np.append(True, group[waiting][1:] != group[waiting][:-1])]
        by = np.repeat(lead, sizes)
        same = _agree(sketches, rows, by, fifths)
        left[rows[same]] = False
        leads.append(lead)
        found.append(np.stack([rows, by])[:, same & (rows != by)])
        rows = rows[np.repeat(np.logical_or.reduceat(left[rows], first), sizes) & (rows != by)]
    for part in np.split(rows, np.flatnonzero(group[rows][1:] != group[rows][:-1]) + 1) if len(rows) else []:
        while len(waiting := part[left[part]]):
            waiting = waiting[:max(CELLS // len(part), 1)]
            same = _agree(sketches, waiting[:, None], part[None], fifths)
            alone = same.sum(axis=1) == 1
            left[waiting[alone]] = False
            leads.append(waiting[alone])
            for lead, those in zip(waiting[~alone], same[~alone]):
                if left[lead]:
                    those = part[those]
                    left[those] = False
                    leads.append(np.array([lead]))
                    found.append(np.stack([those, np.full(len(those), lead)])[:, those != lead])
    return np.concatenate(leads), *np.concatenate(found, axis=1)


def _ties(seeds: dict[str, np.ndarray]) -> pd.DataFrame:
    """Each place of a seed tied to the first document that holds it, and to those places that stand for it.

    ``sure`` are ties where most of the words that follow agree too, so that one is enough to look closer.
    """
    order, group, part = _holders(seeds)
    # Seeds of one document only tie nothing.
    doc = seeds["doc_id"][order]
    shared = np.zeros(len(order), bool)
    shared[group[doc != doc[group]]] = True
    kept = np.flatnonzero(shared[group])
    order, doc, moved = order[kept], doc[kept], np.cumsum(shared[group]) - 1
    group, part = moved[group[kept]], moved[part[kept]]
    key, place, near, far = (seeds[c][order] for c in ("key", "place", "near", "far"))
    held = np.bincount(part, minlength=len(order))

    def in_turn(rows, others):
        """Where a seed recurs within a document, its places meet those of the other document in turn."""
        return part[others] + np.minimum(rows - part[rows], held[part[others]] - 1)

    _, one, other = _alike(near, far, group)
    later, earlier = np.maximum(one, other), np.minimum(one, other)
    rows = np.concatenate([np.arange(len(order)), later, later])
    others = np.concatenate([in_turn(np.arange(len(order)), group), earlier, in_turn(later, earlier)])
    rows, others = np.divmod(np.unique((rows << 32 | others)[doc[rows] != doc[others]]), 1 << 32)
    sure = (_agree([near, far], rows, others, 3) | _agree([near], rows, others, 4)) & (np.bitwise_count(near[rows]) > PAIRS // 2)
    return pd.DataFrame({"key": key[rows], "other": key[others], "place": place[rows], "other_place": place[others],
                         "sure": sure})


def shared_seeds(blocks: DataFrame) -> DataFrame:
    """``key, place`` of every seed that an earlier document has too, with that document's ``other, other_place``.

    The first document with a seed may hold only a short piece of what later ones share.  So places
    where other words follow are tied among each other as well (``_alike``).
    Seeds travel packed, in buckets by their hashes.
    """
    columns = {"seed": "<u8", "doc_id": "<i8", "key": "<i8", "place": "<i4", "near": "<u8", "far": "<u8"}
    counts = (blocks.where("common is not null").select(F.explode(F.arrays_zip("common", "times")).alias("c"))
              .groupBy("c.common").agg(F.sum("c.times").alias("times")))
    total = blocks.agg(F.sum(F.expr("bit_length(words) / 16"))).first()[0] or 1
    # A seed with more than one in SHARES of about all seeds is dealt to several buckets; there are fewer than SHARES such seeds.
    often = counts.where(F.col("times") * SHARES > total * DENSITY).orderBy("common").collect()
    common = np.array([r["common"] for r in often], np.uint64)
    slices = np.array([1 + int(r["times"] * SHARES / (total * DENSITY)) for r in often], np.int64)

    def pack(batches):
        for batch in batches:
            if not len(batch):
                continue
            seeds = _seeds(batch)
            bucket = (seeds["seed"] % np.uint64(BUCKETS)).astype(np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, seeds["seed"]), len(common) - 1)
                share = np.where(common[at] == seeds["seed"], slices[at], 1)
                # Every bucket of a common seed needs the places that stand for others; the others go to one bucket each.
                leads, split = np.zeros(len(share), bool), np.flatnonzero(share > 1)
                order, group, part = _holders({c: v[split] for c, v in seeds.items()})
                split = split[order]
                leads[split[part == group]] = True
                leads[split[_alike(seeds["near"][split], seeds["far"][split], group)[0]]] = True
                copies = np.where(leads, share, 1)
                rows = np.repeat(np.arange(len(share)), copies)
                turn = np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
                turn = np.where(leads[rows], turn, (_mix(seeds["key"].astype(np.uint64)) % share.astype(np.uint64)).astype(np.int64)[rows])
                seeds = {c: v[rows] for c, v in seeds.items()}
                bucket = (bucket[rows] + turn * 7) % BUCKETS
            order = np.lexsort((seeds["seed"], bucket))
            cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
            values = {c: seeds[c][order].astype(kind) for c, kind in columns.items()}
            # Bytes of equal rank stand together, which compresses well.
            yield pd.DataFrame([(k, *(v[a:b].view(np.uint8).reshape(b - a, -1).T.tobytes() for v in values.values()))
                                for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b], columns=["bucket", *columns])

    def tie(batches):
        for group in _segments(batches, ["bucket"]):
            yield _ties({c: np.concatenate([np.frombuffer(v, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]
                                            for v in group[c]]) for c, kind in columns.items()})

    return (blocks.select("key", "doc_id", "block", "words", "after", "marks")
            .mapInPandas(pack, "bucket int, " + ", ".join(f"{c} binary" for c in columns))
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(tie, "key long, other long, place int, other_place int, sure boolean"))


def chains(x: np.ndarray, y: np.ndarray) -> Iterator[np.ndarray]:
    """Disjoint chains of seeds at places ``x`` and ``y``, both rising, best first, as positions.

    A seed gains ``SEED_WORDS``; each word between seeds costs ``GAP`` in either document.
    """
    order = np.lexsort((-y, x))
    ranks = (np.unique(y, return_inverse=True)[1] + 1).tolist()
    xs, ys, size = x.tolist(), y.tolist(), int(len(y))
    tree: list = [None] * (size + 1)
    score, before = [0.0] * size, [-1] * size
    for j in order.tolist():
        best, at = None, ranks[j] - 1
        while at:
            if tree[at] is not None and (best is None or tree[at] > best):
                best = tree[at]
            at &= at - 1
        distance = GAP * (xs[j] + ys[j])
        score[j] = SEED_WORDS
        if best is not None and best[0] - distance > 0 and xs[best[1]] < xs[j]:
            score[j] += best[0] - distance
            before[j] = best[1]
        entry, at = (score[j] + distance, j), ranks[j]
        while at <= size:
            if tree[at] is None or entry > tree[at]:
                tree[at] = entry
            at += at & -at
    used = [False] * size
    for j in sorted(range(size), key=lambda i: -score[i]):
        chain = []
        while j >= 0 and not used[j]:
            used[j] = True
            chain.append(j)
            j = before[j]
        if chain:
            yield np.array(chain[::-1])


def _walk(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Follow two word sequences from their starts: words passed in each at the last good match, and matches.

    After a change the walk goes on at the nearest place where three words agree, or at the next anchor.
    """
    i = j = matches = 0
    reached = (0, 0, 0)
    anchors = anchors[::-1]
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j)
        differ = a[i:i + n] != b[j:j + n]
        run = int(differ.argmax()) if differ.any() else n
        i, j, matches = i + run, j + run, matches + run
        if run and matches >= 0.8 * max(i, j):
            reached = (i, j, matches)
        if run == n:
            break
        agree = a[i:i + SHIFT + 3, None] == b[None, j:j + SHIFT + 3]
        u, v = np.nonzero(agree[:-2, :-2] & agree[1:-1, 1:-1] & agree[2:, 2:])
        nearest = np.argmin(SKIP[u, v]) if len(u) else None
        step = None if nearest is None else (int(u[nearest]), int(v[nearest]))
        if step is None:
            while anchors and (anchors[-1][0] <= i or anchors[-1][1] <= j):
                anchors.pop()
            if not anchors:
                break
            step = anchors[-1][0] - i, anchors[-1][1] - j
        if step[0] == step[1]:
            # Words between changes agree too, even one or two.
            matches += int((a[i:i + step[0]] == b[j:j + step[1]]).sum())
        i, j = i + step[0], j + step[1]
    return reached


def stretches(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, min_words: int,
              min_similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Start and end in ``a`` and in ``b``, and similarity, of each stretch along a chain that agrees well enough.

    A chain may join passages with unrelated words between them.  Where agreement ends
    before the chain does, the next stretch begins at the first seed beyond.
    """
    at = a_from = b_from = 0
    while at < len(x):
        i, j = int(x[at]), int(y[at])
        right = _walk(a[i:], b[j:], list(zip((x[at:] - i).tolist(), (y[at:] - j).tolist())))
        left = _walk(a[a_from:i][::-1], b[b_from:j][::-1], [])
        length = max(left[0] + right[0], left[1] + right[1])
        similarity = (left[2] + right[2]) / max(length, 1)
        if length >= min_words and similarity >= min_similarity:
            a_from, b_from = i + right[0], j + right[1]
            yield i - left[0], a_from, j - left[1], b_from, similarity
        beyond = (x[at + 1:] >= i + right[0]) & (y[at + 1:] >= j + right[1])
        at = at + 1 + int(beyond.argmax()) if beyond.any() else len(x)


def _segments(batches, columns: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Rows with equal integer ``columns``, from batches in which they follow each other, as arrays by column."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        rows = {c: batch[c].to_numpy() for c in batch.columns}
        if held:
            rows = {c: np.concatenate([held[c], v]) for c, v in rows.items()}
        new = np.any([rows[c][1:] != rows[c][:-1] for c in columns], axis=0)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield {c: v[a:b] for c, v in rows.items()}
        held = {c: v[cuts[-1]:] for c, v in rows.items()}
    if held:
        yield held


def _not_alone(pairs: pd.DataFrame) -> pd.DataFrame:
    """``pairs`` without those that have one row only, unless it is sure; the first and last row stay, as more may stand in other batches."""
    same = (pairs["key"].to_numpy()[1:] == pairs["key"].to_numpy()[:-1]) & (pairs["other"].to_numpy()[1:] == pairs["other"].to_numpy()[:-1])
    return pairs[np.append(True, same) | np.append(same, True) | pairs["sure"].to_numpy()] if len(pairs) else pairs


def repeated_passages(docs: DataFrame, stages: StageWriter, doc_id: str = "doc_id", text: str = "text",
                      min_words: int = 40, min_similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    Returns one row per passage: ``doc_id, start, end`` (words of the document, end excluded), ``other_doc_id,
    other_start, other_end`` (the same in the document with the smaller id) and ``similarity``, the
    share of words that agree in order.  Words are cut at white space and compared without case.
    A passage in many documents is tied to those that stand for its copies, not to each other one.  Rows with a
    NULL id, and NULL or empty texts, have no passages; rows with one id are one document
    and not compared with each other.
    """
    blocks = stages.write(word_blocks(docs, doc_id, text), "word-blocks")
    pairs = shared_seeds(blocks).repartition("key", "other").sortWithinPartitions("key", "other")

    def chain(batches):
        rows = []
        for pair in _segments(map(_not_alone, batches), ["key", "other"]):
            if len(pair["key"]) == 1 and not pair["sure"][0]:
                continue
            # Places that stand for others of a common seed are tied in several buckets.
            places = pair["place"].astype(np.int64) << 32 | pair["other_place"]
            places, sure = np.unique(places), places[pair["sure"].astype(bool)]
            x, y = np.divmod(places, 1 << 32)
            # Passages that are long and similar enough share more than one seed, or a sure one; short phrases often do not.
            rows += [(pair["key"][0], pair["other"][0], x[c], y[c]) for c in chains(x, y) if len(c) > 1 or places[c[0]] in sure]
            if len(rows) > 5000:
                yield pd.DataFrame(rows, columns=["key", "other", "places", "other_places"])
                rows = []
        yield pd.DataFrame(rows, columns=["key", "other", "places", "other_places"])

    chained = stages.write(pairs.mapInPandas(
        chain, "key long, other long, places array<int>, other_places array<int>")
        .withColumn("chain", F.monotonically_increasing_id()), "chains")

    def needed(owner: str, places: str, side: int) -> DataFrame:
        return chained.select("chain", F.lit(side).alias("side"), F.col(owner).alias("key"), F.explode(F.expr(
            f"sequence(int(greatest({places}[0] - {MARGIN}, 0) div {BLOCK}), "
            f"int(({places}[size({places}) - 1] + {SEED_WORDS + MARGIN}) div {BLOCK}))")).alias("block"))

    wanted = needed("key", "places", 0).union(needed("other", "other_places", 1))
    empty = F.array().cast("array<int>")
    words = wanted.join(blocks.select("key", "block", "doc_id", "words"), ["key", "block"]).select(
        "chain", "side", "block", "doc_id", "words", empty.alias("places"), empty.alias("other_places"))
    seeds = chained.select("chain", F.lit(-1).alias("side"), F.lit(0).alias("block"), F.lit(0).cast("long").alias("doc_id"),
                           F.lit(b"").alias("words"), "places", "other_places")

    def align(batches):
        rows = []
        for group in _segments(batches, ["chain"]):
            # First the chain itself, then the blocks of the document, then those of the other one.
            x, y = group["places"][0], group["other_places"][0]
            turn = int(np.searchsorted(group["side"], 1))
            a, b = (np.frombuffer(b"".join(group["words"][part]), "<u2") for part in (slice(1, turn), slice(turn, None)))
            a_at, b_at = int(group["block"][1]) * BLOCK, int(group["block"][turn]) * BLOCK
            for start, end, other_start, other_end, similarity in stretches(a, b, x - a_at, y - b_at, min_words, min_similarity):
                rows.append((group["doc_id"][1], a_at + start, a_at + end,
                             group["doc_id"][turn], b_at + other_start, b_at + other_end, similarity))
        yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "other_doc_id", "other_start", "other_end", "similarity"])

    return (words.union(seeds).repartition("chain").sortWithinPartitions("chain", "side", "block")
            .mapInPandas(align, "doc_id long, start long, end long, other_doc_id long, other_start long, "
                                "other_end long, similarity double").distinct())
