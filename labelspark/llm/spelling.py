"""Group words with their spelling variants, by pivotal pairs of letters.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Each word names two pivots: letter pairs that do not overlap, among its rarest.
An edit spoils one of them at most.  It leaves the first pivot and all before it as
they are, or the second one and all after it.  So near words are found where a pivot of one
meets a rare pair of the other at the same place of the same text.  Words that meet are
then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from math import inf
from operator import mul, xor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.sources.stages import StageWriter

# What words consist of: with A-Z lower-cased these are 90 characters, so there are at most 8,100 pairs.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rare pairs that a word is found by.  Any three hold two that do not overlap; more give a better choice of pivots.
LEAST_PAIRS, PREFIX = 3, 5
# Pairs of words that one task compares.
MEETINGS_PER_TASK = 2_000_000


def count_words(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: the words of all texts, with A-Z lower-cased, that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))).alias("run"))
    # Spellings are counted before their case is folded, which then happens once for each.
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _pairs(word: str) -> list[str]:
    return [word[i:i + 2] for i in range(len(word) - 1)]


def letter_parity(word: str) -> int:
    """One bit per letter (some share one), set for those that stand an odd number of times; an edit flips two at most."""
    return reduce(xor, (1 << ord(letter) % 63 for letter in word))


def prefix_and_pivots(word: str, order: dict[str, int], share: dict[str, float]) -> tuple[int, list[int], int, int]:
    """Where the rarest letter pairs of a word stand, and which two of them are its pivots.

    ``order`` ranks all pairs, rare ones first, and ``share`` has the part of all pairs that each
    makes up.  Returns the last rank of the prefix, the positions of all pairs up to that
    rank, and the first and second pivot.  These are chosen so that few words share the text
    up to the first one, or the text from the second one on.
    """
    pairs = _pairs(word)
    ranks = [order[pair] for pair in pairs]
    last = sorted(ranks)[:PREFIX][-1]
    prefix = [i for i, rank in enumerate(ranks) if rank <= last]
    # A text is about as rare as its pairs together; each letter is in two of them, hence the root.
    from_start = list(accumulate((share[pair] ** 0.5 for pair in pairs), mul))
    from_end = list(accumulate((share[pair] ** 0.5 for pair in reversed(pairs)), mul))[::-1]
    # The best first pivot that begins before each position, then the best two; pivots lie two characters apart.
    none = (inf, -1, -1)
    one, two = [none] * len(word), none
    for i in range(len(pairs)):
        one[i + 1] = one[i]
        if ranks[i] <= last:
            cost, first, _ = one[max(i - 1, 0)]
            one[i + 1] = min(one[i], (from_start[i], i, -1))
            two = min(two, (cost + from_end[i], first, i))
    return last, prefix, *two[1:]


def signatures(words: DataFrame) -> DataFrame:
    """``words`` with the ``last`` rank of their prefix, its positions, the ``first`` and ``second`` pivot, and the parity of their ``letters``."""
    letters = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("pair"))
    counts = {r["pair"]: r["n"] for r in letters.groupBy("pair").agg(F.count("*").alias("n")).collect()}
    order = {pair: rank for rank, pair in enumerate(sorted(counts, key=lambda pair: (counts[pair], pair)))}
    total = sum(counts.values())
    share = {pair: n / total for pair, n in counts.items()}

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [prefix_and_pivots(word, order, share) for word in batch["word"]]
            yield batch.join(pd.DataFrame(found, batch.index, ["last", "prefix", "first", "second"])).assign(
                letters=[letter_parity(word) for word in batch["word"]])

    return words.mapInPandas(signed, "word string, n long, last int, prefix array<int>, first int, second int, letters long")


def near_words(signed: DataFrame, stages: StageWriter) -> DataFrame:
    """``word, n, other, other_n`` for all words that one edit turns into each other, in both directions.

    Words meet where a part and the number of characters agree.  Meetings are counted
    first: common parts are split over several tasks, and the tasks get about equal work.
    """
    held = signed.select(
        F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"),
        F.col("letters").alias("other_letters"),
        F.explode(F.expr("""flatten(transform(prefix, i -> array(
            concat(length(word), '^', left(word, i + 2)), concat(length(word), '$', substring(word, i + 1)))))""")).alias("part"))
    asked = signed.select("word", "n", "last", "letters", F.explode(F.expr("""flatten(transform(
        sequence(length(word) - 1, length(word) + 1), chars -> array(
            concat(chars, '^', left(word, first + 2)), concat(chars, '$', substring(word, second + 1)))))""")).alias("part"))
    meetings = stages.write(
        asked.groupBy("part").agg(F.count("*").alias("a")).join(held.groupBy("part").agg(F.count("*").alias("h")), "part")
        .select("part", F.expr(f"a * h div {MEETINGS_PER_TASK} + 1").alias("tasks"), F.expr("a * h").alias("n")), "meetings")
    partitions = (meetings.agg(F.sum("n")).first()[0] or 0) // MEETINGS_PER_TASK + 1
    common = meetings.where("tasks > 1").select("part", "tasks")
    asked = asked.join(common, "part", "left").withColumn("task", F.expr("pmod(hash(word), coalesce(tasks, 1))")).drop("tasks")
    held = (held.join(common, "part", "left")
            .withColumn("task", F.explode(F.expr("sequence(0L, coalesce(tasks, 1) - 1)"))).drop("tasks"))
    found = (asked.repartition(partitions, "part", "task").join(held.repartition(partitions, "part", "task"), ["part", "task"])
             # A pivot is sure to be in the other word's prefix if that reaches as far as its own.
             .where("last <= other_last and bit_count(letters ^ other_letters) <= 2")
             .where("levenshtein(word, other, 1) = 1"))
    return found.selectExpr("stack(2, word, n, other, other_n, other, other_n, word, n)").toDF(
        "word", "n", "other", "other_n").distinct()


def follow(forms: DataFrame, hops: int, stages: StageWriter) -> DataFrame:
    """``word, root``: the end of each word's chain of ``forms`` (``word, form``), at most ``hops`` long."""
    roots, reach = stages.write(forms.toDF("word", "root"), "roots-1"), 1
    while reach < hops:
        reach *= 2
        further = roots.toDF("root", "further")
        roots = stages.write(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                             f"roots-{reach}")
    return roots


def spelling_variants(docs: DataFrame, stages: StageWriter, text: str = "text", min_chars: int = 6,
                      min_count: int = 5, times: int = 5) -> DataFrame:
    """The words of all texts, each with the more frequent word that it is a variant of.

    Words are runs of the letters A-Z and U+00C0 to U+00FF, with A-Z lower-cased, of at least
    ``min_chars`` characters (4 or more) that occur ``min_count`` times in all.  One row per
    word: ``word``; ``n``, its occurrences; ``n_near``, the number of words one edit away;
    ``form``, the most frequent of these (of equals, the first in code-point order) if it occurs
    at least ``times`` (more than 1) as often as the word, else NULL; ``form_n``, its occurrences; ``root``, the
    last of the forms that follow from the word, or the word itself.  NULL and empty
    texts hold no words; repeated rows count each time; other columns are not read.
    """
    if min_chars <= LEAST_PAIRS or times <= 1:
        raise ValueError("words need three pairs of letters, and forms have to be more frequent than their variants")
    words = stages.write(count_words(docs, text, min_chars, min_count), "words")
    near = near_words(stages.write(signatures(words), "signatures"), stages)
    # Of the near words, the most frequent one comes first.
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    judged = stages.write(
        near.groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
        .withColumn("best", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")))
        .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")), "variants")
    # Each hop multiplies the occurrences.
    most, hops = words.agg(F.max("n")).first()[0] or 0, 0
    while most >= min_count * times ** (hops + 1):
        hops += 1
    roots = follow(judged.where("form is not null").select("word", "form"), hops, stages)
    return (words.join(judged, "word", "left").join(roots, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n",
                    F.coalesce("root", "word").alias("root")))
