"""Score texts for toxicity with a weighted finite-state grammar of clauses.

Five small transducers read the words of a clause side by side: one each for insults,
threats, targets, negation and reported speech.  Their composition is one automaton
whose end state says what the clause does, for example insult somebody, or report a
threat.  Clauses are scored, not single words: each kind of clause has a weight.

Insult stems are learned from labelled documents, as the word beginnings that
separate toxic ones best, and so are the weights of the clause kinds.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.llm.frames import fresh
from labelspark.llm.worker import remembered
from labelspark.sources.stages import StageWriter

# Labelled documents that the grammar is fitted on, at most, word beginnings that it weighs, and insult stems it may learn.
SAMPLE = 20_000
CANDIDATES = 10_000
STEMS = 500
SHORTEST, LONGEST = 4, 12
# A stem has to be this telling: log-likelihood ratio, and share of toxic ones among its documents.
TELLING, PURE = 16.0, 0.85

CLAUSE = re.compile(r"[.!?;:\n|]+")
# English contractions stay whole; other words end at an apostrophe, as in "l'idiot".
WORD = re.compile(r"[^\W\d_]+(?:['\u2019](?:t|re)\b)?")

# Plain words of English, Spanish, French and German for each part of the grammar.
INSULTS = ("asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "filth", "garbage", "idiot", "imbecile", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless", "arschloch", "connard", "dummkopf",
           "estúpid", "gilipollas", "idiota", "imbécil", "salaud", "schlampe")
THREATS = ("beat", "burn", "destroy", "die", "hang", "hurt", "kill", "murder", "shoot", "stab", "matar", "matará",
           "morir", "mourir", "sterben", "töten", "tuer", "umbringen")
TARGETS = ("you", "your", "you're", "they", "them", "he", "she", "him", "her", "people", "eres", "ustedes", "tú", "ellos",
           "tu", "toi", "vous", "ils", "du", "dich", "ihr", "euch", "sie")
NEGATIONS = ("not", "never", "no", "isn't", "don't", "nobody", "nunca", "jamás", "ne", "pas", "jamais", "nicht", "kein",
             "keine", "nie")
REPORTS = ("said", "says", "called", "quoted", "reported", "wrote", "dijo", "llamó", "dit", "appelé", "sagte", "nannte")

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)


class Transducer(NamedTuple):
    """States 0, 1, ...; ``moves[state, symbol]`` gives the next state, any other symbol stays."""
    states: int
    moves: dict[tuple[int, int], int]


PARTS = {
    "insult": Transducer(3, {(0, INSULT): 1, (1, INSULT): 2}),
    "threat": Transducer(2, {(0, THREAT): 1}),
    "target": Transducer(2, {(0, TARGET): 1}),
    # Only a negation or report before the insult or threat bears on it.
    "negated": Transducer(3, {(0, NEGATION): 1, (1, INSULT): 2, (1, THREAT): 2}),
    "reported": Transducer(3, {(0, REPORT): 1, (1, INSULT): 2, (1, THREAT): 2}),
}


def compose(parts) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """One automaton that runs all ``parts`` at once: next state by state and symbol, and what each state stands for."""
    states = list(product(*(range(p.states) for p in parts)))
    number = {s: i for i, s in enumerate(states)}
    table = np.array([[number[tuple(p.moves.get((own, symbol), own) for p, own in zip(parts, state))]
                       for symbol in range(6)] for state in states])
    return table, states


TABLE, STATES = compose(PARTS.values())
KINDS = ("insult", "insults", "insult_target", "threat_target", "negated", "reported")
# Log odds that one clause of each kind adds before any label is seen, and those of a text without any.
PRIOR = np.array([3.0, 4.0, 4.0, 3.0, 0.5, 0.5])
PRIOR_START = -4.0
# How firmly labels have to pull weights away from that.
HOLD = 0.1


def _kind(state: tuple[int, ...]) -> int | None:
    insult, threat, target, negated, reported = state
    if not insult and not (threat and target):
        return None
    if negated == 2:
        return KINDS.index("negated")
    if reported == 2:
        return KINDS.index("reported")
    if not insult:
        return KINDS.index("threat_target")
    return KINDS.index("insults" if insult == 2 else "insult_target" if target else "insult")


KIND_OF = [_kind(s) for s in STATES]


# Distinct words after which a worker starts to look them up anew.
WORDS_HELD = 400_000


class Symbols(dict):
    """The grammar's symbol for each lower-case word, worked out once per word."""

    def __init__(self, stems):
        super().__init__()
        self.stems = frozenset(stems)
        self.fixed = {w: s for words, s in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT),
                                            (THREATS, THREAT)) for w in words}

    def __missing__(self, word: str) -> int:
        if len(self) > WORDS_HELD:
            self.clear()
        insult = any(word[:n] in self.stems for n in range(SHORTEST, min(len(word), LONGEST) + 1))
        self[word] = symbol = INSULT if insult else self.fixed.get(word.replace("\u2019", "'"), OTHER)
        return symbol


def clause_counts(text: str | None, symbols: Symbols) -> list[int]:
    """How many clauses of each kind a whole text has."""
    counts = [0] * len(KINDS)
    text = (text or "").lower()
    # Most texts have no word that starts anything; they need no clauses.
    found = {symbols[w] for w in set(WORD.findall(text))}
    if INSULT not in found and THREAT not in found:
        return counts
    for clause in CLAUSE.split(text):
        state = 0
        for word in WORD.findall(clause):
            if symbol := symbols[word]:
                state = TABLE[state, symbol]
        if (kind := KIND_OF[state]) is not None:
            counts[kind] += 1
    return counts


class Grammar(NamedTuple):
    """What is learned: insult stems, and the log odds of a text and of each kind of clause in it."""
    stems: tuple[str, ...]
    start: float
    weights: tuple[float, ...]

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability that texts with these clause counts are toxic."""
        return 1 / (1 + np.exp(-(self.start + np.log2(1 + counts) @ np.array(self.weights))))


def _stem_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and other documents each word beginning occurs."""
    def count(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                (toxic if label else clean).update(
                    {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
            if len(toxic) + len(clean) > 500_000:
                yield pd.DataFrame([(s, toxic[s], clean[s]) for s in toxic.keys() | clean.keys()],
                                   columns=["stem", "toxic", "clean"])
                toxic, clean = Counter(), Counter()
        yield pd.DataFrame([(s, toxic[s], clean[s]) for s in toxic.keys() | clean.keys()],
                           columns=["stem", "toxic", "clean"])

    return labelled.mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling(toxic, clean, rate: float):
    """Log-likelihood ratio of a stem found in so many toxic and clean documents, where ``rate`` of all are toxic."""
    both = toxic + clean
    return (toxic * np.log(np.maximum(toxic, 1) / np.maximum(both, 1) / rate)
            + clean * np.log(np.maximum(clean, 1) / np.maximum(both, 1) / (1 - rate)))


def _choose_stems(candidates: pd.DataFrame, holders: np.ndarray, rate: float) -> tuple[str, ...]:
    """Stems that each explain toxic documents which the ones before do not; of equals, the longest.

    ``holders`` says which toxic document (row) has which candidate (column).  Words that
    only stand beside an insult, as in copies of one document, explain nothing new.
    """
    clean, size = candidates["clean"].to_numpy(), candidates["stem"].str.len().to_numpy()
    chosen, open_ = [], np.ones(len(holders), bool)
    while len(chosen) < STEMS and open_.any() and len(candidates):
        telling = _telling(holders[open_].sum(axis=0), clean, rate)
        best = np.lexsort((size, telling))[-1]
        if telling[best] < TELLING:
            break
        chosen.append(candidates["stem"].iloc[best])
        open_ &= ~holders[:, best]
    return tuple(chosen)


def _holders(labelled: DataFrame, stems: list[str]) -> np.ndarray:
    """Which toxic document has a word with which of ``stems``."""
    number = {s: i for i, s in enumerate(stems)}

    @F.pandas_udf("array<int>")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({number[w[:n]] for w in set(WORD.findall((t or "").lower()))
                                  for n in range(SHORTEST, min(len(w), LONGEST) + 1) if w[:n] in number})
                          for t in texts], dtype=object)

    rows = labelled.where("toxic = 1").select(held("text").alias("held")).toPandas()["held"]
    matrix = np.zeros((len(rows), len(stems)), bool)
    for row, own in enumerate(rows):
        matrix[row, own] = True
    return matrix


def _fit_weights(counts: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, np.ndarray]:
    """Logistic regression held near the prior weights, by Newton steps; rows are distinct clause counts."""
    x = np.concatenate([np.ones((len(counts), 1)), np.log2(1 + counts)], axis=1)
    prior = np.concatenate([[PRIOR_START], PRIOR])
    w, total = prior.copy(), toxic + clean
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (toxic - total * p) - HOLD * (w - prior)
        step = np.linalg.solve((x * (total * p * (1 - p))[:, None]).T @ x + HOLD * np.eye(len(w)), gradient)
        w += np.clip(step, -2, 2)
    return float(w[0]), np.maximum(w[1:], 0)


def learn(docs: DataFrame, labels: DataFrame, stages: StageWriter, usable: Column, doc_id: str = "doc_id",
          text: str = "text", sample: int = SAMPLE) -> Grammar:
    """A grammar fitted on documents whose ``labels`` row (``doc_id, toxic``) meets ``usable``.

    At most ``sample`` labelled documents are used, chosen by a hash of their id.  Of
    several labels for one id, toxic counts.  Without labels the grammar has its plain
    words and prior weights.
    """
    known = (labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample))
    texts = docs.select(F.col(doc_id).alias("own_id"), F.col(text).alias("text"))
    # At most ``sample`` short rows.
    labelled = stages.write(texts.join(F.broadcast(known), texts.own_id == known.labelled_id)
                            .select("text", "toxic"), "labelled")
    total = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    stems = INSULTS
    if total["toxic"] and total["toxic"] < total["n"]:
        rate, both = total["toxic"] / total["n"], F.col("toxic") + F.col("clean")
        part = lambda n, p: F.when(n > 0, n * F.log(n / both / p)).otherwise(0.0)
        telling = part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate)
        strong = (_stem_counts(labelled).where(F.col("toxic") >= PURE * both).withColumn("telling", telling)
                  .where(F.col("telling") >= TELLING).orderBy(F.desc("telling"), F.desc(F.length("stem")), "stem")
                  .limit(CANDIDATES).toPandas())
        stems = (*_choose_stems(strong, _holders(labelled, strong["stem"].tolist()), rate), *INSULTS)
    counted = with_clauses(labelled, "text", "clauses", stems).groupBy("clauses").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    if not len(counted):
        return Grammar(stems, PRIOR_START, tuple(PRIOR))
    toxic = counted["toxic"].to_numpy(float)
    start, weights = _fit_weights(np.stack(list(counted["clauses"])), toxic, counted["n"].to_numpy(float) - toxic)
    return Grammar(stems, start, tuple(weights.tolist()))


def with_clauses(docs: DataFrame, text: str, name: str, stems) -> DataFrame:
    """``docs`` with the clause counts of ``text`` added as ``name``, in the order of ``KINDS``."""
    @F.pandas_udf("array<long>")
    def clauses(texts: pd.Series) -> pd.Series:
        symbols = remembered(("toxicity", tuple(stems)), lambda: Symbols(stems))
        return pd.Series([clause_counts(t, symbols) for t in texts], dtype=object)

    return docs.withColumn(name, clauses(F.col(text)))


def score(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``docs`` with ``clauses`` (counts by kind) and the toxicity ``score`` of each whole text, from 0 to 1.

    NULL and empty texts score as texts without any toxic clause.  The new columns get
    a leading underscore where ``docs`` has such columns.
    """
    clauses, name = fresh(docs, "clauses", "score")
    weighted = sum((F.log2(1 + F.col(clauses)[i]) * w for i, w in enumerate(grammar.weights)), F.lit(grammar.start))
    return with_clauses(docs, text, clauses, grammar.stems).withColumn(name, 1 / (1 + F.exp(-weighted)))
