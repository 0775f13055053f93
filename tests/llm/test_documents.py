"""Document operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from labelspark.llm import line_dedup, mixing, packing, passages, simhash, toxicity
from labelspark.llm.frames import start

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, size int, tokens string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Invented documents with copies, shared lines, NULLs, repeated rows and a long text."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(n))
    shared = [words(9) for _ in range(5)]
    texts = ["\n".join([words(rng.randint(1, 60)), rng.choice(shared).title(), "  " + rng.choice(shared), "short"])
             for _ in range(120)]
    texts += [texts[0], texts[1] + " more", words(30_000), None, "", " \n\t", "one", "two words", "é" * 30 + "\n" + "É" * 30]
    found = [(i, t) for i, t in enumerate(texts)] + [(None, texts[5]), (None, None), (7, texts[7]), (8, texts[9])]
    return [(i, t, None, None if k % 9 == 0 else f"s{k % 4}", 0, "x", 1, "t") for k, (i, t) in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines(spark, docs, rows):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    number = lambda i: -1 if i is None else i
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(number(i))
    stays = lambda line, i: len(holders.get(key(line), ())) < 3 or max(holders[key(line)]) == number(i)
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(line, i)]
        expected.append((number(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.drop_repeated_lines(docs, start(spark, "t")).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted((number(r[0]), *r[1:]) for r in got.collect()) == sorted(expected)


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000, np.uint64))
    assert sorted(line_dedup.PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))] if words else []
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0) > len(hashes), bitorder="little").view("<i8")[0])


def test_similar_documents(spark, docs, rows):
    prints = np.array([plain_fingerprint(r[1]) for r in rows], np.int64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    ids = np.array([1 << 60 if r[0] is None else r[0] for r in rows])
    least = ids
    while ((step := np.where(near, least[None, :], 1 << 61).min(axis=1)) != least).any():
        least = step
    got = simhash.near_duplicates(docs, start(spark, "t")).collect()
    plain = lambda v: 1 << 60 if v is None else v
    assert sorted((plain(r[0]), r[1], plain(r[2])) for r in got) == sorted(zip(ids.tolist(), prints.tolist(), least.tolist()))
    kept = simhash.keep_one(docs, start(spark, "t"))
    assert kept.columns == docs.columns
    assert kept.count() == len({r["component"] for r in got})


def test_trie_links_equal_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 300, np.uint64)
    keys = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) for _ in range(5))]))
    groups = simhash.Groups(len(keys))
    groups.join(*np.nonzero(np.bitwise_count(keys[:, None] ^ keys[None, :]) <= 3))
    assert (simhash.trie_links(keys, 0, 3) == groups.root).all()


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "c", None])) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), start(spark, "t"))
    first, again = (sorted(mixed.select("doc_id", "size", "copies").collect()) for _ in range(2))
    assert first == again and len(first) == len(rows)
    sums = mixed.groupBy("source").agg(F.first("source_size").alias("own"), F.first("target").alias("target"),
                                       F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    sizes = {r["source"]: r["own"] for r in sums}
    # Weights 5, 2, 1 and again 5 for NULL: the two heavy sources are full, the others share the rest 2 to 1.
    rest = 1.5 * sum(sizes.values()) - 2 * (sizes["a"] + sizes[None])
    expected = {"a": 2 * sizes["a"], None: 2 * sizes[None], "b": rest * 2 / 3, "c": rest / 3}
    for r in sums:
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert abs(r["taken"] - r["target"]) <= 40 and r["most"] <= 2


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).toPandas()
    wanted = sorted(np.array([*whole.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for r in rows
                    if r[0] not in (None, 7, 8))
    known = pieces[pieces["doc_id"].notna() & ~pieces["doc_id"].isin([7, 8])].sort_values(["doc_id", "start"])
    assert sorted(b"".join(g) for _, g in known.groupby("doc_id")["tokens"]) == wanted
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = (placed["offset"] + placed["length"]).groupby(placed["sequence_id"])
    assert (ends.shift().fillna(0) == placed["offset"]).all()
    assert all(n <= 2048 and n & (n - 1) == 0 for n in ends.last())


def test_repeated_passages(spark):
    rng = random.Random(2)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage, texts = words(60), [words(rng.randint(60, 300)) for _ in range(30)]
    for i in (3, 11, 20):
        texts[i][40:40] = passage
    changed = [*passage[:30], "new", *passage[31:]]
    texts[25][50:50] = changed
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(40, " ".join(texts[5])), (None, " ".join(texts[5])), (41, None)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), start(spark, "t")).collect()
    spans = {(r["doc_id"], r["other_doc_id"]): (r["start"], r["end"]) for r in found}
    expected = {(11, 3): (40, 100), (20, 3): (40, 100), (25, 3): (50, 110), (40, 5): (0, len(texts[5]))}
    assert expected.items() <= spans.items()
    assert all({i, j} <= {3, 11, 20, 25} for i, j in spans.keys() - expected.keys())


def test_tokens_of_texts_with_added_tokens():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: marks that only a tokenizer's own output has as a rule.
    for text in ("One<|endoftext|>two", "<|startoftext|> Three\nfour <|endoftext|>", "<|endoftext|"):
        wanted = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing.WordTokens(path).encode(text), "<u4").tolist() == wanted


def passages_of(spark, texts):
    """Passages found in lists of words, with the lists' positions as ids: ``{(doc_id, other_doc_id): [(start, end), ...]}``."""
    rows, found = [(i, " ".join(t)) for i, t in enumerate(texts)], defaultdict(list)
    for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), start(spark, "t")).collect():
        found[r["doc_id"], r["other_doc_id"]].append((r["start"], r["end"]))
    return {pair: sorted(spans) for pair, spans in found.items()}


def test_passages_with_unrelated_words_between(spark):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts = []
    for first, between, second in ((60, 100, 60), (60, 150, 400), (8, 20, 60)):
        one, two = words(first), words(second)
        texts += [[*words(50), *one, *words(between), *two, *words(50)] for _ in range(2)]
    found = passages_of(spark, texts)
    assert found[1, 0] == [(50, 110), (210, 270)]
    assert (260, 660) in found[3, 2] or found[3, 2] == [(50, 660)]
    assert found[5, 4] == [(78, 138)]


def test_passage_whose_pieces_stand_in_earlier_documents(spark):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage = words(66)
    texts = [[*words(40), *passage[i:i + 22], *words(40)] for i in range(0, 45, 4)]
    texts += [[*words(30), *passage, *words(30)] for _ in range(2)]
    # Few words, each repeated many times; the first text has fewer of them.
    texts += [["in"] * n + ["hare"] * n + words(20) for n in (12, 40, 40)]
    found = passages_of(spark, texts)
    last = len(texts) - 1
    assert found[last - 3, last - 4] == [(30, 96)]
    assert any(a == 0 and b == 80 for a, b in found[last, last - 1])


def test_changed_passage_whose_pieces_stand_in_earlier_documents(spark):
    rng = random.Random(10)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts, pairs = [], []
    for _ in range(20):
        passage = words(60)
        changed = [w if i % 15 < 14 else "new" + w for i, w in enumerate(passage)]
        texts += [[*words(40), *passage[i:i + 14], *words(40)] for i in range(0, 47, 2)]
        texts += [[*words(40), *passage, *words(40)], [*words(40), *changed, *words(40)]]
        pairs.append((len(texts) - 1, len(texts) - 2))
    found = passages_of(spark, texts)
    assert [pair for pair in pairs if pair not in found] == []


def test_passages_with_many_changes(spark):
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts, steps = [], [8, 9, 10, 12] * 25
    for step in steps:
        passage = words(60)
        changed = [w if i % step < step - 1 else "new" + w for i, w in enumerate(passage)]
        texts += [[*words(40), *passage, *words(40)], [*words(40), *changed, *words(40)]]
    found = passages_of(spark, texts)
    recall = {step: np.mean([(2 * i + 1, 2 * i) in found for i, s in enumerate(steps) if s == step]) for step in set(steps)}
    assert min(recall.values()) >= 0.9, recall


def test_toxicity_learns_unknown_insults(spark):
    # Invented words stand for insults of a language without any in the built-in lists.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))
    insult = lambda: "zurk" + word()
    rows = [(i, " ".join([*(word() for _ in range(40)), *([insult(), insult()] if i % 5 == 0 else [])]), int(i % 5 == 0))
            for i in range(1000)]
    table = spark.createDataFrame([*rows, (None, None, None), (2000, "", 0)], "doc_id long, text string, toxic int")
    grammar = toxicity.learn(table.drop("toxic"), table.drop("text"), start(spark, "t"), F.col("doc_id") < 600)
    scored = toxicity.score(table, grammar).where("doc_id >= 600 or doc_id is null").collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored) and len(scored) == 402


def test_clauses_tell_reports_from_insults():
    symbols, kinds = toxicity.Symbols(toxicity.INSULTS), toxicity.KINDS
    kind = lambda text: [k for k, n in zip(kinds, toxicity.clause_counts(text, symbols)) if n]
    assert kind("You are an idiot.") == ["insult_target"]
    assert kind("He said idiot.") == ["reported"]
    assert kind("She is not stupid. What a day.") == ["negated"]
    assert kind("He isn't an idiot.") == kind("I don\u2019t see an idiot") == ["negated"]
    assert kind("You're an idiot") == ["insult_target"] and kind("C'est l'idiot") == ["insult"]
    assert kind("I will kill you") == ["threat_target"]
    assert kind("They kill time; lovely") == ["threat_target"] and kind("") == kind(None) == []


def test_empty_tables(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert line_dedup.drop_repeated_lines(empty, start(spark, "t")).count() == 0
    assert simhash.keep_one(empty, start(spark, "t")).count() == 0
    assert mixing.mix_sources(empty, start(spark, "t")).count() == 0
    assert packing.pack(empty, path).count() == 0
    assert passages.repeated_passages(empty, start(spark, "t")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(empty, toxicity.learn(empty, labels, start(spark, "t"), F.lit(True))).count() == 0


def test_near_copies_need_one_fingerprint_per_row(docs):
    kept = simhash.keep_one(docs, start(docs.sparkSession, "one-fingerprint"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
