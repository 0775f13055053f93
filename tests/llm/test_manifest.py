"""Manifests against hashing the tree in plain Python, on rows made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from labelspark.llm import manifest
from labelspark.llm.frames import start


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """The top of a tree, and the digests before and after each of ``nodes`` on the way there."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, spot in zip(paths, spots):
            run = nodes[spot // 16 * 16:spot // 16 * 16 + 16]
            path.append(("".join(run[:spot % 16]), "".join(run[spot % 16 + 1:])))
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        spots = [spot // 16 for spot in spots]
    return nodes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for doc_id, source, text in rows:
        values = [None if v is None else str(v) for v in (doc_id, source, text)]
        leaf = digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        groups[b"" if source is None else b"." + source.encode()].append((doc_id is not None, doc_id or 0, leaf))
    tops = [(climb([leaf for *_, leaf in sorted(groups[key])]), sorted(groups[key])) for key in sorted(groups)]
    root, upper = climb([top for (top, _), _ in tops])
    return sorted((doc_id if known else -1, leaf, top, root, tuple(path + above))
                  for ((top, paths), leaves), above in zip(tops, upper) for (known, doc_id, leaf), path in zip(leaves, paths))


@pytest.mark.parametrize("sources, count", [(40, 900), (1, 17), (1, 1), (3, 3)])
def test_manifest_equals_plain_tree(spark, sources, count):
    rng = random.Random(2)
    names = [None, "", ".", "é", "z", "Z", *(f"s{i}" for i in range(sources))][-sources if sources < 6 else 0:]
    rows = [(i * 7 % 1000, names[0 if rng.random() < 0.4 else i % len(names)], rng.choice([None, "", "Text", f"é {i}"]))
            for i in range(count)]
    if count > 100:
        rows += [(None, "z", "no id"), (5, "z", "again"), (5, "z", "again"), (6, "only", "one")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, leaf string, place int")
    found = manifest.merkle_manifest(docs.repartition(3), start(spark, "t"), ["doc_id", "source", "text"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof"]
    got = found.withColumns({"root_again": manifest.folded("leaf", "proof"), "proof_sha": manifest.proof_digest("proof"),
                             "other": manifest.folded("sha2('x', 256)", "proof")}).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"])))
                  for r in got) == expected(rows)
    assert all(r["root_again"] == r["root"] != r["other"] for r in got)
    assert all(r["proof_sha"] == digest("".join(b + a for b, a in r["proof"])) for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.merkle_manifest(docs, start(spark, "t"), ["text"], keep=["text"]).count() == 0
