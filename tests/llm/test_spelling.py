"""Spelling variants against comparing all words with each other, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from labelspark.llm import spelling
from labelspark.llm.frames import start


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def expected(texts, min_chars, times):
    fold = lambda run: re.sub("[A-Z]+", lambda m: m.group().lower(), run)
    counts = Counter(fold(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) >= min_chars)
    words = {word: n for word, n in counts.items() if n >= 5}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    best = {word: min(near[word], key=lambda other: (-words[other], other), default=None) for word in words}
    form = {word: other if other and words[other] >= times * words[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, n, len(near[word]), form[word], words.get(form[word]), root(word)) for word, n in words.items()}


@pytest.mark.parametrize("min_chars, times", [(6, 5), (4, 2)])
def test_variants_equal_brute_force(spark, min_chars, times):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcé", k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "ababab"]
    # Chains of ever rarer variants, some with their first or last letter changed.
    for word in list(words):
        for _ in range(6):
            at, new = rng.randrange(len(word) + 1), rng.choice(["", "a", "b", "ÿ"])
            word = word[:at] + new + word[at + rng.randint(0, 1):]
            words.append(word)
    runs = [run for word in words for run in [word] * rng.choice([1, 5, 6, 30, 200])]
    rng.shuffle(runs)
    runs = [run.upper().replace("É", "é") if rng.random() < 0.2 else run for run in runs]
    texts = [" ".join(runs[i:i + 50]) for i in range(0, len(runs), 50)] + [None, "", "12 - _", "Été×Été÷ÀÉÎÕÜ" * 5]
    docs = spark.createDataFrame([(t, "x", None) for t in texts + texts[:3]], "text string, word string, n long")
    got = spelling.spelling_variants(docs, start(spark, "t"), min_chars=min_chars, times=times)
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts + texts[:3], min_chars, times)
    assert any(form not in (None, root) for *_, form, _, root in rows)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("seldom",)], "text string")
    assert spelling.spelling_variants(docs, start(spark, "t")).count() == 0
    assert spelling.spelling_variants(docs.limit(0), start(spark, "t")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, start(spark, "t"), min_chars=3)
