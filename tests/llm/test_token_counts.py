"""Token counts against encoding every text whole, on texts made up for the test."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from labelspark.llm import token_counts
from labelspark.llm.frames import start


def whole(tokenizer, texts):
    if tokenizer.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer)
        return [len(model.encode(text or "")) for text in texts]
    model = Tokenizer.from_file(tokenizer)
    return [len(model.encode(text or "", add_special_tokens=False)) for text in texts]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["".join(rng.choices("ab \n\t'1́É,.<|\x1c 日", k=rng.randint(0, 40))) for _ in range(3000)]
    long = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(200_000))
    return [None, "", " ", "a  b", "a <|endoftext|> b", "<|endoftext|>a", "don't  stop", "x" * 50_000, long, long, *odd]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_whole_encoding(spark, texts, name):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], name)
    start(spark, "t")
    rows = [(i if i % 7 else None, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    got = token_counts.count_tokens(docs, tokenizer)
    assert got.columns == ["doc_id", "text", "n_tokens", "n_bytes", "_n_tokens"]
    key = lambda row: (row[0] is None, row[0] or 0, row[1] is None, row[1] or "", *row[2:])
    assert sorted(((r["doc_id"], r["text"], r["n_bytes"], r["_n_tokens"]) for r in got.collect()), key=key) == sorted(
        ((r[0], r[1], len((r[1] or "").encode()), n) for r, n in zip(rows, whole(tokenizer, texts))), key=key)
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0
