"""Count the tokens of texts without keeping any token.

Texts are cut at safe boundaries: places where the tokenizer treats what comes
before and after as separate texts.  A long text then costs no more memory than a
short one, and a piece met before, which most are, costs one look-up.  Pieces not
met before are encoded in batches of about equal bytes, of which only the lengths stay.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.frames import fresh
from labelspark.llm.worker import remembered

# Bytes of text cut at once, bytes of new pieces encoded at once, and characters of all pieces remembered.
SLICE_BYTES = 4 << 20
BATCH_BYTES = 1 << 20
HELD_CHARS = 16 << 20


def _batches(pieces: Iterable[str], most: int) -> Iterator[list[str]]:
    """``pieces`` in lists of about ``most`` bytes; a larger piece stands alone."""
    held, size = [], 0
    for piece in pieces:
        own = len(piece.encode())
        if held and size + own > most:
            yield held
            held, size = [], 0
        held.append(piece)
        size += own
    if held:
        yield held


class TokenCounter:
    """Numbers of tokens by a tokenizer file: ``.json`` (tokenizers) or ``.model`` (sentencepiece).

    The boundary is a single space between two characters that are no white space.
    Tokenizers of the first kind may join it to the word after it, so it stays there.
    Those of the second kind put a space before every text, so it goes.
    """

    def __init__(self, tokenizer: str):
        if tokenizer.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self.boundary = re.compile(r"(?<=\S) (?=\S)")
            model = SentencePieceProcessor(model_file=tokenizer)
            self.encoded = lambda texts: model.encode(texts, num_threads=1)
        else:
            from tokenizers import Tokenizer

            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
            self.boundary = re.compile(r"(?<=\S)(?= \S)")
            model = Tokenizer.from_file(tokenizer)
            model.no_truncation()
            model.no_padding()
            self.encoded = lambda texts: model.encode_batch(texts, add_special_tokens=False)
        self.known: dict[str, int] = {}
        self.chars = 0

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for None."""
        cut = [self.boundary.split(text) if text else () for text in texts]
        if self.chars > HELD_CHARS:
            self.known, self.chars = {}, 0
        known = self.known
        new = {piece for pieces in cut for piece in pieces if piece not in known}
        for batch in _batches(new, BATCH_BYTES):
            known.update(zip(batch, map(len, self.encoded(batch))))
            self.chars += sum(map(len, batch))
        return [sum(map(known.__getitem__, pieces)) for pieces in cut]


def _slices(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``most`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole ``text``.

    ``tokenizer`` is the path of a tokenizer file that every worker can open.  No
    begin, end or other special tokens are added, and nothing is cut off or padded;
    special strings inside a text count as the tokenizer's library takes them.  NULL
    and empty texts have 0 bytes and 0 tokens.  All rows and columns are kept; where
    ``docs`` has columns of these names, the new ones get a leading underscore.
    """
    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = remembered(("tokens", tokenizer), lambda: TokenCounter(tokenizer))
        return pa.array([n for part in _slices(texts, SLICE_BYTES) for n in counter.count(part.to_pylist())], pa.int64())

    n_bytes, n_tokens = fresh(docs, "n_bytes", "n_tokens")
    return docs.withColumns({n_bytes: F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                             n_tokens: tokens(F.col(text))})
