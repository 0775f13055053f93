"""Pack token sequences into fixed windows by the sum-of-squares rule.

Documents arrive one at a time.  Full windows are cut off first; what is left of a
document goes to the fill level where it makes the sum of squared counts of partly
filled windows smallest.  That keeps windows of every level at hand, so later
documents find one they fill exactly.  The counts stand in one array indexed by
level, and a placement looks at that array only.  Windows that are still open at the
end, or when too many are open, are laid end to end and cut anew; the last of their
tokens go into windows whose lengths are powers of two.  No window needs padding then.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.worker import remembered

# Distinct words whose tokens a task remembers, open windows that it holds, texts it takes up and pieces it hands on at once.
WORDS_HELD = 600_000
MOST_OPEN = 4096
TEXTS_AT_ONCE = 200
PIECES_AT_ONCE = 2000
# ASCII marks that end words.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokens(dict):
    """Tokens of words as bytes of little-endian 32-bit ids, remembered word by word.

    Right for tokenizers that never join characters across white space and give
    white space no tokens of its own.  Most words of a corpus have been seen before
    and cost one look-up.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer)
        # Texts with one of the tokenizer's added tokens, such as an end mark, are left to the tokenizer itself.
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = re.compile("|".join(re.escape(t.content) for t in added) or "(?!)",
                                re.IGNORECASE if any(t.normalized for t in added) else 0)
        # What holds for all plain words, so that most need neither normaliser nor splitter.
        self.folds_case = self._split("Word") == self._split("word") == ["word"]
        self.parts_marks = self._split("word.,") == [*self._split("word"), *self._split(".,")]

    def _split(self, word: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _ids(self, pieces: list[str]) -> bytes:
        return array("I", [t.id for piece in pieces for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(MARKS) if self.parts_marks else word
        # The lower case of a capital sigma depends on its place in the word.
        if self.folds_case and core.isalpha() and "\u03a3" not in core:
            lower = core.lower()
            if lower == word:
                ids = self._ids([word] if word.isascii() else self._split(word))
            else:
                ids = self[lower] + self[word[len(core):]] if len(core) < len(word) else self[lower]
        else:
            ids = self._ids(self._split(word))
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.added.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > WORDS_HELD:
            self.clear()
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join([self[word] for word in words])


class SumOfSquares:
    """Open windows of ``window`` tokens by fill level; full ones are handed out as lists of pieces."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list] = [[] for _ in range(window + 1)]

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece of ``size`` < ``window`` tokens into a window; the window, if that fills it."""
        counts, top = self.counts, self.window - size
        # Moving a window from level h to h + size changes the sum of squares by twice this, plus 2.
        change = counts[size:] - counts[:top + 1]
        change[0] = counts[size] + (-1 if self.window == size else 0)
        change[1:][counts[1:top + 1] == 0] = np.iinfo(np.int64).max
        if top and counts[top]:
            change[top] = -counts[top] - 1
        level = top - int(np.argmin(change[::-1]))
        bin_ = self.open[level].pop() if level else []
        if level:
            counts[level] -= 1
        bin_.append(piece)
        if level == top:
            return bin_
        self.open[level + size].append(bin_)
        counts[level + size] += 1
        return None

    def rest(self) -> Iterator[tuple]:
        """All pieces in open windows, which are then closed."""
        for level in reversed(range(self.window)):
            for bin_ in self.open[level]:
                yield from bin_
            self.open[level] = []
        self.counts[:] = 0


def _end_to_end(pieces, window: int) -> Iterator[list]:
    """Pieces laid end to end and cut at window borders; the end into powers of two."""
    pieces = list(pieces)
    left = sum(len(p[2]) // 4 for p in pieces)
    sizes = [window] * (left // window) + [1 << b for b in reversed(range(window.bit_length())) if left % window >> b & 1]
    pieces.reverse()
    for size in sizes:
        own = []
        while size:
            row, start, tokens, total = pieces.pop()
            own.append((row, start, tokens[:4 * size], total))
            if len(tokens) > 4 * size:
                pieces.append((row, start + size, tokens[4 * size:], total))
            size -= len(own[-1][2]) // 4
        yield own


def _windows(rows, encode, end: bytes, window: int) -> Iterator[list]:
    """Windows as lists of ``(row, start, tokens, row_tokens)``."""
    packer = SumOfSquares(window)
    for row, text in rows:
        tokens = (encode(text) if text else b"") + end
        total, cut = len(tokens) // 4, 4 * window
        full = len(tokens) // cut * cut
        for at in range(0, full, cut):
            yield [(row, at // 4, tokens[at:at + cut], total)]
        if len(tokens) > full:
            done = packer.place((row, full // 4, tokens[full:], total), (len(tokens) - full) // 4)
            if done:
                yield done
        if packer.counts.sum() > MOST_OPEN:
            yield from _end_to_end(packer.rest(), window)
    yield from _end_to_end(packer.rest(), window)


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = 2048,
         end_token: int = 1) -> DataFrame:
    """Pieces of all documents of ``docs``, packed into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file (or its JSON) that treats white space as a
    word border only.  Each text is encoded whole, without special tokens, and
    closed by ``end_token``; NULL and empty texts are that token alone.  One row per
    piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``tokens`` (little-endian 32-bit ids), ``doc_tokens`` (the whole document's),
    ``sequence_id`` and ``offset`` (place in the sequence).  Rows with equal ids are
    packed as documents of their own.  Sequences hold ``window`` tokens, or a smaller
    power of two.  Each partition packs its own documents.
    """
    def packed(batches):
        encoder = remembered(("packing", tokenizer), lambda: WordTokens(tokenizer))
        types = [pa.null(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def rows():
            for batch in batches:
                types[0] = batch.schema.field(0).type
                for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    ids, texts = batch.slice(first, TEXTS_AT_ONCE).columns
                    yield from zip(ids.to_pylist(), texts.to_pylist())

        def handed_on():
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*held), types)], names)

        sequence, held = TaskContext.get().partitionId() << 33, []
        for pieces in _windows(rows(), encoder.encode, np.array([end_token], "<u4").tobytes(), window):
            at = 0
            for one, start, tokens, total in pieces:
                held.append((one, start, len(tokens) // 4, tokens, total, sequence, at))
                at += len(tokens) // 4
            sequence += 1
            if len(held) >= PIECES_AT_ONCE:
                yield handed_on()
                held = []
        if held:
            yield handed_on()

    id_type = dict(docs.dtypes)[doc_id]
    names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        packed, f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
