"""Extract the main text of web pages with a tree-structured graphical model.

Every block element of a page is in one of three hidden states: it frames the page,
belongs to the article, or to what stands around it.  An element's tag, attribute words,
amount of text and share of links speak for a state, and so does its parent's state.
Messages passed up and down the tree (sum-product) turn that into the probability
of each state given the whole page.  Text directly in elements that most likely belong
to the article is kept.  The potentials are counted on labelled pages.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.frames import fresh
from labelspark.llm.labelled_pages import labelled_pages

FRAME, ARTICLE, AROUND = range(3)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|select|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r".*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|data-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that run along in a line of text; all others start a block.
INLINE = frozenset("a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark meter q s samp small "
                   "span strike strong sub sup time tt u var wbr img br input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends open elements of the second kind.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
HOLDERS = frozenset("ul ol dl table article section div main aside body td th blockquote form".split())


class Block(NamedTuple):
    """An element: its parent's position, tag and attributes."""
    parent: int
    tag: str
    attributes: str


def parse(page: str) -> tuple[list[Block], list[tuple[int, str, int]]]:
    """Block elements in page order, and runs of text as ``(block, text, characters in links)``."""
    blocks, runs = [Block(-1, "html", "")], []
    stack, text, linked, in_link, at = [0], [], 0, False, 0

    def close_run():
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                runs.append((stack[-1], joined, linked))
            text.clear()
        linked = 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            text.append(page[at:found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        _, closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                text.append(" ")
            continue
        close_run()
        in_link = False
        if closing:
            for place in range(len(stack) - 1, 0, -1):
                if blocks[stack[place]].tag == tag:
                    del stack[place:]
                    break
            continue
        ended = ENDS.get(tag, ("p",))
        for place in range(len(stack) - 1, 0, -1):
            open_tag = blocks[stack[place]].tag
            if open_tag in ended or open_tag == "p":
                del stack[place:]
                break
            if open_tag in HOLDERS:
                break
        blocks.append(Block(stack[-1], tag, attributes))
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(len(blocks) - 1)
    text.append(page[at:])
    close_run()
    return blocks, runs


@functools.lru_cache(100_000)
def _words(tag: str, attributes: str) -> tuple[str, ...]:
    """What tag and attributes say of an element."""
    found = {f"<{tag}>"}
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() != "data-label":
            found.update(w.lower() for w in TOKEN.findall(value))
    return tuple(found)


def _amounts(blocks: list[Block], runs) -> list[str]:
    """The amount of text in each element and its share of links, in steps."""
    size, links = [0] * len(blocks), [0] * len(blocks)
    for block, text, linked in runs:
        size[block] += len(text)
        links[block] += linked
    for at in range(len(blocks) - 1, 0, -1):
        size[blocks[at].parent] += size[at]
        links[blocks[at].parent] += links[at]
    return [f"{min(s.bit_length() // 2, 6)}/{min(3 * k // s, 3)}" if s else "0" for s, k in zip(size, links)]


class Model(NamedTuple):
    """Likelihood of each observation by state, of a child's state by its parent's, and of the root's."""
    words: dict[str, np.ndarray]
    amounts: dict[str, np.ndarray]
    child: np.ndarray
    root: np.ndarray

    def observed(self, block: Block, amount: str) -> list[float]:
        known = [self.words[w] for w in _words(block.tag, block.attributes) if w in self.words]
        product = np.prod([*known, self.amounts.get(amount, np.ones(3))], axis=0)
        return (product / product.sum()).tolist()

    def marginals(self, blocks: list[Block], runs) -> list[list[float]]:
        """Probability of each element's states given the whole page."""
        child, seen = self.child.tolist(), {}
        below = []
        for block, amount in zip(blocks, _amounts(blocks, runs)):
            key = block.tag, block.attributes, amount
            if key not in seen:
                seen[key] = self.observed(block, amount)
            below.append(list(seen[key]))
        up = [None] * len(blocks)
        for at in range(len(blocks) - 1, 0, -1):
            a, b, c = below[at]
            total = a + b + c
            up[at] = message = [(p[0] * a + p[1] * b + p[2] * c) / total for p in child]
            parent = below[blocks[at].parent]
            for s in range(3):
                parent[s] *= message[s]
            largest = max(parent)
            if largest < 1e-100:
                parent[:] = [v / largest for v in parent]
        belief = [None] * len(blocks)
        whole = [r * b for r, b in zip(self.root.tolist(), below[0])]
        belief[0] = [v / sum(whole) for v in whole]
        for at in range(1, len(blocks)):
            above = [v / max(m, 1e-300) for v, m in zip(belief[blocks[at].parent], up[at])]
            whole = [below[at][s] * sum(above[p] * child[p][s] for p in range(3)) for s in range(3)]
            total = sum(whole)
            belief[at] = [v / total for v in whole]
        return belief


def _states(blocks: list[Block]) -> list[int]:
    """True states of a labelled page: elements without a label above them frame the page."""
    states = []
    for block in blocks:
        label = dict((n.lower(), v.strip("\"'")) for n, v in ATTRIBUTE.findall(block.attributes)).get("data-label")
        states.append({"article": ARTICLE, "other": AROUND}.get(label, states[block.parent] if states else FRAME))
    return states


def train(pages: list[str]) -> Model:
    """Count the model's potentials on pages labelled by ``data-label`` (``article`` or ``other``)."""
    words, amounts = Counter(), Counter()
    child, states_seen = np.ones((3, 3)), np.zeros(3)
    for page in pages:
        blocks, runs = parse(page)
        states = _states(blocks)
        for block, state, amount in zip(blocks, states, _amounts(blocks, runs)):
            states_seen[state] += 1
            words.update((w, state) for w in _words(block.tag, block.attributes))
            amounts[amount, state] += 1
            if block.parent >= 0:
                child[states[block.parent], state] += 1

    def likelihood(counts: Counter) -> dict[str, np.ndarray]:
        return {k: (np.array([counts[k, s] for s in range(3)]) + 0.5) / (states_seen + 1) for k in {k for k, _ in counts}}

    return Model(likelihood(words), likelihood(amounts), child / child.sum(axis=1, keepdims=True),
                 np.array([0.9, 0.05, 0.05]))


def main_text(page: str | None, model: Model) -> str:
    """The article of one whole page: its blocks joined by empty lines."""
    blocks, runs = parse(page or "")
    if not runs:
        return ""
    belief = model.marginals(blocks, runs)
    return "\n\n".join(text for block, text, _ in runs if belief[block][ARTICLE] >= 0.5)


def extract(pages: DataFrame, markup: str = "html", model: Model | None = None) -> DataFrame:
    """``pages`` with the main ``text`` of each whole page in place of column ``markup``.

    Without a ``model`` one is trained on the library's labelled pages.  Character
    references are decoded and white space inside a block becomes one space.  NULL
    pages, empty ones and those without an article give an empty text.  Other columns stay; the new one gets
    a leading underscore where ``pages`` has a ``text``.
    """
    model = model or train(labelled_pages())

    @F.pandas_udf("string")
    def article(found: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, model) for p in found], dtype=object)

    name, = fresh(pages, "text")
    return pages.withColumn(name, article(F.col(markup))).drop(markup)
