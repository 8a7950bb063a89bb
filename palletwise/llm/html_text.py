"""Main text of web pages, by a linear-chain conditional random field over text blocks.

A page is read into its leaf blocks in order. Each block has features from the
tags and class names around it and from its own text. The field scores every
block as main text or not, together with its neighbours, and Viterbi decoding
picks the best labelling of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Elements that start a new block of text; all others run within a block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text of the page.
SILENT_TAGS = frozenset("script style template noscript svg math iframe object textarea".split())
# A start tag on the left ends an open element on the right.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text of one leaf block, its features, and its label in a training page."""

    text: str
    features: list[str]
    main: bool


@dataclass
class _Open:
    tag: str
    features: frozenset[str]
    silent: bool
    main: bool
    parts: list[str] = field(default_factory=list)


class BlockParser(HTMLParser):
    """Reads a page, well formed or not, into `blocks` in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Open("", frozenset(), False, False)]
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.flush()
            if tag not in VOID_TAGS:
                self._end_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        above, attrs = self.open[-1], dict(attrs)
        names = NAME.findall(f"{attrs.get('class') or ''} {attrs.get('id') or ''} {attrs.get('role') or ''}".lower())
        own = {f"in:{tag}", *(f"name:{n}" for n in names)} if tag in BLOCK_TAGS else set()
        main = "data-main" in attrs or (above.main and "data-other" not in attrs)
        silent = above.silent or tag in SILENT_TAGS or "hidden" in attrs
        self.open.append(_Open(tag, above.features | own if own else above.features, silent, main))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in BLOCK_TAGS:
            self.handle_endtag(tag)

    def _end_implied(self, tag: str) -> None:
        """Close an open paragraph, list item or cell that the new block ends."""
        ends = CLOSED_BY.get(tag, set()) | {"p"}
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ends:
                del self.open[i:]
                return
            if self.open[i].tag in BLOCK_TAGS:
                return

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag not in BLOCK_TAGS and self.open[i].tag in BLOCK_TAGS:
                return

    def handle_data(self, data):
        if not self.open[-1].silent:
            self.parts.append(data)
            if self.open[-1].tag == "a":
                self.linked += len(data)

    def flush(self):
        """End the current block."""
        text = " ".join("".join(self.parts).split())
        if text:
            here = self.open[-1]
            size, linked = len(text), self.linked
            tag = next((o.tag for o in reversed(self.open) if o.tag in BLOCK_TAGS), "")
            features = ["bias", f"leaf:{tag}", *here.features, f"length:{min(size.bit_length(), 9)}"]
            if 2 * linked > size:
                features.append("links")
            if text[-1] in ".!?…。":
                features.append("sentence")
            if "©" in text:
                features.append("copyright")
            self.blocks.append(Block(text, features, here.main))
        self.parts, self.linked = [], 0


def blocks_of(html: str | None) -> list[Block]:
    """Leaf blocks of a page; none for NULL or empty html."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


@dataclass
class PageModel:
    """Weight of each feature for main text, and scores of moving between labels (0 other, 1 main)."""

    weights: dict[str, float]
    moves: np.ndarray

    def scores(self, blocks: Sequence[Block]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]

    def decode(self, blocks: Sequence[Block]) -> list[int]:
        """The labelling with the highest total score (Viterbi)."""
        (m00, m01), (m10, m11) = self.moves.tolist()
        other = main = 0.0
        back = []
        for i, s in enumerate(self.scores(blocks)):
            if i:
                to_other, to_main = (other + m00, main + m10), (other + m01, main + m11)
                back.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
                other, main = max(to_other), max(to_main)
            main += s
        labels = [int(main > other)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1] if blocks else []


def train(pages: Sequence[str], rounds: int = 300, rate: float = 0.5, ridge: float = 0.01) -> PageModel:
    """Fit the field to labelled pages by gradient ascent on the penalised log-likelihood."""
    chains = [c for c in map(blocks_of, pages) if c]
    names = sorted({f for c in chains for b in c for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    hot = []
    for c in chains:
        x = np.zeros((len(c), len(names)))
        for i, b in enumerate(c):
            x[i, [number[f] for f in b.features]] = 1
        hot.append((x, np.array([int(b.main) for b in c])))
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    for _ in range(rounds):
        up, up_moves = -ridge * weights, -ridge * moves
        for x, y in hot:
            node, edge = _marginals(x @ weights, moves)
            up += x.T @ (y - node) / len(hot)
            np.add.at(edge, (y[:-1], y[1:]), -1)
            up_moves -= edge / len(hot)
        weights, moves = weights + rate * up / 4, moves + rate * up_moves / 4
    return PageModel(dict(zip(names, weights.tolist())), moves)


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 for each block, and expected count of each move, by forward-backward sums."""
    n = len(scores)
    local = np.stack([np.zeros(n), scores], axis=1)
    ahead, behind = local.copy(), np.zeros((n, 2))
    for i in range(1, n):
        ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + moves))
    for i in range(n - 2, -1, -1):
        behind[i] = np.logaddexp(*(moves + local[i + 1] + behind[i + 1]).T)
    total = np.logaddexp(*ahead[-1])
    pairs = ahead[:-1, :, None] + moves + (local + behind)[1:, None, :] - total
    return np.exp(ahead[:, 1] + behind[:, 1] - total), np.exp(pairs).sum(0)


def main_text(html: str | None, model: PageModel) -> str:
    """Main-text blocks of a page, joined by line feeds; empty for NULL or if there are none."""
    blocks = blocks_of(html)
    return "\n".join(b.text for b, keep in zip(blocks, model.decode(blocks)) if keep)


def extract(pages: DataFrame, model: PageModel, html: str = "html") -> DataFrame:
    """`pages` with `text`, the main text of each page (replacing a column of that name)."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([main_text(h, model) for h in rows], dtype=object)

    return pages.withColumn("text", run(F.col(html)))
