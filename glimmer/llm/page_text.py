"""Main text of web pages with a conditional random field over their text blocks.

A page is a chain of blocks, the smallest pieces of text between block-level
tags.  Each is main text or not, judged by the tags around it with their
class and id words, by its own text, and by its neighbours.  The weights are
learnt from labelled pages, and the likeliest labels of a whole page come
from the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages to learn from, at most, drawn by a hash of the page.
TRAINING_PAGES = 3000

#: Tags that do not end a block of text, tags without content, and tags whose content is never shown as text.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style title template noscript".split())

#: A tag that the page breaks off in.
_UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block:
    """A piece of text, what surrounds it, and its characters inside links."""

    __slots__ = ("text", "around", "linked")

    def __init__(self, text: str, around: frozenset[str], linked: float) -> None:
        self.text, self.around, self.linked = text, around, linked

    def signs(self) -> list[str]:
        """What the text itself tells."""
        words = self.text.count(" ") + 1
        found = [f"words {min(6, words.bit_length())}", f"linked {round(2 * self.linked)}"]
        if self.text[-1] in ".!?…\"'”»":
            found.append("closed")
        if self.text[0] in "©®":
            found.append("rights")
        return found


class _Blocks(HTMLParser):
    """Collects the blocks of a page, broken markup included."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        # Open elements: tag, and the features of all elements from the root to it.
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.depth: dict[str, int] = {}
        self.parts: list[str] = []
        self.around: frozenset[str] = frozenset()
        self.linked = self.hidden = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block() if tag != "br" else self.parts.append(" ")
        if tag in VOID:
            return
        names = {tag}
        for key, value in attrs:
            if value and key in ("class", "id", "role", "itemprop"):
                names.update("." + word.lower().rstrip("s") for word in _NAME.findall(value))
        above = self.open[-1][1]
        self.open.append((tag, above if names <= above else above | names))
        self.depth[tag] = self.depth.get(tag, 0) + 1
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        while self.depth.get(tag):  # elements left open inside it end with it
            closed = self.open.pop()[0]
            self.depth[closed] -= 1
            self.hidden -= closed in HIDDEN
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if not self.around and not data.isspace():
            self.around = self.open[-1][1] or frozenset([""])
        self.parts.append(data)
        if self.depth.get("a"):
            self.linked += len(data)

    def end_block(self) -> None:
        if self.around:
            whole = "".join(self.parts)
            self.blocks.append(Block(" ".join(whole.split()), self.around, min(1.0, self.linked / len(whole))))
            self.around = frozenset()
        self.parts, self.linked = [], 0


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in their order; none if it is null or empty."""
    parser = _Blocks()
    parser.feed(_UNFINISHED.sub("", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks


def match_blocks(blocks: list[Block], text: str) -> list[bool] | None:
    """Which blocks make up ``text``, in as few stretches as possible; None if it is not made of blocks."""
    text = " ".join(text.split())
    # For each length of text matched and the last label: stretches begun, and the labels as a linked list.
    ways: dict[tuple[int, bool], tuple[int, tuple | None]] = {(0, False): (0, None)}
    for block in blocks:
        found: dict[tuple[int, bool], tuple[int, tuple | None]] = {}
        for (at, last), (stretches, link) in ways.items():
            steps = [(at, False, stretches)]
            start = at + (at > 0)
            if text.startswith(block.text, start) and text[start + len(block.text) : start + len(block.text) + 1] in ("", " ") and (at == 0 or text[at] == " "):
                steps.append((start + len(block.text), True, stretches + (not last)))
            for place, label, begun in steps:
                if (place, label) not in found or begun < found[place, label][0]:
                    found[place, label] = begun, (link, label)
        ways = found
    ends = [ways[len(text), label] for label in (False, True) if (len(text), label) in ways]
    if not ends:
        return None
    link, labels = min(ends, key=lambda e: e[0])[1], []
    while link:
        link, label = link
        labels.append(label)
    return labels[::-1]


@dataclass
class PageModel:
    """How much each feature speaks for main text, and how labels follow each other: [before, after], with the page's ends as 0."""

    weights: dict[str, float]
    follow: np.ndarray

    def label(self, blocks: list[Block], known: dict | None = None) -> list[bool]:
        """The likeliest labels of a page's blocks.  ``known`` keeps sums by surroundings between pages."""
        weights, known = self.weights, {} if known is None else known
        (no_no, no_yes), (yes_no, yes_yes) = self.follow.tolist()
        no, yes, came = 0.0, float("-inf"), []
        for block in blocks:
            around = known.get(block.around)
            if around is None:
                around = known[block.around] = sum(weights.get(name, 0.0) for name in block.around)
            own = around + sum(weights.get(name, 0.0) for name in block.signs())
            came.append((yes + yes_no > no + no_no, yes + yes_yes > no + no_yes))
            no, yes = max(no + no_no, yes + yes_no), max(no + no_yes, yes + yes_yes) + own
        label, labels = yes + yes_no > no + no_no, []
        for step in reversed(came):
            labels.append(bool(label))
            label = step[label]
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], steps: int = 200, rate: float = 0.1, penalty: float = 0.002) -> PageModel:
    """Fit the field by maximum likelihood on blocks with their labels (Adam, all pages in each step)."""
    pages = [page for page in pages if page[0]]
    if not pages:
        return PageModel({}, np.zeros((2, 2)))
    longest, count = max(len(b) for b, _ in pages), len(pages)
    names: dict[str, int] = {}
    place, feature = [], []
    labels, inside = np.zeros((longest + 2, count), int), np.zeros((longest + 1, count), bool)
    for p, (blocks, own) in enumerate(pages):
        labels[1 : len(own) + 1, p] = own
        inside[: len(own), p] = True
        for t, block in enumerate(blocks):
            for name in [*block.around, *block.signs()]:
                place.append(t * count + p)
                feature.append(names.setdefault(name, len(names)))
    place, feature = np.array(place), np.array(feature)
    # What the labels hold of each feature and of each pair of neighbours; the model's expectation has to meet it.
    seen = np.bincount(feature, labels[1 : longest + 1].ravel()[place], len(names))
    sizes = inside.sum(0)
    real = np.arange(longest + 1)[:, None] <= sizes  # pairs of neighbours, the page's ends included
    pairs = np.bincount((2 * labels[:-1] + labels[1:])[real], minlength=4)
    values = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        own = np.bincount(place, values[feature], longest * count).reshape(longest, count)
        follow = values[-4:].reshape(2, 2)
        expected, both = _expectations(own, follow, inside, real)
        slope = np.r_[seen - np.bincount(feature, expected.ravel()[place], len(names)), pairs - both] / count - penalty * values
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return PageModel({name: float(values[i]) for name, i in names.items()}, values[-4:].reshape(2, 2))


def _expectations(own: np.ndarray, follow: np.ndarray, inside: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of main text for every (block, page), and expected pairs of neighbours, by the forward-backward algorithm."""
    longest, count = own.shape
    # Beyond a page's last block only the label 0 is possible.
    score = np.stack([np.zeros((longest + 1, count)), np.where(inside, np.r_[own, np.zeros((1, count))], -np.inf)], 1)
    ahead, back = np.full((longest + 2, 2, count), -np.inf), np.zeros((longest + 2, 2, count))
    ahead[0, 0] = 0
    links = follow[None, :, :, None] * real[:, None, None, :]
    for t in range(longest + 1):
        ahead[t + 1] = np.logaddexp(*(ahead[t][:, None] + links[t])) + score[t]
    for t in range(longest, -1, -1):
        ways = links[t] + score[t] + back[t + 1]
        back[t] = np.logaddexp(ways[:, 0], ways[:, 1])
    total = back[0, 0]
    chance = np.exp(ahead[1:-1, 1] + back[1:-1, 1] - total)
    both = np.exp(ahead[:-1, :, None] + links + (score + back[1:])[:, None] - total)
    return chance, (both * real[:, None, None]).sum((0, 3)).ravel()


def fit_page_model(labelled: DataFrame, html_column: str = "html", text_column: str = "text") -> PageModel:
    """Learn from pages with their main text: blocks in page order, joined by one space.

    At most ``TRAINING_PAGES`` of them are taken, by a hash of the page.
    Pages without html or text, and those whose text is not made of their
    blocks, are left out.  Without any others the model finds no main text.
    """
    rows = labelled.select(F.col(html_column).alias("html"), F.col(text_column).alias("text")).where("html IS NOT NULL AND text IS NOT NULL")
    found = []
    for html, text in rows.orderBy(F.xxhash64("html", "text"), "html").limit(TRAINING_PAGES).collect():
        blocks = page_blocks(html)
        labels = match_blocks(blocks, text)
        if labels is not None:
            found.append((blocks, labels))
    return train(found)


def extract_text(pages: DataFrame, model: PageModel, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page, and ``n_chars``, its code points.

    Blocks of main text are joined by one space, and white space inside them
    is one space.  A null or empty page, or one without main text, has an
    empty text.  Columns named text and n_chars are replaced; the others stay
    as they are.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            texts = []
            for html in batch.column("_html"):
                blocks = page_blocks(html.as_py())
                texts.append(" ".join(b.text for b, main in zip(blocks, sent.value.label(blocks, known)) if main))
            if len(known) > 100_000:
                known.clear()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*columns, "text", "n_chars"])

    source = pages.withColumn("_html", F.col(html_column).cast("string")).drop("text", "n_chars")
    columns = [c for c in source.columns if c != "_html"]
    schema = source.drop("_html").schema.add("text", "string").add("n_chars", "long")
    return source.mapInArrow(run, schema)
