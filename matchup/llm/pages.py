"""Main text of web pages, by a tree-structured graphical model over their elements.

Every block element is content or not, and so is an element within a line
whose names speak against content, such as an advert; what holds content is
content too. Its tag, class names and text speak for one of the two, and so
does its parent, through a potential that joins the labels of parent and
child. Sum-product messages, sent up from the leaves and down again, give each
element's exact probability of being content.

Weights start from what HTML's own vocabulary means and are then trained on
labelled pages: those that mark their main text with ``article`` or ``main``.
Half of them are shown with that mark hidden, so that the model also learns
from everything else. It runs on all elements of many pages at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.llm.words import parts
from matchup.session import join_path

#: Labelled pages, about, that the weights are trained on.
SAMPLE = 400
#: Pages of this many characters or more are not trained on.
LONGEST_LABELLED = 1_000_000
STEPS = 25
#: How strongly training is held to the initial weights: labelled pages show few kinds of boilerplate.
PULL = 0.1

#: Elements that are part of the line of text they stand in.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby "
                   "s samp small source span strike strong sub sup time track tt u var wbr".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never read: those that hold plain characters up to their first end tag, and those that hold elements.
PLAIN = frozenset("script style title textarea iframe".split())
NESTED = frozenset("noscript template svg select".split())
#: An element of the key's kind ends an open one of these.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
MAIN = frozenset(("article", "main"))

#: Initial weights of tags, then of words in class, id and role; positive ones speak for content.
TAGS = {"article": 4.0, "main": 3.0, "p": 0.5, "h1": 0.5, "div": 0.0, "section": 0.0,
        **dict.fromkeys("h2 h3 h4 h5 h6 blockquote pre figure figcaption ul ol li dl dt dd table thead tbody tr td th".split(), 1.0),
        "nav": -5.0, "footer": -5.0, "aside": -5.0, "form": -5.0, "button": -5.0, "menu": -5.0, "dialog": -5.0, "header": -1.5,
        "head": -9.0, "fieldset": -3.0, "html": 1.0, "body": 1.0}
NAMES = {"content": 1.5, "article": 2.0, "post": 1.0, "entry": 1.0, "main": 1.5, "story": 1.5, "body": 0.5,
         **dict.fromkeys("ad ads advert advertisement banner sponsor sponsored promo nav navigation navbar menu breadcrumb breadcrumbs sidebar "
                         "footer comment comments reply replies discussion disqus cookie cookies consent notice alert popup modal newsletter subscribe "
                         "signup login search share sharing social related recommended toolbar widget pagination pager copyright".split(), -5.0),
         "header": -2.0}
TEXT = {"links": -1.5, "short": 0.0, "long": 0.7}
FEATURES = {f"{kind}:{name}": i for i, (kind, name) in enumerate(
    (kind, name) for kind, names in (("tag", TAGS), ("name", NAMES), ("text", TEXT)) for name in names)}
START = np.array([*TAGS.values(), *NAMES.values(), *TEXT.values()])
#: Log potentials of (parent, child), each 0 for other and 1 for content; first for block elements, then for those within a
#: line, which say nothing about what they stand in.
START_PAIRS = np.array([[[2.0, -6.0], [0.0, 1.0]], [[0.0, -6.0], [0.0, 1.0]]])

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>?)|<[!?/][^>]*+>?""", re.S)
#: For what follows a tag that never ends: quotes mean nothing, and the next tag ends one that is open.
_LOOSE_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*+)([^<>]*+)(>?)|<[!?/][^<>]*+>?", re.S)
_BLOCK = re.compile(rf"</?(?:{'|'.join(TAGS)})(?![A-Za-z0-9-])", re.I)
_NAMED = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Tree(NamedTuple):
    """The elements of a page, parents first, with the features of each, and the page's blocks of text.

    Elements are block elements, and those within a line whose names speak
    against content. A block lists its stretches of text with their elements.
    """

    parents: list[int]
    tags: list[str]
    features: list[list[int]]
    blocks: list[list[tuple[int, str]]]


class _Open:
    """Elements that are open, innermost last."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, int]] = []
        self.counts: Counter[str] = Counter()

    def push(self, tag: str, node: int) -> None:
        self.elements.append((tag, node))
        self.counts[tag] += 1

    def pop(self) -> str:
        tag, _ = self.elements.pop()
        self.counts[tag] -= 1
        return tag

    def close(self, tag: str) -> None:
        """End the innermost element of that kind and all within it; a stray end tag changes nothing."""
        while self.counts[tag] and self.pop() != tag:
            pass


class _Unread:
    """Where the elements of a page end whose text is never read."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.ends: dict[str, list[int]] = {}
        self.pairs: dict[str, dict[int, int]] = {}

    def end(self, tag: str, start: int, at: int) -> int:
        """The end of the element whose start tag goes from ``start`` to ``at``; without an end tag, the next block element's tag."""
        if tag in PLAIN:
            if tag not in self.ends:
                self.ends[tag] = [m.end() for m in re.finditer(rf"</{tag}(?![A-Za-z0-9-])[^<>]*+>?", self.html, re.I)]
            i = bisect_right(self.ends[tag], at)
            end = self.ends[tag][i] if i < len(self.ends[tag]) else None
        else:
            if tag not in self.pairs:
                self.pairs[tag], starts = {}, []
                for m in re.finditer(rf"<{tag}(?![A-Za-z0-9-])(?![^<>]*+(?<=/)>)|(</{tag}(?![A-Za-z0-9-])[^<>]*+>?)", self.html, re.I):
                    if not m[1]:
                        starts.append(m.start())
                    elif starts:
                        self.pairs[tag][starts.pop()] = m.end()
            end = self.pairs[tag].get(start)
        if end is None:
            block = _BLOCK.search(self.html, at)
            end = block.start() if block else len(self.html)
        return end


def _name_features(attributes: str) -> list[int]:
    if "=" not in attributes:
        return []
    names = {name.lower() for value in _NAMED.findall(attributes) for name in _NAME.findall(value)}
    return [FEATURES[x] for x in (f"name:{n}" for n in names) if x in FEATURES]


def read_page(html: str) -> Tree:
    """Cut a page into elements and blocks of text, in time proportional to its length.

    Missing and stray end tags are put up with, and so are tags that never end.
    """
    tree = Tree([-1], [""], [[]], [])
    open_, inline, unread, pattern = _Open(), _Open(), _Unread(html), _TAG
    open_.push("", 0)
    line, linked, in_link, at = [], 0, False, 0

    def add(parent: int, tag: str, features: list[int]) -> int:
        tree.parents.append(parent)
        tree.tags.append(tag)
        tree.features.append(features)
        return len(tree.tags) - 1

    def inner() -> int:
        return (inline.elements or open_.elements)[-1][1]

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(x for _, x in line).split()):
            node = open_.elements[-1][1]
            tree.blocks.append([(node, text)] if all(x == node for x, _ in line) else line.copy())
            kind = "links" if 2 * linked > len(text) else "long" if len(text) > 80 else "short"
            tree.features[node].append(FEATURES["text:" + kind])
        line.clear()
        while inline.elements:
            inline.pop()
        linked = 0

    while at < len(html):
        found = pattern.search(html, at)
        if found and found[2] and not found[4] and pattern is _TAG:
            pattern = _LOOSE_TAG
            continue
        text = html[at:found.start() if found else len(html)]
        if text:
            line.append((inner(), unescape(text) if "&" in text else text))
            linked += len(text) if in_link else 0
        if found is None:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag in INLINE:
            in_link = not found[1] if tag == "a" else in_link
            if found[1]:
                inline.close(tag)
            elif tag not in EMPTY:
                features = _name_features(found[3])
                if any(START[x] < 0 for x in features):
                    inline.push(tag, add(inner(), tag, features))
                elif inline.elements:
                    inline.push(tag, inner())
        elif tag == "br":
            line.append((inner(), " "))
        elif tag in PLAIN or tag in NESTED:
            if not found[1] and not (tag == "svg" and found[3].endswith("/")):
                at = unread.end(tag, found.start(), at)
        elif found[1]:
            end_block()
            open_.close(tag)
        else:
            end_block()
            if open_.elements[-1][0] == "p":
                open_.pop()
            while open_.elements[-1][0] in ENDS.get(tag, ()):
                open_.pop()
            if tag in EMPTY:
                continue
            own = [FEATURES["tag:" + tag]] if tag in TAGS else []
            open_.push(tag, add(open_.elements[-1][1], tag, own + _name_features(found[3])))
    end_block()
    return tree


def content_text(tree: Tree, content: list[bool]) -> list[str]:
    """The blocks of a page, without what is in elements that are not content."""
    found = (" ".join("".join(text for node, text in block if content[node]).split()) if len(block) > 1 else block[0][1] if content[block[0][0]] else ""
             for block in tree.blocks)
    return [text for text in found if text]


class Forest:
    """The trees of many pages side by side, on which messages are passed level by level."""

    def __init__(self, trees: list[Tree]):
        self.first = np.cumsum([0, *(len(t.parents) for t in trees)])
        self.parent = np.concatenate([np.array(t.parents) + at * (np.array(t.parents) >= 0) for t, at in zip(trees, self.first, strict=False)])
        self.within_line = np.array([tag in INLINE for t in trees for tag in t.tags], int)
        counts = [len(x) for t in trees for x in t.features]
        self.owner = np.repeat(np.arange(len(counts)), counts)
        self.feature = np.array([x for t in trees for xs in t.features for x in xs], int)
        self.levels = [self.first[:-1]]
        depth = np.zeros(len(self.parent), int)
        for t, at in zip(trees, self.first, strict=False):
            for i, parent in enumerate(t.parents[1:], start=1):
                depth[at + i] = depth[at + parent] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def marginals(self, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per element the probability of content, and of the label pair (parent, child), by sum-product."""
        own = np.zeros((len(self.parent), 2))
        own[:, 1] = np.bincount(self.owner, weights[self.feature], minlength=len(own))
        up = np.zeros_like(own)
        for level in self.levels[:0:-1]:
            joint = pairs[self.within_line[level]] + own[level][:, None, :]
            up[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            np.add.at(own, self.parent[level], up[level])
        both = np.zeros((len(own), 2, 2))
        belief = own
        for level in self.levels[1:]:
            above = belief[self.parent[level]] - up[level]
            joint = above[:, :, None] + pairs[self.within_line[level]] + own[level][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            both[level] = joint / joint.sum(axis=(1, 2), keepdims=True)
            belief[level] = np.log(both[level].sum(axis=1) + 1e-300)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), both


def _labelled(tree: Tree, hide: bool) -> tuple[Tree, list[int]]:
    """Labels by the page's own mark of its main text; boilerplate inside it stays other."""
    bad = {i for name, i in FEATURES.items() if START[i] <= -3}
    labels = [0]
    for i in range(1, len(tree.tags)):
        inside = labels[tree.parents[i]] or tree.tags[i] in MAIN
        labels.append(int(inside and not bad.intersection(tree.features[i])))
    for i in range(len(labels) - 1, 0, -1):
        labels[tree.parents[i]] |= labels[i]
    marks = {FEATURES["tag:" + tag] for tag in MAIN}
    features = [[x for x in xs if x not in marks] if hide else xs for xs in tree.features]
    return tree._replace(features=features), labels


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trees, labels = [], []
    for batch in batches:
        for html in batch.column("html"):
            tree, own = _labelled(read_page(html.as_py()), hide=len(trees) % 2 == 0)
            trees.append(tree)
            labels += own
    weights, pairs = START.copy(), START_PAIRS.copy()
    if trees:
        forest, labels = Forest(trees), np.array(labels)
        below = forest.parent >= 0
        seen = np.zeros((2, 2, 2))
        np.add.at(seen, (forest.within_line[below], labels[forest.parent[below]], labels[below]), 1)
        for _ in range(STEPS):
            content, both = forest.marginals(weights, pairs)
            slope = np.bincount(forest.feature, (labels - content)[forest.owner], minlength=len(weights))
            weights += 0.5 * slope / len(trees) - PULL * (weights - START)
            expected = np.stack([both[forest.within_line == kind].sum(axis=0) for kind in (0, 1)])
            pairs += 0.5 * (seen - expected) / len(labels) - PULL * (pairs - START_PAIRS)
    yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()]), pa.array([pairs.ravel().tolist()])], names=["weights", "pairs"])


def train_extractor(pages: DataFrame, html: str = "html", sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Weights and potentials learnt from a sample of the pages that mark their main text."""
    labelled = pages.select(F.col(html).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[\\s>]") & (F.length("html") < LONGEST_LABELLED))
    share = sample / max(labelled.count(), 1)
    chosen = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * sample)
    found = chosen.coalesce(1).mapInArrow(_train, "weights array<double>, pairs array<double>").first()
    return (np.array(found["weights"]), np.array(found["pairs"]).reshape(2, 2, 2)) if found else (START, START_PAIRS)


def extract_text(pages: DataFrame, model: tuple[np.ndarray, np.ndarray], page_id: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """(page_id, url, text, n_blocks), one row for each row of ``pages``.

    ``text`` joins the content blocks in page order by line ends; white space
    inside a block is one space. Pages that are null, empty or without content
    have an empty text.
    """
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, "html")):
            trees = [read_page(x.as_py() or "") for x in batch.column("html")]
            forest = Forest(trees)
            content = (forest.marginals(*model)[0] > 0.5).tolist()
            texts = [content_text(tree, content[a:b]) for tree, a, b in zip(trees, forest.first[:-1], forest.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(["\n".join(x) for x in texts], pa.string()),
                                              pa.array([len(x) for x in texts], pa.int32())], names=["page_id", "url", "text", "n_blocks"])
    return source.mapInArrow(run, T.StructType([*source.schema.fields[:2], T.StructField("text", T.StringType()), T.StructField("n_blocks", T.IntegerType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(join_path(data_dir, "pages.parquet"))
    return (extract_text(pages, train_extractor(pages))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
