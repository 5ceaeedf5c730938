"""The main text of web pages, found by a minimum cut.

A page is a row of text blocks. A classifier says for each block alone what it costs to call it content or boilerplate. Blocks next
to each other, and blocks with the same parent element, mostly belong together, so parting them costs something too. The labels that
cost least in all are the two sides of a minimum cut: costs are supply and demand of the blocks, ties between them are edges, and
once no more flow gets through, the blocks that the remaining supply still reaches are the content.

The classifier is trained on pages of the table itself. Pages that mark their parts (`<article>`, `<nav>`, `<footer>` and so on) give
the labels. What it learns, from the shape of blocks only, decides where there are no such marks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that part text into blocks, those whose text is not shown as text, and those without an end tag.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split())
UNSEEN = frozenset("""audio button canvas datalist head iframe input math noembed noframes noscript object option script select style svg
    template textarea title video""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind begins.
SERIAL = frozenset("dd dt li td th tr".split())
#: Elements and roles that mark content or boilerplate, and words in the names of classes and ids that mark boilerplate.
CONTENT = frozenset("article main".split())
BOILERPLATE = frozenset("""alert aside banner complementary contentinfo dialog footer menu menubar nav navigation search toolbar""".split())
NAMED_BOILERPLATE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted
    related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
#: A name that begins so tells what else is on the page, as in `has-sidebar`.
ABOUT_THE_PAGE = frozenset("has is js no with without".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

#: Log-odds of a mark, of ties between neighbours and between children of one element, and the most that the classifier says.
MARKED, ADJACENT, SIBLINGS, MOST_ODDS = 12.0, 0.6, 0.6, 4.0
#: Pages that the classifier is trained on, and marked blocks of each, at most.
TRAINING_PAGES, TRAINING_BLOCKS = 2_000, 50
#: Weights of the features before training: constant, length, share of links, sentence end, heading, list item. They count as much as
#: this many blocks, so that few marked blocks don't outweigh them.
UNTRAINED, UNTRAINED_BLOCKS = np.array([-3.0, 0.8, -5.0, 1.5, 1.0, -0.5]), 20


class Element(NamedTuple):
    tag: str
    block: int  # number of the closest element that parts blocks, this one included
    parent: int  # and of the one around that
    block_tag: str
    mark: int  # 1 in content, -1 in a form, -2 in other boilerplate, 0 unmarked
    unseen: bool
    link: bool


class Block:
    """Text without a block boundary in it."""

    def __init__(self, inside: Element) -> None:
        self.parent, self.mark, self.tag = inside.parent, inside.mark, inside.block_tag
        self.parts, self.linked = [], 0

    def finish(self) -> str:
        self.text = " ".join("".join(self.parts).split())
        return self.text


class BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements, self.parted = 0, True
        self.path, self.counts = [Element("", 0, 0, "", 0, False, False)], Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCKS:
            self.parted = True
            around = self.path[-1].block_tag
            if around == "p" or around == tag and tag in SERIAL:
                self.handle_endtag(around)
        if tag in VOID:
            return
        top = self.path[-1]
        self.elements += 1
        block = (self.elements, top.block, tag) if tag in BLOCKS else top[1:4]
        unseen, mark = top.unseen or tag in UNSEEN, top.mark
        if not unseen and tag not in ("html", "body"):
            named = {k: v or "" for k, v in attrs} if attrs else {}
            kinds = {tag, named.get("role", "").lower()}
            if kinds & BOILERPLATE or tag == "header" and mark < 1 or _named_boilerplate(named):
                mark = -2
            elif mark > -2 and kinds & CONTENT:
                mark = 1
            elif mark == 0 and tag == "form":
                mark = -1
            unseen = "hidden" in named or named.get("aria-hidden") == "true" or bool(HIDDEN.search(named.get("style", "")))
        self.path.append(Element(tag, *block, mark, unseen, top.link or tag == "a"))
        self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside of SVG the slash means nothing
        if self.path[-1].unseen:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.parted |= tag in BLOCKS
        if not self.counts[tag]:
            return
        depth = len(self.path) - 1
        while self.path[depth].tag != tag:
            if tag not in BLOCKS and self.path[depth].tag in BLOCKS:
                return  # an inline element does not end a block around its end tag
            depth -= 1
        self.counts.subtract(e.tag for e in self.path[depth:])
        del self.path[depth:]

    def handle_data(self, data: str) -> None:
        top = self.path[-1]
        if top.unseen:
            return
        if self.parted or top.mark != self.blocks[-1].mark:
            if data.isspace():
                return
            self.blocks.append(Block(top))
            self.parted = False
        self.blocks[-1].parts.append(data)
        self.blocks[-1].linked += len(data) if top.link else 0


def _named_boilerplate(named: dict[str, str]) -> bool:
    for name in f"{named.get('class', '')} {named.get('id', '')}".split():
        parts = [p.lower() for p in NAME_PARTS.findall(name)]
        if parts and parts[0] not in ABOUT_THE_PAGE and not NAMED_BOILERPLATE.isdisjoint(parts):
            return True
    return False


def extract_main_text(pages: DataFrame, weights: np.ndarray, id_col: str = "page_id", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """`pages` with `text`, the article of each page in place of its HTML.

    It has the blocks on the content side of the page's minimum cut, in page order and parted by single spaces. Character references are
    decoded, and white space inside a block becomes one space. A NULL or empty page and one without content have an empty text. Rows are
    treated alone, so repeated rows get equal texts. Other columns stay, except that an existing `text_col` is replaced.
    """
    @F.pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        return pd.Series([" ".join(content_blocks(page_blocks(html), weights)) for html in pages], dtype=object)

    return pages.withColumn(text_col, main_text(html_col)).drop(*{html_col} - {text_col})


def page_blocks(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    return [b for b in parser.blocks if b.finish()]


def _features(blocks: list[Block]) -> np.ndarray:
    return np.array([(1.0, np.log(len(b.text)), min(1.0, b.linked / len(b.text)), b.text[-1] in ".!?…。！？\"”»",
                      b.tag[0:1] == "h", b.tag == "li") for b in blocks]).reshape(-1, len(UNTRAINED))


def train_block_classifier(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> np.ndarray:
    """Weights learned from blocks that their pages mark as content or boilerplate.

    They are fitted on the driver, on up to `TRAINING_BLOCKS` blocks of each of `TRAINING_PAGES` pages at most: those with the smallest
    hash of their id. If these mark no blocks, or only one kind, `UNTRAINED` is returned.
    """
    chosen = pages.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_PAGES).distinct()
    texts = pages.join(F.broadcast(chosen), id_col, "left_semi").select(html_col)

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch[html_col]:
                blocks = [b for b in page_blocks(html) if b.mark]
                blocks = blocks[::-(-len(blocks) // TRAINING_BLOCKS) or 1]
                if blocks:
                    yield pd.DataFrame({"content": [b.mark > 0 for b in blocks], "features": list(_features(blocks))})

    rows = texts.mapInPandas(marked, "content boolean, features array<double>").collect()
    y = np.array([r.content for r in rows], dtype=float)
    if len(set(y)) < 2:
        return UNTRAINED
    x, weights, pull = np.array([r.features for r in rows]), UNTRAINED, UNTRAINED_BLOCKS * np.eye(len(UNTRAINED))
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        weights = weights + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, x.T @ (y - p) - pull @ (weights - UNTRAINED))
    return weights


def content_blocks(blocks: list[Block], weights: np.ndarray) -> list[str]:
    """The texts of the blocks on the content side of the minimum cut."""
    odds = np.clip(_features(blocks) @ weights, -MOST_ODDS, MOST_ODDS) + [MARKED * np.sign(b.mark) for b in blocks]
    ties, last_child = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, ADJACENT))
        if block.parent in last_child:
            ties.append((last_child[block.parent], i, SIBLINGS))
        last_child[block.parent] = i
    return [b.text for b, content in zip(blocks, supplied_side(odds, ties)) if content]


def supplied_side(supply: np.ndarray, ties: list[tuple[int, int, float]], scale: int = 1_000) -> list[bool]:
    """Which nodes lie on the source's side of the minimum cut.

    A positive supply is the capacity from the source to a node, a negative one that from the node to the sink; `ties` are undirected
    edges with their capacities. Amounts are rounded to 1/`scale`. Flow goes out in phases, in each along shortest ways only.
    """
    rest = [round(x * scale) for x in supply.tolist()]
    edges, target, capacity = [[] for _ in rest], [], []
    for a, b, amount in ties:
        for x, y in ((a, b), (b, a)):  # each edge lies beside its reverse
            edges[x].append(len(target))
            target.append(y)
            capacity.append(round(amount * scale))
    while True:
        level = [0 if x > 0 else -1 for x in rest]
        reached = [i for i, x in enumerate(rest) if x > 0]
        open_demand = False
        for node in reached:
            open_demand |= rest[node] < 0
            for e in edges[node]:
                if capacity[e] and level[target[e]] < 0:
                    level[target[e]] = level[node] + 1
                    reached.append(target[e])
        if not open_demand:
            return [x >= 0 for x in level]
        tried = [0] * len(edges)
        for start in [i for i in reached if rest[i] > 0]:
            way, node = [], start
            while rest[start] > 0:
                if rest[node] < 0:
                    amount = min(rest[start], -rest[node], *[capacity[e] for e in way])
                    for e in way:
                        capacity[e] -= amount
                        capacity[e ^ 1] += amount
                    rest[start] -= amount
                    rest[node] += amount
                    way, node = [], start
                elif tried[node] < len(edges[node]):
                    e = edges[node][tried[node]]
                    if capacity[e] and level[target[e]] == level[node] + 1:
                        way.append(e)
                        node = target[e]
                    else:
                        tried[node] += 1
                elif way:
                    node = target[way.pop() ^ 1]
                    tried[node] += 1
                else:
                    break
