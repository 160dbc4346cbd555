"""Main text of web pages by minimum cut.

A page becomes a row of text blocks. A classifier and the page's own markup say how likely each
block is content; these costs are the capacities from and to the terminals of a graph. Blocks that follow one
another or are siblings are tied, more strongly the closer they are in the document tree. The minimum
cut separates content from boilerplate so that few strong ties are broken.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown, or belongs to a form's controls.
UNSEEN = frozenset("script style noscript template title svg iframe select option button textarea object canvas audio video".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in the running text and don't start a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time td th tt u var br img input wbr embed area source track param".split()
)
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog header".split())
CONTENT_TAGS = frozenset(("article", "main"))
#: Words in class, id or role that mark an element as something beside the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related reply replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
#: Elements that never frame a whole page, so their mark holds however much text they have.
BESIDE_TAGS = frozenset("nav footer aside menu dialog".split())
BESIDE_NAMES = frozenset("breadcrumb breadcrumbs comment comments consent cookie cookies disqus newsletter pagination related replies reply".split())
#: Class names that file an article under a topic and say nothing of its place on the page.
TOPIC = re.compile(r"(?:category|cat|tag|topic|format|type|status)[-_]", re.I)
#: Comments, declarations and elements that hold plain characters instead of markup, up to their end or
#: that of the page.
HIDDEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(script|style|title|textarea|iframe|noframes|noembed|xmp)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)", re.I | re.S
)
#: What markup adds to the classifier's log odds, which reach from -3 to 3: a clear text outweighs its mark.
MARKED = 2.75
FEATURES = 7


@dataclass(eq=False, slots=True)
class Element:
    """A place in the document tree."""

    parent: Element | None = None
    depth: int = 0


def steps_between(a: Element, b: Element) -> int:
    """How many steps up and down the tree lead from one element to the other."""
    steps = 0
    while a is not b:
        if a.depth < b.depth:
            a, b = b, a
        a = a.parent
        steps += 1
    return steps


@dataclass
class Block:
    """A block's text, the element it stands in, what that says (-1 boilerplate, 1 content, 0 nothing), the element
    whose boilerplate mark could also be a page's frame, what is said within that, and its characters in links."""

    element: Element
    marked: int
    frame: Element | None = None
    within: int = 0
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class BlockReader(HTMLParser):
    """Splits a page into blocks, tolerating elements that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element()
        # Per open element its tag, the element that starts its block, where that is in this list, what it says,
        # the possible frame that says so, and what is said within that.
        self.open: list[tuple[str, Element, int, int, Element | None, int]] = [("", root, 0, 0, None, 0)]
        self.opened: Counter[str] = Counter()
        self.unseen = 0
        self.blocks = [Block(root, 0)]

    def _start_block(self) -> None:
        _, element, _, says, frame, within = self.open[-1]
        if self.blocks[-1].pieces:
            self.blocks.append(Block(element, says, frame, within))
        else:
            self.blocks[-1] = Block(element, says, frame, within)

    def _names(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The words of an element's class, id and role; of an article only names that are a single word."""
        names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split() if not TOPIC.match(name)]
        if tag in CONTENT_TAGS:
            return {name.lower() for name in names}
        return {word for name in names for word in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())}

    def _says(self, tag: str, names: set[str], outer: int) -> int:
        beside = names & BOILERPLATE_NAMES
        if outer > 0:
            beside -= {"header"}  # an article's own header has its headline
        if tag in ("html", "body"):
            return 0  # their names describe the layout of the whole page
        if beside or (tag in BOILERPLATE_TAGS and not (tag == "header" and outer > 0)):
            return -1
        if tag in CONTENT_TAGS and outer >= 0:
            return 1  # within comments or a list of related stories, an article is one of those
        return outer or int(bool(names & CONTENT_NAMES))

    def _close(self, at: int) -> None:
        for tag, *_ in self.open[at:]:
            self.opened[tag] -= 1
            self.unseen -= tag in UNSEEN
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in INLINE:
                self.blocks[-1].pieces.append(" ")
            else:
                self._start_block()
            return
        if tag not in INLINE:
            # A new paragraph or item ends one that is still open, with all that was left open in it.
            at = self.open[-1][2]
            outer = self.open[at][0]
            if outer == "p" or (outer == tag and tag in ("li", "tr", "dt", "dd", "option")):
                self._close(at)
        _, element, at, outer_says, frame, within = self.open[-1]
        if tag not in INLINE:
            element, at = Element(element, element.depth + 1), len(self.open)
        names = self._names(tag, attrs)
        says = self._says(tag, names, outer_says)
        if says >= 0 or tag in BESIDE_TAGS or names & BESIDE_NAMES:
            frame = None
        elif outer_says >= 0:
            frame, within = element, 0
        elif frame:
            within = self._says(tag, names, within)
        self.open.append((tag, element, at, says, frame, within))
        self.opened[tag] += 1
        self.unseen += tag in UNSEEN
        if tag not in INLINE:
            self._start_block()
        elif tag in ("td", "th"):
            self.blocks[-1].pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            at -= 1
        self._close(at)
        if tag not in INLINE:
            self._start_block()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.blocks[-1].pieces.append(data)
            self.blocks[-1].linked += len(data) if self.opened["a"] else 0


def finished(html: str) -> str:
    """The page without what it hides in comments and scripts and without a tag that it ends in the middle of."""
    html = HIDDEN.sub("", html)
    end = html.rfind(">") + 1
    return html[:end] + re.split("<[a-zA-Z/]", html[end:], maxsplit=1)[0]


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page that have text, in order; none for a missing or empty page."""
    reader = BlockReader()
    reader.feed(finished(html or ""))
    reader.close()
    blocks = [b for b in reader.blocks if b.text]
    # An element around most of the text is the page's frame and not beside it, if it has the article or nothing else has.
    held = Counter()
    for b in blocks:
        held[b.frame] += len(b.text)
    articles = {b.frame for b in blocks if b.frame and b.within > 0}
    marked = any(b.marked > 0 for b in blocks)
    for b in blocks:
        if b.frame and 2 * held[b.frame] > held.total() and (b.frame in articles or not marked):
            b.marked = b.within
    return blocks


def block_features(block: Block) -> list[float]:
    text = block.text
    words = text.split(" ")
    n = len(text)
    return [
        1.0, math.log1p(len(words)) / 4, min(1.0, block.linked / n), float(text[-1] in ".!?:;\"'»”"), min(n / len(words), 20) / 10,
        sum(map(text.count, ",;")) / len(words), sum(map(text.count, "0123456789©·|")) / n,
    ]


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling (True for content) that costs least: a block pays its score for the side it doesn't favour,
    and a tie its weight when it is cut. Even scores go to content.

    A block whose score outweighs all its ties keeps its side in every minimum cut, so the flow
    only runs through the others.
    """
    pull = [0.0] * len(scores)
    for a, b, weight in ties:
        pull[a] += weight
        pull[b] += weight
    fixed = [abs(s) > p for s, p in zip(scores, pull)]
    source, sink = len(scores), len(scores) + 1
    capacity: dict[int, dict[int, float]] = {source: {}, sink: {}}

    def add(a: int, b: int, there: float, back: float) -> None:
        for x, y, c in ((a, b, there), (b, a, back)):
            ways = capacity.setdefault(x, {})
            ways[y] = ways.get(y, 0.0) + c

    for i, score in enumerate(scores):
        if not fixed[i]:
            add(source, i, max(score, 0.0) + 1e-9, 0.0)
            add(i, sink, max(-score, 0.0), 0.0)
    for a, b, weight in ties:
        if fixed[a] and fixed[b]:
            continue
        if fixed[b]:
            a, b = b, a
        if not fixed[a]:
            add(a, b, weight, weight)
        elif scores[a] > 0:
            add(source, b, weight, 0.0)
        else:
            add(b, sink, weight, 0.0)
    near = {at: list(ways) for at, ways in capacity.items()}
    while True:
        # Steps from the source; flow is then sent along all shortest ways at once.
        level, queue = {source: 0}, deque([source])
        while queue:
            at = queue.popleft()
            for to in near[at]:
                if capacity[at][to] > 1e-12 and to not in level:
                    level[to] = level[at] + 1
                    queue.append(to)
        if sink not in level:
            return [scores[i] > 0 if fixed[i] else i in level for i in range(len(scores))]
        tried = dict.fromkeys(level, 0)
        path = [source]
        while path:
            at = path[-1]
            if at == sink:
                steps = list(zip(path, path[1:]))
                flow = min(capacity[a][b] for a, b in steps)
                for a, b in steps:
                    capacity[a][b] -= flow
                    capacity[b][a] += flow
                del path[1 + next(k for k, (a, b) in enumerate(steps) if capacity[a][b] <= 1e-12) :]
            elif tried[at] == len(near[at]):
                path.pop()
                if path:
                    tried[path[-1]] += 1
            else:
                to = near[at][tried[at]]
                if capacity[at][to] > 1e-12 and level.get(to) == level[at] + 1:
                    path.append(to)
                else:
                    tried[at] += 1


def block_ties(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Ties between neighbours and between siblings, weaker with the steps between them in the tree."""
    ties, last_child = [], {}
    for i, block in enumerate(blocks):
        parent = block.element.parent
        for other in {i - 1, last_child.get(parent, -1)} - {-1}:
            ties.append((other, i, 2.0 / (2 + steps_between(blocks[other].element, block.element))))
        last_child[parent] = i
    return ties


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The page's content blocks, one to a line."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    odds = np.clip(np.array([block_features(b) for b in blocks]) @ weights, -3, 3)
    scores = [float(o) + MARKED * b.marked for o, b in zip(odds, blocks)]
    return "\n".join(b.text for b, keep in zip(blocks, minimum_cut(scores, block_ties(blocks))) if keep)


def fit_block_weights(pages: DataFrame, most: int = 1000, rounds: int = 300) -> np.ndarray:
    """Fit the classifier on the blocks of up to ``most`` pages, where markup tells content from the rest."""
    chosen = pages.select("page_id").where("page_id IS NOT NULL").orderBy(F.xxhash64("page_id"), "page_id").limit(most)

    def of_batches(batches):
        for batch in batches:
            rows = [[*block_features(b), float(b.marked > 0)] for html in batch.column(0) for b in page_blocks(html.as_py()) if b.marked]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["x"])

    # At most ``most`` ids are broadcast.
    rows = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi").select("html").mapInArrow(of_batches, "x array<double>")
    known = np.array(sorted(rows.toArrow()["x"].to_pylist()), dtype=float).reshape(-1, FEATURES + 1)
    x, y = known[:, :-1], known[:, -1]
    weights = np.zeros(FEATURES)
    if not len(y) or y.min() == y.max():
        return weights
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    for _ in range(rounds):
        weights += 4.0 * (((y - 1 / (1 + np.exp(-x @ weights))) * balance) @ x - 1e-4 * weights)
    return weights


def extract_pages(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """page_id, url, text (the main text, empty if there is none) and n_chars for every row."""

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), weights) for h in html], pa.string())

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
