"""The main text of web pages, by shallow features of flat text blocks.

A page is read as a flat row of text blocks.  Each block has its word count
and link density, those of its neighbours, and the kind of element around it.
A small decision tree, trained on a labelled table of such blocks, tells main
text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
UNSEEN = ["script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea",
          "title"]
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(["article", "main"])
ASIDE = frozenset("nav header footer aside form button menu dialog head".split())
#: Words in a class, id or role that name a part beside the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice "
    "popup promo promoted related replies respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())

TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(" + "|".join(UNSEEN) + r")\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)

OPEN, INSIDE, BESIDE = 0, 1, 2
#: Beside the article going by a class, id or role alone.
NAMED = 3


@dataclass
class Block:
    """Text between two block elements; ``around`` is INSIDE an article or main
    element, BESIDE it (menus, forms, adverts and the like), or OPEN."""

    around: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _around(name: str, attributes: str, outer: int) -> int:
    words = {w for found in NAMES.findall(attributes) for w in re.split(r"[\s_-]+", "".join(found).lower())}
    if outer == BESIDE or name in ASIDE and not (name == "header" and outer == INSIDE):
        return BESIDE
    if HIDDEN.search(attributes):
        return BESIDE
    if outer == NAMED or words & ASIDE_NAMES and name not in MAIN | {"body", "html"}:
        return NAMED
    return INSIDE if name in MAIN else outer


def blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, with white space made single spaces.

    What holds the page's first article is not beside it, whatever its class
    says (``no-sidebar``).  Later articles in such a part are readers' comments
    or teasers.
    """
    html = html or ""
    found, block, at, links = [], Block(OPEN), 0, 0
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()  # how many of each name are on the stack
    article = False

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            block.parts.append(text)
            if links:
                block.linked += len(text.split())

    for tag in TOKEN.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[2] else 1
        around = stack[-1][1] if stack else OPEN
        if tag[2]:
            # A closing tag ends what it names and all that was left open in it.
            ended = "" if opened[name] else name
            while ended != name:
                ended = stack.pop()[0]
                opened[ended] -= 1
        elif name not in VOID and not (tag[4] or "").endswith("/"):
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()  # its closing tag was left out
                opened[name] -= 1
                around = stack[-1][1] if stack else OPEN
            if name in MAIN and around == NAMED and not article:
                stack = [(n, OPEN if a == NAMED else a) for n, a in stack]
                around = OPEN
            stack.append((name, _around(name, tag[4] or "", around)))
            opened[name] += 1
            article |= stack[-1][1] == INSIDE
        now = min(stack[-1][1], BESIDE) if stack else OPEN
        if name not in INLINE or now != block.around:
            found.append(block)
            block = Block(now)
    add(html[at:])
    found.append(block)
    for block in found:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in found if b.text]


def features(page: list[Block]) -> np.ndarray:
    """Per block: what is around it, then words and link density of the block
    before, the block itself and the block after."""
    words = np.array([0, *(b.text.count(" ") + 1 for b in page), 0], dtype=np.float64)
    links = np.array([0, *(b.linked for b in page), 0]) / np.maximum(words, 1)
    around = np.array([b.around for b in page], dtype=np.float64)
    return np.stack([around, words[:-2], links[:-2], words[1:-1], links[1:-1], words[2:], links[2:]], axis=1)


#: Labelled blocks, made up after common page layouts: what is around (0 open,
#: 1 inside an article, 2 beside it), words and link density of the block
#: before, the block and the block after, and whether it is main text.
LABELLED = [
    (1, 0, 0.0, 8, 0.0, 60, 0.0, 1), (1, 8, 0.0, 60, 0.0, 45, 0.1, 1), (1, 60, 0.0, 1, 0.0, 30, 0.0, 1),
    (1, 45, 0.1, 30, 0.2, 2, 0.0, 1), (1, 30, 0.0, 2, 0.0, 9, 0.0, 1), (1, 9, 1.0, 12, 0.0, 9, 1.0, 1),
    (1, 5, 0.0, 6, 1.0, 40, 0.0, 1), (1, 2, 1.0, 3, 0.0, 2, 1.0, 1), (1, 1, 0.0, 1, 0.0, 0, 0.0, 1),
    (1, 120, 0.0, 200, 0.0, 9, 0.0, 1), (1, 0, 0.0, 1, 0.0, 0, 0.0, 1), (1, 20, 0.1, 15, 0.6, 3, 0.0, 1),
    (1, 50, 0.0, 3, 1.0, 4, 1.0, 0), (1, 3, 1.0, 4, 1.0, 2, 1.0, 0), (1, 4, 1.0, 2, 1.0, 0, 0.0, 0),
    (1, 0, 0.0, 1, 1.0, 1, 1.0, 0), (1, 5, 1.0, 9, 1.0, 70, 0.0, 0), (1, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (1, 60, 0.0, 12, 1.0, 10, 0.9, 0), (1, 8, 0.9, 6, 1.0, 8, 1.0, 0), (1, 70, 0.0, 8, 1.0, 35, 0.1, 1),
    (1, 45, 0.0, 5, 1.0, 50, 0.0, 1), (1, 12, 0.0, 2, 1.0, 80, 0.1, 1), (1, 30, 0.1, 9, 0.9, 6, 0.0, 1),
    (1, 90, 0.0, 4, 1.0, 9, 0.0, 1), (1, 7, 0.0, 3, 1.0, 25, 0.0, 1), (1, 25, 0.0, 6, 0.8, 40, 0.0, 1),
    (1, 35, 0.0, 5, 1.0, 5, 1.0, 0), (1, 6, 1.0, 3, 1.0, 40, 0.0, 0), (1, 9, 0.0, 2, 1.0, 3, 1.0, 0),
    (1, 2, 1.0, 7, 1.0, 12, 0.0, 0), (1, 4, 1.0, 5, 0.0, 30, 0.0, 1), (1, 3, 1.0, 40, 0.0, 2, 0.0, 1),
    (1, 6, 1.0, 2, 0.0, 0, 0.0, 1), (1, 9, 1.0, 10, 0.1, 4, 1.0, 1), (1, 5, 1.0, 3, 0.0, 5, 0.0, 1),
    (1, 2, 0.0, 3, 0.0, 4, 0.0, 1), (1, 3, 0.0, 11, 0.0, 3, 1.0, 1), (1, 2, 1.0, 1, 0.0, 6, 1.0, 1),
    (1, 10, 0.0, 4, 0.0, 8, 1.0, 1), (1, 80, 0.0, 5, 0.0, 3, 1.0, 1), (1, 0, 0.0, 4, 0.0, 5, 1.0, 1),
    (1, 5, 1.0, 40, 0.3, 20, 0.0, 1), (1, 60, 0.0, 25, 0.4, 4, 1.0, 1), (1, 3, 1.0, 18, 0.5, 3, 1.0, 1),
    (1, 0, 0.0, 8, 1.0, 3, 0.0, 1), (1, 0, 0.0, 5, 1.0, 2, 0.0, 1), (1, 40, 0.0, 6, 1.0, 0, 0.0, 1),
    (1, 30, 0.0, 15, 1.0, 20, 0.0, 1), (1, 4, 0.0, 13, 0.9, 4, 0.0, 1),
    (2, 0, 0.0, 1, 1.0, 1, 1.0, 0), (2, 1, 1.0, 2, 1.0, 9, 0.0, 0), (2, 2, 1.0, 9, 0.0, 60, 0.0, 0),
    (2, 60, 0.0, 40, 0.0, 30, 0.0, 0), (2, 40, 0.0, 90, 0.0, 60, 0.0, 0), (2, 9, 0.0, 5, 0.2, 0, 0.0, 0),
    (2, 30, 0.0, 12, 0.5, 12, 0.0, 0), (2, 0, 0.0, 25, 0.0, 0, 0.0, 0), (2, 15, 0.0, 1, 0.0, 70, 0.1, 0),
    (0, 3, 1.0, 70, 0.0, 50, 0.0, 1), (0, 50, 0.0, 40, 0.1, 3, 0.0, 1), (0, 70, 0.0, 25, 0.0, 30, 0.0, 1),
    (0, 45, 0.0, 6, 0.0, 60, 0.0, 1), (0, 30, 0.1, 3, 0.0, 55, 0.1, 1), (0, 2, 0.0, 35, 0.0, 2, 1.0, 1),
    (0, 35, 0.0, 20, 0.0, 0, 0.0, 1), (0, 0, 0.0, 18, 0.0, 0, 0.0, 1), (0, 40, 0.0, 35, 0.3, 20, 0.0, 1),
    (0, 3, 1.0, 50, 0.4, 60, 0.1, 1), (0, 0, 0.0, 2, 1.0, 20, 0.0, 0),
    (0, 30, 0.0, 1, 1.0, 0, 0.0, 0), (0, 60, 0.0, 3, 1.0, 40, 0.0, 0), (0, 0, 0.0, 3, 0.0, 0, 0.0, 0),
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 2, 1.0, 4, 1.0, 50, 0.0, 0), (0, 3, 1.0, 3, 0.0, 4, 1.0, 0),
    (0, 40, 0.0, 5, 1.0, 4, 1.0, 0), (0, 4, 1.0, 30, 0.9, 5, 1.0, 0), (0, 5, 1.0, 6, 0.3, 0, 0.0, 0),
    (0, 9, 0.9, 25, 0.8, 30, 0.0, 0), (0, 60, 0.0, 20, 0.9, 2, 1.0, 0), (0, 3, 0.5, 7, 0.0, 2, 0.5, 0),
]


def train(rows: np.ndarray, labels: np.ndarray):
    """A decision tree as nested (column, limit, up to it, above it); leaves are
    booleans.  Every cut makes the two sides as pure as one cut can."""
    share = labels.mean()
    if share in (0, 1):
        return bool(share)
    best = (np.inf, 0, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(side.sum() * (p := labels[side].mean()) * (1 - p) for side in (low, ~low))
            best = min(best, (impurity, column, float(limit)))
    if best[0] == np.inf:
        return bool(share >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], train(rows[low], labels[low]), train(rows[~low], labels[~low])


def classify(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, limit, below, above = tree
    low = rows[:, column] <= limit
    out = np.empty(len(rows), dtype=bool)
    out[low], out[~low] = classify(below, rows[low]), classify(above, rows[~low])
    return out


def main_text(html: str | None, tree) -> str:
    page = blocks(html)
    if not page:
        return ""
    return " ".join(b.text for b, good in zip(page, classify(tree, features(page)), strict=True) if good)


def _extract(batches: Iterator[pa.RecordBatch], tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(h.as_py(), tree) for h in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])


def extract_text(pages: DataFrame, labelled: list[tuple] = LABELLED) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, the main text in page
    order with single spaces, empty if the page has none or ``html`` is null.
    """
    table = np.array(labelled, dtype=np.float64)
    tree = train(table[:, :-1], table[:, -1])
    return pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")
    ).mapInArrow(partial(_extract, tree=tree), "page_id bigint, url string, text string")
