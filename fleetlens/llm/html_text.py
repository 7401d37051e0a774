"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at its block-level tags, without building a document
tree.  Each block is described by its words, the share of them inside links, the
same two numbers of its neighbours, the region of the page it stands in, and, where
no landmark tells the region, how much running text it is part of.  A decision tree trained on the labelled blocks below tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fleetlens.llm.rows import map_texts

#: Features of a block, in the order of the labelled rows.
FEATURES = ("region", "words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after", "running")

#: Made-up labelled blocks: region (1 article, 0 none, -1 menu, advert, footer and the like), the other
#: features (running text is counted in region 0 only), and whether the block is main text.
LABELLED_BLOCKS = """
1 9 0 0 0 80 0 0 yes
1 80 0 9 0 45 0 0 yes
1 45 0.1 80 0 2 0 0 yes
1 2 0 45 0.1 60 0 0 yes
1 1 0 2 0 1 0 0 yes
1 12 1 60 0 40 0 0 yes
1 300 0.02 1 0 0 0 0 yes
1 5 0.6 30 0 6 1 0 yes
1 1 1 5 0 8 0 0 yes
0 60 0 8 0 75 0.05 200 yes
0 75 0.05 60 0 50 0 200 yes
0 35 0.1 75 0 3 1 180 yes
0 8 0 3 1 60 0 70 yes
0 14 0 70 0 55 0 140 yes
0 6 0 90 0 65 0 160 yes
0 120 0.2 2 1 2 1 96 yes
0 3 1 2 1 4 1 0 no
0 2 1 2 1 60 0 0 no
0 11 1 4 1 90 0 0 no
0 4 1 65 0 3 1 0 no
0 2 1 3 1 3 1 0 no
0 1 1 0 0 2 1 0 no
0 12 0.9 4 1 5 1 0 no
0 30 0.8 6 1 6 1 0 no
0 4 0 2 1 3 1 4 no
0 5 0 3 1 0 0 5 no
0 7 0 1 1 2 1 7 no
0 6 0.2 4 0.5 5 0.5 9 no
0 3 0 2 1 60 0 150 yes
0 5 0 3 0 4 0 90 yes
0 4 0 40 0 2 1 44 yes
0 2 0 6 0 5 0 40 yes
0 40 0.5 50 0 30 0 100 yes
0 12 0.4 3 0 6 0 60 yes
0 30 0.8 55 0 3 1 120 yes
0 10 1 60 0 45 0 60 yes
0 3 1 4 1 3 1 50 yes
0 8 0 3 1 2 1 8 yes
0 9 0.2 0 0 0 0 8 yes
0 12 0 2 1 4 1 12 yes
0 20 0.1 3 1 2 1 18 yes
0 30 0.2 4 1 3 1 24 yes
0 12 0 12 0 3 1 24 yes
0 8 0 12 0 10 0 30 yes
0 16 0.2 9 0 3 1 22 yes
0 3 0 12 0 12 0 27 yes
0 8 0.25 0 0 3 1 6 yes
0 30 0.6 50 0 30 0 120 yes
0 20 0.65 3 0 6 0 60 yes
0 14 0.6 15 0.6 14 0.6 30 no
0 4 0 5 0 3 1 14 no
0 3 0 60 1 6 0 16 no
-1 3 1 0 0 3 1 0 no
-1 1 1 1 1 1 1 0 no
-1 9 0 3 1 70 0 0 no
-1 40 0 80 0 30 0 0 no
-1 90 0 45 0 60 0 0 no
-1 150 0.05 60 0 0 0 0 no
-1 15 0 70 0 1 0 0 no
-1 1 0 15 0 80 0 0 no
-1 25 0.3 200 0 0 0 0 no
"""

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|annotation)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/><]*)(?P<attributes>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^<>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
#: Elements whose content is no text of the page; if one is left open, it ends at the next block.
_SILENT = frozenset("svg select button object canvas".split())
_SAME_TAG = {name: re.compile(rf"</?{name}\b", re.I) for name in _SILENT}
#: Tags that stand inside a line of text or a formula; all others end a block.
_INLINE = _SILENT | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr math semantics mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd mspace mstyle option optgroup".split()
)
#: Elements that can hold regions; paragraphs, list items and the like are often left open and hold none.
_CONTAINERS = frozenset("div section article main nav header footer aside form ul ol dl table blockquote figure details dialog menu fieldset body".split())
_OUTSIDE = frozenset("nav footer aside form dialog menu".split())
_HINT = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9][^-_]*|[^-_a-zA-Z0-9]+")
#: Words in class, id or role that mark a region outside the main text.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal overlay "
    "newsletter subscribe subscription signup login sidebar related recommended share sharing social comment comments disqus respond replies "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer masthead toolbar search complementary contentinfo".split()
)
#: Words that such names are combined with.  A name with any other word, as in related-work, says what an element is about.
_FILLERS = frozenset(
    "main header site page blog post posts article articles entry story stories content body section area region block box bar panel pane container wrapper wrap "
    "inner outer top bottom left right center primary secondary global mobile desktop sticky fixed list item items link links button buttons icon icons "
    "title heading text message form field input thread count more user reader group row column slot unit label widget".split()
)


@dataclass
class Block:
    text: str
    region: int
    words: int
    link_share: float


def _words(name: str) -> set[str]:
    """The words of a class name or id such as main-menu, mainMenu or main_menu; numbers don't count."""
    return {p.lower() for p in _PART.findall(name) if not p[0].isdigit()}


def _region(name: str, attributes: str, outer: int, in_form: bool) -> int:
    """Region inside an element: 1 article, 0 none, -1 outside the main text.

    A class or id tells a region only as a whole: main-menu is a menu, page-builder-widget or
    related-work could be anything and leave the region as it is.  Ids of an article's sections
    are places to link to and tell nothing.
    """
    given = [(m[1].lower(), (m[2] or m[3] or m[4] or "").split()) for m in _HINT.finditer(attributes)]
    names = [n for kind, values in given for n in values if not (kind == "id" and name == "section" and outer > 0)]
    called_main = name not in ("ul", "ol", "dl") and any(n.lower() == "main" for n in names)
    marks, hints = set(), set()
    for words in map(_words, names):
        # of an element called just 'main', names in several words, as in search-page, tell what it holds
        if words <= _MARKS | _FILLERS and not (called_main and len(words) > 1):
            marks |= words & _MARKS
            hints |= words
    if name == "body":
        return outer
    if name in ("article", "main") or called_main and ("role", ["main"]) in given and name not in _OUTSIDE:
        marked = marks & {"comment", "comments", "related", "ad", "sponsored", "promo"}
        return -1 if marked or outer < 0 and not in_form else 1
    if name in _OUTSIDE or marks:
        return -1
    if outer == 0 and (name == "header" or "header" in hints):
        return -1
    return 1 if outer == 0 and "main" in hints else outer


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order; comments, scripts, styles, drawings and form controls are no text."""
    blocks: list[Block] = []
    text: list[str] = []
    linked = 0
    region, link = 0, False
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    silent, ends = "", True  # the element whose content is left out, and whether it has an end tag

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not silent:
            piece = html.unescape(piece)
            text.append(piece)
            linked += len(piece.split()) if link else 0

    def end_block() -> None:
        nonlocal linked
        words = "".join(text).split()
        if words:
            # bars and dots between links are no words
            said = sum(any(map(str.isalnum, w)) for w in words) if linked else 0
            blocks.append(Block(" ".join(words), region, len(words), min(1.0, linked / max(1, said))))
        text.clear()
        linked = 0

    at = 0
    for m in _TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if silent and ends:
            silent = "" if m["close"] and name == silent else silent
            continue
        if name in _SILENT and not m["close"] and not m["attributes"].endswith("/"):
            following = _SAME_TAG[name].search(page, at)
            silent, ends = name, following is not None and following[0][1] == "/"
            continue
        if name == "a":
            link = not m["close"]
        elif name == "br":
            text.append(" ")
        if name in _INLINE:
            continue
        silent = ""
        end_block()
        link = False
        if name not in _CONTAINERS or m["attributes"].endswith("/"):
            continue
        if not m["close"]:
            stack.append((name, region))
            region = _region(name, m["attributes"], region, name != "form" and opened["form"] > 0)
            opened[name] += 1
        elif opened[name]:
            last = ""
            while last != name:
                last, region = stack.pop()
                opened[last] -= 1
    add(page[at:])
    end_block()
    return blocks


def running_text(blocks: list[Block]) -> list[float]:
    """Words outside links in the run of text around each block of region 0; 0 for other blocks.

    Menus and article text end a run; adverts and the like inside it don't.  A menu
    has the smaller one of the runs before and after it, so only a list of links inside a text counts.
    """
    out = [0.0] * len(blocks)
    runs: list[tuple[str, list[int]]] = []
    sizes = [0.0]
    for i, b in enumerate(blocks):
        if b.region < 0:
            continue
        plain = b.words * (1 - b.link_share)
        kind = "article" if b.region else "menu" if b.link_share > 0.5 and plain < 5 else "text"
        if not runs or runs[-1][0] != kind:
            runs.append((kind, []))
            sizes.append(0.0)
        runs[-1][1].append(i)
        sizes[-1] += plain if kind == "text" else 0
    sizes.append(0.0)
    for k, (kind, members) in enumerate(runs, 1):
        for i in members if kind != "article" else ():
            out[i] = min(sizes[k - 1], sizes[k + 1]) if kind == "menu" else sizes[k]
    return out


def features_of(blocks: list[Block]) -> list[tuple]:
    """Feature values of each block, with zeros for missing neighbours."""
    none = Block("", 0, 0, 0.0)
    around = zip([none, *blocks], blocks, [*blocks[1:], none], running_text(blocks))
    return [(b.region, b.words, b.link_share, a.words, a.link_share, c.words, c.link_share, run) for a, b, c, run in around]


def train_tree(rows: np.ndarray, labels: np.ndarray, least: int = 1):
    """Binary decision tree by Gini impurity: a bool, or (feature, limit, tree up to the limit, tree above it)."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, f] <= limit
            if min(left.sum(), (~left).sum()) < least:
                continue
            impurity = sum(side.sum() * p * (1 - p) for side in (left, ~left) for p in [labels[side].mean()])
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, float(limit), left
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, f, limit, left = best
    return f, limit, train_tree(rows[left], labels[left], least), train_tree(rows[~left], labels[~left], least)


def labelled_tree(table: str = LABELLED_BLOCKS):
    """The tree trained on a table of labelled blocks, one per line."""
    rows = [line.split() for line in table.strip().splitlines()]
    return train_tree(np.array([r[:-1] for r in rows], float), np.array([r[-1] == "yes" for r in rows]))


def is_main(tree, features: tuple) -> bool:
    """Whether a tree takes a block for main text."""
    while not isinstance(tree, bool):
        f, limit, below, above = tree
        tree = below if features[f] <= limit else above
    return tree


def main_text(page: str | None, tree) -> str:
    """Main text of a page, one line per block; empty for a null or empty page."""
    blocks = blocks_of(page or "")
    return "\n".join(b.text for b, f in zip(blocks, features_of(blocks)) if is_main(tree, f))


def extract_main_text(pages: DataFrame, carry: list[str] | None = None, html_column: str = "html") -> DataFrame:
    """Per page: struct ``doc`` (columns ``carry``, all for None) and ``text``, its main text.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by newlines.  Null, empty and text-free pages give an empty text.
    Pages are read whole; the work grows with their length, however deeply they are nested.  Repeated rows are each answered.
    """
    tree = labelled_tree()
    return map_texts(pages, lambda: lambda texts: [[main_text(t, tree) for t in texts]], "text string", carry, html_column)
