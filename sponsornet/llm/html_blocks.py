"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at block-level tags. Each block is described by its
number of words, the share of them inside links, the same of its two
neighbours, and whether a tag or class around it names an article or one of
the parts around articles. A decision tree trained on the labelled blocks
below keeps or drops it.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags whose text is never shown or never prose.
HIDDEN = {"head", "script", "style", "noscript", "template", "iframe", "svg", "select", "option", "textarea", "button"}
# Tags that do not end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
# Tags without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Tags and words in class, id or role that name parts around an article.
AROUND_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
AROUND_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "consent", "cookie", "cookies", "footer", "header", "masthead", "menu", "modal",
                "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "reply", "replies",
                "share", "sharing", "sidebar", "signup", "social", "sponsored", "subscribe", "widget"}
# Words beside them in one name that leave its meaning as it is; "related-posts" lies around an article,
# "related-work" need not.
PLAIN_WORDS = {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "fixed",
               "form", "global", "icons", "inner", "item", "items", "left", "link", "links", "list", "main", "message",
               "mobile", "outer", "page", "policy", "post", "posts", "primary", "right", "secondary", "section", "side",
               "site", "slot", "sticky", "text", "top", "unit", "user", "wrap", "wrapper"}
HEAD_TAGS = {"title", "style", "script", "noscript", "template"}
ARTICLE_TAGS = {"article", "main"}
# Surroundings that never hold a page's text, however much of it is in them.
NEVER_WRAPPERS = {"nav", "footer", "aside", "menu", "dialog"}

# Labelled blocks: place (1 in an article, 0 unmarked, -1 in a part around it), words, link share, then words and
# link share of the block before and after; the last figure is 1 for main text.
LABELLED = """
 1  12 0.0   0 0.0  60 0.0  1
 1   4 0.0   0 0.0  15 0.0  1
 1   1 0.0   6 1.0   1 0.0  1
 1  80 0.0  12 0.0  45 0.0  1
 1   2 0.0  70 0.0  35 0.0  1
 1  45 0.1  80 0.0  90 0.0  1
 1 150 0.0  45 0.1   3 0.0  1
 1   1 0.0  30 0.0   8 0.0  1
 1  25 0.3  40 0.0  60 0.2  1
 1   3 1.0  50 0.0  70 0.0  1
 1   2 1.0   0 0.0  20 0.0  1
 1   5 1.0   0 0.0  70 0.0  1
 1   4 1.0   1 1.0  40 0.0  1
 1   7 1.0   3 0.0  25 0.1  1
 1  10 0.5  90 0.0  40 0.0  1
 1   6 0.0   5 0.0   4 0.0  1
 1 300 0.0   2 0.0   5 0.0  1
 1  18 0.0  22 0.0   0 0.0  1
 1   5 0.0   1 1.0  14 0.0  1
 1   1 0.0   1 0.0   1 0.0  1
 0  90 0.0  60 0.0  70 0.0  1
 0  40 0.1   8 0.0  85 0.0  1
 0  30 0.0  95 0.0  50 0.1  1
 0   7 0.0   1 1.0  80 0.0  1
 0   9 0.0   3 1.0  55 0.0  1
 0 200 0.0   4 0.0   2 1.0  1
 0  15 0.0  60 0.0  45 0.0  1
 0   4 0.0  75 0.0  66 0.0  1
 0  35 0.2  20 0.0  30 0.0  1
 0  55 0.0   0 0.0   0 0.0  1
 0  22 0.0   5 0.0  40 0.0  1
 0  30 0.0  25 0.0  18 0.0  1
 0  20 0.0  45 0.0   4 0.0  1
 0  24 0.0  30 0.0   2 1.0  1
 0  16 0.0  12 0.0  20 0.0  1
 0  45 0.0  60 0.0   5 0.0  1
 0  14 0.0   3 0.0  16 0.0  1
 0  12 0.0  20 0.0   3 0.0  1
 0  11 0.0  14 0.0  11 0.0  1
 0  18 0.0   2 1.0  12 0.0  1
 0  38 0.1  15 0.0   0 0.0  1
 0   2 1.0   2 1.0   3 1.0  0
 0   1 1.0   0 0.0   1 1.0  0
 0   3 1.0   4 1.0   7 0.0  0
 0  12 0.9   2 1.0   2 1.0  0
 0   5 0.0   2 1.0   3 1.0  0
 0   6 0.0   4 0.0   2 1.0  0
 0   3 0.0   1 1.0   0 0.0  0
 0  25 0.8   3 1.0   9 0.7  0
 0   8 0.6  40 0.0   2 1.0  0
 0  14 1.0  70 0.0  12 1.0  0
 0   4 0.0   3 0.0   5 0.0  0
 0   2 1.0   2 1.0  60 0.0  0
 0   2 1.0   2 1.0  85 0.0  0
 0   3 1.0   4 1.0 140 0.0  0
 0   1 1.0   1 1.0  70 0.0  0
 0   3 1.0  65 0.0   3 1.0  0
 0   7 0.0   6 0.0   0 0.0  0
-1   1 1.0   0 0.0   1 1.0  0
-1   2 1.0   1 1.0   9 0.0  0
-1   9 0.0   1 1.0  12 0.0  0
-1  14 0.0   1 1.0  60 0.0  0
-1  40 0.0  90 0.0   0 0.0  0
-1   5 0.0  70 0.0   0 0.0  0
-1  80 0.0  20 0.0  65 0.0  0
-1 120 0.0  30 0.1   4 0.0  0
-1   3 0.0  50 0.0   6 0.0  0
-1  22 0.3  12 0.0   8 1.0  0
-1  60 0.0   2 0.0  75 0.0  0
-1   1 0.0   1 0.0   1 0.0  0
-1 150 0.0 200 0.0   3 1.0  0
-1  60 0.0  90 0.0  12 0.0  0
-1  52 0.0   4 0.0   2 0.0  0
-1  95 0.0   3 1.0  18 0.0  0
-1 240 0.0  70 0.0   0 0.0  0
-1  30 0.0  25 0.0  28 0.0  0
"""


def names_surroundings(names: str) -> bool:
    """Whether one of the ``names`` (of a class, id or role) says that an element lies around an article."""
    for name in names.lower().split():
        words = {w for w in re.findall("[a-z]+", name) if len(w) > 1}
        if words & AROUND_WORDS and words <= AROUND_WORDS | PLAIN_WORDS:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects ``(text, place, words in links)`` of a page's blocks in page order.

    Elements whose number is in ``wrappers`` are not taken for surroundings.
    """

    def __init__(self, wrappers=frozenset()):
        super().__init__(convert_charrefs=True)
        self._wrappers = wrappers
        self._number = 0
        self._words = 0
        self._numbers: list[int] = []
        self.held: dict[int, int] = {}  # words in each element around articles that may be a wrapper
        self._names = Counter()  # open elements by tag
        self.blocks: list[tuple[str, int, int]] = []
        self._open: list[tuple[str, int, bool, int]] = []  # tag, place inside it, hidden, words before it or -1
        self._text: list[str] = []
        self._linked: list[str] = []
        self._links = False

    def _place(self, tag: str, attrs) -> int:
        around = self._open[-1][1] if self._open else 0
        if around == -1 or tag in ("html", "body"):
            return around
        if self._number in self._wrappers:
            return 1 if tag in ARTICLE_TAGS else around
        if tag in AROUND_TAGS or (tag == "header" and around != 1):
            return -1
        if tag in ARTICLE_TAGS:
            return 1  # its classes often name what stands beside or below it
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        return -1 if named and names_surroundings(named) else around

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag == "a":
            self._links = any(k == "href" for k, _ in attrs)  # also ends a link left open
        elif tag not in VOID and tag not in INLINE:
            if self._open and self._open[-1][0] == "head" and tag not in HEAD_TAGS:
                self._close("head")  # its end may be left out
            hidden = tag in HIDDEN or bool(self._open and self._open[-1][2])
            self._number += 1
            place = self._place(tag, attrs)
            self._open.append((tag, place, hidden, self._words if place == -1 and tag not in NEVER_WRAPPERS else -1))
            self._numbers.append(self._number)
            self._names[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if tag == "a":
            self._links = False
        else:
            self._close(tag)

    def _close(self, tag):
        """Close ``tag`` and what was left open in it; an end without a start changes nothing."""
        if not self._names[tag]:
            return
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._leave(at)
                return
            if self._open[at][0] in ARTICLE_TAGS | AROUND_TAGS and tag in ("p", "li", "b"):
                return

    def _leave(self, at: int):
        """Close the open elements from position ``at`` on, noting how many words each possible wrapper held."""
        for (tag, _, _, before), number in zip(self._open[at:], self._numbers[at:]):
            self._names[tag] -= 1
            if before >= 0:
                self.held[number] = self._words - before
        del self._open[at:], self._numbers[at:]

    def finish(self) -> int:
        """End the page and return its number of words."""
        self.close()
        self.end_block()
        self._leave(0)
        return self._words

    def handle_data(self, data):
        if not (self._open and self._open[-1][2]):
            self._text.append(data)
            if self._links:
                self._linked.append(data)

    def end_block(self):
        text = " ".join("".join(self._text).split())
        if text:
            place = self._open[-1][1] if self._open else 0
            self.blocks.append((text, place, len("".join(self._linked).split())))
            self._words += len(text.split())
        self._text, self._linked = [], []


def _parsed(html: str, wrappers=frozenset()) -> tuple[_Blocks, int]:
    parser = _Blocks(wrappers)
    # Behind the last complete tag there can only be text and the start of a tag that never ends.
    cut = html.rfind(">") + 1
    parser.feed(html[:cut])
    tail = re.split(r"<[A-Za-z/!?]", html[cut:], maxsplit=1)[0]
    parser.feed(tail)
    return parser, parser.finish()


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """A page's text blocks and their features, one row each in the order of ``LABELLED``.

    Where everything seems to lie around an article, elements that hold more
    than half of the page's words are its wrappers, whatever they are called.
    """
    parser, words = _parsed(html)
    if parser.blocks and all(b[1] == -1 or b[2] for b in parser.blocks):
        wrappers = frozenset(number for number, held in parser.held.items() if 2 * held > words)
        if wrappers:
            parser, _ = _parsed(html, wrappers)
    texts = [b[0] for b in parser.blocks]
    words = np.array([0, *(len(t.split()) for t in texts), 0], dtype=float)
    links = np.array([0, *(b[2] for b in parser.blocks), 0], dtype=float)
    share = np.minimum(links / np.maximum(words, 1), 1)
    places = np.array([b[1] for b in parser.blocks], dtype=float)
    return texts, np.column_stack([places, words[1:-1], share[1:-1], words[:-2], share[:-2], words[2:], share[2:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5, least: int = 2):
    """A decision tree as ``(feature, threshold, low, high)`` or a label, splitting by least Gini impurity."""
    def impurity(y):
        return len(y) * 2 * y.mean() * (1 - y.mean()) if len(y) else 0.0

    best = None
    if depth and impurity(labels):
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= threshold
                if min(low.sum(), (~low).sum()) >= least:
                    cost = impurity(labels[low]) + impurity(labels[~low])
                    if best is None or cost < best[0] - 1e-9:
                        best = cost, feature, threshold, low
    if best is None or best[0] >= impurity(labels):
        return bool(labels.mean() > 0.5)
    _, feature, threshold, low = best
    return (feature, float(threshold), grow_tree(rows[low], labels[low], depth - 1, least),
            grow_tree(rows[~low], labels[~low], depth - 1, least))


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """Whether each row is main text by ``tree``."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, classify(low, rows), classify(high, rows))


@lru_cache(maxsize=1)
def trained_tree():
    table = np.array([line.split() for line in LABELLED.strip().split("\n")], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The blocks of ``html`` that are main text, in page order with a space between them."""
    texts, rows = page_blocks(html or "")
    if not texts:
        return ""
    return " ".join(t for t, kept in zip(texts, classify(trained_tree(), rows)) if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``.

    A missing or empty page has an empty text. An empty table gives an empty
    result; other columns are ignored.
    """
    def extracted(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), "url", F.col(html_col).alias("html"))
    return rows.mapInArrow(extracted, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
