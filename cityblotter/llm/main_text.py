"""Main text of web pages: flat text blocks, classified by a decision tree over them and their neighbours."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIPPED = frozenset("head script style noscript template svg iframe object select textarea button title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark math q ruby rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
EDGES = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|respond|"
    r"share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Names of parts that are never a layout around the article, however much text they hold.
FIRM = re.compile(
    r"(?:^|[\s_-])(?:comments?|consent|cookies?|disqus|gdpr|promo|promoted|related|replies|respond|sponsor(?:ed)?)(?:$|[\s_-])", re.I)
#: Names of small parts that also stand on the layout around an article; they don't tell by themselves that a part is none.
AMBIGUOUS = frozenset("newsletter notice share sharing social subscribe widget".split())
#: Letters of scripts that put no blanks between words; about two of them make a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
#: Names that tell what a part has, or its state, not what it is; page builders also put every paragraph into a "widget".
TRAITS = re.compile(r"(?<!\S)(?:(?:with|without|has|no)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled)(?!\S)|elementor-widget(?=[\s-]|$))", re.I)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s+")

#: Blocks judged by hand: words, link density, words and link density of the block before, of the block after,
#: inside an article, inside boilerplate, main text. Made up after typical pages.
LABELLED = """
1 1.0  0 0.0  1 1.0  0 1  0
1 1.0  1 1.0  1 1.0  0 1  0
2 1.0  1 1.0  9 0.0  0 1  0
9 0.0  1 1.0  8 0.0  0 1  0
14 0.0  2 1.0  60 0.0  0 1  0
8 0.0  9 0.0  40 0.0  1 0  1
60 0.0  8 0.0  75 0.0  1 0  1
1 0.0  80 0.0  1 0.0  1 0  1
2 0.0  1 0.0  90 0.0  1 0  1
45 0.1  60 0.0  30 0.0  1 0  1
3 0.7  50 0.0  66 0.0  1 0  1
12 0.0  90 0.0  0 0.0  0 1  0
7 0.2  40 0.0  5 1.0  0 1  0
55 0.0  70 0.0  48 0.0  0 1  0
120 0.0  9 0.0  80 0.0  0 1  0
30 0.0  44 0.0  3 1.0  1 1  0
6 0.0  35 0.0  22 0.0  1 1  0
5 1.0  6 1.0  5 1.0  1 1  0
70 0.0  12 0.0  64 0.0  0 0  1
110 0.0  95 0.1  30 0.0  0 0  1
38 0.1  52 0.0  41 0.0  0 0  1
25 0.0  80 0.0  70 0.0  0 0  1
9 0.0  66 0.0  85 0.0  0 0  1
11 0.0  58 0.0  47 0.0  0 0  1
3 1.0  2 1.0  4 1.0  0 0  0
6 0.9  5 1.0  3 1.0  0 0  0
20 0.8  15 0.9  18 0.8  0 0  0
50 0.7  30 0.6  44 0.8  0 0  0
4 0.0  3 1.0  2 1.0  0 0  0
7 0.0  5 0.9  6 0.0  0 0  0
8 0.0  4 0.0  3 0.0  0 0  0
5 0.0  0 0.0  6 0.0  0 0  0
1 0.0  0 0.0  1 0.0  1 0  1
10 0.0  0 0.0  12 0.0  1 0  1
2 0.0  2 0.0  3 0.0  1 0  1
5 1.0  30 0.0  20 0.0  1 0  1
9 0.0  12 0.0  10 1.0  1 0  1
150 0.0  0 0.0  8 0.0  1 0  1
4 0.0  6 0.0  0 0.0  1 0  1
33 0.0  5 1.0  2 0.0  1 0  1
16 0.0  16 0.0  16 0.0  1 0  1
7 0.9  3 0.0  11 0.0  1 0  1
3 0.0  21 0.0  140 0.0  1 0  1
80 0.0  0 0.0  0 0.0  0 1  0
25 0.0  10 0.0  33 0.0  0 1  0
1 0.0  20 0.0  0 0.0  0 1  0
17 0.3  90 0.0  0 0.0  0 1  0
65 0.0  88 0.0  54 0.0  1 1  0
12 0.0  4 1.0  0 0.0  1 0  1
3 0.0  2 1.0  70 0.0  1 0  1
40 0.0  1 1.0  36 0.0  1 0  1
2 0.0  7 0.8  5 0.0  1 0  1
12 0.0  140 0.0  0 0.0  0 0  0
6 0.0  75 0.0  3 0.0  0 0  0
9 0.1  30 0.0  2 1.0  0 0  0
3 0.0  12 0.0  4 0.0  0 0  0
5 0.0  18 0.0  0 0.0  0 0  0
11 0.0  100 0.0  77 0.0  1 1  0
60 0.0  72 0.0  5 0.0  0 0  1
95 0.0  3 0.0  0 0.0  0 0  1
42 0.1  35 0.0  4 1.0  0 0  1
21 0.0  2 0.0  20 0.0  0 0  1
20 0.0  21 0.0  7 0.0  0 0  1
34 0.0  6 1.0  12 0.0  0 0  1
18 0.0  40 0.0  0 0.0  0 0  1
36 0.0  150 0.0  9 0.0  0 0  1
60 0.0  130 0.0  0 0.0  0 0  1
70 0.0  4 0.0  3 1.0  0 0  1
28 0.0  2 1.0  6 0.9  0 0  1
50 0.0  160 0.0  2 1.0  0 0  1
25 0.8  90 0.0  60 0.0  0 0  0
40 0.9  3 0.0  35 0.0  0 0  0
10 0.0  85 0.0  2 1.0  0 0  0
6 0.0  30 0.0  28 0.0  0 0  1
2 0.0  44 0.0  26 0.0  0 0  1
13 0.0  60 0.0  27 0.0  0 0  1
12 0.0  25 0.0  40 0.0  0 0  1
13 0.0  20 0.0  6 0.0  0 0  0
3 1.0  2 1.0  60 0.0  0 0  0
5 0.9  4 1.0  30 0.0  0 0  0
1 1.0  1 1.0  45 0.0  0 0  0
8 0.7  12 0.0  90 0.0  0 0  0
2 1.0  70 0.0  60 0.0  0 0  0
4 0.0  2 1.0  70 0.0  0 0  1
7 0.0  3 1.0  30 0.0  0 0  1
1 0.0  0 0.0  26 0.0  0 0  1
5 0.0  12 0.0  55 0.0  0 0  1
5 0.0  3 0.0  12 0.0  0 0  0
2 0.0  0 0.0  10 0.0  0 0  0
4 0.0  9 0.0  15 0.0  0 0  0
9 0.0  30 0.0  16 0.0  0 0  0
"""


class _Blocks(HTMLParser):
    """Cuts a page into blocks: [text parts, characters in links, inside an article, boilerplate part, <article>].

    The last two are places in ``parts`` and ``stories`` of the innermost ones around the block, or -1.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, int, int, int, int]] = []  # tag, how deep in skipped and article parts, the innermost ones
        self.parts: list[list] = []  # what looks like boilerplate: [the part around it, never a layout, is a layout]
        self.stories: list[int] = []  # the part around each <article>
        self.links, self.fresh = 0, True
        self.tags: Counter[str] = Counter()  # how often each tag is open

    def _depth(self) -> tuple[int, int, int, int]:
        return self.open[-1][1:] if self.open else (0, 0, -1, -1)

    def free(self, part: int) -> None:
        """A part that holds the article is a layout, and so is all around it."""
        while part >= 0 and not self.parts[part][2]:
            self.parts[part][2] = True
            part = self.parts[part][0]

    def handle_starttag(self, tag, attrs):
        self.fresh |= tag not in INLINE
        if tag == "br":
            self.handle_data(" ")
        self.links += tag == "a"
        if tag in VOID or tag in INLINE and tag != "span":
            return
        skipped, article, part, story = self._depth()
        values = dict(attrs)
        names = TRAITS.sub("", f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}")
        page = tag in ("html", "body", "article", "main")
        skipped += tag in SKIPPED or "hidden" in values
        if not skipped and (tag == "main" or (values.get("role") or "").lower() == "main"):
            self.free(part)
        elif tag == "article":
            self.stories.append(part)
            story = len(self.stories) - 1
        edge = tag in EDGES or tag == "header" and not article
        if not page and (edge or BOILERPLATE.search(names)):
            firm = edge and tag != "form" or bool(FIRM.search(names)) or any(
                BOILERPLATE.fullmatch(n) and n.lower() not in AMBIGUOUS for n in names.split())
            self.parts.append([part, firm, False])
            part = len(self.parts) - 1
        self.tags[tag] += 1
        self.open.append((tag, skipped, article + (tag in ("article", "main") or not page and bool(ARTICLE.search(names))),
                          part, story))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.fresh |= tag not in INLINE
        if tag == "a":
            self.links = max(0, self.links - 1)
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.tags.subtract(part[0] for part in self.open[at:])
                del self.open[at:]
                break
            if self.open[at][0] in ("article", "body") and tag in ("p", "span", "li"):
                break

    def handle_data(self, data):
        skipped, article, part, story = self._depth()
        if skipped:
            return
        if self.fresh:
            self.blocks.append([[], 0, article > 0, part, story])
            self.fresh, self.links = False, min(self.links, 1)
        self.blocks[-1][0].append(data)
        if self.links:
            self.blocks[-1][1] += len(data.strip())


def _boilerplate(parser: _Blocks, sizes: list[int]) -> list[bool]:
    """Whether each part is boilerplate, itself or by what is around it; ``sizes`` are the blocks' characters outside links.

    Parts around the main element, around the longest articles or around most of the text are the page's layout.
    """
    parts, stories = parser.parts, [0] * len(parser.stories)
    for (*_, story), size in zip(parser.blocks, sizes):
        if story >= 0:
            stories[story] += size
    firm: list[bool] = []
    for around, own, layout in parts:
        firm.append(not layout and (own or around >= 0 and firm[around]))
    stories = [0 if part >= 0 and firm[part] else size for part, size in zip(parser.stories, stories)]
    for part, size in zip(parser.stories, stories):
        if size and 2 * size >= max(stories):
            parser.free(part)
    # The last element is the text outside all parts.
    own = [0] * (len(parts) + 1)
    for (_, _, _, part, _), size in zip(parser.blocks, sizes):
        own[part] += size * (part < 0 or not firm[part])
    inside = own[:]
    for part in range(len(parts) - 1, -1, -1):
        inside[parts[part][0]] += inside[part]
    free = own[-1] + sum(size for size, part in zip(own, parts) if part[2])
    out: list[bool] = []
    for part, (around, never, layout) in enumerate(parts):
        bad = around >= 0 and out[around]
        if not bad and not layout and not never and 2 * inside[part] > inside[-1] and inside[part] > 4 * free:
            layout, free = True, free + own[part]
        out.append(bad or not layout)
    return out


def page_blocks(html: str) -> list[tuple[str, float, bool, bool]]:
    """(text, link density, inside an article, inside boilerplate) of every block with text, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    texts = [SPACE.sub(" ", "".join(block[0])).strip() for block in parser.blocks]
    bad = _boilerplate(parser, [max(0, len(text) - block[1]) for text, block in zip(texts, parser.blocks)])
    return [(text, min(1.0, linked / len(text)), article, part >= 0 and bad[part])
            for text, (_, linked, article, part, _) in zip(texts, parser.blocks) if text]


def count_words(text: str) -> int:
    unspaced = 0 if text.isascii() else sum(len(run) for run in UNSPACED.findall(text))
    return text.count(" ") + 1 + unspaced // 2


def block_features(blocks: list[tuple[str, float, bool, bool]]) -> np.ndarray:
    """A row per block, in the order of the labelled table's columns."""
    own = np.array([[count_words(text), density] for text, density, _, _ in blocks], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    return np.hstack([own, np.vstack([none, own[:-1]])[:len(own)], np.vstack([own[1:], none])[:len(own)],
                      np.array([[a, b] for _, _, a, b in blocks], float).reshape(-1, 2)])


def grow_tree(x: np.ndarray, y: np.ndarray):
    """Decision tree by Gini impurity: a leaf is the share of main text, a node (feature, limit, below, above)."""
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] < limit
            cost = sum(s.sum() * y[s].mean() * (1 - y[s].mean()) for s in (low, ~low))
            if best is None or cost < best[0] - 1e-12:
                best = cost, feature, limit
    if best is None or best[0] >= len(y) * y.mean() * (1 - y.mean()) - 1e-12:
        return float(y.mean())
    low = x[:, best[1]] < best[2]
    return best[1], best[2], grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


def classify(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree > 0.5)
    feature, limit, below, above = tree
    return np.where(x[:, feature] < limit, classify(below, x), classify(above, x))


def _labelled_tree(table: str):
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def _extract(table: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _labelled_tree(table)
        for batch in batches:
            texts = []
            for html in batch.column(2):
                blocks = page_blocks(html.as_py() or "")
                good = classify(tree, block_features(blocks)) if blocks else []
                texts.append("\n\n".join(b[0] for b, keep in zip(blocks, good) if keep))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    return run


def extract_main_text(pages: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """The article of each page without menus, headers, footers, adverts, notices, forms, scripts and comments.

    ``pages`` has ``page_id``, ``url`` and ``html``; the result has ``page_id``, ``url``, ``text`` and ``n_chars``. Character
    references are decoded, white space inside a block is one space, blocks are joined by two line feeds. NULL and empty
    pages, and pages without an article, give an empty text. Repeated rows give repeated results; other columns are
    ignored. ``labelled`` is the table that the tree is grown from.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        _extract(labelled), "page_id long, url string, text string, n_chars long")
