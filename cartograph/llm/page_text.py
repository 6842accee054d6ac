"""Extract the main text of web pages from flat text blocks.

A page becomes a flat list of text blocks. A decision tree tells main text from
menus, notices, adverts and the like by the number of words and the link
density of a block and its neighbours, and by the kinds of elements around it.
The tree is trained on a small table of labelled blocks each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartograph.sources.tables import read_table

# Elements that begin a new block; others, such as <b>, <a> and <br>, stand within one.
BLOCK_TAGS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = set("head title script style template noscript iframe object svg math canvas audio video select textarea button".split())
HEAD_TAGS = set("base link meta noscript script style template title".split())
OPTIONAL_END_TAGS = set("p li dt dd tr td th".split())
RAW_TAGS = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "title", "textarea", "iframe")}
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
SIDE_TAGS = set("nav footer header aside form menu dialog".split())
SIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar".split())
# Words in class and id names that mark something beside the main text.
SIDE_NAMES = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|gdpr|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])")
MAIN_NAMES = re.compile(r"(?:^|[^a-z])(?:article|content|entry|main|post|story)(?![a-z])")

# Least share of the text outside side matter that articles hold if they are the page's main text, and least share of a
# page's text that stands outside side matter.
ARTICLE_SHARE, PLAIN_SHARE = 0.2, 0.2
# How surely something stands beside the main text: by its element or role, by a name around it, or by a name around its article.
SURE, NAMED, ARTICLE_IN_NAMED = 3, 2, 1

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "beside_main", "in_article", "page_has_article")
# Labelled blocks: the features in the order above, then 1 for main text.
LABELLED_BLOCKS = """
5 1.0 0 0.0 6 1.0 1 0 1 0
6 1.0 5 1.0 12 0.0 1 0 1 0
12 0.0 6 1.0 9 0.0 1 0 1 0
30 0.0 9 0.0 4 0.5 1 0 1 0
18 0.1 40 0.0 0 0.0 1 0 1 0
8 0.0 60 0.0 25 0.0 1 1 1 0
45 0.0 30 0.0 20 0.0 1 1 1 0
3 0.0 70 0.0 0 0.0 1 1 1 0
10 0.0 12 0.0 80 0.0 0 1 1 1
80 0.0 10 0.0 1 0.0 0 1 1 1
1 0.0 80 0.0 35 0.1 0 1 1 1
35 0.1 1 0.0 4 0.0 0 1 1 1
4 0.0 35 0.1 12 0.0 0 1 1 1
6 1.0 30 0.0 50 0.0 0 1 1 1
25 0.0 6 1.0 9 1.0 0 1 1 1
14 0.0 4 1.0 30 0.0 0 0 1 0
40 0.0 3 1.0 10 0.0 0 0 1 0
2 0.0 0 0.0 5 1.0 0 0 1 0
7 1.0 2 0.0 9 0.0 0 0 1 0
4 1.0 0 0.0 4 1.0 0 0 0 0
4 1.0 4 1.0 60 0.0 0 0 0 0
7 0.8 50 0.0 3 1.0 0 0 0 0
12 0.6 20 0.7 2 1.0 0 0 0 0
3 0.0 2 1.0 3 1.0 0 0 0 0
5 0.0 3 1.0 2 0.9 0 0 0 0
6 0.0 5 1.0 55 0.0 0 0 0 1
55 0.0 6 0.0 70 0.1 0 0 0 1
70 0.1 55 0.0 8 0.0 0 0 0 1
8 0.0 70 0.1 40 0.0 0 0 0 1
40 0.0 8 0.0 3 1.0 0 0 0 1
22 0.0 40 0.2 5 0.9 0 0 0 1
28 0.2 5 1.0 33 0.0 0 0 0 1
2 0.0 40 0.0 35 0.0 0 0 0 1
33 0.0 2 0.0 3 0.0 0 0 0 1
3 0.0 33 0.0 60 0.0 0 0 0 1
60 0.0 3 0.0 90 0.1 0 0 0 1
90 0.1 60 0.0 2 0.0 0 0 0 1
50 0.0 0 0.0 45 0.0 0 0 0 1
12 0.0 30 0.0 8 0.0 0 0 1 0
45 0.0 80 0.0 12 0.0 0 0 1 0
9 0.0 25 0.0 60 0.0 0 0 1 0
60 0.1 9 0.0 4 1.0 0 0 1 0
20 0.0 12 0.0 30 0.0 0 0 1 0
1 0.0 2 0.0 3 0.0 0 1 1 1
2 0.0 3 0.0 1 0.0 0 1 1 1
60 0.0 2 0.0 50 0.0 0 1 1 1
5 1.0 50 0.0 0 0.0 0 1 1 1
9 0.0 4 1.0 5 1.0 1 0 0 0
30 0.0 20 0.0 30 0.0 1 0 0 0
15 0.3 60 0.0 0 0.0 1 0 0 0
3 0.0 6 1.0 60 0.0 0 0 0 1
4 0.0 50 0.0 45 0.0 0 0 0 1
5 1.0 60 0.0 3 1.0 0 0 0 0
6 1.0 3 1.0 60 0.0 0 0 0 0
3 1.0 0 0.0 55 0.0 0 0 0 0
12 0.9 40 0.0 45 0.0 0 0 0 0
5 1.0 60 0.0 0 0.0 0 0 0 0
25 0.9 50 0.0 40 0.0 0 0 0 0
3 1.0 8 0.0 2 1.0 0 0 0 0
2 0.0 30 0.0 3 1.0 0 0 0 1
7 0.0 50 0.0 2 1.0 0 0 0 1
4 0.0 40 0.0 6 0.0 0 0 0 1
5 0.0 12 1.0 8 0.0 0 0 0 0
6 0.0 2 1.0 55 0.0 0 0 0 1
8 0.0 1 1.0 60 0.0 0 0 0 1
3 0.0 2 1.0 50 0.0 0 0 0 1
9 0.0 2 1.0 3 1.0 0 0 0 0
6 0.0 8 0.3 4 1.0 0 0 0 0
5 0.0 9 0.0 6 1.0 0 0 0 0
8 0.0 7 0.0 5 0.0 0 0 0 0
9 0.0 60 0.0 3 1.0 0 0 0 1
12 0.0 35 0.0 2 1.0 0 0 0 1
6 0.0 45 0.0 0 0.0 0 0 0 1
2 0.0 3 0.0 2 0.0 0 0 0 0
3 0.0 2 0.0 4 0.0 0 0 0 0
4 0.0 0 0.0 3 0.0 0 0 0 0
3 0.0 4 0.0 5 1.0 0 0 0 0
8 0.0 4 1.0 3 1.0 0 0 0 0
40 0.0 5 1.0 60 0.0 1 0 0 0
60 0.0 40 0.0 70 0.0 1 0 0 0
70 0.0 60 0.0 35 0.0 1 0 1 0
12 0.0 70 0.0 50 0.0 1 1 1 0
25 0.0 10 0.0 45 0.0 1 1 1 0
40 0.0 50 0.0 60 0.0 0 0 1 0
10 0.0 40 0.0 35 0.0 0 0 1 0
"""


class Blocks:
    """Flat text blocks of a page, in page order: [text, words, words in links, beside main text, in an article]."""

    def __init__(self, html: str):
        self.blocks: list[list] = []
        self.open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]  # tag; hidden, beside and article, each also for what is inside
        self.text, self.linked, self.links = [], 0, 0
        self.depth = Counter()  # open elements by tag
        # Nothing after the last > is a tag; looking for its end from every < would take forever.
        at, last = 0, html.rfind(">") + 1
        while tag := TAG.search(html, at, last):
            self._add(html[at : tag.start()])
            unclosed = tag[0].startswith("<!--") and not tag[0].endswith("-->")
            at = len(html) if unclosed else tag.end()
            closing, name, attributes = tag[1] or tag[4], (tag[2] or tag[5] or "").lower(), tag[3] or tag[6] or ""
            if closing:
                self._close(name)
            elif name:
                self._open(name, attributes)
                if name in RAW_TAGS:  # what looks like tags in a script or title isn't
                    end = RAW_TAGS[name].search(html, at)
                    at = end.start() if end else len(html)
        self._add(html[at:])
        self._end_block()

    def _open(self, tag: str, attributes: str) -> None:
        if tag == "body" or (self.open[-1][0] == "head" and tag not in HEAD_TAGS):  # </head> can be left out
            self._close("head")
        if tag in BLOCK_TAGS:
            self._end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        if tag in OPTIONAL_END_TAGS and self.open[-1][0] == tag:
            self.depth[self.open.pop()[0]] -= 1
        _, hidden, beside, article = self.open[-1]
        main = tag in ("article", "main")
        side = tag in SIDE_TAGS and not (tag == "header" and article)  # an article's own header holds its title
        sure = side and tag != "form"  # some pages stand in a form as a whole
        if attributes.strip():
            given = {k.lower(): (a or b or c).lower() for k, a, b, c in ATTRIBUTE.findall(attributes)}
            names = f"{given.get('class', '')} {given.get('id', '')}"
            main = main or given.get("role") in ("main", "article") or given.get("itemprop") == "articlebody"
            named = tag in ("div", "section", "td") and bool(MAIN_NAMES.search(names))
            sure = sure or given.get("role") in SIDE_ROLES
            side = side or sure or (tag not in ("html", "body", "main") and bool(SIDE_NAMES.search(names)))
            hidden = hidden or "hidden" in given or "display:none" in given.get("style", "").replace(" ", "")
            main = main or (named and not side)
        self.links += tag == "a"
        if tag == "main":
            beside = 0
        elif tag == "article" and beside == NAMED and not article:
            beside = ARTICLE_IN_NAMED
        if side:
            beside = max(beside, SURE if sure or article else NAMED)
        self.depth[tag] += 1
        self.open.append((tag, hidden or tag in HIDDEN_TAGS, beside, article or main))

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self.depth[tag]:
            while closed := self.open.pop()[0]:
                self.depth[closed] -= 1
                self.links -= closed == "a"
                if closed == tag:
                    break

    def _add(self, text: str) -> None:
        if self.open[-1][0] == "head" and text.strip():
            self._close("head")
        if text and not self.open[-1][1]:
            self.text.append(unescape(text))
            if self.links:
                self.linked += len(text.split())

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.blocks.append([" ".join(words), len(words), min(self.linked, len(words)), *self.open[-1][2:]])
        self.text, self.linked = [], 0


def block_features(blocks: list[list]) -> np.ndarray:
    """One row of FEATURES per block, of one block at least."""
    own = np.array([(b[1], b[2] / b[1]) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    kinds = _kinds(blocks).astype(float)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), kinds])


def _kinds(blocks: list[list]) -> np.ndarray:
    """Per block: beside_main, in_article, page_has_article.

    Names such as "has-sidebar" can stand around a whole page, and those such
    as "story-teaser" around a few words. Marks that leave hardly any text, or
    articles with hardly any, don't count; words and links then decide.
    """
    words, beside, article = (np.array(c) for c in zip(*((b[1] - b[2], b[3], b[4]) for b in blocks), strict=True))
    for least in (ARTICLE_IN_NAMED, NAMED, SURE):
        side = beside >= least
        plain, in_article = words[~side].sum(), words[~side & article].sum()
        has_article = in_article > ARTICLE_SHARE * plain
        if has_article or plain > PLAIN_SHARE * words.sum():
            break
    return np.column_stack([side, article & has_article, np.full(len(blocks), has_article)])


class DecisionTree:
    """A binary classification tree that splits where Gini impurity falls most."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.label, self.column = labels.mean() >= 0.5, None
        best = labels.var() * len(labels)  # half the Gini impurity, times rows
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                low = rows[:, column] < cut
                impurity = sum(labels[side].var() * side.sum() for side in (low, ~low))
                if impurity < best - 1e-9:
                    best, self.column, self.cut = impurity, column, cut
        if self.column is not None:
            low = rows[:, self.column] < self.cut
            self.low, self.high = DecisionTree(rows[low], labels[low]), DecisionTree(rows[~low], labels[~low])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.column is None:
            return np.full(len(rows), self.label)
        low = rows[:, self.column] < self.cut
        found = np.zeros(len(rows), bool)
        found[low], found[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return found


def train(labelled: str = LABELLED_BLOCKS) -> DecisionTree:
    """Fit the tree on a table of labelled blocks: numbers as in FEATURES, then the label."""
    table = np.array([line.split() for line in labelled.strip().splitlines()], float)
    return DecisionTree(table[:, :-1], table[:, -1])


def main_text(html: str | None, tree: DecisionTree) -> str:
    """The blocks of main text, one to a line; empty if a page has none."""
    blocks = Blocks(html or "").blocks
    if not blocks:
        return ""
    chosen = tree.predict(block_features(blocks))
    return "\n".join(b[0] for b, main in zip(blocks, chosen, strict=True) if main)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of (page_id, url, html).

    White space within a block becomes one blank. A null or empty html gives
    an empty text; repeated rows each keep theirs. Other columns are left out.
    """
    tree = train()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column("html")]
            columns = [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages"))
