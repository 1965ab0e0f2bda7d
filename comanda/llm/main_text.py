"""Main text of web pages by scoring the containers of their markup.

Every paragraph passes points for its length and commas to the elements around
it. The container with the most points, less its share of link text, holds the
article. Parts that are never article text (menus, forms, scripts and the
like) are told by their element or by the names they carry.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.words import slices

#: Elements that stand in a line of text and don't start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output progress q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never article text.
DROPPED = frozenset(
    "nav header footer aside form script style noscript template iframe object svg canvas math audio video map menu dialog button select "
    "textarea datalist head title".split())
#: Elements that hold plain characters up to their own end tag.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in "script style textarea title iframe noembed noframes xmp".split()}
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dd dt figcaption caption summary address".split())
#: An element that starts while one of these is open ends it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}}
#: End tags and implied ends don't reach past these.
WALLS = {"li": {"ul", "ol", "table"}, "dt": {"dl", "table"}, "dd": {"dl", "table"}}
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th caption".split())
#: Names of classes, ids and roles of parts beside the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|adv|nav|menu|share|social|related|promo|banner|alert|notice|hidden|tags|pager|login|search|popup|modal|rail|toc)s?(?=$|[\s_-])"
    r"|advert|sponsor|sidebar|side-bar|comment|disqus|respond|replies|cookie|consent|gdpr|newsletter|subscri|breadcrumb|navigation|navbar"
    r"|footer|masthead|pagination|recommend|complementary|contentinfo|site-header|page-header|skip-link|outbrain|taboola", re.I)

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNSEEN = re.compile(r"""(?:^|[\s"'])(?:hidden(?=[\s=/>])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

#: So many elements around a paragraph get a part of its points.
LEVELS = 4
#: Least share of the best container's points with which one beside it is kept.
BESIDE_SHARE = 0.2


class Page:
    """The elements of a page, in order, and its blocks of text."""

    def __init__(self, html: str):
        self.tags, self.parents, self.named = ["html"], [0], [False]
        #: Element, text and number of characters in links.
        self.blocks: list[tuple[int, str, int]] = []
        self._pieces: list[str] = []
        self._linked = 0
        # Open elements: name, element that gets their text, whether it's dropped, whether it's a link.
        self._open: list[tuple[str, int, bool, bool]] = [("html", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._read(html)
        self._flush()
        #: Last element inside each one.
        self.last = list(range(len(self.tags)))
        for k in range(len(self.tags) - 1, 0, -1):
            self.last[self.parents[k]] = max(self.last[self.parents[k]], self.last[k])

    def _flush(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append((self._open[-1][1], text, self._linked))
            self._pieces, self._linked = [], 0

    def _text(self, text: str) -> None:
        _, _, dropped, link = self._open[-1]
        if not dropped and text:
            text = unescape(text) if "&" in text else text
            self._pieces.append(text)
            if link:
                self._linked += len(text)

    def _close(self, names: set[str] | frozenset[str], walls: set[str] | frozenset[str]) -> None:
        """End the innermost open element of one of ``names``, if no wall stands before it."""
        if not any(self._n_open[name] for name in names):
            return  # spares deep pages a search through all open elements
        for k in range(len(self._open) - 1, 0, -1):
            name = self._open[k][0]
            if name in names:
                if name in INLINE and any(e[0] not in INLINE for e in self._open[k + 1 :]):
                    del self._open[k]  # blocks inside it go on
                    self._n_open[name] -= 1
                else:
                    if name not in INLINE:
                        self._flush()
                    self._n_open.subtract(e[0] for e in self._open[k:])
                    del self._open[k:]
                return
            if name in walls:
                return

    def _start(self, name: str, rest: str) -> None:
        if self._open[-1][0] == "head" and name not in IN_HEAD:
            self._flush()
            self._n_open[self._open.pop()[0]] -= 1
        if name in ("br", "wbr", "img"):
            if name == "br":
                self._text(" ")
            return
        _, element, dropped, link = self._open[-1]
        if name not in INLINE:
            self._flush()
            if name in ENDS:
                self._close(ENDS[name], WALLS.get(name, {"table"}))
            elif name not in TABLE_PARTS or name == "table":
                self._close({"p"}, TABLE_PARTS)
            _, element, dropped, link = self._open[-1]
        if name in VOID or name in ("html", "body"):
            return
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)) if "=" in rest else ""
        beside = bool(names and BESIDE.search(names))
        if len(rest) > 1 and _UNSEEN.search(rest) or name in DROPPED:
            dropped = True
        self._n_open[name] += 1
        if name in INLINE:
            self._open.append((name, element, dropped or beside, link or name == "a"))
            return
        if not dropped:
            self.parents.append(element)
            self.tags.append(name)
            self.named.append(beside)
            element = len(self.tags) - 1
        self._open.append((name, element, dropped, link))

    def _read(self, html: str) -> None:
        at = 0
        while (token := _TOKEN.search(html, at)) is not None:
            self._text(html[at : token.start()])
            at = token.end()
            name = (token[2] or "").lower()
            if not name:
                continue
            if not token[1]:
                self._start(name, token[3])
                if name in RAW:
                    end = RAW[name].search(html, at)
                    at = end.start() if end else len(html)
            elif name == "br":
                self._text(" ")
            else:
                if name == "p":
                    self._flush()
                self._close({name}, frozenset() if name in TABLE_PARTS else TABLE_PARTS)
        self._text(html[at:])

    def beside(self) -> list[bool]:
        """Whether each element is, or lies in, a part named as one beside the article."""
        articles = [k for k, t in enumerate(self.tags) if t in ("article", "main")]
        out, next_article = [False] * len(self.tags), 0
        for k in range(1, len(self.tags)):
            while next_article < len(articles) and articles[next_article] <= k:
                next_article += 1
            # Whatever holds an article is no part beside it, whatever its name says.
            holds = next_article < len(articles) and articles[next_article] <= self.last[k]
            out[k] = out[self.parents[k]] or self.named[k] and not holds and self.tags[k] != "main"
        return out


def main_text(html: str) -> str:
    """Text of a page's article, a line for each block; empty if there is none."""
    page = Page(html)
    tags, parents, last = page.tags, page.parents, page.last
    beside = page.beside()
    blocks = [b for b in page.blocks if not beside[b[0]]]
    points, chars, linked = ([0.0] * len(tags) for _ in range(3))
    leaf = [True] * len(tags)
    for k in range(1, len(tags)):
        leaf[parents[k]] = False
    for element, text, links in blocks:
        chars[element] += len(text)
        linked[element] += links
        gain = (1 + text.count(",") + len(text) / 100) * max(0.0, 1 - links / len(text))
        at = parents[element] if tags[element] in PARAGRAPHS or leaf[element] and tags[element] == "div" else element
        for level in range(1, LEVELS + 1):
            points[at] += gain / level
            if not at:
                break
            at = parents[at]
    for k in range(len(tags) - 1, 0, -1):
        chars[parents[k]] += chars[k]
        linked[parents[k]] += linked[k]
    score = [p * max(0.0, 1 - l / c) if c else 0.0 for p, c, l in zip(points, chars, linked)]
    best = max(range(len(tags)), key=score.__getitem__)
    if not score[best]:
        return ""
    above = best
    while above and tags[above] != "article":
        above = parents[above]
    best = above or best
    kept = [best]
    if best:
        for k in range(1, len(tags)):
            if k != best and parents[k] == parents[best] and score[k] >= BESIDE_SHARE * score[best] and tags[k] == tags[best]:
                kept.append(k)
            # A title or opening line that stands right beside the text.
            elif parents[k] == parents[best] and tags[best] != "article" and tags[k] in PARAGRAPHS and linked[k] * 4 < chars[k]:
                kept.append(k)
    inside = [False] * len(tags)
    for k in kept:
        inside[k] = True
    for k in range(1, len(tags)):
        inside[k] = inside[k] or inside[parents[k]]
    own = parents[best] if len(kept) > 1 else -1
    return "\n".join(text for element, text, links in blocks if inside[element] or element == own and links * 4 < len(text))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page, taken from its whole markup.

    Returns a row for each row of ``pages``: ``id_col``, ``url_col``, ``text``
    (blocks in page order, a line each; empty if there is none) and ``n_chars``
    (its code points). Character references are decoded and white space within a
    block is one space. Null markup gives an empty text. Broken markup is read as
    far as it goes, and pages of any length are read whole. Repeated rows are
    treated alike, null ids and urls are passed on, and other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in slices(batch, "html"):
                texts = [main_text(h) if h else "" for h in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = dict(rows.dtypes)
    found = rows.mapInArrow(extract, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars long")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")
