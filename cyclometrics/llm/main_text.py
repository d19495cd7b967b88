"""The main text of web pages by composite text density.

Every block element of a page gets a density: its characters per tag, scaled
down the more of its characters and tags belong to links. The element whose
children have the largest sum of densities holds the article. The smallest
density on the way from there up to the body is the threshold for taking in
other parts of the page, such as further sections of the same article.

If the page marks exactly one article as such, only its elements are compared.
Elements that name themselves as something else (menus, adverts, forms, reader
comments and so on, by tag, role, class or id) are left out beforehand.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.llm.common import packed, row_and, unpacked
from cyclometrics.sources.tables import read_table

MARKUP = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))""",
    re.S,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

#: Elements whose content is not markup, and is skipped.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noframes", "svg", "math", "object", "select"}
#: Elements that never hold the article.
OTHER = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head", "fieldset", "audio", "video", "canvas"}
#: Elements that a class or id cannot rule out.
TRUSTED = {"html", "body", "main", "article", "h1"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta "
    "meter output picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split()
)
VOID = {"hr", "col", "embed", "param", "area", "base"}
#: A start tag closes an open element of these, up to the nearest of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"datalist"}),
}
#: What an element can be for besides the article, as its class, id or role says.
PURPOSES = set(
    "ad ads advert adverts advertisement advertising alert sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "disclaimer comment comments disqus reply replies responses sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead "
    "share sharing social related recommended newsletter subscribe subscription signup login popup modal overlay toolbar pagination "
    "pager search widget contentinfo complementary dialog form".split()
)
#: Words after a purpose that do not change it: "comment-list" holds comments, but a "form-factor" is no form.
HOLDERS = set(
    "area articles bar block body box button buttons col column container content group icons inner item items left links list outer panel "
    "placeholder posts right section slot stories thread top bottom unit wrap wrapper".split()
)


def _purpose(name: str) -> str:
    """What a name like "top-ad-slot-2" is about: its last word that is neither a holder nor has a digit."""
    words = [w for w in re.split(r"[-_]+", name) if w and not re.search(r"\d", w)]
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    return words[-1] if words else ""


def _ruled_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OTHER or tag == "header" and not in_article:
        return True
    if tag in TRUSTED or "=" not in attributes and "hidden" not in attributes:
        return False
    for name, *values in NAMES.findall(attributes):
        value = "".join(values).lower()
        if name.lower() == "hidden" or name.lower() == "aria-hidden" and value == "true":
            return True
        if name.lower() != "aria-hidden":
            stated = {_purpose(word) for word in value.split() if not word.startswith(("no-", "has-", "with-"))} & PURPOSES
            # A warning inside an article belongs to it.
            if stated - ({"alert"} if in_article else set()):
                return True
    return False


class Page:
    """Block elements in page order, with their parents, ends, texts and counts."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends, self.out = ["html"], [-1], [0], [False]
        self.in_article = [False]
        self.pieces: list[tuple[int, str, bool]] = []
        open_, at, link = [0], 0, False
        while at < len(source):
            found = MARKUP.search(source, at)
            text = source[at : found.start() if found else len(source)]
            if text and not self.out[open_[-1]]:
                self.pieces.append((open_[-1], html.unescape(text), link))
            if not found:
                break
            at = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                continue
            if tag == "a":
                link = not found["end"]
            elif tag == "br":
                self.pieces.append((open_[-1], " ", False))
            elif tag in RAW:
                if not found["end"] and not found[0].endswith("/>"):
                    close = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)[^>]*>?", re.I).search(source, at)
                    at = close.end() if close else len(source)
            elif tag in INLINE or tag in VOID:
                if tag in VOID:
                    self.pieces.append((open_[-1], " ", False))
            elif found["end"]:
                if tag not in ("html", "body"):
                    self._close(open_, {tag}, set())
                link = False
            else:
                if tag == "body" and "body" in self.tags or tag == "html":
                    continue
                self._close(open_, {"p"}, {"article", "section", "div", "td", "th", "li", "blockquote"})
                if tag in CLOSES:
                    self._close(open_, *CLOSES[tag])
                if tag == "body":
                    self._close(open_, {"head"}, set())
                above = open_[-1]
                self.out.append(self.out[above] or _ruled_out(tag, found["attributes"], self.in_article[above]))
                self.in_article.append(self.in_article[above] or tag in ("article", "main"))
                self.tags.append(tag)
                self.parents.append(above)
                self.ends.append(0)
                open_.append(len(self.tags) - 1)
                link = False
        for i in open_:
            self.ends[i] = len(self.tags)

    def _close(self, open_: list[int], tags: set[str], stop: set[str]) -> None:
        """Close the nearest open element of ``tags`` and all inside it, if none of ``stop`` lies between."""
        for depth in range(len(open_) - 1, -1, -1):
            if self.tags[open_[depth]] in tags:
                for i in open_[depth:]:
                    self.ends[i] = len(self.tags)
                del open_[depth:]
                return
            if self.tags[open_[depth]] in stop:
                return

    def _articles(self) -> list[int]:
        """The article elements that lie in no other."""
        found, i = [], 0
        while i < len(self.tags):
            if self.tags[i] == "article":
                found.append(i)
                i = self.ends[i]
            else:
                i += 1
        return found

    def text(self, chosen: list[int]) -> str:
        inside = [False] * len(self.tags)
        for i in chosen:
            inside[i : self.ends[i]] = [True] * (self.ends[i] - i)
        parts, last = [], -1
        for node, text, _ in self.pieces:
            if inside[node]:
                parts += [text] if node == last else [" ", text]
            last = node
        return " ".join("".join(parts).split())

    def article(self) -> list[int]:
        """The element with the largest sum of child densities, and other parts as dense as the way from it to the body."""
        n = len(self.tags)
        chars, links, tags, link_tags, own = ([0] * n for _ in range(5))
        for node, text, link in self.pieces:
            size = len(text) - text.count(" ") if text.isspace() else len(text)
            chars[node] += size
            own[node] += size
            if link:
                links[node] += size
                tags[node] += 1
                link_tags[node] += 1
        for i in range(n - 1, 0, -1):
            above = self.parents[i]
            chars[above] += chars[i]
            links[above] += links[i]
            tags[above] += tags[i] + (not self.out[i])
            link_tags[above] += link_tags[i]
        if not chars[0]:
            return []
        in_links = links[0] / chars[0]

        def density(c: int, lc: int, t: int, lt: int) -> float:
            if not c:
                return 0.0
            base = log(c / max(c - lc, 1) * lc + in_links * c + e)
            return c / max(t, 1) * log(c / max(lc, 1) * max(t, 1) / max(lt, 1)) / max(log(base), 1.0)

        dense = [density(*x) for x in zip(chars, links, tags, link_tags)]
        sums = [density(x, min(x, y), 1, 1) if x else 0.0 for x, y in zip(own, links)]
        for i in range(n - 1, 0, -1):
            sums[self.parents[i]] += dense[i]
        # A page's only article is the place to look, however long the discussion below it.
        articles = [i for i in self._articles() if chars[i]]
        first, end = (articles[0], self.ends[articles[0]]) if len(articles) == 1 else (0, n)
        best = max(range(first, end), key=lambda i: (sums[i], -i))
        path, at = [dense[best]], best
        while self.parents[at] >= 0 and self.tags[self.parents[at]] not in ("body", "html"):
            at = self.parents[at]
            path.append(dense[at])
        threshold, above, chosen, i = min(path), set(), [], first
        at = best
        while at >= 0:
            above.add(at)
            at = self.parents[at]
        while i < end:
            if i == best or i not in above and dense[i] >= threshold:
                chosen.append(i)
                i = self.ends[i]
            else:
                i += 1
        return chosen


def main_text(source: str | None) -> str:
    """The article of a page as plain text, blocks joined by one space; empty if there is none."""
    page = Page(source or "")
    return page.text(page.article())


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("row"), texts], names=["row", "text"])


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``pages`` (all by default), then ``text`` and ``n_chars``, its length in code points.

    A null or empty page, and a page without text outside its menus, adverts
    and the like, has an empty text. An input column named ``text`` or
    ``n_chars`` is replaced.
    """
    own = packed(pages, keep, html=html_col)
    done = own.mapInArrow(_extract, row_and(own, "text string"))
    return unpacked(done.withColumn("n_chars", F.char_length("text").cast("long")), ["text", "n_chars"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, folder, "pages"), keep=["page_id", "url"])
