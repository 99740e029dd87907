"""Main text of web pages by scoring the page's element tree.

Every block of text passes points for its length and commas to the elements
around it, fewer to farther ones and fewer the more of it is link text. An
``article`` or ``main`` element gets the points of all that is in it undiminished,
an article a quarter more. The element with the most points holds the text; it is
kept with those of its siblings that are not mostly links, beside an article only
with other articles. Navigation, headers, footers, sidebars, notices, adverts,
forms, reader comments and code never count. Where only a class or id tells them,
it is not believed of an element that holds the article or most of the text,
unless it names comments, notices or adverts.

A null or empty page, or one without such text, gives an empty text. Markup that is
not closed or wrongly nested is read as browsers do in the common cases. Of equal
scores the outer or earlier element wins. Repeated pages are extracted one by one.
The time grows in proportion to the page, however it is nested or broken.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from panelstat.llm.arrow import add_columns

TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|!--|[!?/])")
#: White space and slashes before an attribute, its name, and the equals sign before its value.
ATTRIBUTE = re.compile(r"[\s/]*([^\s/>][^\s/>=]*)?(\s*=\s*)?")
VALUE = re.compile(r"[^\s>]*")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is code or data, never markup.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "noembed", "annotation", "annotation-xml"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line of text, with those of formulas.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder",
    "munderover", "semantics",
}
#: Elements that are closed when another of their group begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements beside the article.
BESIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "form"}
#: Words in a class or id that mark an element beside the article.
BESIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget",
}
#: Classes and ids of comments, notices and adverts, which are never the article however long they are.
NEVER = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|respond|cookies?|consent|notices?|popup|newsletter|ads?|advert[a-z]*)(?![a-z])", re.I)
#: Where an element stands: in the text, beside it by its name, surely beside it by its name, beside it by its kind.
INSIDE, NAMED, APART, OUTSIDE = range(4)
WHOLE = {"html", "body", "article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Parts of a block's points that the elements around it get, from the nearest on.
SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12, 1 / 15)
#: What an article or main element makes of all points in it.
TAG_POINTS = {"article": 1.25, "main": 1.0}


class Page:
    """Elements (tag, parent, whether beside the article) and blocks (element, text, length of its link text)."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.beside, self.named = ["#page"], [-1], [False], [INSIDE]
        #: For each element the links around it, its place in the stack and the nearest element that is not in a line.
        self.links, self.depth, self.block = [0], [0], [0]
        self.blocks: list[tuple[int, str, int]] = []
        self._read(html)
        if any(self.named):
            self._drop_named()

    def _read(self, html: str) -> None:
        stack, parts, linked, at, size = [0], [], 0, 0, len(html)
        open_: dict[str, list[int]] = {}
        last = {quote: html.rfind(quote) for quote in "\"'"}

        def end_block() -> None:
            nonlocal parts, linked
            text = " ".join("".join(parts).split())
            if text:
                self.blocks.append((self.block[stack[-1]], text, linked))
            parts, linked = [], 0

        def add(text: str) -> None:
            nonlocal linked
            if text and not self.beside[stack[-1]]:
                text = unescape(text)
                parts.append(text)
                if self.links[stack[-1]]:
                    linked += len(text.strip())

        def close(depth: int) -> None:
            for k in stack[depth:]:
                open_[self.tags[k]].pop()
            del stack[depth:]

        while at < size:
            token = TAG.search(html, at)
            if not token:
                add(html[at:])
                break
            add(html[at : token.start()])
            closing, tag = token.groups()
            if not tag:
                comment = token[0] == "<!--"
                end = html.find("-->" if comment else ">", token.end())
                at = size if end < 0 else end + (3 if comment else 1)
                continue
            tag, attributes, at = tag.lower(), {}, token.end()
            while at < size and html[at] != ">":
                found = ATTRIBUTE.match(html, at)
                at, value = found.end(), ""
                if found[2] and at < size:
                    quote = html[at]
                    if quote in last and last[quote] > at:
                        end = html.find(quote, at + 1)
                        value, at = html[at + 1 : end], end + 1
                    else:
                        value = VALUE.match(html, at)[0]
                        at += len(value)
                if found[1]:
                    attributes.setdefault(found[1].lower(), value)
            slash, at = html[at - 1 : at] == "/", at + 1
            if tag == "br":
                parts.append(" ")
            elif closing:
                if tag in RAW:
                    continue
                if tag not in INLINE:
                    end_block()
                depth = open_[tag][-1] if open_.get(tag) else 0
                if depth > (self.depth[self.block[stack[-1]]] if tag in INLINE else 0):
                    close(depth)
            elif tag in RAW:
                if not (slash and tag == "svg"):
                    end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                    at = end.end() if end else size
            elif tag in VOID:
                if tag not in INLINE:
                    end_block()
            else:
                if tag not in INLINE:
                    end_block()
                    # A block ends the open paragraph, and an item the one before it.
                    block = self.block[stack[-1]]
                    if block and (self.tags[block] == "p" or self.tags[block] in CLOSED_BY.get(tag, ())):
                        close(self.depth[block])
                self._open(tag, attributes, stack, bool(open_.get("article")))
                open_.setdefault(tag, []).append(len(stack) - 1)
        end_block()

    def _open(self, tag: str, attributes: dict[str, str], stack: list[int], in_article: bool) -> None:
        above, number = stack[-1], len(self.tags)
        place = self._place(tag, attributes, in_article)
        self.tags.append(tag)
        self.parents.append(above)
        self.beside.append(self.beside[above] or place == OUTSIDE)
        self.named.append(place % OUTSIDE)
        self.links.append(self.links[above] + (tag == "a"))
        self.depth.append(len(stack))
        self.block.append(self.block[above] if tag in INLINE else number)
        stack.append(number)

    def _place(self, tag: str, attributes: dict[str, str], in_article: bool) -> int:
        if tag in BESIDE:
            return OUTSIDE
        if "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role", "").lower() in ROLES:
            return INSIDE if tag in ("html", "body") else OUTSIDE
        if tag in WHOLE and tag != "article":
            return INSIDE
        place = INSIDE
        for name in ("class", "id"):
            value = attributes.get(name)
            if value and not BESIDE_NAMES.isdisjoint(x.lower() for x in NAME_PART.findall(value)):
                place = max(place, APART if NEVER.search(value) else NAMED)
        if tag == "article":
            # An article within another is a reader's comment if it is named so.
            return APART if place == APART and in_article else INSIDE
        return OUTSIDE if place and tag in INLINE else place

    def _sums(self, values: list[float]) -> list[float]:
        """For each element the sum over all that is in it."""
        for k in range(len(values) - 1, 0, -1):
            values[self.parents[k]] += values[k]
        return values

    def _drop_named(self) -> None:
        """Drop the blocks of elements that their names put beside the article, but for those
        that hold the longest article, a main element or most of the text."""
        count = len(self.tags)
        apart, size = [False] * count, [0] * count
        for k in range(1, count):
            apart[k] = apart[self.parents[k]] or self.named[k] == APART
        for element, text, linked in self.blocks:
            size[element] += 0 if apart[element] else max(0, len(text) - linked)
        size = self._sums(size)
        article = max((k for k in range(count) if self.tags[k] == "article" and size[k]), key=size.__getitem__, default=0)
        around = set()
        for k in [article, *(k for k in range(count) if self.tags[k] == "main" and size[k])]:
            while k > 0 and k not in around:
                around.add(k)
                k = self.parents[k]
        within, dropped = [article == 0] * count, [False] * count
        for k in range(1, count):
            within[k] = k == article or within[self.parents[k]]
            most = self.named[k] == NAMED and within[k] and 2 * size[k] > size[article]
            dropped[k] = dropped[self.parents[k]] or self.named[k] != INSIDE and k not in around and not most
        self.blocks = [x for x in self.blocks if not dropped[x[0]]]

    def main_blocks(self) -> list[str]:
        """Texts of the blocks of the best container and of its kept siblings, in page order."""
        count = len(self.tags)
        scores, points, size, links = [0.0] * count, [0.0] * count, [0] * count, [0] * count
        for element, text, linked in self.blocks:
            gained = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, linked / len(text)))
            points[element] += gained
            size[element] += len(text)
            links[element] += linked
            above = element if self.tags[element] not in HEADINGS | {"p"} else self.parents[element]
            for share in SHARES:
                if above <= 0:
                    break
                scores[above] += gained * share
                above = self.parents[above]
        points, size, links = self._sums(points), self._sums(size), self._sums(links)
        for k, tag in enumerate(self.tags):
            if tag in TAG_POINTS:
                scores[k] = points[k] * TAG_POINTS[tag]
        best = max(range(count), key=lambda k: (scores[k], -k))
        if not scores[best]:
            return [text for _, text, _ in self.blocks]
        kept = [False] * count
        for k, parent in enumerate(self.parents):
            beside = parent == self.parents[best] and (self.tags[best] not in WHOLE or self.tags[k] == self.tags[best] == "article")
            kept[k] = k == best or parent >= 0 and kept[parent] or beside and (self.tags[k] in HEADINGS or 2 * links[k] <= size[k])
        return [text for element, text, _ in self.blocks if kept[element]]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, white space made single, with an empty line between them."""
    return "\n\n".join(Page(html).main_blocks()) if html else ""


def extract_pages(pages: DataFrame, keep: list[str] | None = None, html: str = "html", into: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every page and its main text in ``into``."""
    extract = lambda column: [pa.array([main_text(x) for x in column.to_pylist()], pa.string())]
    return add_columns(pages, extract, f"{into} string", [html], keep)
