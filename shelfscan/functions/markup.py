"""Reading product cards and the Next link out of one rendered listing page.

This is the only step that runs Python: Spark has no HTML parser, and the pages are
not well-formed XML. ``read_listing_page`` is a small per-row helper: one regular
expression walks the tags, a stack tracks open elements, and only the text inside a
card's name and price elements is kept. ``parse_listing_page`` wraps it as a plain UDF:
pages cross to Python some hundred at a time and only their cards come back. Arrow would
send up to ten thousand pages at once, and a worker would hold them all with their cards.

What counts as a card, a name and a price follows the site's markup:

* a card is an element, outside scripts, whose class attribute holds all of the
  tokens ``col-md-4 col-xs-12 producto ng-scope`` in any order;
* its name is the visible text of its first descendant holding the classes
  ``nombre-producto ng-binding``, its price that of the first holding
  ``precio ng-binding`` (NULL when there is none);
* the Next link is the first ``<a>`` whose ``aria-label`` is exactly ``Next``; its
  class attribute is returned ('' when it has none, NULL when there is no link).

Visible text imitates a browser's rendering of text: tags are removed, entities
decoded, no-break spaces read as spaces, runs of white space collapse to one space,
``<br>`` and block elements break lines, lines are trimmed, empty lines dropped.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfscan.schemas import PARSED_PAGE
from shelfscan.settings import ship_package

# Class tokens that mark a product card, its name and its price on the site.
CARD_CLASSES = frozenset({"col-md-4", "col-xs-12", "producto", "ng-scope"})
NAME_CLASSES = frozenset({"nombre-producto", "ng-binding"})
PRICE_CLASSES = frozenset({"precio", "ng-binding"})
NEXT_LABEL = "Next"

# Elements without an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})
# Elements whose boundaries break a line of visible text.
BLOCK_ELEMENTS = frozenset({
    "address", "article", "aside", "blockquote", "dd", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
})
# Elements whose content is never visible.
HIDDEN_ELEMENTS = frozenset({"script", "style", "template", "noscript", "head", "title"})

_LINE_BREAK = "\n"
_SPACES = re.compile(r"\s+")


def visible_text(fragments: list[str]) -> str:
    """Join captured text pieces (with line-break markers) the way a browser shows them.

    A newline marks a line break; white space of the markup's own text is a space by then.
    """
    text = "".join(fragments)
    lines = (_SPACES.sub(" ", line).strip() for line in text.split(_LINE_BREAK))
    return _LINE_BREAK.join(line for line in lines if line)


class _Capture:
    """Text being collected for one name or price element."""

    __slots__ = ("depth", "fragments", "card", "field")

    def __init__(self, depth: int, card: dict, field: str):
        self.depth, self.card, self.field, self.fragments = depth, card, field, []


# One markup token: a comment, a declaration or processing instruction, or a start or
# end tag with its attribute text (quoted values may hold '>').
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>?|<\?[^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
# The attributes that matter, as a quick test before all of a tag's are read.
_READ_ATTRIBUTES = re.compile("class|aria-label", re.I)
# Elements whose content is raw text, not markup.
_RAW_TEXT = frozenset({"script", "style"})


def _attributes(text: str) -> dict:
    found = {}
    for name, value in _ATTRIBUTE.findall(text):
        name = name.lower()
        if name in found:
            continue
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        found[name] = html.unescape(value) if "&" in value else value
    return found


class _ListingPageReader:
    def __init__(self):
        self.stack: list[str] = []          # open element names
        self.cards: list[dict] = []
        self.open_cards: list[tuple[int, dict]] = []   # (depth, card)
        self.captures: list[_Capture] = []
        self.hidden_depth: int | None = None
        self.next_class: str | None = None
        self.next_found = False

    def read(self, markup: str) -> None:
        position, size = 0, len(markup)
        while position < size:
            match = _TOKEN.search(markup, position)
            if match is None:
                self._data(markup[position:])
                break
            if match.start() > position:
                self._data(markup[position:match.start()])
            position = match.end()
            tag = match.group(2)
            if tag is None:
                continue  # comment or declaration
            tag = tag.lower()
            if match.group(1):
                self._end(tag)
                continue
            attribute_text = match.group(3)
            self._start(tag, attribute_text)
            if attribute_text.rstrip().endswith("/") and tag not in VOID_ELEMENTS:
                self._end(tag)
            elif tag in _RAW_TEXT:
                closing = re.compile(rf"</{tag}\s*>", re.I).search(markup, position)
                position = closing.start() if closing else size

    # -- structure ---------------------------------------------------------
    def _break_line(self) -> None:
        for capture in self.captures:
            capture.fragments.append(_LINE_BREAK)

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in VOID_ELEMENTS:
            if tag in ("br", "hr"):
                self._break_line()
            return
        depth = len(self.stack)
        self.stack.append(tag)
        if self.hidden_depth is None and tag in HIDDEN_ELEMENTS:
            self.hidden_depth = depth
        if tag in BLOCK_ELEMENTS:
            self._break_line()
        if self.hidden_depth is not None or not _READ_ATTRIBUTES.search(attribute_text):
            return
        attributes = _attributes(attribute_text)
        if tag == "a" and not self.next_found and attributes.get("aria-label") == NEXT_LABEL:
            self.next_found = True
            self.next_class = attributes.get("class") or ""
        classes = attributes.get("class")
        if not classes:
            return
        classes = frozenset(classes.split())
        around = list(self.open_cards)
        if CARD_CLASSES <= classes:
            card = {"name": None, "price_text": None}
            self.cards.append(card)
            self.open_cards.append((depth, card))
        for _, card in around:
            if card["name"] is None and NAME_CLASSES <= classes and not self._capturing(card, "name"):
                self.captures.append(_Capture(depth, card, "name"))
            if card["price_text"] is None and PRICE_CLASSES <= classes and not self._capturing(card, "price_text"):
                self.captures.append(_Capture(depth, card, "price_text"))

    def _capturing(self, card: dict, field: str) -> bool:
        return any(c.card is card and c.field == field for c in self.captures)

    def _end(self, tag: str) -> None:
        if tag not in self.stack:
            if tag in ("br", "p"):
                self._break_line()
            return  # stray end tag
        while self.stack:
            depth = len(self.stack) - 1
            open_tag = self.stack.pop()
            self._close(depth, open_tag)
            if open_tag == tag:
                break

    def _close(self, depth: int, tag: str) -> None:
        if tag in BLOCK_ELEMENTS:
            self._break_line()
        if self.hidden_depth == depth:
            self.hidden_depth = None
        if self.captures:
            still_open = []
            for capture in self.captures:
                if capture.depth == depth:
                    capture.card[capture.field] = visible_text(capture.fragments)
                else:
                    still_open.append(capture)
            self.captures = still_open
        while self.open_cards and self.open_cards[-1][0] == depth:
            self.open_cards.pop()

    # -- text --------------------------------------------------------------
    def _data(self, data: str) -> None:
        if self.captures and self.hidden_depth is None:
            text = _SPACES.sub(" ", html.unescape(data) if "&" in data else data)
            for capture in self.captures:
                capture.fragments.append(text)

    def finish(self) -> None:
        while self.stack:
            depth = len(self.stack) - 1
            self._close(depth, self.stack.pop())


def read_listing_page(markup: str | None) -> tuple[list[tuple[str | None, str | None]], str | None]:
    """Cards (name, price text) in document order, and the Next link's class."""
    if markup is None:
        return [], None
    reader = _ListingPageReader()
    reader.read(markup)
    reader.finish()
    return [(c["name"], c["price_text"]) for c in reader.cards], reader.next_class


def _read_for_spark(html):
    cards, next_class = read_listing_page(html)
    return cards, next_class


# Marked non-deterministic so that the optimizer never copies the call into a filter
# it pushes below a shuffle (a predicate on the cards would otherwise parse every
# page twice, the first time before the pages are spread over the cores).
_parse_udf = F.udf(_read_for_spark, PARSED_PAGE, useArrow=False).asNondeterministic()


def parse_listing_page(html: Column) -> Column:
    """Struct of ``cards`` (array of name, price_text) and ``next_class`` for a page."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    return _parse_udf(html)
