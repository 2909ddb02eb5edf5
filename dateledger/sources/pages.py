"""Card extraction from fetched calendar pages.

A page lists dates as *cards*: elements of class ``dpSingleBlock`` that are
direct children of an element of class ``dpMuhurtaBlock``.  Each card has a
title link (class ``dpMuhurtaTitleLink``) with the date and a status element
(class ``dpMuhurtaMessage``, ``dpMuhurtaAvail`` or ``dpBlockMsg``).

Parsing HTML needs a stack, which Spark expressions do not have, so this is the
one place where pages go through Python: a UDF over the ``html`` column only,
using the standard-library tokenizer.  It returns, per
page, whether a container exists and the raw text parts of every card; the
date pattern, keyword rules and everything after them are native Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTAINER_CLASS = "dpMuhurtaBlock"
CARD_CLASS = "dpSingleBlock"
TITLE_CLASS = "dpMuhurtaTitleLink"
STATUS_CLASSES = ("dpMuhurtaMessage", "dpMuhurtaAvail", "dpBlockMsg")

# Elements that never have content (no end tag).
VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
# Elements whose text is not page text.
SKIP_TEXT_TAGS = {"script", "style", "template"}

CARD_TYPE = T.StructType([
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("card_text", T.StringType()),
])
PAGE_TYPE = T.StructType([
    T.StructField("has_container", T.BooleanType()),
    T.StructField("cards", T.ArrayType(CARD_TYPE)),
])


class _Node:
    __slots__ = ("tag", "classes", "card", "status_of", "title_of")

    def __init__(self, tag, classes):
        self.tag = tag
        self.classes = classes
        self.card = None        # card record if this element is a card
        self.status_of = None   # card whose first status element this is
        self.title_of = None    # card whose first title link this is


class _Card:
    __slots__ = ("text", "status", "title", "has_status", "has_title")

    def __init__(self):
        self.text, self.status, self.title = [], [], []
        self.has_status = self.has_title = False


class CardParser(HTMLParser):
    """Tree-building tokenizer that keeps only what the card rules need."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Node] = []
        self.cards: list[_Card] = []
        self.has_container = False

    def handle_starttag(self, tag, attrs):
        classes = set()
        for k, v in attrs:
            if k == "class" and v:
                classes.update(v.split())
        node = _Node(tag, classes)
        if CONTAINER_CLASS in classes:
            self.has_container = True
        parent = self.stack[-1] if self.stack else None
        if CARD_CLASS in classes and parent is not None and CONTAINER_CLASS in parent.classes:
            node.card = _Card()
            self.cards.append(node.card)
        for anc in self.stack:
            card = anc.card
            if card is None:
                continue
            if not card.has_status and classes.intersection(STATUS_CLASSES):
                card.has_status = True
                node.status_of = card
            if not card.has_title and tag == "a" and TITLE_CLASS in classes:
                card.has_title = True
                node.title_of = card
        if tag in VOID_TAGS:
            return
        self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if any(n.tag in SKIP_TEXT_TAGS for n in self.stack):
            return
        for n in self.stack:
            if n.card is not None:
                n.card.text.append(data)
            if n.status_of is not None:
                n.status_of.status.append(data)
            if n.title_of is not None:
                n.title_of.title.append(data)


def _spaced(parts: list[str]) -> str:
    """Text parts stripped, joined by one blank, white-space runs collapsed."""
    return " ".join(" ".join(parts).split())


def parse_page(html: str | None) -> dict | None:
    """Container flag and cards (title text, status text, whole-card text) of a page."""
    if html is None:
        return None
    p = CardParser()
    p.feed(html)
    p.close()
    cards = []
    for i, c in enumerate(p.cards, start=1):
        cards.append({
            "card_pos": i,
            "title": "".join(s.strip() for s in c.title) if c.has_title else None,
            "status": _spaced(c.status) if c.has_status else None,
            # the whole card's text stands in for a missing status element only
            "card_text": None if c.has_status else _spaced(c.text),
        })
    return {"has_container": p.has_container, "cards": cards}


# Not Arrow-batched: an Arrow batch holds thousands of pages, and each worker would keep
# all of them and their cards in memory at once. Row by row, Spark sends a hundred at most.
_parse_pages = F.udf(parse_page, PAGE_TYPE, useArrow=False)


def parse_pages(html: Column | str) -> Column:
    """``struct<has_container, cards array<struct<card_pos, title, status, card_text>>>``;
    null for null html.  ``card_text`` is set only for cards without a status
    element.

    A page whose text names no container class (and holds no numeric character
    reference, which could spell one inside an attribute) has neither a
    container nor cards; its html is not sent to Python at all.
    """
    c = F.col(html) if isinstance(html, str) else html
    maybe = c.contains(CONTAINER_CLASS) | c.contains("&#")
    parsed = _parse_pages(F.when(maybe, c))
    empty = F.struct(F.lit(False).alias("has_container"),
                     F.array().cast(T.ArrayType(CARD_TYPE)).alias("cards"))
    return F.when(c.isNull(), F.lit(None).cast(PAGE_TYPE)).when(maybe, parsed).otherwise(empty)
