"""Main text of web pages by two passes over their blocks.

The first pass judges each block by itself: its share of stop words, its length
and how much of it is link text make it text or boilerplate, and some markup
(menus, footers, adverts, forms, comments) makes it boilerplate in any case.
Blocks that are too short, or long without stop words, stay open, and so are
paragraphs of links within an article. In the second pass these take the label of
the nearest decided neighbour. The edges of an article count as neighbours that
are text, so its heading and its last short line stay with it. Where the first
pass finds no text at all, as on pages of short lines or in a language without
known stop words, all open blocks are text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

STOP_WORDS = frozenset(
    # English, German, French, Spanish
    """a an and are as at be by for from he in is it of on or that the this to was were with you
    als am auch auf aus bei das dem den der des die ein eine er es für hat im ist mit nicht sich sie und von zu
    au aux avec ce dans du elle en est et il la le les ne ou par pas pour que qui se sur un une
    al como con de del el ella las lo los más no para pero por su una y""".split()
)
#: Elements whose content is never page text.
UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "select", "option"}
#: Elements that hold boilerplate.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "header"}
#: Words in an element's class, id or role that mark boilerplate.
ASIDE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus footer form header login masthead menu modal nav navbar navigation newsletter notice
    notification overlay pager pagination popup promo promotion recommended related search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Elements, and words in class, id or role, that hold the article.
ARTICLE = {"article", "main"}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike
    strong sub sup time tt u var wbr br""".split()
)

#: Elements that hold running text. Within an article it may consist of links.
PROSE = {"p", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6"}

SHORT, STOP_SHARE, LINK_SHARE = 70, 0.15, 0.5

#: Words that say what an element's class is about, not what the element is, as in ``has-sidebar``.
ABOUT_WORDS = {"has", "hide", "is", "no", "show", "with", "without"}

#: Quotes count only behind an equals sign. A tag that never ends takes the rest of the page.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


def _holds(name: str, attributes: str, in_article: bool) -> str | None:
    """What an element holds: 'aside', 'article' or nothing in particular."""
    if name in ("html", "body"):
        return None
    if name in ARTICLE:
        return "article"
    if name in ASIDE and not (name == "header" and in_article):
        return "aside"
    names = [_WORD.findall(n.lower()) for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()]
    words = {w for name in names if name and name[0] not in ABOUT_WORDS for w in name}
    marks = words & ASIDE_WORDS
    if marks and not (marks <= {"header"} and (in_article or words & ARTICLE_WORDS)):
        return "aside"
    return "article" if words & ARTICLE_WORDS and name in ("div", "section", "td") else None


def page_blocks(html: str) -> list[tuple[str, int, bool | None]]:
    """The page's blocks in order: text, characters of link text and the label its markup gives.

    An entry without text marks the edge of an article.
    """
    blocks: list[tuple[str, int, bool | None]] = []
    stack: list[tuple[str, str | None]] = []
    open_tags: Counter[str] = Counter()
    holders: list[str] = []
    pieces: list[str] = []
    links, link_depth, asides, articles, at = 0, 0, 0, 0, 0

    def end_block() -> None:
        nonlocal links
        # What markup sets aside within an article says nothing about its neighbours.
        if pieces and not (asides and articles) and (text := " ".join(unescape("".join(pieces)).split())):
            prose = articles and holders and holders[-1] in PROSE
            blocks.append((text, 0 if prose else links, False if asides else None))
        pieces.clear()
        links = 0

    def leave(kept: int) -> None:
        nonlocal asides, articles, link_depth
        for name, holds in stack[kept:]:
            open_tags[name] -= 1
            if name not in INLINE:
                holders.pop()
            asides -= holds == "aside"
            articles -= holds == "article"
            link_depth -= name == "a"
            if holds == "article" and not asides:
                blocks.append(("", 0, True))
        del stack[kept:]

    def add(piece: str) -> None:
        nonlocal links
        if piece:
            pieces.append(piece)
            links += len(piece.strip()) if link_depth else 0

    while tag := _TAG.search(html, at):
        add(html[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        elif name not in INLINE:
            end_block()
        if tag[1]:
            if open_tags[name]:
                leave(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
        elif name in UNSEEN:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and stack and stack[-1][0] == name:
                leave(len(stack) - 1)
            holds = _holds(name, tag[3], articles > 0)
            stack.append((name, holds))
            open_tags[name] += 1
            if name not in INLINE:
                holders.append(name)
            asides += holds == "aside"
            articles += holds == "article"
            link_depth += name == "a"
            if holds == "article" and not asides:
                blocks.append(("", 0, True))
    add(html[at:])
    end_block()
    return blocks


def _judge(text: str, links: int) -> bool | None:
    """Text (True), boilerplate (False) or open (None), from the block alone."""
    if links > LINK_SHARE * len(text):
        return False
    if len(text) < SHORT:
        return None
    words = _WORD.findall(text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * max(1, len(words)) else None


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; '' for NULL and for pages without text."""
    blocks = page_blocks(html or "")
    labels = [_judge(text, links) if text and label is None else label for text, links, label in blocks]
    if True not in labels:
        labels = [True if label is None else label for label in labels]
    # Distance to the nearest decided neighbour on each side, and its label.
    before, after = [], []
    for found, order in ((before, labels), (after, reversed(labels))):
        distance, label = len(labels) + 1, False
        for own in order:
            distance, label = (0, own) if own is not None else (distance + 1, label)
            found.append((distance, not label))
    nearest = [min(pair) for pair in zip(before, reversed(after))]
    return "\n".join(text for (text, _, _), (_, dropped) in zip(blocks, nearest) if text and not dropped)


def html_main_text(html: Column) -> Column:
    """``main_text`` of a column of whole pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(html)
