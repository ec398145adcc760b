"""Text blocks of an HTML page, with the elements around them.

A block is the text between two block-level tags, with character references decoded
and white space turned into single spaces. Inline tags don't end it. Elements whose
tag or class names mark them as furniture of the page (menus, notices, adverts,
forms, reader comments and the like) are left out. Broken markup is read as far as
it goes: missing end tags are implied, stray ones ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
_PARTS = re.compile(r"[a-z]+")
_LONG_NUMBER = re.compile(r"\d{3,}")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr img".split()
)
# Their content is no text of the page.
_RAW = frozenset("script style title textarea template noscript iframe svg math object audio video canvas select".split())
_FURNITURE_TAGS = frozenset("nav header footer aside form button dialog menu fieldset".split())
_FURNITURE_NAMES = frozenset(
    """ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice notices notification popup modal overlay
    comment comments reply replies respond disqus discussion
    sidebar rail widget widgets related recommended
    menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar topbar masthead header footer
    share sharing social newsletter subscribe subscription signup login search copyright""".split()
)
# An article's own header holds its title, and a name may say what a page has or lacks.
_OWN_HEADER = frozenset(["header"])
_ABOUT_PAGE = frozenset("has no with without js is".split())
# Elements nested deeper than this count as part of the one around them.
_DEPTH = 500
# A start tag ends the open element of these, unless one of the last stands between.
_IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
}


class Block(NamedTuple):
    """A text, its enclosing elements from the outside in, and whether all of it is links.

    ``main`` is 2 inside an article, 1 inside the page's main element, else 0.
    """

    text: str
    path: tuple[tuple[str, int], ...]
    main: int
    linked: bool


class _Element(NamedTuple):
    tag: str
    path: tuple[tuple[str, int], ...]
    main: int
    furniture: bool


def _names(attributes: str) -> list[str]:
    """Class names, id and role, without the long numbers that tell pages apart."""
    values = " ".join(v.strip("\"'") for v in _NAMES.findall(attributes)).lower()
    return _LONG_NUMBER.sub("", values).split()


def _open(tag: str, attributes: str, parent: _Element, number: int) -> _Element:
    names = _names(attributes)
    main = 2 if tag == "article" else 1 if tag == "main" or "main" in names else 0
    furniture = parent.furniture
    if not furniture and tag not in ("html", "body", "main"):
        own = _OWN_HEADER if parent.main == 2 else frozenset()
        words = [_PARTS.findall(name) for name in names]
        parts = {p for w in words if w and w[0] not in _ABOUT_PAGE for p in w}
        furniture = tag in _FURNITURE_TAGS - own or not parts.isdisjoint(_FURNITURE_NAMES - own)
    label = ".".join([tag, *names[:1]])
    return _Element(tag, (*parent.path, (label, number)), max(main, parent.main), furniture)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without its furniture."""
    found: list[Block] = []
    stack = [_Element("", (), 0, False)]
    texts: list[str] = []
    opened, unlisted = Counter(), Counter()
    at, links, unlinked, number = 0, 0, False, 0

    def end(tags: tuple[str, ...], between: tuple[str, ...] = ()) -> None:
        """End the nearest open element of ``tags`` with all inside it, if none of ``between`` is nearer."""
        if not any(opened[t] for t in tags):
            return
        for height in range(len(stack) - 1, 0, -1):
            if stack[height].tag in tags:
                opened.subtract(e.tag for e in stack[height:])
                del stack[height:]
                return
            if stack[height].tag in between:
                return

    def end_block() -> None:
        nonlocal unlinked
        text = " ".join("".join(texts).split())
        if text and not stack[-1].furniture:
            found.append(Block(text, stack[-1].path, stack[-1].main, not unlinked))
        texts.clear()
        unlinked = False

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            text = html.unescape(text)
            texts.append(text)
            unlinked = unlinked or (not links and not text.isspace())
        if not tag:
            break
        at = tag.end()
        closing, name = tag.group(1), (tag.group(2) or "").lower()
        if not name:
            continue
        if name in _RAW and not closing:
            last = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = last.end() if last else len(page)
        elif name == "br":
            texts.append(" ")
        elif name in _INLINE:
            if name == "a":
                links = 0 if closing else 1
            elif not closing and name == "span" and _open(name, tag.group(3), stack[-1], 0).furniture and not stack[-1].furniture:
                at = max(at, page.find("</span", at))
        elif closing:
            end_block()
            if unlisted[name]:
                unlisted[name] -= 1
            else:
                end((name,))
        else:
            end_block()
            end(("p",), ("table",))
            if name in _IMPLIED_ENDS:
                end(*_IMPLIED_ENDS[name])
            if name in _VOID:
                continue
            if len(stack) > _DEPTH:
                unlisted[name] += 1
                continue
            number += 1
            opened[name] += 1
            stack.append(_open(name, tag.group(3), stack[-1], number))
    end_block()
    return found
