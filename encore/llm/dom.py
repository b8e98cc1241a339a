"""A forgiving HTML reader that keeps what main-text extraction needs."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Comments; elements whose content is no page text; tags; other markup; a tag cut off by the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-z][^>]*\Z", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("ul ol dl table div section article main aside nav".split())  # an open one shields what lies around it


@dataclass
class Page:
    """Elements in page order, each with the index of its parent, and texts
    as ``(element, block, text)``; element 0 is the page itself."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Elements and decoded texts of a page. Missing end tags are implied and
    stray ones ignored; scripts, styles, comments and the title are left out."""
    page, open_, block, at = Page(), [0], 0, 0
    count, near = Counter(), [Counter()]  # open elements by tag: all of them, and those since each open list

    def close() -> str:
        tag = page.tags[open_.pop()]
        count[tag] -= 1
        if tag in LISTS:
            near.pop()
        else:
            near[-1][tag] -= 1
        return tag

    for m in MARKUP.finditer(source):
        if m.start() > at:
            page.texts.append((open_[-1], block, html.unescape(source[at:m.start()])))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if count[tag]:
                closed = {close()}
                while tag not in closed:
                    closed.add(close())
                block += not closed.isdisjoint(BLOCKS)
        elif tag == "br":
            page.texts.append((open_[-1], block, " "))
        elif tag not in ("html", "body"):
            closes = CLOSES.get(tag, frozenset()) | ({"p"} if tag in BLOCKS else frozenset())
            while any(near[-1][t] for t in closes):
                close()
            block += tag in BLOCKS
            if tag not in EMPTY:
                page.tags.append(tag)
                page.parents.append(open_[-1])
                names = " ".join(NAMES.findall(m[4])).lower() if m[4] else ""
                page.names.append(names + " hidden" if m[4] and HIDDEN.search(m[4]) else names)
                if not m[4].endswith("/") or tag in BLOCKS:
                    open_.append(len(page.tags) - 1)
                    count[tag] += 1
                    if tag in LISTS:
                        near.append(Counter())
                    else:
                        near[-1][tag] += 1
    if at < len(source):
        page.texts.append((open_[-1], block, html.unescape(source[at:])))
    return page
