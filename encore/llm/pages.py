"""Main text of web pages: boosted trees over the elements of the page."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.boosting import BoostedTrees, fit_trees
from encore.llm.dom import BLOCKS, Page, read_page

PAGES_AT_ONCE = 200
TRAINING_PAGES = 1_200
TURN = 2.0  # log-odds that it takes to cut a part out of the main text

# Words in class, id and role attributes, by what they say of an element.
ATTRIBUTE_WORDS = (
    ("content", "article articlebody body content entry main post story text"),
    ("menu", "breadcrumb breadcrumbs menu nav navbar navigation pagination tabs toolbar"),
    ("frame", "bottom copyright credits footer header masthead top"),
    ("side", "aside complementary rail recommended related sidebar widget"),
    ("advert", "ad ads advert advertisement banner promo promotion sponsor sponsored"),
    ("notice", "alert consent cookie dialog gdpr hidden modal notice overlay popup warning"),
    ("form", "form login newsletter search share signup social subscribe"),
    ("reader", "comment comments discussion disqus feedback replies reply responses"),
)
TAG_ROLES = (
    ("article", "main"), ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "fieldset", "label"), ("dialog",),
    ("p", "blockquote", "pre"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "dl", "li", "dd", "dt"), ("a",),
    ("table", "tr", "td", "th", "tbody"), ("div", "section"),
)
WORDS = re.compile(r"[a-z]+")
KIND_OF_WORD = {w: k for k, (_, words) in enumerate(ATTRIBUTE_WORDS) for w in words.split()}
ROLE_OF_TAG = {t: k for k, tags in enumerate(TAG_ROLES) for t in tags}


def element_features(page: Page) -> np.ndarray:
    """One row per element: its role and attribute words, those of the
    elements around it, text and link density of its subtree, depth, and how
    it compares with its siblings."""
    n = len(page.tags)
    kinds, roles = len(ATTRIBUTE_WORDS), len(TAG_ROLES)
    own = np.zeros((n, kinds + roles))
    parents = np.array(page.parents)
    for e in range(n):
        for w in WORDS.findall(page.names[e]) if page.names[e] else ():
            if w in KIND_OF_WORD:
                own[e, KIND_OF_WORD[w]] = 1
        if page.tags[e] in ROLE_OF_TAG:
            own[e, kinds + ROLE_OF_TAG[page.tags[e]]] = 1
    chars, links, stops = np.zeros(n), np.zeros(n), np.zeros(n)
    before, seen = np.zeros(n), 0
    last = 0
    for e, _, text in page.texts:
        if e > last:
            before[last + 1:e + 1] = seen
            last = e
        size = len(text.strip())
        chars[e] += size
        stops[e] += text.count(".") + text.count(",")
        seen += size
    before[last + 1:] = seen
    around, depth, below = own.copy(), np.zeros(n), np.ones(n)
    linked = np.zeros(n, bool)
    for e in range(1, n):
        p = parents[e]
        around[e] = np.maximum(around[e], around[p])
        depth[e] = depth[p] + 1
        linked[e] = linked[p] or page.tags[e] == "a"
    links[linked] = chars[linked]
    for e in range(n - 1, 0, -1):
        p = parents[e]
        chars[p] += chars[e]
        links[p] += links[e]
        stops[p] += stops[e]
        below[p] += below[e]
    up = np.maximum(parents, 0)
    siblings = np.bincount(up, minlength=n)[up]
    total = max(1.0, chars[0])
    numbers = [np.log1p(chars), links / (chars + 1), chars / below, stops / (chars + 1), np.log1p(below), depth,
               before / total, chars / total, np.log1p(siblings), chars * siblings / (chars[up] + 1), chars[up] / total]
    return np.column_stack([own, around, *numbers])


def main_elements(page: Page, log_odds: np.ndarray) -> list[bool]:
    """Which elements belong to the main text, without contradictions.

    On the way down from the page an element is outside, then inside the
    main text, then cut out of it, and never goes back. Of all such
    labellings the one with the largest sum of log-odds is taken, less
    ``TURN`` for each cut, found from the leaves up and read off from the top
    down.
    """
    n = len(page.tags)
    outside, inside, cut = (-log_odds).tolist(), log_odds.tolist(), (-log_odds).tolist()
    for e in range(n - 1, 0, -1):
        p = page.parents[e]
        outside[p] += max(outside[e], inside[e])
        inside[p] += max(inside[e], cut[e] - TURN)
        cut[p] += cut[e]
    state = [0] * n
    for e in range(1, n):
        above = state[page.parents[e]]
        if above == 0:
            state[e] = int(inside[e] > outside[e])
        else:
            state[e] = 1 if above == 1 and inside[e] >= cut[e] - TURN else 2
    return [s == 1 for s in state]


def text_of(page: Page, chosen: list[bool]) -> str:
    """Texts of the chosen elements: white space within a block becomes one
    space, and blocks are set apart by an empty line."""
    blocks: dict[int, list[str]] = {}
    for e, block, text in page.texts:
        if chosen[e]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def main_text(source: Column, model: BoostedTrees) -> Column:
    """Main text of an HTML page as a column; empty for a null or empty page."""
    @F.pandas_udf("string")
    def udf(sources: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(sources), PAGES_AT_ONCE):
            pages = [read_page(s or "") for s in sources[at:at + PAGES_AT_ONCE]]
            odds = model.log_odds(np.concatenate([element_features(p) for p in pages]))
            ends = np.cumsum([len(p.tags) for p in pages])
            out += [text_of(p, main_elements(p, o)) for p, o in zip(pages, np.split(odds, ends[:-1]))]
        return pd.Series(out, dtype=object)

    return udf(source)


def fit_pages(pages: int = TRAINING_PAGES, seed: int = 7) -> BoostedTrees:
    """Learn from composed pages whose main text is known.

    No table says which part of a page is its main text, so common layouts
    are put together at random, under many names and often under none, which
    makes the trees weigh density and place as well as words.
    """
    draw = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = read_page(composed_page(draw))
        main = [False]
        for e in range(1, len(page.tags)):
            names = page.names[e]
            main.append("xyes" in names or main[page.parents[e]] and "xno" not in names)
        rows.append(element_features(page))
        labels.append(np.array(main, float))
    return fit_trees(np.concatenate(rows), np.concatenate(labels))


def composed_page(draw: random.Random) -> str:
    """A page of made-up words; the ids ``xyes`` and ``xno`` say what is main
    text and what is not."""
    plain = ["on", "ta", "seli", "madora", "kenatilo", "verundasimo"]
    bare = draw.random() < 0.4  # a page of unnamed divs
    vocabulary = plain * draw.choice([0, 1, 2, 2, 3]) + [w + end for w in plain for end in ",."] or plain

    def words(low: int, high: int) -> str:
        return " ".join(draw.choices(vocabulary if draw.random() < 0.9 else plain, k=draw.randint(low, high)))

    def named(kind: int, main: str = "xno") -> str:
        if bare:
            return f'id="{main}"'
        name = draw.choice(ATTRIBUTE_WORDS[kind][1].split()) if draw.random() < 0.7 else draw.choice(["box", "c1", "row", "wrap"])
        return f'id="{main}" class="{name}"'

    def part(kind: int, tags: str, body: str) -> str:
        tag = "div" if bare else draw.choice(tags.split())
        return f"<{tag} {named(kind)}>{body}</{tag}>"

    def links(low: int, high: int) -> str:
        if bare and draw.random() < 0.7:
            return words(0, 2) + " ".join(f"<a href='/{i}'>{words(1, 5)}</a>" for i in range(draw.randint(low, high)))
        items = "".join(f"<li><a href='/{i}'>{words(1, 4)}</a></li>" for i in range(draw.randint(low, high)))
        return f"<ul>{items}</ul>"

    def maybe(chance: float, make) -> str:
        return make() if draw.random() < chance else ""

    advert = lambda: part(4, "div div aside section", draw.choice([words(3, 40), f"<a href='/x'>{words(3, 12)}</a>", f"<p>{words(5, 30)}</p>"]))
    notice = lambda: part(5, "div dialog section", f"<p>{words(5, 40)}</p>")
    form = lambda: part(6, "form form div", f"<label>{words(1, 4)}</label><input><p>{words(2, 15)}</p>")
    readers = lambda: part(7, "section div ul", "".join(f"<div><b>{words(1, 2)}</b><p>{words(3, 60)}</p></div>" for _ in range(draw.randint(1, 8))))
    side = lambda: part(3, "aside aside div", f"<h3>{words(1, 4)}</h3>" + draw.choice([links(2, 10), f"<p>{words(5, 60)}</p>"]))

    def steps() -> str:
        """A list in the main text, of which some or all items hold links."""
        linked = draw.choice([0.3, 0.3, 1.0])
        before, after = draw.choice([(0, 0), (3, 12)]), draw.choice([(0, 0), (2, 9)])
        items = "".join(f"<li>{words(*before)} <a href='/z'>{words(1, 7)}</a> {words(*after)}</li>" if draw.random() < linked
                        else f"<li>{words(2, 20)}</li>" for _ in range(draw.randint(2, 12)))
        return draw.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(items)

    def paragraph() -> str:
        text = words(1, draw.choice([4, 30, 60, 60, 150] if bare else [4, 30, 150, 150, 3_000]))
        if bare and draw.random() < 0.9:
            return f"<div>{text}</div>"
        return draw.choice([f"<p>{text}</p>"] * 6 + [
            f"<p><b>{text}<br>", f"<p>{text} <a href='/y'>{words(1, 4)}</a> <em>{words(1, 5)}</em></p>", f"<h2>{words(1, 9)}</h2>",
            f"<ul><li>{words(2, 20)}</li><li>{words(2, 20)}</li></ul>", steps(), f"<blockquote><p>{text}</p></blockquote>",
            f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>", f"<div>{text}</div>", f"<pre>{text}</pre>"])

    title = "div" if bare and draw.random() < 0.5 else "h1"
    inner = [maybe(0.8, lambda: f"<{title}>{words(2, 14)}</{title}>")]
    for _ in range(draw.choice([4, 6, 8, 25] if bare else [1, 3, 8, 25])):
        inner += [paragraph(), maybe(0.05, advert), maybe(0.02, form)]
    inner += [maybe(0.1, readers), maybe(0.1, side)]
    tag = draw.choice(["article", "article", "main", "div", "section"])
    article = f"<{tag} {named(0, 'xyes')}>{''.join(inner)}</{tag}>"
    top = [part(1, "nav nav div ul", links(2, 12)), maybe(0.4, lambda: part(2, "header header div", f"<h2>{words(1, 5)}</h2><p>{words(1, 12)}</p>")),
           maybe(0.5, advert), maybe(0.25, notice), maybe(0.2, form), maybe(0.2, side)]
    draw.shuffle(top)
    low = [maybe(0.25, readers), maybe(0.3, side), maybe(0.25, advert), maybe(0.15, form), maybe(0.15, notice),
           maybe(0.9, lambda: part(2, "footer footer div", draw.choice([words(2, 60), f"<p>{words(3, 60)}</p>", links(2, 8) + words(2, 10)])))]
    body = draw.choice(["{}", "<div class='page'>{}</div>", "<div><div id='wrap'>{}</div></div>"]).format("".join(top) + article + "".join(low))
    page = f"<!DOCTYPE html><html><head><title>{words(2, 9)}</title></head><body>{body}</body></html>"
    return page[:draw.randint(len(page) // 2, len(page))] if draw.random() < 0.1 else page
