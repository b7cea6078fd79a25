"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one for each block of the page. A line weighs as
much as its text outside links, so menus and link lists weigh nothing, whatever
their markup. The weights of each three consecutive lines are summed. Where this
sum dives to zero, a stretch of text ends; a stretch is main text if the sum
surges over a threshold in it, and is then kept from its first to its last line
with weight, short ones included.

Tags and names support the distribution:

* Forms, adverts, notices, comments and the like weigh nothing and leave as many
  blank lines as they fill, so a button below a headline divides nothing. Page
  headers, footers, menus and asides always divide.
* Parts named as lists of links ("related", "share") go only if they are such
  lists: one whose text surges with few links in it is a section of the text.
* The first main headline begins a stretch.
* Where a page marks an article that holds most of the text, what lies outside is
  blank, and all of the article stays, links included.

Character references are decoded, white space in a block becomes one space, and
blocks are joined by one space in page order. Null or empty pages, and pages
without text, give an empty text.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Comments, elements whose content is no markup, declarations, and tags whose
# quoted attributes may hold a closing bracket.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"""
    r"""|<[!?][^<>]*+>|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = set("head nav header footer aside form menu dialog button select fieldset object audio video canvas map".split())
# Parts that end a stretch of text wherever they stand.
DIVIDING = {"head", "nav", "header", "footer", "aside", "menu"}
# Words in a class or id, and roles, of parts that are no article.
PART_NAMES = set("""ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer gdpr header modal navbar newsletter notice notices pagination paywall
    popup promo respond sidebar skip sponsor sponsored subscribe subscription toolbar widget""".split())
# Words for lists of links; they may also name a section of an article.
LIST_NAMES = set("menu nav navigation promoted promotion recommended related share sharing social tags teaser".split())
PART_ROLES = set("alert banner complementary contentinfo dialog form menu navigation search".split())
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
ARTICLE = {"article", "main"}
WHOLE = {"html", "body", *ARTICLE}

LINES = 3
SURGE = 80
# A section of an article has at most this share of its text in links.
MOST_LINKED = 0.2
ARTICLE_PART, LINK_LIST = 1, 2


class Line(NamedTuple):
    """A block's text. ``weight`` is the length of what lies outside links;
    ``links`` numbers the link list that holds the line, if any."""
    text: str
    weight: int
    article: bool = False
    part: bool = False
    links: int = 0
    divides: bool = False


def _part_kind(name: str, attributes: str) -> int:
    """Whether an element's name or attributes mark it as no article, or as what
    may be a list of links; else 0."""
    if name in BOILERPLATE:
        return ARTICLE_PART
    if not attributes or name in WHOLE:
        return 0
    if HIDDEN.search(attributes):
        return ARTICLE_PART
    kind = 0
    for key, value in NAMES.findall(attributes):
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
        if not (PART_ROLES if key.lower() == "role" else PART_NAMES).isdisjoint(words):
            return ARTICLE_PART
        if not LIST_NAMES.isdisjoint(words):
            kind = LINK_LIST
    return kind


def page_lines(html: str) -> list[Line]:
    """The lines of a page."""
    tags = list(MARKUP.finditer(html))
    # Pair the tags first: a part that is never closed must not hide the rest.
    closes, open_ = {}, {}
    for i, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if not name or name in INLINE and name != "a" or name in VOID:
            continue
        if not tag[2]:
            open_.setdefault(name, []).append(i)
        elif open_.get(name):
            closes[open_[name].pop()] = i
    # A wrapper around the headline or the article is no part, whatever its name.
    heads = [i for i, tag in enumerate(tags) if tag[3] and not tag[2] and tag[3].lower() in {"h1", *ARTICLE}]
    lines, words, unlinked, at = [], [], [], 0
    part_until = list_until = list_begin = article_until = link_until = next_head = 0
    headline = began = divides = False

    def read(upto: int | None):
        words.append(html[at:upto])
        if not link_until or headline:
            unlinked.append(words[-1])

    def end_line():
        text = " ".join(unescape("".join(words)).split())
        if text:
            own = " ".join(unescape("".join(unlinked)).split())
            lines.append(Line(text, len(own) if re.search(r"\w", own) else 0, article_until > 0, part_until > 0,
                              list_begin if list_until else 0))
        words.clear()
        unlinked.clear()

    for i, tag in enumerate(tags):
        read(tag.start())
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            link_until = 0 if i == link_until else closes.get(i, link_until)
        if name in INLINE or not name and not tag[1]:
            continue
        end_line()
        if i == part_until:
            if divides:
                lines.append(Line("", 0, article_until > 0, True, divides=True))
            part_until = 0
        if i == list_until:
            list_until = 0
        if i == article_until:
            article_until = 0
        if name == "h1":
            headline = not tag[2] and i in closes
            if headline and not began and not part_until:
                began = True
                lines.append(Line("", 0, article_until > 0, True, divides=True))
        if tag[2] or i not in closes or part_until:
            continue
        if name in ARTICLE and not article_until:
            article_until = closes[i]
        elif kind := _part_kind(name, tag[4]):
            while next_head < len(heads) and heads[next_head] < i:
                next_head += 1
            wraps = next_head < len(heads) and heads[next_head] < closes[i]
            if name == "header" and article_until or wraps and name not in BOILERPLATE - {"form", "header"}:
                continue
            if kind == ARTICLE_PART:
                part_until, divides = closes[i], name in DIVIDING
            elif not list_until:
                list_until, list_begin = closes[i], i + 1
    read(None)
    end_line()
    return lines


def _surge(weights: list[int]) -> int:
    """The largest sum of consecutive lines."""
    return max((sum(weights[i:i + LINES]) for i in range(len(weights))), default=0)


def _drop_link_lists(lines: list[Line]) -> list[Line]:
    """Mark the lines of link lists as parts, but for those that are sections of text."""
    lists: dict[int, list[Line]] = {}
    for line in lines:
        if line.links and not line.part:
            lists.setdefault(line.links, []).append(line)
    sections = {n for n, own in lists.items() if _surge([x.weight for x in own]) >= SURGE
                and sum(x.weight for x in own) >= (1 - MOST_LINKED) * sum(len(x.text) for x in own)}
    return [line._replace(part=True) if line.links in lists and line.links not in sections else line for line in lines]


def main_text(html: str | None) -> str:
    """The main text of one page."""
    lines = _drop_link_lists(page_lines(html or ""))
    inside = sum(len(x.text) for x in lines if x.article and not x.part)
    total = sum(x.weight for x in lines if not x.part)
    marked = inside > 0 and 2 * inside >= total
    kept: list[tuple[str, int]] = []
    for line in lines:
        if marked:
            if line.article and not line.part:
                kept.append((line.text, len(line.text)))
            elif not line.article:
                kept += [("", 0)] * LINES
        elif line.part:
            kept += [("", 0)] * (LINES if line.divides else 1)
        else:
            kept.append((line.text, line.weight))
    kept += [("", 0)] * LINES
    sums = [sum(weight for _, weight in kept[i:i + LINES]) for i in range(len(kept) - LINES + 1)]
    # Pages whose text is all short, or all links, still have a main text.
    threshold, out, region, peak = min(SURGE, max(sums) / 2), [], [], 0
    for (text, weight), block in zip(kept, sums):
        if block:
            region += [(text, weight)] if weight or region and text else []
            peak = max(peak, block)
            continue
        # A dive: what lies between it and the last one stays if it surged.
        if peak and peak >= threshold:
            while not region[-1][1]:
                region.pop()
            out += [text for text, _ in region]
        region, peak = [], 0
    return " ".join(out)


@F.arrow_udf(StringType())
def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract(html: Column) -> Column:
    """The main text of each page of a column."""
    return _extract(html)
