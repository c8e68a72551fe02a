"""Main text of web pages by scoring the page's element tree.

Every paragraph earns points for its length and commas, discounted by the share
of its text inside links, and passes them to the elements around it, fewer the
further up. The container with the most points is the article; siblings that
read like part of it are kept as well. Elements that are furniture by tag, role,
class or id never take part.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeeds.llm.batches import map_columns, texts_of

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(
    r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")

# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup; none of it is page text.
RAW = frozenset("script style title textarea noscript iframe template xmp noembed".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label
    mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
DROPPED = RAW | frozenset("""head nav footer aside form button select menu dialog svg canvas
    object audio video math map""".split())
DROPPED_ROLES = frozenset("""navigation banner contentinfo complementary search dialog alert
    alertdialog menu menubar form toolbar""".split())
# Words of a class or id that mark furniture around an article.
DROPPED_WORDS = frozenset("""ad ads adbox advert adverts advertisement advertising adsense banner
    breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promotion recommended related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
# Words that say which part of the furniture a name means. A name with any other word,
# such as "social-policy" or "share-of-market", tells what the text is about.
PART_WORDS = frozenset("""area article articles bar block body bottom box button buttons container
    content entry form google group header icons inner item items left link links list main more
    page panel post posts right section site slot space text thread title top unit user wrap
    wrapper""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# First words of names that only tell what else the page has, as in "has-sidebar".
ABOUT = frozenset("has have no not with without hide show enable disable".split())
# Elements that such a word never removes: they hold the page or its article.
KEPT = frozenset("html body main article".split())
PARAGRAPHS = frozenset("p pre blockquote li td th dd dt h1 h2 h3 h4 h5 h6 figcaption".split())
# Elements that a later opening tag may end, unless one of the listed kinds lies between.
SCOPES = {"p": {"table", "td", "th", "button"}, "li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"},
          "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(maxsize=None)
def _within_reach(outside: frozenset, tag: str) -> frozenset:
    """Kinds of open elements that an opening tag inside an element can end."""
    return frozenset(t for t in outside if tag not in SCOPES[t]) | ({tag} & SCOPES.keys())


class Element:
    """One element: its place in the tree, and the text and links found in it."""

    __slots__ = ("tag", "parent", "dropped", "in_article", "reach", "points", "passed", "length",
                 "linked", "kept")

    def __init__(self, tag: str, parent: Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.reach = _within_reach(parent.reach if parent else frozenset(), tag)
        self.points = self.passed = 0.0
        self.length = self.linked = 0
        self.kept = False

    def link_density(self) -> float:
        return self.linked / self.length if self.length else 0.0


def _is_furniture(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element is left out with everything in it."""
    if tag in DROPPED or tag == "header" and not inside_article:
        return True
    if not attributes.strip(" /"):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    style = values.get("style", "").replace(" ", "").lower()
    if "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in style \
            or values.get("role", "").lower() in DROPPED_ROLES:
        return True
    # The id of a heading is an anchor made from its text.
    named = f"{values.get('class', '')} {'' if tag in HEADINGS else values.get('id', '')}"
    names = [[w.lower() for w in WORD.findall(name)] for name in named.split()]
    if tag in KEPT:
        return tag == "article" and any("comment" in name for name in names)
    return any(name and name[0] not in ABOUT and not DROPPED_WORDS.isdisjoint(name) and all(
        w in DROPPED_WORDS or w in PART_WORDS or w.isdigit() or len(w) == 1 for w in name) for name in names)


def _end_of(tag: str, html: str, at: int) -> int:
    """Where an element whose content starts at ``at`` ends, elements of its kind inside included."""
    depth = 1
    for mark in re.compile(f"<(/?){re.escape(tag)}(?=[\\s/>])[^>]*>", re.I).finditer(html, at):
        depth += -1 if mark[1] else 1
        if not depth:
            return mark.end()
    return len(html)


def _blocks(html: str) -> tuple[list[Element], list[tuple[Element, str, float]]]:
    """All elements, outer ones first, and the text blocks in page order: the element that
    holds each, its text and the share of it inside links."""
    here = Element("html", None, False)
    elements, blocks = [here], []
    opened = Counter()
    text: list[str] = []
    linked = links = 0

    def close_block():
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            here.length += len(joined)
            here.linked += min(linked, len(joined))
            blocks.append((here, joined, min(linked, len(joined)) / len(joined)))
        text.clear()
        linked = 0

    def add(raw: str):
        nonlocal linked
        if raw and not here.dropped:
            raw = unescape(raw) if "&" in raw else raw
            text.append(raw)
            linked += len(raw) if links else 0

    def close(names):
        """End the innermost open element of these names with all elements inside it."""
        nonlocal here
        while here.tag not in names:
            opened[here.tag] -= 1
            here = here.parent
        opened[here.tag] -= 1
        here = here.parent

    at, end = 0, len(html)
    while at < end:
        mark = MARKUP.search(html, at)
        if not mark:
            add(html[at:])
            break
        add(html[at:mark.start()])
        at, tag = mark.end(), (mark[2] or "").lower()
        if not tag:
            continue
        if mark[1]:
            if tag == "a":
                links = 0
            if tag not in INLINE:
                close_block()
                if opened[tag]:
                    close({tag})
            continue
        if tag in RAW:
            found = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            at = found.start() if found else end
            continue
        if tag in INLINE:
            if mark[3] and _is_furniture(tag, mark[3], True):
                at = _end_of(tag, html, at)
            elif tag == "a":
                links = 1
            continue
        close_block()
        if tag in VOID:
            continue
        if "p" in here.reach:
            close({"p"})
        while not here.reach.isdisjoint(CLOSES.get(tag, ())):
            close(CLOSES[tag])
        here = Element(tag, here, here.dropped or _is_furniture(tag, mark[3], here.in_article))
        elements.append(here)
        opened[tag] += 1
    close_block()
    for element in reversed(elements[1:]):
        element.parent.length += element.length
        element.parent.linked += element.linked
    return elements, blocks


def _award(elements: list[Element], blocks: list[tuple[Element, str, float]]) -> None:
    """Pass each paragraph's points to the elements around it."""
    for holder, text, density in blocks:
        if len(text) < 25:
            continue
        points = (1 + text.count(",") + text.count("、") + min(len(text) / 100, 3)) * (1 - density)
        element = holder.parent if holder.tag in PARAGRAPHS and holder.parent else holder
        for part in (1, 2, 6, 9):
            if element is None:
                break
            element.points += points / part
            element = element.parent
        if element is not None:
            element.passed += points / 12
    # All elements further up get the same part.
    for element in reversed(elements):
        element.points += element.passed
        if element.parent is not None:
            element.parent.passed += element.passed


def _belongs(element: Element) -> bool:
    """Whether a neighbour of the best container reads like part of the article."""
    return element.link_density() < 0.25 and (element.tag in PARAGRAPHS or element.tag in ("ul", "ol", "dl")
                                              or element.length >= 25)


def main_text(html: str) -> str:
    """The article of a page as blocks joined by one space; empty if it has none."""
    elements, blocks = _blocks(html)
    if not blocks:
        return ""
    _award(elements, blocks)
    best = max((e for e in elements if e.length), key=lambda e: e.points * (1 - e.link_density()))
    for tag in ("article", "main"):
        inside, around = [], best
        while around is not None:
            inside += [around] if around.tag == tag else []
            around = around.parent
        if not inside and best.points == 0:
            inside = sorted((e for e in elements if e.tag == tag), key=lambda e: e.length)
        if inside:
            best = inside[-1]
            break
    best.kept = True
    for element in elements[1:]:
        if element.parent is best.parent and best.points and not best.in_article:
            element.kept = element.kept or _belongs(element)
        element.kept = element.kept or element.parent.kept
    return " ".join(text for holder, text, _ in blocks if holder.kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and its code points ``n_chars``.

    Null or empty pages and pages without an article give an empty text;
    repeated rows stay. Markup that never ends runs to the end of the page.
    """
    def build():
        return lambda batch: {
            "page_id": batch.column("page_id"), "url": batch.column("url"),
            "text": [main_text(html) for html in texts_of(batch, "html")]}

    found = map_columns(pages.select("page_id", "url", "html"),
                        "page_id bigint, url string, text string", build)
    return found.withColumn("n_chars", F.length("text").cast("long"))
