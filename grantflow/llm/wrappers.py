"""Main text of web pages by wrapper inference.

Pages of one host share a layout.  A wrapper is a union-free regular expression
over that layout: elements in order, text slots, and groups marked optional or
repeated.  It starts as the first page's own outline and is aligned with one
outline after another; elements that only one side has become optional, runs
of equal elements become repeated groups, and text becomes a slot.  Partial
wrappers are aligned in the same way, so a host of any size is worked on by
many tasks.  The wrapper's slots count text and link text over all pages of the
host, which tells where its articles are.  Elements whose names say menu, advert
or the like are set aside, unless the wrapper shows that they hold the articles.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.llm.tables import map_rows, saved

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<(/?)([a-zA-Z][^\s/>]*)[^>]*>?",
    re.S,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")

# Elements whose content is not page text.
RAW = frozenset("script style noscript template textarea title svg iframe object select option button".split())
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>]|$)[^>]*>?", re.I) for tag in RAW}
# Elements that hold blocks; only these form the outline.
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table tbody figure details dialog".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote figcaption address hr thead tfoot legend summary".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements, and words in a class, id or role, that mark what is not the article.
ASIDE_TAGS = frozenset("head nav header footer aside form dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer header notice notices alert cookie cookies consent popup modal newsletter subscribe subscription "
    "comment comments disqus reply replies related share sharing social login search widget pagination pager toolbar "
    "copyright".split())
COMMENT_WORDS = frozenset("comment comments reply replies disqus".split())
HEADER_WORDS = frozenset(("header",))
# Elements nested deeper only separate blocks, unless they are set aside; their text belongs to the element at this depth.
MAX_DEPTH = 200
# Starts the signature of an element that is set aside for its name.
ASIDE_MARK = "~"


class Element:
    """A containing element of a page: its signature, what it holds in order, and whether it is set aside."""

    __slots__ = ("aside", "header", "items", "signature", "tag")

    def __init__(self, tag: str, attributes: str = "") -> None:
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        label = " ".join(named.get(k, "") for k in ("class", "id", "role")).lower()
        words = set(re.findall(r"[a-z]+", label))
        hidden = bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes))
        self.tag = tag
        self.signature = " ".join([tag, *sorted(set(re.sub(r"\d+", "0", label).split()))])
        if tag in ("html", "body", "main"):
            self.aside = False
        elif tag == "article":
            self.aside = bool(words & COMMENT_WORDS)
        else:
            self.aside = tag in ASIDE_TAGS or bool(words & ASIDE_WORDS) or hidden
        if self.aside and tag != "head" and not hidden:
            self.signature = ASIDE_MARK + self.signature
        self.header = self.aside and (tag == "header" or words & ASIDE_WORDS == HEADER_WORDS)
        self.items: list[Element | tuple[str, str, bool]] = []  # elements and (kind, text, in a link)


def parse(page: str) -> Element:
    """The element tree of a page, tolerant of missing end tags and cut-off pages."""
    root = Element("html")
    stack, at, in_link = [root], 0, False
    below: list[str] = []  # open elements beyond the greatest depth
    while match := TOKEN.search(page, at):
        start = match.start()
        tag = (match[2] or match[5] or "").lower()
        closes = bool(match[1] or match[4])
        if start > at:
            stack[-1].items.append(("text", page[at:start], in_link))
        at = match.end()
        if not tag:
            continue
        if tag in RAW and not closes:
            # What looks like a tag in a script is none: only the element's own end tag counts.
            end = RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not closes
        elif tag == "br":
            stack[-1].items.append(("text", " ", False))
        elif tag in CONTAINERS:
            in_link = False
            if stack[-1].tag == "head" and not closes:
                stack.pop()
            if closes and tag in below:
                while below.pop() != tag:
                    pass
                stack[-1].items.append(("end", tag, False))
            elif closes:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == tag:
                        del stack[depth:]
                        below.clear()
                        break
            elif tag not in ("html", "body"):
                element = Element(tag, match[3] or "")
                if len(stack) > MAX_DEPTH and (stack[-1].aside or not element.aside):
                    below.append(tag)
                    stack[-1].items.append(("start", tag, False))
                else:
                    stack[-1].items.append(element)
                    stack.append(element)
        elif tag in BLOCKS:
            in_link = False
            if stack[-1].tag == "head":
                stack.pop()
            stack[-1].items.append(("end" if closes else "start", tag, False))
    if at < len(page):
        stack[-1].items.append(("text", page[at:], in_link))
    return root


def outline(element: Element) -> list:
    """An element as a wrapper node: [signature, mark, characters, link characters, children].

    Elements set aside for their names are included, for the host to judge.
    """
    chars = links = 0
    children = []
    for item in element.items:
        if isinstance(item, Element):
            if not item.aside or item.signature.startswith(ASIDE_MARK):
                children.append(outline(item))
        elif item[0] == "text" and (n := len(item[1].strip())):
            chars += n
            links += n * item[2]
            if not children or children[-1][0] != "#":
                children.append(["#", "", 0, 0, []])
    children = fold_repeats(children)
    return [element.signature, "", chars + sum(c[2] for c in children), links + sum(c[3] for c in children), children]


def fold_repeats(nodes: list) -> list:
    """Turn equal neighbours, and equal neighbouring groups of up to three elements, into repeated groups."""
    for width in (1, 2, 3):
        at = 0
        while at + 2 * width <= len(nodes):
            first, second = nodes[at : at + width], nodes[at + width : at + 2 * width]
            if [n[0] for n in first] == [n[0] for n in second]:
                nodes[at : at + 2 * width] = [
                    [both[0], "*" if "*" in both[1] else "+", *both[2:]] for both in map(align, first, second)]
            else:
                at += 1
    return nodes


def align(a: list, b: list) -> list:
    """The wrapper that covers both ``a`` and ``b``, two nodes of one signature."""
    left, right = a[4], b[4]
    children = []
    matcher = SequenceMatcher(None, [n[0] for n in left], [n[0] for n in right], autojunk=False)
    for kind, i, i_end, j, j_end in matcher.get_opcodes():
        if kind == "equal":
            children += [align(x, y) for x, y in zip(left[i:i_end], right[j:j_end])]
        else:  # on one side only: optional
            children += [[n[0], "*" if n[1] in ("+", "*") else "?", *n[2:]] for n in left[i:i_end] + right[j:j_end]]
    mark = "*" if {a[1], b[1]} & {"*"} or {a[1], b[1]} == {"?", "+"} else a[1] or b[1]
    return [a[0], mark, a[2] + b[2], a[3] + b[3], fold_repeats(children)]


def expression(node: list) -> str:
    """A wrapper as a readable regular expression."""
    inner = " ".join(map(expression, node[4]))
    return node[0] if node[0] == "#" else f"<{node[0]}>({inner}){node[1]}"


def without_aside(node: list, opened: set[str]) -> list:
    """A wrapper without the elements that are set aside, but for those of the ``opened`` signatures."""
    children = [without_aside(c, opened) for c in node[4] if not c[0].startswith(ASIDE_MARK) or c[0] in opened]
    chars, links = (node[k] - sum(c[k] for c in node[4]) + sum(c[k] for c in children) for k in (2, 3))
    return [node[0], node[1], chars, links, fold_repeats(children)]


def article_holders(wrapper: list) -> set[str]:
    """Signatures of elements that are set aside for their names but hold the articles.

    None where an article or main element is in plain view.  Else those around
    a main element, around an article element with more text than is in view,
    and those with nearly all text outside links, comments not counted, whose
    names only mention what they have ("has-sidebar") or that are forms.
    """

    def articles(node: list) -> float:
        """Most text outside links in an article element; infinite for a main element."""
        tag, text = node[0].split(" ")[0], node[2] - node[3]
        own = (float("inf") if tag == "main" else text) if tag in ("main", "article") and text > 0 else 0
        most = max([own, *map(articles, node[4])])
        return most if most == float("inf") or not is_comments(node) else 0

    def is_comments(node: list) -> bool:
        return not COMMENT_WORDS.isdisjoint(node[0].split(" "))

    def text_of(node: list) -> int:
        if is_comments(node):
            return 0
        return node[2] - node[3] - sum(c[2] - c[3] - text_of(c) for c in node[4])

    view = without_aside(wrapper, set())
    if articles(view):
        return set()
    in_view, total = view[2] - view[3], text_of(wrapper)
    opened: set[str] = set()

    def look(node: list) -> None:
        for child in node[4]:
            if child[0].startswith(ASIDE_MARK):
                tag, *names = child[0][len(ASIDE_MARK):].split(" ")
                wraps = (tag == "form" or tag not in ASIDE_TAGS) and ASIDE_WORDS.isdisjoint(names)
                if articles(child) <= in_view and not (wraps and text_of(child) >= max(1, 0.8 * total)):
                    continue
                opened.add(child[0])
            look(child)

    look(wrapper)
    return opened


def open_up(element: Element, opened: set[str]) -> None:
    """Treat the elements of these signatures as part of the page's text."""
    for item in element.items:
        if isinstance(item, Element):
            if item.signature in opened:
                item.aside = item.header = False
            open_up(item, opened)


def article_signature(wrapper: list) -> str:
    """The signature of the element that holds the articles.

    An article or main element where the layout has one with text; else the
    innermost element that has nearly all text outside links.
    """
    found: list[tuple[int, int, str]] = []

    def look(node: list) -> None:
        rank = ("main", "article").index(node[0].split(" ")[0]) + 1 if node[0].split(" ")[0] in ("main", "article") else 0
        if rank and node[2] > node[3]:
            found.append((rank, node[2] - node[3], node[0]))
        for child in node[4]:
            look(child)

    look(wrapper)
    if found:
        return max(found)[2]
    node = wrapper
    while best := max((c for c in node[4] if c[0] != "#"), key=lambda c: c[2] - c[3], default=None):
        if best[2] - best[3] < 0.8 * (node[2] - node[3]) or node[2] == node[3]:
            break
        node = best
    return node[0]


def blocks(element: Element) -> list[str]:
    """The text blocks of an element in page order, without what is set aside."""
    out, now = [], []

    def flush() -> None:
        text = " ".join(html.unescape("".join(now)).split())
        now.clear()
        if text:
            out.append(text)

    def walk(part: Element, only_headings: bool) -> None:
        heading = False
        flush()
        for item in part.items:
            if isinstance(item, Element):
                if not item.aside or item.header:
                    walk(item, only_headings or item.header)
            elif item[0] == "text":
                if heading or not only_headings:
                    now.append(item[1])
            else:
                flush()
                heading = item[0] == "start" and item[1] in HEADINGS
        flush()

    walk(element, False)
    return out


def main_text(page: str | None, signature: str | None = None, opened: Iterable[str] = ()) -> str:
    """The article of a page: blocks joined by an empty line.

    ``signature`` names the element that holds the articles in the page's
    host, and ``opened`` what is around it in spite of its name; a page without
    such an element is judged by its own outline.
    """
    root = parse(page or "")
    if opened := set(opened):
        open_up(root, opened)

    def find(node: Element, wanted: str) -> list[Element]:
        if node.signature == wanted:
            return [node]
        return [x for c in node.items if isinstance(c, Element) and not c.aside for x in find(c, wanted)]

    found = find(root, signature) if signature else []
    text = "\n\n".join(b for element in found for b in blocks(element))
    if text:
        return text
    wrapper = outline(root)
    opened |= article_holders(wrapper)
    open_up(root, opened)
    wanted = article_signature(without_aside(wrapper, opened))
    return "\n\n".join(b for element in find(root, wanted) for b in blocks(element))


def _page_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper per host over the pages of a task."""
    wrappers: dict[str, list] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            node = outline(parse(page))
            wrappers[host] = align(wrappers[host], node) if host in wrappers else node
    yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=object)


def _merge_wrappers(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper, *more = (json.loads(w) for w in sorted(rows["wrapper"]))
    for other in more:
        wrapper = align(wrapper, other)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(wrapper)]})


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        wrappers = [json.loads(w) for w in batch["wrapper"]]
        opened = [article_holders(w) for w in wrappers]
        nodes = [without_aside(w, o) for w, o in zip(wrappers, opened)]
        yield pd.DataFrame({"host": batch["host"], "expression": [expression(n) for n in nodes],
                            "signature": [article_signature(n) for n in nodes], "opened": [sorted(o) for o in opened]},
                           dtype=object)


def host_of(url_col: str = "url") -> Column:
    """Host part of a URL, lower-case; a null or odd URL belongs to the host ''."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per host: the wrapper as an ``expression``, the ``signature`` of the element with its articles, and what is ``opened``."""
    rows = pages.select(host_of(url_col).alias("host"), F.col(html_col).alias("html")).where("html IS NOT NULL")
    schema = "host string, wrapper string"
    partial = rows.mapInPandas(_page_wrappers, schema).withColumn("part", F.pmod(F.hash("wrapper"), F.lit(64)))
    merged = partial.groupBy("host", "part").applyInPandas(_merge_wrappers, schema)
    merged = merged.groupBy("host").applyInPandas(_merge_wrappers, schema)
    return merged.mapInPandas(_describe, "host string, expression string, signature string, opened array<string>")


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["text"] = [main_text(page, signature, () if opened is None else opened)
                         for page, signature, opened in zip(batch["html"], batch["signature"], batch["opened"])]
        yield batch[["page_id", "url", "text"]]


def extract_articles(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; empty for a null or empty page.

    Repeated rows each get their own line; other columns are not read.  The
    table of hosts is written first, so Spark knows its size when it chooses
    between a broadcast and a shuffled join.
    """
    hosts = saved(infer_wrappers(pages, url_col, html_col).select("host", "signature", "opened"), "wrappers")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(url_col).alias("host"))
    known = rows.join(hosts, "host", "left").select("page_id", "url", "html", "signature", "opened")
    return map_rows(known, _extract, "page_id string, url string, text string", "page_id")
