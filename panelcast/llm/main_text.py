"""Main text of web pages, without the template that a site repeats around it.

The subtrees of each page's element tree are hashed and counted per host. A subtree
that recurs on many different pages of its host is part of the site's template and is
deleted; copies of a page count once. Menus and boxes whose words change from page to
page are recognised by their structure: the elements and their names, without text and
link targets.
What is left is read without elements that are never main text by their kind or
name, and from the page's article where it marks one.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import saved, sized
from panelcast.session import ship_package

_words = lambda text: frozenset(text.split())
EMPTY = _words("area base br col embed hr img input link meta param source track wbr")
INLINE = _words("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                "q s samp small span strike strong sub sup time tt u var wbr")
RAW = _words("script style textarea title xmp")
CONTENT = _words("article main")
#: Elements that close an open one of their own group when they begin.
SIBLINGS = [_words("p"), _words("li"), _words("dt dd"), _words("td th"), _words("tr"), _words("option")]
NEVER_TEXT = _words("aside audio button canvas dialog embed footer form head iframe input menu nav noscript "
                    "object script select style svg template textarea title video")
#: Names in class, id or role that mark an element as something other than main text.
#: A compound like cookie-notice does so if all its words are among them.
OTHER_NAMES = _words("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                     "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
                     "notice popup promo promotion related share sharing sidebar social sponsor sponsored "
                     "subscribe teaser")

#: Blocks that hold running text.
TEXT_BLOCKS = _words("blockquote dd dt h1 h2 h3 h4 h5 h6 p pre td th")

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile("[a-z]+")
_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)"


@dataclass
class Element:
    """An element of a page: its place in the source, and the element around it."""

    tag: str
    start: int
    above: Element | None
    other: bool  #: never main text by its kind
    named: bool  #: marked by a name as something other than main text
    content: bool  #: inside an article
    names: str = ""  #: the words of its class, id and role
    end: int = -1
    removed: bool = field(default=False)


def _has_other_name(tag: str, attributes: str, content: bool) -> bool:
    """Whether an element's names say that it isn't main text.

    A heading, paragraph or the like is named for what it says, and inside an article a
    header has its title.
    """
    if tag in TEXT_BLOCKS:
        return False
    names = (_WORD.findall(n) for x in _NAMES.findall(attributes) for n in x.lower().split())
    others = OTHER_NAMES - {"header", "masthead"} if content else OTHER_NAMES
    return any(words and others.issuperset(words) for words in names)


def _clear_layout(elements: list[Element]) -> None:
    """Don't hide the page's main element and first article, nor what is around them, for their names.

    There they speak of the layout. Later articles can be comments or teasers. Nor is a form
    hidden that such an element is in, or that is most of the page.
    """
    main = next((e for e in elements if e.tag == "main"), None)
    inside = main or elements[0]
    article = next((e for e in elements if e.tag == "article" and inside.start <= e.start < inside.end), None)
    for e in (main, article):
        while e:
            e.named, e.other, e = False, e.other and e.tag != "form", e.above
    for e in elements:
        if e.tag == "form" and 2 * (e.end - e.start) > elements[0].end:
            e.other = False


def parse(html: str) -> tuple[list[Element], list[tuple[int, int, Element, bool]]]:
    """The elements of a page, and its pieces of text.

    A piece has its start and end, the element it is in, and whether a block begins
    with it. Missing end tags are filled in as far as text needs it.
    """
    top = Element("", 0, None, False, False, False)
    elements, pieces, open_, at, fresh, raw = [top], [], [top], 0, True, None

    def close(count: int, end: int) -> None:
        for e in open_[count:]:
            e.end = end
        del open_[count:]

    for m in _TAG.finditer(html):
        if raw and not (m[1] and m[2].lower() == raw) or m.start() < at:
            continue
        if m.start() > at and not raw:
            pieces.append((at, m.start(), open_[-1], fresh))
            fresh = False
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag == "br":
            pieces.append((-1, -1, open_[-1], fresh))
            continue
        fresh = fresh or tag not in INLINE
        if m[1]:
            raw = None
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
            if depth:
                close(depth, m.end())
            continue
        if tag in EMPTY:
            continue
        group = next((g for g in SIBLINGS if tag in g), None)
        if group or tag not in INLINE:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag in (group or ()) or open_[k].tag == "p":
                    close(k, m.start())
                    break
                if open_[k].tag not in INLINE:
                    break
        above = open_[-1]
        other = tag in NEVER_TEXT or tag == "header" and not above.content
        named = tag not in ("html", "body") and _has_other_name(tag, m[3], above.content)
        names = " ".join(_WORD.findall(" ".join(_NAMES.findall(m[3])).lower())) if m[3] else ""
        open_.append(Element(tag, m.start(), above, other, named, above.content or tag in CONTENT, names))
        elements.append(open_[-1])
        if tag in RAW:
            raw = tag
    if at < len(html) and not raw:
        pieces.append((at, len(html), open_[-1], fresh))
    close(0, len(html))
    _clear_layout(elements)
    return elements, pieces


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _key(html: str, e: Element) -> int:
    return _hash(html[e.start:e.end].encode("utf-8", "replace"))


def _may_be_template(e: Element, size: int) -> bool:
    """Whether an element could be template: not a paragraph of the article, nor most of the page."""
    return (e.above is not None and e.tag not in INLINE and e.tag not in ("html", "head", "body", *CONTENT)
            and not (e.content and any(e.tag in g for g in (*SIBLINGS, _words("h1 h2 h3 h4 h5 h6 blockquote pre"))))
            and 3 * (e.end - e.start) < size)


def _slots(elements: list[Element], pieces: list[tuple[int, int, Element, bool]], size: int) -> dict[int, int]:
    """Hashes of the structure of menus and small boxes outside the article, by the element's id.

    A menu's text is mostly links. A box has a name, no heading or paragraph, less than a tenth of
    the page's text, and a structure that the page has only once, as parts of a story recur.
    Repeated parts count once, so menus of different length are alike.
    """
    text = dict.fromkeys(map(id, elements), 0)
    links, blocks, inside = text.copy(), text.copy(), {id(e): [] for e in elements}
    for start, end, e, _ in pieces:
        text[id(e)] += end - start
    shapes = {}
    for e in reversed(elements):  # an element comes after the one around it
        k = id(e)
        links[k] = text[k] if e.tag == "a" else links[k]
        shapes[k] = _hash(f"{e.tag} {e.names} {sorted(set(inside[k]))}".encode())
        if e.above is not None:
            above = id(e.above)
            text[above] += text[k]
            links[above] += links[k]
            blocks[above] += blocks[k] + (e.tag in TEXT_BLOCKS or e.tag in CONTENT)
            inside[above].append(shapes[k])
    times = Counter(shapes.values())
    whole = text[id(elements[0])]

    def is_slot(e: Element) -> bool:
        k = id(e)
        if e.content or e.tag in TEXT_BLOCKS or not text[k] or not _may_be_template(e, size):
            return False
        return 2 * links[k] > text[k] or bool(e.names) and not blocks[k] and 10 * text[k] < whole and times[shapes[k]] == 1

    return {id(e): shapes[id(e)] for e in elements if is_slot(e)}


def subtree_keys(html: str | None) -> list[int]:
    """Distinct hashes of the page's subtrees that could be template, by content and by structure."""
    html = html or ""
    elements, pieces = parse(html)
    return sorted({_key(html, e) for e in elements if _may_be_template(e, len(html))}
                  | set(_slots(elements, pieces, len(html)).values()))


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page, its blocks parted by an empty line.

    ``template`` has the hashes of the subtrees to delete.
    """
    html = html or ""
    elements, pieces = parse(html)
    if template:
        slots = _slots(elements, pieces, len(html))
        for e in elements:
            e.removed = slots.get(id(e)) in template or _may_be_template(e, len(html)) and _key(html, e) in template
    hidden: dict[int, bool] = {}
    for e in elements:  # an element comes after the one around it
        above = e.above is not None and hidden[id(e.above)]
        hidden[id(e)] = above or e.other or e.named or e.removed
    blocks = {True: [], False: []}
    for content in blocks:
        parts, waiting = [], False
        for start, end, element, fresh in pieces:
            waiting = waiting or fresh
            if hidden[id(element)] or content and not element.content:
                continue
            if waiting:
                blocks[content].append(parts := [])
                waiting = False
            parts.append(html[start:end] if start >= 0 else " ")
    found = ([t for p in blocks[c] if (t := " ".join(unescape("".join(p)).split()))] for c in blocks)
    return "\n\n".join(next(filter(None, found), []))


def _template_keys(pages: DataFrame, min_pages: int) -> DataFrame:
    """``id`` and ``template``, the recurring subtrees of each page that has any."""
    @F.arrow_udf("array<long>")
    def keys(html: pa.Array) -> pa.Array:
        return pa.array([subtree_keys(x) for x in html.to_pylist()], pa.list_(pa.int64()))

    rows = saved(pages.select("id", "host", F.xxhash64("html").alias("content"), keys(F.col("html")).alias("keys")),
                 "page-subtrees")
    each = rows.select("id", "host", F.explode("keys").alias("key"))
    different = rows.groupBy("host", "content").agg(F.first("keys").alias("keys"))
    recurring = (different.select("host", F.explode("keys").alias("key")).groupBy("host", "key")
                 .agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).select("host", "key"))
    recurring = saved(recurring, "page-templates")
    return (each.join(sized(recurring), ["host", "key"]).groupBy("id")
            .agg(F.collect_set("key").alias("template")))


def extract(pages: DataFrame, html: str = "html", url: str = "url", id_column: str = "page_id",
            min_pages: int = 10) -> DataFrame:
    """Every page's id, url and main ``text``.

    Subtrees that recur on at least ``min_pages`` pages of a host with different
    content are deleted, and so are menus and small boxes whose structure does. Null and empty pages have an empty text. Pages whose url
    has no host form one host. Rows that repeat an id each come back. An empty table
    gives an empty result.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _HOST, 1))
    template = saved(_template_keys(pages.select(F.col(id_column).alias("id"), host.alias("host"),
                                                 F.col(html).alias("html")), min_pages), "page-deletions")

    @F.arrow_udf("string")
    def text(html: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(h, frozenset(t or ())) for h, t in zip(html.to_pylist(), template.to_pylist())],
                        pa.string())

    rows = pages.select(F.col(id_column).alias("page"), F.col(url).alias("url"), F.col(html).alias("html"))
    return rows.join(sized(template), F.col("page") == F.col("id"), "left").select(
        F.col("page").alias(id_column), F.col("url").alias(url), text(F.col("html"), F.col("template")).alias("text"))
