"""The main text of web pages by tag-path ratios.

A page's text is cut into blocks, each with the path of tags from the root down to it. Blocks on one path
are alike in kind: the paragraphs of an article, the items of a menu. For each path the text and the
punctuation per block are added up, smoothed over neighbouring paths and multiplied; paths above the
page's threshold are content. The smallest part of the page that holds nearly all of the content is the
article, and everything in it is kept in page order, short blocks too, except what is marked as something
else: menus, adverts, notices, forms, comments. The name of an element doesn't count as such a mark where
the element holds the article, as the wrapper of a page "with sidebar" does.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.llm.text import send_small_batches

#: Tags that don't start or end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output picture progress q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no text of the page, or not of its article.
NO_TEXT = frozenset("script style noscript template head title iframe object svg math canvas audio video textarea select datalist".split())
RAW = frozenset("script style textarea title iframe noscript".split())
BESIDE = frozenset("nav footer aside form button dialog menu fieldset".split())
#: Parts that hold an article, but are no block of text themselves.
CONTAINERS = frozenset("html body div section main article center table tbody tr td header".split())
#: What a start tag ends if it is open: a paragraph ends before any block, an item before the next one.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Words in a class, id or role that mark something beside the article.
MARKS = frozenset(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert popup modal overlay "
    "sidebar aside widget widgets menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar footer masthead topbar comment comments disqus replies "
    "respond share sharing social related recommended recommendations newsletter subscribe subscription signup login search complementary contentinfo".split()
)
#: Beside one of these, such a word tells what the element has or lacks, not what it is.
HAVING = frozenset("has have with no without".split())
PUNCTUATION = re.compile(r"[.,;:!?。、،؟…]")
#: The article holds at least this part of the content's text.
NEARLY_ALL = 0.8
#: Tags nested deeper, which browsers don't follow either, don't open a part of their own.
DEEPEST = 512

#: Outside quotes a tag ends before the next one starts, so a page full of plain < signs is read once only.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>", re.S)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=[\s/]|$)", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class _Element:
    tag: str
    path: int
    beside: bool
    silent: bool
    parent: _Element | None
    depth: int = 0
    in_article: bool = False
    #: The outermost article that the element is in, and the elements around it, or itself, that are named as beside.
    article: _Element | None = None
    named: tuple[_Element, ...] = ()
    is_named: bool = False
    chars: float = 0.0
    children: list[_Element] = field(default_factory=list)


def _marks(attributes: str) -> tuple[bool, bool]:
    """Whether attributes hide an element, and whether they name it as something beside the article."""
    hidden = named = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        hidden |= name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and bool(re.search(r"display\s*:\s*none", value))
        if name in ("class", "id", "role"):
            words = ({w.lower() for w in _WORDS.findall(v)} for v in value.split())
            named |= any(w & MARKS and not w & HAVING for w in words)
    return hidden, named


def blocks(page: str) -> tuple[_Element, list[tuple[_Element, str]]]:
    """The root element, and the page's blocks of text in order, each with the element it is in."""
    root = _Element("", 0, False, False, None)
    at, found, parts, start = root, [], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((at, text))

    def block_of(element: _Element) -> _Element:
        while element.tag in INLINE and element.parent:
            element = element.parent
        return element

    def close(tags: tuple[str, ...], within: frozenset[str]) -> _Element:
        element = at
        while element.parent and element.tag not in tags:
            if element.tag in within:
                return at
            element = element.parent
        return element.parent or at

    position = 0
    while token := _TOKEN.search(page, position):
        if not at.silent:
            parts.append(page[start : token.start()])
        start = position = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            current, at = at, block_of(at)
            flush()
            at = current
        elif tag == "br" and not at.silent:
            parts.append(" ")
        if token[1]:
            at = close((tag,), frozenset())
            continue
        if tag not in INLINE:
            at = close(("p",), CONTAINERS)
        if tag in ENDS:
            at = close(ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        if tag in VOID or at.depth >= DEEPEST and tag not in NO_TEXT:
            continue
        hidden, named = _marks(token[3]) if tag not in ("html", "body", "main", "article") and token[3].strip() else (False, False)
        beside = at.beside or hidden or tag in BESIDE or tag == "header" and not at.in_article
        path = at.path if tag in INLINE else hash((at.path, tag))
        element = _Element(tag, path, beside, at.silent or tag in NO_TEXT, at, at.depth + 1, at.in_article or tag in ("article", "main"))
        element.article = at.article or (element if tag in ("article", "main") else None)
        element.is_named, element.named = named, (*at.named, element) if named else at.named
        if tag not in INLINE:
            at.children.append(element)
        if tag in RAW:  # nothing in it is a tag but its end
            end = re.compile(rf"</{re.escape(tag)}\b[^<>]*+>", re.I).search(page, position)
            start = position = end.end() if end else len(page)
            continue
        at = element
    if not at.silent:
        parts.append(page[start:])
    at = block_of(at)
    flush()
    return root, found


def content_paths(found: list[tuple[_Element, str]]) -> set[int]:
    """The paths whose smoothed text and punctuation per block reach the page's mean."""
    text, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for element, block in found:
        text[element.path] += len(block)
        marks[element.path] += len(PUNCTUATION.findall(block))
        count[element.path] += 1
    paths = list(count)
    per_block = np.array([[text[p] / count[p], marks[p] / count[p] + 1] for p in paths])
    around = np.pad(per_block, ((1, 1), (0, 0)), mode="edge")
    fused = (0.1 * around[:-2] + 0.8 * per_block + 0.1 * around[2:]).prod(axis=1)
    return {p for p, score in zip(paths, fused, strict=True) if score >= fused.mean()}


def outside_named(found: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """The blocks that are in no element named as beside the article.

    A name doesn't count if the element holds the page's longest article and less text is outside such
    elements, or if it holds most of that article, or of the content of a page without one, and hardly any
    of it is outside.
    """
    if not any(element.named for element, _ in found):
        return found
    content = [(element, len(block)) for element, block in found]

    def named(element: _Element) -> _Element | None:
        return next((e for e in element.named if e.is_named), None)

    def held() -> Counter[_Element | None]:
        sums: Counter[_Element | None] = Counter()
        for element, n in content:
            sums[named(element)] += n
        return sums

    articles: Counter[_Element] = Counter()
    for element, n in content:
        if element.article:
            articles[element.article] += n
    if articles:
        (longest, n), *_ = articles.most_common(1)
        if n > held()[None]:
            for element in longest.named:
                element.is_named = False
    if articles and not named(longest):
        content = [(element, n) for element, n in content if element.article is longest]
    else:
        paths = content_paths(found)
        content = [(element, len(block)) for element, block in found if element.path in paths]
    total = sum(n for _, n in content)
    while (sums := held())[None] < (1 - NEARLY_ALL) * total:
        most, n = max(((e, n) for e, n in sums.items() if e), key=lambda x: x[1])
        if n <= total / 2:
            break
        most.is_named = False
    return [x for x in found if not named(x[0])]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, an empty line between them; empty if there is none."""
    root, found = blocks(page or "")
    wanted = outside_named([x for x in found if not x[0].beside])
    if not wanted:
        return ""
    paths = content_paths(wanted)
    total = 0.0
    for element, block in wanted:
        if element.path in paths:
            total += len(block)
            above: _Element | None = element
            while above:
                above.chars += len(block)
                above = above.parent
    article = root
    while article.tag not in ("article", "main"):
        inner = max((c for c in article.children if c.tag in CONTAINERS), key=lambda c: c.chars, default=None)
        if inner is None or inner.chars < NEARLY_ALL * total:
            break
        article = inner

    def inside(element: _Element | None) -> bool:
        while element and element is not article:
            element = element.parent
        return element is article

    return "\n\n".join(block for element, block in wanted if inside(element))


def extract_text(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with each page's main text in column ``into``, which replaces one of that name.

    The whole page is read; a null or empty one, or one without an article, gives an empty text.
    """

    send_small_batches(pages.sparkSession)

    def extracted(column: Column) -> Column:
        @F.arrow_udf("string")
        def text(found: pa.Array) -> pa.Array:
            return pa.array([main_text(p.as_py()) for p in found], pa.string())

        return text(column)

    return pages.withColumn(into, extracted(F.col(page)))
