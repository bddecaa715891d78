"""Main text of web pages by tag-path ratios.

A page's text is cut into blocks, each with its path of tags from the root. Over all
blocks of a path, text length and punctuation are averaged, smoothed along the page and
fused into one score; paths above the page's mean score hold its content. The smallest
element around most of that content is the article, and its blocks are the main text.
Elements for something else (menus, footers) never take part. Neither do parts whose
class, id or role names them so (notices, adverts) and forms, unless they hold most of the
text: such words also stand for a layout or a topic, as in "with-sidebar", and some pages lie in
a form as a whole. Readers' comments are left out however long they are, if there is anything else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is not text of the page, skipped up to their end tag.
RAW = "script|style|noscript|template|textarea|iframe|svg|select|title"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    rf"|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that run on within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var wbr td th link meta".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends.
ALONE = frozenset("p li dt dd tr option h1 h2 h3 h4 h5 h6".split())
BESIDE = frozenset("nav footer aside head menu dialog button".split())
#: Words in class, id or role that mark a part as something other than the article.
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent"
    " gdpr notice notices popup modal overlay sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs"
    " comment comments disqus respond replies share sharing social related recommended newsletter subscribe signup"
    " login search footer contentinfo widget toolbar pagination pager hidden".split()
)
#: How the class or id of the readers' comments, or of one of them, begins.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|commentlist|disqus|respond|replies|reply)(?![a-z])", re.IGNORECASE)
#: Characters in paragraphs that are enough for an article, and the least length of such a paragraph.
LEAST_PROSE, PARAGRAPH = 100, 40
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
ARTICLES = ("article", "main")
#: Share of a page's text from which its longest article element counts as the article.
LEAST_ARTICLE = 0.1


@dataclass
class Block:
    """A run of text: its elements from the root and the text with white space folded."""

    path: tuple[str, ...]
    text: str


class Element(NamedTuple):
    """An open element: tag, its name in a path and what it lies in."""

    tag: str
    name: str
    #: Whether it lies in an element that is never part of the article.
    beside: bool
    #: Where the parts around it begin that are named as something else.
    parts: tuple[int, ...]
    #: Where the closest article element begins.
    article: int | None
    #: In how many parts for readers' comments it lies.
    comments: int


ROOT = Element("", "", False, (), None, 0)


def blocks(html: str) -> list[Block]:
    """Blocks of text of a page, in page order, without parts beside the article."""
    stack: list[Element] = []
    found: list[tuple[Block, Element]] = []
    text: list[str] = []

    def flush() -> None:
        around = stack[-1] if stack else ROOT
        if text and not around.beside and (folded := " ".join(unescape("".join(text)).split())):
            found.append((Block(tuple(e.name for e in stack), folded), around))
        text.clear()

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            text.append(html[at : m.start()])
        at = m.end()
        if not (tag := m[3]):
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag in ("br", "td", "th", "img"):
                text.append(" ")
            continue
        flush()
        if m[2]:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if place is not None:
                del stack[place:]
        elif tag not in VOID:
            if tag in ALONE:
                place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in ALONE or stack[i].tag in ("ul", "ol", "dl", "table", "div")), None)
                if place is not None and stack[place].tag in ALONE and (stack[place].tag == tag or stack[place].tag == "p"):
                    del stack[place:]
            elif stack and stack[-1].tag == "p":
                stack.pop()
            stack.append(_element(tag, m[4], stack, m.start()))
    if at < len(html):
        text.append(html[at:])
    flush()
    found = _without_comments(found)
    dropped = _parts_beside(found)
    return [block for block, around in found if dropped.isdisjoint(around.parts)]


def _without_comments(found: list[tuple[Block, Element]]) -> list[tuple[Block, Element]]:
    """The blocks in as few parts for comments as leave enough prose for an article; all if none do."""
    for most in sorted({around.comments for _, around in found}):
        rest = [(block, around) for block, around in found if around.comments <= most]
        if sum(len(block.text) for block, _ in rest if len(block.text) >= PARAGRAPH) >= LEAST_PROSE:
            return rest
    return found


def _parts_beside(found: list[tuple[Block, Element]]) -> set[int]:
    """Parts named as something else that hold at most half of the longest article element's text.

    Where no such element has ``LEAST_ARTICLE`` of the page's text, the whole page counts instead.
    """
    if not any(around.parts for _, around in found):
        return set()
    articles: dict[int | None, int] = {}
    for block, around in found:
        articles[around.article] = articles.get(around.article, 0) + len(block.text)
    total = sum(articles.values())
    articles.pop(None, None)
    longest = max(articles, key=articles.__getitem__, default=None)
    if longest is not None and articles[longest] < LEAST_ARTICLE * total:
        longest = None
    held: dict[int, int] = {}
    for block, around in found:
        for part in around.parts:
            held[part] = held.get(part, 0) + (len(block.text) if longest in (None, around.article) else 0)
    return {part for part, length in held.items() if 2 * length <= (total if longest is None else articles[longest])}


def _element(tag: str, attributes: str, stack: list[Element], at: int) -> Element:
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    within = any(e.tag in ARTICLES for e in stack)
    _, _, beside, parts, article, comments = stack[-1] if stack else ROOT
    if tag not in ("html", "body", "main"):
        beside |= tag in BESIDE or bool(attributes and HIDDEN.search(attributes))
        beside |= tag == "header" and not within
        comments += COMMENTS.search(names) is not None
        if tag == "form" or tag != "article" and not BESIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names.lower())):
            parts = (*parts, at)
    return Element(tag, f"{tag}.{names}" if names else tag, beside, parts, at if tag == "article" else article, comments)


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; empty if there is none."""
    nodes = blocks(html or "")
    if not nodes:
        return ""
    sums: dict[tuple[str, ...], list[int]] = {}
    for node in nodes:
        length, marks, count = sums.get(node.path, (0, 0, 0))
        sums[node.path] = [length + len(node.text), marks + len(PUNCTUATION.findall(node.text)), count + 1]
    ratios = [(sums[n.path][0] / sums[n.path][2]) * (1 + sums[n.path][1] / sums[n.path][2]) for n in nodes]
    padded = [ratios[0], *ratios, ratios[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]
    fused: dict[tuple[str, ...], float] = {}
    for node, score in zip(nodes, smooth, strict=True):
        fused[node.path] = fused.get(node.path, 0.0) + score / sums[node.path][2]
    least = 0.5 * sum(smooth) / len(smooth)
    content = {path for path, score in fused.items() if score >= least}

    mass: dict[tuple[str, ...], int] = {}
    for path in content:
        for depth in range(len(path) + 1):
            mass[path[:depth]] = mass.get(path[:depth], 0) + sums[path][0]
    around = max((p for p, m in mass.items() if m >= 0.7 * mass[()] and not _is_leaf(p)), key=len)
    for depth, name in enumerate(around):
        if name.split(".")[0] in ARTICLES:
            around = around[: depth + 1]
            break
    whole = bool(around) and around[-1].split(".")[0] not in ("html", "body")
    return "\n".join(
        n.text for n in nodes if n.path[: len(around)] == around and (whole or n.path in content or _is_heading(n.path))
    )


def _is_leaf(path: tuple[str, ...]) -> bool:
    return bool(path) and path[-1].split(".")[0] in ALONE


def _is_heading(path: tuple[str, ...]) -> bool:
    return bool(path) and re.match(r"h[1-6]\b", path[-1]) is not None


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without an article, has empty text. Repeated rows and null
    ids are kept; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    pages = pages.select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
