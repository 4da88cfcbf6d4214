"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text at its block-level tags. A linear classifier rates
each block from its place in the page, its length and its links; the rating is the
capacity of an edge to the source (content) or to the sink (boilerplate). Neighbouring
blocks are joined by smoothness edges, stronger within one parent element. The
minimum cut separates content from boilerplate, so a short line within an article
stays and a long notice within a footer goes.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from graphloom.llm.text import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
# Elements whose content is no text of the page, each with the pattern of its end.
_HIDDEN = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*)?>", re.IGNORECASE)
    for name in "script style noscript template title svg iframe object textarea select button".split()
}
_NAMES = re.compile(r"(?<![\w:-])(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
# Signs of scripts that put no space between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese.
_UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)
_ENDS = ".!?:;\"'”»…。．｡！？：；」』।။៕។།"

# Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements and names (class, id, role or label) that mark what is no article, or what is one.
ASIDE_TAGS = set("aside dialog footer form menu nav".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer discussion disqus footer form login menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promoted promotion recommended related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Of these, the names of what holds articles of its own below the page's article.
LATER_WORDS = set(
    "comment comments discussion disqus promo promoted promotion recommended related replies reply respond "
    "sponsor sponsored".split()
)
# Words that say nothing by themselves; a name of these and of ASIDE_WORDS only is a mark.
PLAIN_WORDS = set(
    "area articles bar block body bottom box buttons container content entries first global icons inner item js left "
    "links list main outer page posts primary recent right second secondary section site slot top wrap wrapper".split()
)
MAIN_TAGS = {"article", "main"}
MAIN_WORDS = set("article articlebody content entry main post story".split())


@dataclass
class Block:
    text: str
    parent: int  # number of the element that holds the block and its siblings
    aside: bool
    main: bool
    article: bool  # within an element of MAIN_TAGS
    linked: int = 0


def _named(attributes: str) -> tuple[set[str], bool]:
    """The ASIDE_WORDS of the names that consist of such words, and whether a name is one of MAIN_WORDS.

    A name counts as a whole: ``site-footer`` marks a footer, ``has-sidebar`` marks nothing.
    """
    marks: set[str] = set()
    main = False
    for kind, value in _NAMES.findall(attributes):
        value = value.strip("\"'").lower()
        for name in [value] if kind.lower() == "aria-label" else value.split():
            words = set(_WORD.findall(name))
            if words <= ASIDE_WORDS | PLAIN_WORDS:
                marks |= words & ASIDE_WORDS
            main = main or bool(words & MAIN_WORDS)
    return marks, main


@dataclass
class _Element:
    tag: str
    number: int
    above: _Element | None = None
    shut: bool = False  # within an element of ASIDE_TAGS
    main: bool = False
    marks: set[str] = field(default_factory=set)
    aside: bool = False
    article: bool = False
    holds: bool = False  # other elements with text of their own


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; markup that is left open or closed twice is put up with."""
    found: list[tuple[_Element, str, int]] = []
    elements = [_Element("", 0)]  # by number
    stack = elements[:]
    pieces: list[str] = []
    linked, in_link, at, main_seen = 0, False, 0, False
    endless: set[str] = set()

    def close() -> None:
        nonlocal linked, pieces
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            found.append((stack[-1], text, min(linked, len(text))))
        pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) if in_link else 0

    while tag := _MARKUP.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        slash, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if name in _HIDDEN and not slash and name not in endless and not (name == "svg" and attributes.endswith("/")):
            if end := _HIDDEN[name].search(page, at):
                at = end.end()
            elif name in ("script", "style"):
                at = len(page)
            else:  # never closed: what follows is the page's own text
                endless.add(name)
        if name == "a":
            in_link = not slash
        elif name == "br":
            pieces.append(" ")
        if name not in BLOCKS:
            continue
        close()
        in_link = False
        if slash:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == name), 0)
            del stack[depth or len(stack) :]
            continue
        if name in MAIN_TAGS:  # what is open beside an article has ended
            while stack[-1].shut and not stack[-1].main:
                stack.pop()
        elif stack[-1].tag == "p" or (name == "li" and stack[-1].tag == "li"):
            stack.pop()
        if name == "hr":
            continue
        above = stack[-1]
        marks, main = _named(attributes) if attributes else (set(), False)
        page_head = name == "header" and not above.main
        shut = above.shut or name in ASIDE_TAGS or page_head
        main = above.main or name in MAIN_TAGS or main
        stack.append(_Element(name, len(elements), above, shut, main, set() if name == "body" else marks))
        elements.append(stack[-1])
        stack[-1].article = above.article or name in MAIN_TAGS
        above.holds = True
        if name in MAIN_TAGS:  # names do not mark an article nor what holds it, unless it is a comment or the like
            for element in stack:
                element.marks &= LATER_WORDS if main_seen and name == "article" else set()
            main_seen = True
    add(page[at:])
    close()
    for element in elements[1:]:
        element.aside = element.shut or bool(element.marks) or element.above.aside
    return [
        Block(text, (own if own.holds or not own.above else own.above).number, own.aside, own.main, own.article, linked)
        for own, text, linked in found
    ]


def rating(block: Block) -> float:
    """Above 0 for what looks like content, below 0 for boilerplate."""
    words = block.text.count(" ") + 1
    if not block.text.isascii():  # about two signs make a word
        words += len(_UNSPACED.findall(block.text)) // 2
    score = -1.0 + min(words, 40) / 10 + 3.0 * block.main - 8.0 * block.aside
    score -= (2.0 if block.article else 4.0) * block.linked / len(block.text)
    return score + 0.5 * (block.text[-1] in _ENDS)


def minimum_cut(ratings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least cost: the size of each rating that is gone against, and the weight
    of each edge between unlike labels. Found by augmenting paths from source to sink."""
    supply = [max(r, 0.0) for r in ratings]
    demand = [max(-r, 0.0) for r in ratings]
    room: list[dict[int, float]] = [{} for _ in ratings]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    while True:
        came = {k: -1 for k, s in enumerate(supply) if s > 1e-12}
        queue, end = deque(came), -1
        while queue:
            node = queue.popleft()
            if demand[node] > 1e-12:
                end = node
                break
            for to, left in room[node].items():
                if left > 1e-12 and to not in came:
                    came[to] = node
                    queue.append(to)
        if end < 0:
            return [k in came for k in range(len(ratings))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min([supply[path[-1]], demand[end], *(room[a][b] for b, a in zip(path, path[1:]))])
        supply[path[-1]] -= flow
        demand[end] -= flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The blocks labelled as content, joined by line feeds; empty for a page without any."""
    found = blocks(page or "")
    edges = []
    last_of: dict[tuple[int, bool], int] = {}  # siblings that are marked alike
    for k, block in enumerate(found):
        if k:
            edges.append((k - 1, k, 0.4 if block.aside == found[k - 1].aside else 0.05))
        siblings = (block.parent, block.aside)
        if siblings in last_of:
            edges.append((last_of[siblings], k, 0.8))
        last_of[siblings] = k
    kept = minimum_cut([rating(b) for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(read_table(spark, base_dir, "pages"))
