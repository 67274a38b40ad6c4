"""Main text of web pages by minimum cut.

A page is cut into blocks of text. What is known of a block (its length, how much of
it is links, its element, the names around it) makes it cheap or dear to call it
content or boilerplate; these costs are the capacities of its edges to two terminals.
Blocks that follow each other or share a parent element are tied by further edges,
since content rarely alternates with boilerplate. The minimum cut, found by maximum
flow, is the labelling of least total cost.

Names of elements and classes are hints, not rules. Sites call the frame around a whole
page ``no-sidebar`` or put it into a form, so an element that holds most of a page's text
says nothing by a boilerplate name, and one with hints of both kinds says nothing either.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from proclens.llm.tables import read_table, with_fields

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|button|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Elements that hold further blocks, and those that are one block each.
CONTAINERS = frozenset(
    "html body div section article main nav header footer aside form fieldset ul ol dl table thead tbody tfoot tr"
    " blockquote figure details center menu dialog".split()
)
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption pre address hr figcaption summary legend label".split())

BOILERPLATE_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
CONTENT_ELEMENTS = frozenset("article main".split())
#: Words in class, id or role names that mark what surrounds the main text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs cookie cookies consent disclaimer footer menu nav"
    " navbar navigation newsletter notice pagination popup promo promotion related search share sharing sidebar"
    " social sponsor sponsored subscribe tags toolbar widget contentinfo complementary".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())

#: What names around a block add to its leaning towards content, by their hint.
CONTENT, BOILERPLATE, COMMENTS = 5, -10, -16
HINTS = {None: 0, "content": CONTENT, "boilerplate": BOILERPLATE, "comments": COMMENTS}
#: Share of a page's text, and paragraphs, beyond which an element is the page's frame, whatever
#: its name. Comments may well be longer than what they are about.
FRAME, FRAME_OF_COMMENTS, FRAME_PARAGRAPHS = 0.5, 0.8, 3
#: Elements that usually hold prose.
PROSE_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 pre figcaption".split())
#: Strength of the tie between neighbours, and between blocks of one parent.
FOLLOWS, SHARES_PARENT = 1, 2


@dataclass(slots=True)
class Element:
    """An element that holds blocks, the number of the one around it, and the characters outside links
    and paragraphs right within it."""

    outer: int
    hints: frozenset[str]
    free: int = 0
    paragraphs: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags and the number of its element.

    ``prose`` tells text in a paragraph or heading, or outside all elements; ``linked`` counts its characters in links.
    """

    text: str
    element: int
    linked: int
    prose: bool

    def leaning(self) -> int:
        """Cost of calling the block boilerplate, less that of calling it content, by its text alone."""
        if 2 * self.linked > len(self.text):
            return -4
        return min(8, len(self.text) // 25) + (1 if self.prose else -1)


def _hints(tag: str, attributes: str) -> frozenset[str]:
    """What an element's own tag and names say about its text."""
    names: set[str] = set()
    if attributes and tag not in ("html", "body"):
        for m in _NAMES.finditer(attributes):
            names.update(_WORDS.findall((m[1] or m[2] or m[3] or "").lower()))
    found = {
        "comments": names & COMMENT_NAMES,
        "boilerplate": tag in BOILERPLATE_ELEMENTS or names & BOILERPLATE_NAMES,
        "content": tag in CONTENT_ELEMENTS or names & CONTENT_NAMES,
        "header": tag == "header",
    }
    return frozenset(hint for hint, true in found.items() if true)


def page_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text in page order, without scripts, styles and other hidden parts, and their elements."""
    blocks: list[Block] = []
    elements = [Element(0, frozenset())]
    stack = [("", 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = leaf = 0
    in_link = False
    leaf_tag = ""

    def end_block() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            if text := " ".join((html.unescape(raw) if "&" in raw else raw).split()):
                element = leaf or stack[-1][1]
                blocks.append(Block(text, element, linked, leaf_tag in PROSE_ELEMENTS or len(stack) == 1))
                elements[element].paragraphs += leaf_tag == "p"
                elements[element].free += max(0, len(text) - linked)
            parts.clear()
        linked = 0

    # A tag left open at the end of a page is closed there, so that no search for its end runs in vain.
    page += ">"
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not m[3]:
            continue
        tag, closes = m[3].lower(), bool(m[2])
        if tag == "a":
            in_link = not closes
        elif tag == "br":
            parts.append(" ")
        elif tag in LEAVES:
            end_block()
            leaf, leaf_tag = 0, "" if closes else tag
            if m[4] and not closes and (hints := _hints(tag, m[4])):
                leaf = len(elements)
                elements.append(Element(stack[-1][1], hints))
        elif tag in CONTAINERS:
            end_block()
            leaf, leaf_tag, in_link = 0, "", False
            if not closes:
                opened[tag] += 1
                elements.append(Element(stack[-1][1], _hints(tag, m[4])))
                stack.append((tag, len(elements) - 1))
            elif opened[tag]:
                while True:
                    inner = stack.pop()[0]
                    opened[inner] -= 1
                    if inner == tag:
                        break
    parts.append(page[at:-1])
    end_block()
    return blocks, elements


def surroundings(elements: list[Element]) -> list[int]:
    """What its element and those around it add to a block's leaning. The innermost hint counts,
    but nothing within reader comments is content."""
    free, paragraphs = [e.free for e in elements], [e.paragraphs for e in elements]
    for k in range(len(elements) - 1, 0, -1):
        free[elements[k].outer] += free[k]
        paragraphs[elements[k].outer] += paragraphs[k]
    says: list[str | None] = [None]
    for k, element in enumerate(elements[1:], 1):
        outer, hints = says[element.outer], set(element.hints)
        if paragraphs[k] > FRAME_PARAGRAPHS:
            hints -= {"boilerplate", "header"} if free[k] > FRAME * free[0] else set()
            hints -= {"comments"} if free[k] > FRAME_OF_COMMENTS * free[0] else set()
        if "header" in hints and outer != "content":
            hints.add("boilerplate")
        if outer == "comments" or "comments" in hints:
            says.append("comments")
        elif ("boilerplate" in hints) != ("content" in hints):
            says.append("boilerplate" if "boilerplate" in hints else "content")
        else:
            says.append(outer)
    return [HINTS[hint] for hint in says]


def content_side(leanings: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the content terminal.

    A positive leaning is the capacity from the content terminal, a negative one
    that to the other terminal; ``ties`` are (node, node, capacity) both ways.
    Flow is pushed from each positive node to the nearest negative one that can
    still take it. Nodes from which none can be reached any more are cut off from
    the other terminal for good, so no search enters them again.
    """
    edges: list[list[int]] = [[] for _ in leanings]
    ends: list[int] = []
    room: list[int] = []
    for a, b, capacity in ties:
        edges[a].append(len(ends))
        edges[b].append(len(ends) + 1)
        ends += b, a
        room += capacity, capacity
    excess, content = list(leanings), [False] * len(leanings)
    for source in range(len(excess)):
        while excess[source] > 0 and not content[source]:
            came, queue, sink = {source: -1}, deque([source]), -1
            while queue and sink < 0:
                for edge in edges[queue.popleft()]:
                    node = ends[edge]
                    if room[edge] and node not in came and not content[node]:
                        came[node] = edge
                        queue.append(node)
                        if excess[node] < 0:
                            sink = node
                            break
            if sink < 0:
                for node in came:
                    content[node] = True
                break
            path, node = [], sink
            while node != source:
                path.append(came[node])
                node = ends[came[node] ^ 1]
            flow = min(excess[source], -excess[sink], *(room[e] for e in path))
            for edge in path:
                room[edge] -= flow
                room[edge ^ 1] += flow
            excess[source] -= flow
            excess[sink] += flow
    return content


def main_text(page: str) -> str:
    """Text of the blocks labelled as content, joined by one space."""
    blocks, elements = page_blocks(page)
    around = surroundings(elements)
    ties = [(k - 1, k, FOLLOWS) for k in range(1, len(blocks))]
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if block.element in last:
            ties.append((last[block.element], k, SHARES_PARENT))
        last[block.element] = k
    content = content_side([b.leaning() + around[b.element] for b in blocks], ties)
    return " ".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, and ``n_chars``, its code points, to every row.

    Null, empty and text-free pages have an empty text. Existing columns of
    these names are replaced.
    """
    kept = pages.drop("text", "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [main_text(h or "") for h in part.column(part.schema.get_field_index("html")).to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return kept.mapInArrow(extract, with_fields(kept, text=StringType())).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
