"""Main text of web pages by minimum cut.

A page is cut into blocks of text.  Each block has a cost for being labelled
content and one for being labelled boilerplate, from what its elements say about
themselves and from its length and links.  Neighbouring blocks, and blocks of one
parent, pay for different labels, more the closer they stand in the document
tree.  The labelling of least total cost is a minimum cut between two terminals,
found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Class names that say what stands elsewhere on the page, such as "has-sidebar".
_LAYOUT = re.compile(r"(?<![\w-])(?:(?:has|with|without|no)[-_][\w-]+|[\w-]+[-_](?:layout|enabled))(?![\w-])")

#: Elements whose text is never part of a page's text.
SKIPPED = frozenset("script style noscript template textarea title iframe svg select button object audio video canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that speak for content, and against it.
CONTENT_TAGS = frozenset("article main".split())
OTHER_TAGS = frozenset("nav footer aside menu dialog header".split())
#: Words in class, id and role names that do the same.
CONTENT_NAMES = frozenset("article articlebody main content post entry story".split())
OTHER_NAMES = frozenset("""ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright discussion disqus footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion related replies
    respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets""".split())

#: Cost, in favour of content, of what the elements above say, from -1 to 1; a long
#: text without links makes up for most of it.
TELLING_COST = 3.0
#: What a form says: some pages lie in one as a whole.
FORM = -0.25
#: What hidden elements say, which nothing makes up for.
HIDDEN = -3.0
#: By character up to a bound, for links, and at the start.
LENGTH_COST, LENGTH_CHARS, LINK_COST, BASE_COST = 0.02, 150, 4.0, -1.0
NEIGHBOUR_COST, SIBLING_COST = 1.5, 0.5


@dataclass
class Block:
    text: str
    link_share: float
    telling: float
    path: tuple[int, ...]

    def leaning(self) -> float:
        """By how much labelling the block boilerplate costs more than content."""
        return TELLING_COST * self.telling + BASE_COST + LENGTH_COST * min(len(self.text), LENGTH_CHARS) - LINK_COST * self.link_share


def _telling(tag: str, attributes: str, above: float) -> float:
    """What an element says of its text: above 0 for content, below for
    boilerplate; else what stands above."""
    if above == HIDDEN or attributes and _HIDDEN.search(attributes):
        return HIDDEN
    if tag in ("html", "body"):
        return 0
    if tag == "header" and above > 0:
        return above  # an article's own heading
    words = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", _LAYOUT.sub(" ", m[1].lower()))} if attributes else set()
    if words & OTHER_NAMES and not (words & CONTENT_NAMES and tag in CONTENT_TAGS and not words & {"comment", "comments"}):
        return -1
    if tag in OTHER_TAGS:
        return -1
    if tag == "main" or above > -1 and (tag in CONTENT_TAGS or words & CONTENT_NAMES):
        return 1
    if tag in CONTENT_TAGS:
        return 0  # an article in a side part, or a page in a wrapper named like one: length and links tell
    return min(above, FORM) if tag == "form" else above


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with white space as single spaces."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = serial = 0
    stack: list[tuple[str, float, int]] = [("", 0, 0)]  # element, what it tells, number

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(Block(text, min(1.0, linked / len(text)), stack[-1][1], tuple(x[2] for x in stack if x[0] not in INLINE)))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if any(x[0] == "a" for x in stack):
                linked += len(text)

    at = 0
    while match := _MARKUP.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if any(x[0] == tag for x in stack):
                if tag not in INLINE:
                    close_block()
                while stack.pop()[0] != tag:
                    pass
            elif tag not in INLINE:
                close_block()
        elif tag in SKIPPED:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at) if not match[3].endswith("/") else match
            at = end.end() if end else len(page)
        elif tag in VOID:
            if tag in INLINE:
                parts.append(" " if tag == "br" else "")
            else:
                close_block()
        else:
            if tag not in INLINE:
                close_block()
                # A paragraph ends where another block begins, and an item where the next does.
                for open_tag in ("p", *((tag,) if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else ())):
                    inner = [x[0] for x in stack]
                    if open_tag in inner and not {"ul", "ol", "dl", "table"} & set(inner[len(inner) - inner[::-1].index(open_tag):]):
                        while stack.pop()[0] != open_tag:
                            pass
            serial += 1
            stack.append((tag, _telling(tag, match[3], stack[-1][1]), serial))
    add(page[at:])
    close_block()
    return blocks


def block_edges(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """What it costs to label two blocks differently."""
    edges: dict[tuple[int, int], float] = {}
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].path
            shared = next((k for k, (x, y) in enumerate(zip(before, block.path)) if x != y), min(len(before), len(block.path)))
            edges[i - 1, i] = NEIGHBOUR_COST / (1 + len(before) + len(block.path) - 2 * shared)
        sibling = last.get(block.path[:-1])
        if sibling is not None:
            edges[sibling, i] = edges.get((sibling, i), 0) + SIBLING_COST
        last[block.path[:-1]] = i
    return edges


def least_cut(leanings: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source when the graph is cut at least cost.

    A node's leaning is its capacity from the source, or to the sink if negative.
    Where it outweighs all of the node's edges the side is settled, and the edges
    become leanings of its neighbours; flow decides the rest.  Ties go to the
    sink.
    """
    n = len(leanings)
    lean, near = list(leanings), [dict() for _ in range(n)]
    for (a, b), cost in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0) + cost
    side: list[bool | None] = [None] * n
    waiting = deque(range(n))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(lean[i]) >= sum(near[i].values()) and (lean[i] or not near[i]):
            side[i] = lean[i] > 0
            for j, cost in near[i].items():
                lean[j] += cost if side[i] else -cost
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i in range(n) if side[i] is None]
    if rest:
        source, sink = n, n + 1
        room = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            room[source][i], room[i][source] = max(lean[i], 0.0), 0.0
            room[i][sink], room[sink][i] = max(-lean[i], 0.0), 0.0
        while True:
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, left in room[i].items():
                    if left > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                break
            path, j = [], sink
            while j != source:
                path.append((came[j], j))
                j = came[j]
            flow = min(room[i][j] for i, j in path)
            for i, j in path:
                room[i][j] -= flow
                room[j][i] += flow
        for i in rest:
            side[i] = i in came
    return [bool(x) for x in side]


def main_text(page: str) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    blocks = page_blocks(page)
    kept = least_cut([b.leaning() for b in blocks], block_edges(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of
    ``pages(page_id, url, html)``.  Null and empty pages have an empty text; other
    columns are ignored."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), *(F.col(c).cast("string").alias(c) for c in ("url", "html")))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(storage.read(spark, folder, "pages"))
