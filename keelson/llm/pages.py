"""Main text of web pages by minimum-cut labelling of their blocks.

A page becomes a row of text blocks.  A linear classifier turns each block's tags,
class names, link share and length into a cost of calling it content and a cost of
calling it boilerplate; these are the capacities to the two terminals of a flow
network.  Edges between neighbouring blocks, stronger the closer they stand in the
document tree, make it costly to label them differently.  The minimum cut gives the
labelling of least total cost.

Page wrappers often carry class names such as ``has-sidebar``.  A boilerplate name
on an element that holds most of the page's text therefore only counts if there is
content outside that element.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.flat import text_slices

# A quote opens a value only behind an equals sign; elsewhere it is a plain character.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|=)*)(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template title textarea select option svg math iframe object canvas audio video button".split())
#: Elements that stand inside a block; every other tag ends the block before it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a following sibling of the same kind closes when their end tag is missing.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())

#: Classifier weights: above zero speaks for content.
TAG_WEIGHTS = {
    "article": 4.0, "main": 3.0, "nav": -9.0, "header": -7.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0,
    "p": 0.7, "blockquote": 0.5, "pre": 0.5, "h1": 0.5, "h2": 0.3, "h3": 0.3, "li": -0.3, "address": -1.0,
}
NAME_WEIGHTS = dict.fromkeys(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply share "
    "sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split(), -9.0,
) | dict.fromkeys("article body content entry main post story text".split(), 1.5)
LINK_WEIGHT, LENGTH_WEIGHT, BIAS = -4.0, 1.5, 0.4
NEIGHBOUR, SAME_PARENT = 0.6, 1.2
#: Share of the text that must be content outside an element for the page to have content there.
OUTSIDE = 0.1


@dataclass
class Block:
    text: str
    path: tuple[int, ...]  # numbers of the open elements, outermost first
    gain: float  # classifier score, above zero for content
    named: dict[int, float] = field(default_factory=dict)  # open elements with a boilerplate name, and its weight in the gain


def page_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order; markup may be unclosed, misnested or cut off."""
    blocks: list[Block] = []
    opened: list[tuple[str, int, float]] = []  # tag, number, weight
    named: dict[int, float] = {}  # weights of boilerplate names by element number
    parts: list[str] = []
    linked, unseen, count, at = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            gain = BIAS + sum(w for _, _, w in opened) + LINK_WEIGHT * min(1.0, linked / len(text)) + LENGTH_WEIGHT * min(1.0, len(text) / 80)
            blocks.append(Block(text, tuple(n for t, n, _ in opened if t not in INLINE), gain, {n: named[n] for _, n, _ in opened if n in named}))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not unseen:
            parts.append(text)
            if any(t == "a" for t, _, _ in opened[-4:]):
                linked += len(text)

    while match := _MARKUP.search(html, at):
        take(html[at:match.start()])
        at = match.end()
        ends, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        if tag == "br":
            take(" ")
        if tag in VOID:
            continue
        if ends:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == tag:
                    unseen -= sum(t in UNSEEN for t, _, _ in opened[k:])
                    del opened[k:]
                    break
            continue
        if tag in SELF_CLOSING:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == tag:
                    del opened[k:]
                if k >= len(opened) or opened[k][0] not in INLINE:
                    break
        count += 1
        names = {w for m in _NAMES.finditer(attributes) for w in _WORDS.findall((m[1] or m[2] or m[3] or "").lower())} if attributes else ()
        low, high = (pick([0.0, *(NAME_WEIGHTS.get(w, 0.0) for w in names)]) for pick in (min, max))
        if low:
            named[count] = low
        opened.append((tag, count, TAG_WEIGHTS.get(tag, 0.0) + low + high))
        if tag in UNSEEN:
            unseen += 1
            if tag in ("script", "style", "title", "textarea"):
                # Their content is not markup: go on at the end tag.
                end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
    take(html[at:])
    close_block()
    clear_wrappers(blocks)
    return blocks


def clear_wrappers(blocks: list[Block]) -> None:
    """Take boilerplate names of elements around the page's main part out of the blocks' gains."""
    # Text that would be content but for such names.
    held, total = Counter(), 0
    for block in blocks:
        if block.gain > sum(block.named.values()):
            total += len(block.text)
            held.update(dict.fromkeys(block.named, len(block.text)))
    # Elements that hold over half of it stand inside each other; the outermost has the lowest number.
    for number in sorted(n for n, size in held.items() if 2 * size > total):
        if sum(len(b.text) for b in blocks if b.gain > 0 and number not in b.named) < OUTSIDE * total:
            for block in blocks:
                block.gain -= block.named.pop(number, 0.0)


def smoothness(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours in page order, and between successive blocks of one parent."""
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            before = blocks[k - 1].path
            shared = sum(1 for a, b in zip(before, block.path) if a == b)
            edges.append((k - 1, k, NEIGHBOUR * shared / max(len(before), len(block.path), 1)))
        parent = block.path[:-1]
        if parent in last:
            edges.append((last[parent], k, SAME_PARENT))
        last[parent] = k
    return edges


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the source side of a minimum cut.

    A node's gain is its capacity from the source (above zero) or to the sink; edges
    carry flow both ways.  Each pass finds the distances from the source and then fills
    all shortest ways to the sink, so long pages take few passes.
    """
    n = len(gains)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]

    def connect(a: int, b: int, forth: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0.0) + forth
        room[b][a] = room[b].get(a, 0.0) + back

    around = [0.0] * n
    for a, b, weight in edges:
        connect(a, b, weight, weight)
        around[a] += weight
        around[b] += weight
    for k, gain in enumerate(gains):
        # No cut separates a node from a terminal that outweighs all its edges, so more capacity changes nothing.
        if gain > 0:
            connect(source, k, min(gain, around[k] + 1.0), 0.0)
        elif gain < 0:
            connect(k, sink, min(-gain, around[k] + 1.0), 0.0)
    ends = [list(r) for r in room]
    while True:
        distance, queue = [-1] * (n + 2), deque([source])
        distance[source] = 0
        while queue:
            a = queue.popleft()
            for b in ends[a]:
                if distance[b] < 0 and room[a][b] > 1e-9:
                    distance[b] = distance[a] + 1
                    queue.append(b)
        if distance[sink] < 0:
            return [d >= 0 for d in distance[:n]]
        tried, path = [0] * (n + 2), [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[u][v] for u, v in steps)
                for u, v in steps:
                    room[u][v] -= flow
                    room[v][u] += flow
                # Go on from where the way is full.
                path = path[:next(k for k, (u, v) in enumerate(steps) if room[u][v] <= 1e-9) + 1]
            elif tried[a] == len(ends[a]):
                path.pop()
                if path:
                    tried[path[-1]] += 1
            else:
                b = ends[a][tried[a]]
                if distance[b] == distance[a] + 1 and room[a][b] > 1e-9:
                    path.append(b)
                else:
                    tried[a] += 1


def main_text(html: str) -> str:
    """The page's content blocks, one per line; empty if it has none."""
    blocks = page_blocks(html)
    content = minimum_cut([b.gain for b in blocks], smoothness(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``; a null page has empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [main_text(h or "") for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
