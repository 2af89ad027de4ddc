"""Main text of web pages, from the containers that a host's pages agree on.

Pages of one host share a template, so the place of the article is decided by
all of them.  Every page scores its containers by the text that they hold
outside of links, menus, notices and the like, and gives its best ones as votes
for their generalised paths (tags and class names without numbers).  Votes are
summed per host and path, and each page is then read again: its text is that of
the best-voted container it has.  A page that has none of them, or whose own
best container holds far more text, is read from its own.  Titles, leads and
sections often stand beside the container: it is widened to the article around it,
or else to the elements around it that add nothing but such text.

The text is the container's blocks in page order, one to a line.  Character
references are decoded and white space inside a block becomes one space.  A null
or empty page gives an empty text, and a page without a host only follows its
own scores.  Repeated rows are read alike and vote each; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toponym.llm.html_blocks import Block, Node, nodes_around, page_blocks
from toponym.llm.tables import saved

# What a container gets of the score of a container inside it.
INHERITED = 0.7
# A page votes for its containers with at least this share of its best score.
VOTING_SHARE = 0.8
# Best-voted paths that are tried on a page before its own best container.
PATHS_PER_HOST = 8
# The agreed container must hold this share of the text of the page's own best one.
MIN_SHARE = 0.5
# Hosts whose paths are sent to all tasks at once, about 100 bytes each; more are joined by a shuffle.
MAX_SENT_HOSTS = 300_000

# Elements that hold a piece of running text, not a container's worth.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr caption figcaption pre blockquote address summary".split())
# Containers beside the article's own whose names don't say that they are part of it.
_PART = re.compile(r"[.-](?:article|body|content|entry|headline|intro|lead|post|section|story|summary|text|title)(?=$|[.-])")


def _containers(blocks: list[Block]) -> list[Node]:
    """The page's containers, best first."""
    around = nodes_around(blocks)
    held = dict.fromkeys(map(id, around), 0.0)
    for block in blocks:
        node = block.node.parent if block.node.tag in _TEXT else block.node
        held[id(node)] += max(0, sum(map(len, block.pieces)) - 2 * block.linked)
    for node in around:
        node.score = held[id(node)]
        if node.parent is not None:
            held[id(node.parent)] += INHERITED * node.score
    return sorted((n for n in around if n.tag and n.tag not in _TEXT), key=lambda n: (-n.score, n.path))


def _within(blocks: list[Block], chosen: list[Node]) -> list[Block]:
    """Blocks in any of the ``chosen`` elements."""
    inside = {id(n): True for n in chosen}
    for node in reversed(nodes_around(blocks)):
        inside.setdefault(id(node), node.parent is not None and inside[id(node.parent)])
    return [b for b in blocks if inside[id(b.node)]]


def _length(blocks: list[Block]) -> int:
    return sum(len(p) for b in blocks for p in b.pieces)


def _mostly_links(block: Block) -> bool:
    """Whether the block is an entry of a list of links; a paragraph may well be a link."""
    return block.node.tag != "p" and 2 * block.linked > _length([block])


@dataclass
class _Surroundings:
    """Per element: the blocks that it holds, and those that would not belong to an article that is this element."""

    blocks: dict[int, int]
    strange: dict[int, int]

    def seen_from_outside(self, node: Node) -> int:
        """Blocks of ``node`` that would be strange in an article that is the element around it."""
        beside = node.tag == "div" and not _PART.search(node.path.rpartition("/")[2])
        return self.blocks[id(node)] if beside else self.strange[id(node)]


def _surroundings(blocks: list[Block]) -> _Surroundings:
    around = nodes_around(blocks)
    found = _Surroundings(dict.fromkeys(map(id, around), 0), dict.fromkeys(map(id, around), 0))
    for block in blocks:
        found.blocks[id(block.node)] += 1
        found.strange[id(block.node)] += _mostly_links(block)
    for node in around:
        if node.parent is not None:
            found.blocks[id(node.parent)] += found.blocks[id(node)]
            found.strange[id(node.parent)] += found.seen_from_outside(node)
    return found


def _whole(node: Node, found: _Surroundings) -> Node:
    """The article that ``node`` is a part of, or the widest element around it that adds only article text."""
    article: Node | None = node
    while article is not None and article.tag != "article":
        article = article.parent
    if article is not None:
        return article
    while node.parent is not None and node.parent.tag and found.strange[id(node.parent)] == found.seen_from_outside(node):
        node = node.parent
    return node


def _widened(nodes: list[Node], blocks: list[Block], found: _Surroundings) -> list[Block]:
    """The text of ``nodes`` with the rest of their articles except lists of links."""
    known = {id(b) for b in _within(blocks, nodes)}
    return [b for b in _within(blocks, [*nodes, *(_whole(n, found) for n in nodes)]) if id(b) in known or not _mostly_links(b)]


def main_text(html: str | None, paths: list[str] | None) -> str:
    """The page's article, taken from the first of the agreed ``paths`` that it has."""
    blocks = page_blocks(html or "")
    ranked, found = _containers(blocks), _surroundings(blocks)
    chosen = _widened(ranked[:1], blocks, found) if ranked else blocks
    present = {n.path for n in ranked}
    for path in paths or ():
        if path in present:
            agreed = _widened([n for n in ranked if n.path == path], blocks, found)
            if _length(agreed) >= MIN_SHARE * _length(chosen):
                chosen = agreed
                break
    lines = (" ".join(unescape("".join(b.pieces)).split()) for b in chosen)
    return "\n".join(line for line in lines if line)


def host_paths(pages: DataFrame) -> DataFrame:
    """Per ``host``: its best-voted container ``paths``, best first."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths, votes = [], [], []
            for host, html in zip(batch[0].to_pylist(), batch[1], strict=True):
                ranked = _containers(page_blocks(html.as_py()))
                for node in ranked:
                    if not node.score or node.score < VOTING_SHARE * ranked[0].score:
                        break
                    hosts.append(host)
                    paths.append(node.path)
                    votes.append(node.score / ranked[0].score)
            yield pa.RecordBatch.from_pydict({"host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string()), "vote": pa.array(votes, pa.float64())})

    votes = pages.where("host is not null and html is not null").select("host", "html").mapInArrow(vote, "host string, path string, vote double")
    best = Window.partitionBy("host").orderBy(F.round("votes", 6).desc(), "path")
    ranked = votes.groupBy("host", "path").agg(F.sum("vote").alias("votes")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PATHS_PER_HOST)
    listed = F.sort_array(F.collect_list(F.struct("rank", "path")))
    return ranked.groupBy("host").agg(F.transform(listed, lambda x: x["path"]).alias("paths"))


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    host = F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)", 1)
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    pages = pages.withColumn("host", F.when(host != "", host))
    paths = saved(host_paths(pages), "paths")
    read_from = pages.join(F.broadcast(paths) if paths.count() <= MAX_SENT_HOSTS else paths, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), paths.as_py()) for html, paths in zip(batch[2], batch[3], strict=True)]
            yield pa.RecordBatch.from_pydict({"page_id": batch[0], "url": batch[1], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return read_from.select("page_id", "url", "html", "paths").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
