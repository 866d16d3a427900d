"""Main text of web pages by wrapper induction.

Pages of one host are filled from few templates. Their trees of containers are
aligned by simple tree matching (Yang, 1991) and merged into the host's
wrapper, whose nodes are the slots that its pages fill. What a slot says
everywhere belongs to the template; slots whose text varies hold content,
unless they are made of links or marked as menus, adverts, comments and so on.

Equal trees are counted before any are matched, so the matching grows with the
number of layouts, not of pages. Texts stay with their page: only digests of
them are grouped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.dom import COMMENTS, EXTRA, HEADER, MAIN, read_page
from chargegrid.llm.storage import materialise
from chargegrid.session import ship_package

#: Layouts of a host that one step merges; more are merged in rounds.
MERGED = 200
#: A text belongs to the template if so many titles of the host have it, and as many as this share of those that fill its slot.
TEMPLATE_SHARE = 0.8
TEMPLATE_TITLES = 5
#: Rows of the table of layouts that are broadcast at most (a few hundred bytes each).
BROADCAST_LAYOUTS = 20_000


@dataclass
class Node:
    label: str
    children: list[Node] = field(default_factory=list)

    @property
    def role(self) -> str:
        return self.label.rpartition(".")[2]

    def write(self) -> str:
        return self.label + (f"({' '.join(child.write() for child in self.children)})" if self.children else "")

    def walk(self) -> Iterator[Node]:
        """This node and all below it, in the order in which they are written."""
        yield self
        for child in self.children:
            yield from child.walk()


def read_layout(text: str) -> Node:
    above = [Node("")]
    for mark in re.findall(r"[^() ]+|[()]", text):
        if mark == "(":
            above.append(above[-1].children[-1])
        elif mark == ")":
            above.pop()
        else:
            above[-1].children.append(Node(mark))
    return above[0].children[0]


def match(a: Node, b: Node) -> tuple[int, list]:
    """Simple tree matching of two nodes with equal labels.

    Returns how many nodes correspond, in order and each below nodes that do,
    and the matched children as ``(place in a, place in b, their own matches)``.
    """
    scores = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    inner = {}
    for i, one in enumerate(a.children):
        for j, other in enumerate(b.children):
            both = 0
            if one.label == other.label:
                both, inner[i, j] = match(one, other)
            scores[i + 1][j + 1] = max(scores[i][j + 1], scores[i + 1][j], scores[i][j] + both)
    pairs, i, j = [], len(a.children), len(b.children)
    while i and j:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j, inner[i, j]))
    return 1 + scores[-1][-1], pairs[::-1]


def merge(wrapper: Node, page: Node, pairs: list | None = None) -> None:
    """Add to ``wrapper`` the nodes of ``page`` that it lacks, next to their matched neighbours."""
    ours, theirs, merged = wrapper.children, page.children, []
    at = there = 0
    for i, j, inner in match(wrapper, page)[1] if pairs is None else pairs:
        merge(ours[i], theirs[j], inner)
        merged += [*ours[at:i], *theirs[there:j], ours[i]]
        at, there = i + 1, j + 1
    wrapper.children = merged + ours[at:] + theirs[there:]


def slots_of(wrapper: Node, page: Node) -> list[int]:
    """For each node of ``page`` the number of the wrapper's node that it corresponds to.

    All nodes have one, as the wrapper was merged from this page's tree among others.
    """
    number = {id(node): k for k, node in enumerate(wrapper.walk())}
    found: dict[int, int] = {}

    def note(a: Node, b: Node, pairs: list) -> None:
        found[id(b)] = number[id(a)]
        for i, j, inner in pairs:
            note(a.children[i], b.children[j], inner)

    note(wrapper, page, match(wrapper, page)[1])
    return [found[id(node)] for node in page.walk()]


def content_nodes(page: Node, chars: list[int], linked: list[int]) -> list[bool]:
    """Which nodes of a layout hold content, given how much text their slots have, in and outside links."""
    nodes = list(page.walk())
    place = {id(node): k for k, node in enumerate(nodes)}
    within = [sum(chars[k : k + sum(1 for _ in node.walk())]) for k, node in enumerate(nodes)]
    has_main = [any(below.role == MAIN for below in node.walk()) for node in nodes]

    kept, main = [False] * len(nodes), [False] * len(nodes)
    todo = [(page, False)]
    while todo:
        node, inside = todo.pop()
        k = place[id(node)]
        # What holds the article and most of the text is no sidebar or form, whatever its name.
        wraps = node.role == EXTRA and has_main[k] and 2 * within[k] > within[0]
        if node.role == COMMENTS or (node.role == EXTRA and not wraps) or (node.role == HEADER and not inside):
            continue
        inside = inside or node.role == MAIN
        kept[k] = node.role == MAIN or 2 * linked[k] <= chars[k]
        main[k] = inside and kept[k]
        todo += [(child, inside) for child in node.children]
    return main if any(keep and n for keep, n in zip(main, chars, strict=True)) else kept


_BLOCKS = "page_id long, url string, host string, title string, layout string, containers array<int>, texts array<string>, linked array<int>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.int32())]
    for batch in batches:
        pages = [read_page(html.as_py() or "") for html in batch["html"]]
        columns = [[getattr(page, name) for page in pages] for name in ("title", "layout", "containers", "texts", "linked")]
        made = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
        names = ["page_id", "url", "host", "title", "layout", "containers", "texts", "linked"]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], *made], names)


def _wrappers(layouts: DataFrame) -> DataFrame:
    """One tree for each host, ``wrapper``, in which all its ``layouts`` have a place."""

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, trees in zip(frame["host"], frame["trees"], strict=True):
                ordered = sorted(((-tree["pages"], tree["layout"]) for tree in trees))
                wrapper = read_layout(ordered[0][1])
                for _, layout in ordered[1:]:
                    merge(wrapper, read_layout(layout))
                rows.append((host, wrapper.write(), -sum(pages for pages, _ in ordered)))
            yield pd.DataFrame(rows, columns=["host", "layout", "pages"])

    trees = layouts
    while (most := trees.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        part = F.pmod(F.xxhash64("layout"), F.lit(-(-most // MERGED)))
        dealt = trees.groupBy("host", part.alias("part")).agg(F.collect_list(F.struct("pages", "layout")).alias("trees"))
        trees = materialise(dealt.mapInPandas(fold, "host string, layout string, pages long"), "page-wrappers")
    return trees.select("host", F.col("layout").alias("wrapper"))


def _aligned(layouts: DataFrame) -> DataFrame:
    """``host`` and ``layout`` with ``slots``: the wrapper's node for each of the layout's."""

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = zip(frame["wrapper"], frame["layout"], strict=True)
            frame["slots"] = [slots_of(read_layout(wrapper), read_layout(layout)) for wrapper, layout in pairs]
            yield frame[["host", "layout", "slots"]]

    both = layouts.join(_wrappers(layouts), "host")
    return both.mapInPandas(align, "host string, layout string, slots array<int>")


def _chosen(aligned: DataFrame, slots: DataFrame) -> DataFrame:
    """``host`` and ``layout`` with ``keep``: whether each of the layout's nodes holds content."""

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for layout, own, sizes in zip(frame["layout"], frame["slots"], frame["sizes"], strict=True):
                by_slot = {size["slot"]: (size["chars"], size["linked"]) for size in sizes}
                chars, linked = zip(*(by_slot.get(slot, (0, 0)) for slot in own), strict=True)
                keep.append(content_nodes(read_layout(layout), list(chars), list(linked)))
            frame["keep"] = keep
            yield frame[["host", "layout", "slots", "keep"]]

    sizes = slots.groupBy("host").agg(F.collect_list(F.struct("slot", "chars", "linked")).alias("sizes"))
    return aligned.join(sizes, "host").mapInPandas(choose, "host string, layout string, slots array<int>, keep array<boolean>")


def _few(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_LAYOUTS else table


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each of the ``pages`` ``(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.
    The text is the page's article without menus, headers, footers, sidebars,
    notices, adverts, forms and comments; white space within a block is one
    space, and blocks are joined by an empty line. It is empty for pages
    without any such text, null and empty ones included.

    Pages without a host in their ``url`` are treated as one site. Copies of a
    page do not make its text a template: a text must stand under many titles.
    Repeated rows give repeated results, and an empty table gives none. Pages
    of any length are read whole; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html").mapInArrow(_read, _BLOCKS)
    read = materialise(rows, "page-blocks", codec="zstd")
    layouts = materialise(read.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("pages")), "page-layouts")
    aligned = materialise(_aligned(layouts), "page-slots")

    parts = F.arrays_zip(
        F.transform("containers", lambda node: F.get("slots", node)).alias("slot"),
        F.transform("texts", lambda text: F.xxhash64(text)).alias("digest"),
        F.transform("texts", lambda text: F.length(text)).alias("chars"),
        "linked",
    )
    blocks = read.join(_few(aligned), ["host", "layout"]).select("host", F.xxhash64("title").alias("title"), F.inline(parts))
    # One row for each text of a slot under a title, however many copies of the page there are.
    said = blocks.groupBy("host", "slot", "digest", "title").agg(F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    said = materialise(said, "page-texts", codec="zstd")
    slots = said.groupBy("host", "slot").agg(F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    titles = said.select("host", "slot", "title").distinct().groupBy("host", "slot").agg(F.count(F.lit(1)).alias("titles"))
    common = said.select("host", "digest", "title").distinct().groupBy("host", "digest").agg(F.count(F.lit(1)).alias("n"))
    common = said.select("host", "slot", "digest").distinct().join(common.where(F.col("n") >= TEMPLATE_TITLES), ["host", "digest"])
    common = common.join(titles, ["host", "slot"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("titles"))
    fixed = common.groupBy("host").agg(F.collect_list(F.struct("slot", "digest")).alias("fixed"))

    chosen = materialise(_chosen(aligned, slots).join(fixed, "host", "left"), "page-content")
    none = F.array().cast("array<struct<slot:int,digest:long>>")
    kept = read.join(_few(chosen), ["host", "layout"], "left").withColumn("fixed", F.coalesce("fixed", none))

    def is_content(block: Column) -> Column:
        said_in = F.struct(F.get("slots", block["containers"]).alias("slot"), F.xxhash64(block["texts"]).alias("digest"))
        return F.get("keep", block["containers"]) & ~F.array_contains("fixed", said_in)

    content = F.filter(F.arrays_zip("containers", "texts"), is_content)
    text = F.array_join(F.transform(content, lambda b: b["texts"]), "\n\n")
    return kept.select("page_id", "url", F.coalesce(text, F.lit("")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
