"""Main text of web pages, by the wrapper that the pages of one host share.

Pages of a host come from a few templates, one for each layout. One page of each layout lends its outline; the pages
of that layout are aligned with it by simple tree matching, and each place of the outline is watched over all of them.
Places that hold the same text throughout belong to the template; places whose text varies hold content. The outline of
a host's most common layout is also watched over all its pages, for what rare layouts share with the others. What a page declares about its own parts
(article, menu, footer, advert, comments) settles the places that no comparison can, such as those of a host with
a single page, or adverts that rotate.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.html_tree import Block, Node, parse
from entwine.session import shared_dir
from entwine.sources.extracts import read_table

# A place is constant when so large a share of its host's different pages, and at least so many, agree on its text.
# Inside a declared article nearly all must, since articles may quote each other.
CONSTANT_SHARE, ARTICLE_SHARE = 0.5, 0.9
CONSTANT_PAGES, ARTICLE_PAGES = 3, 10
# Host outlines are sent to all executors up to this size; more of them are joined by shuffling.
BROADCAST_CHARS = 32 << 20

# Pages share a layout when the upper levels of their trees, down to the parts of the body, hold the same elements.
LAYOUT_LEVELS = 3
# Longer lists of unequal children are aligned piece by piece, so that the work on a page stays in proportion to it.
PIECE = 200

# Stands for all pages of a host, whatever their layout.
ANY_LAYOUT = 0

PLACES = "struct<content:bigint,seen:array<struct<layout:bigint,places:array<struct<place:int,text:bigint>>>>>"


def outline(root: Node) -> str:
    """The tree without its texts, as nested tags."""
    return root.label if not root.children else f"{root.label}({' '.join(map(outline, root.children))})"


def layout(root: Node) -> int:
    """A digest of the elements in the upper levels of a tree; repeated neighbours and texts do not count."""
    def upper(node: Node, levels: int) -> str:
        if not levels:
            return node.label
        parts = dict.fromkeys(upper(child, levels - 1) for child in node.children if child.label != "#")
        return f"{node.label}({' '.join(parts)})"

    return _digest(upper(root, LAYOUT_LEVELS))


@lru_cache(maxsize=4096)
def read_outline(text: str) -> Node:
    """The tree of an outline; its text places are numbered in page order."""
    root = Node("")
    stack, label, places = [root], "", 0

    def close() -> None:
        nonlocal label, places
        if label:
            stack[-1].children.append(Node(label, block=places if label == "#" else -1))
            places += label == "#"
        label = ""

    for char in text:
        if char == "(":
            node = Node(label)
            stack[-1].children.append(node)
            stack.append(node)
            label = ""
        elif char in ") ":
            close()
            if char == ")":
                stack.pop()
        else:
            label += char
    close()
    return root.children[0] if root.children else Node("page")


def align(a: Node, b: Node) -> list[tuple[int, int]]:
    """Pairs of text places (of ``a``, of ``b``) under a largest order-keeping match of the two trees.

    Nodes match when their labels agree and their parents match. Equal subtrees at either end of a list of
    children are matched at once; only what lies between is compared in full, ``PIECE`` children at a time.
    """
    shapes: dict[int, int] = {}

    def shape(node: Node) -> int:
        if id(node) not in shapes:
            shapes[id(node)] = hash((node.label, *map(shape, node.children)))
        return shapes[id(node)]

    def match(x: Node, y: Node) -> tuple[int, list]:
        """Matched nodes, and the matched text places as nested lists."""
        if x.label != y.label:
            return 0, []
        if x.label == "#":
            return 1, [(x.block, y.block)]
        xs, ys, size, places = x.children, y.children, 1, []
        start, end = 0, min(len(xs), len(ys))
        while start < end and shape(xs[start]) == shape(ys[start]):
            start += 1
        tail = 0
        while tail < end - start and shape(xs[-1 - tail]) == shape(ys[-1 - tail]):
            tail += 1
        fixed = [*zip(xs[:start], ys[:start]), *zip(xs[len(xs) - tail:], ys[len(ys) - tail:])]
        for p, q in fixed:
            n, found = match(p, q)
            size += n
            places.append(found)
        xs, ys = xs[start:len(xs) - tail], ys[start:len(ys) - tail]
        for piece in range(0, min(len(xs), len(ys)), PIECE):
            n, found = match_lists(xs[piece:piece + PIECE], ys[piece:piece + PIECE])
            size += n
            places.append(found)
        return size, places

    def match_lists(xs: list[Node], ys: list[Node]) -> tuple[int, list]:
        """The largest order-keeping match of two lists of nodes."""
        best = [[(0, None)] * (len(ys) + 1) for _ in range(len(xs) + 1)]
        for i, p in enumerate(xs, 1):
            above, row = best[i - 1], best[i]
            for j, q in enumerate(ys, 1):
                if above[j][0] >= row[j - 1][0]:
                    row[j] = above[j][0], (i - 1, j, None)
                else:
                    row[j] = row[j - 1][0], (i, j - 1, None)
                if p.label == q.label:
                    n, found = match(p, q)
                    if above[j - 1][0] + n >= row[j][0]:
                        row[j] = above[j - 1][0] + n, (i - 1, j - 1, found)
        places = []
        i, j = len(xs), len(ys)
        while i and j:
            i, j, found = best[i][j][1]
            if found:
                places.append(found)
        return best[-1][-1][0], places

    pairs: list[tuple[int, int]] = []
    open_lists = [match(a, b)[1]]
    while open_lists:
        for item in open_lists.pop():
            (pairs if isinstance(item, tuple) else open_lists).append(item)
    return pairs


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def content_blocks(blocks: list[Block], constant: set[int], constant_in_article: set[int]) -> list[Block]:
    """The blocks that make up the main text: those of the declared article, or else all that nothing speaks against."""
    kept = [b for i, b in enumerate(blocks)
            if not b.foreign and i not in (constant_in_article if b.declared else constant)]
    article = [b for b in kept if b.declared]
    return article or kept


def _outlines(pages: pa.Array) -> pa.Array:
    return pa.array([outline(parse(p.as_py() or "")[0]) for p in pages], pa.string())


def _layouts(pages: pa.Array) -> pa.Array:
    return pa.array([layout(parse(p.as_py() or "")[0]) for p in pages], pa.int64())


def _fitting(root: Node, wrappers: pa.Scalar) -> list[dict]:
    """Those of a host's wrappers that apply to a page: the one for all pages, and the one of its layout."""
    known = wrappers.as_py() or []
    own = layout(root) if any(w["layout"] != ANY_LAYOUT for w in known) else ANY_LAYOUT
    return [w for w in known if w["layout"] in (ANY_LAYOUT, own)]


def _places(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    """Text digest at each place of the outlines that fit a page, and a digest of the page's own content."""
    rows = []
    for page, host in zip(pages, wrappers):
        root, blocks = parse(page.as_py() or "")
        own = "\n".join(b.text for b in content_blocks(blocks, set(), set()))
        rows.append({"content": _digest(own), "seen": [{"layout": w["layout"], "places": [
            {"place": place, "text": _digest(blocks[i].text)} for i, place in align(root, read_outline(w["outline"]))]}
            for w in _fitting(root, host)]})
    places = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.int64())]))
    seen = pa.list_(pa.struct([("layout", pa.int64()), ("places", places)]))
    return pa.array(rows, pa.struct([("content", pa.int64()), ("seen", seen)]))


def _texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    """Main text of each page, given the wrappers of its host."""
    texts = []
    for page, host in zip(pages, wrappers):
        root, blocks = parse(page.as_py() or "")
        constant, in_article = set(), set()
        for wrapper in _fitting(root, host):
            held = {(k["place"], k["text"]): k["in_article"] for k in wrapper["constants"]}
            for i, place in align(root, read_outline(wrapper["outline"])):
                key = place, _digest(blocks[i].text)
                if key in held:
                    constant.add(i)
                    if held[key]:
                        in_article.add(i)
        texts.append(" ".join(b.text for b in content_blocks(blocks, constant, in_article)))
    return pa.array(texts, pa.string())


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """The templates of each host in ``pages (host, html)``: outlines, and their places with constant text.

    Column ``wrappers`` lists them by layout. Hosts without constant text have no row.
    """
    pages = pages.where(F.col("html").rlike(r"\S"))
    chosen = pages.withColumn("layout", F.arrow_udf(_layouts, "bigint")("html")).groupBy("host", "layout").agg(
        F.count("*").alias("n"), F.min_by("html", F.xxhash64("html")).alias("html"))
    outlines = chosen.select(
        "host", "layout", "n", F.arrow_udf(_outlines, "string")("html").alias("outline")).checkpoint()
    common = outlines.groupBy("host").agg(
        F.max_by("outline", F.struct("n", "layout")).alias("outline"), F.count("*").alias("layouts"))
    # Fewer pages than that cannot agree on anything, and a single layout is that of all pages.
    single = outlines.where(F.col("n") >= CONSTANT_PAGES).join(common.where("layouts > 1").select("host"), "host")
    outlines = common.select("host", F.lit(ANY_LAYOUT).cast("long").alias("layout"), "outline").union(
        single.select("host", "layout", "outline")).checkpoint()
    seen = pages.join(_bounded(_by_host(outlines, "layout", "outline")), "host").select(
        "host", F.arrow_udf(_places, PLACES)("html", "wrappers").alias("found"))
    # Copies of a page, under whatever address, are one witness.
    seen = seen.select("host", "found.content", F.inline("found.seen")).groupBy("host", "layout", "content") \
        .agg(F.first("places").alias("places")).checkpoint()
    witnesses = seen.groupBy("host", "layout").agg(F.count("*").alias("pages"))
    agreed = seen.select("host", "layout", F.explode("places").alias("p")) \
        .groupBy("host", "layout", "p.place", "p.text").agg(F.count("*").alias("n")).where(F.col("n") >= CONSTANT_PAGES)
    constant = agreed.join(witnesses, ["host", "layout"]).where(F.col("n") > CONSTANT_SHARE * F.col("pages"))
    in_article = (F.col("n") >= ARTICLE_PAGES) & (F.col("n") >= ARTICLE_SHARE * F.col("pages"))
    # Over half of the pages agree on each, so a place has one constant text and the outline bounds the list.
    constants = constant.groupBy("host", "layout").agg(
        F.collect_list(F.struct("place", "text", in_article.alias("in_article"))).alias("constants"))
    return _by_host(outlines.join(constants, ["host", "layout"]), "layout", "outline", "constants").checkpoint()


def _by_host(templates: DataFrame, *columns: str) -> DataFrame:
    return templates.groupBy("host").agg(F.collect_list(F.struct(*columns)).alias("wrappers"))


def _bounded(wrappers: DataFrame) -> DataFrame:
    """Wrappers for a join: broadcast if their measured size allows it."""
    size = F.aggregate("wrappers", F.lit(0), lambda n, w: n + F.length(w["outline"]) + 64)
    chars = wrappers.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(wrappers) if chars <= BROADCAST_CHARS else wrappers


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``main_text`` to every page; an existing column of that name is replaced.

    Blocks of text follow in page order, joined by a blank, with white space inside them made one blank and
    character references decoded. NULL and empty pages have empty text. Pages without an address form one host.
    Rows, repeated or not, and all other columns stay as they are.
    """
    shared_dir(pages.sparkSession)
    kept = [c for c in pages.columns if c != "main_text"]
    hosts = pages.select(host_of(F.col(url)).alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    wrappers = _bounded(learn_wrappers(hosts)).select(
        F.col("host").alias("__host"), F.col("wrappers").alias("__wrappers"))
    own = pages.select(*kept, host_of(F.col(url)).alias("__host"))
    return own.join(wrappers, "__host", "left").select(
        *kept, F.arrow_udf(_texts, "string")(F.col(html), "__wrappers").alias("main_text"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
