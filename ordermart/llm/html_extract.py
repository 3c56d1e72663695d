"""Main text of web pages by a style tree per site.

The pages of a host are merged into one tree: boxes (div, section, ...) with the same path of tags and
classes are one node, where only classes that recur across the site count. A node with the same text and
the same number of text blocks on page after page is part of the site's frame, and one whose content keeps
changing is what the pages are about. Both are measured by entropy over the whole branch, and branches below
a threshold are removed from every page of the host. A heading or paragraph never goes alone: it belongs
to its box. Being inside an article or main element raises a node's importance.

Tags and class names that state that they are no text (nav, footer, "ad", ...) are always removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, work_root
from .columns import free_name

# Elements that are never text of the page, with all they contain.
HIDDEN = frozenset("head script style noscript template svg annotation annotation-xml iframe object canvas audio video select textarea button form nav header footer aside dialog menu".split())
# Elements whose content isn't markup: it ends only at their own end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that stand within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
# The parts of a formula.
INLINE |= frozenset("math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
# Elements that a new one of the same group ends, as authors often leave out their end tags.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())
MAIN = frozenset(["article", "main"])
# Elements that are text of the box around them. Lists and tables are too inside an article, but boxes elsewhere.
TEXT = frozenset("html body p h1 h2 h3 h4 h5 h6 hgroup li dt dd caption thead tbody tfoot tr td th blockquote pre address figure figcaption details summary".split())
# Elements whose names tell about the page's layout rather than about themselves ("with-sidebar").
WHOLE = frozenset(["html", "body", "main", "article"])
# Class names and IDs that state that an element isn't part of the text.
FRAME_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header login masthead menu nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split())
# What may follow them in a longer name ("comment-list"); other words change what is meant ("ad-free").
FRAME_ENDS = frozenset("area articles bar block body bottom box button buttons container content form icons inner item items left link links list main panel placeholder posts right row section signup slot space stories text thread title top unit wrap wrapper zone".split())
# Beginnings of names that tell what else is on the page.
BESIDE = frozenset("has hide no with without".split())

# A quote opens a value only straight after the equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# A node is removed below this importance.
THRESHOLD = 0.45
SLICES = 64
# A class counts in paths if this share of the site's pages has it, and two at least. Others name single pages or
# topics. The share also bounds the number of classes of a site.
COMMON = 0.05
# Where a path is split into its tags and classes.
STEPS = "(?=[./])"
# What an article or main element adds to the importance of the nodes inside.
MAIN_BONUS = 0.25
IN_MAIN = r"/(article|main)([./]|$)"


@lru_cache(maxsize=10_000)
def names_frame(name: str) -> bool:
    """Whether a class name or ID states that its element isn't part of the text."""
    parts = [w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name) if len(w) > 1]
    if not parts or parts[0] in BESIDE:
        return False
    return parts[-1] in FRAME_NAMES or (parts[-1] in FRAME_ENDS and not FRAME_NAMES.isdisjoint(parts))


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order: paths of the boxes around it, from the outermost, and the text.

    Blocks of elements that are known not to be text are left out. White space inside a block is one
    space; character references are decoded.
    """
    html = html or ""
    stack: list[tuple[str, str, tuple[str, ...], bool, bool]] = [("", "", (), False, False)]  # tag, path, boxes, hidden, main
    text: list[str] = []
    at = 0

    def block() -> list[tuple[tuple[str, ...], str]]:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        _, _, boxes, hidden, _ = stack[-1]
        return [(boxes, words)] if words and not hidden else []

    def close(tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    while found := MARKUP.search(html, at):
        text.append(html[at : found.start()])
        at = found.end()
        end, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        yield from block()
        if end:
            close({tag}, frozenset())
        elif tag not in VOID:
            if stack[-1][0] == "p":  # any block ends an open paragraph
                stack.pop()
            if tag in CLOSES:
                close(CLOSES[tag], LISTS)
            named = [(name.lower(), a or b or c) for name, a, b, c in NAMES.findall(attributes)] if attributes else []
            classes = "".join(f".{c.lower()}" for name, value in named if name == "class" for c in re.sub("[./]", "_", value).split())
            _, path, boxes, hidden, main = stack[-1]
            main = main or tag in MAIN
            if tag in WHOLE:
                framed = tag == "article" and any(c.lower() in FRAME_NAMES for _, value in named for c in value.split())
            else:
                framed = any(names_frame(c) for _, value in named for c in value.split())
            path = f"{path}/{tag}{classes}"
            if tag not in TEXT and not (main and tag in LISTS):
                boxes = (*boxes, path)
            stack.append((tag, path, boxes, hidden or tag in HIDDEN or framed, main))
            if tag in RAW:
                stop = re.compile(f"</{tag}", re.I).search(html, at)
                at = stop.start() if stop else len(html)
    text.append(html[at:])
    yield from block()


def site_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_key(url: str = "url", html: str = "html") -> Column:
    """What tells pages apart; equal copies share it."""
    return F.xxhash64(url, html)


def style_nodes(pages: DataFrame) -> DataFrame:
    """One row per page and box with text: ``host``, ``key``, ``page``, ``path``, ``content`` and ``layout``.

    ``page`` and ``content`` are hashes of all text of the page and of the box, ``layout`` is the number of its blocks.
    """
    fields = [("host", pa.string()), ("key", pa.int64()), ("page", pa.int64()), ("path", pa.string()), ("content", pa.int64()), ("layout", pa.int64())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, key, html in zip(batch.column("host").to_pylist(), batch.column("key").to_pylist(), batch.column("html"), strict=True):
                page, content, layout = 0, {}, {}
                for boxes, text in blocks(html.as_py()):
                    words = f"{text}\n".encode(errors="replace")
                    page = crc32(words, page)
                    for path in boxes:
                        content[path] = crc32(words, content.get(path, 0))
                        layout[path] = layout.get(path, 0) + 1
                rows += [{"host": site, "key": key, "page": page, "path": p, "content": c, "layout": layout[p]} for p, c in content.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    sites = pages.select(site_of(F.col("url")).alias("host"), page_key().alias("key"), "html")
    return sites.mapInArrow(scan, "host string, key long, page long, path string, content long, layout long").distinct()


def common_classes(nodes: DataFrame) -> DataFrame:
    """The classes that recur across each host's pages: ``host``, ``classes``."""
    steps = F.filter(F.split("path", STEPS), lambda step: step.startswith("."))
    seen = nodes.select("host", "page", F.explode(steps).alias("class")).distinct().groupBy("host", "class").agg(F.count(F.lit(1)).alias("n"))
    sites = nodes.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_site"))
    return (
        seen.join(sites, "host").where(F.col("n") >= F.greatest(F.lit(2), F.col("n_site") * COMMON))
        .groupBy("host").agg(F.collect_set("class").alias("classes"))
    )


def sliced(sites: DataFrame) -> DataFrame:
    """Repeat rows about sites for each ``slice``, so that the pages of a large site can be dealt out to SLICES tasks."""
    return sites.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))


def with_branch(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``slice`` and ``branch``, the path with only the site's common ``classes``."""
    common = F.coalesce("classes", F.array().cast("array<string>"))
    branch = F.array_join(F.filter(F.split("path", STEPS), lambda step: ~step.startswith(".") | F.array_contains(common, step)), "")
    dealt = nodes.withColumn("slice", F.pmod("page", F.lit(SLICES)).cast("int"))
    return dealt.join(sliced(classes), ["host", "slice"], "left").withColumn("branch", branch).drop("classes")


def merged_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes by ``branch``; those of a page that share one are merged, and copies of a page count once."""
    once = nodes.select("host", "page", "branch", "path", "content", "layout").distinct()
    return once.groupBy("host", "page", "branch").agg(F.sum("content").alias("content"), F.sum("layout").alias("layout"))


def node_importance(nodes: DataFrame) -> DataFrame:
    """Importance of each node of a site from 0 (the same on all pages) to 1 (always different).

    The entropy of the texts, and that of the number of text blocks in the node, each over the
    highest possible for the number of pages; the larger counts.
    """

    def entropy(column: str) -> DataFrame:
        n = F.sum("n")
        return (
            nodes.groupBy("host", "branch", column).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("host", "branch")
            .agg(n.alias("n_pages"), ((F.log(n) - F.sum(F.col("n") * F.log("n")) / n) / F.log(F.greatest(n, F.lit(2)))).alias(column))
        )

    return entropy("content").join(entropy("layout").drop("n_pages"), ["host", "branch"]).select(
        "host", "branch", "n_pages", F.greatest("content", "layout").alias("importance")
    )


def extract_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``, the main text of each page: blocks in page order, joined by one space.

    ``pages`` has ``url`` and ``html``; all rows and other columns are kept (an earlier ``text`` is
    replaced). Null or empty pages have an empty text; pages without a URL form one site. A site's frame
    is known from its second different page on.
    """
    pages = pages.drop("text")
    work_root(pages.sparkSession)  # checkpoints need the session's shared folder
    nodes = style_nodes(pages).checkpoint()
    nodes = with_branch(nodes, common_classes(nodes)).checkpoint()
    importance = F.col("importance") + F.when(F.col("branch").rlike(IN_MAIN), MAIN_BONUS).otherwise(0)
    frame = node_importance(merged_nodes(nodes)).where((F.col("n_pages") > 1) & (importance < threshold)).select("host", "branch")
    # Each page gets the paths of its own boxes only, however many its site has.
    key, paths = free_name(pages, "page_key"), free_name(pages, "removed")
    removed = nodes.join(sliced(frame), ["host", "slice", "branch"]).groupBy(F.col("key").alias(key)).agg(F.collect_set("path").alias(paths))
    joined = pages.withColumn(key, page_key()).join(removed, key, "left")

    def main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, off in zip(batch.column("html"), batch.column(paths), strict=True):
                drop = set(off.as_py() or ())
                texts.append(" ".join(text for boxes, text in blocks(html.as_py()) if drop.isdisjoint(boxes)))
            kept = [n for n in batch.schema.names if n not in (key, paths)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.string())], [*kept, "text"])

    return joined.mapInArrow(main_text, pages.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all pages."""
    extracted = extract_text(read_table(spark, tables, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
