"""Main text of web pages, by a style tree for each site.

The pages of a host are merged into one tree: each element is a node, named by the elements around it.
What stands at a node on many pages tells its importance. A node that nearly always shows one of a few
contents, like a slogan or a notice, has low entropy and is left out of every page; a node whose content
differs from page to page is kept. Elements that HTML declares to be no content (menus, footers, forms) are
left out whatever they show. Class names (adverts, comments by readers) only count against branches beside
the main one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, stored

# Elements whose text is never content.
OTHER_ELEMENTS = frozenset(
    "head title script style noscript template svg math iframe object canvas nav header footer aside menu dialog "
    "form button select textarea input label fieldset".split()
)
# Their content is text up to the closing tag, whatever it looks like.
RAW_ELEMENTS = frozenset("script style textarea title noscript iframe".split())
# What they hold is the page's own content, whatever their class names say.
MAIN_ELEMENTS = frozenset(("html", "body", "main", "article"))
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line; all others part blocks.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# An opening tag of the key closes an open element of the value.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
} | dict.fromkeys(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(),
    {"p"},
)
# Words in a class, id or role that name something beside the article.
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|nav\w*|newsletter|"
    r"notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+[^>]*)>|<[!?][^>]*>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

LEAST_PAGES = 20
LEAST_IMPORTANCE = 0.2


class Block(NamedTuple):
    """A block of text, its node, the branches around it with a name of ``OTHER_NAMES``, and whether it is in a main or article element."""

    node: int
    text: str
    named: tuple[int, ...]
    main: bool


def blocks(page: str | None) -> list[Block]:
    """The blocks of text of a page outside elements that are never content.

    A node is a number made from the names and classes of the elements around the block, inline ones left
    out. Character references are decoded and white space is turned into single spaces.
    """
    found: list[Block] = []
    parts: list[str] = []
    # Open elements: name, node, whether it lies in an element that is no content, named branches, main.
    open_elements: list[tuple[str, int, bool, tuple[int, ...], bool]] = [("", 0, False, (), False)]
    page, at = page or "", 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, node, _, named, main = open_elements[-1]
            found.append(Block(node, text, named, main))
        parts.clear()

    while at < len(page):
        tag = _MARKUP.search(page, at)
        if not open_elements[-1][2]:
            parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        inline = name in INLINE_ELEMENTS
        if name == "br":
            parts.append(" ")
            continue
        if not inline:
            end_block()
        if tag[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    if open_elements[depth - 1][3] != open_elements[-1][3]:
                        end_block()  # a named element inside a line
                    del open_elements[depth:]
                    break
                if inline and open_elements[depth][0] not in INLINE_ELEMENTS:
                    break
            continue
        if name in CLOSED_BY:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] in CLOSED_BY[name]:
                    del open_elements[depth:]
                    break
                if open_elements[depth][0] not in INLINE_ELEMENTS and open_elements[depth][0] not in CLOSED_BY[name]:
                    break
        if name in RAW_ELEMENTS:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        if name in VOID_ELEMENTS or tag[3].endswith("/") and name not in RAW_ELEMENTS and inline:
            continue
        _, node, other, named, main = open_elements[-1]
        names = " ".join("".join(value) for value in _NAMES.findall(tag[3])) if tag[3] else ""
        other = other or name in OTHER_ELEMENTS
        beside = bool(names and OTHER_NAMES.search(names))
        main = main or name in ("main", "article") and not beside
        if beside and name not in MAIN_ELEMENTS:
            end_block()
            named = (*named, at)  # where it starts tells it from others
        if not inline:
            node = xxhash.xxh3_64_intdigest(f"{node} {name} {names}") >> 1
        open_elements.append((name, node, other, named, main))
    end_block()
    return found


def without_named_branches(found: list[Block]) -> list[Block]:
    """The blocks outside branches that their names and their place both tell to lie beside the content.

    A named branch goes if there is a main or article element's text outside it. Without such text anywhere,
    it goes unless it holds more than half of all text.
    """
    total, mains = sum(len(block.text) for block in found), sum(block.main for block in found)
    sizes: Counter = Counter()
    mains_in: Counter = Counter()
    for block in found:
        for branch in block.named:
            sizes[branch] += len(block.text)
            mains_in[branch] += block.main
    gone = {branch for branch, size in sizes.items() if mains_in[branch] < mains or not mains and 2 * size <= total}
    return [block for block in found if gone.isdisjoint(block.named)]


def host_of(url: str) -> Column:
    """The host of the address in column ``url``, in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _page_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page a digest of all its blocks, and each different content with its node."""
    for batch in batches:
        digests, contents = [], []
        for page in batch.column("html").to_pylist():
            found = [(block.node, xxhash.xxh3_64_intdigest(block.text) >> 1) for block in blocks(page)]
            digests.append(xxhash.xxh3_128_digest(repr(found)))
            contents.append([{"node": node, "content": content} for node, content in dict.fromkeys(found)])
        kind = pa.list_(pa.struct([("node", pa.int64()), ("content", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(digests, pa.binary()), pa.array(contents, kind)], ["host", "digest", "contents"]
        )


def unimportant_nodes(pages: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """Per ``host`` of ``pages`` (``host``, ``html``): the list ``nodes`` of nodes with low importance.

    Importance is the entropy of a node's contents over its showings, from 0 (always the same) to 1 (never
    the same twice). Pages of a host with the same blocks count once, so that copies of an article do not make
    it look like a notice. Nodes shown fewer than ``least_pages`` times are not judged.
    """
    found = pages.mapInArrow(_page_contents, "host string, digest binary, contents array<struct<node: long, content: long>>")
    contents = found.dropDuplicates(["host", "digest"]).select("host", F.inline("contents"))
    contents = contents.groupBy("host", "node", "content").agg(F.count("*").alias("pages"))
    shown = F.sum("pages")
    entropy = F.log(shown) - F.sum(F.col("pages") * F.log("pages")) / shown
    nodes = contents.groupBy("host", "node").agg(shown.alias("shown"), (entropy / F.log(shown + 1)).alias("importance"))
    low = nodes.filter((F.col("shown") >= least_pages) & (F.col("importance") < least_importance))
    return low.groupBy("host").agg(F.collect_list("node").alias("nodes"))


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, nodes in zip(batch.column("html").to_pylist(), batch.column("nodes").to_pylist(), strict=True):
            left_out = set(nodes or ())
            varied = [block for block in blocks(page) if block.node not in left_out]
            texts.append(" ".join(block.text for block in without_named_branches(varied)))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def extract(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: ``row``, the unchanged row as a struct, and ``text``.

    A null page, or one without content, has an empty text. Pages without a host are judged together.
    """
    hosted = pages.select(F.struct("*").alias("row"), host_of(url).alias("host"), F.col(page).alias("html"))
    low = stored(unimportant_nodes(hosted.select("host", "html")), "unimportant-nodes").withColumnRenamed("host", "of_host")
    joined = hosted.join(low, F.col("host") == F.col("of_host"), "left").select("row", "html", "nodes")
    schema = joined.select("row", F.lit("").alias("text")).schema
    return joined.mapInArrow(_main_text, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    texts = extract(pages.select("page_id", "url", "html"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
