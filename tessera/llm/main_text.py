"""Main text of web pages by a style tree of each site.

Following Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data
Mining" (KDD 2003), the element trees of all pages of a host are merged: nodes
with the same tags, ids and classes from the root down become one. A node is
important if pages lay it out in many ways (presentation) or fill it with text
of their own (content); both are entropies over the host's pages. Page parts
whose tag or class names them as furniture, such as menus and adverts, have no
importance to begin with. Such a name may also tell how a whole page looks, as
in ``<body class="right-sidebar">``, so it does not count on elements that hold
the page's article or most of its text. Branches of low importance are cut from
each page, and what is left is its text.

The merged trees are aggregates that Spark computes from one scan; hosts may
have any number of pages. Copies of a page count once, or else text that only
they have would look like a part of the site. Each host's unimportant nodes make one row, and a
join by host brings them to the pages for the second scan.

Null pages count as empty and have an empty text. Pages without a usable url
are judged by their elements only, as are hosts with fewer than ``least_pages``
different texts. Repeated pages give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, staged, texts

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
FURNITURE = frozenset("aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea".split())
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in ids and classes that name page furniture.
FURNITURE_NAMES = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted recommended related
    share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets
""".split())
MAIN = frozenset(("article", "main"))
WHOLE = frozenset(("html", "body"))
#: An open element of these kinds ends where the next of its kind starts.
SIBLINGS = {"li": ("li",), "p": ("p",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: The share that every further presentation leaves to a node's content.
DAMPING = 0.9


class Page(HTMLParser):
    """Blocks of text, each with its node, and how often nodes are laid out how."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [("", 0, False, 0, 0, [])]  # tag, node, furniture, innermost main element, innermost named one, children
        self.mains, self.named = [0], [0]  # the named element around each main and each named one; 0 is none
        self.found: list[tuple[int, bool, int, int, str]] = []
        self.layouts: Counter[tuple[int, int]] = Counter()
        self.text: list[str] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        self._flush()
        cut = self._cut_names()
        self.blocks = [(node, furniture or cut[named], main > 0, text) for node, furniture, main, named, text in self.found]

    def _cut_names(self) -> list[bool]:
        """By named element, whether it or one around it is furniture: all but
        those that hold the page's article or most of its text."""
        held, own = [0] * len(self.named), [0] * len(self.mains)
        for _, furniture, main, named, text in self.found:
            if not furniture:
                held[named] += len(text)
                if named == self.mains[main]:
                    own[main] += len(text)
        for at in range(len(held) - 1, 0, -1):
            held[self.named[at]] += held[at]
        whole = {at for at, n in enumerate(held) if 2 * n > held[0]}
        own[0] = 0
        around = self.mains[own.index(max(own))]  # teasers and comments can be articles too, but shorter ones
        while around:
            whole.add(around)
            around = self.named[around]
        cut = [False]
        for at in range(1, len(held)):
            cut.append(cut[self.named[at]] or at not in whole)
        return cut

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            _, node, furniture, main, named, _ = next(x for x in reversed(self.open) if x[0] not in INLINE)
            self.found.append((node, furniture, main, named, text))

    def _end(self) -> None:
        tag, node, *_, children = self.open[-1]
        if tag not in INLINE:
            self._flush()
            self.layouts[node, xxhash.xxh3_64_intdigest(" ".join(children)) >> 1] += 1
        self.open.pop()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in INLINE:
            self._flush()
        if tag in SIBLINGS:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in SIBLINGS[tag]:
                    while len(self.open) > at:
                        self._end()
                    break
                if self.open[at][0] not in INLINE:
                    break
        self.open[-1][-1].append(tag)
        if tag in VOID:
            return
        _, above, furniture, main, named, _ = self.open[-1]
        values = {name: value or "" for name, value in attributes if name in ("id", "class", "role")}
        names = f"{values.get('id', '')} {values.get('class', '')}"
        node = above if tag in INLINE else xxhash.xxh3_64_intdigest(f"{above} {tag} {names}", 1) >> 1
        furniture = furniture or tag in FURNITURE and not (main and tag == "header") or values.get("role") in FURNITURE_ROLES
        if tag in MAIN:
            self.mains.append(named)
            main = len(self.mains) - 1
        elif tag not in WHOLE and any(x.lower() in FURNITURE_NAMES for x in NAME.findall(names)):
            self.named.append(named)
            named = len(self.named) - 1
        self.open.append((tag, node, furniture, main, named, []))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # a slash does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self._end()
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def main_blocks(page: Page, unimportant: frozenset[int]) -> list[str]:
    """Texts outside cut branches; of the article only, if the page marks one."""
    left = [(main, text) for node, furniture, main, text in page.blocks if not furniture and node not in unimportant]
    marked = any(main for main, _ in left)
    return [text for main, text in left if main or not marked]


def with_hosts(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://([^/?#:]+)", 1)))


def unimportant_nodes(pages: DataFrame, threshold: float = 0.2, least_pages: int = 5) -> DataFrame:
    """(_host, nodes): the merged tree's nodes below the threshold, a row for each host that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("node", pa.int64()), ("layout", pa.bool_()), ("feature", pa.int64()), ("n", pa.int64())]))
        for batch in slices(batches):
            found = {}
            for host, html in zip(batch.column("_host").to_pylist(), texts(batch, "html")):
                page = Page(html)
                content = sorted({(node, xxhash.xxh3_64_intdigest(text) >> 1) for node, furniture, _, text in page.blocks if not furniture})
                features = [(node, False, feature, 1) for node, feature in content]
                features += [(node, True, feature, n) for (node, feature), n in sorted(page.layouts.items())]
                key = host, xxhash.xxh3_128_digest(repr(content))
                found[key] = min(found.get(key, features), features)
            if found:
                features = [[dict(zip(("node", "layout", "feature", "n"), x)) for x in page] for page in found.values()]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found)), pa.array(features, kind)], ["_host", "page", "features"])

    # a row for each different page; of copies that are laid out in different ways, the least
    different = staged(with_hosts(pages).where("_host <> ''").select("_host", "html")
                       .mapInArrow(run, "_host string, page binary, features array<struct<node:long,layout:boolean,feature:long,n:long>>")
                       .groupBy("_host", "page").agg(F.min("features").alias("features")), "different-pages")
    tree = different.select("_host", F.explode("features").alias("f")).groupBy("_host", "f.node", "f.layout", "f.feature").agg(F.sum("f.n").alias("n"))
    layout = F.col("layout")
    nodes = tree.groupBy("_host", "node").agg(
        F.sum(F.when(layout, F.col("n"))).alias("seen"), F.count(F.when(layout, 1)).alias("layouts"),
        F.sum(F.when(layout, F.col("n") * F.ln("n"))).alias("same"), F.avg(F.when(~layout, F.ln("n"))).alias("spread"))
    hosts = different.groupBy("_host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages).select("_host", F.ln("pages").alias("all"))
    # entropies in units of the number of pages: 0 for one way on all pages, 1 for a different one on each
    presentation = F.coalesce((F.ln("seen") - F.col("same") / F.col("seen")) / F.nullif(F.ln("seen"), F.lit(0.0)), F.lit(1.0))
    own_text = 1 - F.col("spread") / F.col("all")
    rest = F.pow(F.lit(DAMPING), F.col("layouts"))
    return (nodes.where("spread IS NOT NULL").join(hosts, "_host")
            .where((1 - rest) * presentation + rest * own_text < threshold)
            .groupBy("_host").agg(F.collect_set("node").alias("nodes")))


def extract_main_text(pages: DataFrame, threshold: float = 0.2, least_pages: int = 5) -> DataFrame:
    """(page_id, url, text, n_chars) for every row."""
    cut = staged(unimportant_nodes(pages, threshold, least_pages), "unimportant-nodes")
    names = ["page_id", "url", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = ["\n".join(main_blocks(Page(html), frozenset(nodes or ()))) for html, nodes in zip(texts(batch, "html"), batch.column("nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], names)

    joined = with_hosts(pages.select(F.col("page_id").cast("long"), "url", "html")).join(cut, "_host", "left").select("page_id", "url", "html", "nodes")
    return joined.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
