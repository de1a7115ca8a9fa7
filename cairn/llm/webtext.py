"""Main text of web pages, without the parts that a site repeats on its pages.

Every element that holds other elements or loose text is hashed with all it
contains. Spark counts each hash per host, and what surrounds many different
texts there is the site's template and goes. What too few pages show is told
by the role that its tag and class name: menus, forms, adverts, comments.

Paragraphs, headings and list entries are never compared alone: a passage
that many articles quote is part of each of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cairn.llm.common import ready, stored

#: Elements that end a block of text.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre figcaption address summary".split())
CONTAINERS = frozenset("div section article main body html head header footer nav aside ul ol dl table thead tbody tfoot "
                       "figure form fieldset details dialog menu search center hgroup iframe object svg math script style "
                       "noscript template select textarea button title audio video canvas".split())
#: Never text for readers, wherever they stand.
SILENT = frozenset("head script style noscript template iframe object svg math select textarea button title dialog menu "
                   "audio video canvas nav aside footer search".split())
#: Words of class, id and role names: parts that are no article, whatever they hold ...
APART = frozenset("comment comments disqus replies respond related recommended footer nav navbar navigation menu breadcrumb "
                  "breadcrumbs pagination complementary contentinfo".split())
#: ... and parts that are none unless they wrap one.
BESIDE = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent gdpr notice notices "
                   "popup modal overlay newsletter subscribe signup login sidebar widget share sharing social search "
                   "toolbar alert dialog form".split())
#: An open element on the left ends when one on the right starts inside it.
ENDED_BY = {"p": TEXT_BLOCKS | CONTAINERS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}}
FREE, WEAK, STRONG = range(3)


class _Page(HTMLParser):
    """Collects text blocks with the containers around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, bool]] = []  # tag, container, how hidden, inside an article
        self.parts: list[str] = []    # tags and text so far, what containers are hashed from
        self.spans: list[list[int]] = []
        self.text: list[str] = []
        self.blocks: list[tuple[str, list[int], bool, bool]] = []
        self.feed(_whole_tags(html))
        self.close()
        while self.open:
            self._pop()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.parts.append(text)
            _, _, hidden, inside = self.open[-1] if self.open else ("", -1, FREE, False)
            self.blocks.append((text, [c for _, c, _, _ in self.open if c >= 0], hidden == FREE, inside))

    def _pop(self) -> None:
        self._flush()
        _, container, _, _ = self.open.pop()
        if container >= 0:
            self.spans[container][1] = len(self.parts)

    def handle_starttag(self, tag, attrs) -> None:
        if tag not in TEXT_BLOCKS and tag not in CONTAINERS:
            if tag in ("br", "td", "th", "hr", "img", "input", "option", "label"):
                self.text.append(" ")
            return
        self._flush()
        while self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
            self._pop()
        _, _, hidden, inside = self.open[-1] if self.open else ("", -1, FREE, False)
        own = _hidden(tag, attrs, inside)
        if tag in ("article", "main") and own < STRONG and hidden < STRONG:
            hidden, inside = FREE, True
        container = -1
        if tag in CONTAINERS and tag not in ("html", "body", "article", "main"):
            container = len(self.spans)
            self.spans.append([len(self.parts), 0])
        self.parts.append(f"<{tag}>")
        self.open.append((tag, container, max(hidden, own), inside))

    def handle_endtag(self, tag) -> None:
        if any(o[0] == tag for o in self.open):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()
        elif tag in TEXT_BLOCKS:
            self._flush()

    def handle_data(self, data) -> None:
        self.text.append(data)


def _hidden(tag: str, attrs, inside: bool) -> int:
    if tag in SILENT:
        return STRONG
    level = WEAK if tag == "form" or tag == "header" and not inside else FREE
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return STRONG
        if name in ("class", "id", "role") and value and tag not in ("html", "body"):
            words = set(re.split(r"[^a-z]+", value.lower()))
            if words & APART:
                return STRONG
            if words & BESIDE or not inside and words & {"header", "masthead"}:
                level = WEAK
    return level if tag not in ("article", "main") else FREE


def _whole_tags(html: str) -> str:
    """Leave out a comment or tag that the end of the page cuts off."""
    at = html.rfind("<!--")
    if at >= 0 and html.find("-->", at) < 0:
        html = html[:at]
    at = html.rfind("<")
    return html[:at] if at >= 0 and html.find(">", at) < 0 and re.match(r"</?[A-Za-z!]|<$", html[at:at + 3]) else html


def text_blocks(html: str | None) -> list[tuple[str, list[int], bool]]:
    """Blocks of a page in order: text, hashes of the containers around it, and whether its role is main text.

    If an article or main element holds text, only that is main text. White
    space within a block counts as one space.
    """
    page = _Page(html or "")
    hashes = [xxh3_64_intdigest("\0".join(page.parts[a:b]).encode("utf-8", "replace")) - (1 << 63) for a, b in page.spans]
    marked = any(shown and inside for _, _, shown, inside in page.blocks)
    return [(text, [hashes[c] for c in around], shown and (inside or not marked))
            for text, around, shown, inside in page.blocks]


def _host(url: str | None) -> str | None:
    try:
        return urlsplit(url or "").hostname
    except ValueError:
        return None


SALTS = 16  # shares into which the pages of one very common element are dealt


def main_text(pages: DataFrame, least: int = 10, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """Main text of every page: page_id, url, text, one row per input row.

    Containers that stand around at least ``least`` different texts of one
    host are template and are deleted. A text is told by its longest block,
    so copies of one article do not make it a template. Pages without a
    readable host keep all their containers. Blocks are joined by an empty
    line; null, empty and wholly hidden pages give an empty text.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                blocks = [text_blocks(h) for h in part.column(3).to_pylist()]
                hosts = [_host(u) for u in part.column(2).to_pylist()]
                cells = [[{"text": t, "around": a, "main": m} for t, a, m in page] for page in blocks]
                kind = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64())), ("main", pa.bool_())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(hosts, pa.string()), pa.array(cells, kind)],
                    ["key", "page_id", "url", "host", "blocks"])

    kind = dict(pages.select(F.col(id_col).alias("id")).dtypes)["id"]
    rows = ready(pages).select(F.xxhash64(id_col, url_col, html_col).alias("key"), F.col(id_col), F.col(url_col), F.col(html_col))
    blocks = rows.mapInArrow(parsed, f"key long, page_id {kind}, url string, host string, "
                                     "blocks array<struct<text: string, around: array<long>, main: boolean>>")
    longest = F.array_max(F.transform("blocks", lambda b: F.struct(F.length(b["text"]), b["text"])))
    seen = stored(blocks.where("host IS NOT NULL").select(
        "key", "host", F.xxhash64(longest).alias("about"), F.explode(F.array_distinct(F.flatten("blocks.around"))).alias("part")))
    template = seen.select("host", "part", "about").distinct().groupBy("host", "part").count().where(F.col("count") >= least)
    # The menu of a very large site stands on a large share of all pages: deal its pages out.
    template = template.select("host", "part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = seen.withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).join(template, ["host", "part", "salt"])
    gone = found.groupBy("key").agg(F.collect_set("part").alias("gone"))
    kept = F.filter("main", lambda b: ~F.coalesce(F.arrays_overlap(b["around"], "gone"), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text")
    # Only what can stay moves to the join.
    main = F.transform(F.filter("blocks", lambda b: b["main"]), lambda b: F.struct(b["text"].alias("text"), b["around"].alias("around")))
    return blocks.select("key", "page_id", "url", main.alias("main")).join(gone, "key", "left").select("page_id", "url", text)
