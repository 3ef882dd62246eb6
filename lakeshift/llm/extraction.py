"""Main text of web pages: site templates found by counting subtrees, and page furniture by its markup.

Every element is hashed with all that it holds.  Spark counts on how many pages of a
host each hash occurs; elements that recur on many of them belong to the
site's template and are deleted, wherever they stand.  Paragraphs and headings inside an
article are never deleted, since a short sentence may recur by chance.

Names, forms and counts can mislead.  An element that holds the article or nearly all text
stays whatever it is called, and recurring elements with most of a page's paragraphs are its article.
"""

from __future__ import annotations

import html as entities
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import read_table, stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/)?(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*(?:>|$)",
    re.DOTALL | re.IGNORECASE,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("head nav footer aside button select dialog menu".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr tbody thead table figure figcaption".split())
# Class names, ids and roles are read in parts: "cookie-bar" is furniture, "has-sidebar" describes something else.
FURNITURE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|menu|navbar|nav|navigation"
    r"|breadcrumbs?|comments?|respond|replies|related|share|sharing|social|popup|modal|contentinfo|complementary|search|alert"
)
# Recurring paragraphs with fewer characters are a notice, whatever else the page holds.
LEAST_ARTICLE = 100
DESCRIBING = frozenset("has no not with without is".split())
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
# A new one of these ends an open one, up to the element that holds them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
}


@dataclass
class Element:
    tag: str
    attributes: str
    start: int
    end: int
    in_article: bool


def parse(html: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """Elements with their source ranges, and the text runs and tags between them.

    Runs are (start, end, tag); tag is empty for text.  Unclosed elements end with the
    element around them, as browsers do.
    """
    elements: list[Element] = []
    stack: list[Element] = []
    runs: list[tuple[int, int, str]] = []
    opened: Counter[str] = Counter()
    articles = at = 0

    def close(depth: int, end: int) -> None:
        nonlocal articles
        while len(stack) > depth:
            element = stack.pop()
            element.end = end
            opened[element.tag] -= 1
            articles -= element.tag in ("article", "main")

    for m in TOKEN.finditer(html):
        if m.start() > at:
            runs.append((at, m.start(), ""))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        runs.append((m.start(), at, tag))
        if m["close"]:
            if opened[tag]:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag)
                close(depth + 1, m.start())
                close(depth, at)
            continue
        ended, within = ENDS.get(tag, ({"p"}, {"div", "article", "section", "td", "li", "button"}) if tag not in INLINE else ((), ()))
        if any(opened[t] for t in ended):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag in ended:
                    close(i, m.start())
                    break
                if stack[i].tag in within:
                    break
        element = Element(tag, m["attributes"], m.start(), at, articles > 0)
        elements.append(element)
        if tag not in VOID and not m["attributes"].endswith("/"):
            stack.append(element)
            opened[tag] += 1
            articles += tag in ("article", "main")
    if at < len(html):
        runs.append((at, len(html), ""))
    close(0, len(html))
    return elements, runs


def subtree_hash(html: str, element: Element) -> int:
    return xxhash.xxh3_64_intdigest(html[element.start:element.end].encode("utf-8", "surrogatepass")) - (1 << 63)


def may_be_template(element: Element) -> bool:
    """Blocks that the template count covers: all outside articles, only containers inside."""
    return element.tag not in INLINE and element.tag not in VOID and element.tag not in ("html", "body", "head", "article", "main") and not (
        element.in_article and element.tag in PROSE
    )


def named_furniture(element: Element) -> bool:
    """Whether the element's attributes mark it as furniture or as hidden."""
    if not element.attributes or element.tag in ("html", "body", "article", "main"):
        return False
    attributes = {name.lower(): (a or b or c).lower() for name, a, b, c in ATTRIBUTE.findall(element.attributes)}
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    for name in " ".join(attributes.get(a, "") for a in ("class", "id", "role")).split():
        parts = re.findall("[a-z]+", name)
        if DESCRIBING.isdisjoint(parts) and any(map(FURNITURE_NAMES.fullmatch, parts)):
            return True
    return False


def outermost(elements: Iterable[Element]) -> list[tuple[int, int]]:
    """The source ranges of ``elements`` that lie in no other one, in order."""
    ranges: list[tuple[int, int]] = []
    for e in sorted(elements, key=lambda e: (e.start, -e.end)):
        if not ranges or e.start >= ranges[-1][1]:
            ranges.append((e.start, e.end))
    return ranges


class Amounts:
    """How much text lies in a part of the page, of the runs that ``within`` covers."""

    def __init__(self, html: str, runs: list[tuple[int, int, str]], within: list[tuple[int, int]], outside: list[tuple[int, int]]):
        self.starts, self.sums = [], [0]
        inner = outer = 0
        for start, end, tag in runs:
            while inner < len(within) and start >= within[inner][1]:
                inner += 1
            while outer < len(outside) and start >= outside[outer][1]:
                outer += 1
            covered = inner < len(within) and start >= within[inner][0] and not (outer < len(outside) and start >= outside[outer][0])
            if covered and not tag:
                self.starts.append(start)
                self.sums.append(self.sums[-1] + len("".join(html[start:end].split())))

    def of(self, start: int, end: int) -> int:
        return self.sums[bisect_left(self.starts, end)] - self.sums[bisect_left(self.starts, start)]


def removed_parts(html: str, elements: list[Element], runs: list[tuple[int, int, str]], templates: frozenset[int]) -> list[tuple[int, int]]:
    """The source ranges of furniture and site templates, outermost ones only, in order."""
    certain = [e for e in elements if e.tag in FURNITURE or e.tag == "header" and not e.in_article]
    named = [e for e in elements if e.tag == "form" or named_furniture(e)]
    recurring = [e for e in elements if may_be_template(e) and subtree_hash(html, e) in templates] if templates else []
    gone = outermost(certain)
    if named or recurring:
        articles = [e.start for e in elements if e.tag in ("article", "main") and not e.in_article]
        whole = [(0, len(html))]
        text = Amounts(html, runs, whole, gone)
        all_text = text.of(0, len(html))

        def holds_article(e: Element) -> bool:
            first = bisect_left(articles, e.start)
            return first < len(articles) and articles[first] < e.end

        named = [e for e in named if not holds_article(e) and (articles or text.of(e.start, e.end) <= 0.9 * all_text)]
        gone = outermost([*certain, *named])
        recurring = [e for e in recurring if not holds_article(e)]
        if recurring:
            paragraphs = Amounts(html, runs, outermost(e for e in elements if e.tag in PARAGRAPHS), gone)
            taken = sum(paragraphs.of(a, b) for a, b in outermost(recurring))
            if taken >= LEAST_ARTICLE and taken > 0.5 * paragraphs.of(0, len(html)):
                recurring = [e for e in recurring if not paragraphs.of(e.start, e.end)]
            gone = outermost([*certain, *named, *recurring])
    return gone


def main_text(html: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The page's main text: its blocks in order, one per line, without furniture and templates."""
    if not html:
        return ""
    elements, runs = parse(html)
    removed = removed_parts(html, elements, runs, templates)
    ends = [b for _, b in removed]
    main = []
    for e in elements:
        if e.tag in ("article", "main") and not e.in_article:
            around = bisect_left(ends, e.end)
            if around == len(removed) or removed[around][0] > e.start:
                main.append((e.start, e.end))
    main = main or [(0, len(html))]
    blocks, block = [], []
    skip, region = 0, 0
    for start, end, tag in runs:
        while region < len(main) and start >= main[region][1]:
            region += 1
        while skip < len(removed) and start >= removed[skip][1]:
            skip += 1
        inside = region < len(main) and start >= main[region][0] and not (skip < len(removed) and start >= removed[skip][0])
        if tag:
            if tag == "br":
                block.append(" ")
            elif tag not in INLINE and block:
                blocks.append("".join(block))
                block = []
        elif inside:
            block.append(entities.unescape(html[start:end]))
    blocks.append("".join(block))
    return "\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def host_of(url: Column) -> Column:
    """The part of a url between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def site_templates(pages: DataFrame, least_pages: int = 10, least_share: float = 0.2) -> DataFrame:
    """(host, templates): hashes of the subtrees on at least ``least_pages`` and ``least_share`` of a host's pages.

    Pages of a host with the same text count once, so a page stored many times is no template of itself.
    A page has a bounded number of blocks, so a host has at most that number over
    ``least_share`` templates.
    """

    @F.pandas_udf("content long, blocks array<long>")
    def hashes(batch: pd.Series) -> pd.DataFrame:
        out = []
        for html in batch:
            elements, runs = parse(html)
            text = " ".join(" ".join(html[start:end] for start, end, tag in runs if not tag).split())
            content = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)
            out.append((content, list({subtree_hash(html, e) for e in elements if may_be_template(e)})))
        return pd.DataFrame(out, columns=["content", "blocks"])

    rows = pages.select(host_of(F.col("url")).alias("host"), hashes(F.coalesce("html", F.lit(""))).alias("page")).select("host", "page.*")
    rows = rows.groupBy("host", "content").agg(F.first("blocks").alias("blocks"))
    # -1 counts the pages themselves.
    counts = rows.select("host", F.explode(F.concat("blocks", F.array(F.lit(-1).cast("long")))).alias("block"))
    counts = stored(counts.groupBy("host", "block").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages), "subtree-counts")
    totals = counts.where("block = -1").select("host", F.col("n").alias("pages"))
    frequent = counts.where("block <> -1").join(totals, "host").where(F.col("n") >= least_share * F.col("pages"))
    return frequent.groupBy("host").agg(F.collect_list("block").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with ``main_text``; a column of that name is replaced.

    A null or empty page has an empty text; a null url counts as a host of its own; repeated pages are
    extracted as often as they occur; no pages give no rows.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series, templates: pd.Series) -> pd.Series:
        known: dict[bytes, frozenset] = {}
        out = []
        for page, hashes in zip(html, templates):
            key = b"" if hashes is None else hashes.tobytes()
            if key not in known:
                known[key] = frozenset(() if hashes is None else hashes.tolist())
            out.append(main_text(page, known[key]))
        return pd.Series(out, dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() != "main_text"]
    rows = pages.select(F.struct(*kept).alias("row"), host_of(F.col("url")).alias("host"))
    joined = rows.join(stored(site_templates(pages), "site-templates"), "host", "left")
    return joined.select("row", extract(F.coalesce("row.html", F.lit("")), "templates").alias("main_text")).select("row.*", "main_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
