"""Main text of web pages, without what a site repeats on its pages."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import FILE_ID, ROW_ID, identified, saved

LEAST_PAGES = 5

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>"""
                   r"""|</?[a-zA-Z!?][^>]*+(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Words that name parts beside the text, and words that may stand with them in a name without changing its sense.
BESIDE = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice
popup modal newsletter subscribe menu nav navbar navigation breadcrumb breadcrumbs sidebar footer comment comments disqus share sharing
social related contentinfo complementary""".split())
HEADERS = {"header", "masthead"}
NEUTRAL = set("""site page main top bottom left right global primary secondary box bar block list item items wrap wrapper container inner
outer section area widget links buttons icons form text content post""".split())
#: Their content is not markup; it ends at the closing tag only.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BOILERPLATE = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "td", "th", "tr", "figcaption"}
CONTAINERS = {"html", "body", "article", "main", "section", "div", "header", "ul", "ol", "dl", "table", "tbody", "thead",
              "tfoot", "figure", "address", "fieldset", "details", "hgroup", *(BOILERPLATE - RAW)}
ARTICLES = {"article", "main"}
BLOCKS = PARAGRAPHS | CONTAINERS | {"hr"}


@dataclass
class Element:
    """A block-level element: its parent's number, and the range of text blocks below it."""

    tag: str
    parent: int
    skipped: bool
    first: int
    last: int = -1


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements of a page and its text blocks, each with the number of its element.

    Forms and elements named like menus or adverts are skipped, unless they are or
    enclose an article: then the name or form concerns the page, not a part of it.  So
    does a form with most of the text of a page without articles.
    White space inside a block becomes one space, references are decoded, and
    markup that is never closed or cut off ends where its parent or the page ends.
    """
    elements, blocks, stack, text = [Element("", -1, False, 0)], [], [0], []
    named: set[int] = set()
    articles, tags = 0, Counter()

    def close_block() -> None:
        if content := " ".join(html.unescape("".join(text)).split()):
            blocks.append((stack[-1], content))
        text.clear()

    def close(depth: int) -> None:
        close_block()
        nonlocal articles
        while len(stack) > depth:
            element = elements[stack.pop()]
            element.last = len(blocks)
            tags[element.tag] -= 1
            articles -= element.tag in ARTICLES

    at, end = 0, len(page)
    while at < end:
        token = TOKEN.search(page, at)
        text.append(page[at:token.start() if token else end])
        if not token:
            break
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag in RAW and not token["end"]:
            finish = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = finish.end() if finish else end
        elif tag in BLOCKS and token["end"]:
            depth = next(i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag) if tags[tag] else 0
            close(depth) if depth else close_block()
        elif tag in BLOCKS:
            close(len(stack) - (elements[stack[-1]].tag in PARAGRAPHS and tag not in ("td", "th", "p") or elements[stack[-1]].tag == "p"))
            if tag == "form" or tag not in ("html", "body", "main") and _beside(token["attributes"] or "", articles > 0):
                named.add(len(elements))
            skipped = tag in BOILERPLATE - {"form"} or tag == "header" and not articles
            elements.append(Element(tag, stack[-1], skipped, len(blocks)))
            if tag not in VOID:
                stack.append(len(elements) - 1)
                tags[tag] += 1
                articles += tag in ARTICLES
            else:
                elements[-1].last = len(blocks)
    close(0)
    around = _around_articles(elements) or _page_forms(elements, blocks)
    for i, e in enumerate(elements[1:], 1):
        e.skipped = e.skipped or elements[e.parent].skipped or i in named and i not in around
    return elements, blocks


def _beside(attributes: str, in_article: bool) -> bool:
    """Whether a whole class, id or role says that the element isn't part of the text."""
    for name in " ".join(NAMED.findall(attributes)).replace('"', " ").replace("'", " ").lower().split():
        words = set(re.findall("[a-z]+", name))
        own = words & (BESIDE if in_article else BESIDE | HEADERS)
        if own and words - own <= NEUTRAL:
            return True
    return False


def _page_forms(elements: list[Element], blocks: list[tuple[int, str]]) -> set[int]:
    """The forms that each hold more than three quarters of the page's text."""
    upto = [0, *accumulate(len(t) for _, t in blocks)]
    return {i for i, e in enumerate(elements) if e.tag == "form" and 4 * (upto[e.last] - upto[e.first]) > 3 * upto[-1]}


def _around_articles(elements: list[Element]) -> set[int]:
    """Articles and what encloses them; an article within another one, such as a comment, is a part of that."""
    within, around = [False] * len(elements), set()
    for i, e in enumerate(elements[1:], 1):
        within[i] = within[e.parent] or elements[e.parent].tag == "article"
        if e.tag in ("article", "main") and not within[i]:
            while i > 0 and i not in around:
                around.add(i)
                i = elements[i].parent
    return around


def _hash(tag: str, blocks: list[tuple[int, str]]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join([tag, *(t for _, t in blocks)]).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def subtrees(elements: list[Element], blocks: list[tuple[int, str]]) -> dict[int, int]:
    """Hashes of the elements that may belong to a site's template, by element number.

    An article or what encloses it never does, nor do single paragraphs of an
    article: those may be quoted or mirrored elsewhere on the site.
    """
    inside, around = {0}, set()
    for i, e in enumerate(elements[1:], 1):
        if e.tag in ("article", "main"):
            parent = i
            while parent > 0:
                around.add(parent)
                parent = elements[parent].parent
        if e.parent in inside and e.parent or e.tag in ("article", "main"):
            inside.add(i)
    return {i: _hash(e.tag, blocks[e.first:e.last]) for i, e in enumerate(elements) if i and e.last > e.first
            and i not in around and e.tag not in ("html", "body") and not (i in inside and e.tag in PARAGRAPHS)}


def main_text(page: str | None, template: set[int]) -> str:
    """The blocks of the page's articles (else of its whole body) outside menus, adverts and the site's template."""
    elements, blocks = parse(page or "")
    dropped = {i for i, h in subtrees(elements, blocks).items() if h in template} if template else set()
    keep, article = [False] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements):
        above = i == 0 or keep[e.parent]
        keep[i] = above and not e.skipped and i not in dropped
        article[i] = e.tag in ("article", "main") or i > 0 and article[e.parent]
    found = [(article[i], t) for i, t in blocks if keep[i]]
    if any(a for a, _ in found):
        found = [(a, t) for a, t in found if a]
    return "\n\n".join(t for _, t in found)


def _page_subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for file, row, host, page in zip(batch[FILE_ID], batch[ROW_ID], batch["host"], batch["html"]):
            elements, blocks = parse(page)
            body = _hash("", blocks)
            rows += [(file, row, host, h, body) for h in set(subtrees(elements, blocks).values())]
        yield pd.DataFrame(rows, columns=["_f", "_r", "host", "subtree", "body"])


def _page_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page, set() if known is None else set(known)) for page, known in zip(batch["html"], batch["template"])]
        yield batch.drop(columns=["html", "template"]).assign(text=texts)


def site_templates(pages: DataFrame) -> DataFrame:
    """Per page those of its element subtrees that recur on at least ``LEAST_PAGES`` different pages of its host.

    Copies of one page count once.  Recurring subtrees are joined to the pages
    that have them, so no list grows with a host.  Returns ``_f, _r``, the page's
    row identity, and ``template``.
    """
    found = saved(pages.select(FILE_ID, ROW_ID, "host", "html").where("html is not null")
                  .mapInPandas(_page_subtrees, "_f bigint, _r bigint, host string, subtree bigint, body bigint"), "page-subtrees")
    recurring = (found.select("host", "subtree", "body").distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= LEAST_PAGES).select("host", "subtree"))
    return (found.join(saved(recurring, "site-templates"), ["host", "subtree"], "left_semi")
            .groupBy("_f", "_r").agg(F.collect_list("subtree").alias("template")))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Element subtrees are hashed and counted per host over all pages; those that
    recur are deleted along with menus, headers, footers, sidebars, notices,
    adverts, forms and comments.  NULL and empty pages give an empty text.  Pages
    without a host in their URL count as one site.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    own = identified(pages.select("page_id", "url", "html"), "web-pages").withColumn("host", host)
    joined = (own.join(site_templates(own), (F.col(FILE_ID) == F.col("_f")) & (F.col(ROW_ID) == F.col("_r")), "left")
              .select("page_id", "url", "html", "template"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (joined.mapInPandas(_page_texts, f"page_id {id_type}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))
