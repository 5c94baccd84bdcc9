"""Main text of web pages by the text and punctuation ratios of their tag paths."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, with_fields

TOKEN = re.compile(
    r"""<!--(?:(?!-->).)*+(?:-->)?|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never page text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; they start no block of their own.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var"}
#: Elements that end a paragraph left open.
CLOSES_SELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements that hold menus, headers, footers, sidebars and forms.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}
#: Words in class, id or role that mark such parts, adverts, notices and reader comments.
ASIDE_LABEL = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav\w*|menu"
    r"|breadcrumbs?|header|masthead|footer|sidebar|aside|complementary|contentinfo|navigation|search|login|newsletter"
    r"|subscribe|share|social|related|recommend\w*|comments?|disqus|repl(?:y|ies)|widget|pagination)(?:$|[\s_-])", re.I)
ARTICLE = {"article", "main"}


#: Class names that say how a page is laid out, not what its element holds.
LAYOUT = re.compile(r"(?<![\w-])(?:with|without|has|no)[_-][\w-]+", re.I)


class Node:
    """A block element of a page; each is equal to itself only."""

    __slots__ = ("name", "label", "tag")

    def __init__(self, name: str, label: str = ""):
        self.name, self.label, self.tag = name, label, f"{name}.{label}"


Block = tuple[tuple[Node, ...], str]


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, each with the block elements open around it."""
    found, stack, text, at = [], [], [], 0

    def end_block() -> None:
        line = " ".join(unescape("".join(text)).split())
        if line:
            found.append((tuple(stack), line))
        text.clear()

    while m := TOKEN.search(html, at):
        text.append(html[at:m.start()])
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        closing, attributes = m[1] or m[4], m[3] or m[6] or ""
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "br":
            text.append(" ")
        elif name not in INLINE:
            end_block()
            if closing:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
                if depth is not None:
                    del stack[depth:]
            elif name not in VOID:
                if stack and (stack[-1].name == "p" or name in CLOSES_SELF and stack[-1].name == name):
                    stack.pop()
                stack.append(Node(name, " ".join(x for g in LABEL.findall(attributes) for x in g if x)))
    text.append(html[at:])
    end_block()
    return found


def _without_asides(found: list[Block]) -> list[Block]:
    """The blocks outside menus, adverts and the like, which elements or their labels mark.

    A label doesn't count on an element that holds the page's first article or
    headline and over half of its text: that is the frame of the page.
    """
    found = [(path, text) for path, text in found if not any(n.name in ASIDE for n in path)]
    size: dict[Node, int] = {}
    for path, text in found:
        for n in path:
            size[n] = size.get(n, 0) + len(text)
    lead = next((path for names in (ARTICLE, {"h1"}) for path, _ in found if any(n.name in names for n in path)), ())
    frame = {n for n in lead if 2 * size[n] > sum(len(text) for _, text in found)}
    aside = {n for n in size if n.label and n.name not in ("html", "body", *ARTICLE) and n not in frame
             and ASIDE_LABEL.search(LAYOUT.sub(" ", n.label))}
    return [(path, text) for path, text in found if aside.isdisjoint(path)]


def _shared(paths: list[tuple[Node, ...]]) -> int:
    """How many elements, from the root on, all paths have in common."""
    low = min(map(len, paths))
    return next((i for i in range(low) if any(p[i] is not paths[0][i] for p in paths)), low)


def content(html: str, smoothing: float = 0.1, threshold: float = 0.25) -> str:
    """The article of a page, one line for each block.

    Text length and punctuation per element are averaged for every tag path,
    smoothed over neighbouring paths, and fused as their geometric mean. Blocks
    whose path reaches ``threshold`` times the highest value are content. The
    smallest element around all of them is the article, widened to the
    ``article`` or ``main`` element around it, else to the page's headline. All
    its blocks are kept, short ones too, except menus, forms and the like.
    """
    rows = _without_asides(blocks(html))
    if not rows:
        return ""
    number: dict[tuple[str, ...], int] = {}
    place = np.array([number.setdefault(tuple(n.tag for n in p), len(number)) for p, _ in rows])
    nodes, fused = np.bincount(place), np.ones(len(number))
    for measure in (len, lambda t: 1 + sum(map(t.count, ".,;:!?"))):
        ratio = np.pad(np.bincount(place, [measure(t) for _, t in rows]) / nodes, 1, mode="edge")
        fused *= np.sqrt(smoothing * ratio[:-2] + (1 - 2 * smoothing) * ratio[1:-1] + smoothing * ratio[2:])
    chosen = [p[:-1] for (p, _), f in zip(rows, fused[place]) if f >= threshold * fused.max()]
    around = chosen[0][:_shared(chosen)]
    depth = next((i + 1 for i, n in enumerate(around) if n.name in ARTICLE), None)
    if depth is None:
        headline = next((p for p, _ in rows if any(n.name == "h1" for n in p)), around)
        depth = _shared([around, headline])
    return "\n".join(t for p, t in rows if p[:depth] == around[:depth])


def extract_content(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to every row of ``pages``.

    Null or empty pages and pages without an article give an empty text.
    A column named ``text`` is replaced; repeated rows stay.
    """
    pages = pages.drop("text")
    place = pages.columns.index(html_column)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [content(h or "") for h in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    return pages.mapInArrow(extracted, with_fields(pages, "text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = extract_content(corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
