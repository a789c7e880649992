"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. What the page says about its parts (element names, class names)
and a classifier over each block's own text tell how likely a block is content; those are its ties
to the two sides. Blocks that follow each other or share an element are tied to each other. The
cheapest cut through all ties then labels whole stretches alike: a one-word paragraph within an
article stays with it, and a long advert between two menus does not.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from math import log1p

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.llm.staging import packed_columns, read_corpus, staged

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot"
    " th thead tr ul".split())
#: Blocks that hold text but no other blocks worth telling apart.
LEAVES = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary td th tr".split())
HEADINGS = frozenset("h1 h2 h3".split())
#: Elements and the words in class names and ids that say what a part of a page is.
CONTENT_ELEMENTS = frozenset("article main".split())
OTHER_ELEMENTS = frozenset("aside dialog footer menu nav".split())
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
CONTENT_WORDS = frozenset("article articlebody content entry post story".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus"
    " footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted"
    " related recommended search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
#: Text in these elements is never read as text of the page.
UNREAD = "script|style|title|template|noscript|textarea|select|button|iframe|svg|math|object|audio|video|canvas"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<({UNREAD})\b(?:[^"'<>]|"[^"]*"|'[^']*')*+(?:/>|>.*?(?:</\1\s*>|\Z))"""
    r"""|<(/?)([a-z][^\s/<>]*)((?:[^"'<>]|"[^"]*"|'[^']*')*+)>|</?[a-z][^<>]*(?:>|\Z)""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

#: Ties to a side by what the page says, ties between blocks, and the most that a text adds; all in
#: thousandths of the log odds.
SAID_CONTENT, SAID_OTHER, MOST_BY_TEXT = 4000, -9000, 2000
NEXT, SAME_ELEMENT, NESTED = 800, 800, 400
#: Pages that the classifier is fitted on, about.
FITTED_PAGES = 2000
#: Weights of ``features`` while no page names its parts: long texts without links are content.
PLAIN = (-2.0, 1.0, -4.0, 0.5, 1.0)


def _said(tag: str, attributes: str) -> int:
    """1 if an element's name, role, class or id marks content, -1 if it marks something else, or 0."""
    said = -1 if tag in OTHER_ELEMENTS else int(tag in CONTENT_ELEMENTS)
    if said < 0 or not attributes or tag in ("html", "body"):
        return said
    for name, *values in NAMES.findall(attributes):
        value = "".join(values).lower()
        name = name.lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in OTHER_ROLES):
            return -1
        if name in ("class", "id"):
            for label in value.split():
                words = WORD.findall(label)
                # "with-sidebar" describes what stands beside the element.
                if not {"has", "with", "no"} & set(words):
                    if not OTHER_WORDS.isdisjoint(words):
                        return -1
                    said = said or int(not CONTENT_WORDS.isdisjoint(words))
    return said


class Page:
    """The blocks of a page: ``texts``, what is ``said`` about each, its ``features``, and the
    ``element`` that holds it. ``outer`` gives for every element the one around it."""

    def __init__(self, html: str):
        self.texts, self.said, self.features, self.element, self.outer = [], [], [], [], [0]
        stack = [("", 0, 0)]  # open elements: name, what is said of them, number
        parts, linked, in_link, heading, own, at = [], 0, False, False, 0, 0

        def end_block() -> None:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                said = stack[-1][1]
                self.texts.append(text)
                self.said.append(own if said == 0 or own < 0 else said)
                self.element.append(stack[-1][2])
                self.features.append((log1p(text.count(" ") + 1), min(1.0, linked / len(text)), float(text[-1] in ".!?…"), float(heading)))

        for token in TOKEN.finditer(html):
            if at < token.start():
                parts.append(html[at:token.start()])
                linked += (token.start() - at) * in_link
            at = token.end()
            closing, tag, attributes = token[2], token[3], token[4]
            if tag is None:
                continue
            tag = tag.lower()
            if tag not in BLOCKS:
                if tag == "a":
                    in_link = not closing
                elif tag == "br":
                    parts.append(" ")
                continue
            end_block()
            linked, heading, own = 0, tag in HEADINGS and not closing, 0
            if tag in LEAVES:
                own = 0 if closing else _said(tag, attributes)
            elif not closing:
                said, around = _said(tag, attributes), stack[-1][1]
                if tag in ("form", "fieldset") and not said:
                    said = -1
                if tag == "header" and around == 0:
                    said = -1
                # An article within a form is content: some pages are one form.
                if around < 0 and not (stack[-1][0] == "form" and tag in CONTENT_ELEMENTS):
                    said = -1
                self.outer.append(stack[-1][2])
                stack.append((tag, said or around, len(self.outer) - 1))
                in_link = False
            elif any(name == tag for name, _, _ in stack[-50:]):
                while stack.pop()[0] != tag:
                    pass
                in_link = False
        parts.append(html[at:])
        end_block()


def separate(supplies: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes lie on the content side of the minimum cut, by maximum flow.

    A node's positive supply ties it to the content side, a negative one to the other; ``ties`` are
    (node, node, strength). Flow runs from supplies to demands along shortest ways, all ways of one
    length at once, until no way is left.
    """
    left, around = list(supplies), [[] for _ in supplies]
    to, room = [], []
    for a, b, strength in ties:
        around[a].append(len(to))
        around[b].append(len(to) + 1)
        to += (b, a)
        room += (strength, strength)
    while True:
        sources = [u for u, supply in enumerate(left) if supply > 0]
        depth = [-1] * len(left)
        for u in sources:
            depth[u] = 0
        reached, queue = False, list(sources)
        for u in queue:
            if left[u] < 0:
                reached = True
                continue
            for edge in around[u]:
                if room[edge] and depth[to[edge]] < 0:
                    depth[to[edge]] = depth[u] + 1
                    queue.append(to[edge])
        if not reached:
            return [d >= 0 for d in depth]
        following = [0] * len(left)
        for source in sources:
            way, u = [], source
            while left[source]:
                if left[u] < 0:
                    flow = min(left[source], -left[u], *[room[edge] for edge in way])
                    left[source] -= flow
                    left[u] += flow
                    for edge in way:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    way, u = [], source
                elif following[u] < len(around[u]):
                    edge = around[u][following[u]]
                    if room[edge] and depth[to[edge]] == depth[u] + 1:
                        way.append(edge)
                        u = to[edge]
                    else:
                        following[u] += 1
                elif way:
                    u = to[way.pop() ^ 1]
                    following[u] += 1
                else:
                    break


def main_text(html: str, weights: tuple[float, ...] = PLAIN) -> str:
    """The text of a page's content blocks in page order, joined by single spaces."""
    page = Page(html)
    supplies = []
    for said, features in zip(page.said, page.features):
        odds = weights[0] + sum(w * f for w, f in zip(weights[1:], features))
        by_text = max(-MOST_BY_TEXT, min(MOST_BY_TEXT, round(1000 * odds)))
        supplies.append(by_text + (SAID_CONTENT if said > 0 else SAID_OTHER if said < 0 else 0))
    if min(supplies, default=0) >= 0 or max(supplies) <= 0:  # one side only
        return " ".join(text for text, supply in zip(page.texts, supplies) if supply > 0)
    n = len(supplies)
    ties = [(i, i + 1, NEXT) for i in range(n - 1)] + [(i, n + element, SAME_ELEMENT) for i, element in enumerate(page.element)]
    ties += [(n + i, n + outer, NESTED) for i, outer in enumerate(page.outer) if i]
    content = separate(supplies + [0] * len(page.outer), ties)
    return " ".join(text for text, kept in zip(page.texts, content) if kept)


def fit_text_weights(pages: DataFrame) -> tuple[float, ...]:
    """Weights of a block's ``features`` for being content, learned where pages say what their parts are.

    Fitted on about ``FITTED_PAGES`` pages, chosen by a hash of their text; both kinds weigh alike.
    ``PLAIN`` if those pages do not name parts of both kinds.
    """
    share = FITTED_PAGES / max(1, pages.count())
    html = pages.select(F.col("html").cast("string").alias("html")).where("html IS NOT NULL")
    chosen = html.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(float(said > 0), list(f)) for html in frame["html"]
                     for page in [Page(html)] for said, f in zip(page.said, page.features) if said]
            yield pd.DataFrame(found, columns=["label", "values"])

    rows = staged(chosen.mapInPandas(blocks, "label double, values array<double>"), "page_blocks")
    sizes = dict(rows.groupBy("label").count().collect())
    if len(sizes) < 2:
        return PLAIN
    weight = F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0]) * sum(sizes.values()) / 2
    model = LogisticRegression(weightCol="weight", regParam=0.01).fit(
        rows.select("label", array_to_vector("values").alias("features"), weight.alias("weight")))
    return (float(model.intercept), *map(float, model.coefficients))


def with_main_text(pages: DataFrame, extract: Callable[[str], str] | None = None) -> DataFrame:
    """``pages`` with the column ``text``: the main text of the whole ``html``, empty for null and for
    pages without any. A column of that name is replaced."""
    if extract is None:
        weights = fit_text_weights(pages)

        def extract(html: str) -> str:
            return main_text(html, weights)

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([extract(html.as_py() or "") for html in batch], pa.string())

    packed, columns = packed_columns(pages, ["html"])
    found = packed.withColumn("_text", F.arrow_udf(texts, "string")(F.col("html").cast("string")))
    return found.select(*[c for c, name in zip(columns, pages.columns) if name != "text"], F.col("_text").alias("text"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every one of the ``pages``."""
    pages = with_main_text(read_corpus(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
