"""Main text of web pages as a maximum-scoring subsequence.

A page is read as one sequence of words and tags. Words score above zero and tags
below, and the contiguous part with the highest sum is the content (Pasternack and
Roth, 2009). How much each word or tag scores depends on the element it belongs to
and is learned from pages whose markup names their article: an element that
mostly stands inside articles costs little to cross, others cost much.

Elements that are never article text, such as menus, notices or comments, are known
by their tag or class. The scan passes over them, and they are left out of the
result, also when they stand within the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read_table

#: Elements without article text.
ASIDE_TAGS = frozenset("""head title nav footer aside form script style noscript template button select textarea input label
fieldset iframe object svg canvas dialog menu audio video""".split())
#: Roles without article text.
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form menu menubar".split())
#: Words for parts without article text; a class or id names such a part if it is one of them, or one with a word of place or form.
ASIDE_NAMES = re.compile(
    r"^(?:(?:site|page|top|main|left|right|bottom|global|cookies?|reader|user|post|article|blog|header|footer|sponsored|legal)[-_]?)*"
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|banner|cookies?|consent|gdpr|notices?|alerts?|disclaimer|"
    r"sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|respond|replies|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|subscription|signup|login|search|popup|modal|overlay|widget|pagination|pager|tags)"
    r"(?:[-_]?(?:list|box|bar|block|section|area|wrapper|wrap|container|inner|content|links?|items?|form|text|message|thread|[0-9]+))*$", re.I)
#: Elements that hold the article where a page names it.
ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements that don't end a block of text.
INLINE_TAGS = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start or end leaves inner elements that were not closed.
PARTS = frozenset("html body div section article main nav aside header footer form ul ol table td th tr blockquote figure dialog".split())
#: Elements that end where the next one of their kind or a block begins.
LOOSE_TAGS = frozenset("p li dt dd option".split())

#: Score of a tag that is at home in articles.
INNER_TAG = -0.01
#: Labelled pages to learn from, about.
LABELLED_PAGES = 2000
SPACE = re.compile(r"\s+")


class _Page(HTMLParser):
    """Reads a page into ``steps``: (feature, words, block, aside, inside), in page order.

    feature: the tag, or ``word <tag>`` for text in that element. block: number of the text block. aside: whether the
    step belongs to a part without article text; inside: whether it lies in an element that holds the article.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.steps: list[tuple[str, int, int, bool, bool]] = []
        self.blocks: list[list[str]] = [[]]
        self.stack: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, aside, inside
        self.feed(html)
        self.close()

    def _step(self, feature: str, words: int = 0, aside: bool = False) -> None:
        self.steps.append((feature, words, len(self.blocks) - 1, aside or self.stack[-1][1], self.stack[-1][2]))

    def _part(self, tag: str) -> None:
        if tag not in INLINE_TAGS and self.blocks[-1]:
            self.blocks.append([])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._part(tag)
        if tag not in INLINE_TAGS:  # an open paragraph ends here, with what was left open in it
            for k in range(len(self.stack) - 1, 0, -1):
                if self.stack[k][0] in PARTS:
                    break
                if self.stack[k][0] in LOOSE_TAGS and (tag in LOOSE_TAGS or self.stack[k][0] == "p") and tag not in VOID_TAGS:
                    del self.stack[k:]
                    break
        _, aside, inside = self.stack[-1]
        get = {k: v or "" for k, v in attrs}
        names = [*get.get("class", "").split(), *get.get("id", "").split()]
        own = (tag in ASIDE_TAGS or tag == "header" and not inside or get.get("role", "").lower() in ASIDE_ROLES
               or "hidden" in get or re.search(r"display\s*:\s*none", get.get("style", ""), re.I) is not None
               or tag not in ARTICLE_TAGS and tag not in ("html", "body") and any(map(ASIDE_NAMES.match, names)))
        self._step(tag, aside=own)
        if tag not in VOID_TAGS:
            self.stack.append((tag, aside or own, inside or tag in ARTICLE_TAGS))

    def handle_endtag(self, tag: str) -> None:
        self._part(tag)
        aside = self.stack[-1][1]
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                break
            if self.stack[k][0] in PARTS and tag not in PARTS:
                break
        self._step("/" + tag, aside=aside)

    def handle_data(self, data: str) -> None:
        words = len(data.split())
        if words:
            tag = next((t for t, _, _ in reversed(self.stack) if t not in INLINE_TAGS), "")
            self._step("word " + tag, words)
        if not self.stack[-1][1]:
            self.blocks[-1].append(data)


def feature_counts(html: str) -> dict[str, tuple[int, int]]:
    """How often each feature of a page stands inside and outside its article; empty if the page names none."""
    page = _Page(html)
    inside, outside = Counter(), Counter()
    for feature, words, _, aside, within in page.steps:
        (inside if within and not aside else outside)[feature] += max(1, words)
    return {f: (inside[f], outside[f]) for f in inside | outside} if inside else {}


def scores(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Score of each feature: words between 0.1 and 1, tags below zero, by how much more often they stand inside."""
    odds = {f: math.log((a + 1) / (b + 1)) for f, (a, b) in counts.items()}
    return {f: min(1.0, max(0.1, o)) if f.startswith("word ") else min(INNER_TAG, o) for f, o in odds.items()}


def main_text(html: str | None, score: dict[str, float]) -> str:
    """Text of the best-scoring part of a page, a line per block; empty if no part scores above zero."""
    page = _Page(html or "")
    best, total, start, span = 0.0, 0.0, 0, None
    for k, (feature, words, _, aside, inside) in enumerate(page.steps):
        if aside:
            continue
        if inside:  # what the page itself calls its article
            total += words or INNER_TAG
        elif words:
            total += words * score.get(feature, 0.5)
        else:
            total += score.get(feature, -3.0 if feature.strip("/") in PARTS else 5 * INNER_TAG)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, span = total, (start, k)
    if span is None:
        return ""
    blocks = dict.fromkeys(b for _, words, b, aside, _ in page.steps[span[0]: span[1] + 1] if words and not aside)
    lines = (SPACE.sub(" ", "".join(page.blocks[b])).strip() for b in blocks)
    return "\n".join(line for line in lines if line)


def learned_scores(pages: DataFrame, labelled: int = LABELLED_PAGES) -> dict[str, float]:
    """Scores learned from about ``labelled`` of the pages that name their article, picked by a hash of the page."""
    named = pages.where(F.lower("html").rlike("<(?:article|main)[\\s>]"))
    share = max(1, named.count() // labelled)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, list[int]] = {}
        for batch in batches:
            for html in batch.column("html").to_pylist():
                for feature, (a, b) in feature_counts(html).items():
                    seen = total.setdefault(feature, [0, 0])
                    seen[0] += a
                    seen[1] += b
        if total:
            yield pa.RecordBatch.from_pydict({"feature": list(total), "inside": [a for a, _ in total.values()],
                                              "outside": [b for _, b in total.values()]})

    counts = (named.where(F.pmod(F.xxhash64("html"), F.lit(share)) == 0).select("html")
              .mapInArrow(work, "feature string, inside long, outside long")
              .groupBy("feature").agg(F.sum("inside"), F.sum("outside")))
    return scores({f: (a, b) for f, a, b in counts.collect()})


def page_texts(pages: DataFrame, score: dict[str, float]) -> DataFrame:
    """(page_id, url, text): the main text of each page.

    A null or empty html, or one without content, has an empty text. Pages are read one by one, so repeated rows and
    null ids come out as they are; other columns are not used.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(h, score) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        work, "page_id long, url string, text string")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of a data folder."""
    pages = read_table(spark, folder, "pages")
    return page_texts(pages, learned_scores(pages)).withColumn("n_chars", F.length("text").cast("long"))
