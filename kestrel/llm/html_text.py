"""Main text of web pages, after removal of what the pages of a site have in common.

Every element subtree is hashed, and Spark counts for each host on how many pages of different content a
subtree occurs.  Subtrees that recur on many are the site's template and are deleted.  Parts that differ from
page to page but are no article either, such as menus and adverts, are known by their element or class names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import narrow_batches
from kestrel.session import broadcast_if_small, checkpoint_dir
from kestrel.sources.tables import read_table

# A subtree is template if it is on this many different pages of the host.
MIN_PAGES = 4
# Blocks of fewer words, such as datelines and headings, recur by chance.  They only count where they open the page.
PHRASE = 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that hold no article text wherever they stand.
ASIDE = frozenset("head nav footer header aside form script style noscript template iframe object svg button select textarea dialog menu".split())
# Words of class, id and role that mark the same.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related reply replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Within an article or main element a single word says little, as in share-price, so there only whole names count.
ASIDE_LABELS = ASIDE_NAMES | frozenset(
    "ad-box ad-container ad-slot author-box comment-form comment-list comments-area comments-section cookie-banner cookie-notice newsletter-form "
    "newsletter-signup related-articles related-content related-links related-posts related-stories share-bar share-buttons share-links "
    "sharing-buttons social-buttons social-links social-share".split()
)
# Ids of these are often made from a heading's text, so they do not say what the element is for.
HEADED = frozenset("a dt h1 h2 h3 h4 h5 h6 li p section span".split())
# Within an article or main element only these can be template: a paragraph that many articles quote is still their text.
CONTAINERS = frozenset("address details div dl figure ol section table ul".split())
# An opening tag ends an open element of these kinds, as their end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("ul ol dl table select article section div body".split())
# Elements whose text no reader sees.
HIDDEN = frozenset("head script style noscript template".split())


class Element:
    """An element with its marks and its parts: texts and elements in page order.

    ``labels`` are its class and role names as written, and ``anchor`` is its id.
    """

    __slots__ = ("tag", "labels", "anchor", "parts")

    def __init__(self, tag: str, labels: frozenset[str] = frozenset(), anchor: str = "") -> None:
        self.tag, self.labels, self.anchor, self.parts = tag, labels, anchor, []

    def subtrees(self) -> Iterator[tuple[Element, int, int]]:
        """Every element with text below it, the hash of its whole subtree and its number of words, inner ones first.

        Walks with a stack of its own, as pages may nest deeper than Python calls can.
        """
        stack = [(self, iter(self.parts), xxhash.xxh3_64(self.tag), [0])]
        while stack:
            element, parts, state, count = stack[-1]
            for part in parts:
                if isinstance(part, Element):
                    stack.append((part, iter(part.parts), xxhash.xxh3_64(part.tag), [0]))
                    break
                if words := part.split():
                    count[0] += len(words)
                    state.update("\0" + " ".join(words))
            else:
                stack.pop()
                name = state.intdigest() >> 1
                if stack:
                    stack[-1][2].update(name.to_bytes(8))
                    stack[-1][3][0] += count[0]
                if count[0]:
                    yield element, name, count[0]


class PageParser(HTMLParser):
    """Builds the element tree of a page, however ill-formed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.kinds = Counter()  # open elements by tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, SCOPE)
        if tag in ENDS:
            self._close(ENDS[tag], SCOPE)
        labels = frozenset(" ".join(v for k, v in attrs if v and k in ("class", "role")).lower().split())
        element = Element(tag, labels, next((v.strip().lower() for k, v in attrs if v and k == "id"), ""))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.kinds[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside void elements the slash has no meaning

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)

    def _close(self, tags: set[str], within: frozenset[str]) -> None:
        if not any(self.kinds[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.kinds.subtract(e.tag for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return


def parse(html: str) -> Element:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return parser.root


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.tag == "div" and ("main" in element.labels or element.anchor == "main")


class Page:
    """The elements of a page with what decides whether they are article text.

    ``sizes`` holds the length of the visible text of each element by id(), ``wrappers`` the elements around an
    article or main element or around over half of that text, ``within`` those inside an article or main element,
    and ``places`` the position of each element among its siblings, from the first and from the last.
    """

    def __init__(self, root: Element) -> None:
        self.root, self.sizes, self.wrappers, self.within, self.places = root, {}, set(), set(), {}
        self.opening: set[int] = set()  # first in the body
        found: list[tuple[Element, Element | None]] = [(root, None)]
        for element, _ in found:  # grows while it is read: parents come before their parts
            parts = [p for p in element.parts if isinstance(p, Element) or not p.isspace()]
            story = id(element) in self.within or element.tag == "article" or _is_main(element)
            for i, part in enumerate(parts):
                if isinstance(part, Element):
                    found.append((part, element))
                    self.places[id(part)] = (i, i - len(parts))
                    if story:
                        self.within.add(id(part))
                    elif i == 0 and element.tag == "body":
                        self.opening.add(id(part))
            self.sizes[id(element)] = 0 if element.tag in HIDDEN else sum(len(p) for p in parts if isinstance(p, str))
        for element, parent in reversed(found):
            if parent and element.tag not in HIDDEN:
                self.sizes[id(parent)] += self.sizes[id(element)]
            if parent and (id(element) in self.wrappers or element.tag in ("article", "main")):
                self.wrappers.add(id(parent))
        self.wrappers.update(id(e) for e, _ in found if 2 * self.sizes[id(e)] > self.sizes[id(root)])

    def aside(self, element: Element) -> bool:
        """Whether the element is no article text, by its tag or names.

        Single words of names, as in no-sidebar, tell nothing of an element that wraps the text or lies within
        an article or main element.  There only whole names count.
        """
        wraps = id(element) in self.wrappers
        if element.tag in ASIDE:
            return not (wraps and element.tag == "form")  # some sites put the whole page in a form
        if element.tag in ("html", "body", "main", "article") or not (element.labels or element.anchor):
            return False
        headed = element.tag in HEADED or "section" in element.labels
        names = (*element.labels, "" if headed else element.anchor)
        if wraps or id(element) in self.within:
            return any(x.replace("_", "-") in ASIDE_LABELS for x in names)
        return not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", " ".join(names))) or element.tag == "section" and element.anchor in ASIDE_LABELS

    def stories(self) -> list[Element]:
        """The elements that hold the page's text: its outermost articles, else its main elements, else the page.

        Main elements go first if they hold more text beside the articles than these do, as articles are then
        teasers.  A title that stands before articles without one belongs to them.
        """
        articles, mains, titles, beside = [], [], [], 0
        stack: list[tuple[Element, bool]] = [(self.root, False)]
        while stack:
            element, inside = stack.pop()
            if element.tag == "article":
                articles.append(element)
                continue
            if element.tag == "h1" and not articles:
                titles.append(element)
            if not inside and _is_main(element):
                mains.append(element)
                inside = True
            if inside:
                beside += sum(len(p) for p in element.parts if isinstance(p, str) and not p.isspace())
            stack += [(p, inside) for p in reversed(element.parts) if isinstance(p, Element) and not self.aside(p)]
        if not articles or beside > sum(self.sizes[id(e)] for e in articles):
            return mains or articles or [self.root]
        titled = any(part.tag == "h1" for article in articles for part, _, _ in article.subtrees())
        return articles if titled else titles + articles

    def names(self) -> Iterator[tuple[Element, int, bool]]:
        """(element, name, counts) of all blocks: a name by which template is looked up, and whether it counts as a find.

        A subtree within an article is template if it also recurs outside of articles, or in one fixed place
        within them.  So it has its plain hash as a name, which does not count, and one for each way to tell its place.
        """
        for element, name, words in self.root.subtrees():
            if element.tag not in BLOCKS:
                continue
            within = id(element) in self.within
            yield element, name, not within and (words >= PHRASE or id(element) in self.opening)
            if within and words >= PHRASE and element.tag in CONTAINERS:
                for place in self.places[id(element)]:
                    yield element, xxhash.xxh3_64_intdigest(f"{name} {place}") >> 1, True


def main_text(root: Element, template: set[int], removable: set[int] | None = None) -> str:
    """Text of the article by blocks, one a line, without template subtrees and parts that are no article.

    ``removable`` receives the id() of each element met that would go if it were template.
    """
    return _text(Page(root), template, removable)


def _text(page: Page, template: set[int], removable: set[int] | None = None) -> str:
    drop = {id(e) for e, name, _ in page.names() if name in template} if template else set()
    blocks: list[list[str]] = [[]]
    for story in page.stories():
        stack: list[Element | str | None] = [None, story]
        while stack:
            part = stack.pop()
            if part is None:
                blocks.append([])
            elif isinstance(part, str):
                blocks[-1].append(part)
            elif part.tag == "br":
                blocks[-1].append(" ")
            elif part is story or not page.aside(part):
                if part.tag == "h1" if part is story else part.tag in (CONTAINERS if id(part) in page.within else BLOCKS):
                    if id(part) in drop:
                        continue
                    if removable is not None:
                        removable.add(id(part))
                edge = [None] if part.tag in BLOCKS else []
                stack += edge + part.parts[::-1] + edge
    return "\n".join(text for block in blocks if (text := " ".join("".join(block).split())))


def template_subtrees(pages: DataFrame) -> DataFrame:
    """(page, subtrees): the hashes of the template subtrees in the text of each page, from (page, host, html).

    Pages with the same text count as one, so an article that the host shows at many addresses is no template.
    Pages without template are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, html in zip(*(batch[k].to_pylist() for k in ("page", "host", "html")), strict=True):
                parsed, removable, found = Page(parse(html or "")), set(), {}
                content = xxhash.xxh3_64_intdigest(_text(parsed, set(), removable)) >> 1
                for element, name, counts in parsed.names():
                    before = found.get(name, (False, False))
                    found[name] = (counts or before[0], id(element) in removable or before[1])
                rows += [(page, host, content, name, *marks) for name, marks in found.items() if any(marks)]
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, schema.types, strict=True)], schema=schema)

    schema = pa.schema([("page", pa.int64()), ("host", pa.int64()), ("content", pa.int64()), ("name", pa.int64()), ("counts", pa.bool_()), ("removable", pa.bool_())])
    checkpoint_dir(pages.sparkSession)
    narrow_batches(pages.sparkSession)
    seen = pages.select("page", F.xxhash64("host").alias("host"), "html").mapInArrow(run, "page long, host long, content long, name long, counts boolean, removable boolean").checkpoint()
    different = seen.where("counts").select("host", "name", "content").distinct()
    template = different.groupBy("host", "name").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES).select("host", "name").checkpoint()
    return seen.where("removable").join(broadcast_if_small(template), ["host", "name"], "left_semi").groupBy("page").agg(F.collect_set("name").alias("subtrees"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for every row of pages (page_id, url, html).

    A null or empty page gives an empty text.  Pages without a host in their address share one.  Repeated rows
    are returned each, and count as one page for the template.  Other columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host")).withColumn("page", F.xxhash64("host", "html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse(html or ""), set(names or ())) for html, names in zip(batch["html"].to_pylist(), batch["subtrees"].to_pylist(), strict=True)]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    # Only pages with template in their text have a row to join, so the pages themselves often stay where they are.
    kept = pages.join(broadcast_if_small(template_subtrees(pages).checkpoint()), "page", "left").select(F.col("page_id").cast("long"), "url", "html", "subtrees")
    return kept.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
