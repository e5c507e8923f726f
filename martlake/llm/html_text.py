"""Extract the main text of web pages by composite text density.

A page is parsed into a tree without the elements that never hold its text, such
as menus, forms and scripts. Every node gets a density: characters per tag,
lowered where much of the text is links. The node whose children have the largest
sum of densities holds the main text. The smallest density on the path from it up
to the body is the threshold: other subtrees denser than that are kept too.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import map_rows, table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are left out with all they contain; a header inside an article holds its title and stays.
NO_TEXT = frozenset(
    "aside button canvas datalist dialog footer head header iframe input label legend menu nav noscript object option "
    "script select style svg template textarea title".split()
)
#: Elements that can stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Elements that do not break a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold one article; these and the page's frame are never left out for their names.
ARTICLE = frozenset("article main".split())
FRAME = ARTICLE | {"html", "body"}
#: Classes, ids and roles that mark an element as no part of the article, unless it holds an article or most of the text.
NOT_ARTICLE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu "
    "main-nav nav-menu newsletter-signup related-articles related-posts share-buttons site-footer site-header site-nav "
    "social-links".split()
)
#: Start tags that end an open paragraph, and items that end an open item of their kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
SAME_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot select article section div body html".split())
UNFINISHED = re.compile(r"<(?:!--(?:(?!-->).)*|[A-Za-z/!?][^<>]*)\Z", re.DOTALL)


class Node:
    """An element: its children and texts in order, and totals over its subtree."""

    __slots__ = ("tag", "parent", "parts", "dropped", "named", "holds", "inside", "own", "size", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, named: bool = False) -> None:
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.holds = tag in ARTICLE
        self.inside = self.holds or parent is not None and parent.inside
        self.own = self.size = 0
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class PageTree(HTMLParser):
    """Builds the tree; unclosed and stray tags are taken as browsers take them, roughly."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.at.tag == "head" and tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS_PARAGRAPH:
            self._close({"p"})
        elif tag in SAME_KIND:
            self._close(SAME_KIND[tag])
        if tag == "html" or tag == "body":
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        # Some sites put the whole page into one form.
        named = tag == "form" or tag not in FRAME and not NOT_ARTICLE.isdisjoint(names)
        no_text = tag in NO_TEXT and not (tag == "header" and self.at.inside)
        node = Node(tag, self.at, self.at.dropped or no_text or hidden, named)
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_endtag(self, tag):
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self._end_head()
        self.at.parts.append(data)

    def _end_head(self) -> None:
        """End an open head, whose end tag can be left out."""
        node = self.at
        while node.parent and node.tag != "head":
            node = node.parent
        self.at = node.parent or self.at

    def _close(self, tags: set[str]) -> None:
        """End the nearest open element among ``tags``, unless another holder lies between."""
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in HOLDERS:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent


def leave_out_named(nodes: list[Node]) -> None:
    """Leave out the elements named as no part of the article, but none that holds an article or most of the page's text."""
    for node in reversed(nodes):  # children come after their parents
        if not node.dropped:
            node.own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
            node.size += node.own
            if up := node.parent:
                up.size += node.size
                up.holds |= node.holds
    for node in nodes:
        if node.parent and node.parent.dropped or node.named and not node.holds and 2 * node.size <= nodes[0].size:
            node.dropped = True


def weigh(nodes: list[Node]) -> None:
    """Set the composite text density of every node that is not left out, and the sums over its children."""
    kept = [n for n in nodes if not n.dropped]
    for node in reversed(kept):  # children come after their parents
        node.chars += node.own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page = nodes[0]
    linked = page.link_chars / max(page.chars, 1)
    for node in kept:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars * node.link_chars / plain + linked * node.chars + math.e)
            per_tag = node.chars / max(node.tags, 1)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = per_tag * math.log(max(ratio, 1.0)) / math.log(base) if base > 1 else per_tag
        if node.parent:
            node.parent.total += node.density


def leave_out_links(main: Node, kept: list[Node]) -> None:
    """Leave out the menus beside an article that has no element of its own: blocks of links that are the lesser part."""
    for node in kept:
        links = node.link_tags > 1 and 5 * node.link_chars >= 4 * node.chars and 2 * node.chars <= main.chars
        if node.inside and node is not main and node.tag not in INLINE and links:
            node.dropped = True


def main_nodes(nodes: list[Node]) -> set[Node]:
    """The roots of the subtrees that hold the main text."""
    kept = [n for n in nodes if not n.dropped and n.chars]
    if not kept:
        return set()
    best = max(kept, key=lambda n: n.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for tag in ("article", "main"):  # the outermost is taken whole, so that short paragraphs and headings stay
        if around := [n for n in path if n.tag == tag]:
            if tag == "main":
                leave_out_links(around[-1], kept)
            return {around[-1]}
    threshold = min(n.density for n in path)
    strongest = {n: n for n in kept}
    for node in reversed(kept):
        if node.parent and strongest[node].total > strongest[node.parent].total:
            strongest[node.parent] = strongest[node]
    return {strongest[n] for n in kept if n.density >= threshold and (n.tag not in INLINE)}


def blocks(root: Node, chosen: set[Node]) -> list[str]:
    """The text of the chosen subtrees, one entry for each block, in page order."""
    found: list[str] = []
    line: list[str] = []

    def end_line() -> None:
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    work: list[tuple[Node | str | None, bool]] = [(root, False)]
    while work:
        part, inside = work.pop()
        if part is None:
            end_line()
        elif isinstance(part, str):
            if inside:
                line.append(part)
        elif not part.dropped:
            inside = inside or part in chosen
            if part.tag == "br" and inside:
                line.append(" ")
            if part.tag not in INLINE:
                end_line()
                work.append((None, False))
            work.extend((p, inside) for p in reversed(part.parts))
    end_line()
    return found


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, one a line; empty if there is none."""
    tree = PageTree()
    tree.feed(UNFINISHED.sub("", html or ""))
    tree.close()
    leave_out_named(tree.nodes)
    weigh(tree.nodes)
    return "\n".join(blocks(tree.root, main_nodes(tree.nodes)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    Character references are decoded and white space inside a block is one space.
    Null and empty pages, and pages without text, have an empty text. Pages of any
    length are read whole; rows delivered twice or without an id have their own text.
    """

    def start():
        return lambda page_id, url, html: [(page_id, url, main_text(html))]

    found = map_rows(pages.select("page_id", "url", "html"), "page_id long, url string, text string", start)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def corpus_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(table(spark, folder, "pages"))
