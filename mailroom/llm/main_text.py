"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks in a tree of elements. A classifier gives each block a cost for being called content and
one for being called boilerplate; these are its edges to the two terminals of a flow network. Blocks that follow each
other or share a parent are joined by edges that cost something when their labels differ. The minimum cut labels all
blocks at once at the least total cost, so short or unclear blocks follow their surroundings.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.llm.shared import corpus_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset(
    "head script style noscript template iframe object svg math audio video canvas select option button textarea "
    "datalist".split()
)
#: Elements and roles that hold boilerplate by their meaning.
MARGINAL = frozenset("nav footer aside form menu dialog".split())
MARGINAL_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu".split())
#: Words in classes and ids that tell of boilerplate.
MARGINAL_NAMES = frozenset(
    "ad ads adbox advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus dropdown footer gdpr hidden legal login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notification pagination pager popup privacy promo promoted promotion recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "teaser toolbar widget widgets".split()
)
#: Elements that hold the whole article; their own names are about the page's layout.
WHOLE = frozenset("html body main".split())
#: What a name costs whose words all tell of boilerplate; one like `has-sidebar` costs its share of that.
NAME_COST = 7.0
#: Shares of the page's text above which an element is taken for layout, whatever its name: where only some words of the
#: name tell of boilerplate, and where all do.
LAYOUT, ALL_LAYOUT = 0.5, 0.9
#: Share of the page's text from which an article element is taken for the page's article, not for a teaser or comment.
ARTICLE = 0.3
#: What speaks for headings, most of all for the page's own.
HEADINGS = {"h1": 1.5, "h2": 0.5, "h3": 0.5, "h4": 0.5, "h5": 0.5, "h6": 0.5}
#: What an opening tag ends if it is still open.
ENDS = {
    "p": ("p",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr",),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Section:
    """An article element, or one whose name tells of boilerplate, within the section `around` it."""

    __slots__ = ("around", "named", "article", "letters", "cost")

    def __init__(self, around: int, named: float, article: bool):
        self.around, self.named, self.article = around, named, article
        self.letters, self.cost = 0, 0.0


class Block:
    """Text between block borders, with its parent element and what is known about its surroundings."""

    __slots__ = ("text", "linked", "parent", "marginal", "article", "heading", "section", "cost")

    def __init__(self, text: str, linked: int, parent: int, marginal: bool, heading: float, section: int):
        self.text, self.linked, self.parent, self.section = text, linked, parent, section
        self.marginal, self.article, self.heading, self.cost = marginal, False, heading, 0.0


class PageBlocks(HTMLParser):
    """Reads a page into blocks. Unclosed, misnested and cut-off markup is read as far as it goes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._sections = [Section(0, 0.0, False)]  # the page, then all others after those around them
        self._open: list[tuple[str, int, bool, bool, bool, int]] = [("", 0, False, False, False, 0)]
        self._count = 0
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag not in INLINE:
            self._end_block()
            if tag in ENDS:
                self._close(ENDS[tag], within=("ul", "ol", "dl", "table", "td", "div", "article", "section", "blockquote"))
        if tag == "hr":
            return
        _, _, unseen, marginal, article, section = self._open[-1]
        self._count += 1
        unseen = unseen or tag in UNSEEN
        article = article or tag in ("article", "main")
        if not marginal and tag not in WHOLE:
            marginal = tag in MARGINAL or (tag == "header" and not article) or _is_marginal(attrs)
        named = 0.0 if tag in WHOLE else _marginal_name(attrs)
        if named or tag in ("article", "main"):
            self._sections.append(Section(section, named, tag in ("article", "main")))
            section = len(self._sections) - 1
        self._open.append((tag, self._count, unseen, marginal, article, section))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close((tag,), within=())

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            if any(entry[0] == "a" for entry in self._open[-3:]):
                self._linked += len(data.strip())

    def finish(self) -> list[Block]:
        self.close()
        self._end_block()
        self._weigh_sections()
        return self.blocks

    def _weigh_sections(self) -> None:
        """Give each block the cost of the names around it, and find those in the page's article.

        Names of elements that hold most of the text cost nothing.
        """
        page, *inner = self._sections
        for block in self.blocks:
            if not block.marginal:
                self._sections[block.section].letters += max(0, len(block.text) - block.linked)
        for section in reversed(inner):
            self._sections[section.around].letters += section.letters
        for section in inner:
            layout = section.letters > (LAYOUT if section.named < 1 else ALL_LAYOUT) * page.letters
            around = self._sections[section.around]
            section.cost = max(around.cost, 0.0 if layout else NAME_COST * section.named)
            whole = section.cost < NAME_COST and section.letters >= ARTICLE * page.letters
            section.article = around.article or (section.article and whole)
        for block in self.blocks:
            block.cost, block.article = self._sections[block.section].cost, self._sections[block.section].article

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in tags:
                del self._open[at:]
                return
            if self._open[at][0] in within:
                return

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                at = next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] not in INLINE)
                tag, number, _, marginal, _, section = self._open[at]
                # A paragraph's neighbours are those of its parent.
                parent = self._open[at - 1][1] if at else number
                heading = HEADINGS.get(tag, 0.0)
                marginal = marginal or self._open[-1][3]
                self.blocks.append(Block(text, self._linked, parent, marginal, heading, section))
            self._parts = []
        self._linked = 0


def _is_marginal(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if not value:
            continue
        if name == "role" and value.strip().lower() in MARGINAL_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
    return False


def _marginal_name(attrs: list[tuple[str, str | None]]) -> float:
    """The largest share of words that tell of boilerplate in any class or id."""
    names = [NAME.findall(name) for key, value in attrs if key in ("class", "id") for name in (value or "").split()]
    return max((sum(word.lower() in MARGINAL_NAMES for word in words) / len(words) for words in names if words), default=0.0)


def content_evidence(block: Block, has_article: bool) -> float:
    """How much speaks for content (above 0) or boilerplate (below 0)."""
    if block.marginal:
        return -8.0
    letters = len(block.text)
    evidence = 4.0 if block.article else -1.0 if has_article else 0.0
    evidence += block.heading + min(letters, 200) / 100
    return evidence - block.cost - 3.0 * min(1.0, block.linked / letters)


def minimum_cut(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the content terminal when the network is cut at the least cost.

    A node with evidence for content hangs on that terminal with that capacity, one with evidence against it on the
    other. `edges` joins nodes both ways. Flow is pushed along all shortest paths at once, then along all that are
    longer, until none is left.
    """
    count = len(evidence)
    source, sink = count, count + 1
    ends: list[int] = []  # links 2n and 2n + 1 are the two directions of one edge
    left: list[float] = []
    links: list[list[int]] = [[] for _ in range(count + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        links[a].append(len(ends))
        links[b].append(len(ends) + 1)
        ends.extend((b, a))
        left.extend((there, back))

    for node, value in enumerate(evidence):
        join(*((source, node) if value > 0 else (node, sink)), abs(value), 0.0)
    for (a, b), capacity in edges.items():
        join(a, b, capacity, capacity)
    while True:
        level = [-1] * (count + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for link in links[node]:
                if left[link] > 1e-9 and level[ends[link]] < 0:
                    level[ends[link]] = level[node] + 1
                    queue.append(ends[link])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(count)]
        # Each node's links are tried in order; one that led nowhere is not tried again at this length.
        tried = [0] * (count + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(left[link] for link in path)
                for link in path:
                    left[link] -= flow
                    left[link ^ 1] += flow
                full = next(at for at, link in enumerate(path) if left[link] <= 1e-9)
                node = ends[path[full] ^ 1]
                del path[full:]
            while tried[node] < len(links[node]):
                link = links[node][tried[node]]
                if left[link] > 1e-9 and level[ends[link]] == level[node] + 1:
                    break
                tried[node] += 1
            else:
                if node == source:
                    break
                node = ends[path.pop() ^ 1]
                tried[node] += 1
                continue
            path.append(link)
            node = ends[link]


def main_text(html: str | None) -> str:
    """The page's content blocks in page order, one a line; empty if there are none or `html` is null.

    Character references are decoded, and white space within a block, line breaks too, becomes one space.
    """
    if not html:
        return ""
    parser = PageBlocks()
    parser.feed(html)
    blocks = parser.finish()
    if not blocks:
        return ""
    has_article = any(block.article and not block.marginal for block in blocks)
    evidence = [content_evidence(block, has_article) for block in blocks]
    if all(value > 0 for value in evidence):
        return "\n".join(block.text for block in blocks)
    apart = [block.marginal or block.cost >= NAME_COST for block in blocks]
    edges: dict[tuple[int, int], float] = {}
    latest: dict[int, int] = {}
    for at, block in enumerate(blocks):
        if at:
            edges[at - 1, at] = 0.5 if apart[at - 1] == apart[at] else 0.1
        if (sibling := latest.get(block.parent)) is not None and apart[sibling] == apart[at]:
            edges[sibling, at] = edges.get((sibling, at), 0.0) + 0.5
        latest[block.parent] = at
    kept = minimum_cut(evidence, edges)
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages and its length."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in pages], dtype=object)

    pages = corpus_table(spark, folder, "pages").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
