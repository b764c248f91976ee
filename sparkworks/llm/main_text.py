"""Main text of web pages by composite text density.

Menus, scripts, adverts and the like are left out of the tree first, by element and by class name;
wrappers that are named like them but hold the article or most of the text stay, and their children
are judged.
Every other node gets a density: its characters per tag, raised or lowered by how much of it is
link text compared with the whole page.  A node's score is the sum of its children's densities; the
best node is the core of the article.  The lowest density on the way from it up to the body is the
threshold at which neighbouring parts count as article too; headings and text with few links that
lie next to or between such parts belong to it as well, however short they are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
_LEFT_OUT = frozenset(
    "applet audio button canvas datalist dialog embed footer form frame frameset head iframe input map menu nav noframes noscript "
    "object optgroup option script select style svg template textarea title video aside".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SPACED = frozenset(("br", "td", "th", "img"))  # these part words without ending a block
# elements that an opening tag ends when it finds them open, and those at which the search stops
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_CLUTTER = frozenset(
    "ad ads adbox adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification pagination pager popup promo "
    "promoted related replies respond share sharing sidebar skip social sponsor sponsored subscribe subscription toolbar widget".split())
_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu menubar toolbar form alertdialog".split())
_TALK = frozenset("comment comments disqus replies respond".split())  # these can be longer than the article
_KEPT = frozenset(("html", "body", "main", "article"))
_EDGE = frozenset("header copyright colophon legal imprint".split())  # at the edges of a page, unless they hold its title
_BODY_PARTS = _HEADINGS | frozenset("p blockquote pre figure table ul ol dl".split())
_LINK_LIST, _LINK_SHARE = 3, 0.8  # a block with so many links that make up so much of its text is a list of links
_WITHOUT = frozenset(("no", "has", "with", "without", "js", "is"))


class _Node:
    __slots__ = ("tag", "parent", "parts", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "score", "clutter", "plain", "titled")

    def __init__(self, tag: str, parent: _Node | None, skipped: bool, clutter: str = ""):
        self.tag, self.parent, self.skipped, self.clutter = tag, parent, skipped, clutter
        self.parts: list[_Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = self.plain = 0
        self.density = self.score = 0.0
        self.titled = tag == "h1"


def _clutter(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """Whether an element is clutter: "always", "named" if it may be a wrapper of the article, "talk" for comments, "edge" for a page's own header or imprint, or ""."""
    if tag in _LEFT_OUT and tag != "form":
        return "always"
    found = "named" if tag == "form" else ""
    for name, value in attrs:
        value = (value or "").lower()
        if tag in _KEPT and name not in ("class", "id"):
            continue
        if name == "hidden" or name == "aria-hidden" and value == "true" or \
                name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return "always"
        if name == "role" and value in _ROLES:
            found = found or "named"
        if name in ("class", "id"):
            for word in value.split():
                parts = [p for p in re.split(r"[^a-z]+", word) if p]
                if parts and not found and parts[-1] in _EDGE and (len(parts) == 1 or parts[0] in ("site", "page")):
                    found = "edge"
                if parts and parts[0] not in _WITHOUT and (parts[0] in _CLUTTER or parts[-1] in _CLUTTER):
                    found = "talk" if found == "talk" or parts[0] in _TALK or parts[-1] in _TALK else "named"
    return found


class _Tree(HTMLParser):
    """The page as nodes in document order; forgiving about unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("html", None, False)]
        self.open = [self.nodes[0]]
        self.depths: dict[str, list[int]] = {}  # where in ``open`` each tag stands

    def _deepest(self, tags: set[str] | frozenset[str]) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def _close(self, tags: set[str], until: set[str] | frozenset[str]) -> None:
        """End the innermost of these elements and all in it, unless one of ``until`` lies in between."""
        depth = self._deepest(tags)
        if depth and depth > self._deepest(until):
            for node in self.open[depth:]:
                self.depths[node.tag].pop()
            del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK:
            self._close({"p"}, {"button", "td", "th", "table"} | _BLOCK - {"p"})
        if tag in _ENDS:
            self._close(*_ENDS[tag])
        if tag in ("html", "body") and any(n.tag == tag for n in self.open[:3]):
            return
        parent = self.open[-1]
        header = tag == "header" and not self._deepest({"article", "main"})
        clutter = "always" if header else _clutter(tag, attrs)
        if clutter == "edge" and self._deepest({"article", "main"}):
            clutter = ""
        node = _Node(tag, parent, parent.skipped or clutter == "always", clutter)
        parent.parts.append(node)
        self.nodes.append(node)
        if tag not in _VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash in an HTML tag closes nothing

    def handle_endtag(self, tag: str) -> None:
        if tag in _VOID or tag in ("html", "body"):
            return
        self._close({tag}, set() if tag in _BLOCK else {"td", "th", "table", "article", "body"} - {tag})

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.open[-1].parts.append(data)


def _leave_out(nodes: list[_Node]) -> None:
    """Skip elements named like clutter, except those around the article or most of its text outside links.

    Without an article or main element, the whole page counts as the article here."""
    for node in reversed(nodes):
        if node.skipped or node.tag == "a":
            continue
        node.plain += sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str))
        if node.parent is not None:
            node.parent.plain += node.plain
            node.parent.titled |= node.titled
    inside = {id(nodes[0]): False}
    for node in nodes[1:]:
        inside[id(node)] = inside[id(node.parent)] or bool(node.clutter) and node.tag not in _KEPT
    around, whole = set(), nodes[0]
    for tag in ("main", "article"):    # the longest one, and one outside all clutter if there is any
        found = [n for n in nodes if n.tag == tag and not n.skipped and not n.clutter and n.plain]
        node = max(found, key=lambda n: (not inside[id(n)], n.plain), default=None)
        whole = node or whole
        while node is not None:
            around.add(id(node))
            node = node.parent
    within = {id(whole)}
    for node in nodes[1:]:
        if id(node.parent) in within:
            within.add(id(node))
        wrapper = id(node) in around or node.clutter == "edge" and node.titled or node.clutter in ("named", "edge") and id(node) in within and node.plain * 2 > whole.plain
        node.skipped = node.skipped or node.parent.skipped or bool(node.clutter) and node.tag not in _KEPT and not wrapper


def _measure(nodes: list[_Node]) -> None:
    """Densities and scores, children before parents."""
    for node in reversed(nodes):
        if node.skipped:
            continue
        node.chars += sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page = nodes[0]
    share = page.link_chars / max(page.chars, 1)
    for node in reversed(nodes):
        if node.skipped or not node.chars:
            continue
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
        ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = node.chars / max(node.tags, 1) * max(math.log(ratio), 0.0) / base
        if node.parent is not None:
            node.parent.score += node.density


def _drop_link_lists(top: _Node) -> None:
    """Skip blocks that are little more than links, with the heading right above them."""
    todo = [top]
    while todo:
        node, heading = todo.pop(), None
        for part in node.parts:
            if isinstance(part, str):
                heading = None if part.strip() else heading
                continue
            if part.skipped:
                continue
            if part.tag in _BLOCK and part.link_tags >= _LINK_LIST and part.link_chars >= _LINK_SHARE * part.chars:
                part.skipped = True
                if heading is not None:
                    heading.skipped = True
            heading = part if part.tag in _HEADINGS and not part.skipped else None
            if not part.skipped and part.link_tags >= _LINK_LIST:
                todo.append(part)


def _with_neighbours(parts: list[_Node | str], core: _Node, threshold: float, edge: bool) -> list[_Node | str]:
    """What belongs to the article among the parts of a node that holds its core.

    At the ``edge``, in the body itself, short parts must be of a kind that texts are made of."""
    runs: list[list[_Node | str]] = []     # a block stands alone, text and inline elements between blocks together
    inline = False
    for part in parts:
        alone = isinstance(part, _Node) and (part is core or part.tag in _BLOCK)
        if alone or not inline:
            runs.append([])
        runs[-1].append(part)
        inline = not alone
    chosen, fits, heads = set(), [], []
    for i, run in enumerate(runs):
        nodes = [p for p in run if isinstance(p, _Node) and not p.skipped]
        chars = sum(n.chars for n in nodes) + sum(len("".join(p.split())) for p in run if isinstance(p, str))
        few_links = sum(n.link_chars for n in nodes) * 2 < chars
        heads.append(not chars or any(n.tag in _HEADINGS or n.titled and few_links for n in nodes))
        fits.append(heads[-1] or few_links and (not edge or any(n.tag in _BODY_PARTS for n in nodes)))
        if core in run or few_links and any(n.density >= threshold for n in nodes):
            chosen.add(i)
    first, last = min(chosen), max(chosen)
    while first > 0 and fits[first - 1]:
        first -= 1
    while last + 1 < len(runs) and fits[last + 1]:
        last += 1
    while last not in chosen and heads[last]:   # the heading of something that is left out
        last -= 1
    return [p for i, run in enumerate(runs) if i in chosen or first <= i <= last and fits[i] for p in run]


def _article(nodes: list[_Node]) -> _Node:
    """The subtree that is the article; parts that don't belong to it are taken out."""
    best = max(nodes, key=lambda n: n.score)
    if not best.score:
        best = nodes[0]
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    for node in reversed(path):  # the outermost article element stands for the whole article
        if node.tag == "article":
            _drop_link_lists(node)
            return node
    threshold = min(n.density for n in path if n.tag != "html" or len(path) == 1)
    for core, node in zip(path, path[1:]):
        node.parts = _with_neighbours(node.parts, core, threshold, node.tag == "body")
    _drop_link_lists(path[-1])
    return path[-1]


def _blocks(top: _Node) -> Iterator[str]:
    """Text of a subtree, one string per block; white space inside a block becomes one space."""
    held: list[str] = []
    todo: list[_Node | str | None] = [None, top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            held.append(part)
        elif part is None:
            if text := " ".join("".join(held).split()):
                yield text
            held = []
        elif not part.skipped:
            if part.tag in _BLOCK:
                todo.append(None)
            elif part.tag in _SPACED:
                todo.append(" ")
            todo.extend(reversed(part.parts))
            if part.tag in _BLOCK:
                todo.append(None)
            elif part.tag in _SPACED:
                todo.append(" ")


def main_text(html: str | None) -> str:
    """The article of a page: blocks joined by line feeds; empty for null, empty and textless pages."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _leave_out(tree.nodes)
    _measure(tree.nodes)
    return "\n".join(_blocks(_article(tree.nodes)))


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text`` holding the main text of ``html`` (replaced if it exists).

    Pages are read one by one inside tasks, so one page at a time is held as a tree."""
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(text, extract(F.col(html)))


def pages_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
