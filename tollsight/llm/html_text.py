"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)>""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul""".split()
)
# Tags that end when one of the same group opens, and the tags behind which they aren't looked for.
_CLOSES = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_FENCES = frozenset("article aside body blockquote div dl footer form header main nav ol section table td th ul".split())
# Elements beside the article, by tag and by words of their class, id or role, unless they turn out to hold it.
_OUTSIDE = frozenset("aside button canvas dialog footer form head menu nav object search select svg".split())
_OUTSIDE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer disqus footer form gdpr masthead menu modal nav navbar navigation newsletter notice notices
    notification outbrain pagination popup promo promoted promotion recommended related replies respond search share sharing sidebar
    signup skip social sponsor sponsored subscribe taboola toolbar widget""".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that hold parts of an article, not things beside it, whatever they are called.
_PARTS = frozenset("a article b blockquote caption code dd dt em figcaption h1 h2 h3 h4 h5 h6 i li mark p pre q span strong td th time tr".split())


class _Node:
    __slots__ = ("tag", "parent", "parts", "outside", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, outside: bool = False) -> None:
        self.tag, self.parent, self.parts, self.outside = tag, parent, [], outside


def _outside(tag: str, attributes: str, stack: list[_Node]) -> bool:
    if tag in _OUTSIDE or _HIDDEN.search(attributes):
        return True
    if tag == "header":
        return not any(node.tag == "article" for node in stack)
    if tag in ("html", "body", "main") or not attributes:
        return False
    words = {w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)}
    return not words.isdisjoint(("comment", "comments", "ad", "promo", "related") if tag == "article" else () if tag in _PARTS else _OUTSIDE_WORDS)


def _nodes(root: _Node) -> list[_Node]:
    """All nodes, parents before their children."""
    order = [root]
    for node in order:
        order += [part for part in node.parts if isinstance(part, _Node)]
    return order


def _cut_outside(root: _Node) -> _Node:
    """Cut the elements beside the article.

    Names mislead: a wrapper of the whole page may be called "has-sidebar" or be
    a form. So an element stays if it holds a main element, the longest article
    element or most of the page's text; a navigation or the like needs one of the
    first two. What lies inside it is judged by itself.
    """
    order = _nodes(root)
    if not any(node.outside for node in order):
        return root
    for node in reversed(order):
        node.chars = sum(len("".join(part.split())) if isinstance(part, str) else part.chars for part in node.parts)
    articles = [node for node in order if node.tag == "article" and not node.outside]
    for node in [node for node in order if node.tag == "main"] + sorted(articles, key=lambda node: -node.chars)[:1]:
        while node:
            node.outside, node = False, node.parent
    for node in order:
        if node.outside and node.chars * 2 > root.chars and (node.tag in ("form", "head") or node.tag not in _OUTSIDE):
            node.outside = False
    for node in order:
        node.parts = [part for part in node.parts if isinstance(part, str) or not part.outside]
    return root


def parse_page(html: str) -> _Node:
    """Tree of a page without its scripts, hidden parts and everything else beside the article.

    Tags that are never closed end where their parent ends, or where HTML lets
    the next tag end them.
    """
    root = _Node("html", None)
    stack, at = [root], 0
    while True:
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            stack[-1].parts.append(unescape(text))
        if not found:
            return _cut_outside(root)
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            fence = max((i for i in range(1, len(stack)) if stack[i].tag in _FENCES), default=0)
            if depth and (depth >= fence or tag in _FENCES):
                del stack[depth:]
        elif tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
            close = html.find(">", end.end()) if end else -1
            at = close + 1 if close >= 0 else len(html)
        elif tag in _VOID:
            stack[-1].parts.append(_Node(tag, stack[-1]) if tag in _BLOCKS else " ")
        elif tag not in ("html", "body"):
            for i in range(len(stack) - 1, 0, -1):
                if tag in _CLOSES.get(stack[i].tag, ()):
                    del stack[i:]
                    break
                if stack[i].tag in _FENCES:
                    break
            node = _Node(tag, stack[-1], _outside(tag, found[3], stack))
            stack[-1].parts.append(node)
            stack.append(node)


def _measure(root: _Node) -> list[_Node]:
    """Count characters, tags and links below every node and set its density; parents come before children."""
    order = _nodes(root)
    for node in reversed(order):
        inner = [part for part in node.parts if isinstance(part, _Node)]
        node.chars = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str)) + sum(n.chars for n in inner)
        node.tags = len(inner) + sum(n.tags for n in inner)
        node.link_tags = sum(n.link_tags for n in inner) + (node.tag == "a")
        node.link_chars = node.chars if node.tag == "a" else sum(n.link_chars for n in inner)
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(order):
        chars, tags, links = node.chars, max(node.tags, 1), max(node.link_chars, 1)
        base = log(chars * node.link_chars / max(chars - node.link_chars, 1) + share * chars + e)
        node.density = chars / tags * log(1 + chars / links * tags / max(node.link_tags, 1)) / log(base + e - 1) if chars else 0.0
        own = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        node.total = own + sum(part.density for part in node.parts if isinstance(part, _Node))
    return order


def _mostly_links(chars: int, link_chars: int) -> bool:
    return link_chars * 2 >= chars > 0


def _main_nodes(root: _Node) -> list[_Node]:
    """The subtrees with the article.

    The node with the largest sum of child densities is its core. From there the
    article reaches up to its article or main element or, without one, as long as a
    parent adds text that isn't mostly links; all of it is taken but for lists of
    links beside the core. The lowest density on the way from the core up to the body
    is the threshold for what lies around: branches at least as dense, and mostly no
    links, belong to the article too.
    """
    core = max(_measure(root), key=lambda node: node.total)
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    marked = [i for i, node in enumerate(path) if node.tag in ("article", "main")]
    top = marked[0] if marked else 0
    while not marked and top + 2 < len(path) and not _mostly_links(path[top + 1].chars - path[top].chars, path[top + 1].link_chars - path[top].link_chars):
        top += 1
    for node in () if marked else path[1 : top + 1]:
        node.parts = [part for part in node.parts if isinstance(part, str) or part in path or part.tag in _PARTS or not _mostly_links(part.chars, part.link_chars)]

    chosen, todo = [], [root]
    while todo:
        node = todo.pop()
        if node is path[top] or node not in path and node.density >= threshold and node.chars > node.link_chars * 2:
            chosen.append(node)
        elif node in path:
            todo += [part for part in reversed(node.parts) if isinstance(part, _Node)]
    return chosen


def _blocks(node: _Node) -> str:
    """Text below a node, block elements set apart by line feeds; line feeds of the source are blanks."""
    out: list[str] = []
    todo: list[_Node | str] = [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        edge = "\n" if part.tag in _BLOCKS else " " if part.tag in ("td", "th") else ""
        out.append(edge)
        todo.append(edge)
        todo += [re.sub(r"\s", " ", p) if isinstance(p, str) else p for p in reversed(part.parts)]
    return "".join(out)


def main_text(html: str | None) -> str:
    """The article of a page as plain text; empty if there is none.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by two line feeds in page order.
    """
    if not html:
        return ""
    text = "\n".join(_blocks(node) for node in _main_nodes(parse_page(html)))
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in text.split("\n"))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has an empty text; repeated rows stay repeated, and other
    columns are left out.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [main_text(html.as_py()) for html in part["html"]]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.selectExpr("cast(page_id as bigint) as page_id", "cast(url as string) as url", "html")
    return rows.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
