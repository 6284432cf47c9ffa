"""Main text of web pages by scoring the page's tree.

Each paragraph earns points for its length and commas and passes them to its
parent and, halved, to its grandparent.  An element's points are discounted by
the share of its text that lies in links.  The best element, or the <article>
that it stands in, is the container; siblings of an <article> with enough
points, and headings beside it, belong to it too.  Without an <article>, all
blocks around the container that hold paragraphs of text do.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.words import parts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>",
    re.DOTALL | re.IGNORECASE)
# A tag that the page breaks off in.
BROKEN_TAG = re.compile(r"<[a-zA-Z/!?].*\Z", re.DOTALL)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|\Z)", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"\sstyle\s*=\s*(?:\"[^\"]*|'[^']*|[^\s\"']*)display\s*:\s*none", re.IGNORECASE)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements without content, elements that stand in a line of text, and those that never hold the article.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
OUTSIDE = set("nav footer aside form button select dialog menu head".split())
# Words in a class, id or role that mark an element as no part of the article.
OUTSIDE_NAMES = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist
    complementary contentinfo cookie cookies consent disqus footer header masthead menu modal nav navbar navigation
    newsletter notice notices pagination popup promo promoted related replies respond share sharing sidebar signup
    social sponsor sponsored subscribe subscription toolbar widget""".split())
# Of these, the names of what readers wrote: often more text than the article itself.
REPLY_NAMES = set("comment comments commentlist replies respond".split())
# Before one of those words, these tell what stands beside the text: has-sidebar, no-comments.
BESIDE = re.compile(r"\b(?:has|with|without|no)[-_]+[a-z]+")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# In an article, these are left out only for a name that is such a word, not for one that has it: ad, but not cookie-recipe.
TEXT_BLOCKS = {"p", "li", "dd", "dt", "td", "th", "pre", "blockquote", "figcaption", *HEADINGS}
#: Characters from which a paragraph earns points.
PARAGRAPH = 25


class Element:
    __slots__ = ("tag", "parent", "outside", "marks", "points", "length", "linked", "own", "body", "link", "block")

    def __init__(self, tag: str, parent: Element | None, outside: bool, marks: set[str] = frozenset()):
        """marks: words in its names that speak against it."""
        self.tag, self.parent, self.outside, self.marks = tag, parent, outside, marks
        self.points = 0.0
        self.length = self.linked = 0
        self.own: list[str] = []
        # Looked up for every stretch of text: the article or main part around it, whether it is in a link, and its block.
        self.body: Element | None = self if tag in ("article", "main") or not parent else parent.body
        self.link: bool = tag == "a" or bool(parent and parent.link)
        self.block: Element = parent.block if parent and tag in INLINE else self

    def nearest(self, *tags: str) -> Element | None:
        """The element itself or the closest one around it that has one of the tags."""
        node = self
        while node and node.tag not in tags:
            node = node.parent
        return node


def in_article(element: Element) -> bool:
    return element.body.parent is not None


def is_outside(tag: str, rest: str, parent: Element) -> bool:
    if parent.outside or tag in OUTSIDE or tag == "header" and not in_article(parent):
        return True
    return bool(rest) and bool(HIDDEN.search(QUOTED.sub("", rest)) or HIDDEN_STYLE.search(rest))


def marks_of(tag: str, rest: str, parent: Element) -> set[str]:
    """Words in class, id and role that mark an element as no part of the article."""
    if "=" not in rest or tag in ("body", "html"):
        return set()
    names = " ".join("".join(found) for found in NAMES.findall(rest)).lower()
    if tag in TEXT_BLOCKS and in_article(parent):
        return OUTSIDE_NAMES.intersection(names.split())
    marks = OUTSIDE_NAMES.intersection(re.split(r"[^a-z]+", BESIDE.sub(" ", names)))
    if marks and in_article(parent):
        marks = set() if tag == "header" else marks - {"header", "masthead"}
    return marks


def drop_marked(elements: list[Element], stretches: list[tuple[Element, str]]) -> None:
    """Put marked elements outside, except those around the article or, on a page without one, most paragraph text."""
    if not any(e.marks for e in elements):
        return
    sizes: dict[Element, int] = {}
    filled = set()
    for element, text in stretches:
        if not element.outside and text.strip() and not element.link:
            filled.add(element.body)
            element = element.block
            sizes[element] = sizes.get(element, 0) + len(text.strip())
    sizes = {e: n if n >= PARAGRAPH else 0 for e, n in sizes.items()}
    total = sum(sizes.values())
    for element in reversed(elements):  # children come before their parents
        if element.parent:
            sizes[element.parent] = sizes.get(element.parent, 0) + sizes.get(element, 0)
    free = {elements[0]}  # what stands in no marked element
    for element in elements[1:]:
        if element.parent in free and not element.marks:
            free.add(element)
    unmarked = total - sum(sizes.get(e, 0) for e in elements if e.marks and e.parent in free)
    bodies = [e for e in elements[1:] if e in filled and not e.outside and not e.marks]
    node = max(bodies, key=lambda e: (e in free, sizes.get(e, 0)), default=None)
    if node and node not in free and sizes.get(node, 0) < unmarked:
        node = None  # a teaser in a sidebar, not the article
    has_article, around = node is not None, set()
    while node:
        around.add(node)
        node = node.parent
    for element in elements[1:]:
        share = sizes.get(element, 0)
        most = share == total > 0 if element.marks & REPLY_NAMES else 2 * share > total
        marked = element.marks and element.tag not in ("article", "main") and element not in around and (has_article or not most)
        element.outside = element.outside or element.parent.outside or bool(marked)


def read_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All elements, and the page's text in order, each stretch with the element it stands in."""
    node = Element("", None, False)
    elements, stretches, at = [node], [], 0
    opened: Counter = Counter()  # tags of the elements around the current place

    def leave(until: Element) -> Element:
        left = node
        while left is not until:
            opened[left.tag] -= 1
            left = left.parent
        return until

    for found in MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if found.start() > at:
            stretches.append((node, page[at:found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            stretches.append((node, " "))
        if found["end"]:
            if opened[tag]:
                node = leave(node.nearest(tag).parent)
        elif tag not in VOID:
            if tag not in INLINE and node.block.tag == "p":  # a new block ends a paragraph that was left open
                node = leave(node.block.parent)
            node = Element(tag, node, is_outside(tag, found["rest"], node), marks_of(tag, found["rest"], node))
            elements.append(node)
            opened[tag] += 1
    if at < len(page):
        stretches.append((node, BROKEN_TAG.sub("", page[at:])))
    drop_marked(elements, stretches)
    return elements, stretches


def holds_text(element: Element) -> bool:
    """Whether a block beside the container is article text: by its own paragraphs and the share of links."""
    if element.tag == "p":
        text = "".join(element.own).strip()
        return 4 * element.linked < element.length and (len(text) >= PARAGRAPH or text.endswith((".", "!", "?")))
    return element.tag in HEADINGS or element.points > 0 and 2 * element.linked < element.length


def blocks_beside(best: Element, elements: list[Element]) -> set[Element]:
    """Article text around a container that no <article> holds.

    Goes up from the container as long as other branches hold text worth a
    fifth of its own, and takes what stands between two blocks of text too.
    """
    children: dict[Element, list[Element]] = {}
    for element in elements[1:]:
        if not element.outside:
            children.setdefault(element.parent, []).append(element)
    found, pending, node = set(), set(), best
    while node.parent and node.tag not in ("main", "body"):
        row = children[node.parent]
        texts = [i for i, e in enumerate(row) if e is node or holds_text(e)]
        between = {e for e in row[texts[0]:texts[-1] + 1] if e is not node and (holds_text(e) or 2 * e.linked < e.length)}
        pending |= between
        if node is best or any(5 * (e.length - e.linked) >= best.length and e.tag not in HEADINGS for e in between):
            found |= pending
        node = node.parent
    return found


def main_text(page: str | None) -> str:
    """The article's text, blocks joined by one space; empty for a page without any."""
    elements, stretches = read_blocks(page or "")
    stretches = [(e, html.unescape(text)) for e, text in stretches if not e.outside]
    for element, text in stretches:
        if size := len(text.strip()):
            element.length += size
            element.linked += size * element.link
            element.block.own.append(text)
    for element in reversed(elements[1:]):  # children come before their parents
        element.parent.length += element.length
        element.parent.linked += element.linked
    for element in elements:
        text = "".join(element.own)
        if len(text) >= PARAGRAPH and element.parent:
            points = 1 + text.count(",") + min(len(text) // 100, 3)
            element.parent.points += points
            if element.parent.parent:
                element.parent.parent.points += points / 2

    def value(e: Element) -> float:
        return e.points * (1 - e.linked / e.length) if e.length else 0.0

    best = max(elements, key=value)
    if not value(best):
        chosen = {elements[0]}
    else:
        enough, article = max(1.0, 0.2 * value(best)), best.nearest("article")
        if article:
            chosen = {article} | {e for e in elements if e.parent is article.parent and (value(e) >= enough or e.tag in HEADINGS)}
        else:
            chosen = {best} | blocks_beside(best, elements)
    inside = {e: e in chosen for e in elements[:1]}
    for element in elements[1:]:  # parents come before their children
        inside[element] = element in chosen or inside[element.parent]
    return " ".join("".join(text for e, text in stretches if inside[e]).split())


def with_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page; null and empty pages have an empty one.

    Repeated rows get equal texts, and a column already named like the new one is
    replaced.  A tag that the page breaks off in is no text.
    """
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(value) for part in parts(batch) for value in part.to_pylist()], pa.string())

    return pages.withColumn(text, F.arrow_udf(extract, "string")(F.col(page)))
