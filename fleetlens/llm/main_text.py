"""Main text of web pages by tree scoring.

Every block of text passes points to the elements around it, for its length
and its commas, less what links make up of it; nearer elements get more. The
element with the most points holds the article; if it lies in an article or
main element, that whole element is the article. Siblings that score well or
read like prose belong to it too, and where no such element marks the article's
bounds, so do headings and all siblings that aren't mostly links. Elements that
never hold an article's text, such as menus and adverts, are left out before.
Forms and elements that only a word of their class, id or role speaks against
stay if the article is in them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without text of the article, by tag.
SKIPPED_TAGS = frozenset(
    "head script style noscript template nav header footer aside form button select option textarea input label "
    "iframe object embed svg canvas video audio map dialog menu".split()
)
#: The same by a word of the class, id or role.
SKIPPED_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs header footer masthead cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social related recommended comment comments reply replies "
    "respond disqus pagination pager toolbar widget search complementary contentinfo".split()
)
#: Of these, words for what readers wrote, which may be longer than the article.
REPLY_WORDS = frozenset("comment comments reply replies respond disqus".split())
#: Before a skipped word, these tell of the page around it: "has-sidebar" is no sidebar.
STATE_WORDS = frozenset("has have no with without".split())
#: Elements that end a line of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul br".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new element of the key's kind ends an open one of the value's kinds.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: Points that an element's tag gives it from the start.
TAG_POINTS = {"article": 25.0, "main": 15.0}

#: Elements above a block of text that it passes points to.
LEVELS = 30

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
#: What decides whether a tag ends.
_MARKS = re.compile(r"[>\"']|<(?=/?[a-zA-Z])")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_HOLDERS = ("body", "html", "article", "main")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


class _Node:
    """An element; ``block`` and ``scope`` are the nearest one that ends a line, and of those the nearest that holds text."""

    __slots__ = ("block", "linked", "links", "names", "number", "parent", "points", "scope", "skipped", "tag", "text")

    def __init__(self, tag: str, parent: _Node | None, attributes: str = "", number: int = 0):
        self.tag, self.parent, self.number = tag, parent, number
        self.names = _skipped_names(attributes) if attributes else frozenset()
        hidden = bool(attributes) and tag not in _HOLDERS and bool(_HIDDEN.search(attributes))
        self.skipped = hidden or tag in SKIPPED_TAGS and tag != "form" or parent is not None and parent.skipped
        self.points = TAG_POINTS.get(tag, 0.0)
        self.text = self.linked = 0
        self.scope: _Node = self if tag in BLOCK_TAGS or not parent else parent.scope
        if tag in BLOCK_TAGS or tag in SKIPPED_TAGS or not parent:
            self.block, self.links = self, 0
        else:
            self.block, self.links = parent.block, parent.links + (tag == "a")

    @property
    def doubtful(self) -> bool:
        """Whether the element is left out unless the article is in it."""
        return self.tag == "form" or bool(self.names) and self.tag not in _HOLDERS

    def upwards(self) -> Iterator[_Node]:
        node: _Node | None = self
        while node:
            yield node
            node = node.parent


def _skipped_names(attributes: str) -> frozenset[str]:
    """Words of the class, id and role that name an element without text of the article."""
    found = set()
    for value in _NAMED.findall(attributes):
        for name in value.lower().split():
            words = _WORD.findall(name)
            if words and words[0] not in STATE_WORDS:
                found.update(words)
    return SKIPPED_WORDS & found


def _without_open_brackets(page: str) -> str:
    """The page with each "<" whose tag no ">" outside of quotes ends as a character reference.

    Such tags would each be followed to the page's end. Read from there: ``ended`` tells whether a tag that began here would end,
    and ``after`` the same for the place behind the next quote of each kind.
    """
    ended, after = False, {'"': False, "'": False}
    parts, last = [], len(page)
    for mark in reversed(list(_MARKS.finditer(page))):
        at, sign = mark.start(), mark[0]
        if sign == ">":
            ended = True
        elif sign != "<":
            ended, after[sign] = after[sign], ended
        elif not ended:
            parts += page[at + 1 : last], "&lt;"
            last = at
    return "".join([page[:last], *reversed(parts)])


def _blocks(page: str) -> Iterator[tuple[_Node, str, int]]:
    """Blocks of text in page order: the element around each, its text, and its characters in links."""
    node = _Node("html", None)
    parts: list[str] = []
    linked = number = 0
    # Open elements by tag; those within a line also by the block that they are in.
    opened: Counter[tuple[_Node | None, str]] = Counter()

    def key(tag: str, around: _Node) -> tuple[_Node | None, str]:
        return (None if tag in BLOCK_TAGS or tag in SKIPPED_TAGS else around.scope), tag

    def close(last: _Node) -> _Node:
        """Close all elements up to ``last``."""
        found = node
        while True:
            opened[key(found.tag, found)] -= 1
            if found is last:
                return found.parent or found
            found = found.parent or found

    def flush() -> Iterator[tuple[_Node, str, int]]:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            yield node.block, text, min(linked, len(text))
        parts, linked = [], 0

    def take(raw: str) -> None:
        nonlocal linked
        if raw and not node.skipped:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            linked += len(text) if node.links else 0

    at = 0
    for token in _TOKEN.finditer(page):
        take(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS or tag in SKIPPED_TAGS:
            yield from flush()
        if closing:
            # An inline end tag doesn't reach beyond its block.
            if opened[key(tag, node)] > 0:
                found = node
                while found.tag != tag:
                    found = found.parent or found
                node = close(found)
        elif tag not in VOID_TAGS:
            if tag in BLOCK_TAGS or tag in ENDED_BY:
                found = node.block
                while found.parent and found.tag == "p" and tag not in BLOCK_TAGS:
                    found = found.parent.block
                if found.parent and (found.tag == "p" or found.tag in ENDED_BY.get(tag, ())):
                    node = close(found)
            number += 1
            node = _Node(tag, node, token[4], number)
            opened[key(tag, node)] += 1
    take(page[at:])
    yield from flush()


def _tree(blocks: list[tuple[_Node, str, int]]) -> list[_Node]:
    """The elements that hold the blocks, each after the one around it."""
    seen: set[_Node] = set()
    for owner, _, _ in blocks:
        node: _Node | None = owner
        while node and node not in seen:
            seen.add(node)
            node = node.parent
    return sorted(seen, key=lambda n: n.number)


def _within(tree: list[_Node], marked: set[_Node]) -> set[_Node]:
    """The marked elements and all in them."""
    found: set[_Node] = set()
    for node in tree:
        if node in marked or node.parent in found:
            found.add(node)
    return found


def _article_blocks(page: str) -> list[tuple[_Node, str, int]]:
    """The page's blocks without those in doubtful elements that the article isn't in."""
    blocks = list(_blocks(page))
    tree = _tree(blocks)
    doubtful = {node for node in tree if node.doubtful}
    if not doubtful:
        return blocks
    inside = _within(tree, doubtful)
    plain = dict.fromkeys(tree, 0)
    for owner, text, linked in blocks:
        plain[owner] += len(text) - linked
    total = sum(plain.values())
    outside = sum(size for node, size in plain.items() if node not in inside)
    for node in reversed(tree):
        if node.parent:
            plain[node.parent] += plain[node]
    holders = [n for n in plain if n.tag == "main"] or [n for n in plain if n.tag == "article" and not n.names]
    if all(n in inside for n in holders):
        article = max(holders, key=plain.__getitem__, default=None)
        # Small articles beside a longer text are teasers.
        if article and (article.tag == "main" or plain[article] > outside / 2):
            doubtful.difference_update(article.upwards())
        else:
            doubtful = {n for n in doubtful if plain[n] <= total * (0.9 if n.names & REPLY_WORDS else 0.5)}
        inside = _within(tree, doubtful)
    return [block for block in blocks if block[0] not in inside]


def main_text(page: str | None) -> str:
    """The page's article as one line; empty if the page has no text."""
    blocks = _article_blocks(_without_open_brackets(page or ""))
    for owner, text, linked in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        points *= 1 - linked / len(text)
        node, level = owner if owner.tag not in ("p", "li", *_HEADINGS) else owner.parent or owner, 1
        while node and level <= LEVELS:
            node.points += points / (1 if level == 1 else 2 if level == 2 else 3 * level)
            node, level = node.parent, level + 1
        owner.text += len(text)
        owner.linked += linked
    tree = _tree(blocks)
    for node in reversed(tree):
        if node.parent:
            node.parent.text += node.text
            node.parent.linked += node.linked
    if not blocks:
        return ""

    def rank(node: _Node) -> float:
        return node.points * (1 - node.linked / max(node.text, 1))

    best = max((n for n in tree if n.tag not in ("p", "li", *_HEADINGS)), key=rank, default=blocks[0][0])
    marked = next((n for tag in ("article", "main") for n in best.upwards() if n.tag == tag), None)
    best = marked or best
    enough = max(10.0, 0.2 * rank(best))
    # For each element the best one or a sibling of it that it lies in.
    part: dict[_Node, _Node] = {}
    for node in tree:
        if node is best or best.parent and node.parent is best.parent:
            part[node] = node
        elif node.parent in part:
            part[node] = part[node.parent]

    def wanted(owner: _Node, text: str, linked: int) -> bool:
        node = part.get(owner)
        if node is best or not node:
            return node is best
        prose = node.tag == "p" and linked < 0.25 * len(text) and (len(text) > 80 or text.endswith((".", "!", "?")))
        whole = not marked and (node.tag in _HEADINGS or node.linked <= node.text / 2)
        return rank(node) >= enough or prose or whole

    return " ".join(text for owner, text, linked in blocks if wanted(owner, text, linked))


def main_text_of(page: Column) -> Column:
    @F.pandas_udf("string")
    def batch(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for own in pages:
            yield own.map(main_text)

    return batch(page)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text.

    Null and empty pages give an empty text, plain text without markup stays
    whole. A column already called ``into`` is replaced; repeated rows give
    the same text.
    """
    return pages.withColumn(into, main_text_of(F.coalesce(F.col(html), F.lit(""))))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages with its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
