"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). A node's
density is its characters per tag, scaled down by the proportion of links in both. The node with the
highest sum of child densities is the main content node. The minimum density on its path to the body
is the threshold, and subtrees that reach it are searched for additional content.

Nodes are block elements and the text runs between them. Inline formatting such as <b> is part of
its run, so it cannot lower a paragraph's density or be mistaken for the article. Comments and
notices can be as dense as any article, so elements marked up as boilerplate get zero density.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dipsift.llm.arrays import sliced_udf, to_utf8_bytes
from dipsift.llm.html_marks import is_frame, is_boilerplate_title, is_hidden_or_advert

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)

# Block elements used for content rather than layout.
_CONTENT_TAGS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split())

# Elements whose content is not rendered as text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Elements that mark up a span of text within a block.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# A block is a menu if links make up at least this fraction of its text.
_MENU_LINK_RATIO = 0.8

# Multiplier for density sums within an element introduced by a headline.
_HEADLINE_WEIGHT = 8

_OVERLONG_CHAR_REF = re.compile(r"&#(\d{9,})")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article in each row's full `html`, keeping duplicate rows.

    Character references are decoded, ASCII whitespace in a block collapses to one space, and blocks
    are joined by a space in document order. Null, empty and boilerplate-only pages give an empty
    string. Tags may be unclosed or nested to any depth, and invalid UTF-8 bytes become U+FFFD. No
    shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(html.decode(errors="replace"))
            for html in html_batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", sliced_udf(extract_batch, "string")(to_utf8_bytes(col("html")))
    )


def extract_page_text(html: str) -> str:
    """Extract the article text from a single page."""
    nodes = parse_blocks(html)
    measure_densities(nodes)
    roots = set(_find_content_roots(nodes))
    selected = set()
    for node in nodes:
        if node in roots or (node.parent in selected and not node.is_clutter):
            selected.add(node)
    return " ".join(node.text for node in nodes if node.text and node in selected)


@dataclass(eq=False)
class Node:
    """A block element, or a run of `text`. The counts cover the whole subtree."""

    tag: str
    parent: "Node | None"
    text: str = ""
    classes: str = ""
    is_main: bool = False
    is_frame: bool = False
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def is_clutter(self) -> bool:
        """Whether the node is boilerplate, a menu, or a wrapper around a single link."""
        is_prose = (self.tag or self.parent.tag) in ("p", "li", "h1", "h2", "h3")
        has_links = self.link_tags > (0 if self.tag == "div" else 1)
        is_menu = has_links and self.link_chars >= _MENU_LINK_RATIO * self.chars
        return self.is_frame or (is_menu and not is_prose)

    @property
    def kind(self) -> tuple:
        """The structural signature shared by parts of an article split by adverts or sections."""
        return (
            self.tag,
            self.classes,
            any(child.tag in _CONTENT_TAGS for child in self.children),
        )

    def path_to_body(self) -> Iterator["Node"]:
        """Yield the node and its ancestors."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the body."""
    parser = _BlockParser()
    # Python rejects integers with thousands of digits; truncated to eight, they stay out of range.
    parser.feed(
        _OVERLONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    # Browsers drop an unterminated tag or comment. close() would be slow and emit it as text.
    if not re.match("<[A-Za-z!/?]", parser.rawdata):
        parser.close()
    parser.end_run()
    return parser.nodes


def measure_densities(nodes: list[Node]) -> None:
    """Compute each node's subtree counts, density and sum of child densities, in place."""
    body = nodes[0]
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags
    _propagate_boilerplate_flags(nodes)
    link_ratio = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars and not node.is_frame:
            node.density = composite_density(node, link_ratio)
            node.density_sum = sum(child.density for child in node.children)


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that penalises link text and link tags."""
    tags = max(node.tags, 1)
    link_tags = max(node.link_tags, 1)
    link_chars = node.link_chars or 0.5
    non_link_chars = max(node.chars - node.link_chars, 1)
    base = math.log(
        node.chars / non_link_chars * link_chars + page_link_ratio * node.chars + math.e
    )
    return (
        node.chars / tags * math.log(node.chars / link_chars * tags / link_tags, base)
    )


def _propagate_boilerplate_flags(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants, except from wrappers that contain the article."""
    main_ancestors, headline_ancestors = set(), set()
    for node in reversed(nodes):
        node.is_frame |= _starts_with_boilerplate_title(node)
        is_main = node.is_main or (node.tag == "article" and node in headline_ancestors)
        if is_main or node in main_ancestors:
            main_ancestors.add(node.parent)
            node.is_frame = False
        if node.tag == "h1" or node in headline_ancestors:
            headline_ancestors.add(node.parent)
            if (
                node.tag in ("article", "div", "form")
                and 2 * node.chars > nodes[0].chars
            ):
                node.is_frame = False
    for node in nodes[1:]:
        node.is_frame |= node.parent.is_frame


def _starts_with_boilerplate_title(node: Node) -> bool:
    return node.tag in ("div", "section") and any(
        heading.tag in ("h2", "h3", "h4", "h5", "h6") and is_boilerplate_title(run.text)
        for heading in node.children[:1]
        for run in heading.children
    )


def _find_content_roots(nodes: list[Node]) -> Iterator[Node]:
    """Yield the roots of the subtrees that make up the article."""
    article_nodes = set()
    for node in nodes[1:]:
        if (
            node.parent in article_nodes
            or node.tag == "article"
            or _find_headlines(node)
        ):
            article_nodes.add(node)
    best_node = max(
        nodes,
        key=lambda node: node.density_sum * _HEADLINE_WEIGHT ** (node in article_nodes),
    )
    if not best_node.density_sum:
        return
    # Move up from a single dense paragraph to its container to keep its shorter siblings.
    while best_node.tag in _CONTENT_TAGS:
        best_node = best_node.parent
    path = set(best_node.path_to_body())
    yield best_node
    yield from (node for node in path if node.tag == "article")
    yield from (headline for node in path for headline in _find_headlines(node))
    for node in path & article_nodes:
        yield from _get_content_children(node, path)

    threshold = min(node.density for node in path)
    signature = best_node.kind
    stack = [nodes[0]]
    while stack:
        candidate = stack.pop()
        if candidate.density >= threshold:
            stack.extend(candidate.children)
            is_similar = candidate.kind == signature and (
                candidate in article_nodes
            ) == (best_node in article_nodes)
            if is_similar and candidate not in path and not candidate.is_clutter:
                yield candidate


def _get_content_children(node: Node, path: set[Node]) -> list[Node]:
    """Return the children of an article container that count as content regardless of length.

    These are its paragraphs and lists, tables between paragraphs, and matching sibling sections.
    """
    tags = (
        _CONTENT_TAGS | {"table"}
        if any(child.tag == "p" for child in node.children)
        else _CONTENT_TAGS
    )
    section_signatures = [
        child.kind
        for child in node.children
        if child in path and child.tag == "section"
    ]
    candidates = [
        child
        for child in node.children
        if child.tag in tags or child.kind in section_signatures
    ]
    return [child for child in candidates if not child.is_clutter]


def _find_headlines(node: Node) -> list[Node]:
    """Return the children that are an <h1> or wrap one with little other text."""
    return [
        child
        for child in node.children
        for candidate in (child, *child.children)
        if candidate.tag == "h1"
        and not candidate.is_frame
        and candidate.chars > 0.8 * child.chars
    ]


class _BlockParser(HTMLParser):
    """Builds the node tree, closing elements that the page leaves open."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self.current = self.nodes[0]
        self.open_tags = Counter()
        # Open tag counts within a skipped element; the first key is that element's own tag.
        self.unseen = Counter()
        self.run = []
        self.in_link = self.in_story = False
        self.link_chars = self.link_tags = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if (
            self.unseen
            or tag in _IGNORED_TAGS
            or (tag in _INLINE_TAGS and is_hidden_or_advert(tag, attributes))
        ):
            self.unseen[tag] += 1
        elif tag in _BLOCK_TAGS or ("-" in tag and self._is_frame(tag, attributes)):
            self.end_run()
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            self.in_story = self.open_tags["article"] > 0 and (
                self.in_story or tag == "p"
            )
            self.current = self._add(
                Node(tag, self.current, classes=attributes.get("class", ""))
            )
            self.current.is_main = "main" in (tag, attributes.get("role"))
            self.current.is_frame = self._is_frame(tag, attributes)
            self.open_tags[tag] += 1
        elif tag == "a":
            self.in_link = "href" in attributes
            self.link_tags += self.in_link
        elif tag in ("br", "hr"):
            self.run.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.unseen.get(tag):
            self.unseen[tag] -= 1
            if not next(iter(self.unseen.values())):
                self.unseen.clear()
        elif self.open_tags.get(tag):
            self.end_run()
            # An unclosed link or button ends with the block in which it began.
            self.unseen.clear()
            self.in_link &= not any(
                child.link_tags for child in self.current.children[-1:]
            )
            while self._leave() != tag:
                pass
        elif tag == "a":
            self.in_link = False
        elif tag in ("br", "p"):
            self.run.append(" ")

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            self.link_chars += len(data.strip()) if self.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a node."""
        text = (
            b" ".join("".join(self.run).encode().split()).decode() if self.run else ""
        )
        if text.isspace():
            text = ""
        if text or self.link_tags:
            run = self._add(Node("", self.current, text, chars=len(text)))
            run.tags = run.link_tags = self.link_tags
            run.link_chars = min(self.link_chars, len(text))
        self.run, self.link_chars, self.link_tags = [], 0, 0

    def _is_frame(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether the element is boilerplate.

        A nested <article> that follows paragraphs is treated as a comment or teaser.
        """
        in_article = self.open_tags["article"] + self.open_tags["main"] > 0
        return (tag == "article" and self.in_story) or is_frame(
            tag, attributes, in_article
        )

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self.current.children.append(node)
        return node

    def _leave(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        return tag
