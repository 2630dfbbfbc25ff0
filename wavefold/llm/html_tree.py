"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

ROOT, TEXT = "#root", "#text"

# Elements that start a new text block.
BLOCK_TAGS = (
    "address",
    "article",
    "aside",
    "blockquote",
    "caption",
    "center",
    "dd",
    "details",
    "dialog",
    "div",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "footer",
    "form",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "header",
    "hgroup",
    "li",
    "main",
    "menu",
    "nav",
    "ol",
    "p",
    "pre",
    "section",
    "summary",
    "table",
    "td",
    "th",
    "tr",
    "ul",
)

_BLOCKS = frozenset(BLOCK_TAGS)
_BREAKS = frozenset({"br", "hr"})
_CONTROLS = frozenset({"button", "input", "select"})
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe object select svg template video".split()
)

# Optional end tags, as start tag -> (tags it implicitly closes, scope boundary tags).
# An element is not closed while a scope boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript)(?=[\s/>])[^>]*+>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | !--(?:-?>|.*?(?:-->|\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


@dataclass(slots=True)
class Node:
    """An element or text block. Nodes are indexed in document order, so a subtree is a contiguous index range."""

    tag: str
    parent: int
    depth: int
    end: int
    """Exclusive end index of this node's subtree."""
    attributes: str = ""
    text: str = ""
    n_link_chars: int = 0
    n_controls: int = 0


@dataclass
class Forest:
    """Parsed trees for a batch of pages, concatenated into one node list."""

    nodes: list[Node] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    titles: list[str] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: list[str]) -> Forest:
        """Parse HTML pages, skipping scripts, styles, comments and control captions. ``<br>`` ends a text block."""
        forest = cls()
        for html in pages:
            forest.roots.append(len(forest.nodes))
            forest.titles.append(_TreeBuilder(forest.nodes).read(html))
        return forest


def normalize_whitespace(text: str) -> str:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return " ".join(text.split())


class _TreeBuilder:
    def __init__(self, nodes: list[Node]) -> None:
        self._nodes = nodes
        self._open = [len(nodes)]
        self._depths_by_tag: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_link_chars = 0
        self._link_depth = 0
        self._muted_by: str | None = None
        self._mute_depth = 0
        nodes.append(Node(ROOT, len(nodes), 0, 0))

    def read(self, html: str) -> str:
        """Parse a page, append its nodes and return its title."""
        title, parts = "", _MARKUP.split(html)
        self._add_text(parts[0])
        for raw_tag, raw_text, closing, tag, attributes, text in zip(
            *[iter(parts[1:])] * 6
        ):
            if tag:
                if closing:
                    self._end(tag.lower())
                else:
                    self._start(tag.lower(), attributes)
            elif raw_tag and not title and raw_tag.lower() == "title":
                title = normalize_whitespace(unescape(raw_text))
            if text:
                self._add_text(text)
        self._close_down_to(1)
        self._nodes[self._open[0]].end = len(self._nodes)
        return title

    def _add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(unescape(text))
            if self._link_depth:
                self._n_link_chars += len(normalize_whitespace(self._pieces[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._close_implied(tag)
            self._depths_by_tag[tag].append(len(self._open))
            self._nodes.append(
                Node(tag, self._open[-1], len(self._open), 0, attributes)
            )
            self._open.append(len(self._nodes) - 1)
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag in _BREAKS:
            self._end_text_block()
        elif not self._muted_by:
            self._nodes[self._open[-1]].n_controls += tag in _CONTROLS
            if tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
                self._muted_by, self._mute_depth = tag, len(self._open)

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._close_down_to(self._innermost(tag) or len(self._open))
        elif tag == "a":
            self._link_depth = 0
        elif tag == self._muted_by:
            self._muted_by = None

    def _close_implied(self, tag: str) -> None:
        self._close_down_to(self._innermost("p") or len(self._open))
        if tag in _IMPLIED_END_TAGS:
            depth, scope_depth = (
                max(map(self._innermost, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if depth > scope_depth:
                self._close_down_to(depth)

    def _innermost(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths_by_tag[tag]
        return depths[-1] if depths else 0

    def _close_down_to(self, depth: int) -> None:
        self._end_text_block()
        while len(self._open) > depth:
            node = self._nodes[self._open.pop()]
            node.end = len(self._nodes)
            self._depths_by_tag[node.tag].pop()
        # An unclosed link or control ends with its enclosing block.
        if self._link_depth > depth:
            self._link_depth = 0
        if self._mute_depth > depth:
            self._muted_by = None

    def _end_text_block(self) -> None:
        if self._pieces:
            if text := normalize_whitespace("".join(self._pieces)):
                position = self._open[-1], len(self._open), len(self._nodes) + 1
                self._nodes.append(
                    Node(TEXT, *position, "", text, min(self._n_link_chars, len(text)))
                )
            self._pieces, self._n_link_chars = [], 0
