"""Extract categorical features for each node of a parsed HTML forest, as input to the content model."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from wavefold.llm.arrays import lengths_to_offsets
from wavefold.llm.html_tree import BLOCK_TAGS, ROOT, TEXT, Forest
from wavefold.llm.tree_crf import Trees

# Tag names and class, id or role keywords that indicate an element's purpose. Their weights are learned.
PURPOSE_KEYWORDS = {
    "content": "article content entry main post prose story",
    "navigation": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "header": "banner brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adslot advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "trimmings": "byline meta share sharing social tags",
    "hidden": "hidden",
}

_PURPOSE_BITS = {
    word: 1 << bit
    for bit, words in enumerate(PURPOSE_KEYWORDS.values())
    for word in words.split()
}
_CONTENT_BIT = _PURPOSE_BITS["content"]
_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate((ROOT, TEXT, *BLOCK_TAGS))}

_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_][\w-]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_BOILERPLATE_PHRASE = re.compile(
    r"©|copyright|cookie|privacy|subscribe|sign in|sign up|advertis|sponsor|comment|reply|wrote"
)
_MAX_BOILERPLATE_CHARS = 300

# Index slots reserved per feature. Must exceed the cardinality of every feature.
_SLOTS_PER_FEATURE = 128


def extract_features(forest: Forest) -> Trees:
    """Return the forest's tree structure and node features, computed independently for each page."""
    nodes = _NodeArrays(forest)
    headlines = _find_headlines(forest, nodes)
    is_text = nodes.is_text
    subtree_sum = nodes.below
    purpose_masks = np.array(
        [_purpose_bitmask(node.tag, node.attributes) for node in forest.nodes], np.int64
    )
    text_flags = np.array(
        [_text_flags(node.text) if node.text else 0 for node in forest.nodes], np.int64
    )
    subtree_chars = subtree_sum(nodes.n_chars)
    contains_headline = nodes.holds(headlines)

    # An article wrapper is not boilerplate, even if it is a form or is named after boilerplate it contains.
    is_wrapper = (
        contains_headline
        | (subtree_chars == nodes.of_root(subtree_chars))
        | (subtree_sum(nodes.tag == _TAG_IDS["main"]) > 0)
    )
    is_boilerplate = (purpose_masks & ~_CONTENT_BIT > 0) & ~is_wrapper
    is_content = purpose_masks == _CONTENT_BIT
    in_boilerplate = nodes.above(is_boilerplate) > 0
    in_content = nodes.above(is_content) > 0
    prose_chars = (nodes.n_chars - nodes.n_link_chars) * ~in_boilerplate
    subtree_prose_chars = subtree_sum(prose_chars)

    shared_features = [
        np.where(is_text, nodes.tag[nodes.parent], nodes.tag),
        np.digitize(subtree_chars, [1, 15, 40, 100, 300]),
        np.digitize(nodes.n_blocks, [1, 2, 3, 5, 10]),
        np.digitize(
            subtree_sum(nodes.n_link_chars) / np.maximum(subtree_chars, 1),
            [0.01, 0.1, 0.3, 0.6, 0.9],
        ),
        np.digitize(
            subtree_prose_chars / np.maximum(nodes.of_root(subtree_prose_chars), 1),
            [1e-9, 0.03, 0.1, 0.3, 0.6, 0.9],
        ),
        _pack_flags(
            subtree_sum(text_flags & 1) > 0,
            2 * subtree_sum(text_flags >> 1) >= nodes.n_blocks,
            subtree_sum(nodes.n_controls) > 0,
        ),
        _pack_flags(
            in_boilerplate,
            in_content,
            nodes.of_root(subtree_sum(is_content)) > 0,
            contains_headline,
        ),
        nodes.way_from(headlines),
        nodes.way_from(_find_body_nodes(nodes, prose_chars)),
    ]
    features = [2 * values + is_text for values in shared_features]
    features += [
        (purpose_masks >> bit & 1) * (1 + is_wrapper)
        for bit in range(len(PURPOSE_KEYWORDS))
    ]
    # Repeat the most reliable feature to reduce its effective regularization penalty.
    features += [
        _pack_flags(is_boilerplate, in_boilerplate, in_content & ~in_boilerplate)
    ] * 8
    feature_ids = np.column_stack(features) + _SLOTS_PER_FEATURE * np.arange(
        len(features)
    )
    return Trees(
        nodes.parent, nodes.depth, feature_ids, _SLOTS_PER_FEATURE * len(features)
    )


class _NodeArrays:
    """Columnar representation of a forest. ``anchors`` arguments hold one node index per page, or -1 for none."""

    def __init__(self, forest: Forest) -> None:
        self.parent, self.depth, self.end, self.n_link_chars, self.n_controls = (
            np.array([getattr(node, name) for node in forest.nodes], np.int64)
            for name in ("parent", "depth", "end", "n_link_chars", "n_controls")
        )
        self.tag = np.array([_TAG_IDS[node.tag] for node in forest.nodes], np.int64)
        self.n_chars = np.array([len(node.text) for node in forest.nodes], np.int64)
        self.number = np.arange(len(forest.nodes))
        self.roots = np.array(forest.roots, np.int64)
        self.page = np.repeat(
            np.arange(len(self.roots)), self.end[self.roots] - self.roots
        )
        self.is_text = self.n_chars > 0
        self.n_blocks = self.below(self.is_text)
        # Wrapper nesting varies by site, so distances count only forks: elements with text in multiple children.
        has_partial_text = (0 < self.n_blocks) & (
            self.n_blocks < self.n_blocks[self.parent]
        )
        self.is_fork = (
            np.bincount(self.parent[has_partial_text], minlength=len(self.number)) > 0
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including the node itself, for which ``mask`` is true."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def of_root(self, values: np.ndarray) -> np.ndarray:
        """Return the value at the root of each node's page."""
        return values[self.roots][self.page]

    def holds(self, anchors: np.ndarray) -> np.ndarray:
        """Return whether each node's subtree contains its page's anchor."""
        return (self.number <= anchors[self.page]) & (anchors[self.page] < self.end)

    def way_from(self, anchors: np.ndarray) -> np.ndarray:
        """Encode the path from the page's anchor to each node: forks ascended, forks descended and direction."""
        anchor = anchors[self.page]
        contains_anchor = self.holds(anchors)
        fork_depth = self.above(self.is_fork)
        common_depth = self.above(self.is_fork & contains_anchor)
        path_code = np.minimum(fork_depth[anchor] - common_depth, 3) * 4 + np.minimum(
            fork_depth - common_depth, 3
        )
        return np.where(
            anchor < 0,
            0,
            1 + 3 * path_code + contains_anchor + 2 * (self.number > anchor),
        )


def _pack_flags(*flags: np.ndarray) -> np.ndarray:
    return sum(flag.astype(np.int64) << bit for bit, flag in enumerate(flags))


def _find_headlines(forest: Forest, nodes: _NodeArrays) -> np.ndarray:
    """Find each page's main heading: an ``h1`` or a heading repeated in the title, preferring unlinked, long ones."""
    best = [((False, False, False, 0), -1)] * len(forest.roots)
    heading_tags = [_TAG_IDS[tag] for tag in ("h1", "h2", "h3")]
    parent_tags = nodes.tag[nodes.parent]
    for index in np.flatnonzero(nodes.is_text & np.isin(parent_tags, heading_tags)):
        node = forest.nodes[index]
        page = nodes.page[index]
        in_title = node.text in forest.titles[page]
        is_h1 = parent_tags[index] == heading_tags[0]
        score = (not node.n_link_chars, in_title, is_h1, len(node.text))
        if (in_title or is_h1) and score > best[page][0]:
            best[page] = score, node.parent
    return np.array([heading for _, heading in best], np.int64)


def _find_body_nodes(nodes: _NodeArrays, prose_chars: np.ndarray) -> np.ndarray:
    """Find the fork on each page with the most prose characters in its own paragraphs."""
    container = np.where(
        nodes.is_fork & (nodes.tag != _TAG_IDS["p"]), nodes.number, nodes.parent
    )
    while not np.array_equal(container[container], container):
        container = container[container]
    return np.lexsort(
        (-np.bincount(container, prose_chars, len(container)), nodes.page)
    )[nodes.roots]


@lru_cache(maxsize=16_384)
def _purpose_bitmask(tag: str, attributes: str) -> int:
    words = {
        tag,
        *map(
            str.lower,
            _NAME_WORD.findall(
                _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
            ),
        ),
    }
    if _HIDDEN_ATTRIBUTE.search(attributes):
        words.add("hidden")
    return sum({_PURPOSE_BITS.get(word, 0) for word in words})


def _text_flags(text: str) -> int:
    """Return a bitmask: bit 0 if the text ends a sentence, bit 1 if it is short and contains a boilerplate phrase."""
    return (text[-1] in ".!?。") + 2 * (
        len(text) <= _MAX_BOILERPLATE_CHARS
        and bool(_BOILERPLATE_PHRASE.search(text.lower()))
    )
