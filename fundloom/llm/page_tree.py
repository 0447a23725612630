"""Parse HTML pages into trees of block elements and text blocks, and extract features for each node."""

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by parsing and rendering behavior.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var"
)
_IMPLIED_TAGS = _name_set("html head body")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that suggest boilerplate or main content. Used only as features, not as filters.
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
_BOILERPLATE_WORDS = _name_set(
    "ad ads adv advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr"
    " legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended"
    " related replies reply respond responses search share sharing side sidebar signup social sponsor sponsored"
    " subscribe teaser toolbar topbar widget"
)
# An id is often a slug of the section title, where these words are ordinary topics rather than signs of boilerplate.
_TOPIC_WORDS = _name_set(
    "advertising consent discussion legal recommended related responses search sharing side social"
)
_ADVERT_WORDS = _name_set("ad ads advert adverts advertisement promo sponsor sponsored")
_MAIN_TAGS = _name_set("article main")
_MAIN_WORDS = _name_set("article body content entry main post prose story text")

_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Element categories ("furniture" means boilerplate). Each yields one feature for the node and one for its ancestors.
_NODE_KINDS = (
    "furniture",
    "named_furniture",
    "main",
    "named_main",
    "header",
    "form",
    "h1",
    "heading",
    "p",
    "item",
    "quote",
)
_KIND_BITS = {kind: 1 << bit for bit, kind in enumerate(_NODE_KINDS)}
_KIND_BY_TAG = {
    **dict.fromkeys(_BOILERPLATE_TAGS, "furniture"),
    **dict.fromkeys(_MAIN_TAGS, "main"),
    **dict.fromkeys(_HEADING_TAGS, "heading"),
    **dict.fromkeys(("li", "dt", "dd"), "item"),
    **dict.fromkeys(("blockquote", "pre", "figcaption"), "quote"),
    **{tag: tag for tag in ("header", "form", "h1", "p")},
}

NUM_FEATURES = 2 * len(_NODE_KINDS) + 21


class PageForest(NamedTuple):
    """The nodes of a batch of pages in document order. Roots have parent -1 and depth 0, and only leaves have text."""

    pages: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    texts: Sequence[str | None]
    features: np.ndarray


class _Node(NamedTuple):
    parent: int
    depth: int
    kinds: int
    holder: int
    linked: int = 0
    text: str | None = None


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    ``block`` is the nearest non-inline tag, and ``held`` saves the text buffer that this element interrupts.
    """

    tag: str
    node: int
    unseen: bool
    block: str
    held: tuple[list[str], int] | None = None


class _TreeBuilder(HTMLParser):
    """HTML parser that appends one page's nodes to a list. Like a browser, it tolerates unclosed and unmatched tags."""

    def __init__(self, nodes: list[_Node]) -> None:
        HTMLParser.__init__(self, convert_charrefs=True)
        self.nodes = nodes
        self.open = [_OpenElement("", len(nodes), False, "")]
        self.open_tags = Counter()
        self.parts = []
        self.linked = 0
        self.in_link = False
        self.after_break = False
        nodes.append(_Node(-1, 0, 0, len(nodes)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag == "hr" or (tag == "br" and self.after_break):
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
                self.after_break = True
            return
        attributes = dict(attrs)
        hides_content = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block:
            self._end_implied(tag)
        enclosing, saved_buffer = self.open[-1], None
        node = enclosing.node
        is_hidden = hides_content or enclosing.unseen
        if is_block and not is_hidden:
            self.end_block()
            node = self._add(node, _classify_element(tag, attributes))
        elif (
            not is_hidden
            and "class" in attributes
            and not _attribute_words(attributes["class"]).isdisjoint(_ADVERT_WORDS)
        ):
            # Give an inline ad its own node, and resume the surrounding text block once it closes.
            saved_buffer, self.parts, self.linked = (self.parts, self.linked), [], 0
            node = self._add(
                node, _KIND_BITS["furniture"] | _KIND_BITS["named_furniture"]
            )
        if tag == "a" and "href" in attributes:
            self.in_link |= not (
                enclosing.block in _HEADING_TAGS
                and (attributes["href"] or "").startswith("#")
            )
        self.open.append(
            _OpenElement(
                tag,
                node,
                is_hidden,
                enclosing.block if tag in _INLINE_TAGS else tag,
                saved_buffer,
            )
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.open_tags[tag]:
            # An inline end tag doesn't close a block element that was opened inside it.
            while (
                tag not in _INLINE_TAGS
                or self.open[-1].tag in _INLINE_TAGS
                or self.open[-1].unseen
            ):
                if self._close() == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append(data)
            self.linked += len(data.strip()) * self.in_link
            self.after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation raises on most such sections."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self._add(self.open[-1].node, 0, text, min(self.linked, len(text)))
        self.parts, self.linked, self.after_break = [], 0, False

    def _add(
        self, parent: int, kinds: int, text: str | None = None, link_length: int = 0
    ) -> int:
        parent_node = self.nodes[parent]
        # Attribute text to the nearest container, i.e. an element that can hold multiple paragraphs.
        container = (
            parent_node.holder if text or kinds >= _KIND_BITS["h1"] else len(self.nodes)
        )
        self.nodes.append(
            _Node(parent, parent_node.depth + 1, kinds, container, link_length, text)
        )
        return len(self.nodes) - 1

    def _close(self) -> str:
        tag, _, is_hidden, _, saved_buffer = self.open[-1]
        if saved_buffer or (tag not in _INLINE_TAGS and not is_hidden):
            self.end_block()
        if saved_buffer:
            self.parts, self.linked = saved_buffer
        self.in_link &= tag != "a"
        self.open.pop()
        self.open_tags[tag] -= 1
        return tag

    def _end_implied(self, start_tag: str) -> None:
        """Close any paragraph, heading, list item or table cell that a new block element implicitly ends."""
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(start_tag, ())
        while True:
            block_tag = self.open[-1].block
            if (
                block_tag != "p"
                and block_tag not in _HEADING_TAGS
                and block_tag not in tags_to_close
            ):
                return
            self.handle_endtag(block_tag)


def _attribute_words(*values: str | None) -> set[str]:
    return {
        word.lower()
        for value in values
        if value
        for word in _ATTRIBUTE_WORD_PATTERN.findall(value)
    }


def _classify_element(tag: str, attributes: dict[str, str | None]) -> int:
    kinds = _KIND_BITS.get(_KIND_BY_TAG.get(tag), 0)
    if attributes:
        words = _attribute_words(*map(attributes.get, ("class", "role", "itemprop")))
        id_words = _attribute_words(attributes.get("id"))
        # Ignore ids that are only link anchors: those of headings and paragraphs, and section ids that look like titles.
        is_title_slug = tag == "section" and (
            len(id_words) > 2 or not id_words.isdisjoint(_TOPIC_WORDS)
        )
        if not (is_title_slug or tag in _HEADING_TAGS or tag == "p"):
            words |= id_words
        if not words.isdisjoint(_BOILERPLATE_WORDS):
            kinds |= _KIND_BITS["named_furniture"]
        elif not words.isdisjoint(_MAIN_WORDS):
            kinds |= _KIND_BITS["named_main"]
        elif "header" in words:
            kinds |= _KIND_BITS["header"]
    return kinds


def group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, starting at depth 1."""
    order = np.argsort(depths, kind="stable")
    return np.split(order, np.cumsum(np.bincount(depths))[:-1])[1:]


def subtree_sums(
    values: np.ndarray, parents: np.ndarray, nodes_by_depth: list[np.ndarray]
) -> np.ndarray:
    """Sum ``values`` over each node's subtree, including the node itself."""
    sums = values.astype(np.float64)
    for nodes in reversed(nodes_by_depth):
        np.add.at(sums, parents[nodes], sums[nodes])
    return sums


def parse_pages(pages: list[str]) -> PageForest:
    """Parse one or more complete HTML pages into a forest with node features."""
    nodes: list[_Node] = []
    for html in pages:
        builder = _TreeBuilder(nodes)
        builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
        # Don't flush a truncated tag or comment at the end of the page as text.
        if not builder.rawdata.startswith("<"):
            builder.close()
        builder.end_block()
    *numeric_fields, texts = zip(*nodes)
    parents, depths, kinds, containers, link_lengths = map(np.array, numeric_fields)
    forest = _ForestTraversal(parents, depths)
    features = np.array(
        _extract_node_features(forest, kinds, containers, link_lengths, texts),
        np.float32,
    ).T
    return PageForest(forest.pages, parents, depths, texts, features)


class _ForestTraversal:
    """Vectorized traversals and per-page aggregations over a forest."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        self.by_depth = group_nodes_by_depth(depths)
        self.places = np.arange(len(parents))
        self.pages = np.cumsum(parents < 0) - 1
        self.roots = np.flatnonzero(parents < 0)
        self.root, self.above = self.roots[self.pages], np.where(
            parents < 0, self.places, parents
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        return subtree_sums(values, self.parents, self.by_depth)

    def handed_down(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's flags and those of its ancestors."""
        flags = flags.copy()
        for nodes in self.by_depth:
            flags[nodes] |= flags[self.parents[nodes]]
        return flags

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots)[self.pages]

    def first_of_page(self, mask: np.ndarray) -> np.ndarray:
        """For each node, return the first index on its page where ``mask`` is true, or the node count if there is none."""
        return -self.page_maximum(-np.where(mask, self.places, len(mask)))


def _extract_node_features(
    forest: _ForestTraversal,
    kinds: np.ndarray,
    containers: np.ndarray,
    link_lengths: np.ndarray,
    texts: Sequence[str | None],
) -> list[np.ndarray]:
    """Compute each node's features from its markup, text length, link density and position."""
    indices = forest.places
    n_nodes = len(texts)
    subtree_sum = forest.below
    text_lengths = np.array([len(text or "") for text in texts])
    is_leaf = text_lengths > 0
    subtree_lengths = subtree_sum(text_lengths)
    n_blocks = subtree_sum(is_leaf)
    link_density = subtree_sum(link_lengths) / np.maximum(subtree_lengths, 1)
    page_fraction = subtree_lengths / np.maximum(subtree_lengths[forest.root], 1)

    # A form, or a class such as "has-sidebar", is no sign of boilerplate if it wraps the title and most of the page.
    wraps_page = (page_fraction == 1) | (page_fraction > 0.5) & (
        subtree_sum(kinds & _KIND_BITS["h1"]) > 0
    )
    kinds = np.where(
        wraps_page, kinds & ~(_KIND_BITS["form"] | _KIND_BITS["named_furniture"]), kinds
    )
    inherited_kinds = forest.handed_down(kinds)
    in_boilerplate = (
        inherited_kinds
        & (_KIND_BITS["furniture"] | _KIND_BITS["named_furniture"] | _KIND_BITS["form"])
        > 0
    )
    in_main = inherited_kinds & _KIND_BITS["main"] > 0
    in_header = inherited_kinds & _KIND_BITS["header"] > 0
    contains_main = subtree_sum(is_leaf & in_main & ~in_boilerplate) > 0

    # The title is the longest h1 that is neither boilerplate nor mostly links.
    # Its section is the smallest enclosing element that has text after the title.
    title_scores = (
        text_lengths
        * (
            (inherited_kinds & _KIND_BITS["h1"] > 0)
            & ~in_boilerplate
            & (link_density < 0.5)
        )
        * np.where(in_main, 100, 1)
    )
    title_idx = forest.first_of_page(
        (title_scores > 0) & (title_scores == forest.page_maximum(title_scores))
    )
    contains_title = subtree_sum(indices == title_idx) > 0
    has_text_after_title = contains_title & (
        subtree_sum(text_lengths * (indices > title_idx)) > 80 * in_header
    )
    section_idx = forest.page_maximum(np.where(has_text_after_title, indices, -1))
    in_title_section = forest.handed_down(
        (indices == section_idx) & (indices != forest.root)
    )

    # The core is the container that directly holds the most non-link text, weighted by the text's location.
    # Within the title's section, text in a single-block wrapper is attributed to the wrapper's parent.
    containers = np.where(
        in_title_section & (n_blocks[containers] == 1),
        forest.above[containers],
        containers,
    )
    weights = (
        np.where(in_boilerplate, 0.001, 1)
        * np.where(in_main, 4, 1)
        * np.where(in_title_section, 8, 1)
    )
    container_scores = np.bincount(
        containers, (text_lengths - link_lengths) * weights, n_nodes
    ) * np.where(indices == section_idx, 4, 1)
    core_idx = forest.first_of_page(
        container_scores == forest.page_maximum(container_scores)
    )
    in_core = forest.handed_down(indices == core_idx)
    contains_core = subtree_sum(indices == core_idx) > 0
    return [
        *(
            (flags >> bit) & 1
            for flags in (kinds, inherited_kinds[forest.above])
            for bit in range(len(_NODE_KINDS))
        ),
        np.ones(n_nodes),
        is_leaf,
        subtree_lengths == 0,
        np.log1p(subtree_lengths) / 4,
        np.log1p(subtree_lengths / np.maximum(n_blocks, 1)) / 4,
        np.array([bool(text) and text[-1] in ".!?。" for text in texts]),
        link_density,
        link_density > 0.5,
        link_density[forest.above],
        page_fraction,
        in_core,
        in_core & in_boilerplate,
        containers == core_idx,
        contains_core,
        contains_core[forest.above],
        contains_title,
        in_title_section,
        (indices < title_idx) & (title_idx < n_nodes) & ~contains_title,
        (indices > title_idx) & (indices < core_idx),
        (indices > core_idx) & ~in_core,
        contains_main[forest.root] & ~contains_main & ~in_main,
    ]
